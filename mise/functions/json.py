"""Strict JSON decoding on Spark's variant type.

``try_parse_json`` parses each document once into a binary variant; fields
are then looked up by exact-case path and their JSON kind is checked with
``schema_of_variant``. Rules shared by every decoder here:

- a document that is empty, truncated, single-quoted or holds NaN/Infinity
  does not parse;
- a member that is absent or JSON ``null`` counts as absent;
- an integer field needs an integer literal within int64: ``1.0`` parses as
  a decimal and ``1e2`` as a double, so both are refused;
- a repeated key keeps its last value (see ``mise.session.REQUIRED_CONF``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds reported by schema_of_variant for JSON numbers.
INTEGER_KIND = "BIGINT"
NUMBER_KINDS = ("BIGINT", "DOUBLE", "FLOAT")


def parse(text: Column) -> Column:
    """Variant of the first JSON value in ``text``, NULL when it does not parse."""
    return F.try_parse_json(text)


def member(v: Column, name: str) -> Column:
    """The member ``name`` of object ``v`` as a variant (exact-case key)."""
    key = name.replace('"', '\\"')
    return F.variant_get(v, f'$["{key}"]', "variant")


def kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_absent(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def is_object(v: Column) -> Column:
    """Whether variant ``v`` is an object (walks ``v`` to name its kind)."""
    return kind(v).startswith("OBJECT")


# JSON white space, then the opening brace of an object.
_OBJECT_START = r"^[ \t\n\r]*\{"


def text_is_object(text: Column) -> Column:
    """For text that parsed, whether its value is an object.

    Equivalent to :func:`is_object` on the parsed variant, without walking
    the whole document: the first character after white space decides.
    """
    return text.rlike(_OBJECT_START)


def string_ok(v: Column) -> Column:
    return is_absent(v) | (kind(v) == "STRING")


def integer_ok(v: Column) -> Column:
    return is_absent(v) | (kind(v) == INTEGER_KIND)


def as_string(v: Column, default: str | None = "") -> Column:
    value = F.try_variant_get(v, "$", "string")
    return value if default is None else F.coalesce(value, F.lit(default))


def as_long(v: Column, default: int | None = 0) -> Column:
    value = F.try_variant_get(v, "$", "bigint")
    return value if default is None else F.coalesce(value, F.lit(default).cast("bigint"))


# Kind tests on the text schema_of_variant gives: NULL for an absent member,
# 'VOID' for JSON null. Computing a member's kind once and testing the text
# avoids evaluating the member again for each test (no common-subexpression
# elimination happens inside lambda functions).
def kind_absent_or(k: Column, *kinds: str) -> Column:
    return k.isNull() | k.isin("VOID", *kinds)


def kind_is_string(k: Column) -> Column:
    return kind_absent_or(k, "STRING")


def kind_is_integer(k: Column) -> Column:
    return kind_absent_or(k, INTEGER_KIND)


def kind_is_number(k: Column) -> Column:
    return kind_absent_or(k, *NUMBER_KINDS) | k.startswith("DECIMAL")


def as_variant_array(v: Column) -> Column:
    """The elements of a JSON array as variants; NULL when ``v`` is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def single_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value, up to white space.

    The variant parser stops after the first complete value; wrapping the
    text in brackets and counting array elements rejects anything after it.
    Counting stops at the first closing bracket, so a second count with one
    more element makes sure that the text itself closed none.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))
