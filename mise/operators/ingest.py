"""Recipe ingest: raw request bodies to recipes, ingredients and bridge rows.

Each request is decided on its own, before anything is written, and only
from its own content:

- ``invalid`` when the body does not decode (see :func:`decode_recipe_requests`)
  or breaks a required-field rule of the recipe or of an ingredient element;
- ``constraint`` when it would break a column limit of the stored tables or
  names one ingredient twice;
- ``created`` otherwise.

A created request becomes one recipe row, one bridge row per ingredient
element and, for each ingredient name not stored yet, one ingredient row
whose category comes from the first created request naming it (by seq, then
list position). Rejected requests contribute nothing. Ids are stable hashes
of the request's seq and the ingredient's name, so reruns give the same ids.

Every step is a narrow per-row expression except the dedupe of re-delivered
copies (same seq), the first-use aggregate per new name and the join of
elements to ingredient ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.functions import json as J
from mise.functions.fence import fence
from mise.functions.ids import stable_uuid
from mise.functions.text import cut_spaces, has_nul, too_long
from mise.functions.uuids import canonical_uuid, is_accepted_uuid
from mise.schemas import AMOUNT

TEXT_FIELDS = ("title", "description", "instructions", "author_id")
INTEGER_FIELDS = ("prep_time_min", "calories", "budget_tier")
ELEMENT_TEXT_FIELDS = ("name", "unit", "category")

DECODED_COLUMNS = ("decoded", *TEXT_FIELDS, *INTEGER_FIELDS, "ingredients")

# Column limits of the stored tables, in code points.
TITLE_LIMIT = 255
NAME_LIMIT = 100
CATEGORY_LIMIT = 50
UNIT_LIMIT = 20
INT_MIN, INT_MAX = -2147483648, 2147483647
# Largest magnitude a stored amount may have (decimal with 18 places).
AMOUNT_LIMIT = 1e20

RECIPE_ID_NAMESPACE = "recipes"
INGREDIENT_ID_NAMESPACE = "ingredients"

ELEMENT_TYPE = "array<struct<name:string,amount:double,unit:string,category:string>>"

# The kind schema_of_variant gives a list whose elements are all JSON null or
# objects holding only known members of allowed types. Kinds of elements are
# merged, and incompatible kinds merge to VARIANT, so a match proves every
# element valid; anything else is settled element by element.
_ELEMENT_MEMBER = (r"(?:amount: (?:BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)|VOID)"
                   r"|(?:category|name|unit): (?:STRING|VOID))")
PLAIN_ELEMENTS = rf"^ARRAY<(?:VOID|OBJECT<(?:{_ELEMENT_MEMBER}(?:, {_ELEMENT_MEMBER})*)?>)>\z"


def _element_kinds(e: Column) -> Column:
    """Kinds of one list element and of its known members, each computed once."""
    return F.struct(J.kind(e).alias("kind"),
                    *[J.kind(J.member(e, f)).alias(f) for f in ("amount", *ELEMENT_TEXT_FIELDS)])


def _element_ok(k: Column) -> Column:
    """An element is JSON null, or an object whose known members have their types."""
    ok = k["kind"].startswith("OBJECT") & J.kind_is_number(k["amount"])
    for f in ELEMENT_TEXT_FIELDS:
        ok = ok & J.kind_is_string(k[f])
    return (k["kind"] == "VOID") | ok


def _element_value(e: Column) -> Column:
    """Absent element members become '' or 0.0; a null element stays NULL."""
    return F.when(e.isNotNull(), F.struct(
        F.coalesce(e["name"], F.lit("")).alias("name"),
        F.coalesce(e["amount"], F.lit(0.0)).alias("amount"),
        F.coalesce(e["unit"], F.lit("")).alias("unit"),
        F.coalesce(e["category"], F.lit("")).alias("category")))


def decode_recipe_requests(requests: DataFrame) -> DataFrame:
    """Decode ``body`` into typed fields, keeping every input column.

    ``decoded`` is false when the body is empty, not JSON, truncated,
    single-quoted, holds NaN or Infinity, is not an object (``null`` is
    accepted as an empty object), or gives a known field the wrong type.
    Decoded absent text is '', absent integers 0, absent ingredients NULL;
    null elements are kept. Undecoded rows have NULL in every field.

    Every member's kind is computed once; values are read only after the
    kinds passed, the ingredient list with one typed cast of the array. The
    ingredient list is checked from its merged kind when that is plain, and
    element by element otherwise.
    """
    v = requests.withColumn("_v", J.parse(F.col("body")))
    members = v.select("*", *[J.member(F.col("_v"), f).alias(f"_m_{f}")
                              for f in (*TEXT_FIELDS, *INTEGER_FIELDS, "ingredients")])
    kinds = members.select(
        "*",
        *[J.kind(F.col(f"_m_{f}")).alias(f"_k_{f}") for f in (*TEXT_FIELDS, *INTEGER_FIELDS)])

    ing = F.col("_m_ingredients")
    each_element = F.transform(J.as_variant_array(ing), _element_kinds)
    elements_ok = (F.when(J.kind(ing).rlike(PLAIN_ELEMENTS), F.lit(True))
                   .otherwise(F.coalesce(each_element.isNotNull()
                                         & F.forall(each_element, _element_ok), F.lit(False))))
    ok = F.col("_v").isNotNull() & (F.is_variant_null("_v") | J.text_is_object(F.col("body")))
    for f in TEXT_FIELDS:
        ok = ok & J.kind_is_string(F.col(f"_k_{f}"))
    for f in INTEGER_FIELDS:
        ok = ok & J.kind_is_integer(F.col(f"_k_{f}"))
    ok = ok & (J.is_absent(ing) | elements_ok)
    ok = F.coalesce(ok, F.lit(False))
    checked = fence(kinds.select(*requests.columns, "_m_ingredients",
                                 *[f"_m_{f}" for f in (*TEXT_FIELDS, *INTEGER_FIELDS)],
                                 ok.alias("decoded")))

    values = [F.when(F.col("decoded"), J.as_string(F.col(f"_m_{f}"))).alias(f)
              for f in TEXT_FIELDS]
    values += [F.when(F.col("decoded"), J.as_long(F.col(f"_m_{f}"))).alias(f)
               for f in INTEGER_FIELDS]
    elements = F.try_variant_get(F.col("_m_ingredients"), "$", ELEMENT_TYPE)
    values.append(F.when(F.col("decoded") & ~J.is_absent(F.col("_m_ingredients")),
                         F.transform(elements, _element_value)).alias("ingredients"))
    return fence(checked.select(*requests.columns, "decoded", *values))


def _element_bad(e: Column) -> Column:
    return e.isNull() | (e["name"] == "") | (e["amount"] == 0)


def recipe_valid(df: DataFrame) -> Column:
    """Required fields: non-empty title, instructions, author; tier 1-3; a list."""
    return (F.col("decoded")
            & (F.col("title") != "") & (F.col("instructions") != "")
            & (F.col("author_id") != "") & F.col("budget_tier").isin(1, 2, 3)
            & F.col("ingredients").isNotNull())


def ingredients_valid(df: DataFrame) -> Column:
    """Every element non-null with a non-empty name and a non-zero amount."""
    return ~F.exists("ingredients", _element_bad)


def first_bad_position(df: DataFrame) -> Column:
    """0-based position of the first failing element, NULL when all pass."""
    found = F.array_position(F.transform("ingredients", _element_bad), True)
    return F.when(found > 0, (found - 1).cast("int"))


# Column limits checked on every ingredient element: (field, rule, broken).
def _element_rules() -> list[tuple[str, str, object]]:
    return [
        ("ingredients.name", "length", lambda e: too_long(e["name"], NAME_LIMIT)),
        ("ingredients.category", "length", lambda e: too_long(e["category"], CATEGORY_LIMIT)),
        ("ingredients.unit", "length", lambda e: too_long(e["unit"], UNIT_LIMIT)),
        ("ingredients.name", "nul", lambda e: has_nul(e["name"])),
        ("ingredients.unit", "nul", lambda e: has_nul(e["unit"])),
        ("ingredients.category", "nul", lambda e: has_nul(e["category"])),
        ("ingredients.amount", "decimal", lambda e: F.abs(e["amount"]) >= F.lit(AMOUNT_LIMIT)),
    ]


def _element_violation_bits() -> Column:
    """One pass over the list: bit i is set when some element breaks rule i."""
    rules = _element_rules()

    def step(acc: Column, e: Column) -> Column:
        bits = F.lit(0)
        for i, (_, _, broken) in enumerate(rules):
            bits = bits.bitwiseOR(F.when(broken(e), F.lit(1 << i)).otherwise(F.lit(0)))
        return acc.bitwiseOR(bits)

    return F.aggregate("ingredients", F.lit(0), step)


def _out_of_int(name: str) -> Column:
    return (F.col(name) < INT_MIN) | (F.col(name) > INT_MAX)


def constraint_checks(bits: Column) -> list[tuple[str, str, Column]]:
    """(field, rule, broken) for every column limit of the stored tables.

    ``bits`` is the element mask of :func:`_element_violation_bits`.
    """
    element_checks = [
        (field, rule, bits.bitwiseAND(F.lit(1 << i)) != 0)
        for i, (field, rule, _) in enumerate(_element_rules())]
    return [
        ("title", "length", too_long(F.col("title"), TITLE_LIMIT)),
        ("title", "nul", has_nul(F.col("title"))),
        ("description", "nul", has_nul(F.col("description"))),
        ("instructions", "nul", has_nul(F.col("instructions"))),
        ("prep_time_min", "range", _out_of_int("prep_time_min")),
        ("calories", "range", _out_of_int("calories")),
        ("author_id", "uuid", ~is_accepted_uuid(F.col("author_id"))),
        *element_checks,
    ]


def violations(bits: Column) -> Column:
    """Array of (field, rule) structs for every broken column limit."""
    return F.filter(F.array(*[
        F.when(broken, F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule")))
        for field, rule, broken in constraint_checks(bits)]), lambda x: x.isNotNull())


def duplicate_names() -> Column:
    """True when two elements share a name, compared as exact text."""
    names = F.transform("ingredients", lambda e: e["name"])
    return F.size(names) != F.size(F.array_distinct(names))


def classify_recipe_requests(requests: DataFrame) -> DataFrame:
    """Decode and decide every request row; copies of a seq decide alike.

    Adds the decoded fields and valid_recipe, valid_ingredients,
    bad_position, violations, duplicate, outcome and recipe_id.
    """
    decoded = decode_recipe_requests(requests)
    checked = decoded.select(
        "*",
        F.coalesce(recipe_valid(decoded), F.lit(False)).alias("valid_recipe"))
    checked = checked.select(
        "*",
        F.when(F.col("valid_recipe"), ingredients_valid(checked)).alias("valid_ingredients"),
        F.when(F.col("valid_recipe"), first_bad_position(checked)).alias("bad_position"))
    accepted = F.col("valid_recipe") & F.col("valid_ingredients")
    checked = checked.select("*", F.when(accepted, _element_violation_bits()).alias("_bits"))
    checked = checked.select(
        *[c for c in checked.columns if c != "_bits"],
        F.when(accepted, violations(F.col("_bits"))).alias("violations"),
        F.when(accepted, duplicate_names()).alias("duplicate"))
    outcome = (F.when(~F.coalesce(accepted, F.lit(False)), F.lit("invalid"))
               .when((F.size("violations") > 0) | F.col("duplicate"), F.lit("constraint"))
               .otherwise(F.lit("created")))
    checked = checked.withColumn("outcome", outcome)
    return fence(checked.withColumn(
        "recipe_id",
        F.when(F.col("outcome") == "created", stable_uuid(RECIPE_ID_NAMESPACE, F.col("seq")))))


def outcomes(classified: DataFrame) -> DataFrame:
    """One (seq, outcome, recipe_id) row per distinct seq."""
    return classified.select("seq", "outcome", "recipe_id").dropDuplicates(["seq"])


def outcome_counts(classified: DataFrame) -> DataFrame:
    return outcomes(classified).groupBy("outcome").agg(F.count(F.lit(1)).alias("requests"))


def created_requests(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == "created")


def amount_decimal(amount: Column) -> Column:
    """Shortest decimal that reads back as the double, rounded half up to 18 places.

    A double's text can carry surplus digits from 1e16 on. There it is a whole
    number, and the coarsest rounding that reads back as the same value is
    taken. Amounts from 1e20 don't fit and give NULL.
    """
    high = F.floor(F.abs(amount) / 2.0 ** 32)
    low = F.abs(amount) - high.cast("double") * 2.0 ** 32
    exact = (high.try_cast("decimal(20,0)") * F.lit(2 ** 32).cast("decimal(10,0)")
             + low.try_cast("decimal(10,0)"))
    rounded = [F.round(exact, -zeros) for zeros in (5, 4, 3, 2, 1, 0)]
    whole = F.coalesce(*[F.when(r.cast("double") == F.abs(amount), r) for r in rounded])
    signed = F.when(amount < 0, -whole).otherwise(whole)
    return F.when(F.abs(amount).between(1e16, 1e20), signed.try_cast(AMOUNT)).otherwise(
        amount.cast("string").try_cast(AMOUNT))


def created_elements(classified: DataFrame) -> DataFrame:
    """One row per ingredient element of each created request, copies removed."""
    created = created_requests(classified).select(
        "seq", "received_at", "recipe_id",
        F.posexplode("ingredients").alias("position", "element"))
    return created.select(
        "seq", "received_at", "recipe_id", F.col("position").cast("int").alias("position"),
        F.col("element.name").alias("name"),
        F.col("element.amount").alias("amount"),
        F.col("element.unit").alias("unit"),
        F.col("element.category").alias("category"),
    ).dropDuplicates(["seq", "position"])


def new_ingredients(elements: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows to add for names not stored yet, with the category of their first use.

    The first use of a name is its lowest (seq, position) among created
    requests; ``min_by`` aggregates partially before the shuffle, so a name
    used by most recipes costs one row per task, not one row per use.
    """
    first = elements.groupBy("name").agg(
        F.min_by(F.struct("category", "received_at"), F.struct("seq", "position"))
        .alias("first"))
    fresh = first.join(stored.select("name"), on="name", how="left_anti")
    return fresh.select(
        stable_uuid(INGREDIENT_ID_NAMESPACE, F.col("name")).alias("id"),
        "name",
        F.col("first.category").alias("category"),
        F.col("first.received_at").alias("created_at"))


def upsert_ingredients(elements: DataFrame, stored: DataFrame) -> DataFrame:
    """The ingredients table after ingest: stored rows unchanged plus new names."""
    return stored.unionByName(new_ingredients(elements, stored))


def resolve_ingredient_ids(ingredients: DataFrame) -> DataFrame:
    """(name, ingredient_id), one id per name."""
    return ingredients.groupBy("name").agg(F.min("id").alias("ingredient_id"))


def link_ingredients(elements: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Bridge rows for created requests, with the resolved ingredient id.

    The ingredient table is small next to the elements; adaptive execution
    broadcasts it when its measured size allows and sort-merges otherwise.
    """
    ids = resolve_ingredient_ids(ingredients)
    return elements.join(ids, on="name", how="inner").select(
        "seq", "position", "recipe_id", "ingredient_id", "name",
        amount_decimal(F.col("amount")).alias("amount"),
        cut_spaces(F.col("unit"), UNIT_LIMIT).alias("unit"))


def apply_defaults(classified: DataFrame) -> DataFrame:
    """Stored recipe rows for created requests, omitted values filled."""
    created = created_requests(classified).dropDuplicates(["seq"])
    return created.select(
        "seq",
        F.col("recipe_id").alias("id"),
        cut_spaces(F.col("title"), TITLE_LIMIT).alias("title"),
        "description", "instructions",
        canonical_uuid(F.col("author_id")).alias("author_id"),
        F.col("prep_time_min").cast("int").alias("prep_time_min"),
        F.col("calories").cast("int").alias("calories"),
        F.col("budget_tier").cast("int").alias("budget_tier"),
        F.lit(None).cast("string").alias("image_url"),
        F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))


def ingredient_lookup(elements: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored ingredient for every name created requests use, with use counts."""
    uses = elements.groupBy("name").agg(F.count(F.lit(1)).alias("uses"))
    stored_by_name = stored.select(
        "name", F.col("id").alias("stored_id"), F.col("category").alias("stored_category"))
    return uses.join(stored_by_name, on="name", how="left").select(
        "name", "stored_id", "stored_category", "uses")


@dataclass
class IngestResult:
    """The three written tables and the outcome of every request."""

    recipes: DataFrame
    ingredients: DataFrame
    new_ingredients: DataFrame
    links: DataFrame
    outcomes: DataFrame


def ingest_recipes(requests: DataFrame, stored_ingredients: DataFrame) -> IngestResult:
    """Decide every request and derive the rows it writes, all lazily."""
    classified = classify_recipe_requests(requests)
    elements = created_elements(classified)
    fresh = new_ingredients(elements, stored_ingredients)
    ingredients = stored_ingredients.unionByName(fresh)
    return IngestResult(
        recipes=apply_defaults(classified).drop("seq"),
        ingredients=ingredients,
        new_ingredients=fresh,
        links=link_ingredients(elements, ingredients).select(
            "recipe_id", "ingredient_id", "amount", "unit"),
        outcomes=outcomes(classified))
