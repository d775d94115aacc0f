"""UUID spellings: the strict lower-case form and the canonical form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict form required of like request ids: 8-4-4-4-12 lower-case hex digits.
LOWER_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

# Spellings accepted for a stored UUID column: 32 hex digits in either case,
# at most one hyphen after any group of four digits, none at the ends, and
# optionally one pair of surrounding braces.
_HEX32 = r"[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}"
ACCEPTED_UUID = rf"^(?:\{{{_HEX32}\}}|{_HEX32})\z"


def hyphenate(hex32: Column) -> Column:
    """Format 32 hex digits as 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8), F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4), F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12))


def is_lower_uuid(s: Column) -> Column:
    return F.coalesce(s.rlike(LOWER_UUID), F.lit(False))


def is_accepted_uuid(s: Column) -> Column:
    return F.coalesce(s.rlike(ACCEPTED_UUID), F.lit(False))


def canonical_uuid(s: Column) -> Column:
    """Lower-case hyphenated form of an accepted spelling, else NULL."""
    digits = F.lower(F.regexp_replace(s, r"[{}\-]", ""))
    return F.when(is_accepted_uuid(s), hyphenate(digits))
