"""Column-limit rules for stored text: lengths in code points, NUL bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"


# Trailing spaces; \z is the true end of the text ($ would also match before
# a final line break).
TRAILING_SPACES = r" +\z"


def too_long(s: Column, limit: int) -> Column:
    """Longer than ``limit`` code points, unless the excess is all spaces."""
    trimmed = F.regexp_replace(s, TRAILING_SPACES, "")
    return F.coalesce(F.char_length(trimmed) > limit, F.lit(False))


def cut_spaces(s: Column, limit: int) -> Column:
    """Cut an over-long value whose excess is all spaces to ``limit``."""
    return F.when(F.char_length(s) > limit, F.substring(s, 1, limit)).otherwise(s)


def has_nul(s: Column) -> Column:
    return F.coalesce(F.instr(s, NUL) > 0, F.lit(False))
