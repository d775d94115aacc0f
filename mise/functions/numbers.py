"""Lenient integer parsing of text, as a query string or header value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing else (no spaces, no newline).
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

LONG_MAX = 9223372036854775807
LONG_MIN = -9223372036854775808


def lenient_long(text: Column, null_as: str = "0") -> Column:
    """Parse ``text`` as a long; malformed gives 0, overflow saturates.

    NULL reads as ``null_as``. Only an optional sign followed by ASCII digits
    parses ('02' is 2); a value beyond the long range saturates at the long
    maximum or minimum, following its sign.
    """
    s = F.coalesce(text, F.lit(null_as))
    saturated = F.when(s.startswith("-"), F.lit(LONG_MIN)).otherwise(F.lit(LONG_MAX))
    return (F.when(s.rlike(SIGNED_DIGITS), F.coalesce(s.try_cast("bigint"), saturated))
            .otherwise(F.lit(0).cast("bigint")))
