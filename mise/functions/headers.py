"""The retry count carried by a message's headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mise.functions.numbers import lenient_long

RETRY_HEADER = "x-retry-count"


def retry_count(headers: Column) -> Column:
    """Retry count from the last header named exactly ``x-retry-count``.

    Its value, read as UTF-8, parses as a lenient long; no such header, a
    NULL or empty value, or malformed text give 0.
    """
    matching = F.filter(headers, lambda h: h["key"] == F.lit(RETRY_HEADER))
    last = F.try_element_at(matching, F.lit(-1))
    text = last["value"].cast("string")
    return F.coalesce(lenient_long(text), F.lit(0).cast("bigint"))


def retry_headers(count: Column) -> Column:
    """The single header an outgoing retry or dead letter carries."""
    return F.array(F.struct(
        F.lit(RETRY_HEADER).alias("key"),
        count.cast("string").cast("binary").alias("value")))
