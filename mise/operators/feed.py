"""The interaction log read newest first within a time range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.functions.ordering import with_positions

FEED_COLUMNS = ("id", "user_id", "recipe_id", "event_type", "created_at")


def feed_rows(interactions: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with start <= created_at < end; the range reaches the parquet scan."""
    return interactions.filter(
        (F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end))
    ).select(*FEED_COLUMNS)


def interaction_feed(interactions: DataFrame, start: dt.datetime,
                     end: dt.datetime) -> DataFrame:
    """Rows in [start, end), positioned newest first, then by id; NULL times never match."""
    ranked = with_positions(feed_rows(interactions, start, end),
                            [F.desc("created_at"), F.asc("id")])
    return ranked.select("position", *FEED_COLUMNS)
