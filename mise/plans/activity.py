"""Interaction log and recommendation jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mise.operators import feed, recommend
from mise.session import configure
from mise.sources.tables import read_table

FEED_FROM = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
FEED_TO = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def interaction_feed(spark: SparkSession, data_dir: str, start: dt.datetime = FEED_FROM,
                     end: dt.datetime = FEED_TO) -> DataFrame:
    return feed.interaction_feed(read_table(configure(spark), data_dir, "interactions"),
                                 start, end)


def recommend_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return recommend.recommend(read_table(spark, data_dir, "recipe_likes"),
                               read_table(spark, data_dir, "interactions"),
                               read_table(spark, data_dir, "recipes"))


# Reference SQL for the feed job, over the table registered as interactions.
MARCH_FEED_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id) AS position,
       id, user_id, recipe_id, event_type, created_at
FROM interactions
WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""
