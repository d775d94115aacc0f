"""Which recipes are catching on, week by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.functions.uuids import canonical_uuid
from mise.operators.events import decode_like_events, like_topic

YEAR_10000 = 253_402_300_800  # in epoch seconds


def event_day(seconds: Column) -> Column:
    """The UTC date of a time in epoch seconds; null below 1 and from year 10000 on."""
    return F.when(seconds.between(1, YEAR_10000 - 1), F.date_add(
        F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int")))


def rising_recipes(messages: DataFrame, top: int = 10) -> DataFrame:
    """(week, rank, recipe_id, likes, rise) for the ``top`` risers of each week.

    Events belong to the week, from Monday on, of their own time, however
    late they arrive. A recipe's rise is its likes less those of the week
    before; only rises above 0 are listed, ties by likes, then by id.
    """
    decoded = decode_like_events(like_topic(messages).select("value"))
    weekly = decoded.where("NOT error").select(
        canonical_uuid(F.col("recipe_id")).alias("recipe_id"),
        F.trunc(event_day(F.col("event_timestamp")), "week").alias("week")).dropna().groupBy(
        "recipe_id", "week").agg(F.count("*").alias("likes"))
    own = Window.partitionBy("recipe_id").orderBy("week")
    before = F.when(F.lag("week").over(own) == F.date_sub("week", 7), F.lag("likes").over(own))
    risen = weekly.withColumn("rise", F.col("likes") - F.coalesce(before, F.lit(0))).where("rise > 0")
    # Tasks keep their own best first, so that no week is sorted as a whole.
    order = [F.desc("rise"), F.desc("likes"), "recipe_id"]
    place = F.row_number().over(Window.partitionBy("week").orderBy(*order))
    return risen.withColumn("rank", place).where(F.col("rank") <= top).select(
        "week", "rank", "recipe_id", "likes", "rise")
