"""Failure routing: retry with back-off, then the dead-letter topic.

A failed message whose incoming retry count n (from its headers) is below
three goes back to its topic with count n + 1 after 2^(n+1) seconds (no
delay when n + 1 is negative); with three or more it goes, unchanged, to
``<topic>.dlq``. Every failure is routed, malformed payloads included, and
exactly one copy is published per failure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.functions.headers import retry_count, retry_headers
from mise.functions.numbers import LONG_MAX
from mise.functions.uuids import canonical_uuid
from mise.operators.events import decode_like_events

MAX_RETRIES = 3
DLQ_SUFFIX = ".dlq"
SOURCE_KEY = ("source_topic", "source_partition", "source_offset")


def backoff_seconds(next_count: Column) -> Column:
    """2^next_count seconds, or 0 when next_count is negative."""
    return F.when(next_count < 0, F.lit(0).cast("bigint")).otherwise(
        F.pow(F.lit(2.0), next_count).cast("bigint"))


def add_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, ts)


def route(df: DataFrame, topic_col: str, time_col: str) -> DataFrame:
    """Add n, destination, retry_count, delay_s and due_at to failed messages."""
    n = retry_count(F.col("headers"))
    with_n = df.withColumn("n", n)
    retry = F.col("n") < MAX_RETRIES
    delay = F.when(retry, backoff_seconds(F.col("n") + 1)).otherwise(F.lit(0).cast("bigint"))
    return with_n.select(
        "*",
        F.when(retry, F.col(topic_col))
        .otherwise(F.concat(F.col(topic_col), F.lit(DLQ_SUFFIX))).alias("destination"),
        F.when(retry, F.col("n") + 1).otherwise(F.col("n")).alias("retry_count"),
        delay.alias("delay_s"),
        add_seconds(F.col(time_col), delay).alias("due_at"))


def route_failures(failed: DataFrame) -> DataFrame:
    return route(failed, "source_topic", "failed_at").select(
        *SOURCE_KEY, "failed_at", "destination", "key", "value",
        "retry_count", "delay_s", "due_at")


def retry_backoff(failed: DataFrame) -> DataFrame:
    routed = route(failed, "source_topic", "failed_at").filter(F.col("n") < MAX_RETRIES)
    return routed.select(*SOURCE_KEY, "failed_at",
                         F.col("retry_count").alias("next_count"), "delay_s", "due_at")


def route_retries(failed: DataFrame) -> DataFrame:
    routed = route(failed, "source_topic", "failed_at").filter(F.col("n") < MAX_RETRIES)
    return routed.select(*SOURCE_KEY, "failed_at", F.col("destination").alias("topic"),
                         "key", "value", "retry_count", "due_at")


def route_dead_letters(failed: DataFrame) -> DataFrame:
    routed = route(failed, "source_topic", "failed_at").filter(F.col("n") >= MAX_RETRIES)
    return routed.select(*SOURCE_KEY, "failed_at", F.col("destination").alias("topic"),
                         "key", "value", "retry_count")


def envelopes(routed: DataFrame) -> DataFrame:
    """Outgoing messages: the destination topic, key, value and one retry header."""
    return routed.select(
        F.col("destination").alias("topic"), "key", "value",
        retry_headers(F.col("retry_count")).alias("headers"))


def first_failures(failed: DataFrame) -> DataFrame:
    """The earliest failure row of each source message, and whether any was released.

    ``min`` over a struct led by failed_at picks the earliest row whole;
    the aggregate runs partially before its shuffle on the source key.
    """
    cols = ["failed_at", "key", "value", "headers", "error"]
    agg = failed.groupBy(*SOURCE_KEY).agg(
        F.min(F.struct(*cols)).alias("first"),
        F.max(F.col("released_at").isNotNull()).alias("released"))
    return agg.select(*SOURCE_KEY, *[F.col(f"first.{c}").alias(c) for c in cols], "released")


def release_due_retries(failed: DataFrame, as_of: dt.datetime,
                        release_log: DataFrame | None = None) -> DataFrame:
    """Retries due by ``as_of`` that no earlier run has released.

    A source message is released when its log rows carry a release time or
    when ``release_log`` (source key columns) names it.
    """
    first = route(first_failures(failed), "source_topic", "failed_at")
    due = (first.filter((F.col("n") < MAX_RETRIES) & ~F.col("released"))
           .filter(F.col("due_at") <= F.lit(as_of)))
    if release_log is not None:
        due = due.join(release_log.select(*SOURCE_KEY), on=list(SOURCE_KEY), how="left_anti")
    return due.select(*SOURCE_KEY, F.col("destination").alias("topic"), "key", "value",
                      "retry_count", "due_at")


def recover_likes(failed: DataFrame) -> DataFrame:
    """Retry every like message still waiting with the like handler.

    The earliest failure of a message decides (ties: fewest retries, then the
    smallest value). Messages below the retry limit are handled once more and
    either count for their recipe or, as malformed ones never succeed, end as
    dead letters. Keeps key and value for publishing.
    """
    counted = failed.select(*SOURCE_KEY, "failed_at", retry_count(F.col("headers")).alias("n"),
                            "value", "key", "released_at")
    waiting = counted.groupBy(*SOURCE_KEY).agg(
        F.min(F.struct("failed_at", "n", "value", "key")).alias("first"),
        F.max(F.col("released_at").isNotNull()).alias("released")).where("NOT released")
    handled = decode_like_events(waiting.select(*SOURCE_KEY, "first.n", "first.value", "first.key"))
    recipe = canonical_uuid(F.col("recipe_id"))
    success = (F.col("n") < MAX_RETRIES) & ~F.col("error") & recipe.isNotNull()
    return handled.select(
        *SOURCE_KEY, F.when(success, "counted").otherwise("dead_letter").alias("outcome"),
        F.when(success, F.col("n") + 1).otherwise(F.greatest("n", F.lit(MAX_RETRIES)))
        .cast("bigint").alias("retry_count"),
        F.when(success, recipe).alias("recipe_id"), "key", "value")


def settle_failures(failed: DataFrame) -> DataFrame:
    """Where each failed message ends when every retry fails again.

    Starting from n, the message is re-published with n+1, n+2, ... up to 3,
    then dead-lettered. The delays sum to 2^4 - 2^max(n+1, 0) seconds, since
    each re-publication with count c waits 2^c seconds (0 for c < 0). More
    retries than a long can hold are given as the largest long.
    """
    first = first_failures(failed).withColumn("n", retry_count(F.col("headers")))
    retries = F.when(F.col("n") >= MAX_RETRIES, F.lit(0).cast("bigint")).otherwise(
        F.coalesce(F.try_subtract(F.lit(MAX_RETRIES).cast("bigint"), F.col("n")), F.lit(LONG_MAX)))
    total_delay = F.when(F.col("n") >= MAX_RETRIES, F.lit(0).cast("bigint")).otherwise(
        backoff_seconds(F.lit(MAX_RETRIES + 1)) - backoff_seconds(
            F.greatest(F.col("n") + 1, F.lit(0))))
    return first.select(
        *SOURCE_KEY,
        retries.alias("retries"),
        total_delay.alias("total_delay_s"),
        F.concat(F.col("source_topic"), F.lit(DLQ_SUFFIX)).alias("dead_letter_topic"),
        add_seconds(F.col("failed_at"), total_delay).alias("settled_at"))
