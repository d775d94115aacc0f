"""Failure routing jobs over the failed-delivery log."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise import schemas
from mise.functions.fence import materialize
from mise.functions.headers import retry_headers
from mise.operators import delivery
from mise.operators.popularity import merge_popularity, recipe_popularity
from mise.plans.sql_text import retry_count
from mise.session import configure, target_dir
from mise.sources.commits import commit_run, committed_runs
from mise.sources.tables import (current_table, finished_versions, path_exists, read_path,
                                 read_table, reserve_version, write_next_version, write_table)
from mise.sources.topics import write_topics

RELEASE_AS_OF = dt.datetime(2026, 6, 20, tzinfo=dt.timezone.utc)


def _failed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "failed_deliveries")


def route_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.route_failures(_failed(spark, data_dir))


def retry_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.retry_backoff(_failed(spark, data_dir))


def route_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.route_retries(_failed(spark, data_dir))


def route_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.route_dead_letters(_failed(spark, data_dir))


RELEASED_SCHEMA = T.StructType([
    T.StructField("source_topic", T.StringType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("retry_count", T.LongType()),
    T.StructField("due_at", T.TimestampType()),
])


def releases(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """What committed runs under ``target`` have published."""
    folders = [f"{target}/released/{run.folder.rpartition('/')[2]}"
               for run in committed_runs(spark, target)]
    return (spark.read.schema(schema).parquet(*folders) if folders
            else spark.createDataFrame([], schema))


def published_messages(spark: SparkSession, target: str) -> DataFrame:
    """The messages of committed runs under ``target``, with the topic each went to."""
    folders = [run.folder for run in committed_runs(spark, target)]
    parts = [read_path(spark, folder, schemas.ENVELOPE) for folder in folders]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schemas.ENVELOPE))


def publish_once(spark: SparkSession, due: DataFrame, target: str) -> DataFrame:
    """Publish retries and record their release in one step; returns them.

    Messages and record go to folders of this attempt and count from the
    moment it is committed. An attempt that stops before leaves nothing that
    ``releases`` or ``published_messages`` would read, so the next one
    publishes the same retries, once.
    """
    number = len(committed_runs(spark, target)) + 1
    attempt = f"attempt={uuid.uuid4().hex}"
    write_table(due, f"{target}/released/{attempt}")
    released = read_path(spark, f"{target}/released/{attempt}", due.schema)
    write_topics(released.select(
        "topic", "key", "value", retry_headers(F.col("retry_count")).alias("headers")),
        f"{target}/topics/{attempt}")
    commit_run(spark, target, number, f"{target}/topics/{attempt}")
    return released


def release_due_retries(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = RELEASE_AS_OF,
                        target: str | None = None) -> DataFrame:
    """Publish the retries due at ``as_of`` and return them.

    Topics and the record of releases live under ``target``, or in a new
    folder under the checkpoint root; a second run on one target returns no rows.
    """
    failed = _failed(spark, data_dir)
    target = target_dir(spark, target, "release-retries")
    return publish_once(spark, delivery.release_due_retries(
        failed, as_of, releases(spark, target, RELEASED_SCHEMA)), target)


RECOVERED_SCHEMA = T.StructType([
    *RELEASED_SCHEMA.fields[:3],
    T.StructField("outcome", T.StringType()),
    T.StructField("retry_count", T.LongType()),
    T.StructField("recipe_id", T.StringType()),
])


def recover_failed_likes(spark: SparkSession, data_dir: str,
                         target: str | None = None) -> DataFrame:
    """Work off the like messages still waiting after a failure.

    Those that the handler accepts are added to the popularity totals, the
    rest goes to the dead-letter topics. What was settled is written beside
    the version of the totals that counts it, and is valid only once that
    version is complete: a run that stopped half-way is done again as a
    whole (its dead letters may then be published twice), a finished one
    leaves nothing for the next.
    """
    target = target_dir(spark, target, "recovery")
    waiting = delivery.recover_likes(_failed(spark, data_dir))
    done = [f"{target}/settled_likes/version={n}"
            for n in finished_versions(spark, target, "recipe_popularity")]
    done = [path for path in done if path_exists(spark, path)]
    if done:
        waiting = waiting.join(spark.read.schema(RECOVERED_SCHEMA).parquet(*done),
                               list(delivery.SOURCE_KEY), "left_anti")
    settled = materialize(waiting)
    totals = current_table(spark, data_dir, "recipe_popularity", target)
    number = reserve_version(spark, target, "recipe_popularity")
    log = f"{target}/settled_likes/version={number}"
    write_table(settled.drop("key", "value"), log)
    write_topics(settled.where("outcome = 'dead_letter'").select(
        F.concat("source_topic", F.lit(delivery.DLQ_SUFFIX)).alias("topic"), "key", "value",
        retry_headers(F.col("retry_count")).alias("headers")), f"{target}/topics")
    counts = recipe_popularity(settled.where("outcome = 'counted'"))
    write_next_version(merge_popularity(totals, counts), target, "recipe_popularity", number)
    return read_path(spark, log, RECOVERED_SCHEMA)


def settle_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.settle_failures(_failed(spark, data_dir))


# Reference SQL for the jobs above, over tables registered under their names.
_ROUTED = f"""
WITH f AS (SELECT *, {retry_count("headers")} AS n FROM failed_deliveries)
SELECT source_topic, source_partition, source_offset, failed_at, key, value, n,
       CASE WHEN n < 3 THEN source_topic ELSE source_topic || '.dlq' END AS destination,
       CASE WHEN n < 3 THEN n + 1 ELSE n END AS retry_count,
       CASE WHEN n < 3 AND n + 1 >= 0 THEN (2 ** (n + 1))::BIGINT ELSE 0 END AS delay_s
FROM f
"""

FAILURE_ROUTES_SQL = f"""
SELECT source_topic, source_partition, source_offset, failed_at, destination, key, value,
       retry_count, delay_s, failed_at + to_seconds(delay_s) AS due_at
FROM ({_ROUTED})
"""

RETRY_DELAYS_SQL = f"""
SELECT source_topic, source_partition, source_offset, failed_at, retry_count AS next_count,
       delay_s, failed_at + to_seconds(delay_s) AS due_at
FROM ({_ROUTED}) WHERE n < 3
"""

RETRY_COPIES_SQL = f"""
SELECT source_topic, source_partition, source_offset, failed_at, destination AS topic,
       key, value, retry_count, failed_at + to_seconds(delay_s) AS due_at
FROM ({_ROUTED}) WHERE n < 3
"""

DEAD_LETTERS_SQL = f"""
SELECT source_topic, source_partition, source_offset, failed_at, destination AS topic,
       key, value, retry_count
FROM ({_ROUTED}) WHERE n >= 3
"""

_FIRST_FAILURES = """
SELECT source_topic, source_partition, source_offset,
       arg_min(struct_pack(failed_at := failed_at, key := key, value := value,
                           headers := headers), failed_at) AS first,
       bool_or(released_at IS NOT NULL) AS released
FROM failed_deliveries
GROUP BY source_topic, source_partition, source_offset
"""

DUE_RETRIES_SQL = f"""
WITH f AS (
  SELECT source_topic, source_partition, source_offset, released,
         first.failed_at AS failed_at, first.key AS key, first.value AS value,
         {retry_count("first.headers")} AS n
  FROM ({_FIRST_FAILURES}))
SELECT source_topic, source_partition, source_offset, source_topic AS topic, key, value,
       n + 1 AS retry_count,
       failed_at + to_seconds(CASE WHEN n + 1 >= 0 THEN (2 ** (n + 1))::BIGINT ELSE 0 END)
         AS due_at
FROM f
WHERE n < 3 AND NOT released
  AND failed_at + to_seconds(CASE WHEN n + 1 >= 0 THEN (2 ** (n + 1))::BIGINT ELSE 0 END)
      <= TIMESTAMPTZ '2026-06-20 00:00:00+00'
"""

SETTLED_FAILURES_SQL = f"""
WITH f AS (
  SELECT source_topic, source_partition, source_offset, first.failed_at AS failed_at,
         {retry_count("first.headers")} AS n
  FROM ({_FIRST_FAILURES})),
d AS (
  SELECT *, CASE WHEN n >= 3 THEN 0 ELSE 3 - n END AS retries,
         CASE WHEN n >= 3 THEN 0
              ELSE (SELECT coalesce(sum(CASE WHEN c >= 0 THEN (2 ** c)::BIGINT ELSE 0 END), 0)
                    FROM range(greatest(n + 1, -64), 4) t(c)) END AS total_delay_s
  FROM f)
SELECT source_topic, source_partition, source_offset, retries, total_delay_s,
       source_topic || '.dlq' AS dead_letter_topic,
       failed_at + to_seconds(total_delay_s) AS settled_at
FROM d
"""
