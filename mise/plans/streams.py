"""Stream, sink and export jobs over a folder of tables.

Each streaming job runs its query over the table read as a stream until
everything available is processed, then restarts it once from the same
checkpoint (a restart must add nothing), and returns what the sinks hold.
All outputs and checkpoints go to a fresh folder under the session's
checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise import schemas
from mise.operators import delivery, search
from mise.operators.events import LIKE_TOPIC
from mise.plans.catalog import SOUP_SEARCH_SQL
from mise.plans.delivery import FAILURE_ROUTES_SQL, publish_once, releases
from mise.plans.sql_text import retry_count
from mise.session import configure, new_work_dir, target_dir
from mise.sources.tables import (append_table, read_path, read_table, table_path,
                                 write_table)
from mise.sources.topics import write_topics
from mise.streaming import likes as like_stream
from mise.streaming import popularity as popularity_stream
from mise.streaming import recipes as recipe_stream
from mise.streaming import topics as topic_stream
from mise.streaming.common import run_available

RELEASE_UNTIL = dt.datetime(2026, 6, 25, tzinfo=dt.timezone.utc)

TOPIC_SOURCE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("retry_count", T.LongType()),
])

OUTBOX_SCHEMA = T.StructType([
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("headers", schemas.HEADERS),
    T.StructField("retry_count", T.LongType()),
    T.StructField("delay_s", T.LongType()),
    T.StructField("due_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
])

EXPORT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("created_at", T.StringType()),
])


def _twice(start) -> None:
    """Run a stream to the end, then restart it from its checkpoint."""
    run_available(start())
    run_available(start())


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    work = new_work_dir(spark, "topic-source")
    source = table_path(data_dir, "like_messages")
    _twice(lambda: topic_stream.start_topic_source(
        spark, source, f"{work}/checkpoint", f"{work}/sink"))
    return read_path(spark, f"{work}/sink", TOPIC_SOURCE_SCHEMA)


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    work = new_work_dir(spark, "topic-archive")
    source = table_path(data_dir, "like_messages")
    _twice(lambda: topic_stream.start_topic_archive(
        spark, source, f"{work}/checkpoint", f"{work}/archive"))
    return read_path(spark, f"{work}/archive", schemas.TOPIC_RECORD).select(
        "topic", "partition", "offset", "timestamp", "key", "value", "headers")


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the routed failures to their topics and read the messages back."""
    failed = read_table(configure(spark), data_dir, "failed_deliveries")
    target = new_work_dir(spark, "topic-sink")
    write_topics(delivery.envelopes(delivery.route_failures(failed)), target)
    return read_path(spark, target, schemas.ENVELOPE).select("topic", "key", "value", "headers")


def table_append(spark: SparkSession, data_dir: str,
                 cuts: tuple = (dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),)) -> DataFrame:
    """Append the interaction log to a new table in batches split at ``cuts``.

    The table starts empty with its declared schema; rows with NULL times go
    in a batch of their own. Every append adds files and touches none.
    """
    log = read_table(configure(spark), data_dir, "interactions")
    target = new_work_dir(spark, "interactions")
    spark.createDataFrame([], schemas.INTERACTIONS).write.parquet(target)
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.col("created_at").isNotNull()
        if lo is not None:
            cond = cond & (F.col("created_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("created_at") < F.lit(hi))
        append_table(log.filter(cond), target)
    append_table(log.filter(F.col("created_at").isNull()), target)
    return read_path(spark, target, schemas.INTERACTIONS)


def stream_like_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store new likes and emit like events; return the likes table after the stream."""
    configure(spark)
    work = new_work_dir(spark, "like-ingest")
    source = table_path(data_dir, "like_requests")
    _twice(lambda: like_stream.start_new_likes(
        spark, source, table_path(data_dir, "recipe_likes"), f"{work}/out",
        f"{work}/checkpoint-likes"))
    _twice(lambda: like_stream.start_like_events(
        spark, source, f"{work}/out", f"{work}/checkpoint-events"))
    return like_stream.stored_likes(spark, read_table(spark, data_dir, "recipe_likes"),
                                    f"{work}/out")


def stream_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counting and the failure-routing queries; return the current totals."""
    configure(spark)
    work = new_work_dir(spark, "popularity")
    source = table_path(data_dir, "like_messages")
    stored = read_table(spark, data_dir, "recipe_popularity")
    _twice(lambda: popularity_stream.start_popularity_counts(
        spark, source, f"{work}/out", f"{work}/checkpoint-counts"))
    _twice(lambda: popularity_stream.start_route_failures(
        spark, source, f"{work}/outbox", f"{work}/checkpoint-routing"))
    totals = f"{work}/recipe_popularity"
    write_table(popularity_stream.current_popularity(spark, stored, f"{work}/out"), totals)
    return read_path(spark, totals, schemas.RECIPE_POPULARITY)


def stream_route_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    work = new_work_dir(spark, "route-failures")
    source = table_path(data_dir, "like_messages")
    _twice(lambda: popularity_stream.start_route_failures(
        spark, source, f"{work}/outbox", f"{work}/checkpoint"))
    return read_path(spark, f"{work}/outbox", OUTBOX_SCHEMA).select(
        "source_partition", "source_offset", "topic", "key", "value",
        "retry_count", "delay_s", "due_at")


RELEASED_SCHEMA = T.StructType([OUTBOX_SCHEMA[name] for name in (
    "source_partition", "source_offset", "topic", "key", "value", "retry_count", "due_at")])


def stream_release_retries(spark: SparkSession, data_dir: str, until: dt.datetime = RELEASE_UNTIL,
                           target: str | None = None) -> DataFrame:
    """Keep failed likes waiting in an outbox and publish those due by ``until``.

    The outbox is filled by a stream and, like its checkpoint and the record
    of releases, lives under ``target``: a later call takes in new messages
    and publishes what fell due since. Messages and record are committed
    together, so a crash neither repeats nor loses any. Returns every retry
    released so far.
    """
    configure(spark)
    work = target_dir(spark, target, "release-stream")
    _twice(lambda: popularity_stream.start_route_failures(
        spark, table_path(data_dir, "like_messages"), f"{work}/outbox", f"{work}/checkpoint"))

    publish_once(spark, read_path(spark, f"{work}/outbox", OUTBOX_SCHEMA)
                 .where((F.col("topic") == LIKE_TOPIC) & (F.col("due_at") <= F.lit(until)))
                 .join(releases(spark, work, RELEASED_SCHEMA),
                       ["source_partition", "source_offset"], "left_anti")
                 .select(*RELEASED_SCHEMA.names), work)
    return releases(spark, work, RELEASED_SCHEMA)


def stream_recipe_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    work = new_work_dir(spark, "recipe-ingest")
    stored = read_table(spark, data_dir, "ingredients")
    source = table_path(data_dir, "recipe_requests")
    _twice(lambda: recipe_stream.start_recipe_ingest(
        spark, source, stored, f"{work}/out", f"{work}/checkpoint"))
    return recipe_stream.ingest_outcomes(spark, f"{work}/out")


def rfc3339_utc(ts) -> F.Column:
    """RFC 3339 text in UTC ending in 'Z'; fraction only when non-zero, no trailing zeros."""
    text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(F.regexp_replace(text, r"\.?0+$", ""), F.lit("Z"))


def search_result_export(spark: SparkSession, data_dir: str, term: str = "soup",
                         max_budget: int = 2, max_prep_time: int = 30) -> DataFrame:
    """Write the search result as JSON lines in search order; read the lines back."""
    recipes = read_table(configure(spark), data_dir, "recipes")
    result = search.search_recipes(recipes, term, max_budget, max_prep_time)
    target = new_work_dir(spark, "search-export")
    (result.select("id", "title", rfc3339_utc(F.col("created_at")).alias("created_at"))
     .write.option("ignoreNullFields", "false").json(target))
    return spark.read.schema(EXPORT_SCHEMA).json(target)


# Reference SQL for the jobs above, over tables registered under their names.
LIKE_TOPIC_ENVELOPES_SQL = f"""
SELECT topic, partition, "offset", timestamp, key, value,
       {retry_count("headers")} AS retry_count
FROM like_messages WHERE topic = 'recipe-likes'
"""

ARCHIVED_MESSAGES_SQL = """
SELECT topic, partition, "offset", timestamp, key, value, headers
FROM like_messages WHERE topic IN ('recipe-likes', 'recipe-events-v1')
"""

PUBLISHED_ENVELOPES_SQL = f"""
SELECT destination AS topic, key, value,
       [struct_pack(key := 'x-retry-count', value := encode(CAST(retry_count AS VARCHAR)))]
         AS headers
FROM ({FAILURE_ROUTES_SQL})
"""

APPENDED_INTERACTIONS_SQL = "SELECT * FROM interactions"

EXPORTED_SEARCH_SQL = f"""
SELECT id, title,
       regexp_replace(strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'),
                      '\\.?0+$', '') || 'Z' AS created_at
FROM ({SOUP_SEARCH_SQL})
"""
