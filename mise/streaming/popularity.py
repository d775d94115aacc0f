"""Popularity kept current from the like topic, and failed messages routed.

Two queries read the like topic:

- counting: decoded messages with an accepted recipe id are counted per
  canonical recipe id by a stateful streaming aggregate in update mode; each
  micro-batch writes the running counts it changed to ``counts/batch_id=B``.
  The current totals are the stored totals plus the latest running count of
  each recipe. ``snapshot_running_counts`` folds the committed micro-batch
  folders into one snapshot, so that readers need only the newest snapshot
  and the micro-batches after it.
- routing: every message the handler fails is written once, through the
  file sink, to an outbox split by destination topic: retries with their
  raised count and due time, dead letters unchanged.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mise import schemas
from mise.functions.headers import retry_headers
from mise.operators.delivery import route
from mise.operators.events import LIKE_TOPIC, handle_like_events
from mise.operators.popularity import merge_popularity
from mise.sources.topics import read_topic_stream
from mise.sources.tables import complete_folders, read_path, write_table
from mise.streaming.common import BATCH_COLUMN, configure_streaming, read_batches, write_batch

COUNTS = "counts"
SNAPSHOTS = "snapshots"
# Every this many micro-batches the running counts are folded into a snapshot.
SNAPSHOT_EVERY = 100
SNAPSHOT_COLUMN = "upto"
COUNT_SCHEMA = schemas.RECIPE_POPULARITY


def start_popularity_counts(spark: SparkSession, source: str, out_root: str,
                            checkpoint: str, fmt: str = "parquet",
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    configure_streaming(spark)
    handled = handle_like_events(read_topic_stream(
        spark, source, [LIKE_TOPIC], fmt, max_files_per_trigger=max_files_per_trigger))
    counts = (handled.filter(~F.col("failed"))
              .groupBy(F.col("canonical_recipe_id").alias("recipe_id"))
              .agg(F.count(F.lit(1)).alias("like_count")))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_root}/{COUNTS}", batch_id)
        if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
            snapshot_running_counts(spark, out_root)

    writer = (counts.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _newest_snapshot(spark: SparkSession, out_root: str) -> tuple[int, str] | None:
    """The last batch id and the folder of the newest snapshot that was written in full."""
    folders = complete_folders(spark, f"{out_root}/{SNAPSHOTS}/{SNAPSHOT_COLUMN}=*/attempt=*")
    return max(((int(re.search(rf"{SNAPSHOT_COLUMN}=(\d+)/", f)[1]), f) for f in folders),
               default=None)


def latest_running_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """(recipe_id, like_count, batch_id): each recipe's latest running count.

    Reads the newest snapshot and only the micro-batches committed after it.
    """
    newest = _newest_snapshot(spark, out_root)
    running = read_batches(spark, f"{out_root}/{COUNTS}", COUNT_SCHEMA)
    if newest is not None:
        upto, folder = newest
        snap = read_path(spark, folder, COUNT_SCHEMA).withColumn(
            BATCH_COLUMN, F.lit(upto).cast("bigint"))
        running = snap.unionByName(running.filter(F.col(BATCH_COLUMN) > upto))
    return running.groupBy("recipe_id").agg(
        F.max_by("like_count", BATCH_COLUMN).alias("like_count"),
        F.max(BATCH_COLUMN).alias(BATCH_COLUMN))


def snapshot_running_counts(spark: SparkSession, out_root: str) -> int | None:
    """Fold every committed micro-batch into a snapshot; return its last batch id.

    Each attempt writes a folder of its own, and readers take finished ones
    only. A crash on the way leaves the micro-batches and the earlier
    snapshots to count with.
    """
    latest = latest_running_counts(spark, out_root)
    upto = latest.agg(F.max(BATCH_COLUMN)).first()[0]
    newest = _newest_snapshot(spark, out_root)
    if upto is not None and (newest is None or newest[0] < upto):
        write_table(latest.select("recipe_id", "like_count"),
                    f"{out_root}/{SNAPSHOTS}/{SNAPSHOT_COLUMN}={upto}/attempt={uuid.uuid4().hex}")
    return upto


def current_popularity(spark: SparkSession, stored: DataFrame, out_root: str) -> DataFrame:
    """Stored totals plus the latest running count of every counted recipe."""
    latest = latest_running_counts(spark, out_root).select("recipe_id", "like_count")
    return merge_popularity(stored, latest)


def start_route_failures(spark: SparkSession, source: str, outbox: str, checkpoint: str,
                         fmt: str = "parquet", available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Re-publish or dead-letter every message the like handler fails, once each."""
    configure_streaming(spark)
    handled = handle_like_events(read_topic_stream(
        spark, source, [LIKE_TOPIC], fmt, max_files_per_trigger=max_files_per_trigger))
    failed = handled.filter(F.col("failed")).select(
        "topic", "partition", "offset", "timestamp", "key", "value", "headers")
    routed = route(failed, "topic", "timestamp")
    out = routed.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("destination").alias("topic"),
        "key", "value",
        retry_headers(F.col("retry_count")).alias("headers"),
        "retry_count", "delay_s", "due_at")
    writer = (out.writeStream.format("parquet").partitionBy("topic")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(outbox)
