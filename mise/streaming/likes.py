"""Like ingest as two streams over the request log: new likes, and like events.

Which pairs are stored is kept as keyed state. The stored likes table is a
second input of the stream: its first micro-batch reads the table once, and
later ones look up only the pairs they hold. Requests may arrive late: a
micro-batch that brings an earlier request of a pair writes the pair again,
and its last row counts. The likes table after the stream is the stored one
plus the last row of each pair under ``<out_root>/likes``; events go to
``<out_root>/events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mise import schemas
from mise.operators import likes
from mise.sources.tables import read_path
from mise.streaming.common import (BATCH_COLUMN, configure_streaming, read_batches,
                                   read_log_stream, write_batch)

EVENT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("retry_count", T.IntegerType()),
])


def liked_pairs(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Every (user_id, recipe_id) seen so far, and whether this micro-batch sets its time.

    ``stored`` and ``requests`` are streams. The request with the lowest seq
    gives a pair its time, so a micro-batch sets it when the pair isn't stored
    and that request came with the micro-batch. All rows of a micro-batch
    carry its one start time, which a replay repeats.
    """
    known = stored.select("user_id", "recipe_id", F.lit(None).cast("bigint").alias("seq"),
                          "created_at", F.lit(True).alias("stored"))
    asked = likes.validate_like_requests(requests).where("valid").select(
        "user_id", "recipe_id", "seq", "received_at", F.lit(False))
    seen = known.union(asked).withColumn("batch_time", F.current_timestamp())
    return seen.groupBy("user_id", "recipe_id").agg(
        F.min_by("created_at", "seq").alias("created_at"),
        (~F.bool_or("stored") & (F.min_by("batch_time", "seq") == F.max("batch_time"))
         ).alias("set"))


def start_new_likes(spark: SparkSession, requests_path: str, likes_path: str, out_root: str,
                    checkpoint: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Store each valid pair once, with the time of its first request."""
    configure_streaming(spark)
    pairs = liked_pairs(
        read_log_stream(spark, likes_path, schemas.RECIPE_LIKES),
        read_log_stream(spark, requests_path, schemas.REQUEST_LOG, max_files_per_trigger))

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("set").select(*schemas.RECIPE_LIKES.names), f"{out_root}/likes",
                    batch_id)

    writer = (pairs.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_like_events(spark: SparkSession, requests_path: str, out_root: str, checkpoint: str,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit one like event for every valid request, however often it is delivered."""
    configure_streaming(spark)
    requests = read_log_stream(spark, requests_path, schemas.REQUEST_LOG, max_files_per_trigger)
    writer = (likes.like_events(likes.valid_likes(requests)).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(f"{out_root}/events")


def stored_likes(spark: SparkSession, stored: DataFrame, out_root: str) -> DataFrame:
    """The likes table after the stream: the stored rows plus every new pair."""
    added = read_batches(spark, f"{out_root}/likes", schemas.RECIPE_LIKES)
    return stored.unionByName(added.groupBy("user_id", "recipe_id").agg(
        F.max_by("created_at", BATCH_COLUMN).alias("created_at")))


def emitted_events(spark: SparkSession, out_root: str) -> DataFrame:
    return read_path(spark, f"{out_root}/events", EVENT_SCHEMA)
