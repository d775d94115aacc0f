"""Topic streams: the like topic as envelopes, and an archive of every message."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mise.functions.headers import retry_count
from mise.operators.events import LIKE_TOPIC
from mise.sources.topics import TOPIC_COLUMNS, read_topic_stream
from mise.streaming.common import configure_streaming


def start_topic_source(spark: SparkSession, source: str, checkpoint: str, sink: str,
                       fmt: str = "parquet", topics: Sequence[str] = (LIKE_TOPIC,),
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Envelopes of the like topic with their retry count, written once each.

    The checkpoint keeps the source position; the file sink's log commits
    each micro-batch once, so stops and restarts neither lose nor repeat a
    message.
    """
    configure_streaming(spark)
    stream = read_topic_stream(spark, source, topics, fmt,
                               max_files_per_trigger=max_files_per_trigger)
    out = stream.select("topic", "partition", "offset", "timestamp", "key", "value",
                        retry_count(F.col("headers")).alias("retry_count"))
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def start_topic_archive(spark: SparkSession, source: str, checkpoint: str, sink: str,
                        fmt: str = "parquet", topics: Sequence[str] | None = None,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Every message of the source's topics, unchanged, in a folder split by topic."""
    configure_streaming(spark)
    stream = read_topic_stream(spark, source, topics, fmt,
                               max_files_per_trigger=max_files_per_trigger)
    writer = (stream.select(*TOPIC_COLUMNS).writeStream.format("parquet")
              .partitionBy("topic").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)
