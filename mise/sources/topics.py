"""Topics: message streams in the shape of Spark's Kafka source, and their sinks.

In production a topic is read with ``format("kafka")`` (``subscribe`` and
``includeHeaders``) and written with the Kafka sink. Offline, and in tests,
a topic is a folder of parquet files holding the same columns
(``mise.schemas.TOPIC_RECORD``), read as a file stream; published messages go
to a folder split by topic. The format is a parameter of every job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.schemas import TOPIC_RECORD
from mise.sources.tables import stream_source

TOPIC_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value", "headers")
ENVELOPE_COLUMNS = ("topic", "key", "value", "headers")


def read_topic_stream(spark: SparkSession, source: str, topics: Sequence[str] | None,
                      fmt: str = "parquet", options: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of topic records of the given topics, or of all with None.

    ``fmt="kafka"``: ``source`` is the bootstrap server list. Otherwise
    ``source`` is a folder (or one file) of topic records in ``fmt``.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option(*(("subscribePattern", ".*") if topics is None
                            else ("subscribe", ",".join(topics))))
                  .option("includeHeaders", "true")
                  .option("startingOffsets", options.pop("startingOffsets", "earliest")))
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load().select(*TOPIC_COLUMNS)
    reader = spark.readStream.schema(TOPIC_RECORD).format(fmt)
    source, base = stream_source(spark, source)
    if base:
        reader = reader.option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    stream = reader.load(source)
    if topics is not None:
        stream = stream.filter(F.col("topic").isin(*topics))
    return stream.select(*TOPIC_COLUMNS)


def write_topics(df: DataFrame, target: str, fmt: str = "parquet",
                 options: dict | None = None) -> None:
    """Publish rows with topic, key, value and headers to the topic each names.

    Offline the folder is split by topic and only ever appended to, so
    equal envelopes stay separate messages.
    """
    if fmt == "kafka":
        writer = (df.select(*ENVELOPE_COLUMNS).write.format("kafka")
                  .option("kafka.bootstrap.servers", target))
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    df.write.mode("append").partitionBy("topic").format(fmt).save(target)
