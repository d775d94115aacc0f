"""Shared pieces of the streaming jobs: sources, state store, batch folders."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mise.session import configure
from mise.sources.tables import complete_folders, stream_source

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
# De-duplication and count state grow with the keys seen; RocksDB keeps it
# off the JVM heap and checkpoints it incrementally.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_COLUMN = "batch_id"


def configure_streaming(spark: SparkSession) -> SparkSession:
    """Job settings plus the RocksDB state store unless one is chosen already."""
    configure(spark)
    if spark.conf.get(STATE_STORE_KEY, None) in (None, ""):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
    return spark


def read_log_stream(spark: SparkSession, path: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A request log folder (or file) of parquet, read as a stream."""
    reader = spark.readStream.schema(schema)
    path, base = stream_source(spark, path)
    if base:
        reader = reader.option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to finish; raise on failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def attempt_folder(root: str, batch_id: int) -> str:
    """A new folder for one attempt at writing a micro-batch."""
    return f"{root}/{BATCH_COLUMN}={batch_id}/attempt={uuid.uuid4().hex}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one attempt at a micro-batch.

    Spark runs a micro-batch again after a crash before its commit. Each run
    executes the batch's plan, so that its state is complete, and writes a
    folder of its own; readers take one finished attempt of each batch.
    """
    df.write.parquet(attempt_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """Rows of all finished micro-batches (optionally only those before one)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    chosen: dict[int, str] = {}
    for folder in complete_folders(spark, f"{root}/{BATCH_COLUMN}=*/attempt=*"):
        batch_id = int(re.search(rf"{BATCH_COLUMN}=(\d+)/attempt=", folder)[1])
        if before is None or batch_id < before:
            chosen.setdefault(batch_id, folder)
    if not chosen:
        return spark.createDataFrame([], full)
    return (spark.read.schema(full).option("basePath", root).parquet(*chosen.values())
            .select(*full.fieldNames()))
