"""Words, values of Arrow columns and written intermediate tables."""

from __future__ import annotations

import zipfile
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

import mise
from mise.session import new_work_dir


BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
                "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def words_of(text: str | None) -> list[bytes]:
    """The UTF-8 words between ASCII white space (space, tab, LF, VT, FF, CR)."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Python values one at a time, so that a batch of long texts isn't held twice."""
    return (value.as_py() for value in column)


def open_shared(path: str, write: bool = False) -> pa.NativeFile:
    """Open a file of a shared folder (local, HDFS, S3 or GCS) inside a task."""
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    store, name = FileSystem.from_uri(path)
    if not write:
        return store.open_input_file(name)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it from there.

    Later jobs then read the same rows however often executors are lost.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_workers(spark: SparkSession) -> None:
    """Keep the batches of Python workers small and send them this package.

    Batches of long texts would otherwise fill an executor's memory. The
    package is put in the shared checkpoint folder once per application, as
    workers may not find it installed or on their path.
    """
    for key, value in BATCH_LIMITS.items():
        spark.conf.set(key, value)
    context = spark.sparkContext
    if getattr(context, "_mise_shipped", False):
        return
    package = Path(mise.__file__).parent
    archive = f"{new_work_dir(spark, 'package')}/mise_package.zip"
    with open_shared(archive, write=True) as shared, zipfile.ZipFile(shared, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(archive)
    context._mise_shipped = True
