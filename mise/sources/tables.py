"""Tables stored as parquet under a root folder, one ``<name>.parquet`` each."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mise.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a table with its declared schema; nothing is inferred."""
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(root, name))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``partitions`` tasks when the scan yields fewer.

    JSON decoding costs CPU per row. A large input already arrives in many
    splits and is left as it is; one in a few files or row groups would be
    decoded by one or two tasks, so it is dealt round-robin over the cores.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target)


def read_path(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows as new files; files already in the folder stay untouched."""
    df.write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a new table version to a folder that must not exist yet.

    Jobs never overwrite a folder that their own plan reads: a rewritten
    table always goes to a new version folder.
    """
    df.write.mode("errorifexists").parquet(path)


def write_lookup_table(df: DataFrame, path: str, keys: Sequence[str],
                       rows_per_group: int = 1_000_000) -> None:
    """Write a new table version that is read by a few values of ``keys`` at a time.

    Rows are laid out by the first key; each row group has a Bloom filter of
    every key, so that a lookup by any of them reads few groups.
    """
    writer = df.repartitionByRange(keys[0]).sortWithinPartitions(keys[0]).write
    for key in keys:
        writer = (writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
                  .option(f"parquet.bloom.filter.expected.ndv#{key}", str(rows_per_group)))
    writer.option("parquet.block.row.count.limit", str(rows_per_group)).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose write finished, in name order."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(conf).globStatus(marker)
    return sorted(str(s.getPath().getParent()) for s in found or [])


def _versions(spark: SparkSession, target: str, name: str) -> list[tuple[int, str]]:
    folders = complete_folders(spark, f"{target}/{name}/version=*")
    return sorted((int(re.search(r"version=(\d+)$", f)[1]), f) for f in folders)


def _additions(spark: SparkSession, target: str, name: str) -> str:
    """The folder of rows appended to a table's newest version (0: the stored table)."""
    return f"{target}/{name}/added-to={max(finished_versions(spark, target, name), default=0)}"


def current_table(spark: SparkSession, root: str, name: str, target: str | None) -> DataFrame:
    """A table as earlier runs left it under ``target``.

    That is its newest version there, or else the stored table under
    ``root``, with the rows appended to it since.
    """
    versions = _versions(spark, target, name) if target else []
    table = (read_path(spark, versions[-1][1], TABLES[name]) if versions
             else read_table(spark, root, name))
    if target and path_exists(spark, _additions(spark, target, name)):
        table = table.unionByName(read_path(spark, _additions(spark, target, name), TABLES[name]))
    return table


def append_rows(df: DataFrame, target: str, name: str) -> None:
    """Append rows to the newest version of a table under ``target``."""
    append_table(df.select(*TABLES[name].names), _additions(df.sparkSession, target, name))


def reserve_version(spark: SparkSession, target: str, name: str) -> int:
    """Take the next version number of a table by making its empty folder."""
    versions = _versions(spark, target, name)
    number = versions[-1][0] + 1 if versions else 1
    while path_exists(spark, f"{target}/{name}/version={number}"):
        number += 1  # left by a write that didn't finish
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/{name}/version={number}")
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return number


def write_next_version(df: DataFrame, target: str, name: str,
                       number: int | None = None) -> DataFrame:
    """Write a table's next version under ``target`` and read it back.

    ``number`` is a version reserved before. Earlier versions stay; a version
    whose write didn't finish is never read. One writer at a time.
    """
    spark = df.sparkSession
    path = f"{target}/{name}/version={number or reserve_version(spark, target, name)}"
    append_table(df, path)
    return read_path(spark, path, TABLES[name])


def finished_versions(spark: SparkSession, target: str, name: str) -> list[int]:
    return [number for number, _ in _versions(spark, target, name)]


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(path to load, base path) for a file stream over a folder or one file.

    A file stream takes a folder. For a single file the path is turned into
    a glob that matches only that file, with its folder as base path (the
    stream source sets a plain path itself as base path, which must be a
    folder).
    """
    stripped = path.rstrip("/")
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stripped)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(place) and store.getFileStatus(place).isFile():
        folder, _, name = stripped.rpartition("/")
        return f"{folder}/[{name[0]}]{name[1:]}", folder
    return path, None


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def read_jdbc_table(spark: SparkSession, url: str, name: str,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None, properties: dict | None = None,
                    schema: T.StructType | None = None) -> DataFrame:
    """Read a relational table over JDBC with its declared column types.

    With ``partition_column`` (numeric, date or timestamp) and bounds, the
    read is split into ``num_partitions`` range queries that run in
    parallel; filters and column pruning are sent to the database.
    """
    schema = schema or TABLES[name]
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", name)
              .option("customSchema", _ddl(schema)))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*schema.fieldNames())


def append_jdbc_table(df: DataFrame, url: str, name: str,
                      properties: dict | None = None, batch_size: int = 10000) -> None:
    """Append rows to a relational table over JDBC, in batched inserts per task."""
    writer = (df.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", name).option("batchsize", str(batch_size)))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
