"""1-based positions in a total order, computed without one big task.

``row_number()`` over a window with no partition (or one huge partition)
moves every row into a single task. Instead, the rows are range-partitioned
and sorted inside each partition, every row gets its index inside its
partition from ``monotonically_increasing_id``, and the start offset of
every partition comes from a table of per-partition counts. That table has
at most one row per (range partition, group), so its size is bounded by the
partition count plus the number of groups.

The sorted, tagged rows are written once with a reliable ``checkpoint()``
into the shared checkpoint folder: the counts and the rows then read the
same partitions (a second evaluation could sample other range bounds), and
a lost executor only costs a re-read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.session import checkpoint_root

# monotonically_increasing_id keeps the partition index in the upper 31 bits
# and the record number inside the partition in the lower 33 bits.
_LOCAL_BITS = 33
# Upper bound on range partitions, which also bounds the broadcast offsets.
MAX_RANGE_PARTITIONS = 100_000


def range_partitions(df: DataFrame, size_bytes: int | None = None) -> int:
    """Range partition count: the shuffle setting, or more for a large input.

    The input size (``size_bytes``, else the optimizer's estimate) divided by
    the advisory partition size (the size adaptive execution aims for) keeps
    each sorted partition near that size; an explicit count is never
    re-split by adaptive execution.
    """
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    jvm = spark.sparkContext._jvm
    advisory = jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"))
    if size_bytes is None:
        size_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    wanted = -(-size_bytes // max(int(advisory), 1))
    return max(base, min(wanted, MAX_RANGE_PARTITIONS))


# Spark's default sizes of common column types, in bytes.
_WIDTHS = {T.StringType: 20, T.LongType: 8, T.IntegerType: 4, T.DoubleType: 8,
           T.TimestampType: 8, T.BooleanType: 1, T.BinaryType: 100}


def counted_size(df: DataFrame) -> int:
    """Row count times row width, for inputs whose size the optimizer can't estimate.

    An example is one row per (request, matching recipe). The width sums
    Spark's default sizes of the schema's columns.
    """
    return df.count() * (8 + sum(_WIDTHS.get(type(f.dataType), 16) for f in df.schema.fields))


def newest_first_order() -> tuple[Column, Column]:
    """created_at descending with NULL first, ties by id in byte order."""
    return (F.desc_nulls_first("created_at"), F.asc("id"))


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                   group_cols: Sequence[str] = (), measure: bool = False) -> DataFrame:
    """Add ``name``: the 1-based place of each row within its group.

    ``order`` must be a total order within each group (end with a unique
    key), so that the positions are deterministic. Without groups the result
    is sorted: the written partitions are in order and only get the broadcast
    offsets added. Runs one job to write the sorted rows to the checkpoint
    folder. With ``measure`` the input is counted first, and the range
    partitions are sized from its real size instead of the estimate.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    group_cols = list(group_cols)
    keys = [F.asc_nulls_first(c) for c in group_cols] + list(order)
    partitions = range_partitions(df, counted_size(df) if measure else None)
    tagged = (df.repartitionByRange(partitions, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
              .checkpoint(eager=True))

    runs = (tagged.groupBy("_part", *group_cols)
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")))
    if group_cols:
        before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)
    else:
        before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        "_part", *group_cols, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if not group_cols:
        # One row per range partition: at most MAX_RANGE_PARTITIONS rows.
        offsets = F.broadcast(offsets)

    joined = tagged.join(offsets, on=["_part", *group_cols], how="inner")
    position = F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(1)
    return (joined.withColumn(name, position.cast("bigint"))
            .drop("_mid", "_part", "_local", "_first", "_offset"))
