"""Place rows in shards by walking a weighted tree of regions, racks and shards.

At each level a row draws one number per child from a hash of its key; the
child with the smallest draw, divided by its weight, takes the row. A child
whose weight grows only wins rows, and one whose weight shrinks only loses
rows, so changes stay within the subtrees whose weights change.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


BASE_SHARDS = 40


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def tree(shards: int, base: int = BASE_SHARDS, racks: int = 2, per_rack: int = 5) -> list[Shard]:
    """A tree for ``shards`` equal shards.

    The first ``base`` fill regions of ``racks`` racks with ``per_rack``
    shards each. Every later shard opens a region of its own: it draws rows
    at the top of the tree and keeps all of them, so that one more shard
    moves rows into itself only.
    """
    full = -(-base // (racks * per_rack))
    return [Shard(s // (racks * per_rack), s // per_rack, s) if s < base
            else Shard(full + s - base, base + s, s) for s in range(shards)]


def _draw(key: Column, level: str, children: Column) -> Column:
    """The child with the smallest weighted draw: -ln(u) / weight, u from a hash."""

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["id"]), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["id"].alias("id"))

    return F.array_min(F.transform(children, draw))["id"]


def _children(weights: dict[int, float]) -> Column:
    return F.array(*[F.struct(F.lit(child).alias("id"), F.lit(float(weight)).alias("weight"))
                     for child, weight in sorted(weights.items())])


def _below(parent: Column, children: dict[int, dict[int, float]]) -> Column:
    """The children of ``parent``, looked up in the tree's level."""
    return F.element_at(F.create_map(*[
        x for node, weights in children.items() for x in (F.lit(node), _children(weights))]), parent)


def place(df: DataFrame, key: str, shards: list[Shard], name: str = "shard") -> DataFrame:
    """Add ``name``: the shard of each row. Equal keys, and null ones, stay together."""
    regions: dict[int, float] = {}
    racks: dict[int, dict[int, float]] = {}
    leaves: dict[int, dict[int, float]] = {}
    for s in shards:
        if s.weight <= 0:
            continue
        regions[s.region] = regions.get(s.region, 0) + s.weight
        rack = racks.setdefault(s.region, {})
        rack[s.rack] = rack.get(s.rack, 0) + s.weight
        leaves.setdefault(s.rack, {})[s.shard] = s.weight
    column = F.col(key)
    region = _draw(column, "region", _children(regions))
    rack = _draw(column, "rack", _below(region, racks))
    return df.withColumn(name, _draw(column, "shard", _below(rack, leaves)))


def number_slots(df: DataFrame, key: str, shard: str = "shard", bins: int = 1024,
                 name: str = "slot") -> DataFrame:
    """Add ``name``: gapless places from 0 within each shard.

    A shard's rows are numbered in ``bins`` hash bins, each after all rows of
    the bins before it, so no task holds a whole shard. ``bins`` should grow
    with the rows of a shard. Order within a bin is by key; equal keys are
    numbered in any order.
    """
    binned = df.withColumn("_bin", F.pmod(F.xxhash64(F.lit("bin"), *df.columns), F.lit(bins)))
    sizes = binned.groupBy(shard, "_bin").count()
    before = Window.partitionBy(shard).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_bin", F.coalesce(F.sum("count").over(before), F.lit(0))
                          .alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard, "_bin").orderBy(key)) - 1
    return (binned.withColumn("_within", within).join(starts, [shard, "_bin"])
            .withColumn(name, F.col("_start") + F.col("_within"))
            .select(*df.columns, name))
