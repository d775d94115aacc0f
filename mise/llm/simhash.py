"""SimHash near-duplicates, found through blocks of equal fingerprint bits.

Every text gets a 64-bit fingerprint of its word shingles. Two fingerprints
that differ in few bits agree on most of their 16-bit blocks (the pigeonhole
principle), so candidates come from an equality join on blocks and are then
verified by their Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.llm.common import values, words_of, written
from mise.llm.components import connected_components

SEED = 42
# Shingles whose bits are counted at once; bounds memory on very long texts.
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the lower-cased (A-Z) text; 0 without words."""
    words = words_of(text)
    if not words:
        return 0
    words = b" ".join(words).lower().split(b" ")
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i:i + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed bigint; null texts give 0."""

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.fromiter((fingerprint(t, shingle_words) for t in values(texts)),
                                np.uint64, len(texts))
            yield pa.array(found.view(np.int64))

    return F.arrow_udf(fingerprints, "bigint")(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, max_bits: int = 2, crowd: int = 64) -> DataFrame:
    """Links (a, b) that connect all distinct ``print`` values at most ``max_bits`` apart.

    Fingerprints are split into ``max_bits + 2`` blocks; close ones agree on
    two of them at least, and those 32 bits are the join key. Keys shared by
    up to ``crowd`` fingerprints are joined pair by pair and verified. In a
    larger crowd pairs would grow with its square, so its members are linked
    through the values one flipped bit away instead: two fingerprints are
    within two bits exactly when they share such a value, and each value
    links its members to the smallest of them. Both ways lose no link.
    """
    if max_bits != 2:
        raise ValueError("links are defined for fingerprints up to 2 bits apart")
    width = 64 // (max_bits + 2)
    blocks = [((1 << width) - 1) << (i * width) for i in range(max_bits + 2)]
    masks = [_signed(a | b) for a, b in combinations(blocks, 2)]
    keyed = written(prints.select("print").distinct().select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("blocks"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("key")).select("print", "key.*"), "blocks")
    shared = keyed.groupBy("blocks", "bits").count().where("count > 1")
    members = keyed.join(shared, ["blocks", "bits"])

    few = members.where(F.col("count") <= crowd)
    pairs = (few.select("blocks", "bits", F.col("print").alias("a"))
             .join(few.select("blocks", "bits", F.col("print").alias("b")), ["blocks", "bits"])
             .where("a < b").where(
                 F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
             .select("a", "b"))

    many = members.where(F.col("count") > crowd).select("print").distinct()
    flips = F.array(F.col("print"), *[
        F.col("print").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)])
    nearby = many.select("print", F.explode(flips).alias("value"))
    hubs = nearby.groupBy("value").agg(F.min("print").alias("a"), F.count("*").alias("n"))
    through = (nearby.join(hubs.where("n > 1"), "value")
               .where("a < print").select("a", F.col("print").alias("b")))
    return pairs.union(through).distinct()


def near_duplicates(docs: DataFrame, max_bits: int = 2, shingle_words: int = 3) -> DataFrame:
    """``docs`` (doc_id, text, others) with ``print`` and ``component_id`` for ``text``.

    The component is the smallest doc_id reachable over links between
    fingerprints at most ``max_bits`` apart. Texts without words share
    fingerprint 0. Repeated rows each stay; null ids never name a component.
    """
    marked = written(docs.withColumn("print", simhash(F.col("text"), shingle_words)).drop("text"),
                     "fingerprints")
    first = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    linked = connected_components(near_links(first, max_bits))
    rooted = first.join(linked.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("print", "component_id")
    return marked.join(named, "print").select(*marked.columns, "component_id")
