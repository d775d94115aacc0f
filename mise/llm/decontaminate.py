"""Find benchmark passages in training texts, tolerating changed words.

Spaced seeds are fixed masks over a window of words: the words at a mask's
open places are hashed, those at its gaps are ignored. A passage with single
words replaced still agrees with the benchmark under some mask near every
change. Windows of both sides are joined on their hashes; around every hit
the two texts are then compared word by word. Items shorter than a mask are
joined on a hash of all their words and must stand in the text unchanged.

The benchmark may be of any size. Its hashes are a table, and tasks that scan
texts hold only a Bloom filter of them, at most 16 MB large, which keeps clean
texts out of the joins.

With 12 words or more, a single changed word never hides an item; with 15 or
more, two never do.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.llm.common import values, written

# Places marked 1 are hashed, places marked 0 are ignored.
MASKS = ("11101100101", "11001011101", "10110111001")
SPAN = len(MASKS[0])
# Characters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf"
                       "\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_MIX = 0x9E3779B97F4A7C15
_WORD_CACHE = 1 << 17
# The Bloom filter: bits for each benchmark hash, the most bits (as a power of two), and where
# in a hash its three places start.
_BITS_PER_SEED = 256
_MOST_BITS = 27
_FIELDS = (0, 18, 36)

# Upper case letters become lower case, other ASCII than letters and digits a space.
_PLAIN = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c > 127 else 32
               for c in range(256))


class OverlapRules(NamedTuple):
    """What counts as a leaked passage."""

    min_words: int = 13           # equal words an overlap needs
    min_share: float = 0.6        # or this share of a shorter item's words
    max_changed: float = 0.25     # changed words in the overlap, as a share


class _Words(dict):
    """64-bit hashes of words, kept while they are few enough."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORD_CACHE:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def word_hashes(text: str | None, cache: dict) -> np.ndarray:
    """A hash for each word; characters of scripts without spaces are words of their own."""
    text = text or ""
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    words = text.lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    return np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each window as long as the mask, over the mask's open places."""
    n = len(words) - len(mask) + 1
    rolled = np.full(max(n, 0), int(mask, 2), np.uint64)
    if n > 0:
        for place, mark in enumerate(mask):
            if mark == "1":
                rolled *= np.uint64(_MIX)
                rolled += words[place:place + n]
        rolled ^= rolled >> np.uint64(29)
        rolled *= np.uint64(0xBF58476D1CE4E5B9)
    return rolled


def _masks(lengths: Iterable[int]) -> list[str]:
    """The masks that find items of the given lengths."""
    short = sorted({n for n in lengths if 0 < n < SPAN})
    return [*MASKS, *("1" * n for n in short)]


_SEED = pa.struct([("hash", pa.int64()), ("place", pa.int32())])


def _seeds(hashes: list[np.ndarray], places: list[np.ndarray]) -> list[dict]:
    return [{"hash": h, "place": p} for found, at in zip(hashes, places, strict=True)
            for h, p in zip(found.view(np.int64).tolist(), at.tolist(), strict=True)]


def _item_seeds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    cache = _Words()
    for texts in batches:
        out = []
        for text in values(texts):
            words = word_hashes(text, cache)
            masks = MASKS if len(words) >= SPAN else _masks([len(words)])[len(MASKS):]
            found = [seed_hashes(words, mask) for mask in masks]
            out.append({"words": words.tobytes(),
                        "seeds": _seeds(found, [np.arange(len(x)) for x in found])})
        yield pa.array(out, pa.struct([("words", pa.binary()), ("seeds", pa.list_(_SEED))]))


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the seeds' hashes, as bytes whose number is a power of two."""
    width = min(_MOST_BITS, max(16, (seeds.count() * _BITS_PER_SEED).bit_length()))
    bit = F.explode(F.array(*[F.shiftrightunsigned("hash", start).bitwiseAND((1 << width) - 1) + 1
                              for start in _FIELDS]))
    parts = seeds.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    found = np.zeros(1 << (width - 3), np.uint8)
    for row in parts.toLocalIterator():
        start = (row.part - 1) * len(row.bits)
        found[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return found


def _in_filter(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Places of the hashes that may be in the filter."""
    last = np.uint64(8 * len(bits) - 1)
    at = np.arange(len(hashes))
    for start in _FIELDS:
        bit = (hashes[at] >> np.uint64(start)) & last
        at = at[(bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return at


def _scan(text: Column, masks: list[str], bits) -> Column:
    """For texts with likely hits their word hashes and those hits, null for all others."""
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _Words()
        for texts in batches:
            out = []
            for value in values(texts):
                words = word_hashes(value, cache)
                hashes = [seed_hashes(words, mask) for mask in masks]
                places = [_in_filter(found, bits.value) for found in hashes]
                hits = _seeds([h[at] for h, at in zip(hashes, places, strict=True)], places)
                out.append({"words": words.tobytes(), "hits": hits} if hits else None)
            yield pa.array(out, pa.struct([("words", pa.binary()), ("hits", pa.list_(_SEED))]))

    return F.arrow_udf(scan, "struct<words binary, hits array<struct<hash bigint, place int>>>")(text)


def overlap(text: np.ndarray, item: np.ndarray, item_words: int,
            rules: OverlapRules) -> tuple[int, int, int] | None:
    """The best stretch of equal words in two stretches laid over each other.

    Returns its first word, its end and its number of equal words, or None if
    it is too short for an item of ``item_words``. An equal word scores for
    the stretch what keeps the share of changed words below the limit.
    """
    equal = text == item
    scores = np.concatenate([[0.0], np.cumsum(np.where(
        equal, rules.max_changed, rules.max_changed - 1))])
    gains = scores - np.minimum.accumulate(scores)
    end = int(np.argmax(gains))
    start = int(np.argmin(scores[:end + 1]))
    same = int(equal[start:end].sum())
    if same < (item_words if item_words < SPAN else
               min(rules.min_words, max(SPAN * 0.6, rules.min_share * item_words))):
        return None
    return start, end, same


def _verified(text: Column, item: Column, item_words: Column, rules: OverlapRules) -> Column:
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("same", pa.int32())])

    def verify(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            found = (overlap(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), n, rules)
                     for a, b, n in zip(*map(values, columns), strict=True))
            yield pa.array([x and dict(zip(("start", "end", "same"), x, strict=True))
                            for x in found], kind)

    return F.arrow_udf(verify, "struct<start int, end int, same int>")(text, item, item_words)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame,
                       rules: OverlapRules = OverlapRules()) -> DataFrame:
    """One row for each benchmark passage found in the ``text`` of a row of ``docs``.

    Returns ``doc``, a struct of the row's other columns, then item_id,
    first_word, end_word, same_words and item_words. Word places count the
    text's words of letters and digits, and each character of scripts without
    spaces. Items shorter than ``SPAN`` words match exact copies only, however
    short they are; null and empty texts match nothing; repeated rows and
    repeated items are each reported.

    Texts are scanned once. Those with likely hits are written with their word
    hashes; the hits are then joined with the benchmark's hashes, and each
    place where an item may lie is compared on its own.
    """
    spark = docs.sparkSession
    found = F.arrow_udf(_item_seeds, "struct<words binary, seeds array<struct<hash bigint, place int>>>")
    items = written(benchmark.where("text <> ''").select("item_id", found("text").alias("x")).select(
        F.monotonically_increasing_id().alias("item"), "item_id", "x.*"), "benchmark-items")
    seeds = items.select("item", F.inline("seeds"))
    length = (F.octet_length("words") / 8).cast("int")
    short = items.where((length > 0) & (length < SPAN)).select(length).distinct().collect()
    bits = spark.sparkContext.broadcast(_seed_filter(seeds))

    others = F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("doc")
    likely = written(docs.select(others, _scan(docs["text"], _masks(n for n, in short), bits).alias("x"))
                     .where("x IS NOT NULL").select(
                         F.monotonically_increasing_id().alias("row"), "doc", "x.*"), "likely-leaks")
    hits = likely.select("row", F.inline("hits")).withColumnRenamed("place", "at")
    laid = hits.join(seeds, "hash").select("row", "item", (F.col("at") - F.col("place")).alias("shift")
                                           ).distinct()

    # Both sides of a comparison are cut to the words that lie over each other.
    low = F.greatest(F.lit(0), "shift")
    size = F.least(F.col("text_words"), F.col("shift") + F.col("item_words")) - low
    pairs = laid.join(likely.select("row", F.col("words").alias("text"), length.alias("text_words")), "row"
                      ).join(items.select("item", "words", length.alias("item_words")), "item").select(
        "row", "item", "item_words", low.alias("low"),
        F.substring("text", low * 8 + 1, size * 8).alias("part"),
        F.substring("words", (low - F.col("shift")) * 8 + 1, size * 8).alias("against"))
    best = pairs.select("row", "item", "item_words", "low", _verified(
        F.col("part"), F.col("against"), F.col("item_words"), rules).alias("x")).where(
        "x IS NOT NULL").groupBy("row", "item", "item_words", (F.col("low") + F.col("x.start")).alias(
            "first_word")).agg(F.max(F.struct((F.col("low") + F.col("x.end")).alias("end_word"),
                                              F.col("x.same").alias("same_words"))).alias("x"))
    return best.join(likely.select("row", "doc"), "row").join(items.select("item", "item_id"), "item").select(
        "doc", "item_id", "first_word", "x.end_word", "x.same_words", "item_words")
