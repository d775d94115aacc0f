"""Phrases whose words keep company more often than their parts explain.

A phrase is counted at every place where it starts. Tasks turn texts into
windows: the words from one place on, as many as the longest phrase has.
Sampled windows cut all of them, in the order of their words, into groups of
like size; a group so holds all windows with the same leading words, and even
a word that starts a third of all windows is spread over many groups. Within a
group, pointers to windows go through a three-way quicksort by one word after
the other: the size of each equal partition is the count of a phrase, and
partitions too small to hold a frequent phrase are left unsorted.

Only the few phrases that a cut runs through are counted in several groups;
their counts are added up afterwards.

Pairs of words are counted first. A longer phrase is frequent only if all pairs
in it are, so longer windows end at the first rare pair, and most need not be
dealt out at all.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count, pairwise, takewhile

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mise.llm.common import values, written
from mise.llm.vocabulary import pack_words, unpack_words

UNKNOWN = "und"
LONGEST = 5                # words of a phrase; a window's numbers must fit two 64-bit keys
BLOCK_WORDS = 1_500_000    # read together by a task, below 2^21
GROUP_WORDS = 2_000_000    # counted together, copies of windows included
SAMPLES = 32               # windows that each block offers as cuts
MOST_SAMPLES = 100_000     # cuts are chosen from so many, about
BUCKETS = 1 << 22          # hashed word counts, to leave out words that are rare for certain
PAIR_BUCKETS = 1 << 25     # the same for hashed pairs of words
BREAK = b"."
# Upper-case A-Z become lower case, tabs spaces; what ends a piece becomes BREAK.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r",
                         b"abcdefghijklmnopqrstuvwxyz " + 10 * BREAK)


def _pack(rows: np.ndarray) -> bytes:
    """Rows of numbers, the low bytes of each row first: those of like rank compress best together."""
    parts = np.ascontiguousarray(rows, "<i4").view(np.uint8).reshape(len(rows), -1, 4)
    return zstandard.ZstdCompressor(level=1).compress(parts.transpose(0, 2, 1).tobytes())


def _unpack(data: bytes, rows: int) -> np.ndarray:
    parts = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(parts.reshape(rows, 4, -1).transpose(0, 2, 1)).view("<i4")[:, :, 0]


def _windows(stream: np.ndarray, width: int, joined: np.ndarray | None = None) -> np.ndarray:
    """A column of word numbers for each place in a window; 0 follows a piece's last word.

    With ``joined``, which tells for each word whether the next may follow it in
    a phrase, only windows of three words or more are given.
    """
    padded = np.concatenate([stream, np.zeros(width, stream.dtype)])
    follows = np.concatenate([stream > 0 if joined is None else joined, np.zeros(width, bool)])
    columns = [stream]
    for i in range(1, width):
        goes_on = (columns[-1] > 0) & follows[i - 1:i - 1 + len(stream)]
        columns.append(np.where(goes_on, padded[i:i + len(stream)], 0))
    return np.stack(columns)[:, columns[0 if joined is None else 2] > 0]


def read_blocks(docs: DataFrame) -> DataFrame:
    """One row per language and block of texts: its words in order, as numbers of sorted words."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, streams, held = defaultdict(count(1).__next__, {BREAK: 0}), defaultdict(list), 0
        for rows in batches:
            for lang, text in zip(values(rows["lang"]),
                                  values(rows["text"].cast(pa.binary())), strict=True):
                words = (text or b"").translate(FOLDED).replace(BREAK, b" . ").split()
                words.append(BREAK)
                streams[UNKNOWN if lang is None else lang].append(
                    np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                held += len(words)
                if held >= BLOCK_WORDS:
                    yield from flush(list(numbers), streams)
                    numbers = defaultdict(count(1).__next__, {BREAK: 0})
                    streams, held = defaultdict(list), 0
        yield from flush(list(numbers), streams)

    def flush(names: list[bytes], streams: dict) -> Iterator[pa.RecordBatch]:
        for lang, parts in streams.items():
            stream = np.concatenate(parts)
            used = np.bincount(stream, minlength=len(names))
            total, used[0] = int(used[1:].sum()), 0
            own = sorted(np.flatnonzero(used).tolist(), key=names.__getitem__)
            place = np.zeros(len(names), np.int32)
            place[own] = np.arange(1, len(own) + 1)
            words, seed = [names[i] for i in own], zlib.crc32(lang.encode())
            stream = place[stream]
            bucket = np.fromiter((zlib.crc32(w, seed) % BUCKETS for w in words), np.int64, len(own))
            yield pa.RecordBatch.from_pylist([{
                "lang": lang, "total": total, "words": pack_words(words), "stream": _pack(stream[None]),
                "buckets": (bucket << 32 | used[own]).tolist(),
                "samples": [b" ".join(words[w - 1] for w in takewhile(bool, stream[i:i + LONGEST]))
                            for i in np.flatnonzero(stream)[::max(1, total // SAMPLES)]]}],
                pa.schema([("lang", pa.string()), ("total", pa.int64()), ("words", pa.binary()),
                           ("stream", pa.binary()), ("buckets", pa.list_(pa.int64())),
                           ("samples", pa.list_(pa.binary()))]))

    return docs.select("lang", "text").mapInArrow(
        read, "lang string, total bigint, words binary, stream binary, buckets array<bigint>, "
              "samples array<binary>")


def bucket_bits(buckets: DataFrame, size: int) -> np.ndarray:
    """Which of ``size`` buckets are named in ``buckets`` (bucket)."""
    bits = (buckets.select((F.col("bucket") + 1).alias("bucket"))
            .groupBy(F.bitmap_bucket_number("bucket").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bucket")).alias("bits")).collect())
    common = np.zeros(size, bool)
    for part in bits:
        found = np.unpackbits(np.frombuffer(part.bits, np.uint8), bitorder="little")
        numbers = np.flatnonzero(found) + (part.part - 1) * len(found)
        common[numbers] = True
    return common


def common_buckets(blocks: DataFrame, min_count: int) -> np.ndarray:
    """Which buckets of hashed words have ``min_count`` occurrences; no others hold frequent words."""
    return bucket_bits(
        blocks.select(F.explode("buckets").alias("b"))
        .groupBy(F.shiftright("b", 32).alias("bucket"))
        .agg(F.sum(F.col("b").bitwiseAND(0xFFFFFFFF)).alias("times"))
        .where(F.col("times") >= min_count), BUCKETS)


def pair_buckets(phrases: DataFrame) -> np.ndarray:
    """Which buckets of hashed pairs hold a frequent one, by the pairs in ``phrases``."""
    first, second = (F.crc32(F.concat("lang", F.split_part("phrase", F.lit(" "), F.lit(i))
                                      ).cast("binary")) for i in (1, 2))
    return bucket_bits(phrases.where("n_words = 2").select(
        _pair(first, second).alias("bucket")), PAIR_BUCKETS)


def _pair(first: F.Column | np.ndarray, second: F.Column | np.ndarray) -> F.Column | np.ndarray:
    """The bucket of a pair by the checksums of its words."""
    return (first * 1_000_003 + second) % PAIR_BUCKETS


def choose_cuts(blocks: DataFrame, groups: int) -> list[tuple]:
    """Sampled windows, each with its language first, that part all windows into ``groups``."""
    samples = blocks.select("lang", F.explode("samples").alias("window"))
    share = MOST_SAMPLES / max(1, samples.count())
    if share < 1:
        samples = samples.sample(share, seed=1)
    found = sorted((r.lang, *r.window.split(b" ")) for r in samples.collect())
    return sorted({found[len(found) * i // groups] for i in range(1, groups)} if found else ())


def _place(columns: np.ndarray, words: list[bytes], cut: tuple) -> int:
    """How many of the sorted windows come before a cut."""
    low, high = 0, columns.shape[1]
    for column, word in zip(columns, cut, strict=False):
        number = bisect_left(words, word)
        here = column[low:high]
        if number == len(words) or words[number] != word:
            return low + int(np.searchsorted(here, number + 1))
        low, high = (low + int(np.searchsorted(here, number + 1, side)) for side in ("left", "right"))
    return low


def group_windows(blocks: DataFrame, common: np.ndarray, cuts: list[tuple], width: int = 2,
                  pairs: np.ndarray | None = None) -> DataFrame:
    """Each block's different windows of common words with their counts, dealt out by the cuts.

    With the buckets of frequent ``pairs``, windows hold only such pairs, and three words or more.
    """
    bits = np.packbits(common).tobytes()
    pair_bits = None if pairs is None else np.packbits(pairs).tobytes()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        for rows in batches:
            for row in rows.to_pylist():
                yield from parts(row["lang"], unpack_words(row["words"]), row["stream"], usual)

    def parts(lang: str, words: list[bytes], stream: bytes, usual: np.ndarray
              ) -> Iterator[pa.RecordBatch]:
        seed = zlib.crc32(lang.encode())
        sums = np.fromiter((zlib.crc32(w, seed) for w in words), np.int64, len(words))
        kept = usual[sums % BUCKETS]
        number = np.concatenate([[0], np.where(kept, np.cumsum(kept), 0)]).astype(np.int32)
        words = [w for w, k in zip(words, kept, strict=True) if k]
        stream, joined = number[_unpack(stream, 1)[0]], None
        if pair_bits is not None:
            sums = np.concatenate([[0], sums[kept]])[stream]
            pair = _pair(sums[:-1], sums[1:])
            found = np.frombuffer(pair_bits, np.uint8)[pair >> 3] >> (7 - (pair & 7)) & 1
            joined = np.append(found > 0, False)
        windows = _windows(stream, width, joined)
        keys = windows[::-1]
        if len(words) < 1 << 21:  # 64-bit keys of three numbers sort faster than single ones
            wide = windows.astype(np.int64)
            keys = [reduce(lambda a, b: a << 21 | b, wide[i:i + 3]) for i in range(0, width, 3)][::-1]
        windows = windows[:, np.lexsort(keys)]
        first = np.ones(windows.shape[1], bool)
        first[1:] = (windows[:, 1:] != windows[:, :-1]).any(axis=0)
        opens = np.flatnonzero(first)
        times = np.diff(opens, append=len(first)).astype(np.int32)
        windows = windows[:, opens]
        before = sum(cut[0] < lang for cut in cuts)
        ends = [_place(windows, words, cut[1:]) for cut in cuts if cut[0] == lang]
        for group, (a, b) in enumerate(pairwise([0, *ends, len(times)]), before):
            if a < b:
                own = np.unique(windows[:, a:b])
                own = own[own > 0]
                small = np.zeros(len(words) + 1, np.int32)
                small[own] = np.arange(1, len(own) + 1)
                yield pa.RecordBatch.from_pylist([{
                    "group": group, "lang": lang, "words": pack_words([words[i - 1] for i in own]),
                    "windows": _pack(np.vstack([small[windows[:, a:b]], times[a:b]]))}],
                    pa.schema([("group", pa.int32()), ("lang", pa.string()),
                               ("words", pa.binary()), ("windows", pa.binary())]))

    return blocks.select("lang", "words", "stream").mapInArrow(
        deal, "group int, lang string, words binary, windows binary")


def frequent_partitions(columns: np.ndarray, times: np.ndarray, min_count: int
                        ) -> Iterator[tuple[tuple, int]]:
    """Every phrase with ``min_count`` occurrences or more, as word numbers, and its count.

    Pointers to windows are parted by one word: smaller, equal, larger. Equal
    ones go on with the next word.
    """
    waiting = [(np.arange(len(times)), ())]
    while waiting:
        own, phrase = waiting.pop()
        column, weight = columns[len(phrase)][own], times[own]
        pivot = np.sort(column[::max(1, len(own) // 9)])[min(len(own), 9) // 2]
        for part in (column < pivot, column > pivot):
            if weight[part].sum() >= min_count:
                waiting.append((own[part], phrase))
        equal = column == pivot
        size = int(weight[equal].sum())
        if pivot and size >= min_count:
            yield (*phrase, int(pivot)), size
            if len(phrase) + 1 < len(columns):
                waiting.append((own[equal], (*phrase, int(pivot))))


def count_phrases(grouped: DataFrame, cuts: list[tuple], min_count: int, shortest: int = 1,
                  width: int = 2) -> DataFrame:
    """(lang, phrase, n_words, times) of every frequent phrase of ``shortest`` to ``width`` words."""
    def tally(rows: pa.Table) -> pa.Table:
        group, out = rows["group"][0].as_py(), []
        for lang in rows["lang"].unique().to_pylist():
            numbers, columns = defaultdict(count(1).__next__), []
            for row in rows.filter(pa.compute.equal(rows["lang"], lang)).select(
                    ["words", "windows"]).to_pylist():
                place = np.array([0, *map(numbers.__getitem__, unpack_words(row["words"]))], np.int32)
                windows = _unpack(row["windows"], width + 1)
                columns.append(np.vstack([place[windows[:-1]], windows[-1:]]))
            *columns, times = np.concatenate(columns, axis=1)
            times = times.astype(np.int64)
            names = [b"", *numbers]
            # Phrases that open a cut beside this group have windows on its other side as well.
            cut_through = {cut[1:n] for cut in cuts[max(0, group - 1):group + 1] if cut[0] == lang
                           for n in range(shortest + 1, width + 1) if n <= len(cut)}
            found = [(phrase, size) for phrase, size in (
                (tuple(names[i] for i in phrase), size)
                for phrase, size in frequent_partitions(np.array(columns), times, min_count))
                if len(phrase) >= shortest and phrase not in cut_through]
            for phrase in cut_through:
                here = np.logical_and.reduce([column == numbers.get(word, -1) for column, word in
                                              zip(columns, phrase, strict=False)])
                found.append((phrase, int(times[here].sum())))
            out.append(pa.table([pa.array([lang] * len(found), pa.string()),
                                 pa.array([b" ".join(p) for p, _ in found],
                                          pa.binary()).cast(pa.string()),
                                 pa.array([len(p) for p, _ in found], pa.int32()),
                                 pa.array([size for _, size in found], pa.int64())],
                                names=["lang", "phrase", "n_words", "times"]))
        return pa.concat_tables(out)

    return (grouped.groupBy("group").applyInArrow(
        tally, "lang string, phrase string, n_words int, times bigint")
        .groupBy("lang", "phrase", "n_words").agg(F.sum("times").alias("times"))
        .where(F.col("times") >= min_count))


def frequent_phrases(docs: DataFrame, min_count: int = 100) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases (lang, phrase, n_words, times), and each language's words (lang, n)."""
    blocks = written(read_blocks(docs), "phrase-blocks")
    totals = blocks.groupBy("lang").agg(F.sum("total").alias("n"))
    groups = 1 + (blocks.agg(F.sum("total")).first()[0] or 0) // GROUP_WORDS
    cuts = choose_cuts(blocks, groups)
    common = common_buckets(blocks, min_count)
    wide_cuts = cuts[1::2]  # pairs take half the room of whole windows
    short = written(count_phrases(group_windows(blocks, common, wide_cuts), wide_cuts, min_count),
                    "phrases")
    grouped = group_windows(blocks, common, cuts, LONGEST, pair_buckets(short))
    return short.union(written(count_phrases(grouped, cuts, min_count, 3, LONGEST), "phrases")), totals


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000,
                 covered_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language in ``docs`` (lang, text).

    Letters A-Z count as lower case; phrases lie between the marks ``.,;:!?``
    and line ends. Cut in two, a phrase scores 1000 a n / (l r), rounded down:
    its own count, all words of the language, the counts of both parts. The
    lowest score counts, with the shortest first part if several are as low.
    Phrases inside a longer one that has ``covered_percent`` of their count
    are left out. Ties in rank go to the more frequent phrase, then to the
    first in byte order. Null languages are ``und``; null texts have no words.
    Returns lang, rank, phrase, a, l, r, n, score.
    """
    phrases, totals = frequent_phrases(docs, min_count)
    longer = phrases.where("n_words > 1").select(
        "lang", "phrase", F.col("times").alias("a"), "n_words", F.split("phrase", " ").alias("words"))

    def part(start: int | str, size: str) -> F.Column:
        return F.array_join(F.expr(f"slice(words, {start}, {size})"), " ")

    cuts = longer.select("lang", "phrase", "a", "words", "n_words",
                         F.explode(F.expr("sequence(1, n_words - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", part(1, "k").alias("left"),
        part("k + 1", "n_words - k").alias("right"))
    known = phrases.select("lang", "phrase", "times")
    scored = (cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"])
              .join(known.toDF("lang", "right", "r"), ["lang", "right"])
              .join(totals, "lang")
              .withColumn("score", F.expr("(1000BD * CAST(a AS DECIMAL(16, 0)) * "
                                          "CAST(n AS DECIMAL(16, 0))) div "
                                          "(CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))"))
              .groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (longer.where("n_words > 2")
             .select("lang", "a", F.explode(F.array(part(1, "n_words - 1"), part(2, "n_words - 1"))
                                            ).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    apart = scored.join(inner, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))
    best = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # Each bin of a language keeps its own best, so that no language is sorted in one task.
    binned = apart.withColumn("bin", F.pmod(F.hash("phrase"), F.lit(64)))
    for keys in (["lang", "bin"], ["lang"]):
        binned = binned.withColumn("rank", F.row_number().over(
            Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= top)
    return binned.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l",
                         "cut.r", "n", "cut.score")
