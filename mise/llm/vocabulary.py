"""Share work on distinct words between documents.

Texts hold few distinct words compared with their length. Tasks replace the
words of their documents by places in a block's word list, and only the
lists are shuffled: by a hash of the word, so that each distinct word of the
whole corpus meets its copies in one group, is worked on once, and the
answers go back to the blocks that asked. Documents are rebuilt from the
answers by position.

An index table has one row per document (``group`` -1, ``places``: its words
in order, ``extra``: a label byte for each, if the reader gives labels) and
one row per block and group (``places`` and ``words``: the block's words of
that group, ``extra``: how often marked documents hold each).
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block ends when its list or its documents reach one of these sizes.
MAX_WORDS = 300_000
MAX_PLACES = 3_000_000
PACKED_TOGETHER = 1 << 18    # numbers, as packing takes some 80 bytes for each
GROUP_BYTES = 1 << 22        # of text, whose words are worked on in one call


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned numbers below 2^32 in 7-bit groups, low ones first."""
    if len(numbers) > PACKED_TOGETHER:
        return b"".join(pack(numbers[i:i + PACKED_TOGETHER])
                        for i in range(0, len(numbers), PACKED_TOGETHER))
    n = numbers.astype(np.uint64)
    need = np.stack([np.ones(len(n), bool)] + [n >= (1 << 7 * i) for i in range(1, 5)], axis=1)
    parts = np.stack([(n >> np.uint64(7 * i)) & np.uint64(127) for i in range(5)], axis=1)
    parts[:, :4] |= need[:, 1:].astype(np.uint64) << np.uint64(7)
    return parts.astype(np.uint8)[need].tobytes()


def unpack(data: bytes) -> np.ndarray:
    found = np.frombuffer(data, np.uint8)
    if not len(found):
        return np.zeros(0, np.int64)
    ends = np.flatnonzero(found < 128)
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(found)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((found & 127).astype(np.int64) << (7 * place), starts)


def pack_words(words: list[bytes]) -> bytes:
    sizes = pack(np.fromiter(map(len, words), np.int64, len(words)))
    blob = len(sizes).to_bytes(4, "little") + sizes + b"".join(words)
    return zstandard.ZstdCompressor(level=3).compress(blob)


def unpack_words(data: bytes) -> list[bytes]:
    blob = zstandard.ZstdDecompressor().decompress(data)
    at = 4 + int.from_bytes(blob[:4], "little")
    ends = at + np.cumsum(unpack(blob[4:at]))
    return [blob[a:b] for a, b in zip([at, *ends.tolist()], ends.tolist())]


def word_groups(docs: DataFrame) -> int:
    """Groups to share the words of ``docs`` (text) out to, so that each stays small."""
    return 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES


def index_words(docs: DataFrame, reader: Callable, groups: int) -> DataFrame:
    """The index table of ``docs`` (doc_id, text, marked).

    ``reader()`` makes an object with ``words`` (word to place, as bytes or
    str) and ``places(text)``, the places of a text's words in order; with a
    method ``label(word)`` documents carry a byte for each of their words.
    Null texts count as empty.
    """
    kind = dict(docs.dtypes)["doc_id"]
    columns = ["block", "group", "doc_id", "marked", "places", "words", "extra"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 24
        block = 0
        own, ids, marks, texts, held = reader(), [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            size = len(own.words)
            every = np.concatenate(texts) if texts else np.zeros(0, np.int64)
            order = np.argsort(-np.bincount(every, minlength=size), kind="stable")
            rank = np.empty(size, np.int64)
            rank[order] = np.arange(size)
            marked = [t for t, m in zip(texts, marks, strict=True) if m]
            counts = np.bincount(np.concatenate(marked) if marked else every[:0],
                                 minlength=size)[order]
            names = list(own.words)
            words = [w.encode("utf-8", "surrogatepass") if isinstance(w, str) else w
                     for w in map(names.__getitem__, order.tolist())]
            labels = (np.fromiter(map(own.label, names), np.uint8, size)
                      if hasattr(own, "label") else None)
            for i in range(0, len(ids), 1000):
                some = slice(i, i + 1000)
                n = len(ids[some])
                yield batch([task + block] * n, [-1] * n, ids[some], marks[some],
                            [pack(rank[t]) for t in texts[some]], [None] * n,
                            [None if labels is None else labels[t].tobytes() for t in texts[some]])
            group = np.fromiter((zlib.crc32(w) % groups for w in words), np.int64, size)
            by_group = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[by_group])) + 1
            for part in np.split(by_group, cuts) if size else []:
                yield batch([task + block], [int(group[part[0]])], [None], [None],
                            [pack(np.diff(part, prepend=0))],
                            [pack_words([words[i] for i in part.tolist()])],
                            [pack(counts[part])])

        def batch(*data: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(d, t) for d, t in zip(data, types, strict=True)], names=columns)

        types = None
        for rows in batches:
            types = types or [pa.int64(), pa.int32(), rows.schema.field("doc_id").type, pa.bool_(),
                              pa.binary(), pa.binary(), pa.binary()]
            for doc_id, text, mark in zip(*(rows.column(c) for c in ("doc_id", "text", "marked")),
                                          strict=True):
                found = own.places(text.as_py() or "")
                ids.append(doc_id.as_py())
                marks.append(bool(mark.as_py()))
                texts.append(found)
                held += len(found)
                if held >= MAX_PLACES or len(own.words) >= MAX_WORDS:
                    yield from flush()
                    block += 1
                    own, ids, marks, texts, held = reader(), [], [], [], 0
        if ids:
            yield from flush()

    return docs.select("doc_id", "text", "marked").mapInArrow(
        index, f"block bigint, group int, doc_id {kind}, marked boolean, places binary, "
               "words binary, extra binary")


def block_answers(index: pa.Table, answers: pa.Table, column: str) -> Iterator[tuple]:
    """(places of words, answer row) for each group of one block.

    The answers must come from the same word lists; if the input changed
    between two evaluations, this fails instead of mixing them up.
    """
    asked = {g: (p, zlib.crc32(w)) for g, p, w in zip(
        *(index.column(c).to_pylist() for c in ("group", "places", "words")), strict=True)
        if g >= 0}
    given = answers.select(["group", "check", column]).to_pylist()
    if {(g, c) for g, (_, c) in asked.items()} != {(a["group"], a["check"]) for a in given}:
        raise RuntimeError("the documents changed while they were indexed; "
                           "write them to a table first")
    for answer in given:
        yield np.cumsum(unpack(asked[answer["group"]][0])), answer[column]
