"""Token id files packed with a static range asymmetric numeral system (rANS).

A file holds documents in ascending order of their ids. Its token
frequencies form one table that all of its blocks share. A block encodes
whole documents with many interleaved states, so that numpy handles a step
of all states at once, and can be decoded on its own: the file's footer has a
checkpoint for each block with its place, its sizes and a checksum.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from mise.llm.common import open_shared, values, written
from mise.llm.vocabulary import pack, unpack
from mise.session import new_work_dir

MAGIC = b"RANS0001"
BITS = 20                    # frequencies of a table add up to 2^BITS
LOW = np.uint64(1 << 31)     # states stay in [2^31, 2^63)
STATES = 1024
BLOCK_TOKENS = 1 << 19
FILE_TOKENS = 1 << 25
READ_TOGETHER = 1000         # texts
KNOWN_PIECES = 1_000_000    # about 200 MB in a worker process
MARKS = ".,;:!?"
SPACE, BREAK = "\u0120", "\u010a"    # how byte-level vocabularies write a space and a line break
OTHER_LETTERS = "\u0500"    # from here on, what counts as a letter depends on the Unicode version
_WORD = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


class Table:
    """Frequencies scaled to 2^BITS; every token seen keeps at least 1."""

    def __init__(self, tokens: np.ndarray, shares: np.ndarray):
        self.tokens, self.shares = tokens, shares.astype(np.uint64)
        self.starts = np.cumsum(self.shares) - self.shares
        self.rank = np.zeros(int(tokens.max(initial=0)) + 1, np.int64)
        self.rank[tokens] = np.arange(len(tokens))

    @classmethod
    def of(cls, ids: np.ndarray) -> Table:
        counts = np.bincount(ids)
        tokens = np.flatnonzero(counts)
        counts = counts[tokens]
        shares = 1 + counts * ((1 << BITS) - len(tokens)) // max(1, counts.sum())
        shares[np.argmax(counts)] += (1 << BITS) - shares.sum()
        return cls(tokens, shares)


def encode_block(ids: np.ndarray, table: Table) -> bytes:
    """States, then 32-bit words in the order in which decoding takes them."""
    ranks = table.rank[ids]
    shares, starts = table.shares[ranks], table.starts[ranks]
    lanes = min(STATES, max(1, len(ids)))
    state = np.full(lanes, LOW)
    words = []
    for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        share, start = shares[at:at + lanes], starts[at:at + lanes]
        x = state[:len(share)]
        full = x >= share << np.uint64(63 - BITS)
        words.append((x[full] & _WORD).astype("<u4"))
        x = np.where(full, x >> _HALF, x)
        whole = x // share
        state[:len(share)] = (whole << np.uint64(BITS)) + (x - whole * share) + start
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, count: int, table: Table, slots: np.ndarray) -> np.ndarray:
    lanes = min(STATES, max(1, count))
    state = np.frombuffer(data, "<u8", lanes).astype(np.uint64)
    words = np.frombuffer(data, "<u4", offset=8 * lanes).astype(np.uint64)
    ranks, taken = np.empty(count, np.int64), 0
    for at in range(0, count, lanes):
        x = state[:min(lanes, count - at)]
        low = x & np.uint64((1 << BITS) - 1)
        rank = slots[low]
        x = table.shares[rank] * (x >> np.uint64(BITS)) + low - table.starts[rank]
        need = np.flatnonzero(x < LOW)
        x[need] = (x[need] << _HALF) | words[taken:taken + len(need)]
        taken += len(need)
        state[:len(x)] = x
        ranks[at:at + len(x)] = rank
    return table.tokens[ranks].astype("<u4")


def write_file(path: str, doc_ids: list, texts: list[np.ndarray]) -> dict:
    """Write one file: magic, blocks, table, footer, and the footer's length."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ids = np.concatenate(texts)
    table = Table.of(ids)
    ends, blocks, first, done = np.cumsum(sizes), [], 0, 0
    with open_shared(path, write=True) as out:
        out.write(MAGIC)
        place = len(MAGIC)
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, done + BLOCK_TOKENS, "right")))
            part = ids[done:ends[last - 1]]
            data = encode_block(part, table)
            lengths = pack(sizes[first:last])
            blocks.append({"place": place, "bytes": len(data), "lengths": len(lengths),
                           "first_token": done, "tokens": len(part), "doc_ids": doc_ids[first:last],
                           "crc32": zlib.crc32(part.astype("<u4").tobytes())})
            out.write(data + lengths)
            place += len(data) + len(lengths)
            first, done = last, int(ends[last - 1])
        packed = [pack(np.diff(table.tokens, prepend=0)), pack(table.shares)]
        footer = zlib.compress(json.dumps({"table": place, "sizes": [len(p) for p in packed],
                                           "blocks": blocks}).encode())
        out.write(b"".join(packed) + footer + len(footer).to_bytes(8, "little"))
    return {"path": path, "tokens": len(ids), "blocks": len(blocks)}


def read_footer(file: pa.NativeFile) -> dict:
    size = file.size()
    length = int.from_bytes(file.read_at(8, size - 8), "little")
    return json.loads(zlib.decompress(file.read_at(length, size - 8 - length)))


def read_table(file: pa.NativeFile, footer: dict) -> tuple[Table, np.ndarray]:
    """The shared table, and the rank that each of its 2^BITS slots stands for."""
    a, b = footer["sizes"]
    data = file.read_at(a + b, footer["table"])
    table = Table(np.cumsum(unpack(data[:a])), unpack(data[a:]))
    return table, np.repeat(np.arange(len(table.tokens)), table.shares.astype(np.int64))


class PieceCoder:
    """Encodes texts by the pieces between their spaces, each piece once.

    Byte-level BPE never merges a visible character with a space after it, so
    a piece that ends in one is encoded alike in every text. New pieces go
    through the tokenizer together and are told apart by the tokens that open
    with a space. Words of letters skip the tokenizer's split pattern, which
    would leave them whole; a line break between two words is a token of its
    own, so both sides are pieces as well. At most ``KNOWN_PIECES`` and those of
    texts read together are kept.
    """

    def __init__(self, path: str):
        self.known: dict[str, bytes] = {}
        self.lines: dict[str, bytes] = {}    # what follows a line break, with the break's token
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.normalizer is not None:
            raise ValueError("tokenizers that change the text first can't be used piece by piece")
        self.marks = {mark: self.encode(mark).tobytes() for mark in MARKS}
        vocabulary = self.tokenizer.get_vocab()
        self.opens = {}
        for gap, sign in ((" ", SPACE), ("\n", BREAK)):
            self.opens[gap] = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.opens[gap][[i for t, i in vocabulary.items() if t.startswith(sign)]] = True
        self.merger = Tokenizer(self.tokenizer.model) if self.keeps_words() else None
        if self.merger:
            self.merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def keeps_words(self) -> bool:
        """Whether words of letters are never split, nor merged with white space after them."""
        split = self.tokenizer.pre_tokenizer
        if not isinstance(split, ByteLevel) or not split.use_regex or split.add_prefix_space:
            return False
        if any(re.search(r"^[^\W\d_]|\s", t.content)
               for t in self.tokenizer.get_added_tokens_decoder().values()):
            return False
        tokens = self.tokenizer.decode_batch([[i] for i in range(self.tokenizer.get_vocab_size())],
                                             skip_special_tokens=False)
        return not any(re.search(r"\S\s|\n\S", t) for t in tokens)

    def encode(self, text: str, tokenizer: Tokenizer | None = None) -> np.ndarray:
        found = (tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)
        return np.frombuffer(array("I", found[0].ids), np.uint32)

    def learn_after(self, gap: str, pieces: set[str], known: dict[str, bytes]) -> None:
        """Add to ``known`` the ids of new pieces that follow a space or a line break."""
        letters = {p for p in pieces if p.isalpha() and (p.isascii() or max(p) < OTHER_LETTERS)
                   } if self.merger else set()
        for tokenizer, group in ((self.merger, letters), (self.tokenizer, pieces - letters)):
            for some in batched(group, 100):
                ids = self.encode(gap + gap.join(some), tokenizer)
                data, starts = ids.tobytes(), (4 * np.flatnonzero(self.opens[gap][ids])).tolist()
                for piece, start, end in zip(some, starts, [*starts[1:], len(data)], strict=True):
                    known[piece] = data[start:end]

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces; a mark after a letter or digit is a word of its own."""
        lined = {}
        if self.merger:
            lined = {p: p.split("\n") for p in pieces
                     if "\n" in p and not re.search(r"^\s|\s\n|\n\s|\s$", p)}
            self.learn_after("\n", {x for _, *after in lined.values() for x in after
                                    }.difference(self.lines), self.lines)
            pieces = pieces.difference(lined).union(parts[0] for parts in lined.values())
        marked = {p: p[:-1] for p in pieces if p[-1] in self.marks and p[-2:-1].isalnum()}
        self.learn_after(" ", pieces.difference(marked).union(marked.values()).difference(
            self.known), self.known)
        for piece, word in marked.items():
            self.known[piece] = self.known[word] + self.marks[piece[-1]]
        for piece, (head, *after) in lined.items():
            self.known[piece] = self.known[head] + b"".join(map(self.lines.__getitem__, after))

    def read(self, text: str) -> bytes:
        """The ids of a whole text."""
        return self.read_all(pa.array([text], pa.string()))[0]

    def read_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of whole texts (null: none), whose distinct pieces are looked up once."""
        if len(self.known) + len(self.lines) >= KNOWN_PIECES:
            self.known.clear()
            self.lines.clear()
        texts = texts.fill_null("")
        split = pc.split_pattern(texts, " ")
        ends = split.offsets.to_numpy()
        pieces = split.values.dictionary_encode()
        heads = pieces.dictionary.take(pieces.indices.take(pa.array(ends[:-1]))).to_pylist()
        places = np.delete(pieces.indices.to_numpy(), ends[:-1])
        ends = ends - np.arange(len(ends))    # without the heads, which follow no space
        asked = np.flatnonzero(np.bincount(places, minlength=len(pieces.dictionary)))
        words = pieces.dictionary.take(pa.array(asked)).to_numpy(zero_copy_only=False).tolist()
        self.learn({p for p in words if p and p not in self.known and not p[-1].isspace()})
        rank = np.zeros(len(pieces.dictionary), np.int64)
        rank[asked] = np.arange(len(asked))
        answers = pa.array(list(map(self.known.get, words)), pa.large_binary())
        found = answers.take(pa.array(rank[places]))
        _, starts, data = found.buffers()
        starts = np.frombuffer(starts, np.int64, len(found) + 1)[ends].tolist()
        # White space before a space: only the whole text tells.
        gaps = np.searchsorted(ends, np.flatnonzero(found.is_null()), "right") - 1
        whole = set(gaps.tolist()) | {i for i, h in enumerate(heads) if not h or h[-1].isspace()}
        return [self.encode(texts[i].as_py()).tobytes() if i in whole else
                self.encode(head).tobytes() + (data[start:end].to_pybytes() if end > start else b"")
                for i, (head, start, end) in enumerate(zip(heads, starts, starts[1:]))]


@cache
def coder(path: str) -> PieceCoder:
    """The byte-level BPE tokenizer of a file with what it knows, once per worker process."""
    return PieceCoder(path)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int,
                      folder: str | None = None) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into files; returns (part, piece, path, tokens, blocks).

    ``end_id`` closes every document, so null and empty texts have one token.
    A special token's name in a text becomes that token, as in the tokenizer.
    Files ascend by doc_id in the order of part and piece; null ids come
    first, equal ids follow each other in any order. Only files in the
    returned table are complete.
    """
    folder = folder or new_work_dir(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = coder(tokenizer_path).read_all
        end = np.array([end_id], np.uint32)
        part, piece = TaskContext.get().partitionId(), 0
        ids, texts, held = [], [], 0

        def flush() -> pa.RecordBatch:
            path = f"{folder}/{part:06d}-{piece:04d}-{uuid.uuid4().hex}.rans"
            return pa.RecordBatch.from_pylist([{"part": part, "piece": piece}
                                               | write_file(path, ids, texts)])

        for rows in batches:
            coded = chain.from_iterable(read(rows["text"].slice(i, READ_TOGETHER))
                                        for i in range(0, len(rows), READ_TOGETHER))
            for doc_id, data in zip(values(rows["doc_id"]), coded, strict=True):
                ids.append(doc_id)
                texts.append(np.concatenate([np.frombuffer(data, np.uint32), end]))
                held += len(texts[-1])
                if held >= FILE_TOKENS:
                    yield flush()
                    piece += 1
                    ids, texts, held = [], [], 0
        if ids:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id")
    return written(ordered.mapInArrow(
        write, "part bigint, piece bigint, path string, tokens bigint, blocks bigint"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) from token files, one task for each run of blocks.

    ``start`` counts the tokens of all documents before; ``ids`` are
    little-endian unsigned 32-bit integers. A block that fails its checksum
    raises an error.
    """
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    blocks = placed.select("path", "base", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))
    tasks = max(1, files.agg(F.sum("tokens")).first()[0] or 0) // (8 * BLOCK_TOKENS) + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file, footer, table, slots = None, None, None, None, None
        for rows in batches:
            for x in rows.to_pylist():
                if x["path"] != opened:
                    opened, file = x["path"], open_shared(x["path"])
                    footer = read_footer(file)
                    table, slots = read_table(file, footer)
                b = footer["blocks"][x["block"]]
                data = file.read_at(b["bytes"] + b["lengths"], b["place"])
                ids = decode_block(data[:b["bytes"]], b["tokens"], table, slots)
                if zlib.crc32(ids.tobytes()) != b["crc32"]:
                    raise ValueError(f"block {x['block']} of {opened} is damaged")
                ends = np.cumsum(unpack(data[b["bytes"]:]))
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(b["doc_ids"], pa.int64()),
                    pa.array(starts + (x["base"] + b["first_token"]), pa.int64()),
                    pa.array([ids[s:e].tobytes() for s, e in zip(starts, ends, strict=True)],
                             pa.binary())], names=["doc_id", "start", "ids"])

    return (blocks.repartitionByRange(int(tasks), "path", "block")
            .sortWithinPartitions("path", "block")
            .mapInArrow(read, "doc_id bigint, start bigint, ids binary"))
