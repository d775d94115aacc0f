"""Byte-level BPE that encodes each distinct word of a corpus once.

The split pattern cuts texts into pre-tokens, which are encoded on their
own. Pre-tokens are exploded with their positions into an index (see
``vocabulary``), a shuffle brings the copies of each word together, its ids
are computed once and joined back, and documents are reassembled by
position. Decoding joins ids with the table of token bytes.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.functions.fence import fence
from mise.llm.pieces import Pieces
from mise.llm.vocabulary import block_answers, index_words, pack, unpack, unpack_words, word_groups

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
           r"\s+(?!\S)|\s+")
RANKS = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


class PreTokens:
    """Reads texts as places in a growing list of pre-tokens.

    Nothing here refers back to the reader, so its words are freed with it.
    """

    def __init__(self, pattern: str = PATTERN):
        self.words = words = {}
        split = regex.compile(pattern).findall

        def number(text: str) -> bytes:
            return array("I", [words.setdefault(w, len(words)) for w in split(text)]).tobytes()

        self.pieces = Pieces(number, 200_000)

    def places(self, text: str) -> np.ndarray:
        return np.frombuffer(self.pieces.read(text), np.uint32)


@cache
def coder(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, made once per worker process."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path),
                             special_tokens={})


def encode(docs: DataFrame, ranks_path: str | None = None, groups: int | None = None) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text), as the tokenizer would encode it.

    Words are shared out to ``groups`` groups, by default as many as the size
    of the texts asks for. Null and empty texts have no ids. Repeated rows and null ids are kept.
    """
    path = ranks_path or default_ranks()
    if groups is None:
        groups = word_groups(docs)
    kind = dict(docs.dtypes)["doc_id"]
    index = index_words(docs.select("doc_id", "text", F.lit(False).alias("marked")),
                        PreTokens, groups).repartition("block")

    def encode_group(rows: pa.Table) -> pa.Table:
        encode_word = coder(path).encode_ordinary
        known: dict[bytes, list[int]] = {}
        out = []
        for block, group, data in zip(*(rows.column(c).to_pylist()
                                        for c in ("block", "group", "words")), strict=True):
            flat, sizes = [], []
            for word in unpack_words(data):
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = encode_word(word.decode("utf-8", "surrogatepass"))
                flat.extend(ids)
                sizes.append(len(ids))
            packed = pack(np.array(sizes, np.int64))
            out.append({"block": block, "group": group, "check": zlib.crc32(data),
                        "ids": len(packed).to_bytes(4, "little") + packed
                        + np.array(flat, "<u4").tobytes()})
        return pa.Table.from_pylist(out, pa.schema([
            ("block", pa.int64()), ("group", pa.int32()), ("check", pa.int64()),
            ("ids", pa.binary())]))

    # The fence keeps this filter from making a second index of its own.
    coded = fence(index.select("block", "group", "words", "doc_id", "marked", "places", "extra")
                  ).where("group >= 0").groupBy("group").applyInArrow(
        encode_group, "block bigint, group int, check bigint, ids binary")

    def reassemble(documents: pa.Table, answers: pa.Table) -> pa.Table:
        groups = list(block_answers(documents, answers, "ids"))
        ids_of = [b""] * sum(len(places) for places, _ in groups)
        for places, data in groups:
            at = 4 + int.from_bytes(data[:4], "little")
            ends = at + 4 * np.cumsum(unpack(data[4:at]))
            for place, start, end in zip(places.tolist(), [at, *ends.tolist()], ends.tolist()):
                ids_of[place] = data[start:end]
        own = documents.filter(pa.compute.equal(documents["group"], -1)).select(
            ["doc_id", "places"])
        out = []
        for rows in own.to_batches(max_chunksize=500):
            texts = [b"".join(map(ids_of.__getitem__, unpack(p.as_py()).tolist()))
                     for p in rows["places"]]
            ends = np.cumsum([0, *(len(t) // 4 for t in texts)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(texts), np.int32))
            out.append(pa.RecordBatch.from_arrays([rows["doc_id"], ids], names=["doc_id", "ids"]))
        return pa.Table.from_batches(out)

    return index.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(
        reassemble, f"doc_id {kind}, ids array<int>")


@cache
def token_bytes(ranks_path: str | None = None) -> list[bytes]:
    """The bytes of each token, by id."""
    ranks = read_ranks(ranks_path or default_ranks())
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def decode(encoded: DataFrame, ranks_path: str | None = None, column: str = "text") -> DataFrame:
    """Add ``column``: the bytes that each row's ``ids`` stand for (null ids: null)."""
    path = ranks_path or default_ranks()

    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_bytes(path)
        for rows in batches:
            ids, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
            yield pa.array([b"".join(map(table.__getitem__, ids[start:end].tolist())) if valid
                            else None for start, end, valid in zip(
                                ends, ends[1:], rows.is_valid().to_pylist())], pa.binary())

    return encoded.withColumn(column, F.arrow_udf(join, "binary")("ids"))
