"""Byte-level BPE from a tokenizer file, merged in arrays of adjacent ranks.

A word's parts stand next to each other, and beside them the rank of the
merge that would join each two neighbours. The lowest rank is looked for
again and again; the boundary it belongs to is deleted and the ranks on both
sides are refreshed. Words of like length share one matrix, so numpy takes
each step for thousands of them. In long runs of characters, where every
search would pass over the whole run, the ranks wait in a priority queue
instead. Workers remember the ids of words they have met, so no rows move
between tasks.

Ids travel as bytes: four for each, unsigned, the low byte first.
"""

from __future__ import annotations

import json
import os
from bisect import bisect
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from mise.llm.common import values

WORD = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SHORT = 64           # bytes up to which a word is searched through for each merge
TOGETHER = 4096      # words merged in one matrix
KNOWN = 400_000      # words, and pieces of text, that a worker remembers
EDGE = 0xFFFFFFFF    # stands after a word's last part and joins with nothing
NEVER = np.int64(1 << 40)


def byte_names() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class Merger:
    """The merges of a tokenizer file and the texts of its tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as lines:
            spec = json.load(lines)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and splitter.get("type") == "ByteLevel"
                 and splitter["use_regex"] and not splitter["add_prefix_space"]
                 and not (spec["normalizer"] or model.get("dropout") or model.get("ignore_merges")))
        names = [t for t in spec["added_tokens"]
                 if not (t["single_word"] or t["lstrip"] or t["rstrip"])]
        if not plain or len(names) < len(spec["added_tokens"]):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = model["vocab"]
        letters = byte_names()
        self.letters = [ids[c] for c in letters]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.made = [ids[a + b] for a, b in pairs]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        keys = np.array([a << 32 | b for a, b in self.ranks] or [0], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ranks = keys[order], order if self.ranks else np.array([NEVER])
        self.joined = np.array([*self.made, 0], np.uint64)
        self.special = {t["content"]: t["id"] for t in names}
        self.cut = regex.compile("|".join(map(regex.escape, sorted(
            self.special, key=len, reverse=True)))) if self.special else None
        byte_of = {c: b for b, c in enumerate(letters)}
        self.bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.bytes[i] = bytes(map(byte_of.__getitem__, token))
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.words = regex.compile(WORD).findall
        self.known_words: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each two parts, ``NEVER`` where there is none."""
        pairs = left << np.uint64(32) | right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.key_ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Join neighbours of lowest rank, the first of equals, until no word has any left."""
        width = max(map(len, words)) + 1
        letters = np.array(self.letters, np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        parts = np.full((len(words), width), EDGE, np.uint64)
        parts[np.arange(width) < sizes[:, None]] = letters[np.frombuffer(b"".join(words), np.uint8)]
        done = parts.copy()
        ranks = np.full(parts.shape, NEVER)
        ranks[:, :-1] = self.rank(parts[:, :-1], parts[:, 1:])
        row, columns = np.arange(len(words)), np.arange(width)
        while len(row):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(row)), at]
            ready = lowest == NEVER
            done[row[ready]] = parts[ready]
            row, at, lowest = row[~ready], at[~ready], lowest[~ready]
            every = np.arange(len(row))
            shift = np.minimum(columns + (columns > at[:, None]), width - 1)
            parts = np.take_along_axis(parts[~ready], shift, axis=1)
            ranks = np.take_along_axis(ranks[~ready], shift, axis=1)
            parts[every, at] = self.joined[lowest]
            ranks[every, at] = self.rank(parts[every, at], parts[every, at + 1])
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self.rank(parts[inner, at[inner] - 1],
                                                    parts[inner, at[inner]])
        left = done != EDGE
        data, ends = done[left].astype("<u4").tobytes(), 4 * np.cumsum(left.sum(axis=1))
        return [data[a:b] for a, b in pairwise([0, *ends.tolist()])]

    def merge_long(self, word: bytes) -> bytes:
        """The same for one word of any length; joined parts leave None behind."""
        parts = [self.letters[b] for b in word]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        waiting = [(rank, i) for i, pair in enumerate(pairwise(parts))
                   if (rank := self.ranks.get(pair)) is not None]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            j = after[i]
            if j == len(parts) or self.ranks.get((parts[i], parts[j])) != rank:
                continue  # one of the two has been joined to another part since
            parts[i], parts[j] = self.made[rank], None
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(parts):
                    new = self.ranks.get((parts[left], parts[after[left]]))
                    if new is not None:
                        heappush(waiting, (new, left))
        return np.array([p for p in parts if p is not None], "<u4").tobytes()

    def learn_words(self, words: Iterable[str]) -> None:
        if len(self.known_words) >= KNOWN:
            self.known_words.clear()
        new = list(set(words).difference(self.known_words))
        data = [w.encode("utf-8", "surrogatepass") for w in new]
        order = np.argsort(np.fromiter(map(len, data), np.int64, len(data)), kind="stable")
        for some in batched(order.tolist(), TOGETHER):
            of_size = [data[i] for i in some]
            short = bisect(of_size, SHORT, key=len)
            ids = self.merge(of_size[:short]) if short else []
            ids += map(self.merge_long, of_size[short:])
            self.known_words.update(zip(map(new.__getitem__, some), ids, strict=True))

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without special tokens.

        Texts are cut before single spaces, across which no word reaches.
        Pieces that repeat are looked up; words are merged once.
        """
        if len(self.known_pieces) >= KNOWN:
            self.known_pieces.clear()
        pieces = [text.split(" ") for text in texts]
        new = set().union(*(p[1:] for p in pieces)).difference(self.known_pieces)
        runs = {p for p in new if not p or p[0].isspace()}
        if runs:  # texts with more white space after a space are split as a whole
            pieces = [p if runs.isdisjoint(p) else [text]
                      for text, p in zip(texts, pieces, strict=True)]
            new = set().union(*(p[1:] for p in pieces)).difference(self.known_pieces)
        new = list(new)
        firsts = [self.words(p[0]) for p in pieces]
        words = self.words(" " + " ".join(new)) if new else []
        self.learn_words(chain(words, *firsts))
        ids = self.known_words.__getitem__
        coded = list(map(ids, words))
        starts = [i for i, word in enumerate(words) if word[0] == " "]  # each opens a piece
        for piece, (a, b) in zip(new, pairwise([*starts, len(words)]), strict=True):
            self.known_pieces[piece] = coded[a] if b - a == 1 else b"".join(coded[a:b])
        known = self.known_pieces.__getitem__
        return [b"".join((*map(ids, first), *map(known, p[1:])))
                for first, p in zip(firsts, pieces, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; a special token's name in a text is that token."""
        if self.cut is None or not any(name in text for text in texts for name in self.special):
            return self.encode_plain(texts)
        between = [self.cut.split(text) for text in texts]
        plain = iter(self.encode_plain([p for parts in between for p in parts]))
        out = []
        for text in texts:
            names = [self.special[n].to_bytes(4, "little") for n in self.cut.findall(text)]
            out.append(next(plain) + b"".join(n + next(plain) for n in names))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(
            "utf-8", "replace")


@cache
def merger(path: str) -> Merger:
    """The tokenizer of a file, once per worker process."""
    return Merger(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_text(text: Column, path: str | None = None) -> Column:
    """The packed ids of each text; null and empty texts have none (zero bytes)."""
    path = path or default_tokenizer()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read = merger(path).encode
        for texts in batches:
            yield pa.array([ids for some in batched(values(texts), 200)
                            for ids in read([t or "" for t in some])], pa.binary())

    return F.arrow_udf(encode, "binary")(text)


def decode_ids(ids: Column, path: str | None = None) -> Column:
    """The text that packed ids stand for, special tokens by their names (null: null)."""
    path = path or default_tokenizer()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read = merger(path).decode
        for rows in batches:
            yield pa.array([None if i is None else read(i) for i in values(rows)], pa.string())

    return F.arrow_udf(decode, "string")(ids)
