"""A hidden Markov language model trained and applied over partitions.

Latent states emit word classes and classes emit words. Baum-Welch counts of
states and classes are summed over all partitions in every round; word
counts come from the shuffle of distinct words (see ``vocabulary``). The
scaled forward recursion then gives the exact likelihood of every text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.llm.common import words_of, written
from mise.llm.vocabulary import block_answers, index_words, pack, unpack, unpack_words, word_groups

CLASSES = 256
STATES = 6
STAYING = 10    # times likelier at first to stay in a state than to move
# Training cuts texts into stretches of this many words, each from the start state.
STRETCH = 256
ROUNDS = 8
SCALED_EVERY = 8    # steps; the probability of so many words is far from underflow
_LANES = 4096
END = b"\n"  # no word holds white space


def word_class(word: bytes) -> int:
    """The class of a word: by its last three bytes, with one for ends of texts."""
    return 0 if word == END else 1 + zlib.crc32(word[-3:]) % (CLASSES - 1)


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


class LowerWords:
    """Reads texts as places in a growing list of lower-cased (A-Z) words and ends."""

    label = staticmethod(word_class)

    def __init__(self):
        self.words = _Words()

    def places(self, text: str) -> np.ndarray:
        words = words_of(text)
        tokens = (b" ".join(words).lower().split(b" ") if words else []) + [END]
        return np.fromiter(map(self.words.__getitem__, tokens), np.int64, len(tokens))


class Hmm(NamedTuple):
    """Start and transition probabilities, and those of classes in each state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def first(cls, states: int = STATES) -> Hmm:
        """A fixed uneven model whose states tend to stay, so that training tells them apart."""
        draws = np.random.default_rng(0)
        return cls.of(1 + draws.random(states),
                      1 + draws.random((states, states)) + STAYING * states * np.eye(states),
                      draws.random((states, CLASSES)) ** 2)

    @classmethod
    def of(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Hmm:
        """The model of expected counts, each smoothed by a hundredth."""
        return cls(*((c + 0.01) / (c + 0.01).sum(-1, keepdims=True) for c in (start, moves, emits)))


def _steps(texts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of texts by length, and per step the running texts' classes."""
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    flat = np.concatenate([texts[i] for i in order]).astype(np.intp)
    sizes = sizes[order]
    starts = np.cumsum(sizes) - sizes
    running = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), "right")
    return order, [flat[starts[:n] + t] for t, n in enumerate(running.tolist())]


def log_likelihoods(model: Hmm, texts: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each sequence of classes (each has one class at least)."""
    order, steps = _steps(texts)
    total, state = np.zeros(len(texts)), None
    for t, seen in enumerate(steps):
        if state is None:
            state = model.start[:, None] * model.emits.take(seen, 1)
            continue
        running = len(seen)
        if running < state.shape[1]:
            total[running:state.shape[1]] += np.log10(state[:, running:].sum(0))
        state = model.moves.T @ state[:, :running]
        state *= model.emits.take(seen, 1)
        if t % SCALED_EVERY == 0:
            scale = state.sum(0)
            state /= scale
            total[:running] += np.log10(scale)
    total[:state.shape[1]] += np.log10(state.sum(0))
    out = np.empty(len(texts))
    out[order] = total
    return out


def expected_counts(model: Hmm, texts: list[np.ndarray]) -> np.ndarray:
    """Expected starts, moves and emissions of the texts under the model, in one row."""
    return counts_and_likelihood(model, texts)[:-1]


def counts_and_likelihood(model: Hmm, texts: list[np.ndarray]) -> np.ndarray:
    """The expected counts, followed by the log10 probability of all texts.

    The backward pass divides by the scales of the forward pass and starts from
    each text's remaining probability, so the weights of a step add up to one.
    """
    _, steps = _steps(texts)
    ahead, emitted, scales, likelihood = [], [], {}, 0.0
    for t, seen in enumerate(steps):
        emitted.append(model.emits.take(seen, 1))
        state = model.moves.T @ ahead[-1][:, :len(seen)] if ahead else model.start[:, None]
        state = state * emitted[-1]
        if t and t % SCALED_EVERY == 0:
            scales[t] = state.sum(0)
            state /= scales[t]
            likelihood += np.log10(scales[t]).sum()
        ahead.append(state)
    moves, pull = np.zeros_like(model.moves), np.empty((len(model.start), 0))
    for t in range(len(steps) - 1, -1, -1):
        state, going = ahead[t], pull.shape[1]
        after = np.empty_like(state)
        if going:
            moves += state[:, :going] @ pull.T
            after[:, :going] = model.moves @ pull
        if going < state.shape[1]:
            left = state[:, going:].sum(0)
            likelihood += np.log10(left).sum()
            after[:, going:] = 1 / left
        state *= after
        pull = after
        pull *= emitted[t]
        emitted[t] = None
        if t in scales:
            pull /= scales[t]
    seen, weights = np.concatenate(steps), np.concatenate(ahead, axis=1)
    counts = [np.bincount(seen, w, CLASSES) for w in weights]
    return np.concatenate([ahead[0].sum(1), (moves * model.moves).ravel(), *counts, [likelihood]])


def train(texts: DataFrame, rounds: int = ROUNDS, states: int = STATES,
          least_gain: float = 0.001) -> Hmm:
    """Fit states to ``texts`` (classes: one byte per word) by Baum-Welch rounds.

    Training ends after ``rounds``, or when a round adds less than
    ``least_gain`` to the log10 probability of a token. The first rounds are
    not judged, as states part slowly at first.
    """
    model, before = Hmm.first(states), None
    for done in range(rounds):
        def count(batches: Iterator[pa.RecordBatch], model: Hmm = model
                  ) -> Iterator[pa.RecordBatch]:
            total, held = 0, []
            for rows in batches:
                for text in rows.column(0):
                    seen = np.frombuffer(text.as_py(), np.uint8)
                    held += [seen[i:i + STRETCH] for i in range(0, len(seen), STRETCH)]
                    while len(held) >= _LANES:
                        total = total + counts_and_likelihood(model, held[:_LANES])
                        held = held[_LANES:]
            if held:
                total = total + counts_and_likelihood(model, held)
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "n"])

        rows = (texts.select("classes").mapInArrow(count, "cell bigint, n double")
                .groupBy("cell").agg(F.sum("n").alias("n")).collect())
        if not rows:
            break
        *sums, likelihood = [r.n for r in sorted(rows)]
        start, moves, emits = np.split(sums, [states, states * (states + 1)])
        model = Hmm.of(start, moves.reshape(states, states), emits.reshape(states, CLASSES))
        likelihood /= emits.sum()
        if before is not None and done > 4 and likelihood - before < least_gain:
            break
        before = likelihood
    return model


def _word_counts(lists: DataFrame) -> DataFrame:
    """For each block and group its words' counts in all marked texts.

    Rows without a block hold, per class, the tokens (``check``) and the
    distinct words (``group``) of one group.
    """
    def count(rows: pa.Table) -> pa.Table:
        total: dict[bytes, int] = {}
        asked = rows.select(["block", "group", "words", "extra"]).to_pylist()
        held = [unpack_words(x["words"]) for x in asked]
        for x, words in zip(asked, held, strict=True):
            for word, n in zip(words, unpack(x["extra"]).tolist(), strict=True):
                total[word] = total.get(word, 0) + n
        out = [{"block": x["block"], "group": x["group"], "check": zlib.crc32(x["words"]),
                "class": None, "counts": pack(np.array([total[w] for w in words], np.int64))}
               for x, words in zip(asked, held, strict=True)]
        known = [(word_class(w), n) for w, n in total.items() if n]
        classes = np.array(known, np.int64).reshape(-1, 2)
        tokens = np.bincount(classes[:, 0], classes[:, 1], CLASSES).astype(np.int64)
        words = np.bincount(classes[:, 0], minlength=CLASSES)
        out += [{"block": None, "group": int(words[k]), "check": int(tokens[k]), "class": k,
                 "counts": None} for k in np.flatnonzero(words).tolist()]
        return pa.Table.from_pylist(out, pa.schema([
            ("block", pa.int64()), ("group", pa.int64()), ("check", pa.int64()),
            ("class", pa.int32()), ("counts", pa.binary())]))

    return lists.groupBy("group").applyInArrow(
        count, "block bigint, group bigint, check bigint, class int, counts binary")


def score_texts(docs: DataFrame, rounds: int = ROUNDS, groups: int | None = None) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, marked) by a model of the marked ones.

    Returns doc_id, marked, n_tokens (words and one end), n_known (tokens
    seen in marked texts), train_tokens, base_score (log10 by word counts
    with one added) and score (log10 by the hidden Markov model). Null texts
    hold only an end. Without marked texts every token is unknown.
    """
    kind = dict(docs.dtypes)["doc_id"]
    if groups is None:
        groups = word_groups(docs)
    index = written(index_words(docs, LowerWords, groups), "words")
    texts = index.where("group = -1")
    model = train(texts.where("marked").select(F.col("extra").alias("classes")), rounds)
    answers = written(_word_counts(index.where("group >= 0")), "word-counts")
    sums = {r["class"]: (r.n, r.v) for r in answers.where("block IS NULL").groupBy("class").agg(
        F.sum("check").alias("n"), F.sum("group").alias("v")).collect()}
    tokens, words = sum(n for n, _ in sums.values()), sum(v for _, v in sums.values())
    # Every class keeps room for one word never seen.
    room = np.log10([sum(sums.get(k, (0, 0))) + 1 for k in range(CLASSES)])

    def score(block: pa.Table, given: pa.Table) -> pa.Table:
        parts = list(block_answers(block, given, "counts"))
        count = np.zeros(sum(len(p) for p, _ in parts), np.int64)
        for places, data in parts:
            count[places] = unpack(data)
        gain, known = np.log10(count + 1), count > 0
        own = block.filter(pa.compute.equal(block["group"], -1))
        places = [unpack(p.as_py()) for p in own["places"]]
        classes = [np.frombuffer(x.as_py(), np.uint8) for x in own["extra"]]
        counted = np.array([gain[p].sum() for p in places])
        sizes = np.array([len(p) for p in places])
        inside = counted - np.array([room[c].sum() for c in classes])
        return pa.Table.from_arrays([
            own["doc_id"].combine_chunks(), own["marked"].combine_chunks(), pa.array(sizes),
            pa.array([int(known[p].sum()) for p in places], pa.int64()),
            pa.array(np.full(len(sizes), tokens)),
            pa.array(counted - sizes * np.log10(tokens + words + 1)),
            pa.array(log_likelihoods(model, classes) + inside)],
            names=["doc_id", "marked", "n_tokens", "n_known", "train_tokens", "base_score",
                   "score"])

    return index.groupBy("block").cogroup(
        answers.where("block IS NOT NULL").groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, marked boolean, n_tokens bigint, n_known bigint, "
               "train_tokens bigint, base_score double, score double")
