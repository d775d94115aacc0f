"""Runs, collocations and rank-array encoding against plain versions."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mise.llm import collocations as phrases
from mise.llm.periods import find_runs, periodic_runs
from mise.llm.rank_bpe import decode_ids, default_tokenizer, encode_text, merger


def plain_runs(words, min_length=12):
    """(start, length, period) by comparing the words at every lag."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            first = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at + q - first >= max(min_length, 2 * q):
                found.setdefault((first, at + q), q)
            at += 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_runs_equal_a_scan_of_every_lag():
    draw = random.Random(4)
    fibonacci, other = [0], [0, 1]
    while len(other) < 600:
        fibonacci, other = other, other + fibonacci
    texts = [[], [0] * 500, other, [bin(i).count("1") % 2 for i in range(600)],
             ([0, 0, 1] * 20 + [0, 0]) * 8]
    for _ in range(200):
        words = [draw.randrange(draw.choice([1, 2, 40])) for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            again = words[-draw.randint(1, 90):] or [1]
            words += (again * draw.randint(2, 6))[:draw.randint(1, 500)] + [draw.randrange(3)]
        texts.append(words)
    for words, runs in zip(texts, find_runs([np.array(t, np.int64) for t in texts]), strict=True):
        assert list(map(tuple, runs.tolist())) == plain_runs(words)


def test_collapsed_texts_keep_the_first_period(spark, odd_docs):
    rows = odd_docs.select("text", periodic_runs(F.col("text")).alias("r")).collect()
    assert len(rows) == 7
    for text, r in rows:
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, 36000, 4)]
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert r.n_words == len(words)
        assert [(x.start, x.length, x.period) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert odd_docs.limit(0).select(periodic_runs(F.col("text"))).count() == 0


def plain_collocations(rows, min_count, top):
    counts, totals, out = {}, Counter(), []
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for i in range(len(words))
                       for k in range(1, 6) if i + k <= len(words))
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in often.items():
            around = [b for q, b in often.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if max(around, default=0) < a:
                score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k)
                               for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, group, top, least", [(10**6, 10**9, 50, 5), (700, 400, 1000, 8)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, block, group, top, least):
    """The small sizes cut frequent phrases through many blocks and groups."""
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    monkeypatch.setattr(phrases, "GROUP_WORDS", group)
    draw = random.Random(5)
    words = ["the", "of", "New", "york", "é", "x\x01y", "b\x1cq", "中文", *map(str, range(30))]
    marks = [" "] * 12 + [", ", ".\n", "\t", "  ", "!"]

    def text():
        return "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randint(0, 60)))

    copied = "a copied line of the new york times again and again"
    rows = [(draw.choice(["en", "en", "de", None]), draw.choice([text(), text(), copied, None, ""]))
            for _ in range(400)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("a", F.lit(1))
    found = phrases.collocations(docs.repartition(3), least, top)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, least, top)


def test_longer_windows_hold_frequent_pairs_only(spark):
    """Common words in ever new company fill windows of two words, but no longer ones."""
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words[i * step % 40] for i in range(40)) for step in (1, 3, 7, 9, 11, 13)]
    docs = spark.createDataFrame([("en", t) for t in texts + ["new york times"] * 5],
                                 "lang string, text string")
    blocks = phrases.written(phrases.read_blocks(docs.coalesce(1)), "blocks")
    common = phrases.common_buckets(blocks, 5)
    short = phrases.count_phrases(phrases.group_windows(blocks, common, []), [], 5)
    assert {r.phrase for r in short.where("n_words = 2").collect()} == {"new york", "york times"}
    row, = phrases.group_windows(blocks, common, [], 5, phrases.pair_buckets(short)).collect()
    assert phrases.unpack_words(row.words) == [b"new", b"times", b"york"]
    assert phrases._unpack(row.windows, 6).T.tolist() == [[1, 3, 2, 0, 0, 5]]


def test_collocations_of_nothing(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert {r.lang for r in phrases.collocations(docs).collect()} == {"und"}


def test_merged_ids_equal_the_tokenizer(spark, odd_docs):
    """Random texts mix words, white space of all kinds, special tokens and long runs."""
    plain = Tokenizer.from_file(default_tokenizer())
    draw = random.Random(6)
    letters = ["the ", "'ll", "<|endoftext|>", *"abcdeh  \n\t\r'é中😀0!.\x1c\x85\xa0 ́\x00"]
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 50))) for _ in range(3000)]
    texts += ["".join(draw.choices("abct", k=3000)), "a" * 5000, ""]
    texts += [r.text or "" for r in odd_docs.collect()]
    for text, ids in zip(texts, merger(default_tokenizer()).encode(texts), strict=True):
        expected = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert merger(default_tokenizer()).decode(ids) == plain.decode(
            expected, skip_special_tokens=False)
    rows = odd_docs.select("text", encode_text(F.col("text")).alias("ids")).select(
        "text", decode_ids(F.col("ids")).alias("back")).collect()
    assert [r.back for r in rows] == [r.text or "" for r in rows] and len(rows) == 7


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        merger(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
