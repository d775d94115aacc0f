"""Archives, token files, encodings, shards, fingerprints and the language model."""

import itertools
import os
import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mise.llm import hmm, queries, token_files, warc
from mise.llm.bpe import PATTERN, decode, default_ranks, encode, read_ranks
from mise.llm.common import open_shared
from mise.llm.shards import Shard, number_slots, place, tree
from mise.llm.simhash import near_duplicates, near_links
from mise.llm.vocabulary import pack, pack_words, unpack, unpack_words


def test_packed_numbers_and_words_round_trip():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 2**32 - 1])
    assert unpack(pack(numbers)).tolist() == numbers.tolist()
    words = [b"", b"a\x00b", "é".encode() * 100]
    assert unpack_words(pack_words(words)) == words and unpack_words(pack_words([])) == []


def test_ids_equal_the_tokenizer_and_decode_to_the_text(odd_docs):
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=read_ranks(default_ranks()),
                              special_tokens={})
    rows = decode(encode(odd_docs), column="back").collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == plain.encode_ordinary(texts[r.doc_id])
        assert bytes(r.back) == texts[r.doc_id].encode()
    assert encode(odd_docs.limit(0)).count() == 0


def test_token_files_round_trip_and_notice_damage(spark, odd_docs, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(odd_docs, tokenizer, 2, f"{tmp_path}/tokens")
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 7]
    ends = [r.start + len(r.ids) // 4 for r in rows]
    assert [r.start for r in rows] == [0, *ends[:-1]]
    assert bytes(rows[2].ids) == bytes(rows[3].ids) == (2).to_bytes(4, "little")
    path = files.first().path
    data = bytearray(open(path, "rb").read())
    data[len(token_files.MAGIC) + 3] ^= 1
    open(path, "wb").write(data)
    with pytest.raises(Exception, match="damaged"):
        token_files.read_token_files(files).collect()
    assert token_files.read_token_files(files.limit(0)).count() == 0


def test_pieces_give_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, coder = Tokenizer.from_file(path), token_files.PieceCoder(path)
    draw = random.Random(6)
    parts = [" ", " ", " ", "\n", "\t", "\u00a0", "word", "it's", "12", "é", "?!", "<|endoftext|>", "\u0120"]
    for size in (0, 1, 2, 5, 9, 30, 2000) * 40:
        text = "".join(draw.choice(parts) for _ in range(size))
        ids = np.frombuffer(coder.read(text), np.uint32).tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text


def test_words_around_line_breaks_are_encoded_once(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, coder, seen = Tokenizer.from_file(path), token_files.PieceCoder(path), []
    encode = coder.encode
    monkeypatch.setattr(coder, "encode", lambda text, *more: seen.append(text) or encode(text, *more))
    for text in ("An élan ends.\nNothing\nelse", "An end ends.\nNothing", "An élan\nelse it's\n'll"):
        ids = np.frombuffer(coder.read(text), np.uint32).tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids
    assert [sum(word in text for text in seen) for word in ("Nothing", "else", "élan")] == [1, 1, 1]


def test_repeated_words_of_texts_read_together_are_looked_up_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, coder, asked = Tokenizer.from_file(path), token_files.PieceCoder(path), Counter()

    class Known(dict):
        def get(self, piece):
            asked[piece] += 1
            return super().get(piece)

    coder.known = Known()
    texts = ["skipped", "to and fro " * 50 + "end", None, "", "one", " and",
             "fro  to", "to ", "x and\nfro to, and"]
    got = coder.read_all(pa.array(texts)[1:])
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in got] == [
        whole.encode(text or "", add_special_tokens=False).ids for text in texts[1:]]
    assert asked["and"] == asked["fro"] == asked["to"] == 1
    assert coder.read_all(pa.array(["", "one", None])) == [b"", coder.read("one"), b""]
    assert coder.read_all(pa.array([], pa.string())) == []


def test_range_coder_on_skewed_and_single_tokens():
    draw = np.random.default_rng(3)
    for ids in (np.array([7]), np.full(5000, 3), draw.geometric(0.01, 70_001) % 50_000):
        table = token_files.Table.of(ids)
        slots = np.repeat(np.arange(len(table.tokens)), table.shares.astype(np.int64))
        data = token_files.encode_block(ids, table)
        assert token_files.decode_block(data, len(ids), table, slots).tolist() == ids.tolist()


def test_archives_read_alike_in_ranges_of_any_size(spark, tmp_path):
    inner = warc.record(99, None, b"inside another record", "2026-01-01T00:00:00Z").decode("latin-1")
    pages = spark.createDataFrame(
        [(i, f"http://site/{i} x", "".join(chr(65 + (i * k) % 50) for k in range(50 * i)))
         for i in range(40)] + [(50, None, None), (51, "u", "same " * 300), (52, "v", "same " * 300),
                                (53, "w", inner), (51, "x", "short")], "page_id bigint, url string, html string")
    files = warc.write_warc(pages, f"{tmp_path}/archive")
    key, found = "spark.sql.files.maxPartitionBytes", []
    for size in ("300b", "7000b", "128m"):
        before = spark.conf.get(key)
        spark.conf.set(key, size)
        found.append(sorted((r.record_id, r.record_type, r.payload_bytes, r.payload_digest)
                            for r in warc.read_warc(files).collect()))
        spark.conf.set(key, before)
    assert found[0] == found[1] == found[2] and len(found[0]) == 45
    kinds = {r[0]: r[1:] for r in found[0] if r[2] != 5}
    assert [r[1] for r in found[0] if r[2] == 5] == ["response"]  # shares the id of a revisit
    old, new = kinds[f"<{warc.PAGE_ID}51>"], kinds[f"<{warc.PAGE_ID}52>"]
    assert (old[0], new[0]) == ("revisit", "response") and old[1:] == new[1:]
    with open_shared(files.first().path) as file:
        assert next(warc.records(file, 0, 1))[0] == 0


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(3000).selectExpr("if(id = 7, null, id) AS doc_id", "id % 3 AS slot_hint")
    for count in (40, 41, 55):
        both = place(place(rows, "doc_id", tree(count)), "doc_id", tree(count + 1), "grown")
        moved = both.where("shard <> grown").select("grown").distinct().collect()
        assert [r.grown for r in moved] == [count]
    slots = number_slots(place(rows, "doc_id", tree(40)), "doc_id", bins=8)
    assert slots.groupBy("shard").agg(F.min("slot"), F.max("slot") - F.count("*"), F.count_distinct(
        "slot") - F.count("*")).where("`min(slot)` <> 0").count() == 0
    heavy = place(rows, "doc_id", [Shard(0, 0, 0, 3.0), Shard(1, 1, 1, 1.0)])
    assert 0.7 < heavy.where("shard = 0").count() / 3000 < 0.8


@pytest.mark.parametrize("crowd", [2, 64])
def test_fingerprint_links_connect_what_pairs_would(spark, crowd):
    draw = random.Random(4)
    seeds = [draw.getrandbits(64) for _ in range(12)]
    prints = {s for s in seeds} | {s ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64))
                                   for s in seeds for _ in range(12)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)

    def groups(links):
        root = {p: p for p in prints}

        def find(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in links:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return {p: find(p) for p in prints}

    near = [(a, b) for a, b in itertools.combinations(prints, 2) if bin((a ^ b) & (2**64 - 1)).count("1") < 3]
    got = near_links(spark.createDataFrame([(p,) for p in prints], "print bigint"), crowd=crowd)
    assert groups((r.a, r.b) for r in got.collect()) == groups(near)


def test_copies_share_the_smallest_id(odd_docs):
    got = {r.doc_id: r.component_id for r in near_duplicates(odd_docs).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4, 5: 1, None: None, 7: 7}


def test_likelihood_is_exact_and_training_raises_it():
    draw = np.random.default_rng(5)
    model = hmm.Hmm.first(3)
    text = draw.integers(0, 4, 5).astype(np.uint8)
    total = sum(np.prod([model.start[p[0]] * model.emits[p[0], text[0]], *(
        model.moves[a, b] * model.emits[b, c] for a, b, c in zip(p, p[1:], text[1:]))])
        for p in itertools.product(range(3), repeat=5))
    assert hmm.log_likelihoods(model, [text])[0] == pytest.approx(log10(total))
    texts = [np.tile(np.array([1, 2, 3], np.uint8), n) for n in (1, 5, 9)]
    scores = []
    for _ in range(6):
        counts = hmm.expected_counts(model, texts)
        assert counts[12:].sum() == pytest.approx(45)
        scores.append(hmm.log_likelihoods(model, texts).sum())
        start, moves, emits = np.split(counts, [3, 12])
        model = hmm.Hmm.of(start, moves.reshape(3, 3), emits.reshape(3, -1))
    assert scores == sorted(scores)


def test_counts_of_improbable_texts_of_all_lengths_are_exact():
    draw = np.random.default_rng(6)
    emits = draw.random((3, hmm.CLASSES)) * 1e-12
    model = hmm.Hmm(np.array([1, 1e-12, 1e-12]), 1e-12 + np.diag([1.0, 0.5, 0.2]), emits)
    texts = [draw.integers(0, 9, n).astype(np.uint8) for n in (8, 1, 9, 2, 40, 17, 16, 9)]
    starts, moves, seen, total = np.zeros(3), np.zeros((3, 3)), np.zeros((3, hmm.CLASSES)), []
    for text in texts:
        ahead, back, logs = [model.start * emits[:, text[0]]], [np.ones(3)], 0
        for c in text[1:]:
            logs += log10(ahead[-1].sum())
            ahead.append(ahead[-1] / ahead[-1].sum() @ model.moves * emits[:, c])
        for c in text[:0:-1]:
            back.append(model.moves @ (emits[:, c] * back[-1] / back[-1].sum()))
        back.reverse()
        total.append(logs + log10(ahead[-1].sum()))
        for i, c in enumerate(text):
            weight = ahead[i] * back[i]
            seen[:, c] += weight / weight.sum()
            if i:
                pair = np.outer(ahead[i - 1], emits[:, c] * back[i]) * model.moves
                moves += pair / pair.sum()
        starts += ahead[0] * back[0] / (ahead[0] * back[0]).sum()
    assert hmm.log_likelihoods(model, texts) == pytest.approx(total)
    assert hmm.counts_and_likelihood(model, texts) == pytest.approx(
        np.concatenate([starts, moves.ravel(), seen.ravel(), [sum(total)]]))


def test_scores_match_plain_word_counts(odd_docs):
    docs = odd_docs.withColumn("marked", F.coalesce(F.col("doc_id") != 7, F.lit(True)))
    texts = {r.doc_id: ((r.text or "").lower().encode().split() + [b"\n"], r.marked)
             for r in docs.collect()}
    seen = Counter(w for words, marked in texts.values() if marked for w in words)
    room = seen.total() + len(seen) + 1
    for r in hmm.score_texts(docs, rounds=1).collect():
        words = texts[r.doc_id][0]
        assert (r.n_tokens, r.train_tokens) == (len(words), seen.total())
        assert r.n_known == sum(seen[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(log10((seen[w] + 1) / room) for w in words))
        assert r.score < 0
    assert hmm.score_texts(docs.limit(0), rounds=1).count() == 0


def test_the_markov_model_beats_word_counts_on_held_out_texts(spark, medium_dir):
    rows = queries.modelled_documents(spark, medium_dir).where("held_out")
    r = rows.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base"),
                 F.sum("n_tokens").alias("n")).first()
    assert r.score - r.base > 0.1 * r.n


def test_fewer_shards_than_the_tree_starts_with_are_refused(spark, small_dir):
    with pytest.raises(ValueError, match="at least 40"):
        queries.document_shards(spark, small_dir, 12)
