"""Quality rules, languages, licenses, benchmark overlaps and the pipeline's stages."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from mise.llm import queries
from mise.llm.decontaminate import benchmark_overlaps
from mise.llm.language import fit_languages, identify_language
from mise.llm.licenses import NAMES, TEMPLATES, LicenseScanner
from mise.llm.quality import line_fails, quality_report, repeated_words


def test_repeated_words_match_a_plain_count():
    draw = random.Random(1)
    for size in (0, 7, 8, 9, 60, 400):
        words = [draw.choice([b"a", b"b"]) for _ in range(size)]
        seen = Counter(tuple(words[i:i + 8]) for i in range(size - 7))
        inside = {i + k for i in range(size - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert repeated_words(words) == len(inside)


def test_lines_are_judged_alone():
    # Made-up page lines.
    assert line_fails("Home | News | Sport | Weather | About")
    assert line_fails("We use cookies to improve this site.")
    assert line_fails("BUY!! NOW!! CHEAP!! OFFER!! TODAY!!")
    assert line_fails("one two three four five six seven eight nine ten eleven twelve")
    assert not line_fails("The committee met on Tuesday and agreed on a plan.")
    assert not line_fails("Chapter One") and not line_fails(" ")


def test_quality_of_odd_texts(spark, odd_docs):
    got = odd_docs.select("doc_id", quality_report(F.col("text"), True).alias("r")).collect()
    by_id = {r.doc_id: r.r for r in got}
    assert by_id[1].kept is False and by_id[2].n_words == 0 and by_id[3].clean_text == ""
    assert by_id[4].n_words == 36000 and by_id[4].base_failed
    assert by_id[1] == by_id[5]
    assert odd_docs.limit(0).select(quality_report(F.col("text"))).count() == 0


def test_languages_are_told_apart_on_held_out_documents(spark, medium_dir, odd_docs):
    found = queries.document_languages(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.93
    model = fit_languages(spark.createDataFrame([], "text string, lang string"))
    odd = odd_docs.select(identify_language(F.col("text"), model).alias("r")).select("r.*").distinct()
    assert [tuple(r) for r in odd.collect()] == [("und", 0.0, True)]


def test_texts_in_no_learned_language_are_rejected(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").where("length(text) > 400")
    rejected = F.avg(F.col("r.rejected").cast("int"))

    def judged(rows, model):
        return rows.select("lang", identify_language(F.col("text"), model).alias("r"))

    for left_out in ("de", "fr"):
        model = fit_languages(docs.where(F.col("lang") != left_out).select("text", "lang"))
        unknown = judged(docs.where(F.col("lang") == left_out), model)
        assert unknown.agg(rejected).first()[0] > 0.8
    even = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    model = fit_languages(docs.where(even).select("text", "lang"))
    assert judged(docs.where(~even), model).agg(rejected).first()[0] < 0.03
    draw = random.Random(3)
    # Made-up letter junk.
    junk = [(" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(2000)),
             "xx") for _ in range(20)]
    assert judged(spark.createDataFrame(junk, "text string, lang string"), model).agg(
        rejected).first()[0] == 1


def test_language_verdicts_do_not_depend_on_length(spark, medium_dir):
    """Each language's texts, once alone and once repeated a hundred times."""
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    model = fit_languages(docs.select("text", "lang"))
    some = docs.where("length(text) BETWEEN 600 AND 3000").where(F.col("doc_id") % 7 == 0)

    def verdict(text):
        return identify_language(text, model)

    rows = some.select("lang", verdict(F.col("text")).alias("once"),
                       verdict(F.repeat(F.concat("text", F.lit("\n")), F.lit(100))).alias("often"))
    rows = rows.collect()
    same = [r for r in rows if r.once[0] == r.often[0] and r.once[2] == r.often[2]]
    assert {r.lang for r in rows} == {"de", "en", "es", "fr"} and len(same) > 0.98 * len(rows)


def test_license_wordings_are_confirmed_word_by_word():
    scan = LicenseScanner().scan
    found = scan("Some text.\nReleased under the MIT License.\nMore.\n"
                 "This work is licensed under the GNU General Public License, version 2.")
    assert [(x["license"], x["offset"]) for x in found] == [("MIT", 11), ("GPL-2.0", 49)]
    assert scan("Licensed under the Apache License, Version 3.0.") == []
    assert scan("He lost his driving license in May.") == scan(None) == scan("") == []


def test_public_notices_headers_and_tags_are_found():
    scan = LicenseScanner().scan
    bsd = """Copyright (c) 2015, The Authors. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.
"""
    third = """
3. Neither the name of the University nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission.
"""
    disclaimer = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
    gnu = """# This {0} is free software; you can redistribute it and/or
# modify it under the terms of the GNU {1}General Public License as
# published by the Free Software Foundation; either version {2}
# of the License, or (at your option) any later version."""
    isc = """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    texts = {
        bsd + disclaimer: ["BSD-2-Clause"], bsd + third + disclaimer: ["BSD-3-Clause"],
        (bsd + third).replace("* Redis", "1. Redis").replace("\n", " "): ["BSD-3-Clause"],
        gnu.format("program", "", 2): ["GPL-2.0"], gnu.format("program", "", 3): ["GPL-3.0"],
        gnu.format("library", "Lesser ", 3): ["LGPL-3.0"],
        gnu.format("library", "Lesser ", 2.1): [], gnu.format("program", "Affero ", 3): ["AGPL-3.0"],
        isc: ["ISC"], "Licensed under the GNU GPL.": [],
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work.": ["CC0-1.0"],
        "// SPDX-License-Identifier: (GPL-2.0-or-later WITH Some-exception) OR MIT": ["GPL-2.0", "MIT"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.":
            ["CC-BY-4.0"],
    }
    for text, licenses in texts.items():
        assert [x["license"] for x in scan("Some text.\n" + text)] == licenses, text
    for spdx, wording in TEMPLATES + tuple((x, f"SPDX-License-Identifier: {x}") for x in NAMES):
        assert [x["license"] for x in scan(f"Read this. {wording}\nMore text.")] == [spdx], wording


def test_every_statement_of_a_line_has_its_own_offset():
    scan = LicenseScanner().scan
    line = "Licensed under CC BY 4.0. Released under the MIT License. Released under the MIT License."
    for around in ("", "many words of plain text without any line break. " * 500):
        found = scan(f"{around}{line} {around}")
        assert [(x["license"], x["offset"] - len(around)) for x in found] == [
            ("CC-BY-4.0", 0), ("MIT", 26), ("MIT", 58)]


def test_wrapped_statements_are_found_wherever_the_line_breaks():
    scan = LicenseScanner().scan
    words = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.".split()
    for i in range(1, len(words)):
        text = f"/*\n * {' '.join(words[:i])}\n * {' '.join(words[i:])}\n */"
        assert [(x["license"], x["offset"]) for x in scan(text)] == [("MPL-2.0", 6)]
    assert [x["license"] for x in scan("Released under the MIT\nLicense.")] == ["MIT"]


def test_leaks_survive_changed_words_and_clean_texts_stay_clean(spark):
    draw = random.Random(2)

    def word():
        return "".join(draw.choice("abcdefgh") for _ in range(5))

    items = [[word() for _ in range(40)] for _ in range(6)]
    changed = [w if i % 9 else "other" for i, w in enumerate(items[3])]
    texts = [(1, " ".join([word() for _ in range(50)] + changed + [word()])), (2, None), (3, ""),
             (4, " ".join(word() for _ in range(3000))), (5, " ".join(items[0]).upper() + "!")]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)],
                                      "item_id bigint, text string")
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    got = benchmark_overlaps(docs, benchmark).collect()
    assert sorted((r.doc.doc_id, r.item_id, r.first_word, r.end_word) for r in got) == [
        (1, 3, 51, 86), (5, 0, 0, 40)]
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
    assert benchmark_overlaps(docs.limit(0), benchmark).count() == 0


def test_leaks_match_a_comparison_of_all_places(spark):
    """Passages with up to two changed words, cut at either end of a text or whole."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(500)]
    items = [draw.choices(words, k=draw.choice([3, 8, 11, 15, 30, 60])) for _ in range(40)]
    texts = []
    for _ in range(60):
        text = draw.choices(words, k=draw.randrange(80))
        for item in draw.sample(items, draw.randrange(3)):
            part = list(item)
            if len(part) >= 15:
                for i in draw.sample(range(len(part)), 2):
                    part[i] = "changed"
            text += part + draw.choices(words, k=draw.randrange(9))
        texts.append(text[draw.choice([0, 0, 20]):])

    def leaked(text, item):
        for shift in range(-len(item), len(text)):
            equal = [w == item[i - shift] for i, w in enumerate(text) if 0 <= i - shift < len(item)]
            if len(item) < 11:
                if len(equal) == len(item) and all(equal):
                    return True
                continue
            # The best stretch: equal words count a quarter, changed ones cost three quarters.
            runs = [(sum(0.25 if e else -0.75 for e in equal[a:b]), sum(equal[a:b]))
                    for a in range(len(equal)) for b in range(a, len(equal) + 1)] if sum(equal) > 6 else []
            if runs and max(runs)[1] >= min(13, max(6.6, 0.6 * len(item))):
                return True
        return False

    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if leaked(text, item)}
    docs = spark.createDataFrame([(d, " ".join(t), d) for d, t in enumerate(texts)] * 2,
                                 "doc_id bigint, text string, item_id bigint")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)],
                                      "item_id bigint, text string")
    found = Counter((r.doc.item_id, r.item_id) for r in benchmark_overlaps(docs, benchmark).collect())
    assert len(expected) > 30 and set(found) == expected
    assert all(n % 2 == 0 for n in found.values())  # repeated rows are each reported


def test_short_and_unspaced_benchmark_items_are_found(spark):
    # Made-up questions.
    items = [(1, "What is the capital of Peru?"), (2, "水の沸点は何度ですか"), (3, "..."),
             (4, "长江是中国最长的河流它流入哪一个海"), (5, "Name ten rivers of the north in order of length")]
    texts = [(1, "He asked: what is the capital of Peru, and left."), (2, "問題。水の沸点は何度ですか。答え"),
             (3, "What is the capital of Chile?"), (4, "请问长江是中国最长的河流它流入哪一个海呢"),
             (5, "name ten rivers of the north in order of length"), (6, "水の沸点は何度でしょう"), (7, "of")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = benchmark_overlaps(docs, benchmark).collect()
    assert sorted((r.doc.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (4, 4), (5, 5)]
    assert all(r.same_words == r.item_words for r in found)


def test_stages_keep_columns_of_odd_and_empty_tables(spark, medium_dir, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit("en"))
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, medium_dir).columns == docs.columns
            stage(spark, table, medium_dir).collect()
    kept = corpus_pipeline.keep_one_of_each(spark, docs, medium_dir)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 4, 7]
    # Made-up rows: a repeated one, and another document that shares a copy's id.
    more = docs.union(docs.where("doc_id IN (1, 4, 5)")).union(docs.where("doc_id = 7").withColumn(
        "doc_id", F.lit(5).cast("bigint")))
    kept = corpus_pipeline.keep_one_of_each(spark, more, medium_dir).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 1, 2, 4, 5] and len(set(kept)) == 5
    assert corpus_pipeline.encode_tokens(spark, docs.limit(0), medium_dir).count() == 0
