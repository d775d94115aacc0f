"""Whole job outputs compared with brute-force Python over the same tables."""

import collections
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

import brute_force as ref
from mise.functions.patterns import like_pattern
from mise.plans import engagement, ingest

FOLDERS = ["sf0.01", "odd"]


def _rows(d, table):
    return pq.read_table(os.path.join(d, f"{table}.parquet")).to_pylist()


def _requests(d):
    return {r["seq"]: r for r in _rows(d, "recipe_requests")}


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_validate_recipes(spark, folder):
    expected = {}
    for seq, r in _requests(folder).items():
        d = ref.decode_recipe(r["body"])
        if d is not None:
            expected[seq] = ref.recipe_valid(d)
    got = {r["seq"]: r["valid"] for r in ingest.validate_recipes(spark, folder).collect()}
    assert got == expected


def test_validate_ingredients(spark, folder):
    expected = {}
    for seq, r in _requests(folder).items():
        d = ref.decode_recipe(r["body"])
        if d is None or d["ingredients"] is None:
            continue
        bad = [i for i, e in enumerate(d["ingredients"])
               if e is None or e["name"] == "" or e["amount"] == 0]
        expected[seq] = (not bad, bad[0] if bad else None)
    got = {r["seq"]: (r["valid"], r["bad_position"])
           for r in ingest.validate_ingredients(spark, folder).collect()}
    assert got == expected


def _accepted(folder):
    for seq, r in _requests(folder).items():
        d = ref.decode_recipe(r["body"])
        if ref.recipe_valid(d) and ref.ingredients_valid(d):
            yield seq, r, d


def test_duplicates_and_constraints(spark, folder):
    dup = {seq: len({e["name"] for e in d["ingredients"]}) != len(d["ingredients"])
           for seq, _, d in _accepted(folder)}
    got = {r["seq"]: r["duplicate"]
           for r in ingest.reject_duplicate_ingredients(spark, folder).collect()}
    assert got == dup
    viol = {(seq, f, rule) for seq, _, d in _accepted(folder) for f, rule in ref.violations(d)}
    got = {(r["seq"], r["field"], r["rule"])
           for r in ingest.check_column_constraints(spark, folder).collect()}
    assert got == viol


def test_canonical_authors(spark, folder):
    expected = {}
    for seq, r in _requests(folder).items():
        d = ref.decode_recipe(r["body"])
        if d is not None and d["author_id"] != "":
            expected[seq] = (d["author_id"], ref.canonical_uuid(d["author_id"]))
    got = {r["seq"]: (r["author_id"], r["canonical"])
           for r in ingest.canonicalize_uuids(spark, folder).collect()}
    assert got == expected


def test_outcome_counts(spark, folder):
    expected = collections.Counter(ref.outcome(r["body"]) for r in _requests(folder).values())
    got = {r["outcome"]: r["requests"] for r in ingest.ingest_outcome_counts(spark, folder).collect()}
    assert got == dict(expected)


def test_defaults(spark, folder):
    created = {seq: (r, d) for seq, r, d in _accepted(folder) if ref.outcome(r["body"]) == "created"}
    rows = {r["seq"]: r for r in ingest.apply_defaults(spark, folder).collect()}
    assert rows.keys() == created.keys()
    for seq, (req, d) in created.items():
        row = rows[seq]
        title = d["title"][:255] if len(d["title"]) > 255 else d["title"]
        assert (row["title"], row["description"], row["instructions"]) == (
            title, d["description"], d["instructions"])
        assert row["author_id"] == ref.canonical_uuid(d["author_id"])
        assert (row["prep_time_min"], row["calories"], row["budget_tier"]) == (
            d["prep_time_min"], d["calories"], d["budget_tier"])
        assert row["created_at"].replace(tzinfo=dt.timezone.utc) == req["received_at"]
        assert row["image_url"] is None and re.fullmatch(ref.LOWER_UUID.pattern, row["id"])


def test_ingredient_lookup(spark, folder):
    stored = {r["name"]: r for r in _rows(folder, "ingredients")}
    uses = collections.Counter(
        e["name"] for _, r, d in _accepted(folder) if ref.outcome(r["body"]) == "created"
        for e in d["ingredients"])
    got = {r["name"]: (r["stored_id"], r["stored_category"], r["uses"])
           for r in ingest.ingredient_by_name(spark, folder).collect()}
    expected = {n: (stored[n]["id"] if n in stored else None,
                    stored[n]["category"] if n in stored else None, c) for n, c in uses.items()}
    assert got == expected


def test_like_counts_per_recipe(spark, folder):
    counts = collections.Counter()
    for r in {r["seq"]: r for r in _rows(folder, "like_requests")}.values():
        if ref.valid_like(r["body"]):
            counts[ref.decode_like_body(r["body"])["recipe_id"]] += 1
    got = {r["recipe_id"]: r["like_count"]
           for r in engagement.like_to_popularity(spark, folder).collect()}
    assert got == dict(counts)


def _handled(folder):
    for m in _rows(folder, "like_messages"):
        if m["topic"] != "recipe-likes":
            continue
        ev = ref.decode_event(m["value"])
        canonical = ref.canonical_uuid(ev["recipe_id"]) if ev else None
        yield m, ev, canonical


def test_popularity_and_handler(spark, folder):
    counts = collections.Counter(c for _, ev, c in _handled(folder) if c is not None)
    got = {r["recipe_id"]: r["like_count"]
           for r in engagement.recipe_popularity(spark, folder).collect()}
    assert got == dict(counts)
    routes = {}
    for m, ev, c in _handled(folder):
        n = ref.retry_count(m["headers"])
        routes[(m["partition"], m["offset"])] = (
            "none" if c is not None else "retry" if n < 3 else "dlq")
    got = {(r["partition"], r["offset"]): r["route"]
           for r in engagement.apply_handler(spark, folder).collect()}
    assert got == routes


def test_search_after_ingest(spark, folder):
    assert like_pattern("soup") == "%soup%"
    rx = re.compile(".*soup.*", re.IGNORECASE | re.DOTALL)
    stored = [(r["id"], r["title"], r["created_at"], None, r["budget_tier"], r["prep_time_min"])
              for r in _rows(folder, "recipes")]
    new = [(None, d["title"][:255] if len(d["title"]) > 255 else d["title"], req["received_at"],
            seq, d["budget_tier"], d["prep_time_min"])
           for seq, req, d in _accepted(folder) if ref.outcome(req["body"]) == "created"]
    expected = collections.Counter((t, s) for _, t, _, s, b, p in stored + new
                                   if t is not None and rx.fullmatch(t) and b is not None
                                   and b <= 2 and p is not None and p <= 30)
    got = collections.Counter((r["title"], r["source_seq"])
                              for r in ingest.search_after_ingest(spark, folder).collect())
    assert got == expected
