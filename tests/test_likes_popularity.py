"""Like capture and popularity rules, laws and sketch accuracy."""

import datetime as dt
import json
import os

import pytest

import brute_force as ref
from mise import schemas
from mise.operators import likes
from mise.sources.tables import read_table

UTC = dt.timezone.utc
# Made-up recipe and user ids for the test.
R1 = "1a1b1c1d-2e2f-4a3b-8c4d-5e5f5a5b5c5d"
U1 = "aaaaaaaa-bbbb-4ccc-8ddd-eeeeeeeeeeee"
U2 = "aaaaaaaa-bbbb-4ccc-8ddd-ffffffffffff"


def _likes(spark, bodies):
    base = dt.datetime(2026, 6, 1, 12, 0, 0, 900000, tzinfo=UTC)
    rows = [(i + 1, base + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.REQUEST_LOG)


def _body(recipe_id, user_id, **extra):
    d = {"recipe_id": recipe_id, "user_id": user_id}
    d.update(extra)
    return json.dumps(d)


def test_same_pair_twice_is_stored_once_and_emitted_twice(spark):
    requests = _likes(spark, [_body(R1, U1), _body(R1, U1), _body(R1, U2, extra="x")])
    valid = likes.valid_likes(requests)
    stored = spark.createDataFrame([], schemas.RECIPE_LIKES)
    new = likes.likes_to_insert(valid, stored).collect()
    assert sorted((r["user_id"], r["created_at"].minute) for r in new) == [(U1, 0), (U2, 2)]
    assert likes.like_events(valid).count() == 3
    counts = likes.likes_per_recipe(valid).collect()
    assert [(r["recipe_id"], r["like_count"]) for r in counts] == [(R1, 3)]


def test_id_spellings_other_than_lower_case_are_invalid(spark):
    bad = [R1.upper(), " " + R1, "{" + R1 + "}", R1.replace("-", ""), "", "bob"]
    requests = _likes(spark, [_body(b, U1) for b in bad] + ['{"recipe_id": "' + R1 + '"}'])
    assert likes.valid_likes(requests).count() == 0


def test_event_message_format(spark):
    row = likes.like_events(likes.valid_likes(_likes(spark, [_body(R1, U1)]))).first()
    expected_ts = int(dt.datetime(2026, 6, 1, 12, 0, 0, tzinfo=UTC).timestamp())
    assert row["topic"] == "recipe-likes" and row["key"] == R1.encode()
    assert row["value"] == (
        f'{{"recipe_id":"{R1}","user_id":"{U1}","timestamp":{expected_ts},"action":"like"}}'
    ).encode()
    assert row["retry_count"] == 0


def test_insert_if_absent_adds_nothing_the_second_time(spark, medium_dir):
    requests = read_table(spark, medium_dir, "like_requests")
    stored = read_table(spark, medium_dir, "recipe_likes")
    valid = likes.valid_likes(requests)
    new = likes.likes_to_insert(valid, stored)
    assert new.count() > 0
    assert likes.likes_to_insert(valid, stored.unionByName(new)).count() == 0


def test_like_counts_laws(spark, medium_dir):
    requests = read_table(spark, medium_dir, "like_requests")
    stored = read_table(spark, medium_dir, "recipe_likes")
    row = likes.like_ingest_counts(requests, stored).first()
    bodies = {r["seq"]: r["body"] for r in requests.collect()}
    assert row["requests"] == len(bodies)
    assert row["valid"] == sum(ref.valid_like(b) for b in bodies.values())
    assert row["new_likes"] <= row["valid"] <= row["requests"]
    assert row["events"] == row["valid"]


def _messages(spark, payloads, headers=None):
    ts = dt.datetime(2026, 6, 1, tzinfo=UTC)
    rows = [("recipe-likes", 0, i, ts, b"k", p.encode(), headers or [])
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD)
