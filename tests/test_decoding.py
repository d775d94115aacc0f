"""Strict JSON decoding checked against a brute-force Python statement of the rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import brute_force as ref
from mise import schemas
from mise.operators import events, ingest, likes
from mise.sources.tables import read_table

# Made-up request bodies for the test, covering each decoding rule.
EDGE_BODIES = [
    '{"title": "a", "budget_tier": 2, "ingredients": []}',
    '{"title": "a", "title": "b"}',
    '{"title": 5}',
    '{"budget_tier": "2"}',
    '{"budget_tier": 1.0}',
    '{"budget_tier": 1e2}',
    '{"calories": 9223372036854775807}',
    '{"calories": 9223372036854775808}',
    '{"title": "x"} trailing text',
    '{"title": "x"',
    "{'title': 'x'}",
    '{"ingredients": [{"name": "salt", "amount": NaN}]}',
    '{"ingredients": [{"name": "salt", "amount": "1"}]}',
    '{"ingredients": [{"name": "salt", "amount": 1e21}]}',
    '{"ingredients": [null, {"name": "salt"}]}',
    '{"ingredients": [[1]]}',
    '{"ingredients": {"name": "salt"}}',
    '{"Title": "case", "TITLE": "x"}',
    'null',
    '[1, 2]',
    '',
    '   ',
    '"just text"',
    '{"title": null, "prep_time_min": null, "ingredients": null}',
    '{"title": "nul\\u0000char", "unknown": {"deep": [1, 2]}}',
    '{"instructions": "caf\\u00e9", "author_id": "{ABCDEF01-2345-6789-ABCD-EF0123456789}"}',
    '{"ingredients": [{"name": "a", "extra": {"name": 5}}, {"Name": 1, "amount": 2}]}',
    '{"ingredients": [{"name": "a"}, {"name": 5}]}',
    '{"ingredients": [{"amount": true}]}',
    '{"ingredients": [{"amount": 1}, 5]}',
    '{"ingredients": [{"name": "a", "amount": 1, "amount": "x"}]}',
    '{"ingredients": [{"name": null, "unit": null, "category": null, "amount": null}, null]}',
    '{"ingredients": [{"weird, name: BIGINT>": 1, "name": "b", "amount": 2.50}]}',
]


def _rows(spark, bodies):
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), b) for i, b in enumerate(bodies)],
        schemas.REQUEST_LOG)


def _expected_recipe(body):
    return ref.decode_recipe(body)


def _spark_recipe(row):
    if not row["decoded"]:
        return None
    out = {f: row[f] for f in ("title", "description", "instructions", "author_id",
                                "prep_time_min", "calories", "budget_tier")}
    ing = row["ingredients"]
    out["ingredients"] = None if ing is None else [
        None if e is None else {"name": e["name"], "unit": e["unit"],
                                "category": e["category"], "amount": e["amount"]}
        for e in ing]
    return out


def _compare_recipes(spark, requests):
    decoded = ingest.decode_recipe_requests(requests).collect()
    assert decoded
    for row in decoded:
        assert _spark_recipe(row) == _expected_recipe(row["body"]), row["body"][:200]


def test_edge_bodies_match_brute_force(spark):
    _compare_recipes(spark, _rows(spark, EDGE_BODIES))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recipe_requests_match_brute_force(spark, data_root, folder):
    _compare_recipes(spark, read_table(spark, os.path.join(data_root, folder), "recipe_requests"))


def test_duplicate_key_keeps_last(spark):
    row = ingest.decode_recipe_requests(_rows(spark, ['{"title": "a", "title": "b"}'])).first()
    assert row["decoded"] and row["title"] == "b"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_like_requests_match_brute_force(spark, data_root, folder):
    requests = read_table(spark, os.path.join(data_root, folder), "like_requests")
    for row in likes.validate_like_requests(requests).join(requests, ["seq", "received_at"]).collect():
        assert row["valid"] == ref.valid_like(row["body"]), row["body"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_like_events_match_brute_force(spark, data_root, folder):
    messages = events.like_topic(read_table(spark, os.path.join(data_root, folder), "like_messages"))
    for row in events.decode_like_events(messages).collect():
        expected = ref.decode_event(row["value"])
        if expected is None:
            assert row["error"], row["value"]
        else:
            assert not row["error"], row["value"]
            got = {"recipe_id": row["recipe_id"], "user_id": row["user_id"],
                   "action": row["action"], "timestamp": row["event_timestamp"]}
            assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versioned_events_match_brute_force(spark, data_root, folder):
    messages = events.versioned_topic(
        read_table(spark, os.path.join(data_root, folder), "like_messages"))
    rows = events.decode_versioned_events(messages).collect()
    assert rows
    for row in rows:
        expected = ref.decode_versioned(row["value"])
        if expected is None:
            assert row["error"], row["value"]
            continue
        assert not row["error"], row["value"]
        got = {k: row[k] for k in ("event_id", "user_id", "recipe_id", "source", "session_id")}
        got["event_time"] = (None if row["event_time"] is None
                             else row["event_time"].replace(tzinfo=dt.timezone.utc))
        assert got == expected


def test_trailing_text_fails_event_but_not_request(spark):
    body = '{"recipe_id": "r"} {"x": 1}'
    req = ingest.decode_recipe_requests(_rows(spark, [body])).first()
    assert req["decoded"]
    msg = spark.createDataFrame(
        [("recipe-likes", 0, 1, dt.datetime(2026, 6, 1), b"k", body.encode(), [])],
        schemas.TOPIC_RECORD)
    assert events.decode_like_events(msg).first()["error"]
    spaced = msg.withColumn("value", F.lit(b'{"recipe_id": "r"}  \n'))
    assert not events.decode_like_events(spaced).first()["error"]
