"""Unlikes, merged spellings and account documents against plain versions."""

import datetime as dt
import json
import os
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mise.functions.uuids import canonical_uuid
from mise.operators.events import decode_like_events, like_topic
from mise.plans import upkeep
from mise.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_unlikes_take_back_earlier_likes_only(spark, tables, work_dir):
    pairs = defaultdict(lambda: ([], []))
    for r in decode_like_events(like_topic(read_table(spark, tables, "like_messages"))).where(
            "NOT error").select(canonical_uuid(F.col("user_id")).alias("u"), "action",
                                canonical_uuid(F.col("recipe_id")).alias("r"),
                                F.col("event_timestamp").alias("t")).collect():
        if r.u and r.r and 1 <= r.t < 253402300800:
            at = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r.t)
            pairs[r.u, r.r][r.action == "unlike"].append(at)
    stored = {(r.user_id, r.recipe_id): r.at for r in read_table(spark, tables, "recipe_likes").select(
        "user_id", "recipe_id", F.date_format("created_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("at")
    ).collect()}
    expected = {}
    for pair in {*pairs, *stored}:
        likes, unlikes = pairs[pair]
        last = str(max(unlikes)) if unlikes else ""
        if pair in stored and (not unlikes or (stored[pair] or "") > last):
            expected[pair] = stored[pair]
        elif later := [x for x in likes if not unlikes or x > max(unlikes)]:
            expected[pair] = min(later).strftime("%Y-%m-%d %H:%M:%S.%f")
    for _ in range(2):  # the second run changes nothing
        rows = upkeep.apply_unlikes(spark, tables, work_dir).select(
            "user_id", "recipe_id", F.date_format("created_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()
        assert len(rows) == len(expected) and {(a, b): c for a, b, c in rows} == expected


def test_spellings_merge_into_the_oldest_entry(spark, tables, work_dir):
    groups = defaultdict(list)
    for r in read_table(spark, tables, "ingredients").collect():
        plain = unicodedata.normalize("NFC", r.name).strip(" ").lower()
        groups[plain].append((r.created_at is None, r.created_at or dt.datetime.min, r.id))
    kept = {e[2]: (min(g)[2], e) for g in groups.values() for e in g}
    links = defaultdict(list)
    for r in read_table(spark, tables, "recipe_ingredients").collect():
        to, age = kept.get(r.ingredient_id, (r.ingredient_id, ()))
        links[r.recipe_id, to].append((age, r.unit, r.amount))
    expected = {}
    for key, own in links.items():
        unit = min(own, key=lambda x: x[0])[1]
        same = [amount for _, u, amount in own if u == unit]
        expected[key] = (sum(same), unit, len(own) - len(same))
    found = upkeep.merge_ingredient_spellings(spark, tables, work_dir).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
    review = spark.read.parquet(f"{work_dir}/links_for_review")
    assert review.count() == sum(n for _, _, n in expected.values())
    entries = spark.read.parquet(f"{work_dir}/ingredients/version=1")
    assert {r.id for r in entries.collect()} == {min(g)[2] for g in groups.values()}
    again = upkeep.merge_ingredient_spellings(spark, tables, work_dir)
    assert {(r[0], r[1]): tuple(r)[2:4] for r in again.collect()} == {
        k: v[:2] for k, v in expected.items()} and again.where("set_aside > 0").count() == 0


def test_account_documents_hold_each_row_once(spark, tables, work_dir):
    found = upkeep.export_account_data(spark, tables, work_dir)
    users = {r.id: r for r in read_table(spark, tables, "users").collect()}
    rows = found.collect()
    assert len(rows) == len(users)
    for name, owner, key, listed in (("recipes", "author_id", "id", "recipes"),
                                     ("recipe_likes", "user_id", "recipe_id", "likes"),
                                     ("interactions", "user_id", "id", "interactions")):
        own = defaultdict(list)
        for r in read_table(spark, tables, name).collect():
            own[r[owner]].append(r)
        for r in rows:
            expected = sorted(own[r.id], key=lambda x: x[key].encode())
            assert [tuple(x) for x in r[listed]] == [
                tuple(e[f] for f in x.__fields__) for e, x in zip(expected, r[listed], strict=True)]
    assert all(tuple(r)[:7] == tuple(users[r.id]) for r in rows)
    documents = [json.loads(line) for line in spark.read.text(f"{work_dir}/accounts").toPandas()["value"]]
    assert {d["id"] for d in documents} == set(users) and "display_name" in documents[0]
