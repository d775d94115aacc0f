"""Key lookups and recipe suggestions."""

import datetime as dt

from pyspark.sql import functions as F

from mise import schemas
from mise.operators import lookups, recommend
from mise.sources.tables import read_table

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_user_lookup_by_external_id_is_exact_and_once(spark):
    # Made-up accounts for the test.
    users = spark.createDataFrame([
        ("u1", "ext-A", "a@example.com", None, [], T0, T0),
        ("u2", "ext-a", "b@example.com", None, None, T0, T0),
        ("u3", "ext-B ", "c@example.com", "x" * 120, ["vegan"], T0, T0),
    ], schemas.USERS)
    keys = spark.createDataFrame([("ext-A",), ("ext-A",), ("ext-B",), (None,)], "external_id string")
    got = [r["id"] for r in lookups.users_by_external_id(users, keys).collect()]
    assert got == ["u1"]


def test_suggestions_are_new_ranked_and_bounded(spark, medium_dir):
    likes = read_table(spark, medium_dir, "recipe_likes")
    interactions = read_table(spark, medium_dir, "interactions")
    recipes = read_table(spark, medium_dir, "recipes")
    out = recommend.recommend(likes, interactions, recipes)
    rows = out.collect()
    assert rows
    engaged = recommend.engagement(likes, interactions).select("user_id", "recipe_id")
    assert out.join(engaged, ["user_id", "recipe_id"]).count() == 0
    per_user = {}
    for r in rows:
        per_user.setdefault(r["user_id"], []).append(r)
    for user_rows in per_user.values():
        ranks = sorted(r["rank"] for r in user_rows)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
        by_rank = sorted(user_rows, key=lambda r: r["rank"])
        assert all(a["score"] >= b["score"] for a, b in zip(by_rank, by_rank[1:]))
    assert out.groupBy("user_id", "recipe_id").count().filter(F.col("count") > 1).count() == 0
