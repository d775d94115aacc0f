"""Jobs that write tables build on what earlier runs left under the same target."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mise import schemas
from mise.operators import events, recommend
from mise.plans import delivery, engagement, ingest, integrity, live, streams
from mise.sources.tables import current_table, read_table


def test_second_like_insert_adds_nothing(spark, small_dir, work_dir):
    first = engagement.like_insert_if_absent(spark, small_dir, work_dir)
    assert first.count() > 0
    assert engagement.like_insert_if_absent(spark, small_dir, work_dir).count() == 0
    assert spark.read.parquet(f"{work_dir}/recipe_likes").count() == first.count()


def test_second_release_publishes_nothing(spark, medium_dir, work_dir):
    assert delivery.release_due_retries(spark, medium_dir, target=work_dir).count() > 0
    assert delivery.release_due_retries(spark, medium_dir, target=work_dir).count() == 0


def test_popularity_and_ingredients_continue_from_the_last_version(spark, small_dir, work_dir):
    counts = engagement.recipe_popularity(spark, small_dir).agg(F.sum("like_count")).first()[0]
    stored = read_table(spark, small_dir, "recipe_popularity").agg(F.sum("like_count")).first()[0]
    for run in (1, 2):
        merged = engagement.popularity_merge(spark, small_dir, work_dir)
        assert merged.agg(F.sum("like_count")).first()[0] == stored + run * counts
        ingredients = ingest.ingredient_upsert(spark, small_dir, work_dir)
    assert ingredients.count() == ingredients.select("name").distinct().count()
    links = ingest.link_ingredients(spark, small_dir, work_dir).count()
    ingest.link_ingredients(spark, small_dir, work_dir)
    assert spark.read.parquet(f"{work_dir}/recipe_ingredients").count() == links
    assert current_table(spark, small_dir, "ingredients", work_dir).count() == ingredients.count()


def test_ingest_and_deletes_share_live_tables(spark, small_dir, work_dir):
    def table(name):
        return current_table(spark, small_dir, name, work_dir)

    names = ("recipes", "ingredients", "recipe_ingredients")
    stored = {n: table(n).count() for n in names}
    outcomes = ingest.ingest_recipes(spark, small_dir, work_dir)
    created = outcomes.where("outcome = 'created'").select(F.col("recipe_id").alias("id"))
    sizes = {n: table(n).count() for n in names}
    assert sizes["recipes"] == stored["recipes"] + created.count()
    assert sizes["recipe_ingredients"] > stored["recipe_ingredients"]
    again = ingest.ingest_recipes(spark, small_dir, work_dir)
    assert sorted(again.collect()) == sorted(outcomes.collect())
    assert {n: table(n).count() for n in names} == sizes

    end = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    left = integrity.delete_recipes_cascade(spark, small_dir, end, work_dir)
    assert table("recipes").where("created_at IS NOT NULL").count() == 0
    assert left.join(created, left.recipe_id == created.id).count() == 0
    assert table("recipe_ingredients").count() == left.count()
    gone = integrity.delete_ingredients_restrict(spark, small_dir, work_dir).where("deleted")
    assert table("ingredients").count() == sizes["ingredients"] - gone.count()
    ingest.ingest_recipes(spark, small_dir, work_dir)
    assert table("recipes").join(created, "id").count() == created.count()


@pytest.mark.parametrize("tail", ["]", "] x", "],[1", ",0] x", " x", "{}"])
def test_text_after_an_event_is_an_error(spark, tail):
    # Made-up payloads with deliberate trailing text.
    good = '{"recipe_id":"a","user_id":"b"}'
    rows = spark.createDataFrame([(good.encode(),), ((good + tail).encode(),), (good.encode() + b" \n",)],
                                 "value binary")
    assert [r.error for r in events.decode_like_events(rows).collect()] == [False, True, False]
    assert events.decode_versioned_events(rows).where("error").count() == 1


def test_suggestions_match_all_candidates_ranked(spark, medium_dir):
    tables = [read_table(spark, medium_dir, n) for n in ("recipe_likes", "interactions", "recipes")]
    weights = {(r.user_id, r.recipe_id): r.weight for r in
               recommend.engagement(*tables[:2]).collect()}
    author = {r.id: r.author_id for r in tables[2].collect()}
    total, affinity = defaultdict(float), defaultdict(float)
    for (user, recipe), weight in weights.items():
        if recipe in author:
            total[recipe] += weight
            affinity[user, author[recipe]] += weight
    by_author = defaultdict(list)
    for recipe in total:
        by_author[author[recipe]].append(recipe)
    expected = defaultdict(list)
    for (user, name), liking in affinity.items():
        expected[user] += [(liking, total[r]) for r in by_author[name] if (user, r) not in weights]
    got = defaultdict(list)
    for r in recommend.recommend(*tables).collect():
        got[r.user_id].append(r.score)
    import math
    for user, found in expected.items():
        best = sorted((a * math.log1p(w) for a, w in found), reverse=True)[:10]
        assert sorted(got[user], reverse=True) == pytest.approx(best)


def test_recipe_report_keeps_unknown_ingredients_and_empty_lists(spark):
    # Made-up catalog rows.
    recipes = spark.createDataFrame([("r1", "Soup"), ("r2", "Air")], "id string, title string")
    links = spark.createDataFrame([("r1", "i2", "1"), ("r1", "gone", "2"), ("r1", "i1", "3")],
                                  "recipe_id string, ingredient_id string, amount string"
                                  ).withColumn("unit", F.lit(None).cast("string"))
    names = spark.createDataFrame([("i1", "Salt"), ("i2", "salt")], "id string, name string")
    from mise.operators.lookups import recipe_ingredients
    got = {r.id: [(x["name"], x["amount"]) for x in r.ingredients]
           for r in recipe_ingredients(recipes, links, names).collect()}
    assert got == {"r1": [("Salt", "3"), ("salt", "1"), (None, "2")], "r2": []}


def test_likes_by_user_are_numbered_newest_first(spark, small_dir):
    users = read_table(spark, small_dir, "users")
    likes = read_table(spark, small_dir, "recipe_likes")
    from mise.operators.lookups import likes_by_user
    got = likes_by_user(likes, users)
    assert got.schema["position"].dataType == schemas.T.LongType()
    sizes = got.groupBy("user_id").agg(F.max("position").alias("n"), F.count("*").alias("m"))
    assert sizes.where("n <> m").count() == 0
    assert got.count() == likes.join(users, likes.user_id == users.id, "left_semi").count()


def test_recovered_likes_count_once(spark, medium_dir, work_dir):
    stored = read_table(spark, medium_dir, "recipe_popularity").agg(F.sum("like_count")).first()[0]
    found = {r.outcome: r["count"] for r in delivery.recover_failed_likes(
        spark, medium_dir, work_dir).groupBy("outcome").count().collect()}
    assert found["counted"] > 0 and found["dead_letter"] > 0
    assert delivery.recover_failed_likes(spark, medium_dir, work_dir).count() == 0
    totals = current_table(spark, medium_dir, "recipe_popularity", work_dir)
    assert totals.agg(F.sum("like_count")).first()[0] == stored + found["counted"]
    letters = spark.read.parquet(f"{work_dir}/topics")
    assert letters.count() == found["dead_letter"]
    assert all(r.topic.endswith(".dlq") for r in letters.select("topic").distinct().collect())


def test_live_catalog_rounds_end_like_one_round(spark, small_dir, work_dir):
    rounds = [tuple(r) for r in live.update_live_catalog(spark, small_dir, work_dir).collect()]
    assert [r[0] for r in rounds] == [1, 2, 3] and rounds[0] != rounds[2]
    again = live.update_live_catalog(spark, small_dir, work_dir).collect()
    assert [tuple(r) for r in again] == rounds
    whole = live.update_live_catalog(spark, small_dir, ends=()).collect()
    assert [tuple(r)[1:] for r in whole] == [rounds[2][1:]]
    created = ingest.ingest_recipes(spark, small_dir).where("outcome = 'created'").count()
    assert rounds[2][1] == read_table(spark, small_dir, "recipes").count() + created


def test_waiting_retries_are_released_once_when_due(spark, medium_dir, work_dir):
    routed = streams.stream_route_failures(spark, medium_dir).where("topic = 'recipe-likes'")
    times = sorted(r.due_at for r in routed.select("due_at").collect())
    middle = times[len(times) // 2].astimezone(dt.timezone.utc)
    for until in (middle, middle, streams.RELEASE_UNTIL):
        got = streams.stream_release_retries(spark, medium_dir, until, work_dir)
        due = routed.where(F.col("due_at") <= F.lit(until)).select(*got.columns)
        assert got.count() == due.count() > 0
        assert got.exceptAll(due).count() == 0
        assert spark.read.parquet(f"{work_dir}/topics").count() == due.count()
