"""Recipe ingest: outcomes, constraints, first-use categories and atomicity."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import brute_force as ref
from mise import schemas
from mise.operators import ingest
from mise.sources.tables import read_table

UTC = dt.timezone.utc
# A made-up author id for the test.
AUTHOR = "0b9a2d4e-1c3f-4a5b-8c7d-9e0f1a2b3c4d"


def _recipe(title="Soup", ingredients=None, **extra):
    import json
    body = {"title": title, "instructions": "Cook.", "author_id": AUTHOR, "budget_tier": 2,
            "ingredients": ingredients if ingredients is not None else []}
    body.update(extra)
    return json.dumps(body)


def _requests(spark, bodies, start=1):
    base = dt.datetime(2026, 6, 1, tzinfo=UTC)
    rows = [(start + i, base + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.REQUEST_LOG)


def _outcomes(spark, bodies):
    rows = ingest.outcomes(ingest.classify_recipe_requests(_requests(spark, bodies))).collect()
    return {r["seq"]: r["outcome"] for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_match_brute_force(spark, data_root, folder):
    requests = read_table(spark, os.path.join(data_root, folder), "recipe_requests")
    raw = {r["seq"]: r["body"] for r in requests.collect()}
    got = {r["seq"]: r["outcome"] for r in
           ingest.outcomes(ingest.classify_recipe_requests(requests)).collect()}
    assert got.keys() == raw.keys()
    for seq, body in raw.items():
        assert got[seq] == ref.outcome(body), (seq, body[:300])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_violations_match_brute_force(spark, data_root, folder):
    requests = read_table(spark, os.path.join(data_root, folder), "recipe_requests")
    c = ingest.classify_recipe_requests(requests).filter("valid_recipe and valid_ingredients")
    got = {}
    for r in c.select("seq", "body", "violations").collect():
        got[r["seq"]] = {(v["field"], v["rule"]) for v in r["violations"]}
        assert got[r["seq"]] == ref.violations(ref.decode_recipe(r["body"])), r["body"][:300]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_ingredient_categories_match_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    requests = read_table(spark, d, "recipe_requests")
    stored = read_table(spark, d, "ingredients")
    stored_names = {r["name"] for r in stored.collect()}
    expected = ref.new_ingredient_categories(
        [(r["seq"], r["received_at"], r["body"]) for r in requests.collect()], stored_names)
    elements = ingest.created_elements(ingest.classify_recipe_requests(requests))
    got = {r["name"]: (r["category"], r["created_at"])
           for r in ingest.new_ingredients(elements, stored).collect()}
    assert got == expected


def test_required_fields(spark):
    bodies = {
        1: _recipe(budget_tier=0), 2: _recipe(budget_tier=4), 3: _recipe(title=""),
        4: _recipe(ingredients=None).replace('"ingredients": []', '"ingredients": null'),
        5: _recipe(ingredients=[{"name": "salt", "amount": 0}]),
        6: _recipe(ingredients=[{"name": "", "amount": 1}]),
        7: _recipe(ingredients=[None]),
        8: _recipe(ingredients=[]), 9: _recipe(ingredients=[{"name": "salt", "amount": -1}]),
        10: _recipe(title=" "),
        11: '{"title": 5}', 12: _recipe(budget_tier="2"), 13: _recipe()[:-3],
    }
    got = _outcomes(spark, [bodies[i] for i in sorted(bodies)])
    expected = {i: "invalid" for i in range(1, 8)}
    expected.update({8: "created", 9: "created", 10: "created"})
    expected.update({11: "invalid", 12: "invalid", 13: "invalid"})
    assert got == expected


def test_column_limits_fail_as_constraint(spark):
    bodies = [
        _recipe(author_id="bob"),
        _recipe(title="x" * 256),
        _recipe(ingredients=[{"name": "salt", "amount": 1, "unit": "u" * 21}]),
        _recipe(calories=2147483648),
        _recipe(ingredients=[{"name": "salt", "amount": 1}, {"name": "salt", "amount": 2}]),
        _recipe(title="y" * 255 + "   "),
        _recipe(author_id="0B9A2D4E1C3F4A5B8C7D9E0F1A2B3C4D"),
        _recipe(ingredients=[{"name": "salt", "amount": 1e21}]),
    ]
    got = _outcomes(spark, bodies)
    assert [got[i] for i in range(1, 9)] == [
        "constraint", "constraint", "constraint", "constraint", "constraint",
        "created", "created", "constraint"]


def test_defaults_and_canonical_author(spark):
    body = ('{"title": "' + "t" * 255 + '    ", "instructions": "Cook.", '
            '"author_id": "{0B9A2D4E-1C3F-4A5B-8C7D-9E0F1A2B3C4D}", "budget_tier": 1, '
            '"ingredients": []}')
    row = ingest.apply_defaults(ingest.classify_recipe_requests(_requests(spark, [body]))).first()
    assert row["author_id"] == AUTHOR
    assert row["title"] == "t" * 255
    assert (row["description"], row["prep_time_min"], row["calories"]) == ("", 0, 0)
    assert row["image_url"] is None
    assert row["created_at"] == row["updated_at"]


def test_first_accepted_use_sets_category(spark):
    def salt(cat):
        return {"name": "salt", "amount": 1, "category": cat}

    bodies = [
        _recipe(ingredients=[salt("A"), {"name": "salt", "amount": 2}]),  # rejected: repeat
        _recipe(ingredients=[salt("B")]),
        _recipe(ingredients=[salt("C"), {"name": "Salt", "amount": 1, "category": "D"}]),
    ]
    requests = _requests(spark, bodies)
    stored = spark.createDataFrame([], schemas.INGREDIENTS)
    elements = ingest.created_elements(ingest.classify_recipe_requests(requests))
    got = {r["name"]: r["category"] for r in ingest.new_ingredients(elements, stored).collect()}
    assert got == {"salt": "B", "Salt": "D"}


def test_rejected_request_leaves_no_rows(spark):
    bodies = [_recipe(ingredients=[{"name": "salt", "amount": 1}, {"name": "salt", "amount": 2}]),
              _recipe(ingredients=[{"name": "pepper", "amount": 1}])]
    result = ingest.ingest_recipes(_requests(spark, bodies),
                                   spark.createDataFrame([], schemas.INGREDIENTS))
    assert [r["name"] for r in result.ingredients.collect()] == ["pepper"]
    assert result.recipes.count() == 1
    assert result.links.count() == 1


def test_rerun_gives_same_ids_and_copies_count_once(spark, medium_dir):
    requests = read_table(spark, medium_dir, "recipe_requests")
    first = {r["seq"]: r["recipe_id"] for r in
             ingest.outcomes(ingest.classify_recipe_requests(requests)).collect()}
    doubled = requests.unionByName(requests)
    again = ingest.outcomes(ingest.classify_recipe_requests(doubled)).collect()
    assert {r["seq"]: r["recipe_id"] for r in again} == first
    created = [v for v in first.values() if v is not None]
    assert len(created) == len(set(created))


def test_links_resolve_stored_and_new_ids(spark, medium_dir):
    requests = read_table(spark, medium_dir, "recipe_requests")
    stored = read_table(spark, medium_dir, "ingredients")
    result = ingest.ingest_recipes(requests, stored)
    ids = {r["id"] for r in result.ingredients.collect()}
    links = result.links.collect()
    assert links and all(r["ingredient_id"] in ids for r in links)
    recipe_ids = {r["id"] for r in result.recipes.collect()}
    assert {r["recipe_id"] for r in links} <= recipe_ids
    stored_rows = {r["id"]: r for r in stored.collect()}
    for r in result.ingredients.filter(F.col("id").isin(list(stored_rows))).collect():
        assert r == stored_rows[r["id"]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_amounts_are_shortest_decimals(spark, data_root, folder):
    import decimal
    d = os.path.join(data_root, folder)
    requests = read_table(spark, d, "recipe_requests")
    elements = ingest.created_elements(ingest.classify_recipe_requests(requests))
    links = ingest.link_ingredients(elements, ingest.upsert_ingredients(
        elements, read_table(spark, d, "ingredients")))
    q = decimal.Decimal(1).scaleb(-18)
    for r in links.join(elements.select("seq", "position", F.col("amount").alias("sent")),
                        ["seq", "position"]).collect():
        expected = decimal.Decimal(repr(r["sent"])).quantize(q, rounding=decimal.ROUND_HALF_UP)
        assert r["amount"] == expected, (r["sent"], r["amount"])
