"""Dietary flags of recipes and accounts against a plain version."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mise.operators.diets import FLAGS, foods_in, recipe_diets, recipes_for_accounts
from mise.plans import reports
from mise.sources.tables import read_table


def test_names_tell_foods(spark):
    expected = {
        "coconut milk": set(), "almond milk": {"nuts"}, "salted butter": {"dairy", "salt"},
        "unsalted butter": {"dairy"}, "nutmeg": set(), "pine nuts": {"nuts"}, "eggs": {"egg"},
        "eggplant": set(), "rice noodles": set(), "noodles-rice blend": {"gluten"}, "hamburg": set(),
        "crème fraîche": {"dairy"}, "soy sauce": {"gluten", "salt"}, "peanut butter": {"nuts"},
        "gluten-free flour": set(), "prawns": {"shellfish"}, "beef mince": {"meat"},
        "white wine": {"alcohol"}, "anchovies": {"fish", "salt"}, "oat milk": {"gluten"}, "": set()}
    names = spark.createDataFrame([(n,) for n in expected], "name string")
    found = {r.name: {food for food, held in r.asDict().items() if held is True}
             for r in names.select("name", *[c.alias(f) for f, c in foods_in(F.col("name")).items()]
                                   ).collect()}
    assert found == expected


def test_recipes_that_cannot_be_judged_meet_no_flag(spark):
    # Made-up recipes: plain, without ingredients, with an unknown one, meat with dairy.
    recipes = spark.createDataFrame([(i, None) for i in "abcd"], "id string, created_at timestamp")
    links = spark.createDataFrame([("a", "1"), ("c", "1"), ("c", "9"), ("d", "2"), ("d", "3")],
                                  "recipe_id string, ingredient_id string")
    ingredients = spark.createDataFrame([("1", "Kale"), ("2", "beef"), ("3", "cream"), ("4", None)],
                                        "id string, name string")
    found = {r.recipe_id: set(r.diets) for r in recipe_diets(recipes, links, ingredients).collect()}
    assert found == {"a": set(FLAGS), "b": set(), "c": set(),
                     "d": {"gluten-free", "nut-free", "low-sodium", "halal"}}
    users = spark.createDataFrame([("u", ["Halal "]), ("v", None), ("w", ["halal", "paleo"]), ("x", [None])],
                                  "id string, dietary_flags array<string>")
    diets = recipe_diets(recipes, links, ingredients)
    rows = {r.user_id: (r.recipes, r.newest_recipes, r.unknown_flags)
            for r in recipes_for_accounts(users, diets, 3).collect()}
    assert rows == {"u": (2, ["a", "d"], []), "v": (4, ["a", "b", "c"], []), "w": (0, [], ["paleo"]),
                    "x": (4, ["a", "b", "c"], [])}
    none = recipes_for_accounts(users, diets.limit(0)).collect()
    assert {(r.recipes, len(r.newest_recipes)) for r in none} == {(0, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accounts_get_every_recipe_that_meets_their_flags(spark, data_root, work_dir, folder):
    tables = os.path.join(data_root, folder)
    found = reports.recipes_for_diets(spark, tables, work_dir).collect()
    recipes = spark.read.parquet(f"{work_dir}/recipe_diets").collect()
    assert len(recipes) == read_table(spark, tables, "recipes").count()
    recipes.sort(key=lambda r: r.recipe_id)
    recipes.sort(key=lambda r: r.created_at.timestamp() if r.created_at else 0, reverse=True)
    wanted = defaultdict(set, {u.id: {f.strip(" ").lower() for f in u.dietary_flags or () if f} - {""}
                               for u in read_table(spark, tables, "users").collect()})
    assert len(found) == len(wanted)
    for row in found:
        fit = [r.recipe_id for r in recipes if wanted[row.user_id] <= set(r.diets)]
        assert set(row.flags) == wanted[row.user_id]
        assert (row.recipes, row.newest_recipes) == (len(fit), fit[:10])
