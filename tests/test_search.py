"""Search edge cases: wildcards and escapes, ceilings, malformed numbers."""

import datetime as dt

from mise import schemas
from mise.operators import search

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# Made-up recipes for the test.
TITLES = ["Tomato Soup", "Miso SOUP", "100% Rye Bread", "Pad_Thai", "Crème Brûlée", "green salad",
          "half\\half", "Soup%"]


def _recipes(spark, rows):
    return spark.createDataFrame(
        [(f"r{i}", t, "", "Cook.", "a", p, 0, b, None, T0 + dt.timedelta(minutes=i), T0)
         for i, (t, p, b) in enumerate(rows)], schemas.RECIPES)


def _titles(df):
    return sorted(r["title"] for r in df.collect())


def test_title_patterns(spark):
    recipes = _recipes(spark, [(t, 10, 1) for t in TITLES])
    assert _titles(search.filter_title(recipes, "soup")) == ["Miso SOUP", "Soup%", "Tomato Soup"]
    assert _titles(search.filter_title(recipes, "s_up")) == ["Miso SOUP", "Soup%", "Tomato Soup"]
    assert _titles(search.filter_title(recipes, "\\soup")) == ["Miso SOUP", "Soup%", "Tomato Soup"]
    assert _titles(search.filter_title(recipes, "%")) == sorted(TITLES)
    assert _titles(search.filter_title(recipes, "\\%")) == ["100% Rye Bread", "Soup%"]
    assert _titles(search.filter_title(recipes, "d\\_t")) == ["Pad_Thai"]
    assert _titles(search.filter_title(recipes, "CRÈME")) == ["Crème Brûlée"]
    assert _titles(search.filter_title(recipes, "soup\\")) == ["Soup%"]
    assert _titles(search.filter_title(recipes, "half\\\\half")) == ["half\\half"]
    assert _titles(search.filter_title(recipes, "")) == sorted(TITLES)
    assert _titles(search.filter_title(recipes, None)) == sorted(TITLES)


def test_ceilings(spark):
    recipes = _recipes(spark, [("a", 0, 1), ("b", 30, 2), ("c", 31, 3), ("d", None, None),
                               ("e", -5, 2)])
    assert _titles(search.filter_prep_time(recipes, 30)) == ["a", "b", "e"]
    assert _titles(search.filter_prep_time(recipes, 0)) == ["a", "b", "c", "d", "e"]
    assert _titles(search.filter_budget(recipes, 2)) == ["a", "b", "e"]
    assert _titles(search.filter_budget(recipes, -1)) == ["a", "b", "c", "d", "e"]


def test_malformed_numbers_mean_no_filter(spark):
    raw = [(i, T0, "x", b, b) for i, b in enumerate(
        ["abc", "2.5", "-1", "", " 2", "2\n", "٣", None, "02", "+7", "99999999999999999999"])]
    df = spark.createDataFrame(raw, schemas.SEARCH_REQUESTS)
    got = [r["max_budget"] for r in search.normalize_search_params(df).orderBy("seq").collect()]
    assert got == [0, 0, -1, 0, 0, 0, 0, 0, 2, 7, 9223372036854775807]


def test_search_orders_newest_first_nulls_first(spark):
    recipes = _recipes(spark, [("soup a", 10, 1), ("soup b", 10, 1), ("soup c", 10, 1)])
    recipes = recipes.union(
        spark.createDataFrame([("z", "soup null", "", "Cook.", "a", 10, 0, 1, None, None, T0)],
                              schemas.RECIPES))
    got = [r["title"] for r in search.search_recipes(recipes, "soup", 2, 30).collect()]
    assert got == ["soup null", "soup c", "soup b", "soup a"]
