"""Report jobs over a folder of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mise.operators import diets, reports
from mise.session import configure, target_dir
from mise.sources.tables import read_table, write_table

PANTRY = ("salt", "garlic", "onion", "tomato", "basil", "rice", "flour", "butter", "lentils",
          "chickpeas", "ginger", "lime")


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(configure(spark), data_dir, name) for name in names]


def author_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipes, likes, likers, popularity and interactions of each recipe author."""
    return reports.author_report(*_tables(
        spark, data_dir, "recipes", "recipe_likes", "recipe_popularity", "interactions"))


def reconcile_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipes whose popularity total misses likes that are stored."""
    return reports.reconcile_popularity(*_tables(
        spark, data_dir, "recipes", "recipe_likes", "recipe_popularity"))


def recipes_by_ingredients(spark: SparkSession, data_dir: str,
                           at_hand: Sequence[str] = PANTRY) -> DataFrame:
    """What can be cooked from the ingredients at hand, with a shopping list each."""
    return reports.recipes_by_ingredients(*_tables(
        spark, data_dir, "recipes", "recipe_ingredients", "ingredients"), at_hand)


def recipes_for_diets(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """How many recipes suit each account's dietary flags, and the ten newest of them.

    The flags that each recipe meets are written to ``recipe_diets`` under
    ``target``, a folder without such a table: all recipes for an account are
    those whose ``diets`` hold all its flags.
    """
    users, *tables = _tables(spark, data_dir, "users", "recipes", "recipe_ingredients", "ingredients")
    found = diets.recipe_diets(*tables)
    path = f"{target_dir(spark, target, 'diets')}/recipe_diets"
    write_table(found, path)
    return diets.recipes_for_accounts(users, spark.read.schema(found.schema).parquet(path))


# Reference SQL for the jobs above, over tables registered under their names.
AUTHOR_FIGURES_SQL = """
SELECT r.author_id, count(*) AS recipes,
       (SELECT count(*) FROM recipe_likes l JOIN recipes o ON o.id = l.recipe_id
        WHERE o.author_id = r.author_id) AS likes,
       (SELECT count(DISTINCT l.user_id) FROM recipe_likes l JOIN recipes o ON o.id = l.recipe_id
        WHERE o.author_id = r.author_id) AS likers,
       (SELECT coalesce(sum(p.like_count), 0)::BIGINT FROM recipe_popularity p
        JOIN recipes o ON o.id = p.recipe_id WHERE o.author_id = r.author_id) AS popularity,
       (SELECT count(*) FROM interactions i JOIN recipes o ON o.id = i.recipe_id
        WHERE o.author_id = r.author_id) AS interactions
FROM recipes r GROUP BY r.author_id
"""

LOST_LIKE_EVENTS_SQL = """
WITH ids AS (SELECT id AS recipe_id FROM recipes UNION SELECT recipe_id FROM recipe_likes
             UNION SELECT recipe_id FROM recipe_popularity),
l AS (SELECT recipe_id, count(*) AS n FROM recipe_likes GROUP BY recipe_id)
SELECT recipe_id, recipe_id IN (SELECT id FROM recipes) AS in_catalog,
       coalesce(l.n, 0) AS stored_likes, coalesce(p.like_count, 0) AS like_count,
       greatest(coalesce(l.n, 0) - coalesce(p.like_count, 0), 0) AS lost_events
FROM ids LEFT JOIN l USING (recipe_id) LEFT JOIN recipe_popularity p USING (recipe_id)
"""

PANTRY_RECIPES_SQL = f"""
WITH x AS (
  SELECT l.recipe_id, i.name, coalesce(i.name IN {PANTRY}, false) AS have
  FROM recipe_ingredients l LEFT JOIN ingredients i ON i.id = l.ingredient_id),
g AS (
  SELECT recipe_id, count(*) FILTER (have) AS matched,
         coalesce(list(name ORDER BY name NULLS LAST) FILTER (NOT have), []) AS missing
  FROM x GROUP BY recipe_id)
SELECT r.id, r.title, g.matched, g.missing
FROM recipes r JOIN g ON g.recipe_id = r.id WHERE g.matched > 0
ORDER BY len(g.missing), g.matched DESC, r.id
"""
