"""Constraint audits and constrained deletes over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.operators import integrity
from mise.session import configure, target_dir
from mise.sources.tables import current_table, write_next_version

CASCADE_BEFORE = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def _tables(spark: SparkSession, data_dir: str, names,
            target: str | None = None) -> dict[str, DataFrame]:
    configure(spark)
    return {n: current_table(spark, data_dir, n, target) for n in names}


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    names = sorted({t for t, _ in integrity.UNIQUE_KEYS})
    return integrity.check_unique_keys(_tables(spark, data_dir, names))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ["recipe_ingredients", "recipes", "ingredients"])
    return integrity.check_foreign_keys(t["recipe_ingredients"], t["recipes"], t["ingredients"])


def check_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ["users", "recipes", "ingredients", "recipe_ingredients"])
    return integrity.check_stored_columns(t)


def delete_recipes_cascade(spark: SparkSession, data_dir: str,
                           before: dt.datetime = CASCADE_BEFORE,
                           target: str | None = None) -> DataFrame:
    """Delete recipes created before ``before``; their links go with them.

    New versions of recipe_ingredients and recipes are written under
    ``target``; the bridge table read back is the result. Links go first: a
    run that stops between the two is finished by the next one.
    """
    t = _tables(spark, data_dir, ["recipes", "recipe_ingredients"], target)
    deleted = t["recipes"].filter(F.col("created_at") < F.lit(before)).select("id")
    recipes, links = integrity.delete_recipes_cascade(t["recipes"], t["recipe_ingredients"],
                                                      deleted)
    target = target_dir(spark, target, "delete-recipes")
    remaining = write_next_version(links, target, "recipe_ingredients")
    write_next_version(recipes, target, "recipes")
    return remaining


def delete_ingredients_restrict(spark: SparkSession, data_dir: str,
                                target: str | None = None) -> DataFrame:
    """Delete ingredients without a category unless a bridge row still uses them.

    The remaining ingredients become a new version under ``target``.
    """
    t = _tables(spark, data_dir, ["ingredients", "recipe_ingredients"], target)
    requested = t["ingredients"].filter(
        F.col("category").isNull() | (F.col("category") == "")).select("id")
    verdicts, remaining = integrity.delete_ingredients_restrict(
        t["ingredients"], t["recipe_ingredients"], requested)
    write_next_version(remaining, target_dir(spark, target, "delete-ingredients"), "ingredients")
    return verdicts


# Reference SQL for the jobs above, over tables registered under their names.
def _duplicates_sql(table: str, key: tuple) -> str:
    cols = ", ".join(key)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in key)
    value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in key)
    return (f"SELECT '{table}' AS table_name, '{','.join(key)}' AS key_columns, "
            f"{value} AS key_value, count(*) AS occurrences FROM {table} "
            f"WHERE {not_null} GROUP BY {cols} HAVING count(*) > 1")


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    _duplicates_sql(t, key) for t, key in integrity.UNIQUE_KEYS)

MISSING_PARENTS_SQL = """
SELECT l.recipe_id, l.ingredient_id,
       CASE WHEN r.id IS NULL AND i.id IS NULL THEN 'both'
            WHEN r.id IS NULL THEN 'recipe' ELSE 'ingredient' END AS missing
FROM recipe_ingredients l
LEFT JOIN (SELECT DISTINCT id FROM recipes) r ON r.id = l.recipe_id
LEFT JOIN (SELECT DISTINCT id FROM ingredients) i ON i.id = l.ingredient_id
WHERE r.id IS NULL OR i.id IS NULL
"""

_UUID = "'[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'"


def _rule(table, key, column, rule, broken):
    return (f"SELECT '{table}' AS table_name, {key} AS row_key, '{column}' AS column_name, "
            f"'{rule}' AS rule FROM {table} WHERE {broken}")


def _not_uuid(c):
    return f"{c} IS NOT NULL AND NOT regexp_full_match({c}, {_UUID})"


_COLUMN_RULES = [
    ("users", "id", "external_id", "not_null", "external_id IS NULL"),
    ("users", "id", "email", "not_null", "email IS NULL"),
    ("users", "id", "external_id", "length", "length(external_id) > 255"),
    ("users", "id", "email", "length", "length(email) > 255"),
    ("users", "id", "display_name", "length", "length(display_name) > 100"),
    ("users", "id", "id", "uuid", _not_uuid("id")),
    ("recipes", "id", "title", "not_null", "title IS NULL"),
    ("recipes", "id", "instructions", "not_null", "instructions IS NULL"),
    ("recipes", "id", "author_id", "not_null", "author_id IS NULL"),
    ("recipes", "id", "title", "length", "length(title) > 255"),
    ("recipes", "id", "budget_tier", "check", "budget_tier NOT BETWEEN 1 AND 3"),
    ("recipes", "id", "id", "uuid", _not_uuid("id")),
    ("recipes", "id", "author_id", "uuid", _not_uuid("author_id")),
    ("ingredients", "id", "name", "not_null", "name IS NULL"),
    ("ingredients", "id", "name", "length", "length(name) > 100"),
    ("ingredients", "id", "category", "length", "length(category) > 50"),
    ("ingredients", "id", "id", "uuid", _not_uuid("id")),
    ("recipe_ingredients", "recipe_id || '|' || ingredient_id", "amount", "not_null",
     "amount IS NULL"),
    ("recipe_ingredients", "recipe_id || '|' || ingredient_id", "unit", "length",
     "length(unit) > 20"),
]

COLUMN_RULE_BREAKS_SQL = "SELECT DISTINCT * FROM (" + "\nUNION ALL\n".join(
    _rule(*r) for r in _COLUMN_RULES) + ")"

CASCADED_LINKS_SQL = """
SELECT * FROM recipe_ingredients
WHERE recipe_id NOT IN (SELECT id FROM recipes
                        WHERE created_at < TIMESTAMPTZ '2025-10-01 00:00:00+00')
"""

RESTRICTED_DELETES_SQL = """
SELECT DISTINCT i.id AS ingredient_id,
       NOT EXISTS (SELECT 1 FROM recipe_ingredients l WHERE l.ingredient_id = i.id) AS deleted
FROM ingredients i
WHERE i.category IS NULL OR i.category = ''
"""
