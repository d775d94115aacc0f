"""Key lookups: the rows of a table whose key equals one of a table of keys.

Each is a semi-join, so a key listed twice returns its rows once and a row
is never repeated; keys compare as exact text. The key table is usually the
small side, which adaptive execution broadcasts after measuring it; a key
that matches many rows (a popular recipe's likes) is split by skew-join
handling otherwise.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def key_lookup(table: DataFrame, keys: DataFrame, table_key: str, key: str) -> DataFrame:
    """Rows of ``table`` whose ``table_key`` equals some ``keys.key``."""
    k = keys.select(F.col(key).alias(table_key)).filter(F.col(table_key).isNotNull())
    return table.join(k, on=table_key, how="left_semi").select(*table.columns)


def find_rows(table: DataFrame, column: str, values: Collection) -> DataFrame:
    """Rows of a stored table whose ``column`` equals one of a few ``values``.

    The comparisons go to the parquet scan. Where the table was written with
    ``write_lookup_table``, its Bloom filters let the scan pass over row
    groups that hold none of the values. For tables of keys see ``key_lookup``.
    """
    known = [F.col(column) == F.lit(v) for v in dict.fromkeys(values) if v is not None]
    return table.where(reduce(or_, known, F.lit(False)))


def likes_by_recipe(likes: DataFrame, recipe_keys: DataFrame, key: str = "id") -> DataFrame:
    return key_lookup(likes, recipe_keys, "recipe_id", key).select(
        "user_id", "recipe_id", "created_at")


def users_by_external_id(users: DataFrame, keys: DataFrame, key: str = "external_id") -> DataFrame:
    return key_lookup(users, keys, "external_id", key)


def likes_by_user(likes: DataFrame, user_keys: DataFrame, key: str = "id") -> DataFrame:
    """Likes of the given users with each user's ``position``, newest first.

    A null time comes first, equal times go by recipe id. Positions are
    numbered within one user's likes.
    """
    newest = Window.partitionBy("user_id").orderBy(F.desc_nulls_first("created_at"), "recipe_id")
    return key_lookup(likes, user_keys, "user_id", key).select(
        "user_id", F.row_number().over(newest).cast("bigint").alias("position"), "recipe_id",
        "created_at").orderBy("user_id", "position")


def recipe_ingredients(recipes: DataFrame, links: DataFrame, ingredients: DataFrame) -> DataFrame:
    """(id, title, ingredients): name, amount and unit of each link, ordered by name.

    Links to unknown ingredients stay, last and without a name; recipes
    without links have an empty list. One list holds one recipe's links.
    """
    names = ingredients.select(F.col("id").alias("ingredient_id"), "name")
    element = F.struct(F.col("name").isNull().alias("unknown"), "name", "ingredient_id", "amount",
                       "unit")
    lists = (links.join(names, "ingredient_id", "left").groupBy(F.col("recipe_id").alias("id"))
             .agg(F.sort_array(F.collect_list(element)).alias("links")))
    shown = F.transform("links", lambda x: F.struct(
        x["name"].alias("name"), x["amount"].alias("amount"), x["unit"].alias("unit")))
    return recipes.select("id", "title").join(lists, "id", "left").select(
        "id", "title", F.coalesce(shown, F.array()).alias("ingredients"))
