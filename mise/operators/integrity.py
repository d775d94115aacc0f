"""Key and column rules of the stored tables, and deletes that respect them.

Parquet keeps no constraints, so each declared rule becomes a query:
unique keys are grouped and counted, foreign keys are anti-joined, column
rules are evaluated in one pass per table. Deletes return the new table
contents; the caller writes them as a new version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.functions.uuids import is_lower_uuid

# Declared primary and unique keys: (table, key columns).
UNIQUE_KEYS = (
    ("users", ("id",)),
    ("users", ("external_id",)),
    ("users", ("email",)),
    ("recipes", ("id",)),
    ("ingredients", ("id",)),
    ("ingredients", ("name",)),
    ("recipe_ingredients", ("recipe_id", "ingredient_id")),
    ("recipe_likes", ("user_id", "recipe_id")),
    ("interactions", ("id",)),
    ("recipe_popularity", ("recipe_id",)),
)


def _key_rows(df: DataFrame, table: str, keys) -> DataFrame:
    """(table_name, key_columns, key) for every declared key of one table's rows.

    ``key`` is the array of the key's values; rows with a NULL key part give
    no entry for that key.
    """
    entries = []
    for key in keys:
        not_null = F.lit(True)
        for c in key:
            not_null = not_null & F.col(c).isNotNull()
        entries.append(F.when(not_null, F.struct(
            F.lit(",".join(key)).alias("key_columns"),
            F.array(*[F.col(c).cast("string") for c in key]).alias("key"))))
    present = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return df.select(F.lit(table).alias("table_name"), F.explode(present).alias("e")).select(
        "table_name", "e.key_columns", "e.key")


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values seen in two or more rows, for every declared key at once.

    Each table is scanned once and its key values are emitted per declared
    key; one aggregation, partial before its shuffle, counts them all. Keys
    are grouped as arrays of their values, so values holding '|' cannot
    collide; the text form joins them with '|'.
    """
    by_table: dict[str, list] = {}
    for table, key in UNIQUE_KEYS:
        if table in tables:
            by_table.setdefault(table, []).append(key)
    parts = [_key_rows(tables[t], t, keys) for t, keys in by_table.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counted = rows.groupBy("table_name", "key_columns", "key").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return counted.filter(F.col("occurrences") > 1).select(
        "table_name", "key_columns", F.array_join("key", "|").alias("key_value"), "occurrences")


def check_foreign_keys(links: DataFrame, recipes: DataFrame,
                       ingredients: DataFrame) -> DataFrame:
    """Bridge rows whose recipe or ingredient does not exist: 'recipe', 'ingredient', 'both'."""
    recipe_ids = recipes.select(F.col("id").alias("recipe_id"), F.lit(True).alias("_r"))
    ingredient_ids = ingredients.select(F.col("id").alias("ingredient_id"),
                                        F.lit(True).alias("_i")).distinct()
    joined = (links.join(recipe_ids.distinct(), on="recipe_id", how="left")
              .join(ingredient_ids, on="ingredient_id", how="left"))
    no_recipe = F.col("_r").isNull()
    no_ingredient = F.col("_i").isNull()
    missing = (F.when(no_recipe & no_ingredient, F.lit("both"))
               .when(no_recipe, F.lit("recipe"))
               .when(no_ingredient, F.lit("ingredient")))
    return joined.filter(no_recipe | no_ingredient).select(
        "recipe_id", "ingredient_id", missing.alias("missing"))


def _length_over(c: str, limit: int) -> Column:
    return F.coalesce(F.char_length(F.col(c)) > limit, F.lit(False))


def _not_uuid(c: str) -> Column:
    return F.col(c).isNotNull() & ~is_lower_uuid(F.col(c))


# Column rules per table: (column, rule, broken).
def _column_rules() -> dict[str, list[tuple[str, str, Column]]]:
    return {
        "users": [
            ("external_id", "not_null", F.col("external_id").isNull()),
            ("email", "not_null", F.col("email").isNull()),
            ("external_id", "length", _length_over("external_id", 255)),
            ("email", "length", _length_over("email", 255)),
            ("display_name", "length", _length_over("display_name", 100)),
            ("id", "uuid", _not_uuid("id")),
        ],
        "recipes": [
            ("title", "not_null", F.col("title").isNull()),
            ("instructions", "not_null", F.col("instructions").isNull()),
            ("author_id", "not_null", F.col("author_id").isNull()),
            ("title", "length", _length_over("title", 255)),
            ("budget_tier", "check", F.coalesce(~F.col("budget_tier").between(1, 3), F.lit(False))),
            ("id", "uuid", _not_uuid("id")),
            ("author_id", "uuid", _not_uuid("author_id")),
        ],
        "ingredients": [
            ("name", "not_null", F.col("name").isNull()),
            ("name", "length", _length_over("name", 100)),
            ("category", "length", _length_over("category", 50)),
            ("id", "uuid", _not_uuid("id")),
        ],
        "recipe_ingredients": [
            ("amount", "not_null", F.col("amount").isNull()),
            ("unit", "length", _length_over("unit", 20)),
        ],
    }


def _row_key(table: str) -> Column:
    if table == "recipe_ingredients":
        return F.concat_ws("|", F.col("recipe_id"), F.col("ingredient_id"))
    return F.col("id")


def check_stored_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per broken (table_name, row_key, column_name, rule)."""
    parts = []
    for table, rules in _column_rules().items():
        if table not in tables:
            continue
        broken = F.filter(F.array(*[
            F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
            for col, rule, cond in rules]), lambda x: x.isNotNull())
        parts.append(tables[table].select(
            F.lit(table).alias("table_name"), _row_key(table).alias("row_key"),
            F.explode(broken).alias("b")).select(
            "table_name", "row_key", "b.column_name", "b.rule"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["table_name", "row_key", "column_name", "rule"])


def delete_recipes_cascade(recipes: DataFrame, links: DataFrame,
                           deleted_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(recipes, links) without the deleted recipe ids; likes and ingredients stay."""
    ids = deleted_ids.select(F.col("id")).distinct()
    remaining_recipes = recipes.join(ids, on="id", how="left_anti")
    remaining_links = links.join(ids.withColumnRenamed("id", "recipe_id"),
                                 on="recipe_id", how="left_anti")
    return remaining_recipes, remaining_links


def delete_ingredients_restrict(ingredients: DataFrame, links: DataFrame,
                                requested_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge each requested id on its own: deleted unless a bridge row uses it.

    Returns (verdicts, remaining ingredients); verdicts has ingredient_id and
    deleted.
    """
    requested = requested_ids.select(F.col("id").alias("ingredient_id")).distinct()
    # One row per id and task is shuffled, however many recipes use an ingredient.
    used = links.select("ingredient_id").distinct().withColumn("used", F.lit(True))
    verdicts = requested.join(used, on="ingredient_id", how="left").select(
        "ingredient_id", F.col("used").isNull().alias("deleted"))
    removed = verdicts.filter("deleted").select(F.col("ingredient_id").alias("id"))
    return verdicts, ingredients.join(removed, on="id", how="left_anti")
