"""What is stored about each account, gathered in one document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECIPE_FIELDS = ("id", "title", "description", "instructions", "prep_time_min", "calories",
                 "budget_tier", "image_url", "created_at", "updated_at")
LIKE_FIELDS = ("recipe_id", "created_at")
INTERACTION_FIELDS = ("id", "recipe_id", "event_type", "created_at")


def account_documents(users: DataFrame, recipes: DataFrame, likes: DataFrame,
                      interactions: DataFrame) -> DataFrame:
    """Every account with its recipes, likes and interactions as lists, each in key order.

    Accounts without any have empty lists. Rows of no known account are left out.
    """
    def listed(rows: DataFrame, owner: str, fields: tuple[str, ...], name: str) -> DataFrame:
        return rows.where(F.col(owner).isNotNull()).groupBy(F.col(owner).alias("id")).agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias(name))

    found = users
    for rows, owner, fields, name in ((recipes, "author_id", RECIPE_FIELDS, "recipes"),
                                      (likes, "user_id", LIKE_FIELDS, "likes"),
                                      (interactions, "user_id", INTERACTION_FIELDS, "interactions")):
        found = found.join(listed(rows, owner, fields, name), "id", "left").withColumn(
            name, F.coalesce(name, F.array()))
    return found.select(*users.columns, "recipes", "likes", "interactions")
