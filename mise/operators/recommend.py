"""Recipe suggestions per user from likes and the interaction log.

Signals: a stored like and each logged interaction give a (user, recipe)
engagement weight; event types are compared trimmed and lower-cased, and
unknown types carry no weight. A user's affinity for an author is the sum of
the user's engagement with the author's recipes.

All recipes of a user's authors are candidates, scored by author affinity
times log-scaled recipe engagement; recipes the user already engaged with are
left out and the best ``SUGGESTIONS_PER_USER`` are kept. Within one author the
order is the same for every user, so a user who engaged with e of an author's
recipes can only be given recipes from the author's first e plus
``SUGGESTIONS_PER_USER`` places. Those places are joined by number, which
loses no suggestion and never pairs a user with a whole catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Engagement weight of a stored like and of each interaction type.
LIKE_WEIGHT = 3.0
EVENT_WEIGHTS = {
    "view": 1.0,
    "click": 1.0,
    "like": 3.0,
    "save": 4.0,
    "share": 4.0,
    "cook_mode_open": 5.0,
}

SUGGESTIONS_PER_USER = 10


def engagement(likes: DataFrame, interactions: DataFrame) -> DataFrame:
    """(user_id, recipe_id, weight) summed over likes and weighted interactions."""
    event = F.lower(F.trim(F.col("event_type")))
    weight = F.lit(None).cast("double")
    for name, w in EVENT_WEIGHTS.items():
        weight = F.when(event == name, F.lit(w)).otherwise(weight)
    from_events = interactions.select("user_id", "recipe_id", weight.alias("weight"))
    from_likes = likes.select("user_id", "recipe_id", F.lit(LIKE_WEIGHT).alias("weight"))
    rows = from_events.unionByName(from_likes).filter(
        F.col("user_id").isNotNull() & F.col("recipe_id").isNotNull()
        & F.col("weight").isNotNull())
    return rows.groupBy("user_id", "recipe_id").agg(F.sum("weight").alias("weight"))


def recommend(likes: DataFrame, interactions: DataFrame, recipes: DataFrame,
              per_user: int = SUGGESTIONS_PER_USER) -> DataFrame:
    """(user_id, rank, recipe_id, author_id, score) for each engaged user."""
    engaged = engagement(likes, interactions)
    authors = recipes.select(F.col("id").alias("recipe_id"), "author_id").filter(
        F.col("author_id").isNotNull())
    engaged_authored = engaged.join(authors, on="recipe_id", how="inner")

    places = engaged_authored.groupBy("user_id", "author_id").agg(
        F.sum("weight").alias("affinity"), F.count(F.lit(1)).alias("known")).select(
        "user_id", "author_id", "affinity",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("known") + per_user)).alias("place"))

    recipe_scores = engaged_authored.groupBy("recipe_id", "author_id").agg(
        F.sum("weight").alias("recipe_weight"))
    by_author = Window.partitionBy("author_id").orderBy(F.desc("recipe_weight"),
                                                        F.asc("recipe_id"))
    author_recipes = recipe_scores.withColumn("place",
                                              F.row_number().over(by_author).cast("bigint"))

    candidates = places.join(author_recipes, on=["author_id", "place"], how="inner")
    fresh = candidates.join(engaged.select("user_id", "recipe_id"),
                            on=["user_id", "recipe_id"], how="left_anti")
    scored = fresh.select(
        "user_id", "recipe_id", "author_id",
        (F.col("affinity") * F.log1p(F.col("recipe_weight"))).alias("score"))
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("recipe_id"))
    return (scored.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= per_user)
            .select("user_id", F.col("rank").cast("int").alias("rank"),
                    "recipe_id", "author_id", "score"))
