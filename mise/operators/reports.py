"""Reports that join the recipe catalog with likes, popularity and the interaction log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUTHOR_FIGURES = ("recipes", "likes", "likers", "popularity", "interactions")


def _figures(df: DataFrame, names: Sequence[str], **given) -> DataFrame:
    """The first column of ``df`` and one bigint per name, 0 unless given."""
    return df.select(df.columns[0], *[given.get(n, F.lit(0)).cast("bigint").alias(n)
                                      for n in names])


def author_report(recipes: DataFrame, likes: DataFrame, popularity: DataFrame,
                  interactions: DataFrame) -> DataFrame:
    """How the recipes of each author are received, one row per author.

    Interactions are counted per recipe and likes per author and user before
    anything is summed by author, so a recipe that draws much of the traffic
    costs each task one row. Figures come together in a union, not in joins.
    """
    owners = recipes.select("author_id", F.col("id").alias("recipe_id"))
    fans = (likes.select("recipe_id", "user_id").join(owners, "recipe_id")
            .groupBy("author_id", "user_id").agg(F.count("*").alias("n")))
    seen = interactions.groupBy("recipe_id").agg(F.count("*").alias("n")).join(owners, "recipe_id")
    totals = popularity.join(owners, "recipe_id")
    parts = [
        _figures(owners, AUTHOR_FIGURES, recipes=F.lit(1)),
        _figures(fans, AUTHOR_FIGURES, likes=F.col("n"), likers=F.lit(1)),
        _figures(totals.select("author_id", "like_count"), AUTHOR_FIGURES,
                 popularity=F.col("like_count")),
        _figures(seen.select("author_id", "n"), AUTHOR_FIGURES, interactions=F.col("n")),
    ]
    rows = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    return rows.groupBy("author_id").agg(*[F.sum(n).alias(n) for n in AUTHOR_FIGURES])


def reconcile_popularity(recipes: DataFrame, likes: DataFrame, popularity: DataFrame) -> DataFrame:
    """Stored likes against popularity totals for every recipe id known anywhere.

    Every stored like had an event, so a total below the stored likes proves
    at least that many events lost. A higher total is no error: repeated
    likes are stored once and counted again.
    """
    names = ("listed", "stored_likes", "like_count")
    rows = (_figures(recipes.select(F.col("id").alias("recipe_id")), names, listed=F.lit(1))
            .union(_figures(likes.select("recipe_id"), names, stored_likes=F.lit(1)))
            .union(_figures(popularity.select("recipe_id", "like_count"), names,
                            like_count=F.col("like_count"))))
    found = rows.groupBy("recipe_id").agg(*[F.sum(n).alias(n) for n in names])
    return found.select(
        "recipe_id", (F.col("listed") > 0).alias("in_catalog"), "stored_likes", "like_count",
        F.greatest(F.col("stored_likes") - F.col("like_count"), F.lit(0)).alias("lost_events"))


def recipes_by_ingredients(recipes: DataFrame, links: DataFrame, ingredients: DataFrame,
                           at_hand: Sequence[str]) -> DataFrame:
    """Recipes that use something at hand, fewest missing ingredients first.

    Names must match exactly. ``missing`` is the shopping list in byte order;
    links to unknown ingredients are listed as NULL at its end.
    """
    named = links.select("recipe_id", "ingredient_id").join(
        ingredients.select(F.col("id").alias("ingredient_id"), "name"), "ingredient_id", "left")
    have = F.coalesce(F.col("name").isin(*at_hand), F.lit(False))
    lists = named.groupBy("recipe_id").agg(
        F.count_if(have).alias("matched"),
        F.array_sort(F.collect_list(F.when(~have, F.col("name")))).alias("known"),
        F.count_if(F.col("name").isNull()).cast("int").alias("unknown")).where("matched > 0")
    missing = F.concat("known", F.array_repeat(F.lit(None).cast("string"), F.col("unknown")))
    return (recipes.select("id", "title").join(lists, F.col("id") == F.col("recipe_id"))
            .select("id", "title", "matched", missing.alias("missing"))
            .orderBy(F.size("missing"), F.desc("matched"), "id"))
