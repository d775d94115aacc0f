"""Ingredients entered in several spellings, merged into the entry created first."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(name: Column) -> Column:
    """The name composed (NFC), without outer spaces and in lower case; accents stay.

    Spark has no function for Unicode composition, so this one runs in
    Python. It is meant for names of a catalog, not for its links.
    """
    def fold(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for names in batches:
            yield pa.array([None if n is None else
                            unicodedata.normalize("NFC", n).strip(" ").lower()
                            for n in names.to_pylist()], pa.string())

    return F.arrow_udf(fold, "string")(name)


def remaining_entries(ingredients: DataFrame) -> DataFrame:
    """(ingredient_id, kept_id, age) for every entry: which one stays for it, and its place by age.

    Of entries with one plain name the one created first stays; unknown times
    come last, equal ones go by id.
    """
    age = F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "id")
    named = ingredients.select("id", age.alias("age"), plain_name(F.col("name")).alias("plain"))
    first = named.groupBy("plain").agg(F.min("age").alias("first"))
    return named.join(first, "plain").select(
        F.col("id").alias("ingredient_id"), F.col("first.id").alias("kept_id"), "age")


def moved_links(links: DataFrame, entries: DataFrame) -> DataFrame:
    """Recipe links with the entry each belongs to now; unknown ingredients keep theirs."""
    return links.join(entries, "ingredient_id", "left").select(
        "recipe_id", "ingredient_id", F.coalesce("kept_id", "ingredient_id").alias("kept_id"),
        "age", "amount", "unit")


def merged_links(moved: DataFrame) -> DataFrame:
    """One link per recipe and remaining entry, and how many links couldn't be added.

    The link of the oldest entry gives the unit, and amounts in that unit are
    added up. ``set_aside`` counts the links in other units.
    """
    by_unit = moved.groupBy("recipe_id", "kept_id", "unit").agg(
        F.min("age").alias("age"), F.sum("amount").cast("decimal(38,18)").alias("amount"),
        F.count("*").alias("n"))
    return by_unit.groupBy("recipe_id", "kept_id").agg(
        F.min(F.struct("age", "unit", "amount", "n")).alias("first"), F.sum("n").alias("all")).select(
        "recipe_id", F.col("kept_id").alias("ingredient_id"), "first.amount", "first.unit",
        (F.col("all") - F.col("first.n")).alias("set_aside"))
