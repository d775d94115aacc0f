"""Jobs that clean stored tables or gather what they hold about someone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.fence import materialize
from mise.operators import accounts, likes, spellings
from mise.session import configure, target_dir
from mise.sources.tables import (current_table, read_table, reserve_version,
                                 write_next_version, write_table)


def apply_unlikes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the stored likes so that likes taken back since disappear."""
    configure(spark)
    target = target_dir(spark, target, "unlikes")
    stored = current_table(spark, data_dir, "recipe_likes", target)
    messages = read_table(spark, data_dir, "like_messages")
    return write_next_version(likes.apply_unlikes(stored, messages), target, "recipe_likes")


def merge_ingredient_spellings(spark: SparkSession, data_dir: str,
                               target: str | None = None) -> DataFrame:
    """Merge ingredients that differ in spelling only and move recipe links to those that stay.

    New versions of both tables lie under ``target``, and under
    ``links_for_review`` the links whose units kept them from being added.
    """
    configure(spark)
    target = target_dir(spark, target, "spellings")
    catalog = current_table(spark, data_dir, "ingredients", target)
    entries = materialize(spellings.remaining_entries(catalog))
    moved = spellings.moved_links(
        current_table(spark, data_dir, "recipe_ingredients", target), entries)
    merged = materialize(spellings.merged_links(moved))
    kept = merged.where("set_aside > 0").select(
        "recipe_id", F.col("ingredient_id").alias("kept_id"), F.col("unit").alias("kept_unit"))
    aside = moved.join(kept, ["recipe_id", "kept_id"]).where("NOT unit <=> kept_unit")
    number = reserve_version(spark, target, "recipe_ingredients")
    write_table(aside.drop("age"), f"{target}/links_for_review/version={number}")
    write_next_version(merged.drop("set_aside"), target, "recipe_ingredients", number)
    write_next_version(catalog.join(entries.where("ingredient_id = kept_id").select(
        F.col("ingredient_id").alias("id")), "id", "left_semi"), target, "ingredients")
    return merged


def export_account_data(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write one JSON document per account with all that is stored about it."""
    tables = [read_table(configure(spark), data_dir, name)
              for name in ("users", "recipes", "recipe_likes", "interactions")]
    documents = materialize(accounts.account_documents(*tables))
    documents.write.option("ignoreNullFields", "false").json(
        f"{target_dir(spark, target, 'account-data')}/accounts")
    return documents
