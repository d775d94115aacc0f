"""Recipe ingest jobs over a folder of tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise import schemas
from mise.functions.fence import materialize
from mise.functions.uuids import canonical_uuid
from mise.operators import ingest, lookups, search
from mise.session import configure, new_work_dir, target_dir
from mise.sources.tables import (append_rows, current_table, read_path, read_table, spread,
                                 write_next_version, write_table)

LINK_KEY = ["recipe_id", "ingredient_id"]


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = spread(read_table(configure(spark), data_dir, "recipe_requests"))
    return ingest.classify_recipe_requests(requests)


def recipe_request_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = spread(read_table(configure(spark), data_dir, "recipe_requests"))
    decoded = ingest.decode_recipe_requests(requests)
    return decoded.select("seq", *ingest.DECODED_COLUMNS).dropDuplicates(["seq"])


def validate_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _classified(spark, data_dir).filter("decoded")
    return c.select("seq", F.col("valid_recipe").alias("valid")).dropDuplicates(["seq"])


def validate_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = spread(read_table(configure(spark), data_dir, "recipe_requests"))
    d = ingest.decode_recipe_requests(requests).filter(
        F.col("decoded") & F.col("ingredients").isNotNull())
    return d.select(
        "seq",
        ingest.ingredients_valid(d).alias("valid"),
        ingest.first_bad_position(d).alias("bad_position")).dropDuplicates(["seq"])


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _classified(spark, data_dir).filter(F.col("valid_recipe") & F.col("valid_ingredients"))
    return (c.select("seq", F.explode("violations").alias("v"))
            .select("seq", F.col("v.field").alias("field"), F.col("v.rule").alias("rule"))
            .dropDuplicates(["seq", "field", "rule"]))


def reject_duplicate_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _classified(spark, data_dir).filter(F.col("valid_recipe") & F.col("valid_ingredients"))
    return c.select("seq", "duplicate").dropDuplicates(["seq"])


def canonicalize_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = spread(read_table(configure(spark), data_dir, "recipe_requests"))
    d = ingest.decode_recipe_requests(requests).filter(
        F.col("decoded") & (F.col("author_id") != ""))
    return d.select("seq", "author_id",
                    canonical_uuid(F.col("author_id")).alias("canonical")).dropDuplicates(["seq"])


def ingest_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.outcome_counts(_classified(spark, data_dir))


def apply_defaults(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Recipe rows of created requests, appended to the recipes table under ``target``."""
    rows = materialize(ingest.apply_defaults(_classified(spark, data_dir)))
    _append_new(spark, data_dir, target_dir(spark, target, "recipes"), "recipes", rows, ["id"])
    return rows


def _append_new(spark: SparkSession, data_dir: str, target: str, name: str, rows: DataFrame,
                key: list[str]) -> None:
    """Append the rows whose key the table doesn't hold yet, so that a rerun adds nothing."""
    known = current_table(spark, data_dir, name, target).select(*key)
    append_rows(rows.join(known, key, "left_anti"), target, name)


def _elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.created_elements(_classified(spark, data_dir))


def ingredient_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The ingredients table after ingest, written as a new version under ``target``."""
    stored = current_table(configure(spark), data_dir, "ingredients", target)
    return write_next_version(ingest.upsert_ingredients(_elements(spark, data_dir), stored),
                              target_dir(spark, target, "ingredients"), "ingredients")


def link_ingredients(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bridge rows of created requests, appended to recipe_ingredients under ``target``.

    Rows that an earlier run appended there aren't appended again.
    """
    stored = current_table(configure(spark), data_dir, "ingredients", target)
    elements = materialize(_elements(spark, data_dir))
    rows = materialize(ingest.link_ingredients(elements,
                                               ingest.upsert_ingredients(elements, stored)))
    _append_new(spark, data_dir, target_dir(spark, target, "links"), "recipe_ingredients", rows,
                LINK_KEY)
    return rows


def ingredient_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = read_table(configure(spark), data_dir, "ingredients")
    return ingest.ingredient_lookup(_elements(spark, data_dir), stored)


def ingest_recipes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the request log into the tables under ``target``; return each request's outcome.

    Re-delivered copies are removed and the decided requests (without their
    raw bodies) kept while the outputs are written, so every body is parsed
    once. New ingredients and links are appended first and recipes last, so
    that a visible recipe is complete. A rerun makes the same ids and appends
    what is missing only.
    """
    configure(spark)
    target = target_dir(spark, target, "ingest")
    requests = spread(read_table(spark, data_dir, "recipe_requests"))
    classified = ingest.classify_recipe_requests(requests).drop("body").dropDuplicates(
        ["seq"]).persist(StorageLevel.MEMORY_AND_DISK)
    outcomes = new_work_dir(spark, "outcomes")
    try:
        elements = ingest.created_elements(classified)
        append_rows(ingest.new_ingredients(
            elements, current_table(spark, data_dir, "ingredients", target)), target, "ingredients")
        links = ingest.link_ingredients(
            elements, current_table(spark, data_dir, "ingredients", target))
        _append_new(spark, data_dir, target, "recipe_ingredients", links, LINK_KEY)
        _append_new(spark, data_dir, target, "recipes", ingest.apply_defaults(classified), ["id"])
        write_table(ingest.outcomes(classified), outcomes)
    finally:
        classified.unpersist()
    return read_path(spark, outcomes, schemas.T.StructType([
        schemas.T.StructField("seq", schemas.T.LongType()),
        schemas.T.StructField("outcome", schemas.T.StringType()),
        schemas.T.StructField("recipe_id", schemas.T.StringType())]))


def recipe_ingredient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored recipe with the list of its ingredients, as its page shows them."""
    configure(spark)
    return lookups.recipe_ingredients(*(read_table(spark, data_dir, name) for name in
                                        ("recipes", "recipe_ingredients", "ingredients")))


def search_after_ingest(spark: SparkSession, data_dir: str, term: str = "soup",
                        max_budget: int = 2, max_prep_time: int = 30) -> DataFrame:
    """Search over stored recipes plus the recipes a request ingest creates."""
    recipes = read_table(configure(spark), data_dir, "recipes").withColumn(
        "source_seq", F.lit(None).cast("bigint"))
    created = ingest.apply_defaults(_classified(spark, data_dir)).withColumnRenamed(
        "seq", "source_seq")
    catalog = recipes.unionByName(created)
    return search.search_recipes(catalog, term, max_budget, max_prep_time,
                                 extra_columns=("source_seq",))
