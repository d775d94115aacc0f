"""A live catalog: request rounds that each start from the tables the last one left.

Under the target folder every attempt at a round has a folder of its own. It
holds the rows the round adds to the growing tables, a whole new version of
the popularity totals and, written last, a report. An attempt without a
report is never read, so a round that stopped half-way is simply run again,
and one that finished is not repeated. The given tables stay as they are.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise import schemas
from mise.functions.fence import materialize
from mise.operators import ingest, likes, popularity
from mise.session import configure, target_dir
from mise.sources.tables import complete_folders, read_table, spread, write_table

ROUND_ENDS = (dt.datetime(2026, 6, 11, tzinfo=dt.timezone.utc),
              dt.datetime(2026, 6, 21, tzinfo=dt.timezone.utc))
GROWING = ("recipes", "ingredients", "recipe_ingredients", "recipe_likes")
REPORT = ("round int, recipes bigint, ingredients bigint, recipe_ingredients bigint, "
          "recipe_likes bigint, recipe_popularity bigint, like_total bigint")


def _finished(spark: SparkSession, target: str, number: int) -> str | None:
    """The folder of a round's finished attempt."""
    reports = complete_folders(spark, f"{target}/round={number}/attempt=*/report")
    return reports[0].removesuffix("/report") if reports else None


def live_table(spark: SparkSession, data_dir: str, name: str, rounds: Sequence[str]) -> DataFrame:
    """A table as the given finished rounds left it."""
    if rounds and name not in GROWING:
        return spark.read.schema(schemas.TABLES[name]).parquet(f"{rounds[-1]}/{name}")
    stored = read_table(spark, data_dir, name)
    if not rounds:
        return stored
    return stored.unionByName(spark.read.schema(schemas.TABLES[name]).parquet(
        *[f"{folder}/{name}" for folder in rounds]))


def run_round(spark: SparkSession, data_dir: str, number: int, requests: DataFrame,
              like_requests: DataFrame, before: Sequence[str], folder: str) -> None:
    """Ingest one round's requests after the rounds ``before`` and write it to ``folder``."""
    def table(name: str, rounds: Sequence[str] = before) -> DataFrame:
        return live_table(spark, data_dir, name, rounds)

    classified = materialize(ingest.classify_recipe_requests(spread(requests)).drop("body"))
    elements = ingest.created_elements(classified)
    write_table(ingest.new_ingredients(elements, table("ingredients")), f"{folder}/ingredients")
    links = ingest.link_ingredients(elements, table("ingredients", [*before, folder]))
    write_table(links.select(*schemas.TABLES["recipe_ingredients"].names),
                f"{folder}/recipe_ingredients")
    write_table(ingest.apply_defaults(classified).drop("seq"), f"{folder}/recipes")

    valid = materialize(likes.valid_likes(spread(like_requests)))
    write_table(likes.likes_to_insert(valid, table("recipe_likes")), f"{folder}/recipe_likes")
    write_table(popularity.merge_popularity(
        table("recipe_popularity"), likes.likes_per_recipe(valid)), f"{folder}/recipe_popularity")

    after = {name: table(name, [*before, folder]) for name in (*GROWING, "recipe_popularity")}
    total = after["recipe_popularity"].agg(F.coalesce(F.sum("like_count"), F.lit(0))).first()[0]
    report = (number, *[df.count() for df in after.values()], total)
    write_table(spark.createDataFrame([report], REPORT).coalesce(1), f"{folder}/report")


def update_live_catalog(spark: SparkSession, data_dir: str, target: str | None = None,
                        ends: Sequence[dt.datetime] = ROUND_ENDS) -> DataFrame:
    """Work through both request logs in rounds that end at ``ends``; one report row each.

    With a ``target`` that holds finished rounds only the others are run.
    """
    configure(spark)
    target = target_dir(spark, target, "live-catalog")
    in_round = F.lit(1)
    for end in ends:
        in_round = in_round + (F.col("received_at") >= F.lit(end)).cast("int")
    logs = [read_table(spark, data_dir, name) for name in ("recipe_requests", "like_requests")]
    rounds: list[str] = []
    for number in range(1, len(ends) + 2):
        if not _finished(spark, target, number):
            run_round(spark, data_dir, number, *[log.where(in_round == number) for log in logs],
                      rounds, f"{target}/round={number}/attempt={uuid.uuid4().hex}")
        rounds.append(_finished(spark, target, number))
    return spark.read.schema(REPORT).parquet(*[f"{folder}/report" for folder in rounds]).orderBy(
        "round")
