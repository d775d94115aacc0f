"""Recipe ingest by several writers at the same time into one catalog.

Every writer adds the rows of its run to the catalog with one commit. If
another writer was first, the run is done again on the catalog as it is now,
so a new ingredient that both bring gets one entry. Readers see whole runs
only: never a recipe without its links.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.fence import materialize
from mise.operators import ingest
from mise.schemas import TABLES
from mise.session import configure, target_dir
from mise.sources.commits import Overtaken, Run, commit_run, committed_runs, new_run
from mise.sources.tables import read_path, read_table, spread, write_table


def shared_table(spark: SparkSession, data_dir: str, name: str, runs: Sequence[Run]) -> DataFrame:
    """A table of the catalog after ``runs``: the stored rows and those that each run added."""
    stored = read_table(spark, data_dir, name)
    if not runs:
        return stored
    added = spark.read.schema(TABLES[name]).parquet(*(f"{run.folder}/{name}" for run in runs))
    return stored.unionByName(added)


def add_recipes(spark: SparkSession, data_dir: str, requests: DataFrame, target: str) -> Run:
    """Ingest ``requests`` into the catalog under ``target``, beside other writers.

    Requests are decoded once, however often the commit is overtaken. What
    the catalog holds already isn't added again.
    """
    classified = materialize(ingest.classify_recipe_requests(spread(requests)).drop("body")
                             .dropDuplicates(["seq"]))
    elements = ingest.created_elements(classified)
    while True:
        runs, folder = committed_runs(spark, target), new_run(target)

        def add(name: str, rows: DataFrame, key: list[str], runs: list[Run] = runs,
                folder: str = folder) -> DataFrame:
            known = shared_table(spark, data_dir, name, runs).select(*key)
            write_table(rows.join(known, key, "left_anti").select(*TABLES[name].names),
                        f"{folder}/{name}")
            return read_path(spark, f"{folder}/{name}", TABLES[name])

        ingredients = shared_table(spark, data_dir, "ingredients", runs)
        fresh = add("ingredients", ingest.new_ingredients(elements, ingredients), ["name"])
        links = ingest.link_ingredients(elements, ingredients.unionByName(fresh))
        add("recipe_ingredients", links, ["recipe_id", "ingredient_id"])
        add("recipes", ingest.apply_defaults(classified), ["id"])
        try:
            return commit_run(spark, target, len(runs) + 1, folder)
        except Overtaken:
            continue


def ingredient_use(ingredients: DataFrame, links: DataFrame) -> DataFrame:
    """(name, entries, links): how often each name is in the catalog, and how often recipes use it."""
    used = links.groupBy(F.col("ingredient_id").alias("id")).agg(F.count("*").alias("links"))
    return ingredients.join(used, "id", "left").groupBy("name").agg(
        F.count("*").alias("entries"), F.coalesce(F.sum("links"), F.lit(0)).alias("links"))


def concurrent_recipe_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Two writers ingest the requests with odd and with even seq at the same time.

    Returns for every ingredient name its entries and links in the catalog
    afterwards, which lies under ``target``; the given tables stay as they are.
    """
    target = target_dir(configure(spark), target, "shared-catalog")
    requests = read_table(spark, data_dir, "recipe_requests")

    def write(rest: int) -> Run:
        return add_recipes(spark, data_dir, requests.where(F.pmod("seq", F.lit(2)) == rest), target)

    with ThreadPoolExecutor(2) as writers:
        jobs = [writers.submit(inheritable_thread_target(spark)(write), rest) for rest in (1, 0)]
        for job in jobs:
            job.result()
    runs = committed_runs(spark, target)
    return ingredient_use(*(shared_table(spark, data_dir, name, runs)
                            for name in ("ingredients", "recipe_ingredients")))
