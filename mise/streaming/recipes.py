"""Recipe ingest as a stream over the request log, in seq order.

Each micro-batch decides its requests exactly as the batch ingest does and
writes, into folders named for its id, the bridge rows, the ingredients it
adds, the recipes and the outcomes (in that order, so a visible recipe is
complete). New ingredient names are judged against the stored catalog plus
the names earlier micro-batches added, so a name keeps the id and category
of its first accepted use across batches. Re-delivered seqs are dropped by
streaming de-duplication before they reach a batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mise import schemas
from mise.operators import ingest
from mise.streaming.common import (configure_streaming, read_batches, read_log_stream,
                                   write_batch)

OUTCOME_SCHEMA = schemas.T.StructType([
    schemas.T.StructField("seq", schemas.T.LongType()),
    schemas.T.StructField("outcome", schemas.T.StringType()),
    schemas.T.StructField("recipe_id", schemas.T.StringType()),
])


def ingredients_so_far(spark: SparkSession, stored: DataFrame, out_root: str,
                       before: int | None = None) -> DataFrame:
    added = read_batches(spark, f"{out_root}/ingredients", schemas.INGREDIENTS, before)
    return stored.unionByName(added.drop("batch_id"))


def start_recipe_ingest(spark: SparkSession, requests_path: str, stored_ingredients: DataFrame,
                        out_root: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    configure_streaming(spark)
    requests = read_log_stream(spark, requests_path, schemas.REQUEST_LOG,
                               max_files_per_trigger).dropDuplicates(["seq"])

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = ingest.classify_recipe_requests(batch).drop("body").persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            _write_outputs(classified, batch_id)
        finally:
            classified.unpersist()

    def _write_outputs(classified: DataFrame, batch_id: int) -> None:
        elements = ingest.created_elements(classified)
        known = ingredients_so_far(spark, stored_ingredients, out_root, before=batch_id)
        fresh = ingest.new_ingredients(elements, known)
        links = ingest.link_ingredients(elements, known.unionByName(fresh)).select(
            "recipe_id", "ingredient_id", "amount", "unit")
        write_batch(links, f"{out_root}/recipe_ingredients", batch_id)
        write_batch(fresh, f"{out_root}/ingredients", batch_id)
        write_batch(ingest.apply_defaults(classified).drop("seq"), f"{out_root}/recipes",
                    batch_id)
        write_batch(ingest.outcomes(classified), f"{out_root}/outcomes", batch_id)

    writer = requests.writeStream.foreachBatch(process).option("checkpointLocation",
                                                               checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, f"{out_root}/outcomes", OUTCOME_SCHEMA).drop("batch_id")
