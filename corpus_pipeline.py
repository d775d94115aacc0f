"""Prepare a document table for training: five stages, each written and read again.

Language identification and quality rules drop documents, near-duplicate
groups keep one document, documents that leak benchmark passages go, and
the rest is encoded. Every stage but the last returns the columns it got.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm.bpe import encode
from mise.llm.common import prepare_workers, written
from mise.llm.decontaminate import benchmark_overlaps
from mise.llm.language import fit_languages, identify_language
from mise.llm.quality import quality_report
from mise.llm.simhash import near_duplicates


def _keep(docs: DataFrame, test: Column) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns whatever their names."""
    return docs.where(test).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, among them null and letterless texts."""
    prepare_workers(spark)
    model = fit_languages(docs.select("text", "lang"))
    return _keep(docs, ~identify_language(F.col("text"), model)["rejected"])


def keep_clean_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines from texts, and documents that fail or lose too much."""
    prepare_workers(spark)
    name = "_report"
    while name in docs.columns:
        name += "_"
    judged = docs.withColumn(name, quality_report(F.col("text"), with_text=True))
    columns = {"text": F.col(f"{name}.clean_text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length(f"{name}.clean_text").cast(docs.schema["n_chars"].dataType)
    return judged.where(F.col(f"{name}.kept")).withColumns(columns).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once.

    Rows are told apart by id and text, so a copy never takes along another
    document that has its id. Rows without an id can't be named and stay.
    """
    prepare_workers(spark)
    found = near_duplicates(docs.select("doc_id", "text", F.xxhash64("text").alias("digest")))
    marked = written(found.groupBy("doc_id", "digest").agg(
        F.bool_or(F.col("doc_id") != F.col("component_id")).alias("copy"),
        F.count("*").alias("times"))
        .where("copy OR times > 1"), "copies")

    def same(marks: DataFrame) -> Column:
        return (docs["doc_id"] == marks["doc_id"]) & (F.xxhash64(docs["text"]) == marks["digest"])

    repeated = marked.where("NOT copy")
    once = docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marked, same(marked), "left_anti").union(once)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table."""
    prepare_workers(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    marks = benchmark_overlaps(docs.select("doc_id", F.xxhash64("text").alias("digest"), "text"), benchmark)
    leaks = written(marks.select("doc.*").distinct(), "leaks")
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"])
                     & (F.xxhash64(docs["text"]) == leaks["digest"]), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document: doc_id, n_tokens, ids."""
    prepare_workers(spark)
    return encode(docs.select("doc_id", "text")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("quality rules", keep_clean_text),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_unleaked),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table and return the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
