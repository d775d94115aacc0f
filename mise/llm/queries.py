"""Jobs over a folder of tables that apply the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.fence import fence
from mise.llm.bpe import decode, encode
from mise.llm.collocations import collocations
from mise.llm.common import prepare_workers
from mise.llm.decontaminate import benchmark_overlaps
from mise.llm.hmm import score_texts
from mise.llm.language import fit_languages, identify_language
from mise.llm.licenses import license_statements
from mise.llm.quality import quality_report
from mise.llm.rank_bpe import decode_ids, encode_text
from mise.llm.shards import BASE_SHARDS, number_slots, place, tree
from mise.llm.simhash import near_duplicates
from mise.llm.token_files import read_token_files, write_token_files
from mise.llm.warc import PAGE_ID, read_warc, write_warc


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_workers(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(column: str, folds: int) -> Column:
    """A stable fold of each row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", quality_report(F.col("text")).alias("r")).select("doc_id", "r.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        identify_language(F.col("text"), model).alias("r"))
    return found.select("doc_id", "held_out", F.col("r.language").alias("lang_pred"), "r.score",
                        "r.rejected")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """A shard and a slot for every document, and its shard if there were one more.

    Fewer shards than the tree has from the start are refused: there, one more
    would also move rows between old ones.
    """
    if shards < BASE_SHARDS:
        raise ValueError(f"at least {BASE_SHARDS} shards are needed")
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"))
    placed = place(place(docs, "doc_id", tree(shards)), "doc_id", tree(shards + 1), "grown_shard")
    return number_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its near-duplicate group."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each benchmark passage found in a document; clean documents have none."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_overlaps(docs, _table(spark, data_dir, "benchmark"))
    return found.select("doc.doc_id", *found.columns[1:])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each license statement found in a document."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", F.inline(license_statements(F.col("text"))))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's BPE ids and of the bytes they decode to."""
    coded = decode(encode(_table(spark, data_dir, "documents").select("doc_id", "text")))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC, read the archives back and list their records."""
    files = write_warc(_table(spark, data_dir, "pages"))

    def page(column: str) -> Column:
        return F.regexp_extract(column, rf"{PAGE_ID}(-?\d+)", 1).try_cast("bigint")

    return read_warc(files, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to_id").alias("refers_to"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to packed files and read them back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(_table(spark, data_dir, "documents"), path, end_id=2)
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def modelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document under models of six sevenths of them."""
    held_out = F.coalesce(_fold("doc_id", 7) == 2, F.lit(False))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("marked"))
    return score_texts(docs).select(
        "doc_id", (~F.col("marked")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, data_dir, "documents"))


def merged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    docs = _table(spark, data_dir, "documents")
    coded = fence(docs.select("doc_id", encode_text(F.col("text")).alias("ids")))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(decode_ids(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))
