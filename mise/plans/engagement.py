"""Like capture, topic decoding and popularity jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.fence import materialize
from mise.operators import events, likes, lookups, popularity
from mise.functions.headers import retry_count
from mise.plans import sql_text
from mise.session import configure, target_dir
from mise.sources.tables import (append_rows, current_table, read_table, spread,
                                 write_next_version)


# Inputs whose rows are JSON-decoded; they are spread over the cores.
_DECODED_INPUTS = ("like_requests", "like_messages")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = read_table(configure(spark), data_dir, name)
    return spread(df) if name in _DECODED_INPUTS else df


def validate_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = likes.validate_like_requests(_read(spark, data_dir, "like_requests"))
    return checked.select("seq", "valid", "recipe_id", "user_id").dropDuplicates(["seq"])


def like_event_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = likes.valid_likes(_read(spark, data_dir, "like_requests"))
    return likes.like_events(valid)


def like_insert_if_absent(spark: SparkSession, data_dir: str,
                          target: str | None = None) -> DataFrame:
    """New likes of the request batch, appended to recipe_likes under ``target``.

    Likes that earlier runs appended there count as stored.
    """
    valid = likes.valid_likes(_read(spark, data_dir, "like_requests"))
    stored = current_table(spark, data_dir, "recipe_likes", target)
    rows = materialize(likes.likes_to_insert(valid, stored))
    append_rows(rows, target_dir(spark, target, "likes"), "recipe_likes")
    return rows


def like_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return likes.like_ingest_counts(_read(spark, data_dir, "like_requests"),
                                    _read(spark, data_dir, "recipe_likes"))


def like_to_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw like requests to per-recipe counts: every valid request is one event."""
    valid = likes.valid_likes(_read(spark, data_dir, "like_requests"))
    return likes.likes_per_recipe(valid)


def likes_by_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.likes_by_recipe(_read(spark, data_dir, "recipe_likes"),
                                   _read(spark, data_dir, "recipes"))


def likes_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored likes of every account, newest first for each user, with positions."""
    return lookups.likes_by_user(_read(spark, data_dir, "recipe_likes"),
                                 _read(spark, data_dir, "users"))


def user_by_external_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts that the sign-ins of the log belong to."""
    return lookups.users_by_external_id(_read(spark, data_dir, "users"),
                                        _read(spark, data_dir, "logins"))


def like_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = events.decode_like_events(events.like_topic(_read(spark, data_dir, "like_messages")))
    return decoded.select("partition", "offset", "error", "recipe_id", "user_id",
                          F.col("event_timestamp").alias("timestamp"), "action")


def liked_v1_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = events.decode_versioned_events(
        events.versioned_topic(_read(spark, data_dir, "like_messages")))
    return decoded.select("partition", "offset", "error", "event_id", "user_id",
                          "recipe_id", "event_time", "source", "session_id")


def retry_count_from_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(configure(spark), data_dir, "like_messages")
    return messages.select("partition", "offset", "topic",
                           retry_count(F.col("headers")).alias("retry_count"))


def apply_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    handled = events.handle_like_events(events.like_topic(_read(spark, data_dir, "like_messages")))
    return handled.select("partition", "offset", "failed", "route")


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.counted_events(_read(spark, data_dir, "like_messages"))


def recipe_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.recipe_popularity(_counted(spark, data_dir))


def _merged(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    delta = popularity.recipe_popularity(_counted(spark, data_dir))
    return popularity.merge_popularity(
        current_table(spark, data_dir, "recipe_popularity", target), delta)


def popularity_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Current totals plus the topic's counts, written as the next table version."""
    return write_next_version(_merged(spark, data_dir, target),
                              target_dir(spark, target, "popularity"), "recipe_popularity")


def popular_recipes_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    totals = _merged(spark, data_dir)
    return popularity.top_recipes(totals, _read(spark, data_dir, "recipes"), k)


def approx_distinct_likers(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.approx_distinct_likers(_counted(spark, data_dir))


def approx_top_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.heavy_recipes(_counted(spark, data_dir))


# Reference SQL for the jobs above, over tables registered under their names.
HEADER_RETRY_COUNTS_SQL = f"""
SELECT partition, "offset", topic, {sql_text.retry_count("headers")} AS retry_count
FROM like_messages
"""

LIKES_OF_RECIPES_SQL = """
SELECT user_id, recipe_id, created_at FROM recipe_likes
WHERE recipe_id IN (SELECT id FROM recipes)
"""
