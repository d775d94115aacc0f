"""Decoding the like topics' payloads and the message handler's verdict.

Plain like events ({recipe_id, user_id, timestamp, action}) must be exactly
one JSON value: anything but white space after it is an error. Fields are
optional, keys match in exact case, and a field of the wrong type is an
error. Versioned events carry hyphenated keys, an RFC 3339 time and nested
metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.functions import json as J
from mise.functions.fence import fence
from mise.functions.headers import retry_count
from mise.functions.uuids import canonical_uuid

LIKE_TOPIC = "recipe-likes"
VERSIONED_TOPIC = "recipe-events-v1"
MAX_RETRIES = 3

# RFC 3339 date-time: date, 'T', time with optional fraction, then 'Z' or a
# numeric offset below 24 hours; the letters may be lower case.
RFC3339 = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
           r"(?:[Zz]|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))\z")


def decode_like_events(messages: DataFrame) -> DataFrame:
    """Add error, recipe_id, user_id, event_timestamp and action to topic records.

    The payload's ``timestamp`` becomes ``event_timestamp``, since the
    record already has the broker's ``timestamp``.
    """
    text = F.col("value").cast("string")
    v = messages.withColumn("_v", J.parse(text))
    m = v.select("*", *[J.member(F.col("_v"), f).alias(f"_m_{f}")
                        for f in ("recipe_id", "user_id", "timestamp", "action")])
    ok = (F.col("_v").isNotNull() & J.single_value(text)
          & (F.is_variant_null("_v") | J.text_is_object(text))
          & J.string_ok(F.col("_m_recipe_id")) & J.string_ok(F.col("_m_user_id"))
          & J.string_ok(F.col("_m_action")) & J.integer_ok(F.col("_m_timestamp")))
    ok = F.coalesce(ok, F.lit(False))
    return fence(m.select(
        *messages.columns, (~ok).alias("error"),
        F.when(ok, J.as_string(F.col("_m_recipe_id"))).alias("recipe_id"),
        F.when(ok, J.as_string(F.col("_m_user_id"))).alias("user_id"),
        F.when(ok, J.as_long(F.col("_m_timestamp"))).alias("event_timestamp"),
        F.when(ok, J.as_string(F.col("_m_action"))).alias("action")))


def _rfc3339_instant(text: Column) -> Column:
    """The instant of an RFC 3339 text, else NULL.

    The offset is subtracted here, as a cast takes 18 hours at most.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, RFC3339, i)

    local = F.concat(F.upper(part(1)), F.lit("Z")).try_cast("timestamp")
    minutes = F.coalesce(part(3).try_cast("int") * 60 + part(4).try_cast("int"), F.lit(0))
    return F.when(text.rlike(RFC3339), F.timestamp_add(
        "MINUTE", F.when(part(2) == "-", minutes).otherwise(-minutes), local))


def decode_versioned_events(messages: DataFrame) -> DataFrame:
    """Add error and the flat fields of versioned like events."""
    text = F.col("value").cast("string")
    v = messages.withColumn("_v", J.parse(text))
    m = v.select(
        "*",
        J.member(F.col("_v"), "event_id").alias("_e"),
        J.member(F.col("_v"), "user-id").alias("_u"),
        J.member(F.col("_v"), "recipe-id").alias("_r"),
        J.member(F.col("_v"), "timestamp").alias("_t"),
        J.member(F.col("_v"), "metadata").alias("_md"))
    m = m.select("*",
                 J.member(F.col("_md"), "source").alias("_s"),
                 J.member(F.col("_md"), "session_id").alias("_sid"))
    t_text = J.as_string(F.col("_t"), default=None)
    t_ok = J.is_absent(F.col("_t")) | _rfc3339_instant(t_text).isNotNull()
    md_ok = J.is_absent(F.col("_md")) | (
        J.is_object(F.col("_md")) & J.string_ok(F.col("_s")) & J.string_ok(F.col("_sid")))
    ok = (F.col("_v").isNotNull() & J.single_value(text) & J.text_is_object(text)
          & J.string_ok(F.col("_e")) & J.string_ok(F.col("_u")) & J.string_ok(F.col("_r"))
          & J.string_ok(F.col("_t")) & md_ok & t_ok)
    ok = F.coalesce(ok, F.lit(False))
    return fence(m.select(
        *messages.columns, (~ok).alias("error"),
        F.when(ok, J.as_string(F.col("_e"))).alias("event_id"),
        F.when(ok, J.as_string(F.col("_u"))).alias("user_id"),
        F.when(ok, J.as_string(F.col("_r"))).alias("recipe_id"),
        F.when(ok, _rfc3339_instant(t_text)).alias("event_time"),
        F.when(ok, J.as_string(F.col("_s"))).alias("source"),
        F.when(ok, J.as_string(F.col("_sid"))).alias("session_id")))


def handle_like_events(messages: DataFrame) -> DataFrame:
    """The like handler applied to every message, without stopping on failures.

    Adds canonical_recipe_id, retry_count, failed and route: 'none' when the
    message was handled, 'retry' when it failed with fewer than three
    retries, 'dlq' when it failed with three or more.
    """
    decoded = decode_like_events(messages)
    canonical = canonical_uuid(F.col("recipe_id"))
    failed = F.col("error") | canonical.isNull()
    n = retry_count(F.col("headers"))
    return decoded.select(
        "*",
        canonical.alias("canonical_recipe_id"),
        n.alias("retry_count"),
        failed.alias("failed"),
        F.when(~failed, F.lit("none"))
        .when(n < MAX_RETRIES, F.lit("retry"))
        .otherwise(F.lit("dlq")).alias("route"))


def like_topic(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("topic") == LIKE_TOPIC)


def versioned_topic(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("topic") == VERSIONED_TOPIC)
