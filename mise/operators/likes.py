"""Like capture: validate like requests, store each (user, recipe) once, emit events.

A valid request names both ids as lower-case 8-4-4-4-12 UUIDs. Every valid
request emits one like event, even when its pair is already stored; a pair
is stored once, with the time of its lowest-seq valid request. Whether the
recipe or user exists elsewhere does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mise.functions import json as J
from mise.functions.fence import fence, materialize
from mise.functions.uuids import canonical_uuid, is_lower_uuid
from mise.operators.events import decode_like_events, like_topic
from mise.operators.trends import YEAR_10000

LIKE_TOPIC = "recipe-likes"
LIKE_ACTION = "like"


def decode_like_requests(requests: DataFrame) -> DataFrame:
    """Add decoded, recipe_id and user_id ('' when absent) to the request rows."""
    v = requests.withColumn("_v", J.parse(F.col("body")))
    m = v.select("*", J.member(F.col("_v"), "recipe_id").alias("_r"),
                 J.member(F.col("_v"), "user_id").alias("_u"))
    ok = (F.col("_v").isNotNull()
          & (F.is_variant_null("_v") | J.text_is_object(F.col("body")))
          & J.string_ok(F.col("_r")) & J.string_ok(F.col("_u")))
    ok = F.coalesce(ok, F.lit(False))
    return fence(m.select(
        *requests.columns, ok.alias("decoded"),
        F.when(ok, J.as_string(F.col("_r"))).alias("recipe_id"),
        F.when(ok, J.as_string(F.col("_u"))).alias("user_id")))


def validate_like_requests(requests: DataFrame) -> DataFrame:
    """(seq, received_at, valid, recipe_id, user_id) per row; ids NULL unless valid."""
    d = decode_like_requests(requests)
    valid = d["decoded"] & is_lower_uuid(d["recipe_id"]) & is_lower_uuid(d["user_id"])
    return d.select(
        "seq", "received_at", F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, d["recipe_id"]).alias("recipe_id"),
        F.when(valid, d["user_id"]).alias("user_id"))


def valid_likes(requests: DataFrame) -> DataFrame:
    """Valid requests, one row per distinct seq."""
    return (validate_like_requests(requests).filter("valid")
            .select("seq", "received_at", "recipe_id", "user_id")
            .dropDuplicates(["seq"]))


def like_events(valid: DataFrame) -> DataFrame:
    """One like event message per valid request, ready for the like topic.

    The value is the compact JSON object of recipe_id, user_id, timestamp
    (whole epoch seconds of the request time, rounded down) and action.
    """
    payload = F.to_json(F.struct(
        F.col("recipe_id"), F.col("user_id"),
        F.unix_seconds(F.col("received_at")).alias("timestamp"),
        F.lit(LIKE_ACTION).alias("action")))
    return valid.select(
        "seq",
        F.lit(LIKE_TOPIC).alias("topic"),
        F.col("recipe_id").cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
        F.lit(0).alias("retry_count"))


def first_requests(valid: DataFrame) -> DataFrame:
    """Each valid (user_id, recipe_id) pair once, with its lowest-seq request time."""
    return valid.groupBy("user_id", "recipe_id").agg(
        F.min_by("received_at", "seq").alias("created_at"))


def likes_to_insert(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid pairs not stored yet; appending them twice adds nothing the second time."""
    return first_requests(valid).join(
        stored.select("user_id", "recipe_id"), on=["user_id", "recipe_id"], how="left_anti"
    ).select("user_id", "recipe_id", "created_at")


def like_ingest_counts(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """One row: requests, valid, new_likes and events of a like batch.

    The requests are validated once (one row per distinct seq) and written
    to the checkpoint folder; distinct requests and new pairs are then
    tallied by one aggregate over their union, so the summary needs no join.
    """
    checked = materialize(validate_like_requests(requests).dropDuplicates(["seq"]))
    per_seq = checked.select(F.lit(1).alias("r"), F.col("valid").cast("int").alias("v"),
                             F.lit(0).alias("n"))
    valid = checked.filter("valid").select("seq", "received_at", "recipe_id", "user_id")
    new = likes_to_insert(valid, stored).select(
        F.lit(0).alias("r"), F.lit(0).alias("v"), F.lit(1).alias("n"))
    totals = per_seq.unionByName(new).agg(
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("valid"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("new_likes"))
    return totals.select("requests", "valid", "new_likes", F.col("valid").alias("events"))


def likes_per_recipe(valid: DataFrame) -> DataFrame:
    """Like count per recipe implied by the valid requests: one event each."""
    return valid.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("like_count"))




def apply_unlikes(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored likes brought up to date with the like and unlike events of the topic.

    A pair stays liked if it has a like after its last unlike, or no unlike; at
    equal times the unlike wins. A stored like that still holds keeps its
    time, an unknown one being earlier than every event; otherwise the first
    like since counts. Events without two UUIDs or a plausible time are
    ignored. Order and repetition of events make no difference.
    """
    event = decode_like_events(like_topic(messages).select("value")).where("NOT error").select(
        canonical_uuid(F.col("user_id")).alias("user_id"),
        canonical_uuid(F.col("recipe_id")).alias("recipe_id"),
        F.when(F.col("event_timestamp").between(1, YEAR_10000 - 1),
               F.timestamp_seconds("event_timestamp")).alias("at"),
        F.when(F.col("action") == "unlike", "unlike").otherwise("like").alias("kind"))
    seen = event.dropna().distinct().unionByName(stored.select(
        "user_id", "recipe_id", F.col("created_at").alias("at"), F.lit("stored").alias("kind")))
    pair = Window.partitionBy("user_id", "recipe_id")
    taken_back = F.max(F.when(F.col("kind") == "unlike", F.col("at"))).over(pair)
    since = seen.withColumn("taken_back", taken_back).where(
        (F.col("kind") != "unlike") & (F.col("taken_back").isNull() | (F.col("at") > F.col("taken_back"))))
    first = F.min(F.struct((F.col("kind") != "stored").alias("later"), "at"))
    return since.groupBy("user_id", "recipe_id").agg(first.alias("first")).select(
        "user_id", "recipe_id", F.col("first.at").alias("created_at"))
