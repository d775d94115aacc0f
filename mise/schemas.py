"""Declared schemas of the stored tables, the request logs and the topics.

Every read uses one of these; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

HEADERS = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))

USERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("dietary_flags", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

INGREDIENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

RECIPES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("instructions", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("prep_time_min", T.IntegerType()),
    T.StructField("calories", T.IntegerType()),
    T.StructField("budget_tier", T.IntegerType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

AMOUNT = T.DecimalType(38, 18)

RECIPE_INGREDIENTS = T.StructType([
    T.StructField("recipe_id", T.StringType()),
    T.StructField("ingredient_id", T.StringType()),
    T.StructField("amount", AMOUNT),
    T.StructField("unit", T.StringType()),
])

INTERACTIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("recipe_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

RECIPE_LIKES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("recipe_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

RECIPE_POPULARITY = T.StructType([
    T.StructField("recipe_id", T.StringType()),
    T.StructField("like_count", T.LongType()),
])

# A raw HTTP request body with its arrival number and server time.
REQUEST_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("budget", T.StringType()),
    T.StructField("prep_time", T.StringType()),
])

# A topic record as a consumer sees it (the shape of Spark's Kafka source).
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("headers", HEADERS),
])

FAILED_DELIVERIES = T.StructType([
    T.StructField("source_topic", T.StringType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("headers", HEADERS),
    T.StructField("failed_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
    T.StructField("released_at", T.TimestampType()),
])

LOGINS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("external_id", T.StringType()),
])

# An outgoing message: the topic it goes to, key, value and headers.
ENVELOPE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("headers", HEADERS),
])

INGREDIENT_ELEMENT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("category", T.StringType()),
])

TABLES = {
    "users": USERS,
    "ingredients": INGREDIENTS,
    "recipes": RECIPES,
    "recipe_ingredients": RECIPE_INGREDIENTS,
    "interactions": INTERACTIONS,
    "recipe_likes": RECIPE_LIKES,
    "recipe_popularity": RECIPE_POPULARITY,
    "recipe_requests": REQUEST_LOG,
    "like_requests": REQUEST_LOG,
    "search_requests": SEARCH_REQUESTS,
    "like_messages": TOPIC_RECORD,
    "failed_deliveries": FAILED_DELIVERIES,
    "logins": LOGINS,
}
