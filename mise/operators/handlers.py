"""Message handlers that a job supplies, one for each topic.

A handler is a function of a DataFrame of topic records. It returns the same
records with what it made of them in columns of its own, and with ``error``:
true for each message that it could not handle. Retries, back-off and dead
letters are the same for every handler, and no message stops another.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.functions.headers import retry_headers
from mise.functions.uuids import canonical_uuid
from mise.operators.delivery import route
from mise.operators.events import decode_like_events, decode_versioned_events

Handler = Callable[[DataFrame], DataFrame]
ROUTING = ("destination", "retry_count", "delay_s", "due_at")


def _with_recipe(decoded: DataFrame, messages: DataFrame) -> DataFrame:
    recipe = F.when(~F.col("error"), canonical_uuid(F.col("recipe_id")))
    return decoded.select(*messages.columns, recipe.alias("recipe_id"), recipe.isNull().alias("error"))


def plain_likes(messages: DataFrame) -> DataFrame:
    """Like events: fail unless they decode and name a recipe; adds its ``recipe_id``."""
    return _with_recipe(decode_like_events(messages), messages)


def versioned_likes(messages: DataFrame) -> DataFrame:
    """The same for versioned like events."""
    return _with_recipe(decode_versioned_events(messages), messages)


def handle_topics(messages: DataFrame, handlers: Mapping[str, Handler]) -> DataFrame:
    """Apply to the messages of each named topic its handler; other topics are left out.

    Failed messages get a destination (their topic again, or its dead-letter
    topic), their next retry count, delay and due time; handled ones have
    nulls there. Handlers may add different columns; what one of them lacks
    is null. A handler whose ``error`` is null has failed.
    """
    if not handlers:
        raise ValueError("at least one topic needs a handler")
    handled = []
    for topic, handler in handlers.items():
        rows = handler(messages.where(F.col("topic") == topic))
        lost = {*messages.columns, "error"}.difference(rows.columns)
        if lost:
            raise ValueError(f"the handler of {topic} returned no column {', '.join(sorted(lost))}")
        handled.append(rows.withColumn("error", F.coalesce("error", F.lit(True))))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), handled)
    return route(every, "topic", "timestamp").drop("n").withColumns(
        {c: F.when(F.col("error"), F.col(c)) for c in ROUTING})


def undelivered(handled: DataFrame) -> DataFrame:
    """The failed messages as they are published again: one header, their retry count."""
    return handled.where("error").select(
        F.col("destination").alias("topic"), "key", "value",
        retry_headers(F.col("retry_count")).alias("headers"))
