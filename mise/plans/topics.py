"""Jobs over the like topics: scheduled counting, several handlers, trends."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise import schemas
from mise.functions.fence import materialize
from mise.operators.events import LIKE_TOPIC, VERSIONED_TOPIC, like_topic
from mise.operators.handlers import (Handler, handle_topics, plain_likes, undelivered,
                                     versioned_likes)
from mise.operators.popularity import merge_popularity, recipe_popularity
from mise.operators.trends import rising_recipes
from mise.session import configure, target_dir
from mise.sources.commits import commit_run, committed_runs, new_run
from mise.sources.tables import current_table, read_path, read_table, write_next_version, write_table
from mise.sources.topics import write_topics

POSITIONS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("messages", T.LongType()),
    T.StructField("counted", T.LongType()),
    T.StructField("failed", T.LongType()),
    T.StructField("position", T.LongType()),
])
OFFSETS_TOGETHER = 1 << 16


def count_new_messages(spark: SparkSession, messages: DataFrame, partitions: DataFrame,
                       stored: DataFrame, target: str, handler: Handler = plain_likes) -> DataFrame:
    """One scheduled run over a topic: count what came since the saved positions.

    ``messages`` holds what the topic has now, ``partitions`` (partition) all
    its partitions. The run's totals, its failed messages and the new
    positions are committed together, so a run that stops on the way counts
    nothing, and a second one at the same time is told so. ``stored`` are the
    totals before the first run. Returns the positions table of the run.
    """
    runs = committed_runs(spark, target)
    folder = new_run(target)
    if runs:
        stored = read_path(spark, f"{runs[-1].folder}/recipe_popularity", schemas.RECIPE_POPULARITY)
        saved = read_path(spark, f"{runs[-1].folder}/positions", POSITIONS).select(
            "partition", F.col("position").alias("saved"))
    else:
        saved = spark.createDataFrame([], "partition int, saved bigint")
    waiting = messages.join(F.broadcast(saved), "partition", "left").where(
        F.col("saved").isNull() | (F.col("offset") >= F.col("saved"))).drop("saved")
    handled = materialize(handle_topics(waiting.select(*messages.columns), {LIKE_TOPIC: handler})
                          .withColumns({c: F.when(F.col("error"), F.col(c)) for c in ("key", "value")}))
    write_table(merge_popularity(stored, recipe_popularity(handled.where("NOT error"))),
                f"{folder}/recipe_popularity")
    write_topics(undelivered(handled), f"{folder}/topics")
    done = handled.groupBy("partition").agg(
        F.count("*").alias("messages"), F.count_if(~F.col("error")).alias("counted"),
        F.count_if("error").alias("failed"), (F.max("offset") + 1).alias("next"))
    write_table(partitions.join(done, "partition", "left").join(saved, "partition", "left").select(
        "partition", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("messages", "counted", "failed")],
        F.coalesce("next", "saved").alias("position")), f"{folder}/positions")
    commit_run(spark, target, len(runs) + 1, folder)
    return read_path(spark, f"{folder}/positions", POSITIONS)


def first_share(messages: DataFrame, share: float) -> DataFrame:
    """The first ``share`` of each partition's messages in offset order, rounded down.

    Offsets are numbered within stretches of limited length, so that no
    partition is sorted as a whole.
    """
    stretch = F.floor(F.col("offset") / OFFSETS_TOGETHER)
    counts = messages.groupBy("partition", stretch.alias("stretch")).agg(F.count("*").alias("n"))
    every = Window.partitionBy("partition")
    before = counts.select(
        "partition", "stretch", F.sum("n").over(every).alias("total"),
        (F.sum("n").over(every.orderBy("stretch")) - F.col("n")).alias("before"))
    place = F.col("before") + F.row_number().over(
        Window.partitionBy("partition", "stretch").orderBy("offset"))
    return (messages.withColumn("stretch", stretch).join(before, ["partition", "stretch"])
            .withColumn("place", place).where(F.col("place") <= F.floor(F.col("total") * share))
            .select(*messages.columns))


def scheduled_popularity(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Count likes in three scheduled runs while messages arrive between them.

    Half of each partition is there for the first run and all of it for the
    second; nothing new comes before the third. Returns, for each run and
    partition, what was handled and the position saved. Totals, failed
    messages and positions lie under ``target``; runs that it already holds
    are not repeated.
    """
    topic = like_topic(read_table(configure(spark), data_dir, "like_messages"))
    target = target_dir(spark, target, "scheduled-popularity")
    stored = read_table(spark, data_dir, "recipe_popularity")
    partitions = materialize(topic.select("partition").distinct())
    for present in (first_share(topic, 0.5), topic, topic)[len(committed_runs(spark, target)):]:
        count_new_messages(spark, present, partitions, stored, target)
    reports = [read_path(spark, f"{folder}/positions", POSITIONS).select(
        F.lit(number).alias("run"), "*") for number, folder in committed_runs(spark, target)[:3]]
    return reports[0].union(reports[1]).union(reports[2])


def count_both_like_topics(spark: SparkSession, data_dir: str, target: str | None = None,
                           handlers: Mapping[str, Handler] | None = None) -> DataFrame:
    """Count plain and versioned like events side by side, each topic by its own handler.

    Successes of every topic add to one table of totals; failures go to their
    topic again or to its dead-letter topic. Totals and published messages
    lie under ``target``. Returns each message's recipe or destination.
    """
    messages = read_table(configure(spark), data_dir, "like_messages")
    target = target_dir(spark, target, "like-topics")
    handled = materialize(handle_topics(
        messages, handlers or {LIKE_TOPIC: plain_likes, VERSIONED_TOPIC: versioned_likes}))
    write_topics(undelivered(handled), f"{target}/topics")
    totals = current_table(spark, data_dir, "recipe_popularity", target)
    write_next_version(merge_popularity(totals, recipe_popularity(handled.where("NOT error"))),
                       target, "recipe_popularity")
    return handled.select("topic", "partition", "offset", "recipe_id", "destination", "retry_count")


def trending_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each week, the ten recipes whose likes rose most over the week before."""
    messages = read_table(configure(spark), data_dir, "like_messages")
    return rising_recipes(messages)
