"""Scheduled counting, caller-supplied handlers and trends against plain versions."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mise.functions.uuids import canonical_uuid
from mise.operators.events import LIKE_TOPIC, VERSIONED_TOPIC, decode_like_events, like_topic
from mise.operators.handlers import handle_topics, plain_likes
from mise.plans import engagement, topics
from mise.sources.commits import Overtaken, commit_run, committed_runs, new_run
from mise.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_scheduled_runs_count_every_message_once(spark, tables, work_dir, monkeypatch):
    topic = like_topic(read_table(spark, tables, "like_messages"))
    failed = {(r.partition, r.offset) for r in engagement.apply_handler(spark, tables).collect()
              if r.failed}
    offsets = {}
    for r in topic.select("partition", "offset").collect():
        offsets.setdefault(r.partition, []).append(r.offset)
    expected = []
    for p, own in offsets.items():
        own.sort()
        half = len(own) // 2
        for run, part in enumerate((own[:half], own[half:], []), 1):
            bad = sum((p, o) in failed for o in part)
            last = own[-1] if run > 1 else own[half - 1] if half else None
            expected.append((run, p, len(part), len(part) - bad, bad,
                             None if last is None else last + 1))

    def stop(*args):
        raise InterruptedError

    # The first attempt stops after everything is written but not committed.
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(topics, "commit_run", stop)
        topics.scheduled_popularity(spark, tables, work_dir)
    for _ in range(2):  # the second call finds all runs finished
        found = topics.scheduled_popularity(spark, tables, work_dir)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    runs = committed_runs(spark, work_dir)
    totals = spark.read.parquet(f"{runs[-1].folder}/recipe_popularity")
    assert len(runs) == 3 and sorted(map(tuple, totals.collect())) == sorted(
        map(tuple, engagement.popularity_merge(spark, tables).collect()))
    published = sum(spark.read.parquet(f"{r.folder}/topics").count() for r in runs[:2])
    assert published == len(failed)


def test_one_of_two_runs_commits(spark, work_dir):
    first, second = new_run(work_dir), new_run(work_dir)
    assert committed_runs(spark, work_dir) == []
    commit_run(spark, work_dir, 1, first)
    with pytest.raises(Overtaken):
        commit_run(spark, work_dir, 1, second)
    commit_run(spark, work_dir, 2, second)
    assert [r.folder for r in committed_runs(spark, work_dir)] == [first, second]


def test_topics_share_retries_and_totals(spark, tables, work_dir):
    found = topics.count_both_like_topics(spark, tables, work_dir)
    messages = read_table(spark, tables, "like_messages")
    assert found.count() == messages.where(
        F.col("topic").isin(LIKE_TOPIC, VERSIONED_TOPIC)).count()
    plain = {(r.partition, r.offset): r.route for r in engagement.apply_handler(spark, tables).collect()}
    stored = Counter({r.recipe_id: r.like_count for r in read_table(
        spark, tables, "recipe_popularity").collect()})
    failures = 0
    for r in found.collect():
        if r.recipe_id is not None:
            stored[r.recipe_id] += 1
            assert r.destination is None and r.retry_count is None
        else:
            failures += 1
            assert r.destination == r.topic + (".dlq" if r.destination.endswith(".dlq") else "")
            assert (r.retry_count > 3) <= r.destination.endswith(".dlq")
        if r.topic == LIKE_TOPIC:
            route = "none" if r.recipe_id else "dlq" if r.destination.endswith("dlq") else "retry"
            assert plain[r.partition, r.offset] == route
    totals = spark.read.parquet(f"{work_dir}/recipe_popularity/version=1")
    assert {r.recipe_id: r.like_count for r in totals.collect()} == dict(stored)
    assert spark.read.parquet(f"{work_dir}/topics").count() == failures


def test_callers_write_their_own_handlers(spark, small_dir):
    messages = read_table(spark, small_dir, "like_messages")

    def long_keys(rows):
        """Made up for the test: fails messages without a key."""
        return rows.withColumns({"error": F.col("key").isNull(), "size": F.octet_length("key")})

    handled = handle_topics(messages, {LIKE_TOPIC: plain_likes, VERSIONED_TOPIC: long_keys})
    assert handled.where("topic = 'recipe-events-v1' AND size IS NULL AND NOT error").count() == 0
    assert handled.where("topic = 'recipe-likes' AND size IS NOT NULL").count() == 0
    with pytest.raises(ValueError, match="returned no column error"):
        handle_topics(messages, {LIKE_TOPIC: lambda rows: rows})
