"""Streams split into micro-batches, stopped and restarted, equal the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mise import schemas
from mise.operators import delivery, events, ingest, likes
from mise.sources.tables import read_table, table_path
from mise.streaming import likes as like_stream
from mise.streaming import popularity as popularity_stream
from mise.streaming import recipes as recipe_stream
from mise.streaming import topics as topic_stream
from mise.streaming.common import read_batches, run_available


def _split(src: str, folder: str, key: str, parts: int, repeat_first_row_last=False):
    """Write ``src`` as ``parts`` files ordered by ``key``, with rising modification times."""
    table = pq.read_table(src).sort_by(key)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        if repeat_first_row_last and i == parts - 1:
            import pyarrow as pa
            chunk = pa.concat_tables([chunk, table.slice(0, 1)])
        paths.append(os.path.join(folder, f"part-{i:03d}.parquet"))
        pq.write_table(chunk, paths[-1] + ".tmp")
    return paths


def _release(paths, upto):
    """Make the first ``upto`` prepared files visible to the stream, oldest first."""
    for i, p in enumerate(paths[:upto]):
        if os.path.exists(p + ".tmp"):
            os.rename(p + ".tmp", p)
            os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(params=["sf0.01", "odd"])
def medium(request, data_root):
    return os.path.join(data_root, request.param)


def test_recipe_ingest_stream_equals_batch(spark, medium, work_dir):
    src = f"{work_dir}/requests"
    paths = _split(table_path(medium, "recipe_requests"), src, "seq", 4,
                   repeat_first_row_last=True)
    stored = read_table(spark, medium, "ingredients")
    out, chk = f"{work_dir}/out", f"{work_dir}/chk"
    _release(paths, 2)
    run_available(recipe_stream.start_recipe_ingest(spark, src, stored, out, chk,
                                                    max_files_per_trigger=1))
    _release(paths, 4)
    run_available(recipe_stream.start_recipe_ingest(spark, src, stored, out, chk,
                                                    max_files_per_trigger=1))
    run_available(recipe_stream.start_recipe_ingest(spark, src, stored, out, chk))

    requests = read_table(spark, medium, "recipe_requests")
    batch = ingest.ingest_recipes(requests, stored)
    streamed = recipe_stream.ingest_outcomes(spark, out)
    assert streamed.count() == streamed.select("seq").distinct().count()
    assert sorted(streamed.collect()) == sorted(batch.outcomes.collect())
    new_stream = read_batches(spark, f"{out}/ingredients", schemas.INGREDIENTS).drop("batch_id")
    assert sorted(new_stream.collect()) == sorted(batch.new_ingredients.collect())
    links = read_batches(spark, f"{out}/recipe_ingredients", schemas.RECIPE_INGREDIENTS).drop(
        "batch_id")
    assert sorted(links.collect()) == sorted(batch.links.collect())


def test_like_stream_equals_batch(spark, medium, work_dir):
    src = f"{work_dir}/likes"
    paths = _split(table_path(medium, "like_requests"), src, "seq", 3,
                   repeat_first_row_last=True)
    base = read_table(spark, medium, "recipe_likes")
    out, chk = f"{work_dir}/out", f"{work_dir}/chk"
    for upto in (1, 3):
        _release(paths, upto)
        found = run_available(like_stream.start_new_likes(
            spark, src, table_path(medium, "recipe_likes"), out, chk, max_files_per_trigger=1))
        run_available(like_stream.start_like_events(spark, src, out, f"{chk}-events",
                                                    max_files_per_trigger=1))
    # The stored likes were read in the first micro-batch only.
    read = {s["description"]: s["numInputRows"] for s in found.lastProgress["sources"]}
    assert [n for name, n in read.items() if "ecipe_likes.parquet" in name] == [0]
    requests = read_table(spark, medium, "like_requests")
    valid = likes.valid_likes(requests)
    expected = base.unionByName(likes.likes_to_insert(valid, base))
    assert sorted(like_stream.stored_likes(spark, base, out).collect()) == sorted(expected.collect())
    emitted = like_stream.emitted_events(spark, out)
    assert sorted(emitted.collect()) == sorted(likes.like_events(valid).collect())


def test_route_failures_stream_publishes_each_failure_once(spark, medium, work_dir):
    src = f"{work_dir}/topic"
    paths = _split(table_path(medium, "like_messages"), src, "offset", 2)
    outbox, chk = f"{work_dir}/outbox", f"{work_dir}/chk"
    for upto in (1, 2, 2):
        _release(paths, upto)
        run_available(popularity_stream.start_route_failures(spark, src, outbox, chk))
    messages = read_table(spark, medium, "like_messages")
    handled = events.handle_like_events(events.like_topic(messages)).filter("failed").select(
        "topic", "partition", "offset", "timestamp", "key", "value", "headers")
    expected = delivery.route(handled, "topic", "timestamp").select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("destination").alias("topic"), "retry_count", "delay_s", "due_at")
    got = spark.read.parquet(outbox).select(
        "source_partition", "source_offset", "topic", "retry_count", "delay_s", "due_at")
    assert sorted(got.collect()) == sorted(expected.collect())
    headers = spark.read.parquet(outbox).select("headers", "retry_count").collect()
    assert all(len(r["headers"]) == 1 and r["headers"][0]["value"] == str(r["retry_count"]).encode()
               for r in headers)


def test_topic_archive_keeps_each_message_once(spark, medium, work_dir):
    src = f"{work_dir}/topic"
    paths = _split(table_path(medium, "like_messages"), src, "offset", 3)
    sink, chk = f"{work_dir}/archive", f"{work_dir}/chk"
    for upto in (1, 3, 3):
        _release(paths, upto)
        run_available(topic_stream.start_topic_archive(spark, src, chk, sink,
                                                       max_files_per_trigger=1))
    got = spark.read.parquet(sink).select("topic", "partition", "offset", "timestamp", "key",
                                          "value", "headers")
    expected = read_table(spark, medium, "like_messages").select(*got.columns)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert sorted(os.listdir(sink)) == ["_spark_metadata", "topic=recipe-events-v1",
                                        "topic=recipe-likes"]


def _forget_last_commit(checkpoint: str) -> None:
    """Leave the checkpoint as a crash does between a batch's output and its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_first_restart_after_a_crash_repeats_nothing(spark, medium_dir, work_dir):
    stored = read_table(spark, medium_dir, "recipe_popularity")
    base = read_table(spark, medium_dir, "recipe_likes")
    catalog = read_table(spark, medium_dir, "ingredients")

    def start(name):
        out, chk = f"{work_dir}/{name}", f"{work_dir}/{name}-chk"
        return chk, {
            "counts": lambda: popularity_stream.start_popularity_counts(
                spark, table_path(medium_dir, "like_messages"), out, chk),
            "likes": lambda: like_stream.start_new_likes(
                spark, table_path(medium_dir, "like_requests"),
                table_path(medium_dir, "recipe_likes"), out, chk),
            "events": lambda: like_stream.start_like_events(
                spark, table_path(medium_dir, "like_requests"), out, chk),
            "recipes": lambda: recipe_stream.start_recipe_ingest(
                spark, table_path(medium_dir, "recipe_requests"), catalog, out, chk)}[name]

    def results():
        return [sorted(df.collect()) for df in (
            popularity_stream.current_popularity(spark, stored, f"{work_dir}/counts"),
            like_stream.stored_likes(spark, base, f"{work_dir}/likes"),
            like_stream.emitted_events(spark, f"{work_dir}/events"),
            recipe_stream.ingest_outcomes(spark, f"{work_dir}/recipes"))]

    runs = [start(name) for name in ("counts", "likes", "events", "recipes")]
    for _, run in runs:
        run_available(run())
    before = results()
    for checkpoint, run in runs:
        _forget_last_commit(checkpoint)
        run_available(run())
    assert results() == before
