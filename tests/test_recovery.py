"""Crashes and late arrivals leave stored results right; lookups read few rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mise.operators import likes
from mise.operators.lookups import find_rows
from mise.plans.engagement import user_by_external_id
from mise.sources.tables import read_table, table_path, write_lookup_table
from mise.streaming import likes as like_stream
from mise.streaming.common import run_available


def in_parts(source, folder, key, parts, order="ascending"):
    """The rows of a table as ``parts`` files that a stream reads one after the other."""
    table = pq.read_table(source).sort_by([(key, order)])
    os.makedirs(folder)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        first, last = (table.num_rows * j // parts for j in (i, i + 1))
        pq.write_table(table.slice(first, last - first), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_late_requests_correct_the_time_of_a_like(spark, small_dir, work_dir):
    """Requests arrive last first, so nearly every micro-batch brings earlier ones."""
    source = in_parts(table_path(small_dir, "like_requests"), f"{work_dir}/log", "seq", 4,
                      "descending")
    run_available(like_stream.start_new_likes(
        spark, source, table_path(small_dir, "recipe_likes"), f"{work_dir}/out",
        f"{work_dir}/checkpoint", max_files_per_trigger=1))
    stored = read_table(spark, small_dir, "recipe_likes")
    requests = read_table(spark, small_dir, "like_requests")
    found = like_stream.stored_likes(spark, stored, f"{work_dir}/out")
    expected = stored.union(
        likes.likes_to_insert(likes.valid_likes(requests), stored))
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_accounts_of_the_sign_in_log(spark, small_dir):
    found = user_by_external_id(spark, small_dir)
    keys = {r.external_id for r in read_table(spark, small_dir, "logins").collect()}
    users = read_table(spark, small_dir, "users")
    assert found.columns == users.columns
    assert sorted(r.id for r in found.collect()) == sorted(
        r.id for r in users.collect() if r.external_id in keys)


def test_lookups_pass_over_row_groups_without_their_keys(spark, work_dir):
    rows = spark.range(40_000).select(
        F.format_string("user-%06d", "id").alias("id"),
        F.sha1(F.col("id").cast("string")).alias("external_id"))
    write_lookup_table(rows.coalesce(1), f"{work_dir}/users", ["id", "external_id"], 1000)
    table = spark.read.parquet(f"{work_dir}/users")
    wanted = rows.where("id = 'user-012345'").first()
    for column, value in (("id", wanted.id), ("external_id", wanted.external_id)):
        found = find_rows(table, column, [value, None, "unknown"])
        assert [r.id for r in found.collect()] == [wanted.id]
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= 4000
    assert find_rows(table, "id", []).count() == 0
