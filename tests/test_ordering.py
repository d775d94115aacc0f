"""Positions over a total order across many range partitions, ties included."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from mise.functions.ordering import newest_first_order, with_positions


def _rows(spark, n):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up rows: few distinct times, so most rows tie on created_at.
    return spark.createDataFrame(
        [(f"id-{(i * 7919) % n:05d}", None if i % 97 == 0 else base + dt.timedelta(minutes=i % 5),
          i % 3) for i in range(n)],
        "id string, created_at timestamp, g int")


def test_positions_match_a_window_over_many_partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        df = _rows(spark, 2000)
        got = with_positions(df, newest_first_order())
        assert "rangepartitioning" not in got._jdf.queryExecution().executedPlan().toString()
        rows = got.collect()
        assert [r["position"] for r in rows] == list(range(1, 2001))
        w = Window.orderBy(*newest_first_order())
        expected = {r["id"]: r["p"] for r in df.select("id", F.row_number().over(w).alias("p")).collect()}
        assert {r["id"]: r["position"] for r in rows} == expected

        grouped = with_positions(df, newest_first_order(), group_cols=["g"])
        wg = Window.partitionBy("g").orderBy(*newest_first_order())
        expected = {r["id"]: r["p"] for r in df.select("id", F.row_number().over(wg).alias("p")).collect()}
        assert {r["id"]: r["position"] for r in grouped.collect()} == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
