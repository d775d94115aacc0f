"""Failure routing: retry counts, back-off, dead letters and settling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute_force as ref
from mise import schemas
from mise.functions.headers import retry_count
from mise.operators import delivery
from mise.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 10, 12, 0, tzinfo=UTC)


def _failed(spark, header_lists, released=None):
    """Made-up failed deliveries for the test, one per header list."""
    rows = []
    for i, headers in enumerate(header_lists):
        rows.append(("recipe-likes", 0, i, b"k", b"{}", headers, T0, "parse error",
                     released[i] if released else None))
    return spark.createDataFrame(rows, schemas.FAILED_DELIVERIES)


def _h(*values):
    return [{"key": "x-retry-count", "value": None if v is None else v.encode()} for v in values]


def test_retry_counts_and_delays(spark):
    routed = {r["source_offset"]: r for r in delivery.route_failures(_failed(spark, [
        [], _h("x"), _h("1"), _h("2"), _h("3"), _h("7"), _h("2", "x"), _h("-4"),
        _h("07"), _h(" 2"), _h(None), [{"key": "X-Retry-Count", "value": b"2"}],
        _h("99999999999999999999"), _h("-99999999999999999999"),
    ])).collect()}
    got = [(r["destination"], r["retry_count"], r["delay_s"]) for _, r in sorted(routed.items())]
    assert got == [
        ("recipe-likes", 1, 2), ("recipe-likes", 1, 2), ("recipe-likes", 2, 4),
        ("recipe-likes", 3, 8), ("recipe-likes.dlq", 3, 0), ("recipe-likes.dlq", 7, 0),
        ("recipe-likes", 1, 2), ("recipe-likes", -3, 0), ("recipe-likes.dlq", 7, 0),
        ("recipe-likes", 1, 2), ("recipe-likes", 1, 2), ("recipe-likes", 1, 2),
        ("recipe-likes.dlq", 2 ** 63 - 1, 0), ("recipe-likes", -(2 ** 63) + 1, 0),
    ]
    assert routed[3]["due_at"].replace(tzinfo=UTC) == T0 + dt.timedelta(seconds=8)


def test_retry_count_matches_brute_force(spark, medium_dir):
    messages = read_table(spark, medium_dir, "like_messages")
    for r in messages.select("headers", retry_count(F.col("headers")).alias("n")).collect():
        headers = [h.asDict() for h in r["headers"]]
        assert r["n"] == ref.retry_count(headers)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_settle_matches_round_by_round_simulation(spark, data_root, folder):
    failed = read_table(spark, f"{data_root}/{folder}", "failed_deliveries")
    firsts = {}
    for r in failed.collect():
        key = (r["source_topic"], r["source_partition"], r["source_offset"])
        if key not in firsts or r["failed_at"] < firsts[key]["failed_at"]:
            firsts[key] = r
    got = {(r["source_topic"], r["source_partition"], r["source_offset"]): r
           for r in delivery.settle_failures(failed).collect()}
    assert got.keys() == firsts.keys()
    for key, r in firsts.items():
        n = ref.retry_count([h.asDict() for h in r["headers"]])
        retries, total, settled = ref.settle(n, r["failed_at"])
        g = got[key]
        assert (g["retries"], g["total_delay_s"]) == (retries, total)
        assert g["settled_at"] == settled
        assert g["dead_letter_topic"] == key[0] + ".dlq"


def test_released_retries_are_not_released_again(spark):
    failed = _failed(spark, [_h("1"), _h("1"), _h("3")], released=[None, T0, None])
    due = delivery.release_due_retries(failed, T0 + dt.timedelta(hours=1)).collect()
    assert [r["source_offset"] for r in due] == [0]
    assert delivery.release_due_retries(failed, T0).count() == 0


def test_envelopes_carry_only_the_retry_header(spark):
    failed = _failed(spark, [_h("-4") + [{"key": "traceparent", "value": b"t"}]])
    env = delivery.envelopes(delivery.route_failures(failed)).first()
    assert [(h["key"], h["value"]) for h in env["headers"]] == [("x-retry-count", b"-3")]


def test_publishing_due_retries_twice_publishes_once(spark, medium_dir, work_dir, monkeypatch):
    """Also when the first attempt stops after publishing, before it is committed."""
    from mise.plans import delivery as jobs
    failed = read_table(spark, medium_dir, "failed_deliveries")
    expected = delivery.release_due_retries(failed, jobs.RELEASE_AS_OF).count()

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(jobs, "commit_run", stop)
        jobs.release_due_retries(spark, medium_dir, target=work_dir)
    assert jobs.published_messages(spark, work_dir).count() == 0
    assert jobs.release_due_retries(spark, medium_dir, target=work_dir).count() == expected > 0
    assert jobs.release_due_retries(spark, medium_dir, target=work_dir).count() == 0
    published = jobs.published_messages(spark, work_dir)
    assert published.count() == expected
    assert published.filter(F.size("headers") != 1).count() == 0
    assert published.filter("topic IS NULL").count() == 0
