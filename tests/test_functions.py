"""Column rules checked on generated values against brute-force statements."""

import datetime as dt
import random
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute_force as ref
from mise.functions.numbers import lenient_long
from mise.functions.patterns import like_pattern
from mise.functions.uuids import canonical_uuid, is_lower_uuid
from mise.operators.events import decode_versioned_events
from mise.operators.ingest import amount_decimal
from mise.plans.streams import rfc3339_utc

SETTINGS = settings(max_examples=4, deadline=None)

number_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+- \n.xe٣", max_size=24),
    st.integers(min_value=-(10 ** 25), max_value=10 ** 25).map(str),
)


@SETTINGS
@given(st.lists(number_text, min_size=50, max_size=200))
def test_lenient_long(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r["i"]: r["n"] for r in df.select("i", lenient_long(F.col("s")).alias("n")).collect()}
    assert got == {i: ref.lenient_long(v) for i, v in enumerate(values)}


@st.composite
def uuid_spelling(draw):
    digits = draw(st.text(alphabet="0123456789abcdefABCDEF", min_size=32, max_size=32))
    groups = [digits[i:i + 4] for i in range(0, 32, 4)]
    out = groups[0]
    for g in groups[1:]:
        out += draw(st.sampled_from(["", "-", "--"])) + g
    if draw(st.booleans()):
        out = "{" + out + "}"
    noise = draw(st.sampled_from(["", " ", "{", "g", "-"]))
    return draw(st.sampled_from([out, noise + out, out + noise]))


@SETTINGS
@given(st.lists(uuid_spelling(), min_size=50, max_size=200))
def test_canonical_uuid(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    c = canonical_uuid(F.col("s"))
    rows = df.select("s", c.alias("c"), canonical_uuid(c).alias("cc"),
                     is_lower_uuid(c).alias("ok")).collect()
    for r in rows:
        assert r["c"] == ref.canonical_uuid(r["s"])
        if r["c"] is not None:
            assert r["cc"] == r["c"] and r["ok"]


def _like_regex(term: str) -> re.Pattern:
    """Brute-force meaning of the wrapped term: % any run, _ one char, backslash escapes."""
    pattern, i, text = "", 0, "%" + term + "%"
    while i < len(text):
        ch = text[i]
        if ch == "\\" and i + 1 < len(text):
            pattern += re.escape(text[i + 1])
            i += 2
            continue
        pattern += ".*" if ch == "%" else "." if ch == "_" else re.escape(ch)
        i += 1
    return re.compile(pattern, re.IGNORECASE | re.DOTALL)


@SETTINGS
@given(st.lists(st.text(alphabet="ab%_\\Éé ", min_size=1, max_size=5), min_size=5, max_size=10),
       st.lists(st.text(alphabet="abAB%_\\éÉ ", max_size=8), min_size=30, max_size=60))
def test_like_pattern(spark, terms, titles):
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    for term in terms:
        got = {r["title"] for r in df.filter(F.col("title").ilike(like_pattern(term))).collect()}
        rx = _like_regex(term)
        assert got == {t for t in titles if rx.fullmatch(t)}, term


@SETTINGS
@given(st.lists(st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2200, 1, 1)),
                min_size=30, max_size=80))
def test_rfc3339_text(spark, times):
    times = [t.replace(tzinfo=dt.timezone.utc) for t in times]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp")
    got = {r["i"]: r["s"] for r in df.select("i", rfc3339_utc(F.col("t")).alias("s")).collect()}
    for i, t in enumerate(times):
        text = t.strftime("%Y-%m-%dT%H:%M:%S")
        if t.microsecond:
            text += ("." + f"{t.microsecond:06d}").rstrip("0")
        assert got[i] == text + "Z"


def test_large_amounts_are_the_shortest_decimals(spark):
    draw = random.Random(7)
    values = [10 ** draw.uniform(14, 19.9) for _ in range(4000)] + [1e16, 4.15784968388253e16, 0.1, -3e17]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(
        "v", amount_decimal(F.col("v")).alias("d")).collect()
    assert [r for r in rows if r.d != Decimal(repr(r.v))] == []


def test_event_times_take_any_offset_below_a_day(spark):
    # Made-up events.
    times = {"2026-01-02T03:04:05+18:30": dt.datetime(2026, 1, 1, 8, 34, 5),
             "2026-01-02t03:04:05.5-23:59": dt.datetime(2026, 1, 3, 3, 3, 5, 500000),
             "2026-01-02T03:04:05+24:00": None, "2026-01-02T03:04:05+01:60": None,
             "2026-01-02T03:04:05z": dt.datetime(2026, 1, 2, 3, 4, 5)}
    rows = spark.createDataFrame([(t, f'{{"timestamp":"{t}"}}'.encode()) for t in times],
                                 "t string, value binary")
    got = {r.t: r.s for r in decode_versioned_events(rows).select(
        "t", F.col("event_time").cast("string").alias("s")).collect()}
    assert {t: s and dt.datetime.fromisoformat(s) for t, s in got.items()} == times
