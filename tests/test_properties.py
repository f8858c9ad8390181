"""Properties on generated rows: strategies agree, runs add up, gaps and observations cover spans."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.sequence import missing_dates, rolling, streak_runs
from tests.compare import bag

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=40)),
        st.one_of(st.none(), st.sampled_from([0, 1])),
    ),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = dt.date(2024, 1, 1)


def _frame(spark, rows):
    data = [(i, k, None if d is None else BASE + dt.timedelta(days=d), f) for i, (k, d, f) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, k string, d date, f int")


def _order():
    return [F.col("d").asc_nulls_first(), F.col("id")]


@SETTINGS
@given(rows=ROWS, chunk=st.integers(min_value=3, max_value=9))
def test_rolling_does_not_depend_on_strategy_or_chunking(spark, rows, chunk):
    df = _frame(spark, rows).repartition(3)
    exprs = {"r": lambda w: F.avg("f").over(w), "p": lambda w: F.first("id").over(w.rowsBetween(-1, -1))}
    plain = rolling(df, ["k"], _order(), 2, exprs, strategy="plain").collect()
    split = rolling(df, ["k"], _order(), 2, exprs, strategy="split", chunk_rows=chunk).collect()
    assert bag(plain) == bag(split)


@SETTINGS
@given(rows=ROWS)
def test_streak_lengths_sum_to_flagged_rows(spark, rows):
    df = _frame(spark, rows)
    runs = streak_runs(df, ["k"], _order(), F.col("f") == 1, "id", strategy="split").collect()
    assert sum(r.streak_length for r in runs) == sum(1 for _, _, f in rows if f == 1)


@SETTINGS
@given(rows=ROWS)
def test_missing_and_observed_dates_cover_each_span(spark, rows):
    df = _frame(spark, rows)
    gaps = missing_dates(df, ["k"], "d", "m", cap=None).collect()
    for key in {k for k, _, _ in rows}:
        seen = {d for k, d, _ in rows if k == key and d is not None}
        if not seen:
            continue
        missing = {(r.m - BASE).days for r in gaps if r.k == key}
        assert missing.isdisjoint(seen)
        assert missing | seen == set(range(min(seen), max(seen) + 1))
