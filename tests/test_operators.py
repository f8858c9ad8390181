"""Operators on small made-up rows, and the split strategies against plain windows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions import add_months_keep_time, clock_hour, int_percent, is_yes, parse_whole_number, time_of_day, us_week
from ledgerline.maintenance.changes import allocate_available, consecutive_ids, delete_where, upsert_by_key
from ledgerline.operators.graph import reachable_pairs, two_hop_pairs
from ledgerline.operators.reshape import pivot_wide
from ledgerline.operators.sequence import missing_dates, prefix_sums, resetting_sums, rolling, streak_runs
from ledgerline.operators.stats import _running_medians, iqr_outliers, running_median
from ledgerline.plans import ecom, risk
from tests.compare import bag


def test_us_week_numbers(spark):
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2024, 12, 30), dt.date(2000, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(us_week("d")).collect()] == [1, 2, 53, 54]


def test_time_of_day_and_hours(spark):
    texts = ["11:59:59", "12:00:00", "16:00:00", "bad", None, " 9:05 ", "1:30 PM", "12:10 am", "25:61:00", "07:15:00.250"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r[0], r[1]) for r in df.select(time_of_day("t"), clock_hour("t")).collect()]
    assert got == [
        ("Morning", 11), ("Afternoon", 12), ("Evening", 16), ("Evening", None), ("Evening", None),
        ("Morning", 9), ("Afternoon", 13), ("Morning", 0), ("Evening", None), ("Morning", 7),
    ]


def test_add_months_keeps_time_and_clamps(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 8, 31, 10, 0),)], "t timestamp_ntz")
    assert df.select(add_months_keep_time("t", 6)).first()[0] == dt.datetime(2024, 2, 29, 10, 0)


def test_text_helpers(spark):
    df = spark.createDataFrame([("YES",), ("yes ",), ("No",), (None,)], "f string")
    assert df.filter(is_yes("f")).count() == 2
    nums = spark.createDataFrame([(" 12",), ("3.5",), ("n/a",), ("",), ("-4",), ("99999999999",), (None,)], "t string")
    assert [r[0] for r in nums.select(parse_whole_number("t")).collect()] == [12, None, None, None, -4, None, None]
    pct = spark.createDataFrame([(2, 3)], "a int, b int")
    assert pct.select(int_percent("a", "b")).first()[0] == 66


def test_running_median_prefixes(spark):
    df = spark.createDataFrame([(1, "k", 1, 10.0), (2, "k", 2, 1.0), (3, "k", 3, 4.0), (4, "k", 4, None)], "id long, k string, o int, v double")
    out = running_median(df, ["k"], ["o", "id"], "v", "id", "m")
    assert [r.m for r in out.orderBy("o").collect()] == [10.0, 5.5, 4.0, 4.0]


def test_iqr_flags_only_far_values(spark):
    df = spark.createDataFrame([(i, "g", float(v)) for i, v in enumerate([1, 2, 3, 4, 100])], "id int, g string, v double")
    rows = iqr_outliers(df, ["g"], "v").orderBy("id").collect()
    assert (rows[0].q1, rows[0].q3) == (2.0, 4.0)
    assert [r.is_outlier for r in rows] == [0, 0, 0, 0, 1]


@pytest.mark.parametrize("strategy", ["plain", "split"])
def test_streaks_and_resetting_sum(spark, strategy):
    d = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(i, "k", d + dt.timedelta(days=i), f) for i, f in enumerate([1, 1, 0, 1])], "id long, k string, d date, f int")
    runs = streak_runs(df, ["k"], [F.col("d").asc_nulls_first(), F.col("id")], F.col("f") == 1, "id", strategy=strategy)
    assert sorted(r.streak_length for r in runs.collect()) == [1, 2]
    vals = spark.createDataFrame([(i, d, v, f) for i, (v, f) in enumerate([(5.0, 0), (7.0, 0), (2.0, 1), (4.0, 0)])], "id long, d date, v double, f int")
    out = resetting_sums(vals, [F.col("d").asc_nulls_first(), F.col("id")], F.col("f") == 1, "g", {"s": F.col("v")})
    assert [r.s for r in out.orderBy("id").collect()] == [5.0, 12.0, 2.0, 6.0]


def test_missing_dates_gap_lengths(spark):
    base = dt.date(2024, 1, 1)
    days = [base, base + dt.timedelta(days=1), base + dt.timedelta(days=4), base + dt.timedelta(days=154)]
    df = spark.createDataFrame([("k", d) for d in days], "k string, d date")
    assert missing_dates(df, ["k"], "d", "m", cap=100).count() == 2 + 100
    assert missing_dates(df, ["k"], "d", "m", cap=None).count() == 2 + 149


def test_two_hops_and_reachability(spark):
    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "D"), ("D", "B")], "s string, t string")
    two = {(r.s, r.t) for r in two_hop_pairs(edges, "s", "t").collect()}
    assert ("A", "C") in two and ("B", "D") in two and ("A", "D") not in two
    reach = {(r.s, r.t): r.min_hops for r in reachable_pairs(edges, "s", "t").collect()}
    assert reach[("A", "D")] == 3 and reach[("B", "B")] == 3 and ("D", "A") not in reach


def test_retention_counts_any_pair(spark):
    rows = [(1, dt.datetime(2024, 1, 1)), (1, dt.datetime(2024, 9, 1)), (1, dt.datetime(2024, 10, 1)), (2, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "o_custkey long, o_orderdate timestamp_ntz")
    assert ecom.retention_rate(df).first()[0] == 50.0


def test_delete_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert delete_where(df, F.col("x") > 2).count() == 2


def test_allocation_first_request_wins(spark):
    items = spark.createDataFrame([("a", "yes"), ("b", "no")], "isbn string, status string")
    req = spark.createDataFrame([("r1", "a"), ("r2", "a"), ("r3", "zzz"), ("r4", "b"), ("r5", None)], "request_id string, isbn string")
    outcome, updated = allocate_available(items, req, "isbn", "status", "request_id", "isbn")
    assert {r.request_id: r.outcome for r in outcome.collect()} == {
        "r1": "issued", "r2": "rejected", "r3": "rejected", "r4": "rejected", "r5": "rejected"
    }
    assert {r.isbn: r.status for r in updated.collect()} == {"a": "no", "b": "no"}


def test_consecutive_ids_have_no_gaps(spark):
    df = spark.createDataFrame([(f"k{i:04d}",) for i in range(997, -1, -1)], "k string").repartition(7)
    out = consecutive_ids(df, "k", "id", partitions=5).collect()
    assert sorted(r.id for r in out) == list(range(1, 999))
    assert all(r.k == f"k{r.id - 1:04d}" for r in out)


def test_upsert_latest_change_wins(spark):
    t = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "id string, v int")
    batch = spark.createDataFrame([("a", 9, "U", 1), ("b", 0, "D", 2), ("d", 5, "I", 3), ("c", 7, "U", 4), ("c", 0, "D", 5)],
                                  "id string, v int, op string, seq long")
    assert sorted(tuple(r) for r in upsert_by_key(t, batch, "id").collect()) == [("a", 9), ("d", 5)]


def test_pivot_refuses_too_many_labels(spark):
    long = spark.createDataFrame([("x", f"2024-{m:02d}", m) for m in range(1, 13)], "k string, lab string, v int")
    wide = pivot_wide(long, ["k"], "lab", "v", cap=12)
    assert wide.columns == ["k", *[f"2024-{m:02d}" for m in range(1, 13)]]
    with pytest.raises(ValueError):
        pivot_wide(long, ["k"], "lab", "v", cap=11)


@pytest.mark.parametrize("report", ["rolling_disruption_rate", "lead_time_delta", "weight_moving_average", "disruption_streaks"])
def test_split_strategy_equals_plain_windows(spark, data_root, report, monkeypatch):
    """The skew-proof path (numbered rows, halo chunks) gives the plain window's rows."""
    import ledgerline.operators.sequence as seq

    shipments = spark.read.parquet(f"{data_root}/shipments.parquet")
    fn = getattr(risk, report)
    plain = fn(shipments, strategy="plain").collect()
    monkeypatch.setattr(seq, "DEFAULT_CHUNK_ROWS", 97)  # tiny chunks, so keys span several chunks and halos
    split = fn(shipments, strategy="split").collect()
    assert bag(plain) == bag(split)


def test_prefix_sums_without_keys_match_a_single_window(spark, data_root):
    s = risk.distinct_shipments(spark.read.parquet(f"{data_root}/shipments.parquet")).select("shipment_id", "date")
    order = [F.col("date").asc_nulls_first(), F.col("shipment_id")]
    got = prefix_sums(s, [], order, {"n": F.lit(1)}, strategy="split")
    want = s.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    assert bag(got.select("shipment_id", "n").collect()) == bag(want.select("shipment_id", "n").collect())


def test_rolling_split_with_null_keys(spark):
    rows = [(i, None if i % 3 == 0 else "k", dt.date(2024, 1, 1 + i % 5) if i % 7 else None, float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, k string, d date, v double")
    order = [F.col("d").asc_nulls_first(), F.col("id")]
    exprs = {"m": lambda w: F.avg("v").over(w)}
    plain = rolling(df, ["k"], order, 4, exprs, strategy="plain").collect()
    split = rolling(df, ["k"], order, 4, exprs, strategy="split", chunk_rows=6).collect()
    assert bag(plain) == bag(split)


def test_running_median_split_equals_plain(spark, data_root):
    shipments = spark.read.parquet(f"{data_root}/shipments.parquet")
    plain = risk.running_median_lead_time(shipments, strategy="plain").collect()
    split = risk.running_median_lead_time(shipments, strategy="split", chunk_rows=701).collect()
    assert bag(plain) == bag(split)


def test_running_median_split_with_null_keys_and_values(spark):
    rows = [(i, None if i % 4 == 0 else "k", dt.date(2024, 1, 1 + i % 9) if i % 5 else None, None if i % 6 == 0 else float(i % 7))
            for i in range(80)]
    df = spark.createDataFrame(rows, "id long, k string, d date, v double")
    plain = running_median(df, ["k"], ["d", "id"], "v", "id", "m", strategy="plain").collect()
    split = running_median(df, ["k"], ["d", "id"], "v", "id", "m", strategy="split", chunk_rows=7).collect()
    assert bag(plain) == bag(split)


def test_rank_split_equals_rank_window(spark, data_root):
    shipments = spark.read.parquet(f"{data_root}/shipments.parquet")
    plain = risk.combined_risk_rank(shipments, strategy="plain").collect()
    split = risk.combined_risk_rank(shipments, strategy="split").collect()
    assert bag(plain) == bag(split)


def test_append_rows_fills_defaults(spark):
    from ledgerline.maintenance.changes import append_rows
    t = spark.createDataFrame([(1, "a", "x")], "id int, name string, tag string")
    rows = spark.createDataFrame([(2, "b")], "id int, name string")
    out = append_rows(t, rows, {"tag": F.lit("new")}).orderBy("id").collect()
    assert [tuple(r) for r in out] == [(1, "a", "x"), (2, "b", "new")]


def test_update_matching_never_multiplies_rows(spark):
    from ledgerline.maintenance.changes import update_matching
    t = spark.createDataFrame([("a", "no"), ("b", "no"), ("c", "no")], "k string, s string")
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    out = {r.k: r.s for r in update_matching(t, keys, "k", {"s": F.lit("yes")}).collect()}
    assert out == {"a": "yes", "b": "no", "c": "no"}


def test_column_rules_count_every_rule(spark):
    from ledgerline.maintenance.audit import audit_column_rules
    df = spark.createDataFrame([(None, "abcdef", 5), ("x", "ab", -1), ("y", None, 3)], "name string, code string, qty int")
    rules = {"name_null": F.col("name").isNull(), "code_too_long": F.length("code") > 4, "qty_negative": F.col("qty") < 0,
             "qty_huge": F.col("qty") > 1000}
    assert {r.rule: r.violating_rows for r in audit_column_rules(df, rules).collect()} == {
        "name_null": 1, "code_too_long": 1, "qty_negative": 1, "qty_huge": 0}


def test_retention_split_equals_plain(spark, data_root):
    orders = spark.read.parquet(f"{data_root}/orders.parquet")
    assert ecom.retention_rate(orders, strategy="plain").first()[0] == ecom.retention_rate(orders, strategy="split").first()[0]


def test_table_wide_reset_over_many_chunks_matches_sql(spark, data_root, monkeypatch):
    import ledgerline.operators.sequence as seq
    from ledgerline.plans import risk_sql
    from tests.compare import assert_same_rows, duck

    monkeypatch.setattr(seq, "DEFAULT_CHUNK_ROWS", 50)
    assert_same_rows(risk.risk_distance_reset(spark, data_root), duck(data_root), risk_sql.DISTANCE_SINCE_DISRUPTION)


@pytest.mark.parametrize("chunk", [3, 64, 1000])
def test_prefix_sums_over_many_chunks(spark, chunk, monkeypatch):
    import ledgerline.operators.sequence as seq

    monkeypatch.setattr(seq, "DEFAULT_CHUNK_ROWS", chunk)
    rows = [(i, "k" if i % 5 else None, dt.date(2024, 1, 1 + i % 4) if i % 11 else None, i if i % 3 == 0 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k string, d date, v long")
    order = [F.col("d").asc_nulls_first(), F.col("id")]
    sums = {"n": F.lit(1), "s": F.col("v")}
    assert bag(prefix_sums(df, ["k"], order, sums).collect()) == bag(prefix_sums(df, ["k"], order, sums, strategy="plain").collect())


def test_running_medians_equal_sorted_prefixes():
    rng = np.random.default_rng(3)
    for distinct in (3, 50, 5000):
        values = rng.integers(0, distinct, 700).astype(float)
        values[rng.random(700) < 0.2] = np.nan
        got = _running_medians(values, [1.0, 2.0], [4, 1])
        for i in range(700):
            seen = values[: i + 1]
            assert got[i] == np.median([1.0] * 4 + [2.0, *seen[~np.isnan(seen)]])


@pytest.mark.parametrize("chunk", [3, 10_000])
@pytest.mark.parametrize("closes", [False, True])
@pytest.mark.parametrize("reset_keys", [[], ["k"]])
def test_resetting_sums_equal_a_walk_over_the_rows(spark, monkeypatch, chunk, closes, reset_keys):
    import ledgerline.operators.sequence as seq

    monkeypatch.setattr(seq, "DEFAULT_CHUNK_ROWS", chunk)
    rng = np.random.default_rng(chunk + closes)
    draw = lambda options: options[rng.integers(len(options))]
    rows = [(i, draw(["a", "a", "a", "b", None]), draw([1, 2, None]), draw([0, 0, 0, 0, 0, 1, None]), draw([1, 5, None])) for i in range(150)]
    found = resetting_sums(
        spark.createDataFrame(rows, "id int, k string, s int, f int, v int"), [F.col("id").asc()], F.col("f") == 1, "g",
        {"n": F.lit(1), "total": F.col("v")}, ["s"], reset_keys, closes,
    )
    groups, sums, expected = {}, {}, []
    for i, k, s, f, v in rows:
        key = k if reset_keys else ""
        groups[key] = groups.get(key, 0) + (f == 1 and not closes)
        n, total = sums.get((key, groups[key], s), (0, None))
        total = total if v is None else v + (total or 0)
        sums[key, groups[key], s] = n + 1, total
        expected.append((i, k, s, f, v, groups[key], n + 1, total))
        groups[key] += f == 1 and closes
    assert sorted(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("spread", ["continuous", "few values", "one value", "outliers"])
def test_running_median_over_many_chunks_is_exact(spark, spread):
    rng = np.random.default_rng(11)
    draw = {
        "continuous": lambda: float(rng.normal()),
        "few values": lambda: float(rng.integers(3)),
        "one value": lambda: 4.0 if rng.random() < 0.9 else float(rng.normal(4, 100)),
        "outliers": lambda: float(rng.normal() * 10 ** rng.integers(0, 9)),
    }[spread]
    rows = [(i, ["a", "a", "a", "b", None][rng.integers(5)], None if rng.random() < 0.1 else draw()) for i in range(1500)]
    found = running_median(spark.createDataFrame(rows, "id int, k string, v double"), ["k"], ["id"], "v", "id", "m", chunk_rows=40)
    medians = {r.id: r.m for r in found.collect()}
    seen: dict = {}
    for i, k, v in rows:
        seen.setdefault(k, []).extend([] if v is None else [v])
        assert medians[i] == (float(np.median(seen[k])) if seen[k] else None)
