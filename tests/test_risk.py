"""Shipment risk reports against their SQL statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import risk, risk_sql
from ledgerline.sources.versions import read_current
from tests.compare import assert_same_rows, duck

CASES = [
    (risk.risk_dimension_values, risk_sql.DIMENSION_VALUES),
    (risk.risk_measure_ranges, risk_sql.MEASURE_RANGES),
    (risk.risk_rolling_rate, risk_sql.ROLLING_DISRUPTION_RATE),
    (risk.risk_running_weight, risk_sql.RUNNING_AT_RISK_WEIGHT),
    (risk.risk_lead_time_outliers, risk_sql.LEAD_TIME_OUTLIERS),
    (risk.risk_combined_rank, risk_sql.COMBINED_RISK_RANK),
    (risk.risk_first_disruption, risk_sql.FIRST_DISRUPTION_PER_MONTH),
    (risk.risk_mom_change, risk_sql.LANE_MONTH_OVER_MONTH),
    (risk.risk_streaks, risk_sql.DISRUPTION_STREAKS),
    (risk.risk_weather_pivot, risk_sql.WEATHER_PIVOT),
    (risk.risk_most_reliable, risk_sql.MOST_RELIABLE_PER_LANE),
    (risk.risk_running_median, risk_sql.RUNNING_MEDIAN_LEAD_TIME),
    (risk.risk_distance_reset, risk_sql.DISTANCE_SINCE_DISRUPTION),
    (risk.risk_yoy_change, risk_sql.YEAR_OVER_YEAR_RATE),
    (risk.risk_weighted_score, risk_sql.WEIGHTED_RISK_SCORE),
    (risk.risk_indirect_routes, risk_sql.INDIRECT_ROUTES),
    (risk.risk_missing_dates, risk_sql.LANE_MISSING_DATES),
    (risk.risk_modal_transport, risk_sql.MODAL_TRANSPORT),
    (risk.risk_above_weekly_avg, risk_sql.ABOVE_WEEKLY_AVERAGE),
    (risk.risk_paired_disruptions, risk_sql.PAIRED_DISRUPTIONS),
    (risk.risk_monthly_pivot, risk_sql.MONTHLY_DISRUPTIONS_LONG),
    (risk.risk_lead_fuel_corr, risk_sql.LEAD_FUEL_CORRELATION),
    (risk.risk_busiest_lanes, risk_sql.BUSIEST_LANES),
    (risk.risk_month_end, risk_sql.MONTH_END_SHIPMENT),
    (risk.risk_weight_moving_avg, risk_sql.WEIGHT_MOVING_AVERAGE),
    (risk.risk_worst_lanes, risk_sql.WORST_LANES),
    (risk.risk_lead_time_delta, risk_sql.LEAD_TIME_DELTA),
    (risk.risk_lane_deviation, risk_sql.LANE_DEVIATION),
    (risk.risk_weather_fuel_ratio, risk_sql.STORM_TO_HURRICANE_RATIO),
    (risk.risk_weekly_span, risk_sql.WEEKLY_DISRUPTION_SPAN),
    (risk.risk_reachable_ports, risk_sql.REACHABLE_PORTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_risk_report_matches_sql(spark, data_root, job, sql):
    con = duck(data_root)
    assert_same_rows(job(spark, data_root), con, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_counts_and_outputs(spark, folder, tmp_path):
    import os
    from pyspark.sql import functions as F
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = str(tmp_path / "v")
    shipments = spark.read.parquet(f"{root}/shipments.parquet")
    counts = risk.validate_shipments(spark, shipments, out)
    assert_same_rows(counts, duck(root), risk_sql.VALIDATION_COUNTS)
    found = {r.rule: r.violating_rows for r in counts.collect()}
    clean = read_current(spark, out, "clean")
    assert clean.count() == found["clean"]
    assert {r[0] for r in clean.select("weather_condition").distinct().collect()} <= set(risk.WEATHER) | {None}

    half = shipments.filter("shipment_id % 2 = 0")
    again = {r.rule: r.violating_rows for r in risk.validate_shipments(spark, half, out).collect()}
    assert read_current(spark, out, "clean").count() == again["clean"] < found["clean"]
    assert read_current(spark, out, "quarantine").filter("shipment_id % 2 = 1").isEmpty()


def test_monthly_pivot_wide_has_one_column_per_label(spark, data_root):
    from ledgerline.plans.risk import monthly_disruptions_long, monthly_disruptions_wide
    s = spark.read.parquet(f"{data_root}/shipments.parquet")
    labels = sorted({r[0] for r in monthly_disruptions_long(s).select("year_month").distinct().collect()})
    wide = monthly_disruptions_wide(s)
    assert wide.columns == ["product_category", *labels]
    with pytest.raises(ValueError):
        monthly_disruptions_wide(s, cap=len(labels) - 1)


def test_quantile_sketch_within_rank_error(spark, data_root):
    from pyspark.sql import functions as F
    s = risk.distinct_shipments(spark.read.parquet(f"{data_root}/shipments.parquet")).filter(F.col("lead_time_days").isNotNull())
    q = risk.lead_time_quartiles_approx(s)
    keys = ["origin_port", "destination_port", "transport_mode"]
    q = q.select(*[F.col(k).alias(f"q_{k}") for k in keys], "n", "q1_approx", "q3_approx")
    j = s.join(q, [s[k].eqNullSafe(q[f"q_{k}"]) for k in keys]).select(*keys, "lead_time_days", "n", "q1_approx", "q3_approx")
    g = j.groupBy(*keys, "n", "q1_approx", "q3_approx").agg(
        F.count_if(F.col("lead_time_days") < F.col("q1_approx")).alias("b1"), F.count_if(F.col("lead_time_days") <= F.col("q1_approx")).alias("a1"),
        F.count_if(F.col("lead_time_days") < F.col("q3_approx")).alias("b3"), F.count_if(F.col("lead_time_days") <= F.col("q3_approx")).alias("a3"))
    for r in g.collect():
        tol = max(1, 0.01 * r.n)
        assert r.b1 <= 0.25 * r.n + tol and r.a1 >= 0.25 * r.n - tol
        assert r.b3 <= 0.75 * r.n + tol and r.a3 >= 0.75 * r.n - tol


def test_disruption_model_quality(spark, data_root, tmp_path):
    from pyspark.sql import functions as F
    from ledgerline.plans import risk_model
    s = spark.read.parquet(f"{data_root}/shipments.parquet")
    _, scored, auc = risk_model.train_and_score(s)
    assert auc is not None and auc >= 0.65
    labels = risk.distinct_shipments(s).filter((F.col("date") >= "2025-01-01") & F.col("disruption_occurred").isNotNull())
    r = scored.join(labels.select("shipment_id", "disruption_occurred"), "shipment_id").agg(
        F.avg("disruption_probability"), F.avg("disruption_occurred"), F.min("disruption_probability"), F.max("disruption_probability")).first()
    assert abs(r[0] - r[1]) <= 0.05 and 0.0 <= r[2] and r[3] <= 1.0
    assert scored.count() == risk.distinct_shipments(s).filter(F.col("date") >= "2025-01-01").count()


def test_disruption_model_scores_saved_features_instead_of_the_table(spark, data_root):
    from ledgerline.plans import risk_model
    s = spark.read.parquet(f"{data_root}/shipments.parquet")
    _, scored, _ = risk_model.train_and_score(s)
    assert not set(scored.inputFiles()) & set(s.inputFiles())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_risk_report_matches_sql_on_odd_rows(spark, job, sql):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, root), duck(root), sql)
