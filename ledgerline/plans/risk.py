"""Shipment risk reports over the ``shipments`` table.

A lane is (origin_port, destination_port). Unless a report says otherwise it works
on the distinct rows of the table: rows equal in ``shipment_id`` are identical copies,
so deduplicating on the id is exact, and so is ``distinct()`` on columns that include it. "Rate" is the mean of the non-NULL
``disruption_occurred`` flags. Orders within a lane or mode are (date, shipment_id)
with NULL dates first, so ties never fall arbitrarily.

Every report is a pure function of DataFrames; the ``risk_*`` jobs at the bottom read
the tables under a root folder and call them. The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their own names; the tests compare
both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import canonical_label, fold, us_week, year_month
from ledgerline.operators.keys import attach_group_values, distinct_by_key
from ledgerline.operators.ranking import first_per_group, rank_by_value, top_n_per_group
from ledgerline.operators.reshape import dimension_values, pivot_wide
from ledgerline.operators.sequence import (
    missing_dates,
    period_change,
    prefix_sums,
    resetting_sums,
    rolling,
    streak_runs,
)
from ledgerline.operators.stats import group_mode, group_percentiles, iqr_outliers, min_max_scaler, pearson, running_median, scaled
from ledgerline.operators.graph import reachable_pairs, safest_paths, two_hop_pairs
from ledgerline.operators.pairs import cooccurring_pairs
from ledgerline.session import checkpoint_dir, fresh_output_path
from ledgerline.sources import read_table
from ledgerline.sources.versions import publish

LANE = ["origin_port", "destination_port"]
WEATHER = ["Clear", "Storm", "Rain", "Fog", "Hurricane"]  # the five weather conditions the reports name


def _order():
    return [F.col("date").asc_nulls_first(), F.col("shipment_id").asc()]


def distinct_shipments(shipments: DataFrame) -> DataFrame:
    """Distinct rows. Copies are identical rows, so a row filter may run before this
    (and reach the Parquet scan) without changing the result."""
    return distinct_by_key(shipments, "shipment_id")


def _rate(c: str = "disruption_occurred"):
    return F.avg(F.col(c).cast("double"))


# ---------------------------------------------------------------- dimensions and ranges

def dimension_listing(shipments: DataFrame) -> DataFrame:
    dims = {
        "weather_condition": "weather_condition",
        "transport_mode": "transport_mode",
        "origin_port": "origin_port",
        "destination_port": "destination_port",
        "product_category": "product_category",
    }
    return dimension_values(shipments, dims)


def measure_ranges(shipments: DataFrame) -> DataFrame:
    return shipments.agg(
        F.round(F.min("distance_km"), 2).alias("min_distance_km"),
        F.round(F.max("distance_km"), 2).alias("max_distance_km"),
        F.round(F.min("fuel_price_index"), 2).alias("min_fuel_price_index"),
        F.round(F.max("fuel_price_index"), 2).alias("max_fuel_price_index"),
    )


# ---------------------------------------------------------------- sequences along lanes

def rolling_disruption_rate(shipments: DataFrame, preceding: int = 30, strategy: str = "split") -> DataFrame:
    s = shipments.select("shipment_id", *LANE, "date", "disruption_occurred").distinct()
    out = rolling(
        s, LANE, _order(), preceding, {"rolling_rate": lambda w: _rate().over(w)}, strategy=strategy,
    )
    return out.filter(F.col("rolling_rate").isNotNull()).select("shipment_id", *LANE, "date", "rolling_rate")


def lead_time_delta(shipments: DataFrame, strategy: str = "split") -> DataFrame:
    s = shipments.select("shipment_id", "date", "destination_port", "origin_port", "disruption_occurred", "lead_time_days").distinct()
    out = rolling(
        s,
        LANE,
        _order(),
        1,
        {"_prev": lambda w: F.first("lead_time_days").over(w.rowsBetween(-1, -1))},
        strategy=strategy,
    )
    return out.select(
        "shipment_id",
        "date",
        "destination_port",
        "origin_port",
        "disruption_occurred",
        (F.col("lead_time_days") - F.col("_prev")).alias("lead_time_change"),
    )


def weight_moving_average(shipments: DataFrame, preceding: int = 6, strategy: str = "split") -> DataFrame:
    s = shipments.select("shipment_id", "product_category", "date", "weight_mt").distinct()
    return rolling(
        s,
        ["product_category"],
        _order(),
        preceding,
        {"ma7_weight": lambda w: F.avg("weight_mt").over(w)},
        strategy=strategy,
    ).select("shipment_id", "product_category", "date", "weight_mt", "ma7_weight")


def disruption_streaks(shipments: DataFrame, strategy: str = "split") -> DataFrame:
    s = shipments.select("shipment_id", *LANE, "date", "disruption_occurred").distinct()
    runs = streak_runs(
        s, LANE, _order(), F.col("disruption_occurred") == 1, "shipment_id", strategy=strategy,
    )
    return runs.select(*LANE, "first_shipment_id", "last_shipment_id", "streak_length").orderBy(
        F.col("streak_length").desc(),
        F.col("origin_port").asc_nulls_first(),
        F.col("destination_port").asc_nulls_first(),
        "first_shipment_id",
    )


def distance_since_disruption(shipments: DataFrame) -> DataFrame:
    s = shipments.select("shipment_id", "date", "carrier_reliability_score", "disruption_occurred", "distance_km").distinct()
    out = resetting_sums(
        s, _order(), F.col("disruption_occurred") == 1, "disruption_group", {"cumulative_distance": F.col("distance_km")}, ["carrier_reliability_score"]
    )
    return out.select(
        "shipment_id",
        "date",
        "carrier_reliability_score",
        "disruption_occurred",
        F.col("disruption_group").cast("long"),
        "cumulative_distance",
    )


def since_previous_disruption(shipments: DataFrame) -> DataFrame:
    """For each disruption on a lane but the first: days, shipments and distance since the one before.

    Disruptions before a row number its stretch, so a stretch ends in a disruption. That disruption
    also opens the next stretch, and one aggregate per stretch sees both ends.
    """
    s = shipments.select("shipment_id", *LANE, "date", "disruption_occurred", "distance_km").distinct()
    s = s.withColumn("_hit", F.coalesce(F.col("disruption_occurred") == 1, F.lit(False)))
    x = prefix_sums(s, LANE, _order(), {"_upto": F.col("_hit").cast("long")})
    stretch = F.col("_upto") - F.col("_hit").cast("long")
    x = x.withColumn("_own", stretch)
    x = x.select("*", F.explode(F.when(F.col("_hit"), F.array("_own", F.col("_own") + 1)).otherwise(F.array("_own"))).alias("_stretch"))
    own = F.col("_stretch") == F.col("_own")
    ends = x.groupBy(*LANE, "_stretch").agg(
        F.max(F.when(own & F.col("_hit"), F.struct("shipment_id", "date"))).alias("_last"),
        F.max(F.when(~own, F.struct("shipment_id", "date"))).alias("_previous"),
        F.count_if(own).alias("_rows"),
        F.sum(F.when(own, F.col("distance_km"))).alias("distance_between"),
    )
    return ends.filter(F.col("_last").isNotNull() & F.col("_previous").isNotNull()).select(
        *LANE,
        "_last.shipment_id",
        F.datediff("_last.date", "_previous.date").alias("days_between"),
        (F.col("_rows") - 1).alias("shipments_between"),
        F.col("distance_between").cast("double"),
    )


def running_median_lead_time(shipments: DataFrame, strategy: str = "split", chunk_rows: int | None = None) -> DataFrame:
    s = shipments.select("shipment_id", "transport_mode", "date", "lead_time_days").distinct()
    out = running_median(
        s, ["transport_mode"], ["date", "shipment_id"], "lead_time_days", "shipment_id", "running_median",
        strategy=strategy, chunk_rows=chunk_rows,
    )
    return out.select("shipment_id", "transport_mode", "date", "lead_time_days", "running_median")


def lane_missing_dates(shipments: DataFrame, cap: int | None = 100) -> DataFrame:
    return missing_dates(shipments, LANE, "date", "missing_date", cap)


# ---------------------------------------------------------------- monthly and weekly views

def running_at_risk_weight(shipments: DataFrame, threshold: float = 7.0) -> DataFrame:
    """Running weight within each calendar month; rows of one date share a value.

    Daily sums are small (one row per date), so the RANGE frame runs over them and
    the running value joins back by date, instead of sorting every row of a month.
    """
    s = (
        distinct_shipments(shipments.filter(F.col("geopolitical_risk_score") > threshold))
        .select("shipment_id", "date", "weight_mt")
        .withColumn("year", F.year("date"))
        .withColumn("month", F.month("date"))
    )
    daily = s.groupBy("year", "month", "date").agg(F.sum("weight_mt").alias("_w"))
    w = Window.partitionBy("year", "month").orderBy(F.col("date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    running = daily.withColumn("running_weight_mt", F.sum("_w").over(w)).drop("_w")
    out = attach_group_values(s, running, ["year", "month", "date"])
    return out.select("shipment_id", "date", "year", "month", "weight_mt", "running_weight_mt")


def first_disruption_per_month(shipments: DataFrame) -> DataFrame:
    s = (
        shipments.filter(F.col("disruption_occurred") == 1)
        .withColumn("year", F.year("date"))
        .withColumn("month", F.month("date"))
    )
    return first_per_group(s, [*LANE, "year", "month"], ["date", "shipment_id"], []).select(
        *LANE, "year", "month", "shipment_id", "date"
    )


def month_end_shipment(shipments: DataFrame) -> DataFrame:
    s = shipments.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    return first_per_group(
        s, [*LANE, "year", "month"], ["date", "shipment_id"], ["lead_time_days", "disruption_occurred"], largest=True
    ).select(*LANE, "year", "month", "shipment_id", "date", "lead_time_days", "disruption_occurred")


def lane_month_over_month(shipments: DataFrame) -> DataFrame:
    s = distinct_shipments(shipments).withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    monthly = s.groupBy(*LANE, "year", "month").agg(_rate().alias("disruption_rate"))
    out = period_change(
        monthly, LANE, [F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()], "disruption_rate", 1, "prev_rate"
    )
    pct = F.when(F.col("prev_rate") != 0, (F.col("disruption_rate") - F.col("prev_rate")) / F.col("prev_rate") * 100)
    return out.withColumn("pct_change", pct).select(*LANE, "year", "month", "disruption_rate", "prev_rate", "pct_change")


def year_over_year_rate(shipments: DataFrame) -> DataFrame:
    s = distinct_shipments(shipments).withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    monthly = s.groupBy("year", "month").agg(_rate().alias("disruption_rate"))
    out = period_change(
        monthly, [], [F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()], "disruption_rate", 12, "prev_year_rate"
    )
    return out.withColumn("yoy_change", F.col("disruption_rate") - F.col("prev_year_rate")).select(
        "year", "month", "disruption_rate", "prev_year_rate", "yoy_change"
    )


def above_weekly_average(shipments: DataFrame) -> DataFrame:
    s = distinct_shipments(shipments).select("shipment_id", *LANE, "date", "lead_time_days").withColumn("week", us_week("date"))
    weekly = s.groupBy(*LANE, "week").agg(F.avg("lead_time_days").alias("weekly_avg_lead_time"))
    out = attach_group_values(s, weekly, [*LANE, "week"])
    # The mean of equal values can differ from them in its last digits, depending on the order they are summed in.
    flag = F.when(F.col("lead_time_days") - F.col("weekly_avg_lead_time") > 1e-9, F.lit(1)).otherwise(F.lit(0))
    return out.withColumn("above_weekly_avg", flag).select(
        "shipment_id", *LANE, "week", "lead_time_days", "weekly_avg_lead_time", "above_weekly_avg"
    )


def weekly_disruption_span(shipments: DataFrame) -> DataFrame:
    s = shipments.filter((F.col("disruption_occurred") == 1) & F.col("date").isNotNull())
    s = s.withColumn("year", F.year("date")).withColumn("week", us_week("date"))
    return s.groupBy(*LANE, "year", "week").agg(
        F.min("date").alias("first_disruption"), F.max("date").alias("last_disruption")
    )


def monthly_disruptions_long(shipments: DataFrame) -> DataFrame:
    s = distinct_shipments(shipments.filter(F.col("date").isNotNull())).withColumn("year_month", year_month("date"))
    return s.groupBy("product_category", "year_month").agg(
        F.sum("disruption_occurred").cast("long").alias("disruptions")
    )


def monthly_disruptions_wide(shipments: DataFrame, cap: int = 10_000) -> DataFrame:
    """One row per category, one column per observed 'yyyy-MM' label; refuses more than ``cap`` labels."""
    return pivot_wide(monthly_disruptions_long(shipments), ["product_category"], "year_month", "disruptions", cap)


# ---------------------------------------------------------------- per-group statistics

def lead_time_outliers(shipments: DataFrame, k: float = 1.5) -> DataFrame:
    s = distinct_shipments(shipments).select("shipment_id", *LANE, "transport_mode", "lead_time_days")
    out = iqr_outliers(s, [*LANE, "transport_mode"], "lead_time_days", k)
    return out.select("shipment_id", *LANE, "transport_mode", "lead_time_days", "q1", "q3", "is_outlier")


def lead_time_quartiles_approx(shipments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per (lane, mode) from a mergeable sketch: rank error at most n / accuracy."""
    s = distinct_shipments(shipments).filter(F.col("lead_time_days").isNotNull())
    q = F.percentile_approx("lead_time_days", [0.25, 0.75], accuracy)
    g = s.groupBy(*LANE, "transport_mode").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(*LANE, "transport_mode", "n", F.col("_q")[0].alias("q1_approx"), F.col("_q")[1].alias("q3_approx"))


def combined_risk_rank(shipments: DataFrame, strategy: str = "split") -> DataFrame:
    s = distinct_shipments(shipments).select(
        "shipment_id", "product_category", (F.col("fuel_price_index") * F.col("geopolitical_risk_score")).alias("combined_risk")
    )
    return rank_by_value(s, ["product_category"], "combined_risk", "combined_rank", strategy=strategy).select(
        "shipment_id", "product_category", "combined_risk", "combined_rank"
    )


def most_reliable_per_lane(shipments: DataFrame, n: int = 3) -> DataFrame:
    s = distinct_shipments(shipments).select("shipment_id", *LANE, "carrier_reliability_score")
    order = [F.col("carrier_reliability_score").desc_nulls_last(), F.col("shipment_id").asc()]
    return top_n_per_group(s, LANE, order, n, "reliability_rank").select(
        *LANE, "reliability_rank", "shipment_id", "carrier_reliability_score"
    )


def modal_transport(shipments: DataFrame) -> DataFrame:
    s = distinct_shipments(shipments)
    return group_mode(s, ["product_category"], "transport_mode", "shipments").select(
        "product_category", "transport_mode", "shipments"
    )


def lane_deviation(shipments: DataFrame) -> DataFrame:
    s = distinct_shipments(shipments).select(
        "shipment_id", "date", "destination_port", "origin_port", "disruption_occurred", "lead_time_days"
    )
    lanes = s.groupBy(*LANE).agg(F.avg("lead_time_days").alias("lane_avg_lead_time"))
    out = attach_group_values(s, lanes, LANE)
    return out.withColumn("deviation", F.col("lead_time_days") - F.col("lane_avg_lead_time")).select(
        "shipment_id", "date", "destination_port", "origin_port", "disruption_occurred", "lead_time_days",
        "lane_avg_lead_time", "deviation",
    )


def lead_fuel_correlation(shipments: DataFrame) -> DataFrame:
    s = distinct_shipments(shipments)
    modes = s.select("transport_mode").distinct()
    pairs = s.filter(F.col("lead_time_days").isNotNull() & F.col("fuel_price_index").isNotNull())
    corr = pairs.groupBy("transport_mode").agg(pearson("lead_time_days", "fuel_price_index").alias("lead_fuel_correlation"))
    return attach_group_values(modes, corr, ["transport_mode"])


def busiest_lanes(shipments: DataFrame, p: float = 0.9) -> DataFrame:
    counts = distinct_shipments(shipments).groupBy(*LANE).agg(F.count(F.lit(1)).alias("shipments"))
    p90 = counts.agg(F.percentile("shipments", p)).scalar()
    return counts.select(*LANE, "shipments", p90.alias("p90")).filter(F.col("shipments") > F.col("p90"))


def worst_lanes(shipments: DataFrame, min_shipments: int = 10, n: int = 5) -> DataFrame:
    g = distinct_shipments(shipments).groupBy(*LANE).agg(
        _rate().alias("disruption_rate"), F.count(F.lit(1)).alias("total_shipments")
    )
    g = g.filter((F.col("total_shipments") >= min_shipments) & F.col("disruption_rate").isNotNull())
    return g.orderBy(
        F.col("disruption_rate").desc(), F.col("origin_port").asc_nulls_first(), F.col("destination_port").asc_nulls_first()
    ).limit(n)


def weather_pivot(shipments: DataFrame) -> DataFrame:
    s = distinct_shipments(shipments)
    key = fold("weather_condition")
    cols = [
        F.coalesce(F.sum(F.when(key == w.lower(), F.col("disruption_occurred"))), F.lit(0)).cast("long").alias(w.lower())
        for w in WEATHER
    ]
    return s.groupBy("transport_mode").agg(*cols).select("transport_mode", "clear", "storm", "rain", "fog", "hurricane")


def storm_to_hurricane_ratio(shipments: DataFrame, fuel_threshold: float = 3.0) -> DataFrame:
    s = distinct_shipments(shipments.filter(F.col("fuel_price_index") > fuel_threshold))
    w = fold("weather_condition")
    num = F.count_if((F.col("disruption_occurred") == 0) & (w == "storm"))
    den = F.count_if(w == "hurricane")
    return s.agg(F.try_divide(num.cast("double"), den.cast("double")).alias("storm_to_hurricane_ratio"))


def weighted_risk_score(shipments: DataFrame) -> DataFrame:
    s = distinct_shipments(shipments)
    measures = ["fuel_price_index", "geopolitical_risk_score", "lead_time_days"]
    bounds = min_max_scaler(shipments, measures)  # copies do not change a min or max: no dedup needed
    h = F.when(fold("weather_condition") == "hurricane", F.lit(1.0)).otherwise(F.lit(0.0))
    score = (
        0.25 * scaled("fuel_price_index", bounds)
        + 0.35 * scaled("geopolitical_risk_score", bounds)
        + 0.2 * (1 - F.col("carrier_reliability_score"))
        + 0.1 * h
        + 0.1 * scaled("lead_time_days", bounds)
    )
    return s.select("shipment_id", score.alias("weighted_risk_score"))


# ---------------------------------------------------------------- routes and pairs

def indirect_routes(shipments: DataFrame) -> DataFrame:
    return two_hop_pairs(shipments, "origin_port", "destination_port")


def reachable_ports(shipments: DataFrame) -> DataFrame:
    return reachable_pairs(shipments, "origin_port", "destination_port")


def paired_disruptions(shipments: DataFrame) -> DataFrame:
    s = distinct_shipments(
        shipments.filter((F.col("disruption_occurred") == 1) & F.col("date").isNotNull() & F.col("origin_port").isNotNull())
    )
    return cooccurring_pairs(s, ["date", "origin_port"], "shipment_id", "first_shipment_id", "second_shipment_id").select(
        "first_shipment_id", "second_shipment_id", "date", "origin_port"
    )


# ---------------------------------------------------------------- jobs: (spark, root) -> DataFrame

def _ship(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shipments")


def risk_dimension_values(spark, root):
    """Distinct values of each shipment dimension, case and trailing spaces ignored."""
    return dimension_listing(_ship(spark, root))


def risk_measure_ranges(spark, root):
    """Smallest and largest distance and fuel index."""
    return measure_ranges(_ship(spark, root))


def risk_rolling_rate(spark, root):
    """Disruption rate over each lane's last 31 shipments."""
    return rolling_disruption_rate(_ship(spark, root))


def risk_running_weight(spark, root):
    """Running weight of high-risk shipments within each month."""
    return running_at_risk_weight(_ship(spark, root))


def risk_lead_time_outliers(spark, root):
    """Lead times outside the interquartile fences of their lane and mode."""
    return lead_time_outliers(_ship(spark, root))


def risk_combined_rank(spark, root):
    """Rank by fuel index times geopolitical score within each category."""
    return combined_risk_rank(_ship(spark, root))


def risk_first_disruption(spark, root):
    """Earliest disrupted shipment per lane and month."""
    return first_disruption_per_month(_ship(spark, root))


def risk_mom_change(spark, root):
    """Monthly lane disruption rate against the previous observed month."""
    return lane_month_over_month(_ship(spark, root))


def risk_streaks(spark, root):
    """Runs of consecutive disrupted shipments per lane."""
    return disruption_streaks(_ship(spark, root))


def risk_weather_pivot(spark, root):
    """Disruptions per mode under each weather condition."""
    return weather_pivot(_ship(spark, root))


def risk_most_reliable(spark, root):
    """Three most reliable shipments per lane."""
    return most_reliable_per_lane(_ship(spark, root))


def risk_running_median(spark, root):
    """Exact running median lead time per transport mode."""
    return running_median_lead_time(_ship(spark, root))


def risk_distance_reset(spark, root):
    """Cumulative distance per reliability score, restarting after each disruption."""
    return distance_since_disruption(_ship(spark, root))


def risk_between_disruptions(spark, root):
    """Days, shipments and distance between consecutive disruptions of a lane."""
    return since_previous_disruption(_ship(spark, root))


def risk_yoy_change(spark, root):
    """Monthly disruption rate against twelve observed months earlier."""
    return year_over_year_rate(_ship(spark, root))


def risk_weighted_score(spark, root):
    """Weighted risk score per shipment."""
    return weighted_risk_score(_ship(spark, root))


def risk_indirect_routes(spark, root):
    """Port pairs one or two lanes apart."""
    return indirect_routes(_ship(spark, root))


def risk_missing_dates(spark, root):
    """Dates without shipments inside each lane's gaps, at most 100 per gap."""
    return lane_missing_dates(_ship(spark, root))


def risk_modal_transport(spark, root):
    """Most used transport mode per category."""
    return modal_transport(_ship(spark, root))


def risk_above_weekly_avg(spark, root):
    """Lead time above the lane's average for the same week number."""
    return above_weekly_average(_ship(spark, root))


def risk_paired_disruptions(spark, root):
    """Pairs of disrupted shipments leaving one origin on one day."""
    return paired_disruptions(_ship(spark, root))


def risk_monthly_pivot(spark, root, out_path: str | None = None, cap: int = 10_000):
    """Disruptions per category and month: writes the wide table (one column per month
    label, refusing more than ``cap`` labels) and returns the long form."""
    shipments = _ship(spark, root)
    path = out_path or fresh_output_path(spark, "monthly_disruptions_wide")
    monthly_disruptions_wide(shipments, cap).write.mode("errorifexists").parquet(path)
    return monthly_disruptions_long(shipments)


def risk_lead_fuel_corr(spark, root):
    """Correlation of lead time and fuel index per mode."""
    return lead_fuel_correlation(_ship(spark, root))


def risk_busiest_lanes(spark, root):
    """Lanes above the 90th percentile of lane shipment counts."""
    return busiest_lanes(_ship(spark, root))


def risk_month_end(spark, root):
    """Last shipment per lane and month."""
    return month_end_shipment(_ship(spark, root))


def risk_weight_moving_avg(spark, root):
    """Mean weight over each category's last seven shipments."""
    return weight_moving_average(_ship(spark, root))


def risk_worst_lanes(spark, root):
    """Five lanes with the highest disruption rate."""
    return worst_lanes(_ship(spark, root))


def risk_lead_time_delta(spark, root):
    """Lead time minus the lane's previous shipment's."""
    return lead_time_delta(_ship(spark, root))


def risk_lane_deviation(spark, root):
    """Lead time against the lane average."""
    return lane_deviation(_ship(spark, root))


def risk_weather_fuel_ratio(spark, root):
    """Undisrupted storm shipments over hurricane shipments at high fuel prices."""
    return storm_to_hurricane_ratio(_ship(spark, root))


def risk_weekly_span(spark, root):
    """First and last disrupted date per lane, year and US week."""
    return weekly_disruption_span(_ship(spark, root))


def risk_reachable_ports(spark, root):
    """All ports reachable from each port, with the fewest hops."""
    return reachable_ports(_ship(spark, root))


def risk_lead_time_quantiles_approx(spark, root):
    """Approximate lead-time quartiles per lane and mode."""
    return lead_time_quartiles_approx(_ship(spark, root))


# ---------------------------------------------------------------- validation

RULES = [
    "null_key", "null_date", "null_port", "bad_weather", "bad_flag", "bad_reliability", "negative_measure", "repeated_id",
]


def flag_shipment_rules(shipments: DataFrame) -> DataFrame:
    """Distinct rows with ``_copies``, how often each was there, and ``_broken``, the names of the rules it breaks."""
    d = shipments.groupBy(*shipments.columns).agg(F.count("*").alias("_copies"))
    per_id = d.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("_rows"))
    d = attach_group_values(d, per_id, ["shipment_id"])
    w = F.col("weather_condition")
    checks = {
        "null_key": F.col("shipment_id").isNull(),
        "null_date": F.col("date").isNull(),
        "null_port": F.col("origin_port").isNull() | F.col("destination_port").isNull(),
        "bad_weather": w.isNotNull() & ~F.coalesce(F.lower(F.trim(w)).isin(*[x.lower() for x in WEATHER]), F.lit(False)),
        "bad_flag": F.col("disruption_occurred").isNotNull() & ~F.col("disruption_occurred").isin(0, 1),
        "bad_reliability": (F.col("carrier_reliability_score") < 0) | (F.col("carrier_reliability_score") > 1),
        "negative_measure": (F.col("distance_km") < 0) | (F.col("weight_mt") < 0) | (F.col("lead_time_days") < 0),
        "repeated_id": F.col("shipment_id").isNotNull() & (F.col("_rows") > 1),
    }
    broken = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks.items()]), lambda x: x.isNotNull()
    )
    return d.withColumn("_broken", broken).drop("_rows")


def validate_shipments(spark: SparkSession, shipments: DataFrame, out_dir: str) -> DataFrame:
    """Write clean rows and quarantined rows (with the rules they break); return counts per rule.

    The tables ``clean`` and ``quarantine`` under ``out_dir`` are replaced together: a rerun puts new versions
    in their place, and a run that stops halfway leaves the former ones current. Read them with
    ``versions.read_current``. Clean rows carry the canonical weather spelling.
    """
    checkpoint_dir(spark)
    flagged = flag_shipment_rules(shipments).checkpoint()
    clean = flagged.filter(F.size("_broken") == 0).select(shipments.columns).withColumn(
        "weather_condition", canonical_label("weather_condition", WEATHER)
    )
    quarantine = flagged.filter(F.size("_broken") > 0).select(*shipments.columns, F.explode("_broken").alias("rule"))
    publish({"clean": clean, "quarantine": quarantine}, out_dir)
    named = {
        **{r: F.count_if(F.array_contains("_broken", r)) for r in RULES},
        "repeated_copies": F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)),
        "clean": F.count_if(F.size("_broken") == 0),
    }
    counts = flagged.agg(*(count.alias(rule) for rule, count in named.items()))
    return counts.unpivot([], list(named), "rule", "violating_rows")


def risk_validate_shipments(spark, root, out_dir: str | None = None):
    """Validate shipments, write clean and quarantined rows, return counts per rule."""
    return validate_shipments(spark, _ship(spark, root), out_dir or fresh_output_path(spark, "shipments_validated"))


def safest_routes(shipments: DataFrame, least_shipments: int = 10) -> DataFrame:
    """The route with the smallest chance of disruption between every two ports.

    A lane counts if it has at least ``least_shipments`` shipments; its safety is their undisturbed share.
    """
    known = shipments.select("shipment_id", "origin_port", "destination_port", "disruption_occurred").dropna(subset=["origin_port", "destination_port", "disruption_occurred"])
    lanes = known.distinct().groupBy("origin_port", "destination_port").agg(F.count("*").alias("n"), F.count_if(F.col("disruption_occurred") == 0).alias("safe"))
    usable = lanes.filter(F.col("n") >= least_shipments).withColumn("safety", F.col("safe") / F.col("n"))
    return safest_paths(usable, "origin_port", "destination_port", "safety")


def risk_safest_routes(spark: SparkSession, root: str) -> DataFrame:
    """The safest route between every two ports, through any number of other ports."""
    return safest_routes(read_table(spark, root, "shipments"))
