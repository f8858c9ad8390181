"""Point-of-sale reports over ``pos_invoices``.

Reports use the distinct invoices (rows equal in ``invoice_id`` are copies) unless
stated. City names are compared ignoring case and trailing spaces and shown as their
smallest stored spelling. Times of day come from the text ``time`` column (see
``functions.clock``); a NULL or unreadable time counts as evening.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import day_name, fold, month_name, time_of_day, rounded_mean
from ledgerline.functions.clock import clock_text
from ledgerline.maintenance.migration import Migration
from ledgerline.operators.keys import distinct_by_key
from ledgerline.operators.reshape import dimension_values
from ledgerline.session import fresh_output_path
from ledgerline.sources import read_table
from ledgerline.sources.versions import publish

WEEKDAY_NUMBER = {  # Spark's dayofweek numbering, Sunday first
    "Sunday": 1, "Monday": 2, "Tuesday": 3, "Wednesday": 4, "Thursday": 5, "Friday": 6, "Saturday": 7,
}


def distinct_invoices(invoices: DataFrame) -> DataFrame:
    return distinct_by_key(invoices, "invoice_id")


def enrich_invoices(invoices: DataFrame) -> DataFrame:
    """Every row plus day_name, month_name and time_of_day (narrow, no shuffle)."""
    return invoices.withColumns(
        {"day_name": day_name("date"), "month_name": month_name("date"), "time_of_day": time_of_day("time")}
    )


def line_scorecard(invoices: DataFrame) -> DataFrame:
    return distinct_invoices(invoices).groupBy("product_line").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("total").alias("revenue"),
        F.avg("tax_5").cast("double").alias("avg_tax"),
        rounded_mean("rating", 2).cast("double").alias("avg_rating"),
    )


def point_of_sale_dimensions(invoices: DataFrame) -> DataFrame:
    dims = {"city": "city", "product_line": "product_line", "customer_type": "customer_type", "payment": "payment"}
    return dimension_values(invoices, dims)


def revenue_by_branch(invoices: DataFrame) -> DataFrame:
    g = distinct_invoices(invoices).groupBy("branch", fold("city").alias("_city")).agg(
        F.min("city").alias("city"), F.sum("total").alias("revenue")
    )
    return g.select("branch", "city", "revenue").orderBy("revenue")


def revenue_by_line(invoices: DataFrame) -> DataFrame:
    return distinct_invoices(invoices).groupBy("product_line").agg(F.sum("total").alias("revenue")).orderBy(F.col("revenue").desc())


def units_by_line(invoices: DataFrame) -> DataFrame:
    return (
        distinct_invoices(invoices)
        .groupBy("product_line")
        .agg(F.sum("quantity").cast("long").alias("units"))
        .orderBy(F.col("units").desc())
    )


def revenue_by_month_name(invoices: DataFrame) -> DataFrame:
    return (
        distinct_invoices(invoices)
        .groupBy(month_name("date").alias("month_name"))
        .agg(F.sum("total").alias("revenue"), F.sum("cogs").alias("cogs"))
        .orderBy("revenue")
    )


def line_remark(invoices: DataFrame, threshold: float = 6.0) -> DataFrame:
    g = distinct_invoices(invoices).groupBy("product_line").agg(F.avg("quantity").cast("double").alias("avg_quantity"))
    return g.withColumn("remark", F.when(F.col("avg_quantity") > threshold, "Good").otherwise("Bad"))


def branches_above_row_average(invoices: DataFrame) -> DataFrame:
    """Branch totals compared with the mean quantity of a single row, by this report's definition, so nearly every branch passes."""
    d = distinct_invoices(invoices)
    avg = d.agg(F.avg("quantity").cast("double")).scalar()
    units = d.groupBy("branch").agg(F.sum("quantity").cast("long").alias("units"))
    return units.filter(F.col("units") > avg).select("branch", "units")


def rating_by_daypart(invoices: DataFrame) -> DataFrame:
    d = distinct_invoices(invoices).select("branch", "rating", time_of_day("time").alias("_tod"), day_name("date").alias("_day"))
    periods = F.explode(
        F.array(
            F.struct(F.lit("time_of_day").alias("grouping"), F.col("_tod").alias("period")),
            F.struct(F.lit("day_name").alias("grouping"), F.col("_day").alias("period")),
        )
    ).alias("_g")
    long = d.select("branch", "rating", periods).select("_g.grouping", "_g.period", "branch", "rating")
    return long.groupBy("grouping", "period", "branch").agg(
        (rounded_mean("rating", 1) / 2).cast("double").alias("half_rating"),
        F.count(F.lit(1)).alias("invoices"),
    )


def daypart_revenue(invoices: DataFrame, weekday: str = "Sunday") -> DataFrame:
    d = distinct_invoices(invoices.filter(F.dayofweek("date") == WEEKDAY_NUMBER[weekday]))
    return d.groupBy(time_of_day("time").alias("time_of_day")).agg(
        F.round(F.sum("total"), 2).cast("decimal(24,2)").alias("revenue")
    )


def tax_by_city(invoices: DataFrame) -> DataFrame:
    g = distinct_invoices(invoices).groupBy(fold("city").alias("_c")).agg(
        F.min("city").alias("city"), rounded_mean("tax_5", 2).cast("decimal(18,2)").alias("avg_tax")
    )
    return g.select("city", "avg_tax").orderBy(F.col("avg_tax").desc())


def customer_type_spend(invoices: DataFrame) -> DataFrame:
    return distinct_invoices(invoices).groupBy("customer_type").agg(
        F.round(F.sum("total"), 2).cast("decimal(24,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).alias("invoices"),
    )


def gender_mix(invoices: DataFrame) -> DataFrame:
    d = distinct_invoices(invoices)
    groups = F.explode(
        F.array(
            F.struct(F.lit("branch").alias("grouping"), F.col("branch").alias("group_value")),
            F.struct(F.lit("product_line").alias("grouping"), F.col("product_line").alias("group_value")),
        )
    ).alias("_g")
    long = d.select("gender", groups).select("_g.grouping", "_g.group_value", "gender")
    return long.groupBy("grouping", "group_value", "gender").agg(F.count(F.lit(1)).alias("invoices"))


# ---------------------------------------------------------------- jobs

def _inv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pos_invoices")


def pos_enrich_invoices(spark, root, out_path: str | None = None):
    """Write every invoice with day name, month name and time of day; return the written table."""
    path = out_path or fresh_output_path(spark, "pos_invoices_enriched")
    enrich_invoices(_inv(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def pos_line_scorecard(spark, root):
    """Units, revenue, mean tax and mean rating per product line."""
    return line_scorecard(_inv(spark, root))


def pos_dimension_values(spark, root):
    """Distinct cities, product lines, customer types and payment methods."""
    return point_of_sale_dimensions(_inv(spark, root))


def pos_revenue_by_branch(spark, root):
    """Revenue per branch and city."""
    return revenue_by_branch(_inv(spark, root))


def pos_revenue_by_line(spark, root):
    """Revenue per product line."""
    return revenue_by_line(_inv(spark, root))


def pos_units_by_line(spark, root):
    """Units per product line."""
    return units_by_line(_inv(spark, root))


def pos_revenue_by_month(spark, root):
    """Revenue and cost of goods per month name."""
    return revenue_by_month_name(_inv(spark, root))


def pos_line_remark(spark, root):
    """Good or Bad per product line by mean quantity."""
    return line_remark(_inv(spark, root))


def pos_branches_above_avg(spark, root):
    """Branches whose units exceed the mean quantity of one invoice."""
    return branches_above_row_average(_inv(spark, root))


def pos_rating_by_daypart(spark, root):
    """Half the rounded mean rating per time of day or weekday, and branch."""
    return rating_by_daypart(_inv(spark, root))


def pos_daypart_revenue(spark, root, weekday: str = "Sunday"):
    """Revenue per time of day on one weekday."""
    return daypart_revenue(_inv(spark, root), weekday)


def pos_tax_by_city(spark, root):
    """Mean tax per city."""
    return tax_by_city(_inv(spark, root))


def pos_customer_type_spend(spark, root):
    """Revenue and units per customer type."""
    return customer_type_spend(_inv(spark, root))


def pos_gender_by_branch(spark, root):
    """Invoices per branch and gender, and per product line and gender."""
    return gender_mix(_inv(spark, root))


def cogs_by_month_name(invoices: DataFrame) -> DataFrame:
    return (
        distinct_invoices(invoices)
        .groupBy(month_name("date").alias("month_name"))
        .agg(F.sum("cogs").alias("cogs"))
        .orderBy(F.col("cogs").desc())
    )


def tax_by_customer_type(invoices: DataFrame) -> DataFrame:
    return (
        distinct_invoices(invoices)
        .groupBy("customer_type")
        .agg(F.avg("tax_5").cast("double").alias("avg_tax"))
        .orderBy("avg_tax")
    )


def rating_by_line(invoices: DataFrame) -> DataFrame:
    return (
        distinct_invoices(invoices)
        .groupBy("product_line")
        .agg(rounded_mean("rating", 2).cast("double").alias("avg_rating"))
        .orderBy("avg_rating")
    )


def pos_cogs_by_month(spark, root):
    """Cost of goods per month name, largest first."""
    return cogs_by_month_name(_inv(spark, root))


def pos_tax_by_customer_type(spark, root):
    """Mean 5% tax per customer type, smallest first."""
    return tax_by_customer_type(_inv(spark, root))


def pos_rating_by_line(spark, root):
    """Mean rating per product line to two decimals, lowest first."""
    return rating_by_line(_inv(spark, root))


def branch_cities(invoices: DataFrame) -> DataFrame:
    """Distinct (branch, city), city compared ignoring case and trailing spaces."""
    return invoices.groupBy("branch", fold("city").alias("_c")).agg(F.min("city").alias("city")).select("branch", "city")


def average_quantity(invoices: DataFrame) -> DataFrame:
    return distinct_invoices(invoices).agg(F.avg("quantity").cast("double").alias("avg_quantity"))


def counts_by(invoices: DataFrame, col: str) -> DataFrame:
    return distinct_invoices(invoices).groupBy(col).agg(F.count(F.lit(1)).alias("invoices"))


def pos_branch_cities(spark, root):
    """Distinct branch and city pairs."""
    return branch_cities(_inv(spark, root))


def pos_avg_quantity(spark, root):
    """Mean quantity of one invoice."""
    return average_quantity(_inv(spark, root))


def pos_customer_type_counts(spark, root):
    """Invoices per customer type."""
    return counts_by(_inv(spark, root), "customer_type")


def pos_gender_counts(spark, root):
    """Invoices per gender."""
    return counts_by(_inv(spark, root), "gender")


def tax_by_line(invoices: DataFrame) -> DataFrame:
    return (
        distinct_invoices(invoices)
        .groupBy("product_line")
        .agg(F.avg("tax_5").cast("double").alias("avg_tax"))
        .orderBy(F.col("avg_tax").desc())
    )


def pos_tax_by_line(spark, root):
    """Mean 5% tax per product line, largest first."""
    return tax_by_line(_inv(spark, root))


def lean_invoices() -> Migration:
    """Drop what follows from price and quantity, store the time in one form, and shorten the text columns."""
    return Migration(
        drop={
            "cogs": F.col("cogs") == F.col("unit_price") * F.col("quantity"),
            "tax_5": F.col("tax_5") == F.col("cogs") * F.lit(Decimal("0.05")),
        },
        convert={"time": clock_text("time")},
        max_length=dict.fromkeys(["city", "customer_type", "gender", "product_line", "payment"], 20),
        rename={"date": "invoice_date", "time": "clock_time"},
    )


def pos_migrate_invoices(spark, root, out_path: str | None = None):
    """Move the invoices to a leaner schema; rows that don't fit are written apart with all their reasons."""
    migrated, rejected = lean_invoices().apply(read_table(spark, root, "pos_invoices"))
    return publish({"pos_invoices": migrated, "pos_invoices_rejected": rejected}, out_path or fresh_output_path(spark, "lean_invoices"))["pos_invoices"]
