"""Shopper behaviour reports over ``shopper_purchases``.

Rows equal in ``customer_id`` are identical copies; reports use the distinct rows.
Yes/no flags compare ignoring case and trailing spaces. ``previous_purchases``
arrives as text and is read as a whole number where it is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import canonical_label, fold, int_percent, is_yes, parse_whole_number, rounded_mean
from ledgerline.maintenance.changes import retype_column
from ledgerline.operators.keys import distinct_by_key
from ledgerline.session import fresh_output_path
from ledgerline.sources import read_table


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    return distinct_by_key(purchases, "customer_id")


def previous_purchase_count():
    return parse_whole_number("previous_purchases")


def revenue_by_gender(purchases: DataFrame) -> DataFrame:
    return distinct_purchases(purchases).groupBy("gender").agg(F.sum("purchase_amount_usd").alias("revenue"))


def discounted_big_spend(purchases: DataFrame) -> DataFrame:
    d = distinct_purchases(purchases)
    avg = d.agg(F.avg("purchase_amount_usd")).scalar()
    return d.filter(is_yes("discount_applied") & (F.col("purchase_amount_usd") >= avg)).select("customer_id", "purchase_amount_usd")


def top_rated_items(purchases: DataFrame, n: int = 5) -> DataFrame:
    g = distinct_purchases(purchases).groupBy("item_purchased").agg(
        rounded_mean("review_rating", 2).cast("decimal(8,2)").alias("avg_rating")
    )
    return g.orderBy(F.col("avg_rating").desc_nulls_last(), "item_purchased").limit(n)


def shipping_comparison(purchases: DataFrame) -> DataFrame:
    label = canonical_label(F.rtrim("shipping_type"), ["Standard", "Express"])
    d = distinct_purchases(purchases.filter(fold("shipping_type").isin("standard", "express")))
    return d.groupBy(label.alias("shipping_type")).agg(
        rounded_mean("purchase_amount_usd", 2).cast("decimal(16,2)").alias("avg_amount")
    )


def subscriber_spend(purchases: DataFrame) -> DataFrame:
    g = distinct_purchases(purchases).groupBy("subscription_status").agg(
        F.count("customer_id").alias("purchases"),
        rounded_mean("purchase_amount_usd", 2).cast("decimal(16,2)").alias("avg_spend"),
        F.round(F.sum("purchase_amount_usd"), 2).cast("decimal(22,2)").alias("total_revenue"),
    )
    return g.orderBy(F.col("total_revenue").asc(), F.col("avg_spend").desc())


def discount_rate(purchases: DataFrame, n: int = 5) -> DataFrame:
    g = distinct_purchases(purchases).groupBy("item_purchased").agg(
        int_percent(F.count_if(is_yes("discount_applied")), F.count(F.lit(1))).alias("discount_rate")
    )
    return g.orderBy(F.col("discount_rate").desc(), "item_purchased").limit(n)


def loyalty_segments(purchases: DataFrame) -> DataFrame:
    p = previous_purchase_count()
    seg = F.when(p == 1, "new").when((p >= 2) & (p <= 10), "returning").otherwise("loyal")
    return distinct_purchases(purchases).groupBy(seg.alias("customer_segment")).agg(F.count(F.lit(1)).alias("customers"))


def top_items_per_category(purchases: DataFrame, n: int = 3) -> DataFrame:
    g = distinct_purchases(purchases).groupBy("category", "item_purchased").agg(F.count("customer_id").alias("total_orders"))
    w = Window.partitionBy("category").orderBy(F.col("total_orders").desc(), "item_purchased")
    r = g.withColumn("item_rank", F.row_number().over(w)).filter(F.col("item_rank") <= n)
    return r.select("item_rank", "category", "item_purchased", "total_orders")


def repeat_buyers(purchases: DataFrame, more_than: int = 5) -> DataFrame:
    d = distinct_purchases(purchases.filter(previous_purchase_count() > more_than))
    return d.groupBy("subscription_status").agg(F.count("customer_id").alias("repeat_buyers"))


def revenue_by_age(purchases: DataFrame) -> DataFrame:
    return (
        distinct_purchases(purchases)
        .groupBy("age")
        .agg(F.sum("purchase_amount_usd").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc())
    )


# ---------------------------------------------------------------- jobs

def _p(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shopper_purchases")


def shop_revenue_by_gender(spark, root):
    """Revenue per gender."""
    return revenue_by_gender(_p(spark, root))


def shop_discounted_big_spend(spark, root):
    """Discounted purchases at or above the mean amount."""
    return discounted_big_spend(_p(spark, root))


def shop_top_rated_items(spark, root):
    """Five items with the highest mean rating."""
    return top_rated_items(_p(spark, root))


def shop_shipping_comparison(spark, root):
    """Mean amount for Standard and Express shipping."""
    return shipping_comparison(_p(spark, root))


def shop_subscriber_spend(spark, root):
    """Purchases, mean and total spend per subscription status."""
    return subscriber_spend(_p(spark, root))


def shop_discount_rate(spark, root):
    """Five items with the highest whole-number discount percentage."""
    return discount_rate(_p(spark, root))


def shop_loyalty_segments(spark, root):
    """Records per new, returning and loyal segment."""
    return loyalty_segments(_p(spark, root))


def shop_top_items_per_category(spark, root):
    """Three most purchased items per category."""
    return top_items_per_category(_p(spark, root))


def shop_repeat_buyers(spark, root):
    """Records with more than five previous purchases per subscription status."""
    return repeat_buyers(_p(spark, root))


def shop_revenue_by_age(spark, root):
    """Revenue per exact age."""
    return revenue_by_age(_p(spark, root))


def shop_migrate_previous_purchases(spark, root, out_dir: str | None = None):
    """Retype previous_purchases to int; write the table and the rows whose text does not convert."""
    base = out_dir or fresh_output_path(spark, "shopper_purchases_retyped")
    converted, rejects = retype_column(_p(spark, root), "previous_purchases", parse_whole_number("previous_purchases"))
    converted.write.mode("errorifexists").parquet(f"{base}/table")
    rejects.write.mode("errorifexists").parquet(f"{base}/rejects")
    return spark.read.parquet(f"{base}/table")
