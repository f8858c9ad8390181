"""Retail chain reports over an order model: customer, orders, lineitem, part, supplier.

Net amount of an order line is quantity x the part's list price x (1 - discount).
Joins are inner unless stated; lines are aggregated to the coarsest key that the next
join needs before joining (lines -> orders -> customers), so each shuffle carries
partial sums instead of raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.maintenance.audit import count_foreign_key_orphans, count_key_violations
from ledgerline.operators.ranking import rank_by_value
from ledgerline.sources import read_table


def year_range(col: str, year: int):
    """Half-open range on a date or timestamp column; unlike ``year(c) = y`` it reaches the Parquet scan."""
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def top_customers_by_net_spend(customer: DataFrame, orders: DataFrame, lineitem: DataFrame, part: DataFrame, n: int = 3) -> DataFrame:
    lines = lineitem.select("l_orderkey", "l_partkey", "l_quantity", "l_discount")
    priced = lines.join(part.select(F.col("p_partkey").alias("l_partkey"), "p_retailprice"), "l_partkey")
    net = F.col("l_quantity") * F.col("p_retailprice") * (1 - F.col("l_discount"))
    per_order = priced.groupBy("l_orderkey").agg(F.sum(net).alias("_net"))
    per_customer = (
        per_order.join(orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey"), "l_orderkey")
        .groupBy("o_custkey")
        .agg(F.sum("_net").alias("net_spend"))
    )
    named = per_customer.join(customer.select(F.col("c_custkey").alias("o_custkey"), "c_name"), "o_custkey")
    return named.select(F.col("o_custkey").alias("c_custkey"), "c_name", "net_spend").orderBy(
        F.col("net_spend").desc(), F.col("c_custkey").asc()
    ).limit(n)


def parts_never_ordered(part: DataFrame, lineitem: DataFrame) -> DataFrame:
    ordered = lineitem.select(F.col("l_partkey").alias("p_partkey")).filter(F.col("p_partkey").isNotNull())
    return part.select("p_partkey", "p_name").join(ordered, "p_partkey", "left_anti")


def price_rank(part: DataFrame) -> DataFrame:
    """Rank of each part's price in its type, dearest first, and the dearest part of each brand.

    There are few types and brands, so neither is sorted in one task: ranks come from counts per
    price, and the dearest part from an aggregate. Parts without a price rank last.
    """
    parts = part.select("p_partkey", "p_type", "p_brand", "p_name", "p_retailprice")
    cheapness = F.coalesce(-F.col("p_retailprice"), F.lit(float("inf")))
    ranked = rank_by_value(parts.withColumn("_cheapness", cheapness), ["p_type"], "_cheapness", "price_rank")
    dearest = parts.groupBy("p_brand").agg(F.min(F.struct(cheapness, "p_partkey"))["p_partkey"].alias("_dearest")).select("_dearest")
    joined = ranked.join(dearest, F.col("p_partkey") == F.col("_dearest"), "left")
    return joined.select(*parts.columns, "price_rank", F.col("_dearest").isNotNull().alias("brand_dearest"))


def reconcile_customers(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer and every order, matched where they belong together, with what is missing on either side."""
    joined = customer.select("c_custkey", "c_name").join(
        orders.select("o_orderkey", "o_custkey"), F.col("c_custkey") == F.col("o_custkey"), "full"
    )
    status = F.when(F.col("c_custkey").isNull(), "order only").when(F.col("o_orderkey").isNull(), "customer only").otherwise("matched")
    return joined.select("c_custkey", "c_name", "o_orderkey", status.alias("match_status"))


def running_orders_in_year(orders: DataFrame, year: int) -> DataFrame:
    """Orders of the year with the count of that year's orders on or before their date.

    Counts per date are at most 366 rows (calendar-bounded), so the running count runs
    over them and joins back.
    """
    o = orders.filter(year_range("o_orderdate", year)).select("o_orderkey", "o_orderdate")
    daily = o.groupBy("o_orderdate").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("o_orderdate").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("o_orderdate", F.sum("_n").over(w).alias("orders_to_date"))
    return o.join(running, "o_orderdate").select("o_orderkey", "o_orderdate", "orders_to_date")


def above_average_and_large_types(part: DataFrame, min_parts: int = 10) -> DataFrame:
    avg = part.agg(F.avg("p_retailprice")).scalar()
    above = part.filter(F.col("p_retailprice") > avg).select(
        F.lit("above_avg_price").alias("grouping"),
        F.col("p_partkey").cast("long").alias("item_key"),
        F.col("p_name").alias("item"),
        F.col("p_retailprice").cast("double").alias("amount"),
    )
    large = part.groupBy("p_type").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > min_parts).select(
        F.lit("large_type").alias("grouping"),
        F.lit(None).cast("long").alias("item_key"),
        F.col("p_type").alias("item"),
        F.col("_n").cast("double").alias("amount"),
    )
    return above.unionByName(large)


def constraint_audit(customer: DataFrame, orders: DataFrame, lineitem: DataFrame, part: DataFrame, supplier: DataFrame) -> DataFrame:
    """One row per declared key or reference with the number of rows violating it."""
    checks = [
        count_key_violations(customer, ["c_custkey"], "customer_key"),
        count_key_violations(orders, ["o_orderkey"], "orders_key"),
        count_key_violations(part, ["p_partkey"], "part_key"),
        count_key_violations(supplier, ["s_suppkey"], "supplier_key"),
        count_key_violations(lineitem, ["l_orderkey", "l_linenumber"], "lineitem_key", nulls_violate=False),
        count_foreign_key_orphans(lineitem, "l_orderkey", orders, "o_orderkey", "lineitem_order"),
        count_foreign_key_orphans(lineitem, "l_partkey", part, "p_partkey", "lineitem_part"),
        count_foreign_key_orphans(lineitem, "l_suppkey", supplier, "s_suppkey", "lineitem_supplier"),
        count_foreign_key_orphans(orders, "o_custkey", customer, "c_custkey", "orders_customer"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- jobs

def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def retail_top_customers(spark, root):
    """Three customers with the highest net spend."""
    return top_customers_by_net_spend(_t(spark, root, "customer"), _t(spark, root, "orders"), _t(spark, root, "lineitem"), _t(spark, root, "part"))


def retail_never_ordered(spark, root):
    """Parts that appear on no order line."""
    return parts_never_ordered(_t(spark, root, "part"), _t(spark, root, "lineitem"))


def retail_price_rank(spark, root):
    """Price rank within type and the dearest part per brand."""
    return price_rank(_t(spark, root, "part"))


def retail_running_orders(spark, root, year: int = 1997):
    """Orders of a year with the running count of that year's orders."""
    return running_orders_in_year(_t(spark, root, "orders"), year)


def retail_above_avg_price(spark, root):
    """Parts above the mean price, and types with more than ten parts."""
    return above_average_and_large_types(_t(spark, root, "part"))


def retail_constraint_audit(spark, root):
    """Violations of the order model's keys and references."""
    return constraint_audit(*[_t(spark, root, n) for n in ["customer", "orders", "lineitem", "part", "supplier"]])


# ---------------------------------------------------------------- catalogue and order lookups

def price_list(part: DataFrame) -> DataFrame:
    """Product name and list price, dearest first."""
    return part.select("p_name", "p_retailprice").orderBy(F.col("p_retailprice").desc())


def product_brands(part: DataFrame) -> DataFrame:
    return part.select("p_partkey", "p_name", "p_brand")


def category_sizes(part: DataFrame) -> DataFrame:
    """Products per type; types without products are absent."""
    return part.groupBy("p_type").agg(F.count(F.lit(1)).alias("products"))


def customers_in_city(customer: DataFrame, nation: DataFrame, city: str) -> DataFrame:
    """Customers whose city (their nation's name) equals ``city`` ignoring case and trailing spaces."""
    from ledgerline.functions import fold

    n = nation.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("city"))
    return customer.select("c_custkey", "c_name", "c_nationkey").join(n, "c_nationkey").filter(
        fold("city") == city.rstrip().lower()
    ).select("c_custkey", "c_name", "city")


def order_net_revenue(lineitem: DataFrame, part: DataFrame, order_key: int) -> DataFrame:
    """Net revenue of one order: quantity x list price x (1 - discount) over its lines."""
    lines = lineitem.filter(F.col("l_orderkey") == order_key).select("l_orderkey", "l_partkey", "l_quantity", "l_discount")
    priced = lines.join(part.select(F.col("p_partkey").alias("l_partkey"), "p_retailprice"), "l_partkey")
    return priced.groupBy("l_orderkey").agg(
        F.sum(F.col("l_quantity") * F.col("p_retailprice") * (1 - F.col("l_discount"))).alias("net_revenue")
    )


def retail_price_list(spark, root):
    """Parts by list price, dearest first."""
    return price_list(_t(spark, root, "part"))


def retail_product_brands(spark, root):
    """Each part with its brand."""
    return product_brands(_t(spark, root, "part"))


def retail_category_sizes(spark, root):
    """Number of parts per type."""
    return category_sizes(_t(spark, root, "part"))


def retail_customers_in_city(spark, root, city: str = "nation_3"):
    """Customers of one city, compared ignoring case."""
    return customers_in_city(_t(spark, root, "customer"), _t(spark, root, "nation"), city)


def retail_order_revenue(spark, root, order_key: int = 1):
    """Net revenue of one order."""
    return order_net_revenue(_t(spark, root, "lineitem"), _t(spark, root, "part"), order_key)


def order_customers(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Each order with its customer's name; orders of unknown customers drop."""
    c = customer.select(F.col("c_custkey").alias("o_custkey"), "c_name")
    return orders.select("o_orderkey", "o_custkey").join(c, "o_custkey").select("o_orderkey", "o_custkey", "c_name")


def retail_order_customers(spark, root):
    """Order key with the name of the customer who placed it."""
    return order_customers(_t(spark, root, "orders"), _t(spark, root, "customer"))


def retail_reconcile_customers(spark, root):
    """Customers matched with orders, and those without a counterpart."""
    return reconcile_customers(read_table(spark, root, "customer"), read_table(spark, root, "orders"))
