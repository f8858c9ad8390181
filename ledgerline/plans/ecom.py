"""E-commerce reports over customer, orders, lineitem, part and nation.

"Sales" is the sum of ``l_extendedprice`` with no quantity factor. A customer's city
is the name of their nation. Payments are any DataFrame with a customer, a payment
time and a value; ``payment_moving_average`` and ``cumulative_monthly_payments``
take such a DataFrame, however it was produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import add_months_keep_time
from ledgerline.operators.ranking import rank_by_value, top_n_per_group
from ledgerline.operators.sequence import period_change, rolling
from ledgerline.plans.retail import year_range
from ledgerline.session import checkpoint_dir
from ledgerline.sources import read_table


def category_share(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Each part type's percentage of all line sales, to 2 decimals (halves away from zero)."""
    total = lineitem.agg(F.sum("l_extendedprice")).scalar()
    per_type = (
        lineitem.select("l_partkey", "l_extendedprice")
        .join(part.select(F.col("p_partkey").alias("l_partkey"), "p_type"), "l_partkey")
        .groupBy("p_type")
        .agg(F.sum("l_extendedprice").alias("_sales"))
    )
    pct = F.round(F.try_divide(100 * F.col("_sales"), total), 2)
    return per_type.select("p_type", pct.alias("sales_pct")).orderBy(F.col("sales_pct").desc())


def basket_size_by_city(customer: DataFrame, orders: DataFrame, lineitem: DataFrame, nation: DataFrame) -> DataFrame:
    """Truncated mean of lines per order per customer city (orders without lines left out)."""
    lines = lineitem.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("_lines"))
    o = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey").join(lines, "l_orderkey")
    c = customer.select(F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").alias("n_nationkey"))
    n = nation.select("n_nationkey", F.col("n_name").alias("city"))
    g = o.join(c, "o_custkey").join(n, "n_nationkey").groupBy("city").agg(
        F.sum("_lines").alias("_sum"), F.count(F.lit(1)).alias("_orders")
    )
    return g.select("city", F.call_function("div", F.col("_sum"), F.col("_orders")).cast("long").alias("avg_lines")).orderBy(
        F.col("avg_lines").desc()
    )


def seller_revenue(lineitem: DataFrame) -> DataFrame:
    return lineitem.groupBy("l_suppkey").agg(F.sum("l_extendedprice").alias("sales")).orderBy(F.col("sales").desc())


def monthly_orders(orders: DataFrame, year: int) -> DataFrame:
    return (
        orders.filter(year_range("o_orderdate", year))
        .groupBy(F.month("o_orderdate").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def payment_moving_average(
    payments: DataFrame,
    customer: str,
    paid_at: str,
    value: str,
    tie_break: Sequence[str],
    preceding: int = 3,
    strategy: str = "split",
) -> DataFrame:
    """Mean of each customer's payment and up to ``preceding`` payments before it.

    Payments order by time, then ``tie_break``; rows equal in all of them are
    interchangeable. A customer with a very large share of payments is split by
    position (see ``operators.sequence.rolling``), not sorted in one task.
    """
    order = [F.col(paid_at).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    out = rolling(payments, [customer], order, preceding, {"moving_avg": lambda w: F.avg(value).over(w)}, strategy=strategy)
    return out.select(F.col(customer).alias("customer_id"), F.col(paid_at).alias("paid_at"), F.col(value).alias("payment_value"), "moving_avg")


def cumulative_monthly_payments(payments: DataFrame, paid_at: str, value: str) -> DataFrame:
    """Monthly totals rounded to cents with a running total that never resets (months are few).

    Payments without a date form one (NULL, NULL) month, which sorts first.
    """
    m = payments.groupBy(F.year(paid_at).alias("year"), F.month(paid_at).alias("month")).agg(
        F.round(F.sum(value), 2).alias("monthly_payments")
    )
    w = Window.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return m.withColumn("cumulative_payments", F.sum("monthly_payments").over(w))


def yearly_growth(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    per_order = lineitem.groupBy("l_orderkey").agg(F.sum("l_extendedprice").alias("_s"))
    y = (
        per_order.join(orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate"), "l_orderkey")
        .groupBy(F.year("o_orderdate").alias("year"))
        .agg(F.sum("_s").alias("total_sales"))
    )
    # A NULL year (orders without a date) is no year: it neither precedes nor follows one.
    y = y.withColumn("_undated", F.col("year").isNull())
    y = period_change(y, ["_undated"], [F.col("year").asc()], "total_sales", 1, "_prev")
    growth = F.when(F.col("_prev") != 0, (F.col("total_sales") - F.col("_prev")) / F.col("_prev") * 100)
    return y.select("year", "total_sales", growth.alias("yoy_growth_rate"))


def retention_rate(
    orders: DataFrame, months: int = 6, customer: str = "o_custkey", time: str = "o_orderdate", strategy: str = "split"
) -> DataFrame:
    """Percentage of ordering customers with two orders t1 < t2 <= t1 + ``months``.

    Some qualifying pair exists exactly when some order time's previous *distinct*
    time lies within the period before it, so a one-row frame over distinct
    (customer, time) replaces the quadratic self-join. The frame runs through
    ``operators.sequence.rolling``, so a customer with a huge share of orders is split.
    """
    o = orders.select(customer, time).filter(F.col(customer).isNotNull() & F.col(time).isNotNull()).distinct()
    prev = rolling(
        o, [customer], [F.col(time).asc()], 1, {"_prev": lambda w: F.first(time).over(w.rowsBetween(-1, -1))},
        strategy=strategy,
    )
    hit = F.col("_prev").isNotNull() & (F.col(time) <= add_months_keep_time(F.col("_prev").cast("timestamp_ntz"), months))
    per_customer = prev.groupBy(customer).agg(F.max(F.when(hit, 1).otherwise(0)).alias("_retained"))
    return per_customer.agg(
        F.try_divide(100.0 * F.sum("_retained"), F.count(F.lit(1)).cast("double")).alias("retention_rate")
    )


def customer_scores(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Recency, frequency and money scores from 1 to 5 per ordering customer.

    A score is 1 plus the fifths of all customers that lie strictly below, so equal values score
    alike. Each ranking orders all customers, hence ``rank_by_value`` and not one table-wide window.
    """
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate").dropna(subset=["o_custkey", "o_orderdate"]).distinct()
    spent = lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.sum("l_extendedprice").alias("_spent"))
    checkpoint_dir(orders.sparkSession)
    customers = o.join(spent, "o_orderkey", "left").groupBy(F.col("o_custkey").alias("customer_id")).agg(
        F.max("o_orderdate").alias("last_order"),
        F.count("*").alias("order_count"),
        F.round(F.coalesce(F.sum("_spent"), F.lit(0)).cast("double"), 2).alias("spend"),
    ).checkpoint()
    total = customers.count()
    scored = customers
    for value, score in [("last_order", "recency_score"), ("order_count", "frequency_score"), ("spend", "monetary_score")]:
        ranked = rank_by_value(scored, [], value, "_rank")
        scored = ranked.withColumn(score, (1 + F.floor(5 * (F.col("_rank") - 1) / F.lit(total))).cast("int")).drop("_rank")
    return scored


def top_customers_by_year(orders: DataFrame, lineitem: DataFrame, n: int = 3) -> DataFrame:
    per_order = lineitem.groupBy("l_orderkey").agg(F.sum("l_extendedprice").alias("_s"))
    spend = (
        per_order.join(orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderdate"), "l_orderkey")
        .groupBy(F.year("o_orderdate").alias("year"), "o_custkey")
        .agg(F.sum("_s").alias("total_spent"))
    )
    return top_n_per_group(spend, ["year"], [F.col("total_spent").desc()], n, "rank_num", ties=True).select(
        "year", "o_custkey", "total_spent", F.col("rank_num").cast("int")
    )


# ---------------------------------------------------------------- jobs

def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def ecom_category_share(spark, root):
    """Each part type's share of all line sales."""
    return category_share(_t(spark, root, "lineitem"), _t(spark, root, "part"))


def ecom_basket_size_by_city(spark, root):
    """Truncated mean lines per order per customer city."""
    return basket_size_by_city(_t(spark, root, "customer"), _t(spark, root, "orders"), _t(spark, root, "lineitem"), _t(spark, root, "nation"))


def ecom_seller_revenue(spark, root):
    """Sales per seller."""
    return seller_revenue(_t(spark, root, "lineitem"))


def ecom_monthly_orders(spark, root, year: int = 1997):
    """Orders per month of a year."""
    return monthly_orders(_t(spark, root, "orders"), year)


def ecom_yoy_growth(spark, root):
    """Yearly sales and growth over the previous year present."""
    return yearly_growth(_t(spark, root, "orders"), _t(spark, root, "lineitem"))


def ecom_retention(spark, root):
    """Share of customers who ordered again within six months."""
    return retention_rate(_t(spark, root, "orders"))


def ecom_top_customers_by_year(spark, root):
    """Three biggest spenders of each year, ties kept."""
    return top_customers_by_year(_t(spark, root, "orders"), _t(spark, root, "lineitem"))


def customers_by_region(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Customers per region (the state level of the address) and per (region, nation)."""
    n = nation.select(F.col("n_nationkey").alias("c_nationkey"), "n_name", "n_regionkey")
    r = region.select(F.col("r_regionkey").alias("n_regionkey"), "r_name")
    c = customer.select("c_custkey", "c_nationkey").join(n, "c_nationkey").join(r, "n_regionkey")
    by_region = c.groupBy("r_name").agg(F.count(F.lit(1)).alias("customers")).select(
        F.lit("region").alias("grouping"), "r_name", F.lit(None).cast("string").alias("n_name"), "customers"
    )
    by_nation = c.groupBy("r_name", "n_name").agg(F.count(F.lit(1)).alias("customers")).select(
        F.lit("region_nation").alias("grouping"), "r_name", "n_name", "customers"
    )
    return by_region.unionByName(by_nation)


def price_and_volume(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Per part type: mean line price and number of lines, most lines first."""
    j = lineitem.select("l_partkey", "l_extendedprice").join(part.select(F.col("p_partkey").alias("l_partkey"), "p_type"), "l_partkey")
    g = j.groupBy("p_type").agg(F.avg("l_extendedprice").alias("avg_price"), F.count(F.lit(1)).alias("lines"))
    return g.orderBy(F.col("lines").desc())


def ecom_customers_by_region(spark, root):
    """Customer counts per region and per region and nation."""
    return customers_by_region(_t(spark, root, "customer"), _t(spark, root, "nation"), _t(spark, root, "region"))


def ecom_price_and_volume(spark, root):
    """Mean line price and line count per part type."""
    return price_and_volume(_t(spark, root, "lineitem"), _t(spark, root, "part"))


def customer_cities(customer: DataFrame, nation: DataFrame) -> DataFrame:
    n = nation.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("city"))
    return customer.select("c_nationkey").join(n, "c_nationkey").select("city").distinct()


def orders_in_year(orders: DataFrame, year: int) -> DataFrame:
    return orders.filter(year_range("o_orderdate", year)).agg(F.count(F.lit(1)).alias("orders"))


def category_sales(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    j = lineitem.select("l_partkey", "l_extendedprice").join(part.select(F.col("p_partkey").alias("l_partkey"), "p_type"), "l_partkey")
    return j.groupBy("p_type").agg(F.sum("l_extendedprice").alias("sales"))


def ecom_cities(spark, root):
    """Distinct customer cities."""
    return customer_cities(_t(spark, root, "customer"), _t(spark, root, "nation"))


def ecom_orders_in_year(spark, root, year: int = 1997):
    """Number of orders placed in a year."""
    return orders_in_year(_t(spark, root, "orders"), year)


def ecom_category_sales(spark, root):
    """Line sales per part type."""
    return category_sales(_t(spark, root, "lineitem"), _t(spark, root, "part"))


def customers_by_city(customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Customers per nation name, the city level of an address; unknown nations form one NULL city."""
    cities = nation.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("city"))
    return customer.join(cities, "c_nationkey", "left").groupBy("city").agg(F.count("*").alias("customer_count"))


def cohort_retention(orders: DataFrame, months: int = 6) -> DataFrame:
    """Per month of first purchase: customers, and those who ordered again within ``months`` of that purchase."""
    o = orders.select(F.col("o_custkey").alias("customer"), F.col("o_orderdate").cast("timestamp_ntz").alias("time")).dropna().distinct()
    first = o.groupBy("customer").agg(F.min("time").alias("first"))
    again = (F.col("time") > F.col("first")) & (F.col("time") <= add_months_keep_time(F.col("first"), months))
    customers = o.join(first, "customer").groupBy("customer").agg(F.min("first").alias("first"), F.max(again.cast("int")).alias("again"))
    counted = customers.groupBy(F.trunc("first", "month").alias("cohort_month")).agg(
        F.count("*").alias("customers"), F.sum("again").cast("long").alias("retained")
    )
    return counted.withColumn("retention_rate", 100.0 * F.col("retained") / F.col("customers"))


def ecom_customers_by_city(spark, root):
    """Number of customers in each city."""
    return customers_by_city(read_table(spark, root, "customer"), read_table(spark, root, "nation"))


def ecom_cohort_retention(spark, root):
    """Customers of each cohort who ordered again within six months of their first purchase."""
    return cohort_retention(read_table(spark, root, "orders"))


def ecom_customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they bought."""
    return customer_scores(read_table(spark, root, "orders"), read_table(spark, root, "lineitem"))


SUBTOTALS = {
    "all": [],
    "region": ["region"],
    "nation": ["region", "nation"],
    "year": ["year"],
    "region_year": ["region", "year"],
    "nation_year": ["region", "nation", "year"],
}


def sales_subtotals(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Sales and different customers at every level of ``SUBTOTALS``.

    Sales without a known order, customer or place count under NULL. Lines are summed by order and
    then by customer and year before they are repeated for the levels.
    """
    places = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left").select("n_nationkey", F.col("n_name").alias("nation"), F.col("r_name").alias("region"))
    per_order = lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.sum("l_extendedprice").alias("sales"))
    bought = per_order.join(orders.select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("year")), "o_orderkey", "left")
    by_customer = bought.groupBy("o_custkey", "year").agg(F.sum("sales").alias("sales"))
    placed = by_customer.join(customer.select(F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").alias("n_nationkey")), "o_custkey", "left").join(places, "n_nationkey", "left")

    columns = ["region", "nation", "year"]
    numbers = {name: sum(2 ** (2 - i) for i, c in enumerate(columns) if c not in used) for name, used in SUBTOTALS.items()}
    level = F.coalesce(*(F.when(F.col("_level") == number, name) for name, number in numbers.items()))
    summed = placed.groupingSets([[F.col(c) for c in used] for used in SUBTOTALS.values()], *columns).agg(
        F.grouping_id().alias("_level"), F.sum("sales").alias("sales"), F.count_distinct("o_custkey").alias("customers")
    )
    return summed.select(level.alias("level"), *columns, "sales", "customers")


def ecom_sales_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Sales and customers by region, nation and year, with subtotals and a grand total."""
    return sales_subtotals(*(read_table(spark, root, name) for name in ("lineitem", "orders", "customer", "nation", "region")))
