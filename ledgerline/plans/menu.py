"""Restaurant reports over pizza_orders, pizza_order_lines, pizza_menu and pizza_types.

Revenue of a line is quantity x the menu price of its item; lines naming an item
that is not on the menu drop out of revenue. The menu and type tables are fixed in
size (about a hundred rows), so Spark broadcasts them by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import hour_of_24
from ledgerline.operators.ranking import top_n_per_group
from ledgerline.sources import read_table


def _priced(lines: DataFrame, menu: DataFrame) -> DataFrame:
    m = menu.select("pizza_id", "pizza_type_id", "size", "price")
    return lines.join(m, "pizza_id").withColumn("_revenue", F.col("quantity") * F.col("price"))


def _typed(lines: DataFrame, menu: DataFrame, types: DataFrame) -> DataFrame:
    t = types.select("pizza_type_id", "name", "category")
    return _priced(lines, menu).join(t, "pizza_type_id")


def sales_summary(orders: DataFrame, lines: DataFrame, menu: DataFrame, types: DataFrame) -> DataFrame:
    """One row of scalar subqueries: order count, revenue and the dearest item."""
    n_orders = orders.agg(F.count(F.lit(1))).scalar()
    revenue = _priced(lines, menu).agg(F.round(F.sum("_revenue"), 3).cast("decimal(31,3)")).scalar()
    dearest = (
        menu.join(types.select("pizza_type_id", "name"), "pizza_type_id", "left")
        .agg(F.min(F.struct(-F.col("price"), F.col("pizza_id"), F.col("name"), F.col("price"))))
        .scalar()
    )
    return orders.sparkSession.range(1).select(
        n_orders.alias("total_orders"),
        revenue.alias("total_revenue"),
        dearest["name"].alias("dearest_name"),
        dearest["price"].alias("dearest_price"),
    )


def size_popularity(lines: DataFrame, menu: DataFrame) -> DataFrame:
    by_size = _priced(lines, menu).groupBy(F.col("size").alias("group_value")).agg(F.count(F.lit(1)).alias("lines"))
    by_qty = lines.groupBy(F.col("quantity").cast("string").alias("group_value")).agg(F.count(F.lit(1)).alias("lines"))
    return (
        by_size.select(F.lit("size").alias("grouping"), "group_value", "lines")
        .unionByName(by_qty.select(F.lit("quantity").alias("grouping"), "group_value", "lines"))
        .orderBy("grouping", F.col("lines").desc())
    )


def top_types_by_units(lines: DataFrame, menu: DataFrame, types: DataFrame, n: int = 5) -> DataFrame:
    g = _typed(lines, menu, types).groupBy("name").agg(F.sum("quantity").cast("long").alias("units"))
    return g.orderBy(F.col("units").desc(), "name").limit(n)


def category_units(lines: DataFrame, menu: DataFrame, types: DataFrame) -> DataFrame:
    g = _typed(lines, menu, types).groupBy("category").agg(F.sum("quantity").cast("long").alias("units"))
    return g.orderBy(F.col("units").desc())


def orders_by_hour(orders: DataFrame) -> DataFrame:
    return orders.groupBy(hour_of_24("order_time").alias("hour")).agg(F.count(F.lit(1)).alias("orders"))


def average_daily_units(orders: DataFrame, lines: DataFrame) -> DataFrame:
    per_order = lines.groupBy("order_id").agg(F.sum("quantity").alias("_q"))
    daily = per_order.join(orders.select("order_id", "order_date"), "order_id").groupBy("order_date").agg(F.sum("_q").alias("_u"))
    return daily.agg(F.avg("_u").cast("double").alias("avg_daily_units"))


def top_types_by_revenue(lines: DataFrame, menu: DataFrame, types: DataFrame, n: int = 5) -> DataFrame:
    g = _typed(lines, menu, types).groupBy("name").agg(F.sum("_revenue").cast("decimal(31,2)").alias("revenue"))
    return g.orderBy(F.col("revenue").desc(), "name").limit(n)


def category_revenue_share(lines: DataFrame, menu: DataFrame, types: DataFrame) -> DataFrame:
    total = _priced(lines, menu).agg(F.sum("_revenue").cast("double")).scalar()
    per_cat = _typed(lines, menu, types).groupBy("category").agg(F.sum("_revenue").alias("_rev"))
    pct = (F.col("_rev").cast("double") * 100 / total).alias("revenue_pct")
    return per_cat.select("category", pct).orderBy(F.col("revenue_pct").desc())


def cumulative_revenue(orders: DataFrame, lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Daily revenue (one row per date, calendar-bounded) with its running total."""
    per_order = _priced(lines, menu).groupBy("order_id").agg(F.sum("_revenue").alias("_r"))
    daily = per_order.join(orders.select("order_id", "order_date"), "order_id").groupBy("order_date").agg(F.sum("_r").alias("_d"))
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("order_date", F.sum("_d").over(w).cast("decimal(38,2)").alias("cumulative_revenue"))


def top_types_per_category(lines: DataFrame, menu: DataFrame, types: DataFrame, n: int = 3) -> DataFrame:
    g = _typed(lines, menu, types).groupBy("category", "name").agg(F.sum("_revenue").cast("decimal(31,2)").alias("revenue"))
    r = top_n_per_group(g, ["category"], [F.col("revenue").desc()], n, "revenue_rank", ties=True)
    return r.select("category", "name", "revenue", F.col("revenue_rank").cast("int"))


# ---------------------------------------------------------------- jobs

def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _lmt(spark, root):
    return _t(spark, root, "pizza_order_lines"), _t(spark, root, "pizza_menu"), _t(spark, root, "pizza_types")


def menu_sales_summary(spark, root):
    """Orders, revenue and the dearest menu item."""
    return sales_summary(_t(spark, root, "pizza_orders"), *_lmt(spark, root))


def menu_size_popularity(spark, root):
    """Order lines per size and per ordered quantity."""
    return size_popularity(_t(spark, root, "pizza_order_lines"), _t(spark, root, "pizza_menu"))


def menu_top_by_units(spark, root):
    """Five pizza types with the most units."""
    return top_types_by_units(*_lmt(spark, root))


def menu_category_units(spark, root):
    """Units per category."""
    return category_units(*_lmt(spark, root))


def menu_orders_by_hour(spark, root):
    """Orders per hour of day."""
    return orders_by_hour(_t(spark, root, "pizza_orders"))


def menu_avg_daily_units(spark, root):
    """Mean pizzas per day with sales."""
    return average_daily_units(_t(spark, root, "pizza_orders"), _t(spark, root, "pizza_order_lines"))


def menu_top_by_revenue(spark, root):
    """Five pizza types with the highest revenue."""
    return top_types_by_revenue(*_lmt(spark, root))


def menu_category_share(spark, root):
    """Each category's share of revenue."""
    return category_revenue_share(*_lmt(spark, root))


def menu_cumulative_revenue(spark, root):
    """Running revenue by order date."""
    return cumulative_revenue(_t(spark, root, "pizza_orders"), _t(spark, root, "pizza_order_lines"), _t(spark, root, "pizza_menu"))


def menu_top_per_category(spark, root):
    """Top three types by revenue per category, ties kept."""
    return top_types_per_category(*_lmt(spark, root))


def types_per_category(types: DataFrame) -> DataFrame:
    return types.groupBy("category").agg(F.count("name").alias("pizza_types"))


def menu_types_per_category(spark, root):
    """Number of named pizza types per category."""
    return types_per_category(_t(spark, root, "pizza_types"))


def order_tickets(orders: DataFrame, lines: DataFrame, menu: DataFrame, types: DataFrame) -> DataFrame:
    """One line of text per order with its items in the order they were taken, and the total."""
    sold = _typed(lines, menu, types)
    item = F.concat(F.col("quantity").cast("string"), F.lit(" x "), "name", F.lit(" ("), "size", F.lit(")"))
    tickets = sold.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("order_details_id", item.alias("item")))).alias("_items"),
        F.sum("_revenue").cast("decimal(20,2)").alias("total"),
    )
    return tickets.join(orders, "order_id").select("order_id", "order_date", F.array_join("_items.item", "; ").alias("items"), "total")


def bought_together(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of types in the same order, with how much more often they meet than by chance.

    An order holds each type once, so its pairs are bounded by the menu.
    """
    baskets = _priced(lines, menu).groupBy("order_id").agg(F.array_sort(F.collect_set("pizza_type_id")).alias("types"))
    counts = baskets.select(F.explode("types").alias("type")).groupBy("type").agg(F.count("*").alias("n"))
    total = baskets.agg(F.count("*")).scalar()
    pair = F.flatten(
        F.transform("types", lambda a: F.transform(F.filter("types", lambda b: b > a), lambda b: F.struct(a.alias("type_a"), b.alias("type_b"))))
    )
    pairs = baskets.select(F.explode(pair).alias("pair")).groupBy("pair.type_a", "pair.type_b").agg(F.count("*").alias("orders_together"))
    of = lambda side: counts.select(F.col("type").alias(f"type_{side}"), F.col("n").cast("double").alias(f"n_{side}"))
    lift = F.col("orders_together") * total / (F.col("n_a") * F.col("n_b"))
    return pairs.join(of("a"), "type_a").join(of("b"), "type_b").select("type_a", "type_b", "orders_together", lift.alias("lift"))


def ingredient_demand(orders: DataFrame, lines: DataFrame, menu: DataFrame, types: DataFrame) -> DataFrame:
    """Pizzas sold per month that need each ingredient."""
    named = F.explode(F.split(F.lower("ingredients"), ","))
    needs = types.select("pizza_type_id", named.alias("ingredient"))
    needs = needs.withColumn("ingredient", F.regexp_replace("ingredient", r"^\s+|\s+$", "")).filter("ingredient <> ''").distinct()
    sold = _priced(lines, menu).join(orders, "order_id").groupBy(F.trunc("order_date", "month").alias("month"), "pizza_type_id")
    return sold.agg(F.sum("quantity").alias("_n")).join(needs, "pizza_type_id").groupBy("month", "ingredient").agg(F.sum("_n").alias("pizzas"))


def menu_order_tickets(spark, root):
    """Readable ticket and total of every order."""
    return order_tickets(*(read_table(spark, root, t) for t in ("pizza_orders", "pizza_order_lines", "pizza_menu", "pizza_types")))


def menu_bought_together(spark, root):
    """Pairs of pizza types ordered together."""
    return bought_together(read_table(spark, root, "pizza_order_lines"), read_table(spark, root, "pizza_menu"))


def menu_ingredient_demand(spark, root):
    """Monthly demand for each ingredient."""
    return ingredient_demand(*(read_table(spark, root, t) for t in ("pizza_orders", "pizza_order_lines", "pizza_menu", "pizza_types")))
