"""Reports on a retail chain: its stores, staff, stock, orders and their payments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import fold
from ledgerline.maintenance.changes import consecutive_ids, key_change_outcomes, rekey
from ledgerline.operators.graph import reachable_pairs
from ledgerline.session import checkpoint_dir, fresh_output_path
from ledgerline.sources import read_table
from ledgerline.sources.versions import newest_pointer, publish, read_current

PENDING, COMPLETED = 1, 4

# Declared rules of the store tables: columns that must be filled, and the most characters a text may have.
REQUIRED = {
    "stores": ["store_name"],
    "store_staff": ["first_name", "last_name", "email", "active", "store_id"],
    "store_orders": ["order_status", "order_date", "required_date", "store_id", "staff_id"],
}
MAX_LENGTH = {
    "stores": {"store_name": 255, "email": 255, "street": 255, "city": 255, "phone": 25, "state": 10, "zip_code": 5},
    "store_staff": {"first_name": 50, "last_name": 50, "email": 255, "phone": 25},
    "store_orders": {},
}
UNIQUE_TEXT = {"stores": [], "store_staff": ["email"], "store_orders": []}


def status_counts(orders: DataFrame) -> DataFrame:
    status = F.col("order_status")
    return orders.groupBy("store_id").agg(
        F.count_if(status == PENDING).alias("pending_orders"), F.count_if(status == COMPLETED).alias("completed_orders")
    )


def staff_managers(staff: DataFrame) -> DataFrame:
    """Each staff member with the first name of their manager, NULL if they have none or it is nobody's id."""
    managers = staff.select(F.col("staff_id").alias("manager_id"), F.col("first_name").alias("manager_name"))
    return staff.join(managers, "manager_id", "left").select("staff_id", F.col("first_name").alias("staff_name"), "manager_name")


def store_stock(stores: DataFrame, stocks: DataFrame) -> DataFrame:
    totals = stocks.groupBy("store_id").agg(F.sum("quantity").alias("total_stock"))
    return totals.join(stores, "store_id").select("store_id", "store_name", "total_stock")


def installment_share(orders: DataFrame) -> DataFrame:
    """Percentage of payments made in more than one instalment; empty payment lists count nothing."""
    payments = orders.select(F.explode("payments").alias("payment"))
    several = F.count_if(F.col("payment.payment_installments") > 1)
    return payments.agg(F.try_divide(100.0 * several, F.count("*")).alias("installment_pct"))


def installment_range(orders: DataFrame) -> DataFrame:
    """The smallest and largest number of instalments of any payment."""
    installments = orders.select(F.explode("payments.payment_installments").alias("n"))
    return installments.agg(F.min("n").alias("min_installments"), F.max("n").alias("max_installments"))


def store_states(stores: DataFrame) -> DataFrame:
    """The states with a store; spellings that differ in case or trailing spaces are one state."""
    return stores.groupBy(fold("state").alias("_state")).agg(F.min("state").alias("state")).select("state")


def team_workload(staff: DataFrame, orders: DataFrame) -> DataFrame:
    """Size and orders of everybody's team: all people below them, through any number of levels.

    Nobody is in their own team, also where manager links form a circle.
    """
    people = staff.select("staff_id").distinct()
    handled = orders.groupBy("staff_id").agg(F.count("*").alias("own_orders"))
    handled = people.join(handled, "staff_id", "left").fillna(0, ["own_orders"])
    below = reachable_pairs(staff, "manager_id", "staff_id").filter("manager_id != staff_id")
    teams = below.join(handled, "staff_id").groupBy(F.col("manager_id").alias("staff_id")).agg(
        F.count("*").alias("team_size"), F.sum("own_orders").alias("team_orders")
    )
    own = staff.select("staff_id").join(handled, "staff_id", "left")
    return own.join(teams, "staff_id", "left").fillna(0).select("staff_id", "team_size", "own_orders", "team_orders")


def closable_stores(requested: DataFrame, staff: DataFrame, orders: DataFrame) -> DataFrame:
    """The requested stores with ``closes``: whether the store can close without leaving dangling staff references.

    A store stays open while a person working there manages staff, or handles orders, of a store
    that stays open. Each store kept can keep others, so the search goes on until none is added.
    Its tables hold pairs of stores, not rows of staff or orders.
    """
    checkpoint_dir(staff.sparkSession)
    home = staff.select(F.col("staff_id").alias("_person"), F.col("store_id").alias("_home")).dropna()
    uses = staff.select(F.col("manager_id").alias("_person"), F.col("store_id").alias("_user")).unionByName(
        orders.select(F.col("staff_id").alias("_person"), F.col("store_id").alias("_user"))
    )
    asked = requested.select("store_id").distinct()
    needs = uses.distinct().join(home, "_person").select("_home", "_user").distinct()
    needs = needs.join(asked.withColumnRenamed("store_id", "_home"), "_home", "left_semi").checkpoint()
    kept = needs.join(asked.withColumnRenamed("store_id", "_user"), "_user", "left_anti").select("_home").distinct().checkpoint()
    newest = kept
    while not newest.isEmpty():
        reached = needs.join(newest.withColumnRenamed("_home", "_user"), "_user", "left_semi").select("_home").distinct()
        newest = reached.join(kept, "_home", "left_anti").checkpoint()
        kept = kept.unionByName(newest).checkpoint()
    stays = kept.select(F.col("_home").alias("store_id"), F.lit(False).alias("closes"))
    return asked.join(stays, "store_id", "left").fillna(True, ["closes"])


def close_stores(requested: DataFrame, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Close the requested stores that can close, with all their rows in ``tables``.

    ``tables`` holds stores, store_staff, store_stocks and store_orders; the surviving rows go to
    new tables of these names under ``path``. Returns the outcome and former row counts per request.
    """
    outcome = closable_stores(requested, tables["store_staff"], tables["store_orders"]).checkpoint()
    closed = outcome.filter("closes").select("store_id")
    for name, table in tables.items():
        table.join(closed, "store_id", "left_anti").select(table.columns).write.mode("errorifexists").parquet(f"{path}/{name}")
    report = outcome.select("store_id", F.when(F.col("closes"), "closed").otherwise("kept").alias("outcome"))
    for name, count in [("store_staff", "staff_rows"), ("store_stocks", "stock_rows"), ("store_orders", "order_rows")]:
        report = report.join(tables[name].groupBy("store_id").agg(F.count("*").alias(count)), "store_id", "left")
    return report.fillna(0)


def new_ids(table: DataFrame, key: str, last: int) -> DataFrame:
    """Old and new id (``old`` and ``new``) of every row, the new ones following ``last`` in order of the old ones."""
    return consecutive_ids(table.select(F.col(key).alias("old")), "old", "new", start=last + 1)


def with_new_id(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Replace the ids in ``column``; ids without a new one become NULL."""
    found = table.join(ids.select(F.col("old").alias(column), F.col("new").alias("_new")), column, "left")
    return found.select(*[F.col("_new").alias(c) if c == column else F.col(c) for c in table.columns])


def import_chain(existing: dict[str, DataFrame], chain: dict[str, DataFrame], path: str) -> DataFrame:
    """Take over another chain's stores, staff, stock and orders beside the existing ones, under new ids.

    New ids continue the highest of their table, or the last one an earlier import to ``path`` gave, without gaps. All references
    between imported rows follow. Rows whose store is not imported, and orders whose staff member is
    not, are set apart with the reason and use up no id; managers who are not imported become NULL.

    Under ``path`` the combined tables, ``<name>_set_apart`` and ``last_ids`` are replaced together, so a run that
    stops gives no ids away. Returns old_order_id, order_id, store_id and staff_id of each imported order.
    """
    spark = existing["stores"].sparkSession
    given = {}
    if newest_pointer(spark, path):
        given = {r.table_name: r.last_id for r in read_current(spark, path, "last_ids").collect()}
    keys = {"stores": "store_id", "store_staff": "staff_id", "store_orders": "order_id"}
    last = {name: max(existing[name].agg(F.max(key)).first()[0] or 0, given.get(name, 0)) for name, key in keys.items()}

    def apart(name: str, column: str, ids: DataFrame, reason: str) -> tuple[DataFrame, DataFrame]:
        known = F.col("_known").isNotNull()
        marked = chain[name].join(ids.select(F.col("old").alias(column), F.lit(True).alias("_known")), column, "left")
        return marked.filter(known).select(chain[name].columns), marked.filter(~known).select(*chain[name].columns, F.lit(reason).alias("reason"))

    stores = new_ids(chain["stores"], "store_id", last["stores"])
    staff, other_staff = apart("store_staff", "store_id", stores, "unknown store")
    people = new_ids(staff, "staff_id", last["store_staff"])
    stocks, other_stocks = apart("store_stocks", "store_id", stores, "unknown store")
    in_stores, homeless = apart("store_orders", "store_id", stores, "unknown store")
    handled = in_stores.join(people.select(F.col("old").alias("staff_id")), "staff_id", "left_semi").select(in_stores.columns)
    unhandled = in_stores.join(people.select(F.col("old").alias("staff_id")), "staff_id", "left_anti").select(*in_stores.columns, F.lit("unknown staff member").alias("reason"))
    orders = new_ids(handled, "order_id", last["store_orders"])

    moved = {
        "stores": with_new_id(chain["stores"], "store_id", stores),
        "store_staff": with_new_id(with_new_id(with_new_id(staff, "staff_id", people), "manager_id", people), "store_id", stores),
        "store_stocks": with_new_id(stocks, "store_id", stores),
        "store_orders": with_new_id(with_new_id(with_new_id(handled, "order_id", orders), "store_id", stores), "staff_id", people),
    }
    ends = [(name, last[name] + ids.count()) for name, ids in (("stores", stores), ("store_staff", people), ("store_orders", orders))]
    combined = {name: table.unionByName(moved[name]) for name, table in existing.items()}
    set_apart = {"store_staff_set_apart": other_staff, "store_stocks_set_apart": other_stocks, "store_orders_set_apart": homeless.unionByName(unhandled)}
    written = publish(combined | set_apart | {"last_ids": spark.createDataFrame(ends, "table_name string, last_id long")}, path)
    imported = written["store_orders"].select("order_id", "store_id", "staff_id")
    return orders.select(F.col("old").alias("old_order_id"), F.col("new").alias("order_id")).join(imported, "order_id").select("old_order_id", "order_id", "store_id", "staff_id")


def renumber(tables: dict[str, DataFrame], store_changes: DataFrame, staff_changes: DataFrame, path: str) -> DataFrame:
    """Change store and staff ids as requested (old_key, new_key) and report the outcome of each request.

    A store's new id follows in all four tables. The id of a person who manages somebody or has handled an order
    is blocked. The tables under ``path`` are replaced together.
    """
    staff, orders = tables["store_staff"], tables["store_orders"]
    named = staff.select("manager_id").union(orders.select("staff_id"))
    of_stores = key_change_outcomes(store_changes, tables["stores"], "store_id").checkpoint()
    of_staff = key_change_outcomes(staff_changes, staff, "staff_id", named).checkpoint()
    changed = {name: rekey(table, "store_id", of_stores.filter("outcome = 'changed'")) for name, table in tables.items()}
    changed["store_staff"] = rekey(changed["store_staff"], "staff_id", of_staff.filter("outcome = 'changed'"))
    publish(changed, path)
    both = of_stores.select(F.lit("stores").alias("table_name"), "*").unionByName(of_staff.select(F.lit("store_staff").alias("table_name"), "*"))
    return both.select("table_name", F.col("old_key").alias("old_id"), F.col("new_key").alias("new_id"), "outcome")


def flag_column_rules(table: DataFrame, required: list[str], max_length: dict[str, int], unique: list[str]) -> DataFrame:
    """The rows with ``broken``: the (column_name, rule) pairs each one breaks.

    A text must differ from all others beyond case and trailing spaces to be unique; NULLs are never repeats.
    """
    rules = [(c, "required", F.col(c).isNull()) for c in required]
    rules += [(c, "length", F.length(c) > most) for c, most in max_length.items()]
    flagged = table
    for c in unique:
        text = F.lower(F.rtrim(c))
        repeated = table.groupBy(text.alias(f"_{c}")).agg(F.count("*").alias("_rows")).filter("_rows > 1").select(f"_{c}")
        flagged = flagged.join(repeated, text == F.col(f"_{c}"), "left")
        rules.append((c, "unique", F.col(f"_{c}").isNotNull()))
    pairs = [F.when(hit, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"))) for c, rule, hit in rules]
    return flagged.select(*table.columns, F.array_compact(F.array(*pairs)).alias("broken"))


def validate_store_tables(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write each table's clean rows, and those that break a rule with the rules they break; count rows per rule.

    The tables ``<name>_clean`` and ``<name>_quarantine`` under ``path`` are replaced together, so a rerun never leaves
    rows of two runs side by side. Every rule is in the result, also unbroken ones.
    """
    spark = next(iter(tables.values())).sparkSession
    checkpoint_dir(spark)
    flagged = {n: flag_column_rules(t, REQUIRED[n], MAX_LENGTH[n], UNIQUE_TEXT[n]).checkpoint() for n, t in tables.items()}
    clean = {f"{n}_clean": t.filter(F.size("broken") == 0).drop("broken") for n, t in flagged.items()}
    written = publish(clean | {f"{n}_quarantine": t.filter(F.size("broken") > 0) for n, t in flagged.items()}, path)
    reports = []
    for name in tables:
        rules = [(c, "required") for c in REQUIRED[name]] + [(c, "length") for c in MAX_LENGTH[name]] + [(c, "unique") for c in UNIQUE_TEXT[name]]
        counts = written[f"{name}_quarantine"].select(F.explode("broken").alias("b")).groupBy("b.column_name", "b.rule").count()
        declared = spark.createDataFrame(rules, "column_name string, rule string")
        report = declared.join(counts, ["column_name", "rule"], "left").fillna(0, ["count"])
        reports.append(report.select(F.lit(name).alias("table_name"), "column_name", "rule", F.col("count").alias("violating_rows")))
    return reduce(DataFrame.unionByName, reports)


def retail_validate_store_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the store tables that break each declared rule; clean and broken rows are written apart."""
    tables = {name: read_table(spark, root, name) for name in REQUIRED}
    return validate_store_tables(tables, fresh_output_path(spark, "store_tables"))


def retail_team_workload(spark: SparkSession, root: str) -> DataFrame:
    """Each staff member's whole team and the orders it handled."""
    return team_workload(read_table(spark, root, "store_staff"), read_table(spark, root, "store_orders"))


def retail_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pending and completed orders per store."""
    return status_counts(read_table(spark, root, "store_orders"))


def retail_unshipped_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders without a shipping date, with the store and staff member responsible."""
    orders = read_table(spark, root, "store_orders").filter(F.col("shipped_date").isNull())
    return orders.select("order_id", "customer_id", "order_status", "order_date", "required_date", "store_id", "staff_id")


def retail_staff_managers(spark: SparkSession, root: str) -> DataFrame:
    """Staff members and their managers."""
    return staff_managers(read_table(spark, root, "store_staff"))


def retail_store_stock(spark: SparkSession, root: str) -> DataFrame:
    """Total stock of each store that holds any."""
    return store_stock(read_table(spark, root, "stores"), read_table(spark, root, "store_stocks"))


def ecom_installment_share(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of payments made in instalments."""
    return installment_share(read_table(spark, root, "store_orders"))


def ecom_installment_range(spark: SparkSession, root: str) -> DataFrame:
    """Fewest and most instalments of a payment."""
    return installment_range(read_table(spark, root, "store_orders"))


def retail_active_staff(spark: SparkSession, root: str) -> DataFrame:
    """First names of the active staff members."""
    return read_table(spark, root, "store_staff").filter("active = 1").select("first_name")


def retail_active_staff_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of active staff members."""
    return read_table(spark, root, "store_staff").agg(F.count_if(F.col("active") == 1).alias("active_staff"))


def retail_store_states(spark: SparkSession, root: str) -> DataFrame:
    """The states in which the chain has stores."""
    return store_states(read_table(spark, root, "stores"))


def balance_stock(stocks: DataFrame) -> DataFrame:
    """The fewest unit moves after which a product's stock differs by at most one between its stores.

    Units left over go to the stores that held most. The units sent and the units lacking are lined up by
    store id, which cuts them into runs with one sender and one receiver each. A product's rows meet in one task:
    one for each of its stores.
    """
    held = stocks.filter("quantity >= 0").groupBy("product_id", "store_id").agg(F.sum("quantity").alias("stock"))
    product = Window.partitionBy("product_id")
    units, n = F.sum("stock").over(product), F.count("*").over(product)
    rank = F.row_number().over(product.orderBy(F.desc("stock"), "store_id"))
    target = F.call_function("div", units, n) + (rank <= units % n).cast("long")
    excess = held.withColumn("excess", F.col("stock") - target).filter("excess != 0")

    sends = F.col("excess") > 0
    end = F.sum(F.abs("excess")).over(Window.partitionBy("product_id", sends).orderBy("store_id").rowsBetween(Window.unboundedPreceding, 0))
    ends = excess.select("product_id", F.when(sends, F.col("store_id")).alias("sender"), F.when(~sends, F.col("store_id")).alias("receiver"), end.alias("end"))
    cuts = ends.groupBy("product_id", "end").agg(F.max("sender").alias("sender"), F.max("receiver").alias("receiver"))
    backwards = product.orderBy(F.desc("end"))
    so_far = backwards.rowsBetween(Window.unboundedPreceding, 0)
    return cuts.select(
        "product_id",
        F.last("sender", ignorenulls=True).over(so_far).alias("from_store_id"),
        F.last("receiver", ignorenulls=True).over(so_far).alias("to_store_id"),
        (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("quantity"),
    )


def retail_balance_stock(spark: SparkSession, root: str) -> DataFrame:
    """Unit moves between stores that even out the stock of each product."""
    return balance_stock(read_table(spark, root, "store_stocks"))
