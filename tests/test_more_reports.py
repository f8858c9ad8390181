"""Store, cohort and menu reports against SQL, and single values worked out by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import hour_of_24, parse_whole_number, rounded_mean
from ledgerline.operators.graph import reachable_pairs
from ledgerline.operators.pairs import cooccurring_pairs
from ledgerline.operators.stats import pearson
from ledgerline.plans import ecom, ecom_sql, menu, menu_sql, retail, retail_sql, risk, risk_sql, stores, stores_sql
from tests.compare import assert_same_rows, duck

CASES = [
    (stores.retail_status_counts, stores_sql.STATUS_COUNTS),
    (stores.retail_unshipped_orders, stores_sql.UNSHIPPED_ORDERS),
    (stores.retail_staff_managers, stores_sql.STAFF_MANAGERS),
    (stores.retail_store_stock, stores_sql.STORE_STOCK),
    (stores.ecom_installment_share, stores_sql.INSTALLMENT_SHARE),
    (retail.retail_reconcile_customers, retail_sql.RECONCILED_CUSTOMERS),
    (stores.retail_validate_store_tables, stores_sql.STORE_TABLE_VIOLATIONS),
    (stores.ecom_installment_range, stores_sql.INSTALLMENT_RANGE),
    (stores.retail_active_staff, stores_sql.ACTIVE_STAFF),
    (stores.retail_active_staff_count, stores_sql.ACTIVE_STAFF_COUNT),
    (stores.retail_store_states, stores_sql.STORE_STATES),
    (stores.retail_team_workload, stores_sql.TEAM_WORKLOAD),
    (ecom.ecom_customer_rfm, ecom_sql.CUSTOMER_SCORES),
    (risk.risk_between_disruptions, risk_sql.SINCE_PREVIOUS_DISRUPTION),
    (retail.retail_price_rank, retail_sql.PRICE_RANK),
    (ecom.ecom_customers_by_city, ecom_sql.CUSTOMERS_BY_CITY),
    (ecom.ecom_cohort_retention, ecom_sql.COHORT_RETENTION),
    (menu.menu_order_tickets, menu_sql.ORDER_TICKETS),
    (menu.menu_bought_together, menu_sql.BOUGHT_TOGETHER),
    (menu.menu_ingredient_demand, menu_sql.INGREDIENT_DEMAND),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_report_equals_its_sql(spark, data_root, job, sql):
    assert assert_same_rows(job(spark, data_root), duck(data_root), sql) > 0


def test_a_decimal_mean_is_rounded_once(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") < 5999, "4.2").otherwise("4.1").cast("decimal(3,1)").alias("r"))
    # The mean is 4.1149975; rounded to five digits first, it would end as 4.12.
    assert rows.agg(rounded_mean("r", 2)).first()[0] == Decimal("4.11")
    halves = spark.createDataFrame([(Decimal("0.1"), Decimal("-0.1")), (Decimal("0.2"), Decimal("-0.2"))], "a decimal(3,1), b decimal(3,1)")
    assert tuple(halves.agg(rounded_mean("a", 1), rounded_mean("b", 1)).first()) == (Decimal("0.2"), Decimal("-0.2"))
    assert halves.filter("a > 9").agg(rounded_mean("a", 1)).first()[0] is None


def test_correlation_of_a_constant_is_null(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert rows.agg(pearson("x", "y")).first()[0] is None


def test_text_values(spark):
    row = spark.createDataFrame([("\t12 \n", "7:05 PM", "7:05")], "n string, p string, h string")
    assert tuple(row.select(parse_whole_number("n"), hour_of_24("p"), hour_of_24("h")).first()) == (12, None, 7)


def test_pairs_by_one_key_and_long_paths(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None)], "id int, k string")
    assert [tuple(r) for r in cooccurring_pairs(rows, ["k"], "id", "one", "other").collect()] == [(1, 2, "a")]
    chain = spark.createDataFrame([(i, i + 1) for i in range(30)], "a int, b int")
    found = {(r.a, r.b): r.min_hops for r in reachable_pairs(chain, "a", "b").collect()}
    assert len(found) == 30 * 31 // 2 and found[0, 30] == 30


def test_rows_name_the_rules_they_break(spark):
    # Made-up staff: the first two share an email, the third has none.
    staff = spark.createDataFrame(
        [("Ann", "a@x.example"), ("Bo", "A@X.example "), ("Cy", None), ("D" * 51, "d@x.example"), ("Eve", "e@x.example")],
        "first_name string, email string",
    )
    flagged = stores.flag_column_rules(staff, ["email"], {"first_name": 50}, ["email"])
    broken = {r.first_name[:3]: [tuple(b) for b in r.broken] for r in flagged.collect()}
    assert broken == {
        "Ann": [("email", "unique")], "Bo": [("email", "unique")], "Cy": [("email", "required")],
        "DDD": [("first_name", "length")], "Eve": [],
    }
