"""Retail and e-commerce reports against their SQL statements on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import ecom, ecom_sql, retail, retail_sql
from tests.compare import assert_same_rows, bag, duck

CASES = [
    (retail.retail_top_customers, retail_sql.TOP_CUSTOMERS_BY_NET_SPEND),
    (retail.retail_never_ordered, retail_sql.PARTS_NEVER_ORDERED),
    (retail.retail_price_rank, retail_sql.PRICE_RANK),
    (retail.retail_running_orders, retail_sql.RUNNING_ORDERS_IN_YEAR),
    (retail.retail_above_avg_price, retail_sql.ABOVE_AVERAGE_AND_LARGE_TYPES),
    (retail.retail_constraint_audit, retail_sql.CONSTRAINT_AUDIT),
    (ecom.ecom_category_share, ecom_sql.CATEGORY_SHARE),
    (ecom.ecom_basket_size_by_city, ecom_sql.BASKET_SIZE_BY_CITY),
    (ecom.ecom_seller_revenue, ecom_sql.SELLER_REVENUE),
    (ecom.ecom_monthly_orders, ecom_sql.MONTHLY_ORDERS_1997),
    (ecom.ecom_yoy_growth, ecom_sql.YEARLY_GROWTH),
    (ecom.ecom_retention, ecom_sql.RETENTION_RATE),
    (ecom.ecom_top_customers_by_year, ecom_sql.TOP_CUSTOMERS_BY_YEAR),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_order_report_matches_sql(spark, data_root, job, sql):
    assert_same_rows(job(spark, data_root), duck(data_root), sql)


@pytest.mark.parametrize("job,sql", [(ecom.ecom_customers_by_region, ecom_sql.CUSTOMERS_BY_REGION),
                                     (ecom.ecom_price_and_volume, ecom_sql.PRICE_AND_VOLUME)])
def test_extra_order_report_matches_sql(spark, data_root, job, sql):
    assert_same_rows(job(spark, data_root), duck(data_root), sql)


LOOKUPS = [
    ("retail", "retail_price_list", "PRICE_LIST"), ("retail", "retail_product_brands", "PRODUCT_BRANDS"),
    ("retail", "retail_category_sizes", "CATEGORY_SIZES"), ("retail", "retail_customers_in_city", "CUSTOMERS_IN_CITY"),
    ("retail", "retail_order_revenue", "ORDER_NET_REVENUE"), ("ecom", "ecom_cities", "CUSTOMER_CITIES"),
    ("ecom", "ecom_orders_in_year", "ORDERS_IN_1997"), ("ecom", "ecom_category_sales", "CATEGORY_SALES"),
    ("pos", "pos_branch_cities", "BRANCH_CITIES"), ("pos", "pos_avg_quantity", "AVERAGE_QUANTITY"),
    ("pos", "pos_customer_type_counts", "CUSTOMER_TYPE_COUNTS"), ("pos", "pos_gender_counts", "GENDER_COUNTS"),
    ("retail", "retail_order_customers", "ORDER_CUSTOMERS"), ("pos", "pos_tax_by_line", "TAX_BY_LINE"),
    ("lend", "lend_books_in_category", "BOOKS_IN_CLASSIC"), ("lend", "lend_loans_by_employee", "LOANS_BY_FIRST_EMPLOYEE"),
]


@pytest.mark.parametrize("pack,job,sql", LOOKUPS, ids=[c[1] for c in LOOKUPS])
def test_lookup_report_matches_sql(spark, data_root, pack, job, sql):
    import importlib
    mod = importlib.import_module(f"ledgerline.plans.{pack}")
    ref = importlib.import_module(f"ledgerline.plans.{pack}_sql")
    assert_same_rows(getattr(mod, job)(spark, data_root), duck(data_root), getattr(ref, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_order_report_matches_sql_on_odd_rows(spark, job, sql):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, root), duck(root), sql)


def test_payment_moving_average_split_equals_plain(spark, data_root):
    orders = spark.read.parquet(f"{data_root}/orders.parquet").select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderdate")
    pay = spark.read.parquet(f"{data_root}/lineitem.parquet").select("l_orderkey", "l_linenumber", "l_extendedprice").join(orders, "l_orderkey")
    tie = ["l_orderkey", "l_linenumber", "l_extendedprice"]
    plain = ecom.payment_moving_average(pay, "o_custkey", "o_orderdate", "l_extendedprice", tie, strategy="plain").collect()
    split = ecom.payment_moving_average(pay, "o_custkey", "o_orderdate", "l_extendedprice", tie, strategy="split").collect()
    assert bag(plain) == bag(split)
