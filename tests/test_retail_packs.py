"""Point-of-sale, shopper and restaurant reports against their SQL statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import menu, menu_sql, pos, pos_sql, shop, shop_sql
from tests.compare import assert_same_rows, duck

CASES = [
    (pos.pos_line_scorecard, pos_sql.LINE_SCORECARD),
    (pos.pos_enrich_invoices, pos_sql.ENRICHED_INVOICES),
    (pos.pos_dimension_values, pos_sql.DIMENSION_VALUES),
    (pos.pos_revenue_by_branch, pos_sql.REVENUE_BY_BRANCH),
    (pos.pos_revenue_by_line, pos_sql.REVENUE_BY_LINE),
    (pos.pos_units_by_line, pos_sql.UNITS_BY_LINE),
    (pos.pos_revenue_by_month, pos_sql.REVENUE_BY_MONTH_NAME),
    (pos.pos_line_remark, pos_sql.LINE_REMARK),
    (pos.pos_branches_above_avg, pos_sql.BRANCHES_ABOVE_ROW_AVERAGE),
    (pos.pos_rating_by_daypart, pos_sql.RATING_BY_DAYPART),
    (pos.pos_daypart_revenue, pos_sql.SUNDAY_DAYPART_REVENUE),
    (pos.pos_tax_by_city, pos_sql.TAX_BY_CITY),
    (pos.pos_customer_type_spend, pos_sql.CUSTOMER_TYPE_SPEND),
    (pos.pos_gender_by_branch, pos_sql.GENDER_MIX),
    (shop.shop_revenue_by_gender, shop_sql.REVENUE_BY_GENDER),
    (shop.shop_discounted_big_spend, shop_sql.DISCOUNTED_BIG_SPEND),
    (shop.shop_top_rated_items, shop_sql.TOP_RATED_ITEMS),
    (shop.shop_shipping_comparison, shop_sql.SHIPPING_COMPARISON),
    (shop.shop_subscriber_spend, shop_sql.SUBSCRIBER_SPEND),
    (shop.shop_discount_rate, shop_sql.DISCOUNT_RATE),
    (shop.shop_loyalty_segments, shop_sql.LOYALTY_SEGMENTS),
    (shop.shop_top_items_per_category, shop_sql.TOP_ITEMS_PER_CATEGORY),
    (shop.shop_repeat_buyers, shop_sql.REPEAT_BUYERS),
    (shop.shop_revenue_by_age, shop_sql.REVENUE_BY_AGE),
    (shop.shop_migrate_previous_purchases, shop_sql.RETYPED_PURCHASES),
    (menu.menu_sales_summary, menu_sql.SALES_SUMMARY),
    (menu.menu_size_popularity, menu_sql.SIZE_POPULARITY),
    (menu.menu_top_by_units, menu_sql.TOP_TYPES_BY_UNITS),
    (menu.menu_category_units, menu_sql.CATEGORY_UNITS),
    (menu.menu_orders_by_hour, menu_sql.ORDERS_BY_HOUR),
    (menu.menu_avg_daily_units, menu_sql.AVERAGE_DAILY_UNITS),
    (menu.menu_top_by_revenue, menu_sql.TOP_TYPES_BY_REVENUE),
    (menu.menu_category_share, menu_sql.CATEGORY_REVENUE_SHARE),
    (menu.menu_cumulative_revenue, menu_sql.CUMULATIVE_REVENUE),
    (menu.menu_top_per_category, menu_sql.TOP_TYPES_PER_CATEGORY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, job, sql):
    assert_same_rows(job(spark, data_root), duck(data_root), sql)


@pytest.mark.parametrize("job,sql", CASES[:25], ids=[c[0].__name__ for c in CASES[:25]])
def test_report_matches_sql_on_odd_rows(spark, job, sql):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, root), duck(root), sql)


EXTRA = [
    (pos.pos_cogs_by_month, pos_sql.COGS_BY_MONTH_NAME),
    (pos.pos_tax_by_customer_type, pos_sql.TAX_BY_CUSTOMER_TYPE),
    (pos.pos_rating_by_line, pos_sql.RATING_BY_LINE),
    (menu.menu_types_per_category, menu_sql.TYPES_PER_CATEGORY),
]


@pytest.mark.parametrize("job,sql", EXTRA, ids=[c[0].__name__ for c in EXTRA])
def test_extra_report_matches_sql(spark, data_root, job, sql):
    assert_same_rows(job(spark, data_root), duck(data_root), sql)
