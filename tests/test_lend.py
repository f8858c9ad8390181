"""Lending-library reports against their SQL statements on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import lend, lend_sql
from tests.compare import assert_same_rows, duck

CASES = [
    (lend.lend_busy_employees, lend_sql.BUSY_EMPLOYEES),
    (lend.lend_loans_per_book, lend_sql.LOANS_PER_BOOK),
    (lend.lend_income_by_category, lend_sql.INCOME_BY_CATEGORY),
    (lend.lend_new_members, lend_sql.NEW_MEMBERS),
    (lend.lend_unreturned_titles, lend_sql.UNRETURNED_TITLES),
    (lend.lend_overdue, lend_sql.OVERDUE_LOANS),
    (lend.lend_active_members, lend_sql.ACTIVE_MEMBERS),
    (lend.lend_top_employees, lend_sql.TOP_EMPLOYEES),
    (lend.lend_premium_books, lend_sql.PREMIUM_BOOKS),
    (lend.lend_restock_returned, lend_sql.RESTOCKED_AVAILABLE_BOOKS),
    (lend.lend_branch_report, lend_sql.BRANCH_REPORT),
    (lend.library_audit, lend_sql.LIBRARY_AUDIT),
    (lend.books_assign_surrogate_keys, lend_sql.BOOKS_WITH_SURROGATE_KEYS),
    (lend.returns_backfill_quality, lend_sql.RETURNS_WITH_QUALITY),
    (lend.lend_wear_since_damage, lend_sql.WEAR_SINCE_DAMAGE),
    (lend.lend_copies_needed, lend_sql.COPIES_NEEDED),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lending_report_matches_sql(spark, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_premium_books_refuses_existing_table(spark, data_root, tmp_path):
    path = str(tmp_path / "premium")
    lend.lend_premium_books(spark, data_root, out_path=path)
    with pytest.raises(Exception):
        lend.lend_premium_books(spark, data_root, out_path=path)


def test_named_view_follows_changed_tables(spark, tmp_path):
    books = spark.createDataFrame([("i1", "One"), ("i2", "Two")], "isbn string, book_title string")
    loans = spark.createDataFrame([("i1",), ("i1",)], "issued_book_isbn string")
    books.write.parquet(f"{tmp_path}/books.parquet")
    loans.write.parquet(f"{tmp_path}/book_loans.parquet")
    lend.lend_loans_per_book(spark, str(tmp_path))
    assert {tuple(r) for r in spark.table("lend_loans_per_book").collect()} == {("i1", "One", 2)}
    spark.createDataFrame([("i2",)], loans.schema).write.mode("append").parquet(f"{tmp_path}/book_loans.parquet")
    assert {tuple(r) for r in spark.table("lend_loans_per_book").collect()} == {("i1", "One", 2), ("i2", "Two", 1)}
