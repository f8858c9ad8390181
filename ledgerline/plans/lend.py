"""Lending-library reports and jobs over books, library_members, library_staff,
book_loans and book_returns.

Keys compare exactly unless a report says otherwise. Moments such as "now" are an
``as_of`` parameter: a DATE compared with it counts as midnight, so with a time after
midnight the boundary day itself drops out. Jobs that save tables write to a fresh
path (or the one given) and return the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import add_months_keep_time, fold, fold_trim
from ledgerline.maintenance.audit import key_findings, orphan_findings
from ledgerline.maintenance.changes import append_rows, backfill_column, consecutive_ids, update_where
from ledgerline.operators.sequence import resetting_sums
from ledgerline.session import fresh_output_path
from ledgerline.sources import read_table
from ledgerline.sources.tables import table_exists
from ledgerline.sources.versions import publish

AS_OF = dt.datetime(2026, 7, 1, 12, 0, 0)


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp_ntz")


def busy_employees(loans: DataFrame, staff: DataFrame, min_loans: int = 2) -> DataFrame:
    per_emp = loans.groupBy(F.col("issued_emp_id").alias("emp_id")).agg(F.count(F.lit(1)).alias("loans"))
    joined = per_emp.join(staff.select("emp_id", "emp_name"), "emp_id")
    return joined.filter(F.col("loans") > min_loans).select("emp_id", "emp_name", "loans")


def loans_per_book(books: DataFrame, loans: DataFrame) -> DataFrame:
    per_isbn = loans.filter(F.col("issued_book_isbn").isNotNull()).groupBy(F.col("issued_book_isbn").alias("isbn")).agg(
        F.count(F.lit(1)).alias("loans")
    )
    return per_isbn.join(books.select("isbn", "book_title"), "isbn").select("isbn", "book_title", "loans")


def income_by_category(books: DataFrame, loans: DataFrame) -> DataFrame:
    per_isbn = loans.groupBy(F.col("issued_book_isbn").alias("isbn")).agg(F.count(F.lit(1)).alias("_n"))
    j = per_isbn.join(books.select("isbn", "category", "rental_price"), "isbn")
    return j.groupBy("category").agg(
        F.sum(F.col("rental_price") * F.col("_n")).cast("decimal(20,2)").alias("rental_income"),
        F.sum("_n").cast("long").alias("loans"),
    )


def new_members(members: DataFrame, as_of: dt.datetime = AS_OF, days: int = 180) -> DataFrame:
    cutoff = _ts(as_of - dt.timedelta(days=days))
    return members.filter(F.col("reg_date").cast("timestamp_ntz") >= cutoff)


def unreturned_titles(loans: DataFrame, returns: DataFrame) -> DataFrame:
    open_loans = loans.join(returns.select("issued_id"), "issued_id", "left_anti")
    return open_loans.groupBy(fold("issued_book_name").alias("_k")).agg(F.min("issued_book_name").alias("issued_book_name")).drop("_k")


def overdue_loans(
    loans: DataFrame, members: DataFrame, books: DataFrame, returns: DataFrame, as_of: dt.datetime = AS_OF, days: int = 30
) -> DataFrame:
    j = (
        loans.join(members.select(F.col("member_id").alias("issued_member_id"), "member_name"), "issued_member_id")
        .join(books.select(F.col("isbn").alias("issued_book_isbn"), "book_title"), "issued_book_isbn")
        .join(returns.select("issued_id", "return_date"), "issued_id", "left")
    )
    since = F.datediff(F.lit(as_of.date()), F.col("issued_date"))
    out = j.filter(F.col("return_date").isNull()).withColumn("days_since_issue", since).filter(F.col("days_since_issue") > days)
    return out.select(
        "issued_member_id", "member_name", "issued_date", "book_title", "return_date", F.col("days_since_issue").cast("int")
    ).orderBy(F.col("days_since_issue").desc())


def active_members(members: DataFrame, loans: DataFrame, as_of: dt.datetime = AS_OF, months: int = 2) -> DataFrame:
    cutoff = add_months_keep_time(_ts(as_of), -months)
    recent = loans.filter(F.col("issued_date").cast("timestamp_ntz") >= cutoff).select(F.col("issued_member_id").alias("member_id"))
    return members.join(recent, "member_id", "left_semi")


def top_employees(loans: DataFrame, staff: DataFrame, n: int = 3) -> DataFrame:
    per_emp = loans.groupBy(F.col("issued_emp_id").alias("emp_id")).agg(F.count(F.lit(1)).alias("_n"))
    j = per_emp.join(staff.select("emp_id", "emp_name", "branch_id"), "emp_id")
    g = j.groupBy("emp_name", "branch_id").agg(F.sum("_n").cast("long").alias("loans"))
    return g.orderBy(F.col("loans").desc(), "emp_name", "branch_id").limit(n)


def premium_books(books: DataFrame, price: float = 7.0) -> DataFrame:
    return books.filter(F.col("rental_price") > F.lit(str(price)).cast("decimal(10,2)"))


def restock_returned(books: DataFrame, loans: DataFrame, returns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(updated books, available books). A book with any recorded return becomes 'Yes'."""
    returned = (
        loans.join(returns.select("issued_id"), "issued_id", "left_semi")
        .select(F.col("issued_book_isbn").alias("_isbn"))
        .filter(F.col("_isbn").isNotNull())
        .distinct()
    )
    j = books.join(returned, books["isbn"] == returned["_isbn"], "left")
    updated = j.select(
        *[F.when(F.col("_isbn").isNotNull(), F.lit("Yes")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c) for c in books.columns]
    )
    available = updated.filter(fold_trim("status") == "yes").select("isbn", "book_title", "status")
    return updated, available


def branch_report(loans: DataFrame, staff: DataFrame, returns: DataFrame, books: DataFrame) -> DataFrame:
    j = (
        loans.select("issued_id", "issued_emp_id", "issued_book_isbn")
        .join(staff.select(F.col("emp_id").alias("issued_emp_id"), "branch_id"), "issued_emp_id")
        .join(books.select(F.col("isbn").alias("issued_book_isbn"), "rental_price"), "issued_book_isbn")
        .join(returns.select("issued_id", "return_id"), "issued_id", "left")
    )
    return j.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("loans_issued"),
        F.count("return_id").alias("returns_recorded"),
        F.sum("rental_price").cast("decimal(20,2)").alias("rental_revenue"),
    )


def library_audit_findings(books, members, staff, loans, returns) -> DataFrame:
    parts = [
        key_findings(books, "books", "isbn"),
        key_findings(members, "library_members", "member_id"),
        key_findings(staff, "library_staff", "emp_id"),
        key_findings(loans, "book_loans", "issued_id"),
        key_findings(returns, "book_returns", "return_id"),
        orphan_findings(loans, "book_loans", "issued_member_id", members, "member_id"),
        orphan_findings(loans, "book_loans", "issued_book_isbn", books, "isbn"),
        orphan_findings(loans, "book_loans", "issued_emp_id", staff, "emp_id"),
        orphan_findings(returns, "book_returns", "issued_id", loans, "issued_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_member_names(members: DataFrame) -> DataFrame:
    """One name per member id: the row with the latest reg_date, then the smallest name."""
    w = Window.partitionBy("member_id").orderBy(F.col("reg_date").desc_nulls_last(), F.col("member_name").asc())
    return members.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("member_id", "member_name")


def loans_with_details(loans: DataFrame, members: DataFrame, books: DataFrame) -> DataFrame:
    names = latest_member_names(members).withColumnRenamed("member_id", "issued_member_id")
    titles = books.select(F.col("isbn").alias("issued_book_isbn"), "book_title")
    j = loans.join(names, "issued_member_id", "left").join(titles, "issued_book_isbn", "left")
    return j.select(
        "issued_id", "issued_date", "issued_member_id", "member_name", F.col("issued_book_isbn").alias("isbn"), "book_title"
    )


def apply_desk_batch(returns: DataFrame, loans: DataFrame, new: DataFrame, damaged: Column) -> DataFrame:
    """The next snapshot of the returns: those of unknown loans go, ``new`` ones come, ``damaged`` ones are marked.

    New returns are in good condition unless they say otherwise.
    """
    known = returns.join(loans.select("issued_id"), "issued_id", "left_semi").select(returns.columns)
    return update_where(append_rows(known, new, {"book_quality": F.lit("Good")}), damaged, {"book_quality": F.lit("Damaged")})


def append_loan_history(
    spark: SparkSession, loans: DataFrame, members: DataFrame, books: DataFrame, history_path: str, day: dt.date | None = None
) -> DataFrame:
    """Append to the history table every loan that is not in it yet, of one issue date or of all, and return the table.

    The history is partitioned by the month of issue. One run fills all dates that are missing, and a run for
    one ``day`` reads and appends only to that day's month. Loans are compared with the history by
    id: a rerun adds nothing twice, and loans that arrive late are appended by the next run of their day.
    A run writes all its rows or none, so one that stopped can be repeated.
    """
    of_day = F.lit(True) if day is None else F.col("issued_date") == day
    due = loans.filter(of_day)
    if table_exists(spark, history_path):
        of_month = F.lit(True) if day is None else F.col("issued_month") == day.replace(day=1)
        due = due.join(spark.read.parquet(history_path).filter(of_month & of_day).select("issued_id"), "issued_id", "left_anti")
    history = loans_with_details(due, members, books)
    by_month = history.withColumn("issued_month", F.trunc("issued_date", "month")).hint("rebalance", "issued_month")
    by_month.write.mode("append").partitionBy("issued_month").parquet(history_path)
    return spark.read.parquet(history_path).select(history.columns)


def loan_outcomes(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Each loan with ``returned_on``, its earliest return date that is not before the issue, and ``damaged``.

    Any number of return rows gives one row per loan; returns of unknown loans don't count.
    """
    found = loans.join(returns.select("issued_id", "return_date", "book_quality"), "issued_id", "left")
    valid = F.when(F.col("return_date") >= F.col("issued_date"), F.col("return_date"))
    damaged = F.coalesce(F.max(fold("book_quality") == "damaged"), F.lit(False))
    return found.groupBy("issued_id", "issued_book_isbn", "issued_date").agg(F.min(valid).alias("returned_on"), damaged.alias("damaged"))


def wear_since_damage(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Loans and days on loan of each book since it last came back damaged, up to each loan.

    The loan that damaged the book still counts to the stretch that it ends. A loan without a valid return adds no days.
    """
    lent = loan_outcomes(loans.filter(F.col("issued_book_isbn").isNotNull()), returns)
    days = F.coalesce(F.datediff("returned_on", "issued_date"), F.lit(0))
    order = [F.col("issued_date").asc_nulls_first(), F.col("issued_id").asc()]
    sums = {"loans_since": F.lit(1), "days_since": days}
    worn = resetting_sums(lent, order, F.col("damaged"), "stretch", sums, reset_keys=["issued_book_isbn"], reset_closes=True)
    return worn.select("issued_id", "issued_book_isbn", "issued_date", "loans_since", "days_since")


def copies_needed(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """The most loans of each book that were out on one day, and the first such day.

    A loan is out from its issue to its return, both days included, or for good. Changes are summed by book and day
    first, so a popular book brings at most one row per calendar day to the running total.
    """
    lent = loan_outcomes(loans.filter(F.col("issued_book_isbn").isNotNull()), returns)
    steps = F.array(
        F.struct(F.col("issued_date").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("returned_on", 1).alias("day"), F.lit(-1).alias("step")),
    )
    changes = lent.select("issued_book_isbn", F.inline(steps)).filter(F.col("day").isNotNull())
    daily = changes.groupBy("issued_book_isbn", "day").agg(F.sum("step").alias("step"))
    upto = Window.partitionBy("issued_book_isbn").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = daily.withColumn("copies", F.sum("step").over(upto))
    peak = F.min(F.struct((-F.col("copies")).alias("minus"), "day"))
    return out.groupBy("issued_book_isbn").agg(peak.alias("p")).select("issued_book_isbn", (-F.col("p.minus")).alias("peak_copies"), F.col("p.day").alias("peak_date"))


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """A temporary view defined by SQL text: it is re-planned, and the files re-listed, on every read."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    return spark.table(name)


# ---------------------------------------------------------------- jobs

def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _parquet_ref(root: str, name: str) -> str:
    return f"parquet.`{root.rstrip('/')}/{name}.parquet`"


def lend_busy_employees(spark, root):
    """Staff with more than two loans."""
    return busy_employees(_t(spark, root, "book_loans"), _t(spark, root, "library_staff"))


def lend_loans_per_book(spark, root):
    """Loans per lent book, published as the view ``lend_loans_per_book``."""
    sql = f"""
        SELECT b.isbn, b.book_title, l.loans
        FROM (SELECT issued_book_isbn AS isbn, count(*) AS loans FROM {_parquet_ref(root, 'book_loans')}
              WHERE issued_book_isbn IS NOT NULL GROUP BY issued_book_isbn) l
        JOIN {_parquet_ref(root, 'books')} b ON b.isbn = l.isbn"""
    return publish_view(spark, "lend_loans_per_book", sql)


def lend_income_by_category(spark, root):
    """Rental income and loans per category."""
    return income_by_category(_t(spark, root, "books"), _t(spark, root, "book_loans"))


def lend_new_members(spark, root, as_of: dt.datetime = AS_OF, days: int = 180):
    """Members registered in the last 180 days."""
    return new_members(_t(spark, root, "library_members"), as_of, days)


def lend_unreturned_titles(spark, root):
    """Distinct titles of loans without a return."""
    return unreturned_titles(_t(spark, root, "book_loans"), _t(spark, root, "book_returns"))


def lend_overdue(spark, root, as_of: dt.datetime = AS_OF):
    """Open loans older than thirty days."""
    return overdue_loans(
        _t(spark, root, "book_loans"), _t(spark, root, "library_members"), _t(spark, root, "books"), _t(spark, root, "book_returns"), as_of
    )


def lend_active_members(spark, root, as_of: dt.datetime = AS_OF, months: int = 2):
    """Members with a loan in the last two months, published as the view ``lend_active_members``."""
    cutoff = f"timestampadd(MONTH, {-months}, TIMESTAMP_NTZ'{as_of:%Y-%m-%d %H:%M:%S}')"
    sql = f"""
        SELECT m.* FROM {_parquet_ref(root, 'library_members')} m
        LEFT SEMI JOIN (SELECT issued_member_id FROM {_parquet_ref(root, 'book_loans')}
                        WHERE CAST(issued_date AS TIMESTAMP_NTZ) >= {cutoff}) l
        ON m.member_id = l.issued_member_id"""
    return publish_view(spark, "lend_active_members", sql)


def lend_top_employees(spark, root):
    """Three staff names with the most loans."""
    return top_employees(_t(spark, root, "book_loans"), _t(spark, root, "library_staff"))


def lend_premium_books(spark, root, price: float = 7.0, out_path: str | None = None):
    """Save books priced above 7 as a new table (refuses an existing path)."""
    path = out_path or fresh_output_path(spark, "premium_books")
    premium_books(_t(spark, root, "books"), price).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def lend_restock_returned(spark, root, out_path: str | None = None):
    """Mark returned books available, write the books table, list available books."""
    path = out_path or fresh_output_path(spark, "books_restocked")
    updated, _ = restock_returned(_t(spark, root, "books"), _t(spark, root, "book_loans"), _t(spark, root, "book_returns"))
    updated.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).filter(fold_trim("status") == "yes").select("isbn", "book_title", "status")


def lend_branch_report(spark, root, out_path: str | None = None):
    """Loans, returns and rental revenue per branch, saved as a new table."""
    path = out_path or fresh_output_path(spark, "branch_report")
    branch_report(
        _t(spark, root, "book_loans"), _t(spark, root, "library_staff"), _t(spark, root, "book_returns"), _t(spark, root, "books")
    ).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def library_audit(spark, root):
    """Repeated or missing keys and dangling references across the library tables."""
    return library_audit_findings(*[_t(spark, root, n) for n in ["books", "library_members", "library_staff", "book_loans", "book_returns"]])


def books_assign_surrogate_keys(spark, root, out_path: str | None = None):
    """Number books 1..n in ISBN order and write the keyed table."""
    path = out_path or fresh_output_path(spark, "books_keyed")
    consecutive_ids(_t(spark, root, "books"), "isbn", "book_key").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def returns_backfill_quality(spark, root, out_path: str | None = None):
    """Default missing book quality to 'Good' and write the new snapshot."""
    path = out_path or fresh_output_path(spark, "book_returns_v2")
    backfill_column(_t(spark, root, "book_returns"), "book_quality", F.lit("Good")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def books_in_category(books: DataFrame, category: str) -> DataFrame:
    return books.filter(fold("category") == category.rstrip().lower())


def loans_by_employee(loans: DataFrame, emp_id: str) -> DataFrame:
    return loans.filter(F.col("issued_emp_id") == emp_id)


def lend_books_in_category(spark, root, category: str = "Classic"):
    """All books of one category, compared ignoring case."""
    return books_in_category(_t(spark, root, "books"), category)


def lend_loans_by_employee(spark, root, emp_id: str = "E0000101"):
    """All loans processed by one staff member."""
    return loans_by_employee(_t(spark, root, "book_loans"), emp_id)


def lend_wear_since_damage(spark, root):
    """Loans and days each book has been through since it last came back damaged."""
    return wear_since_damage(_t(spark, root, "book_loans"), _t(spark, root, "book_returns"))


def lend_copies_needed(spark, root):
    """The largest number of copies of each book on loan at the same time."""
    return copies_needed(_t(spark, root, "book_loans"), _t(spark, root, "book_returns"))


def member_versions(members: DataFrame) -> DataFrame:
    """One row per version of a member's details, valid from valid_from up to the day before valid_to.

    The last version has no end. Of several rows of one member and day the one with the smallest name and
    then address counts, NULL last.
    """
    details = F.struct("member_name", F.col("member_address").isNull().alias("unknown"), "member_address")
    days = members.groupBy("member_id", F.col("reg_date").alias("valid_from")).agg(F.min(details).alias("details"))
    following = F.lead("valid_from").over(Window.partitionBy("member_id").orderBy("valid_from"))
    return days.select("member_id", "details.member_name", "details.member_address", "valid_from", following.alias("valid_to"))


def loans_with_member(loans: DataFrame, versions: DataFrame) -> DataFrame:
    """Each loan with the member's name and address as they were on its day; NULL where none was valid."""
    of_member = (F.col("issued_member_id") == F.col("member_id")) & (F.col("issued_date") >= F.col("valid_from"))
    valid = of_member & (F.col("valid_to").isNull() | (F.col("issued_date") < F.col("valid_to")))
    joined = loans.select("issued_id", "issued_member_id", "issued_date").join(versions, valid, "left")
    return joined.select("issued_id", "issued_member_id", "issued_date", "member_name", "member_address", "valid_from")


def lend_member_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the history of all members' details, and give each loan those valid on its day.

    The table ``member_history`` under ``path`` (a fresh folder by default) is replaced.
    """
    versions = member_versions(read_table(spark, root, "library_members"))
    written = publish({"member_history": versions}, path or fresh_output_path(spark, "member-history"))
    return loans_with_member(read_table(spark, root, "book_loans"), written["member_history"])
