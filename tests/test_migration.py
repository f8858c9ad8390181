"""Schema migrations: the plan is checked first, and every row is migrated or set apart with all its reasons."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.clock import clock_text
from ledgerline.maintenance.migration import Migration
from ledgerline.plans import pos, pos_sql
from ledgerline.sources.versions import read_current
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lean_invoices_match_sql_and_lose_no_row(spark, folder, tmp_path):
    root, out = os.path.join(os.environ["TEST_DATA_DIR"], folder), str(tmp_path)
    migrated = pos.pos_migrate_invoices(spark, root, out)
    assert_same_rows(migrated, duck(root), pos_sql.LEAN_INVOICES)
    invoices, rejected = spark.read.parquet(f"{root}/pos_invoices.parquet"), read_current(spark, out, "pos_invoices_rejected")
    assert migrated.count() + rejected.count() == invoices.count()
    assert rejected.drop("reasons").exceptAll(invoices).isEmpty()


def test_rejected_rows_name_all_their_reasons(spark):
    rows = spark.createDataFrame([(1, "ab", 1, 1), (2, "abcd", 1, 2), (3, None, None, None), (4, "xyz", 2, 2)], "id int, a string, b int, c int")
    plan = Migration(drop={"b": F.col("b").eqNullSafe(F.col("c"))}, convert={"c": F.nullif("c", F.lit(2))}, max_length={"a": 3}, rename={"a": "text"})
    migrated, rejected = plan.apply(rows)
    assert (migrated.columns, sorted(map(tuple, migrated.collect()))) == (["id", "text", "c"], [(1, "ab", 1), (3, None, None)])
    assert {r.id: r.reasons for r in rejected.collect()} == {2: ["b is not redundant", "c does not convert", "a is longer than 3"], 4: ["c does not convert"]}


@pytest.mark.parametrize(
    ("plan", "fault"),
    [
        (Migration(rename={"z": "y"}), "no column z"),
        (Migration(rename={"a": "B"}), "called b"),
        (Migration(drop={"a": None}, max_length={"a": 3}), "dropped and changed"),
    ],
)
def test_a_plan_that_does_not_fit_is_refused(plan, fault):
    with pytest.raises(ValueError, match=fault):
        plan.new_names(["a", "b"])


def test_clock_text(spark):
    times = {"9:05": "09:05:00", " 23:59:59 ": "23:59:59", "12:00 am": "00:00:00", "1:30PM": "13:30:00", "24:00": None, "9:05:01.5": None, "1:30:00 PM": None, "13:00 PM": None, "": None}
    found = spark.createDataFrame([(t,) for t in times], "t string").select("t", clock_text("t").alias("c")).collect()
    assert {r.t: r.c for r in found} == times
