"""Data-quality audits: repeated or missing keys, references to missing rows.

Every audit is an aggregate or an anti join; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_key_violations(df: DataFrame, keys: Sequence[str], name: str, nulls_violate: bool = True) -> DataFrame:
    """One row (check_name, violating_rows): rows whose key is NULL or shared with another row."""
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    bad = (F.col("_n") > 1) | (any_null if nulls_violate else F.lit(False))
    return g.agg(F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).cast("long").alias("violating_rows")).select(
        F.lit(name).alias("check_name"), "violating_rows"
    )


def foreign_key_orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key; NULL references are allowed."""
    keys = parent.select(F.col(parent_col).alias(child_col)).filter(F.col(child_col).isNotNull())
    return child.filter(F.col(child_col).isNotNull()).join(keys, child_col, "left_anti")


def count_foreign_key_orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    orphans = foreign_key_orphans(child.select(child_col), child_col, parent, parent_col)
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violating_rows")).select(
        F.lit(name).alias("check_name"), "violating_rows"
    )


def key_findings(df: DataFrame, table: str, key: str) -> DataFrame:
    """Findings for one key column: 'duplicate_key' per repeated value, 'null_key' for NULLs.

    Columns: check, table_name, column_name, key_value, row_count.
    """
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    dup = g.filter(F.col(key).isNotNull() & (F.col("row_count") > 1)).select(
        F.lit("duplicate_key").alias("check"), F.col(key).cast("string").alias("key_value"), "row_count"
    )
    nul = g.filter(F.col(key).isNull()).select(
        F.lit("null_key").alias("check"), F.lit(None).cast("string").alias("key_value"), "row_count"
    )
    return dup.unionByName(nul).select(
        "check", F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "key_value", F.col("row_count").cast("long")
    )


def orphan_findings(child: DataFrame, table: str, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """'orphan' findings: one row per non-NULL child value with no parent, counting its child rows."""
    orphans = foreign_key_orphans(child.select(child_col), child_col, parent, parent_col)
    g = orphans.groupBy(child_col).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    return g.select(
        F.lit("orphan").alias("check"),
        F.lit(table).alias("table_name"),
        F.lit(child_col).alias("column_name"),
        F.col(child_col).cast("string").alias("key_value"),
        "row_count",
    )


def audit_column_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows breaking each rule (a predicate true for a violation), all rules in one aggregate.

    Typical rules: a NOT NULL column is NULL, text longer than its declared length,
    a number outside its range. Returns (rule, violating_rows) for every rule, 0 included.
    """
    counts = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in rules.items()])
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violating_rows")) for n in rules]))
    return counts.select(pairs.alias("_r")).select("_r.rule", "_r.violating_rows")
