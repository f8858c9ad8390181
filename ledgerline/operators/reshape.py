"""Reshaping: distinct dimension values, pivots, conditional ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import fold

DEFAULT_PIVOT_CAP = 10_000


def dimension_values(df: DataFrame, dims: dict[str, str], ignore_case: bool = True) -> DataFrame:
    """Distinct values of several columns as (dimension, value) rows.

    Values equal after lower-casing and removing trailing spaces form one value,
    shown as the smallest stored spelling, so the result does not depend on which
    spelling a file happens to hold first. NULL is one value of its dimension.
    One scan; the map-side partial aggregate keeps the shuffle to distinct values.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("value")) for d, c in dims.items()])
    ).alias("_p")
    long = df.select(pairs).select("_p.dimension", "_p.value")
    key = fold("value") if ignore_case else F.col("value")
    return long.groupBy("dimension", key.alias("_key")).agg(F.min("value").alias("value")).drop("_key")


def canonical_groups(df: DataFrame, col: str) -> DataFrame:
    """Replace ``col`` by the smallest stored spelling among values equal ignoring case
    and trailing spaces, computed from the data itself. The spelling table has one row
    per distinct folded value, so it is joined with a broadcast when adaptive execution
    measures it as small.
    """
    spellings = df.groupBy(fold(col).alias("_key")).agg(F.min(col).alias("_canon"))
    out = df.withColumn("_key", fold(col)).join(spellings, on="_key", how="left")
    return out.withColumn(col, F.col("_canon")).drop("_key", "_canon")


def pivot_wide(
    long: DataFrame, row_keys: Sequence[str], label: str, value: str, cap: int = DEFAULT_PIVOT_CAP
) -> DataFrame:
    """One column per distinct ``label`` in ascending order; missing cells stay NULL.

    The labels are the one thing brought to the driver. More than ``cap`` distinct
    labels raise instead of building an unbounded schema.
    """
    labels_df = long.select(label).filter(F.col(label).isNotNull()).distinct()
    labels = [r[0] for r in labels_df.orderBy(label).limit(cap + 1).collect()]
    if len(labels) > cap:
        raise ValueError(f"more than {cap} distinct values of {label}; refusing to pivot")
    return long.groupBy(*row_keys).pivot(label, labels).agg(F.first(value))


def ratio_of_counts(numerator: Column, denominator: Column) -> Column:
    """count_if(numerator) / count_if(denominator), NULL when the denominator count is 0."""
    return F.try_divide(F.count_if(numerator).cast("double"), F.count_if(denominator).cast("double"))
