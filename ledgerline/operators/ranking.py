"""Rankings, top-n per group and first/last row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    ties: bool = False,
) -> DataFrame:
    """Best ``n`` rows per group under ``order``.

    ``ties=False`` numbers rows (``order`` should end in a unique key); ``ties=True``
    uses ``rank`` so equal rows share a place and more than ``n`` rows may return.
    The rank filter is planned as a ``WindowGroupLimit``, which already keeps only
    ``n`` rows per group on the map side, so a hot group does not ship all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    largest: bool = False,
) -> DataFrame:
    """The row with the smallest (or largest) ``order`` tuple in each group.

    Written as ``min``/``max`` of a struct, so it is a hash aggregate with a map-side
    partial phase: a hot group costs one struct per task, not a sort of all its rows.
    Struct comparison orders NULL fields first, matching ascending NULLS FIRST.
    """
    fields = list(order) + [c for c in carry if c not in order]
    packed = F.struct(*[F.col(c) for c in fields])
    agg = (F.max if largest else F.min)(packed).alias("_best")
    return df.groupBy(*keys).agg(agg).select(*keys, *[F.col("_best")[c].alias(c) for c in fields])


def rank_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """SQL ``RANK()``: 1 plus the number of rows of the group that sort strictly before."""
    return df.withColumn(out, F.rank().over(Window.partitionBy(*keys).orderBy(*order)))


def rank_by_value(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str,
    strategy: str = "split",
) -> DataFrame:
    """SQL ``RANK()`` ascending with NULLs first: 1 + rows of the key with a strictly smaller value.

    ``plain`` is the rank window, one task per key. ``split`` never sorts a key in one
    task: rows are counted per distinct (key, value); the exclusive running count over
    the values comes from ``prefix_sums``; the counts join back by (key, value). NULL values all rank 1.
    """
    from ledgerline.operators.keys import attach_group_values
    from ledgerline.operators.sequence import prefix_sums

    if strategy == "plain":
        return rank_in_group(df, keys, [F.col(value).asc_nulls_first()], out)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ps = prefix_sums(counts, keys, [F.col(value).asc_nulls_first()], {"_le": F.col("_c")})
    ranks = ps.select(*keys, value, (F.col("_le") - F.col("_c") + 1).cast("int").alias(out))
    return attach_group_values(df, ranks, [*keys, value])
