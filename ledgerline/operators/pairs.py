"""Pairs of rows that share keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cooccurring_pairs(df: DataFrame, keys: Sequence[str], id_col: str, first: str, second: str) -> DataFrame:
    """Every unordered pair of rows with equal non-NULL keys, once, as (smaller id, larger id).

    An equi-join on the keys with ``a.id < b.id`` as residual. The output itself is
    quadratic in a group's size; filter rows before calling. A hot key is split by
    adaptive execution's skew-join handling.
    """
    base = df.select(*keys, id_col).dropna(subset=[*keys]) if keys else df.select(id_col)
    a = base.alias("a")
    b = base.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [F.col(f"a.{id_col}") < F.col(f"b.{id_col}")]
    return a.join(b, cond).select(
        F.col(f"a.{id_col}").alias(first), F.col(f"b.{id_col}").alias(second), *[F.col(f"a.{k}").alias(k) for k in keys]
    )
