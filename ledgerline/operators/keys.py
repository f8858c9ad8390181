"""Row identity helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows of a table whose rows equal in ``key`` are identical copies.

    Under that promise deduplicating on the key alone equals ``distinct()`` while
    hashing one column instead of the whole row.
    """
    return df.dropDuplicates([key])


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """``left.k <=> right.k`` for every key: NULL group keys match each other."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def attach_group_values(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Attach per-group values to each row, treating NULL keys as values.

    ``groups`` has one row per key. Adaptive execution turns the join into a broadcast
    when the measured size of ``groups`` is under the broadcast threshold, and keeps a
    skew-split sort-merge join otherwise, so no unchecked size is broadcast.
    """
    renamed = groups
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_g_{k}")
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(renamed[f"_g_{k}"])
        cond = c if cond is None else cond & c
    out = rows.join(renamed, cond, "left")
    return out.drop(*[f"_g_{k}" for k in keys])
