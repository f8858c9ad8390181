"""Ordered sequences within keys: running sums, rolling frames, streaks, gaps.

Work is balanced whatever the size of the keys. One distributed sort numbers all rows along (key,
order); the numbers cut the table into chunks of a fixed number of rows, so a key of any size spans
as many chunks as it needs. Running sums add what the earlier chunks of a key carry over, which is at
most one row per chunk. Rolling frames copy the last ``preceding`` rows of every chunk into the next
one as read-only halo rows. The numbered rows are checkpointed, so they are sorted once and their
numbers survive lost executors.

A caller that knows its keys to be small can ask for ``strategy="plain"``, one window per key with
the same result. Nothing switches to it by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

UNBOUNDED = Window.unboundedPreceding

DEFAULT_CHUNK_ROWS = 1_000_000


def number_rows(df: DataFrame, order: Sequence[Column], out: str, partitions: int | None = None) -> DataFrame:
    """Number the rows 0, 1, 2, ... along ``order`` without gaps, in one distributed sort.

    ``monotonically_increasing_id`` holds the partition in its upper bits and the row's place in
    it in the lower 33. The checkpoint fixes both; the row counts of earlier partitions (one row
    per partition, so safe to broadcast) turn them into table-wide numbers.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order) if partitions else df.orderBy(*order)
    placed = ranged.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    counts = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(UNBOUNDED, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), "_part").withColumn(out, number).select(*df.columns, out)


def in_key_order(keys: Sequence[str], order: Sequence[Column]) -> list[Column]:
    return [*[F.col(k).asc_nulls_first() for k in keys], *order]


def prefix_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], sums: dict[str, Column], strategy: str = "split"
) -> DataFrame:
    """Running sums (ROWS frame, current row included) of non-NULL expressions per key.

    ``order`` ends in a unique key. A sum is NULL while nothing has been summed. Only a key that
    continues from one chunk into the next carries a sum over, so the carried sums are at most
    one row per chunk and safe to broadcast.
    """
    if strategy == "plain":
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(UNBOUNDED, 0)
        return df.withColumns({name: F.sum(e).over(w) for name, e in sums.items()})
    x = _chunked(df, in_key_order(keys, order))
    return _running_sums(x, keys, sums).drop("_row", "_chunk")


def _chunked(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return number_rows(df, order, "_row").withColumn("_chunk", F.floor(F.col("_row") / DEFAULT_CHUNK_ROWS))


def _running_sums(x: DataFrame, keys: Sequence[str], sums: dict[str, Column]) -> DataFrame:
    """Running sums per key over chunked rows: the sum inside the chunk plus what earlier chunks carry over."""
    totals = x.groupBy(*keys, "_chunk").agg(*[F.sum(e).alias(f"_t_{n}") for n, e in sums.items()])
    chunks = Window.partitionBy(*keys).orderBy("_chunk")
    carried = totals.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col("_chunk").alias("_into"),
        F.row_number().over(chunks).alias("_nth"),
        *[F.sum(f"_t_{n}").over(chunks.rowsBetween(UNBOUNDED, -1)).alias(f"_c_{n}") for n in sums],
    ).filter("_nth > 1")
    same = F.col("_chunk") == F.col("_into")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    within = Window.partitionBy(*keys, "_chunk").orderBy("_row").rowsBetween(UNBOUNDED, 0)
    y = x.withColumns({f"_w_{n}": F.sum(e).over(within) for n, e in sums.items()}).join(F.broadcast(carried), same, "left")
    parts = {n: (F.col(f"_c_{n}"), F.col(f"_w_{n}")) for n in sums}
    return y.select(*x.columns, *[F.coalesce(c + w, w, c).alias(n) for n, (c, w) in parts.items()])


def rolling(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    preceding: int,
    exprs: dict[str, Callable[[WindowSpec], Column]],
    strategy: str = "split",
    chunk_rows: int | None = None,
) -> DataFrame:
    """Frame functions over this row and up to ``preceding`` rows before it in the key.

    Each entry of ``exprs`` receives the window ``rowsBetween(-preceding, 0)`` and
    returns a column, e.g. ``lambda w: F.avg("x").over(w)``. The value of the row
    ``k`` places back is ``F.first(c).over(w.rowsBetween(-k, -k))``.
    """
    chunk_rows = chunk_rows or DEFAULT_CHUNK_ROWS
    if chunk_rows <= preceding:
        raise ValueError("chunk_rows must exceed preceding")
    if strategy == "plain":
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-preceding, 0)
        return df.withColumns({n: f(w) for n, f in exprs.items()})

    numbered = number_rows(df, in_key_order(keys, order), "_row")
    chunk = F.floor(F.col("_row") / chunk_rows)
    # The last rows of a chunk also go to the next one; one pass makes both copies.
    is_tail = F.col("_row") % chunk_rows >= chunk_rows - preceding
    z = numbered.select("*", F.explode(F.when(is_tail, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))).alias("_chunk"))
    w = Window.partitionBy(*keys, "_chunk").orderBy("_row").rowsBetween(-preceding, 0)
    out = z.withColumns({n: f(w) for n, f in exprs.items()})
    return out.filter(F.col("_chunk") == chunk).drop("_row", "_chunk")


def streak_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    flagged: Column,
    id_col: str,
    strategy: str = "split",
) -> DataFrame:
    """One row per maximal run of consecutive flagged rows within each key.

    With ``pos`` the row's position in its key and ``rank`` its position among the
    key's flagged rows, ``pos - rank`` is constant inside a run and grows across
    unflagged rows, so it identifies the run. The runs are then a plain aggregate.
    Returns keys, ``first_<id>``, ``last_<id>``, ``streak_length``.
    """
    flag = F.when(flagged, F.lit(1)).otherwise(F.lit(0))
    x = prefix_sums(df.withColumn("_flag", flag), keys, order, {"_pos": F.lit(1), "_rank": F.col("_flag")}, strategy)
    x = x.filter(F.col("_flag") == 1).withColumn("_run", F.col("_pos") - F.col("_rank"))
    return x.groupBy(*keys, "_run").agg(
        F.count(F.lit(1)).alias("streak_length"),
        F.min(F.struct("_pos", id_col))[id_col].alias(f"first_{id_col}"),
        F.max(F.struct("_pos", id_col))[id_col].alias(f"last_{id_col}"),
    ).drop("_run")


def resetting_sums(
    df: DataFrame,
    order: Sequence[Column],
    reset: Column,
    group_col: str,
    sums: dict[str, Column],
    segment_keys: Sequence[str] = (),
    reset_keys: Sequence[str] = (),
    reset_closes: bool = False,
) -> DataFrame:
    """Running sums that start again after a reset row.

    The rows of each of the ``reset_keys`` are taken in ``order``, which ends in a unique key. ``group_col`` numbers
    the stretches between their resets from 0. A reset row opens the next stretch, or closes its own if
    ``reset_closes`` is set. Within a stretch every combination of ``segment_keys`` has sums of its own.
    NULL values are skipped; a sum is NULL while nothing has been summed.

    All rows are numbered once and cut into chunks, and one pass sums them. What is still open at the end of a
    chunk enters the next one as rows: first the number of resets so far, then one row of sums for each
    segment that goes on. Only keys that span several chunks need such rows.
    """
    resets = F.coalesce(reset.cast("boolean"), F.lit(False)).cast("long")
    x = _chunked(df.withColumns({"_resets": resets, **{f"_v_{n}": v for n, v in sums.items()}}), in_key_order(reset_keys, order))
    place = [*reset_keys, "_chunk"]

    hit = F.when(F.col("_resets") > 0, F.col("_row"))
    ends = x.groupBy(*place).agg(F.sum("_resets").alias("_own"), F.min(hit).alias("_first"), F.max(hit).alias("_last"))
    whole = Window.partitionBy(*reset_keys)
    earlier = F.coalesce(F.sum("_own").over(whole.orderBy("_chunk").rowsBetween(UNBOUNDED, -1)), F.lit(0))
    ends = ends.select("*", earlier.alias("_before"), F.count("*").over(whole).alias("_chunks")).filter("_chunks > 1")
    # At most two such keys end or begin in any chunk, so the table is small enough to broadcast.
    ends = ends.select(*[F.col(k).alias(f"_k_{k}") for k in place], "_first", "_last", "_own", "_before")

    row, first, last = F.col("_row"), F.col("_first"), F.col("_last")
    goes_on = first.isNull() | (row <= first if reset_closes else row < first)
    stays_open = row > last if reset_closes else row >= last
    stretch = F.when(goes_on, F.col("_before")).when(stays_open, F.col("_before") + F.col("_own"))
    here = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in place])
    edge = x.join(F.broadcast(ends), here).withColumn("_stretch", stretch).filter(F.col("_stretch").isNotNull())
    totals = edge.groupBy(*place, *segment_keys, "_stretch").agg(*[F.sum(f"_v_{n}").alias(f"_v_{n}") for n in sums])
    chunks = Window.partitionBy(*reset_keys, *segment_keys, "_stretch").orderBy("_chunk").rowsBetween(UNBOUNDED, -1)
    open_sums = totals.select(*place, *segment_keys, *[F.sum(f"_v_{n}").over(chunks).alias(f"_v_{n}") for n in sums], F.row_number().over(chunks.rowsBetween(UNBOUNDED, 0)).alias("_nth"))
    open_sums = open_sums.filter("_nth > 1").select("*", F.lit(-1).cast("long").alias("_row"), F.lit(0).cast("long").alias("_resets")).drop("_nth")
    counts = ends.select(*[F.col(f"_k_{k}").alias(k) for k in place], F.lit(-2).cast("long").alias("_row"), F.col("_before").alias("_resets"))

    rows = x.unionByName(counts, allowMissingColumns=True).unionByName(open_sums, allowMissingColumns=True)
    upto = Window.partitionBy(*place).orderBy("_row").rowsBetween(UNBOUNDED, -1 if reset_closes else 0)
    rows = rows.withColumn("_group", F.coalesce(F.sum("_resets").over(upto), F.lit(0)))
    within = Window.partitionBy(*place, "_group", *segment_keys).orderBy("_row").rowsBetween(UNBOUNDED, 0)
    summed = rows.withColumns({f"_s_{n}": F.sum(f"_v_{n}").over(within) for n in sums}).filter("_row >= 0")
    return summed.select(*df.columns, F.col("_group").alias(group_col), *[F.col(f"_s_{n}").alias(n) for n in sums])


def missing_dates(df: DataFrame, keys: Sequence[str], date_col: str, out: str, cap: int | None = 100) -> DataFrame:
    """Dates absent strictly between consecutive observed dates of each key.

    Works on the distinct (key, date) pairs, whose count the calendar bounds, and
    builds each gap with ``sequence`` of its exact length (at most ``cap`` dates).
    """
    days = df.select(*keys, date_col).filter(F.col(date_col).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(date_col)
    gaps = days.withColumn("_next", F.lead(date_col).over(w)).withColumn(
        "_gap", F.datediff(F.col("_next"), F.col(date_col))
    ).filter(F.col("_gap") > 1)
    n = F.col("_gap") - 1 if cap is None else F.least(F.col("_gap") - 1, F.lit(cap))
    return gaps.select(
        *keys, F.explode(F.sequence(F.date_add(F.col(date_col), 1), F.date_add(F.col(date_col), n))).alias(out)
    )


def period_change(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, lag: int, prev: str
) -> DataFrame:
    """Attach the value ``lag`` rows earlier in the key (rows, not calendar periods).

    Meant for per-period aggregates, whose row count the calendar bounds.
    """
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(prev, F.lag(value, lag).over(w))
