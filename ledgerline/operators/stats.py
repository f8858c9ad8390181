"""Statistics per group: percentiles, outliers, running median, mode, correlation, scaling."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.keys import attach_group_values


def group_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact, linearly interpolated percentiles (position p*(n-1)) of non-NULL values per group.

    ``percentile`` keeps a value-to-count map per group and merges partial maps
    across tasks, so memory follows the distinct values of a group, not its rows.
    """
    agg = F.percentile(F.col(value), F.array(*[F.lit(p) for p in probs])).alias("_p")
    g = df.groupBy(*keys).agg(agg)
    return g.select(*keys, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def iqr_outliers(df: DataFrame, keys: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Rows plus q1, q3 of their group and ``is_outlier``: 1 if strictly outside the fences.

    0 also when the value or the quartiles are NULL.
    """
    q = group_percentiles(df, keys, value, [0.25, 0.75], ["q1", "q3"])
    rows = attach_group_values(df, q, keys)
    # Fences in decimal arithmetic: a value lying exactly on a fence must not be
    # pushed outside by binary rounding of q1 + k * (q3 - q1).
    dec = "decimal(24,8)"
    v, q1, q3 = F.col(value).cast(dec), F.col("q1").cast(dec), F.col("q3").cast(dec)
    kk = F.lit(str(k)).cast("decimal(10,4)")
    out = (v < q1 - kk * (q3 - q1)) | (v > q3 + kk * (q3 - q1))
    return rows.withColumn("is_outlier", F.when(out, F.lit(1)).otherwise(F.lit(0)))


MEDIAN_BLOCK_ROWS = 256
MEDIAN_BINS = 2000


def _running_medians(values: np.ndarray, start_vals, start_counts) -> np.ndarray:
    """Running medians of a value stream appended to a multiset given as (values, counts).

    Works on blocks of rows. Within a block of b rows the middle ranks can only reach values
    at most b ranks from where they were, so counting among those few values is enough,
    however many distinct values there are. NaN stands for a missing value, which is not
    counted; the median of no values is NaN.
    """
    present = ~np.isnan(values)
    domain = np.unique(np.concatenate([np.asarray(start_vals, dtype="float64"), values[present]]))
    counts = np.zeros(len(domain), dtype="int64")
    np.add.at(counts, np.searchsorted(domain, start_vals), np.asarray(start_counts, dtype="int64"))
    places = np.searchsorted(domain, values)
    medians = np.full(len(values), np.nan)
    for start in range(0, len(values), MEDIAN_BLOCK_ROWS):
        block = slice(start, start + MEDIAN_BLOCK_ROWS)
        new = np.flatnonzero(present[block])
        added = places[block][new]
        upto = np.cumsum(counts)
        size = (upto[-1] if len(upto) else 0) + np.cumsum(present[block])
        some = size > 0
        if not some.any():
            continue
        lower, upper = (size + 1) // 2, size // 2 + 1
        lo = np.searchsorted(upto, max(lower[some].min() - len(added), 0))
        hi = min(np.searchsorted(upto, upper.max()), len(domain) - 1)
        inside = (added >= lo) & (added <= hi)
        near = np.union1d(lo + np.flatnonzero(counts[lo : hi + 1]), added[inside])
        seen = np.zeros((len(size), len(near)), dtype="int64")
        seen[new[inside], np.searchsorted(near, added[inside])] = 1
        seen[0] += counts[near]
        seen = seen.cumsum(axis=0).cumsum(axis=1)
        below = np.zeros(len(size), dtype="int64")
        below[new[added < lo]] = 1
        below = below.cumsum() + (upto[lo - 1] if lo else 0)
        first = (seen < (lower - below)[:, None]).sum(axis=1)[some]
        second = (seen < (upper - below)[:, None]).sum(axis=1)[some]
        medians[block][some] = (domain[near[first]] + domain[near[second]]) / 2.0
        np.add.at(counts, added, 1)
    return medians


def renewed(df: DataFrame) -> DataFrame:
    """The same table with new column identities, so that it can be joined with what it was made from."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def values_near_median(x: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What each chunk must know of the earlier values of its key to follow their median.

    ``x`` has the columns ``keys`` (no NULLs), _chunk and _value. Returns keys, _chunk, _value and _times. All
    values near the median come as they are; those below and above only as the number of times that minus and plus infinity stand in.

    The values of a key are sorted into at most 2 x ``MEDIAN_BINS`` + 1 bins that are narrow around its median. Counts
    per chunk and bin show which bins hold the wanted ranks, and only values of these bins
    are looked up. Keys that fit one chunk take no part.
    """
    counted = x.filter(F.col("_value").isNotNull() & ~F.isnan("_value"))
    spread = counted.groupBy(*keys).agg(F.percentile_approx("_value", [0.25, 0.5, 0.75], 1000).alias("_q"))
    chunks = x.groupBy(*keys, "_chunk").agg(F.count(F.nanvl("_value", F.lit(None).cast("double"))).alias("_size"))
    several = chunks.groupBy(*keys).agg(F.count("*").alias("_chunks")).filter("_chunks > 1")
    if several.isEmpty():
        return renewed(x.select(*keys, "_chunk", "_value", F.lit(0).cast("long").alias("_times")).limit(0))
    # Each of these keys fills a chunk or starts or ends in one, so there are fewer than two for every chunk.
    spread = spread.join(several, list(keys)).select(*keys, F.col("_q")[1].alias("_middle"), ((F.col("_q")[2] - F.col("_q")[0]) * 4 / MEDIAN_BINS).alias("_width"))
    place = F.floor((F.col("_value") - F.col("_middle")) / F.when(F.col("_width") > 0, F.col("_width")).otherwise(1.0))
    binned = counted.join(F.broadcast(renewed(spread)), list(keys)).withColumn("_bin", F.greatest(F.least(place, F.lit(MEDIAN_BINS)), F.lit(-MEDIAN_BINS)))
    values = binned.groupBy(*keys, "_bin", "_chunk", "_value").agg(F.count("*").alias("_times"))

    cells = renewed(values.groupBy(*keys, "_bin", "_chunk").agg(F.sum("_times").alias("_times")))
    every = renewed(chunks).join(renewed(cells.select(*keys, "_bin").distinct()), list(keys)).join(cells, [*keys, "_bin", "_chunk"], "left")
    earlier = Window.partitionBy(*keys, "_bin").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    every = every.withColumn("_earlier", F.coalesce(F.sum("_times").over(earlier), F.lit(0)))
    whole = Window.partitionBy(*keys, "_chunk")
    every = every.withColumns({"_upto": F.sum("_earlier").over(whole.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)), "_all": F.sum("_earlier").over(whole)})
    away = F.col("_size") + 2
    wanted = (F.col("_upto") >= F.col("_all") / 2 - away) & (F.col("_upto") - F.col("_earlier") <= F.col("_all") / 2 + away)
    bins = renewed(every.filter(wanted & (F.col("_all") > 0)).select(*keys, "_bin", "_chunk", "_earlier", "_upto", "_all"))

    looked_up = renewed(values).withColumnRenamed("_chunk", "_from").join(bins.select(*keys, "_bin", "_chunk"), [*keys, "_bin"]).filter("_from < _chunk")
    near = looked_up.groupBy(*keys, "_chunk", "_value").agg(F.sum("_times").alias("_times"))
    others = bins.groupBy(*keys, "_chunk").agg(F.min(F.col("_upto") - F.col("_earlier")).alias("_below"), F.max("_all").alias("_all"), F.max("_upto").alias("_upto"))
    outside = F.array(
        F.struct(F.lit(float("-inf")).alias("_value"), F.col("_below").alias("_times")),
        F.struct(F.lit(float("inf")).alias("_value"), (F.col("_all") - F.col("_upto")).alias("_times")),
    )
    return renewed(near.unionByName(others.select(*keys, "_chunk", F.inline(outside)).filter("_times > 0")))


def running_median(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    id_col: str,
    out: str,
    strategy: str = "split",
    chunk_rows: int | None = None,
) -> DataFrame:
    """Exact median of the non-NULL values of each row and all rows before it in its key.

    SQL ``median`` refuses ordered frames, and a growing frame re-reads the prefix for
    every row (quadratic). ``order`` columns sort ascending with NULLs first.

    * ``plain``: one ``applyInPandas`` task per key streams its rows in blocks. A key must fit one
      worker.
    * ``split``: exact for any key size. Rows are numbered along (key, order) and
      cut into chunks of ``chunk_rows`` numbers, one cogrouped ``applyInPandas`` task each. Its n values can
      move the median by at most n ranks, so a chunk starts from the earlier values around their
      median, see ``values_near_median``, and needs only the number of all others.
    """
    from ledgerline.operators.sequence import DEFAULT_CHUNK_ROWS, in_key_order, number_rows

    cols = list(dict.fromkeys([*keys, *order, id_col, value]))
    base = df.select(*cols)
    in_schema = T.StructType([df.schema[c] for c in cols])
    out_schema = T.StructType(list(in_schema.fields) + [T.StructField(out, T.DoubleType())])

    if strategy == "plain":
        def medians(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(list(order), na_position="first", kind="mergesort")
            vals = pdf[value].to_numpy(dtype="float64", na_value=float("nan"))
            pdf[out] = pd.Series(_running_medians(vals, [], []), index=pdf.index, dtype="float64")
            return pdf

        return base.groupBy(*keys).applyInPandas(medians, out_schema)

    size = chunk_rows or DEFAULT_CHUNK_ROWS
    sort = in_key_order(keys, [F.col(c).asc_nulls_first() for c in order])
    x = number_rows(base, sort, "_row").withColumn("_chunk", F.floor(F.col("_row") / size))
    # A NULL key must meet itself in the joins below: each key becomes an is-NULL flag and a text.
    enc = [f"_m{i}{part}" for i in range(len(keys)) for part in "nv"]
    flags = [c for k in keys for c in (F.col(k).isNull(), F.coalesce(F.col(k).cast("string"), F.lit("")))]
    x = x.withColumns(dict(zip(enc, flags)))
    before = values_near_median(x.select(*enc, "_chunk", F.col(value).cast("double").alias("_value")), enc)
    row_cols = [*enc, "_chunk", "_row", *cols]

    def chunk_medians(rows: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row", kind="mergesort")
        vals = rows[value].to_numpy(dtype="float64", na_value=float("nan"))
        seed_v, seed_c = earlier["_value"].to_numpy(dtype="float64"), earlier["_times"].to_numpy(dtype="int64")
        res = rows[cols].copy()
        res[out] = pd.Series(_running_medians(vals, seed_v, seed_c), index=rows.index, dtype="float64")
        return res

    grouped_rows = x.select(*row_cols).groupBy(*enc, "_chunk")
    return grouped_rows.cogroup(before.groupBy(*enc, "_chunk")).applyInPandas(chunk_medians, out_schema)


def group_mode(df: DataFrame, keys: Sequence[str], value: str, count_col: str) -> DataFrame:
    """Most frequent value per group with its count; ties go to the smallest value."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count_col))
    w = Window.partitionBy(*keys).orderBy(F.col(count_col).desc(), F.col(value).asc_nulls_first())
    return counts.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def pearson(x: str, y: str) -> Column:
    """Pearson r as an aggregate; NULL with fewer than two pairs or zero variance.

    Callers drop incomplete pairs first. ``try_divide`` avoids the division-by-zero
    error that ANSI mode raises on a constant column.
    """
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def min_max_scaler(df: DataFrame, cols: Sequence[str]) -> dict:
    """Min and max of each column (NULLs skipped), from one aggregate job.

    The result is one row of 2 x len(cols) numbers; using them as literals keeps the
    scoring pass a single narrow projection (several scalar subqueries would each
    re-run the aggregate).
    """
    row = df.agg(*[a for c in cols for a in (F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"))]).first()
    return row.asDict()


def scaled(c: str, bounds: dict) -> Column:
    """(x - min) / (max - min) with bounds from ``min_max_scaler``; NULL when max = min or unknown."""
    lo, hi = bounds[f"min_{c}"], bounds[f"max_{c}"]
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    return F.try_divide(F.col(c) - F.lit(lo), F.lit(hi) - F.lit(lo))
