"""Bulk table changes: each takes a snapshot and returns the next one.

Row-by-row DML (insert, update, delete, merge, identity columns, cascading keys,
check-out procedures) becomes set operations over whole tables: joins against the
change set, ``when`` expressions, and anti joins. Callers write the result to a
new path, so a failed run leaves the previous snapshot untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import fold_trim
from ledgerline.operators.sequence import number_rows
from ledgerline.session import checkpoint_dir


def update_where(df: DataFrame, predicate: Column | None, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``predicate`` is true (every row when it is None)."""
    if predicate is None:
        return df.withColumns(assignments)
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where ``predicate`` is true; rows where it is NULL stay, as in SQL DELETE."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def backfill_column(df: DataFrame, col: str, default: Column) -> DataFrame:
    """Fill NULLs of an existing column with a default, keeping column order."""
    return df.withColumn(col, F.coalesce(F.col(col), default))


def retype_column(df: DataFrame, col: str, converted: Column) -> tuple[DataFrame, DataFrame]:
    """Replace ``col`` by ``converted`` in place; also return the rows whose non-NULL text did not convert.

    Rejected rows keep their original text. Both outputs come from one lazy plan.
    """
    x = df.withColumn("_new", converted)
    rejects = x.filter(F.col(col).isNotNull() & F.col("_new").isNull()).drop("_new")
    table = x.select(*[F.col("_new").alias(c) if c == col else F.col(c) for c in df.columns])
    return table, rejects


def consecutive_ids(df: DataFrame, order_col: str, out: str, partitions: int | None = None, start: int = 1, step: int = 1) -> DataFrame:
    """Number rows start, start + step, ... in ``order_col`` order with no gaps, as an identity column would.

    See ``number_rows``; no task sorts the whole table. To continue an earlier batch, start after the last id it gave.
    """
    numbered = number_rows(df, [F.col(order_col).asc_nulls_first()], "_number", partitions)
    return numbered.select((F.col("_number") * step + start).alias(out), *df.columns)


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str, op: str = "op", seq: str = "seq") -> DataFrame:
    """Merge a change batch into a table by key.

    Per key only the batch row with the highest ``seq`` counts. 'I' and 'U' replace
    every target row of that key by the batch row (or add it); 'D' removes them. Keys
    absent from the batch keep all their rows, repeats included. The latest change per
    key is a max-of-struct aggregate, so a key with many changes is reduced map-side.
    """
    cols = target.columns
    latest = batch.groupBy(key).agg(F.max(F.struct(seq, op, *[c for c in cols if c != key])).alias("_c"))
    latest = latest.select(key, "_c.*")
    kept = target.join(latest.select(key), key, "left_anti")
    upserts = latest.filter(F.col(op).isin("I", "U")).select(*cols)
    return kept.unionByName(upserts)


def cascade_delete(
    parent: DataFrame, parent_key: str, doomed: DataFrame, children: Sequence[tuple[DataFrame, str, str]]
) -> list[DataFrame]:
    """Delete parent rows whose key is in ``doomed`` and cascade down a chain of children.

    ``children`` lists (child, reference column, child key) pairs, each referencing the
    previous table; rows of a child whose reference names a removed row are removed in
    turn. Returns the surviving tables, parent first. Deletion sets are joined as
    distinct keys with semi and anti joins; nothing is collected.
    """
    keys = doomed.select(F.col(parent_key)).distinct()
    survivors = [parent.join(keys, parent_key, "left_anti")]
    removed_keys = keys
    for child, ref, child_key in children:
        gone = removed_keys.withColumnRenamed(removed_keys.columns[0], ref)
        kept = child.join(gone, ref, "left_anti") if ref in child.columns else child
        survivors.append(kept.select(*child.columns))
        removed_keys = child.join(gone, ref, "left_semi").select(F.col(child_key)).distinct()
    return survivors


def rekey(df: DataFrame, col: str, mapping: DataFrame, old: str = "old_key", new: str = "new_key") -> DataFrame:
    """Replace values of ``col`` found in ``mapping`` (old -> new); others stay. Row count is unchanged.

    A key that maps to several new ones raises an error when the result is computed, instead of taking one of them.
    Use ``key_change_outcomes`` to find out beforehand which changes clash.
    """
    several = F.raise_error(F.concat(F.lit("several new keys for "), F.col(old).cast("string")))
    one = F.when(F.min(new) == F.max(new), F.min(new)).when(F.count(new) > 0, several)
    m = mapping.groupBy(F.col(old).alias("_old")).agg(one.alias("_new"))
    joined = df.join(m, df[col] == m["_old"], "left")
    return joined.select(*[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == col else F.col(c) for c in df.columns])


def key_change_outcomes(requests: DataFrame, table: DataFrame, key: str, referenced: DataFrame | None = None) -> DataFrame:
    """Decide which key changes can be made at once: distinct old_key and new_key of ``requests``, with ``outcome``.

    The first of these that applies: ``unknown`` if no row has the old key, ``ambiguous`` if it asks for several new ones,
    ``blocked`` if it is among the keys in ``referenced`` (one column), ``taken`` if another row has the new key after all
    changes, else ``changed``. Rows may swap keys or pass them on in chains of any length. If several ask for one
    key, the smallest old key gets it.

    A request that waits for another row's key shares the fate of the chain's end: free, kept by its row, or closed to a
    circle, in which all can move. Each pass doubles the steps followed.
    """
    checkpoint_dir(table.sparkSession)
    held = table.select(F.col(key).alias("old_key")).dropna().distinct().withColumn("_held", F.lit(True))
    kept = referenced.select(F.col(referenced.columns[0]).alias("old_key")).dropna().distinct() if referenced is not None else held.select("old_key").limit(0)
    asked = requests.select("old_key", "new_key").distinct()
    per_key = asked.groupBy("old_key").agg(F.count("*").alias("_asked"))
    asked = asked.join(per_key, "old_key").join(held, "old_key", "left").join(kept.withColumn("_blocked", F.lit(True)), "old_key", "left")
    early = F.when(F.col("_held").isNull(), "unknown").when(F.col("_asked") > 1, "ambiguous").when(F.col("_blocked"), "blocked")
    asked = asked.select("old_key", "new_key", early.alias("early")).checkpoint()

    moves = asked.filter("early IS NULL").groupBy("new_key").agg(F.min("old_key").alias("old_key"))
    ends = moves.select("old_key", F.col("new_key").alias("end")).checkpoint()
    for _ in range(ends.count().bit_length() + 1):
        onward = ends.select(F.col("old_key").alias("end"), F.col("end").alias("_next"))
        joined = ends.join(onward, "end", "left").select("old_key", F.coalesce("_next", "end").alias("end"), (F.col("_next") != F.col("end")).alias("_moved")).checkpoint()
        ends = joined.select("old_key", "end")
        if joined.filter("_moved").isEmpty():
            break
    # An end that is itself on the move lies on a circle; any other end is free unless a row holds it.
    moving = moves.select(F.col("old_key").alias("end"))
    stuck = ends.join(moving, "end", "left_anti").join(held.select(F.col("old_key").alias("end")), "end", "left_semi")
    free = ends.join(stuck, "old_key", "left_anti").select("old_key", F.lit("changed").alias("late"))
    return asked.join(free, "old_key", "left").select("old_key", "new_key", F.coalesce("early", "late", F.lit("taken")).alias("outcome"))


def allocate_available(
    items: DataFrame,
    requests: DataFrame,
    item_key: str,
    status_col: str,
    request_id: str,
    request_item: str,
    available_value: str = "yes",
    taken_value: str = "no",
) -> tuple[DataFrame, DataFrame]:
    """Serve requests for scarce items: the first request (by id) for an available item wins.

    A request is 'issued' when its item exists, is available (status equal to
    ``available_value`` ignoring case and surrounding spaces) and no earlier request
    took it; every other request is 'rejected'. Returns (outcomes, items with the
    issued ones set to ``taken_value``). Failures are rows, never errors.
    """
    available = items.filter(fold_trim(status_col) == available_value.lower()).select(
        F.col(item_key).alias(request_item)
    ).distinct()
    candidates = requests.join(available, request_item, "left_semi")
    winners = candidates.groupBy(request_item).agg(F.min(request_id).alias("_winner"))
    outcome = requests.join(winners, request_item, "left").select(
        request_id,
        request_item,
        F.when(F.col("_winner") == F.col(request_id), "issued").otherwise("rejected").alias("outcome"),
    )
    issued = winners.select(F.col(request_item).alias("_issued"))
    updated = items.join(issued, items[item_key] == issued["_issued"], "left").select(
        *[F.when(F.col("_issued").isNotNull(), F.lit(taken_value)).otherwise(F.col(c)).alias(c) if c == status_col else F.col(c)
          for c in items.columns]
    )
    return outcome, updated


def append_rows(table: DataFrame, rows: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Append rows by column name; columns the rows omit take their default (or NULL).

    Defaults may be expressions (e.g. the current date). Types follow the table.
    """
    defaults = defaults or {}
    filled = rows
    for f in table.schema.fields:
        if f.name not in rows.columns:
            filled = filled.withColumn(f.name, defaults.get(f.name, F.lit(None)).cast(f.dataType))
    return table.unionByName(filled.select(*[F.col(f.name).cast(f.dataType) for f in table.schema.fields]))


def update_matching(df: DataFrame, keys: DataFrame, key: str, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows whose ``key`` is in ``keys`` (exact match); the key set is made
    distinct first, so the join never multiplies rows."""
    k = keys.select(F.col(keys.columns[0]).alias("_hit")).filter(F.col("_hit").isNotNull()).distinct()
    j = df.join(k, df[key] == k["_hit"], "left")
    hit = F.col("_hit").isNotNull()
    return j.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c) for c in df.columns])
