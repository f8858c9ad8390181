"""Helpers shared by the text operators: Arrow batches in, Arrow batches out, and saved stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import fresh_output_path

HELD_OUT_REMAINDER = 2
SLICE_BYTES = 2_000_000


def map_batches(
    df: DataFrame,
    schema: str,
    start: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Call ``start`` once in each task and the function it returns on every slice of its rows.

    A slice is a run of rows of about ``slice_bytes`` bytes in all, or one longer row, so that what
    the function builds from it stays small whatever the length of the texts. State kept by the
    function (a word cache, a broadcast model) lives as long as the task and is rebuilt when the
    task is run again, so a lost executor costs only its own tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, slice_bytes):
                yield work(part)

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows wherever its strings have filled another ``slice_bytes``."""
    filled = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            filled += np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(filled // slice_bytes)) + 1
    for first, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(first, end - first)


def replace_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array], drop: tuple[str, ...] = ()) -> pa.RecordBatch:
    """The batch without the columns in ``drop``, followed by ``columns``."""
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n not in drop and n not in columns}
    return pa.RecordBatch.from_pydict({**kept, **columns})


def save_stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach instead of from lineage.
    """
    spark = df.sparkSession
    path = fresh_output_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold_of(key: Column, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the key's text, modulo ``folds``. NULL keys fall in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def held_out(key: Column, folds: int) -> Column:
    """True for the rows that training must not see."""
    return fold_of(key, folds) == HELD_OUT_REMAINDER
