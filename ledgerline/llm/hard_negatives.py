"""Hard negatives for contrastive training: vectors of another label that score almost as high as a positive.

Scores are exact integer inner products. The vectors that an anchor is compared with are packed by
block: for every dimension one wide integer holds that component of all vectors, each in a
field of its own and raised to be positive. An anchor's component then multiplies all of them at once,
and after the last dimension each field holds a score, raised by a known amount.

Anchors are taken in blocks of a bounded number. Each block is sent to all tasks and compared with
every vector where that vector lies, so vectors are not copied or shuffled, and a task passes on
only the best few for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import save_stage

ANCHORS_AT_ONCE = 10_000
VECTORS_AT_ONCE = 4096
LARGEST = 2.0**53


def whole_vectors(df: DataFrame, is_anchor: Column, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """The usable rows as key, label, ``parts`` (the components times ``scale``, rounded down) and is_anchor."""
    scaled = df.select(
        F.col(key).cast("long").alias("key"),
        F.col(label).cast("string").alias("label"),
        F.transform(vector, lambda x: x.cast("double") * scale).alias("scaled"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    usable = scaled.dropna().filter(F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)))
    whole = usable.select("key", F.struct("label", F.transform("scaled", lambda x: F.floor(x)).alias("parts"), "is_anchor").alias("row"))
    return whole.groupBy("key").agg(F.min("row").alias("row")).select("key", "row.*")


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers; missing components are 0."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = places < width
    out = np.zeros((len(vectors), width), np.int64)
    out[rows[inside], places[inside]] = vectors.flatten().to_numpy(zero_copy_only=False)[inside]
    return out


class PackedVectors:
    """A block of vectors that is multiplied with one anchor at a time."""

    def __init__(self, vectors: np.ndarray, largest: int):
        """``largest`` is the greatest component that an anchor can have after it is raised."""
        self.size, self.width = vectors.shape
        self.raised = int(-vectors.min(initial=0))
        fields = vectors + self.raised
        self.sums = fields.sum(1)
        bits = (int(fields.max(initial=0)) * largest * self.width).bit_length()
        self.field = next(size for size in (4, 8, 16) if bits <= 8 * size)
        self.columns = [self._pack(column) for column in fields.T]

    def _pack(self, column: np.ndarray) -> int:
        if self.field == 4:
            return int.from_bytes(column.astype("<u4").tobytes(), "little")
        spread = np.zeros((self.size, self.field // 8), "<i8")
        spread[:, 0] = column
        return int.from_bytes(spread.tobytes(), "little")

    def scores(self, anchor: list[int], anchor_raised: int) -> np.ndarray:
        """Inner products of all vectors with the anchor, whose components are given raised by ``anchor_raised``."""
        total = sum(part * column for part, column in zip(anchor, self.columns, strict=True) if part)
        fields = np.frombuffer(total.to_bytes(self.size * self.field, "little"), "<u4" if self.field == 4 else "<i8")
        lowest = fields.astype(np.int64)[:: max(self.field // 8, 1)]
        return lowest - anchor_raised * self.sums - self.raised * (sum(anchor) - self.width * anchor_raised)


def first_best(scores: np.ndarray, keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` highest scores with their keys, smaller keys first on ties."""
    if len(scores) > n:
        high = scores >= np.partition(scores, -n)[-n]
        scores, keys = scores[high], keys[high]
    order = np.lexsort((keys, -scores))[:n]
    return scores[order], keys[order]


def best_in_tasks(vectors: DataFrame, anchors: pa.Table, n: int, same_label: bool) -> DataFrame:
    """Compare all vectors with a block of anchors: columns anchor, slot, key and score.

    ``anchors`` has key, label, parts and ``ranges``, for each slot the lowest and highest score that
    may enter it. Only vectors of the anchor's label are let in, or only those of other labels. A
    task keeps the first ``n`` of every slot.
    """
    width = max(pc.max(pc.list_value_length(anchors["parts"])).as_py(), 1)
    shared = vectors.sparkSession.sparkContext.broadcast(anchors.combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        labels = pc.unique(block["label"])
        own_keys, own_labels = block["key"].to_pylist(), pc.index_in(block["label"], labels).to_pylist()
        ranges = [[(r["low"], r["high"]) for r in slots] for slots in block["ranges"].to_pylist()]
        parts = matrix(block["parts"].chunk(0), width)
        raised = int(-parts.min(initial=0))
        parts = (parts + raised).tolist()
        largest = max(map(max, parts))
        best = {}
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                piece = batch.slice(start, VECTORS_AT_ONCE)
                keys = piece.column(0).to_numpy(zero_copy_only=False)
                found_labels = pc.fill_null(pc.index_in(piece.column(1), labels), -1).to_numpy(zero_copy_only=False)
                packed = PackedVectors(matrix(piece.column(2), width), largest)
                for i, (own_key, own_label) in enumerate(zip(own_keys, own_labels, strict=True)):
                    allowed = np.flatnonzero(((found_labels == own_label) == same_label) & (keys != own_key))
                    scores, others = packed.scores(parts[i], raised)[allowed], keys[allowed]
                    for slot, (low, high) in enumerate(ranges[i]):
                        inside = (scores >= low) & (scores <= high)
                        if inside.any():
                            old = best.get((i, slot), (scores[:0], others[:0]))
                            best[i, slot] = first_best(np.append(old[0], scores[inside]), np.append(old[1], others[inside]), n)
        for (i, slot), (scores, others) in best.items():
            columns = [np.full(len(scores), own_keys[i]), np.full(len(scores), slot), others, scores]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "slot", "key", "score"])

    found = vectors.select("key", "label", "parts").mapInArrow(run, "anchor long, slot long, key long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def mine(
    df: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """For every anchor and each of its best positives, the best vectors of other labels that don't beat the positive.

    An anchor's positives are the ``positives`` other vectors of its label with the highest scores. A
    negative scores at most as high as the positive and at least ``least_percent`` of that. Higher
    scores come first, then smaller keys. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows with a NULL key, label, vector or component take no part, nor do those with a component that is no
    finite number or beyond 2^53 after scaling. Of rows with the same key one counts, the smallest
    by label and components. A shorter vector is filled up with zeros. Scores must fit in a long. Other
    columns don't matter; without anchors the result is empty.
    """
    vectors = save_stage(whole_vectors(df, is_anchor, key, vector, label, scale), "whole-vectors")
    anchors = vectors.filter("is_anchor").drop("is_anchor")
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    any_score = F.array(F.struct(F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high")))
    found = []
    for number in range(blocks):
        block = anchors.filter(F.pmod(F.xxhash64("key"), F.lit(blocks)) == number)
        if block.isEmpty():
            continue
        best = save_stage(best_in_tasks(vectors, block.withColumn("ranges", any_score).toArrow(), positives, True), "positives")
        lowest = F.ceil(F.col("score").cast("decimal(20,0)") * least_percent / 100).cast("long")
        ranges = best.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("slot", "rank", lowest.alias("low"), F.col("score").alias("high")))).alias("ranges"))
        limits = block.join(ranges, F.col("key") == F.col("anchor")).select("key", "label", "parts", "ranges").toArrow()
        if limits.num_rows:
            near = best_in_tasks(vectors, limits, negatives, False).withColumnsRenamed({"key": "negative_id", "score": "negative_score"})
            chosen = best.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score"))
            found.append(save_stage(near.join(chosen, ["anchor", "slot"]), "hard-negatives"))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if not found:
        return df.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, found).withColumnRenamed("anchor", "anchor_id").select(columns)
