"""Token sequences written in training order, as shards of fixed-length records.

Every sequence gets a global slot by a keyed permutation of all sequence numbers: a Feistel network
permutes the next power of four, and numbers that fall outside the table walk on along their cycle
until they are inside. Shard k holds the slots from k times the shard's size on, in order, and each
record has the same length, so training reads sequentially and resumes at any slot by arithmetic.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import SLICE_BYTES, save_stage, slices
from ledgerline.session import fresh_output_path
from ledgerline.sources import read_table

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 16_384
RECORD_END = "\0\0"  # closes each record, written by Spark as the line separator
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def permute(numbers: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """Keyed permutation of the numbers 0 to ``size - 1``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, rounds, np.uint64)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a tiktoken vocabulary file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, Path(path).read_text().splitlines())}


def sequences(df: DataFrame, ranks: dict[bytes, int], text: str, length: int) -> DataFrame:
    """Pack all texts into sequences of ``length`` tokens: columns task, number, tokens.

    Texts follow each other within a task, each closed by the id after the last rank; the task's last
    sequence is filled up with that id. ``tokens`` holds unsigned 16-bit integers, low byte first.
    """
    if len(ranks) >= 1 << 16:
        raise ValueError("token ids need more than 16 bits")
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        end, task, number = len(shared.value), TaskContext.get().partitionId(), 0
        held = np.empty(0, np.uint16)

        def packed(rows: np.ndarray) -> pa.RecordBatch:
            numbers = np.arange(number, number + len(rows))
            columns = {"task": pa.array(np.full(len(rows), task, np.int32)), "number": pa.array(numbers)}
            return pa.RecordBatch.from_pydict(columns | {"tokens": pa.array([r.tobytes() for r in rows], pa.binary())})

        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                found = [np.array([*coder.encode_ordinary(t.as_py() or ""), end], np.uint16) for t in part.column(0)]
                held = np.concatenate([held, *found])
                full = len(held) // length
                if full:
                    yield packed(held[: full * length].reshape(full, length))
                    held, number = held[full * length :], number + full
        if len(held):
            yield packed(np.concatenate([held, np.full(length - len(held), end, np.uint16)]).reshape(1, length))

    return df.select(text).mapInArrow(run, "task int, number long, tokens binary")


def write_in_training_order(
    df: DataFrame,
    vocabulary: str,
    path: str,
    key: int = 1,
    text: str = "text",
    length: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Write all texts as shuffled token sequences under ``path``, which must not exist yet.

    Returns a row for each shard: shard, path, first_slot, n_sequences, record_bytes. The order depends
    on ``key``, the texts and how the input is dealt to tasks. NULL and empty texts give only their
    closing id. An empty table gives no shard. The packed sequences are saved first, so that a
    lost executor can't change their numbers.
    """
    spark = df.sparkSession
    packed = save_stage(sequences(df, read_ranks(vocabulary), text, length), "token-sequences")
    counts = dict(packed.groupBy("task").count().collect())  # a row for each task
    size = sum(counts.values())
    if not size:
        return spark.createDataFrame([], "shard int, path string, first_slot long, n_sequences long, record_bytes int")
    first = np.zeros(max(counts) + 1, np.int64)
    first[sorted(counts)] = np.cumsum([0, *(counts[t] for t in sorted(counts))])[:-1]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each sequence its slot, and compress those of one shard together for the shuffle."""
        for batch in batches:
            task, number, tokens = batch.columns
            slots = permute(first[task.to_numpy()] + number.to_numpy(), size, key)
            order = np.argsort(slots)
            cuts = np.flatnonzero(np.diff(slots[order] // shard_sequences)) + 1
            parts = [p for p in np.split(order, cuts) if len(p)]
            columns = {
                "shard": pa.array([int(slots[p[0]]) // shard_sequences for p in parts], pa.int32()),
                "slots": pa.array([slots[p].tobytes() for p in parts], pa.binary()),
                "tokens": pa.array([zstandard.compress(b"".join(tokens.take(pa.array(p)).to_pylist())) for p in parts], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put one shard in order; a task holds no more than that."""
        slots, records = [np.empty(0, np.int64)], []
        for batch in batches:
            for found, tokens in zip(batch.column(1), batch.column(2), strict=True):
                slots.append(np.frombuffer(found.as_buffer(), np.int64))
                records.append(np.frombuffer(zstandard.decompress(tokens.as_py()), f"V{2 * length}"))
        order = np.argsort(np.concatenate(slots))
        records = np.concatenate(records)[order] if records else []
        for at in range(0, len(order), 1000):
            yield pa.RecordBatch.from_pydict({"value": pa.array([r.tobytes() for r in records[at : at + 1000]], pa.binary())})

    (
        packed.mapInArrow(deal, "shard int, slots binary, tokens binary")
        .repartitionById(-(-size // shard_sequences), "shard")
        .mapInArrow(in_order, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", RECORD_END)
        .text(path)
    )
    record = 2 * length + len(RECORD_END)
    number = F.regexp_extract("path", r"part-(\d+)-", 1).cast("int")
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            number.alias("shard"),
            "path",
            (number.cast("long") * shard_sequences).alias("first_slot"),
            (F.col("length") / record).cast("long").alias("n_sequences"),
            F.lit(record).alias("record_bytes"),
        )
    )


def read_slots(shards: DataFrame, first: int, end: int) -> DataFrame:
    """Read the slots from ``first`` up to ``end`` back: columns slot and tokens, an array of ids.

    ``shards`` is what writing returned. Only shards that hold such slots are opened.
    """
    needed = shards.filter((F.col("first_slot") < end) & (F.col("first_slot") + F.col("n_sequences") > first)).collect()
    spark = shards.sparkSession
    if not needed:
        return spark.createDataFrame([], "slot long, tokens array<int>")
    record = needed[0]["record_bytes"]
    starts = {r["path"]: r["first_slot"] for r in needed}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = np.frombuffer(content.as_buffer(), np.uint16).reshape(-1, record // 2)[:, :-1]
                slots = starts[path] + np.arange(len(rows))
                wanted = (slots >= first) & (slots < end)
                yield pa.RecordBatch.from_pydict(
                    {"slot": pa.array(slots[wanted]), "tokens": pa.array(list(rows[wanted].astype(np.int32)), pa.list_(pa.int32()))}
                )

    files = spark.read.format("binaryFile").load([*starts]).select("path", "content")
    return files.mapInArrow(run, "slot long, tokens array<int>")


def write_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents in training order to a new folder under the session's output folder.

    ``vocabulary`` defaults to the multilingual byte-level ranks in the folder named by ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return write_in_training_order(read_table(spark, root, "documents"), vocabulary, fresh_output_path(spark, "training-order"))
