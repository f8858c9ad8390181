"""Near-duplicate documents by SimHash, found through anchor points of a covering code.

A fingerprint has 64 bits. Two fingerprints that differ in at most ``d`` bits differ in at most
``d // 2`` bits in one of their two halves, so each half is searched on its own. The anchors of a
half are the codewords of the [31, 26] Hamming code, which covers all 31-bit words with radius 1
(the 32nd bit is part of the anchor's other coordinate and is free). Every fingerprint is copied to
all anchors within that radius plus the half's threshold; then any pair within the threshold shares
the anchor nearest to either of the two, and comparing the fingerprints at each anchor finds it.

Only distinct fingerprints are copied and compared, so thousands of identical documents cost as
much as one. At an anchor, a fingerprint that was linked is not compared with again, which keeps a
dense group from making a link for each of its pairs while its members stay connected.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import smallest_reachable
from ledgerline.llm.frames import map_batches, replace_columns, save_stage
from ledgerline.sources import read_table

HASH_SEED = 42
CODE_BITS = 31
CODE_RADIUS = 1


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 if the text has no word.

    Words are parted by ASCII white space and A-Z are lower-cased. A text of fewer words than a
    shingle is one shingle. A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(line, HASH_SEED)
    ends = list(itertools.accumulate([len(w) + 1 for w in words]))
    starts = [0, *ends]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1 :], strict=False)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    set_bits = np.packbits(2 * np.add.reduce(bits, axis=0, dtype=np.int32) > len(bits))
    return int.from_bytes(set_bits.tobytes(), "big")


def with_fingerprints(df: DataFrame, shingle_words: int = 3, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Replace the column ``text`` by its 64-bit fingerprint, stored as a signed long."""
    kept = [f for f in df.schema if f.name not in (text, out)]

    def start():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column(batch.schema.names.index(text))
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            return replace_columns(batch, {out: pa.array(found.view(np.int64))}, drop=(text,))

        return work

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{out}` long"])
    return map_batches(df.select(*(F.col(f"`{f.name}`") for f in kept), F.col(text).cast("binary").alias(text)), schema, start)


@functools.cache
def error_patterns(weight: int) -> dict[int, np.ndarray]:
    """31-bit patterns of at most ``weight`` bits, by their syndrome in the Hamming code.

    Bit i of a word has the syndrome i + 1, so the codewords are the words whose set positions,
    counted from 1, cancel out under exclusive or.
    """
    found: dict[int, list[int]] = {}
    for n in range(weight + 1):
        for places in itertools.combinations(range(CODE_BITS), n):
            syndrome = functools.reduce(lambda a, b: a ^ b, (p + 1 for p in places), 0)
            found.setdefault(syndrome, []).append(sum(1 << p for p in places))
    return {s: np.array(v, np.int64) for s, v in found.items()}


def syndromes(words: np.ndarray) -> np.ndarray:
    """Hamming syndrome of each 31-bit word."""
    out = np.zeros(len(words), np.int64)
    for place in range(CODE_BITS):
        out ^= ((words >> place) & 1) * (place + 1)
    return out


def anchors(fingerprints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of all anchors near each fingerprint, for both halves."""
    near = error_patterns(CODE_RADIUS + max_bits // 2)
    rows, keys = [], []
    for half in (0, 1):
        words = (fingerprints.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & ((1 << CODE_BITS) - 1)
        found = syndromes(words)
        for syndrome, patterns in near.items():
            at = np.flatnonzero(found == syndrome)
            rows.append(np.repeat(at, len(patterns)))
            keys.append(((words[at, None] ^ patterns) | half << CODE_BITS).ravel())
    return np.concatenate(rows), np.concatenate(keys)


def links_at_anchor(found: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all distinct fingerprints of one anchor which are within ``max_bits``.

    Walks each connected group from a first member; what it reaches leaves the rest, so that a
    dense group takes a few passes instead of one comparison for each pair.
    """
    rest = found
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            member = reached.pop()
            near = np.bitwise_count(rest ^ member) <= max_bits
            if near.any():
                linked = rest[near]
                yield np.full(len(linked), member), linked
                reached.extend(linked)
                rest = rest[~near]


def near_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (src, dst) between distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one column, ``fingerprint``, without repeats. Not every pair is returned,
    but any two fingerprints within ``max_bits`` are connected by a chain of links.
    """

    def copy_to_anchors():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = anchors(values, max_bits)
            return pa.RecordBatch.from_pydict({"anchor": pa.array(keys), "fingerprint": pa.array(values[rows])})

        return work

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            ends, values = members.offsets.to_numpy(), members.values.to_numpy(zero_copy_only=False).view(np.uint64)
            src, dst = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for a, b in zip(ends, ends[1:], strict=False):
                for one, other in links_at_anchor(values[a:b], max_bits):
                    src.append(one)
                    dst.append(other)
            yield pa.RecordBatch.from_pydict({"src": pa.array(np.concatenate(src).view(np.int64)), "dst": pa.array(np.concatenate(dst).view(np.int64))})

    return (
        map_batches(fingerprints, "anchor long, fingerprint long", copy_to_anchors)
        .groupBy("anchor")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(compare, "src long, dst long")
        .distinct()
    )


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of at most ``max_bits`` bits a step.

    Returns ``key``, ``fingerprint`` and ``component_id``, the smallest key reachable from the
    document. Each row of ``df`` gives one row: repeated rows stay. Documents without a word, NULL
    texts among them, share fingerprint 0 and are linked like any others. A NULL key never names a
    component unless all keys of the component are NULL.
    """
    prints = save_stage(with_fingerprints(df.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle_words), "fingerprints")
    nodes = save_stage(prints.groupBy("fingerprint").agg(F.min("key").alias("label")), "distinct-fingerprints")
    links = save_stage(near_links(nodes.select("fingerprint"), max_bits), "fingerprint-links")
    groups = smallest_reachable(nodes.withColumnRenamed("fingerprint", "node"), links)
    return prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint").select(
        F.col("key").alias(key), "fingerprint", F.col("label").alias("component_id")
    )


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
