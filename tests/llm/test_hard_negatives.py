"""Hard negatives against a plain comparison of all anchors with all vectors of small made-up tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives
from ledgerline.llm.hard_negatives import PackedVectors, mine

SCHEMA = "vec_id long, embedding array<double>, label int"


def expected(rows: list[tuple], positives: int = 5, negatives: int = 5) -> set[tuple]:
    usable = {}
    for key, vector, label in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = (str(label), [math.floor(256 * x) for x in vector])
            usable[key] = min(usable.get(key, row), row)
    out = set()
    for anchor, (label, parts) in usable.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(parts, v, strict=False)), k, lab) for k, (lab, v) in usable.items() if k != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            near = [s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            out |= {(anchor, positive, i + 1, k, -p, -s) for i, (s, k, _) in enumerate(near)}
    return out


@pytest.mark.parametrize("size", [0.4, 50.0, 3e6])
def test_negatives_equal_a_plain_comparison(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-size, size) for _ in range(6)], rng.randrange(3)) for i in range(200)]
    rows += [(200 + i, rows[3][1], i % 3) for i in range(60)]  # made-up copies of one vector: all tie
    rows += [(300, [size], 1), (301, [], 1), (302, None, 1), (303, [float("nan")] * 6, 1), (304, [math.inf] * 6, 1), (305, [None, 1.0], 1)]
    rows += [(310, [1.0] * 6, None), (None, [1.0] * 6, 1), rows[10], rows[10], (20, [0.1] * 6, 2)]
    found = mine(spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit("x")), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == expected(rows)
    assert len(found) == len({tuple(r) for r in found})


def test_packed_scores_are_exact_inner_products():
    rng = np.random.default_rng(1)
    for size in (1, 300, 10**6, 2**29):
        vectors, anchor = rng.integers(-size, size, (50, 4), endpoint=True), rng.integers(-size, size, 4, endpoint=True)
        raised = int(max(-anchor.min(), 0))
        packed = PackedVectors(vectors, int(anchor.max()) + raised)
        assert (packed.scores((anchor + raised).tolist(), raised) == vectors @ anchor).all()


def test_tables_without_rows_or_partners_give_no_rows(spark):
    table = spark.createDataFrame([(10, [1.0], 1), (20, [1.0], 2)], SCHEMA)
    assert mine(table, F.col("vec_id") % 10 == 0).count() == 0
    assert mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
