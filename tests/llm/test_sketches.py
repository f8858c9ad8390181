"""Fingerprints by a fixed share of hashes, against exact shingle sets of small made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.sketches import as_text, containment, likeness, merged, threshold, with_sketch


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = lambda n: " ".join(rng.choice("abcdefgh") for _ in range(n))  # made-up texts with many repeated shingles
    base = words(3000)
    return [None, "", " \t\n", "One", "one\v", "one two", "Été two  three\nfour FIVE six", base, base[:3000], words(3000), base + " " + words(500), "x" * 200_000]


def test_keeping_all_hashes_gives_exact_likeness_and_containment(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    full = with_sketch(rows, share=1.0)
    pairs = full.alias("a").join(full.alias("b"), F.col("a.id") <= F.col("b.id"))
    found = pairs.select("a.id", F.col("b.id").alias("other"), likeness("a.sketch", "b.sketch").alias("like"), containment("a.sketch", "b.sketch").alias("part"))
    for r in found.collect():
        a, b = shingles(texts[r.id]), shingles(texts[r.other])
        assert r.like == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert r.part == pytest.approx(len(a & b) / len(a) if a else 1.0)


def test_a_fingerprint_is_what_lies_below_the_threshold_or_the_smallest_hash(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    both = with_sketch(with_sketch(rows, out="every", share=1.0), share=0.125)
    for r in both.collect():
        low = [h for h in r.every if h < threshold(0.125)]
        assert r.sketch == (low or r.every[:1])
        assert r.every == sorted(set(r.every)) and len(r.every) == len(shingles(r.text))


def test_merged_fingerprints_equal_the_fingerprint_of_the_joined_shingles(spark):
    rng = random.Random(3)
    one, other = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(800)) for _ in range(2))
    r = with_sketch(with_sketch(spark.createDataFrame([(one, other)], "a string, b string"), "a", "x"), "b", "y")
    r = r.select("x", "y", merged(F.array("x", "y")).alias("both"), as_text("x").alias("text")).first()
    assert r.both == sorted({*r.x, *r.y})
    assert r.text == "".join(f"{h % 2**64:016x}" for h in r.x)


def test_rows_and_clashing_columns_stay(spark):
    rows = spark.createDataFrame([(1, "a b", "kept"), (1, "a b", "kept"), (None, None, None)], "kept int, text string, words string")
    found = with_sketch(rows.withColumn("sketch", F.lit("old")).withColumn("a.b", F.lit(0)))
    assert found.columns == ["kept", "text", "words", "a.b", "sketch"]
    first, second, last = found.collect()
    assert first == second and len(first.sketch) == 1 and last.sketch == []
    assert with_sketch(rows.limit(0)).count() == 0
