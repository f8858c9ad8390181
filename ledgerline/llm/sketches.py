"""Document fingerprints that keep a fixed share of all shingle hashes.

A text's fingerprint holds the hash of every word shingle that falls below one threshold, the same
for all texts. A short text therefore gives few hashes and a long one many, and the fingerprints
of texts of very unequal length can still be compared: the share of a text's hashes that also
stand in another's estimates how much of the first text the other one contains. The fingerprint of several
texts together is the union of theirs, less what only stood in as a smallest hash.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_SHARE = 1 / 8
SPACE = " \t\n\x0b\f\r"


def threshold(share: float) -> int:
    """The signed 64-bit number that ``share`` of all hashes fall below."""
    return min(int(share * 2**64) - 2**63, 2**63 - 1)


def with_sketch(
    df: DataFrame, text: str = "text", out: str = "sketch", shingle_words: int = SHINGLE_WORDS, share: float = KEPT_SHARE
) -> DataFrame:
    """Add the column ``out``: the sorted distinct hashes of the text's shingles that lie below the threshold.

    Words are parted by ASCII white space and compared ignoring case. A text of fewer words than a
    shingle is one shingle. Where no hash lies below the threshold the smallest one stands in, so
    that only a text without a word, or NULL, has an empty fingerprint. All rows and all other
    columns stay, a like-named column is replaced, and an empty table gives an empty table.
    """
    names = [n for n in df.columns if n != out]
    rows = df.select(F.struct(*(F.col(f"`{n}`") for n in names)).alias("kept"), F.btrim(F.lower(f"`{text}`"), F.lit(SPACE)).alias("text"))
    words = F.when(F.col("text") != "", F.transform(F.split("text", f"[{SPACE}]+"), lambda word: F.xxhash64(word)))
    hashed = rows.select("kept", F.coalesce(words, F.array().cast("array<bigint>")).alias("words"))
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - (shingle_words - 1), F.least(F.size("words"), F.lit(1))))
    # Beyond the end of a short text the words are NULL, which the hash leaves out.
    shingle = lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, shingle_words)))
    shingles = hashed.select("kept", F.transform(starts, shingle).alias("shingles"))
    low = shingles.select("kept", "shingles", F.filter("shingles", lambda h: h < threshold(share)).alias("low"))
    smallest = F.array_compact(F.array(F.array_min("shingles")))
    found = F.when(F.size("low") > 0, F.array_sort(F.array_distinct("low"))).otherwise(smallest)
    return low.select(*(F.col(f"kept.`{n}`").alias(n) for n in names), found.alias(out))


def likeness(one: str, other: str) -> Column:
    """Estimated share of the shingles of two texts that both have; 1 for equal texts, also without a word."""
    both = F.size(F.array_intersect(one, other))
    return F.coalesce(F.try_divide(both.cast("double"), F.size(one) + F.size(other) - both), F.lit(1.0))


def containment(one: str, other: str) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    both = F.size(F.array_intersect(one, other))
    return F.coalesce(F.try_divide(both.cast("double"), F.size(one)), F.lit(1.0))


def merged(sketches: str, share: float = KEPT_SHARE) -> Column:
    """The fingerprint of several texts together, from an array of their fingerprints."""
    every = F.array_sort(F.array_distinct(F.flatten(sketches)))
    low = F.filter(every, lambda h: h < threshold(share))
    return F.when(F.size(low) > 0, low).otherwise(F.slice(every, 1, 1))


def as_text(sketch: str) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
