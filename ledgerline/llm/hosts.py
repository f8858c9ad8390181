"""Quality rules judged for whole hosts.

Every document is measured against a few rules. The failures of each rule are counted by host, the
failure rates are shrunk towards the rate of all hosts (a beta prior fitted to the hosts, so that a
host with three documents isn't judged by them alone), and a host whose shrunk rate of any rule
exceeds a limit takes all its documents with it.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import map_batches, replace_columns, save_stage
from ledgerline.sources import read_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated 3-word windows.

    Words are parted by ASCII white space only. A line counts as repeated if it has a word and
    equals an earlier line. NULL is measured like an empty text.
    """
    if not text:
        return 0, 0, 0, 0, 0
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        words_in_repeats(words),
    )


def words_in_repeats(words: list[bytes], window: int = 3) -> int:
    """Number of words that stand in a window found at least twice, its first occurrence included."""
    windows = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered = end = 0
    for i, w in enumerate(windows):
        if found[w] > 1:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def with_measures(df: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add the five measures of the column ``text``, which goes unless it is kept; like-named columns are replaced."""
    kept = [f for f in df.schema if f.name not in MEASURES and (keep_text or f.name != text)]

    def start():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [measure(t) for t in batch.column(batch.schema.names.index(text)).to_pylist()]
            columns = {n: pa.array([row[i] for row in found], pa.int64()) for i, n in enumerate(MEASURES)}
            return replace_columns(batch, columns, drop=() if keep_text else (text,))

        return work

    kept.sort(key=lambda f: f.name == text)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{n} long" for n in MEASURES)])
    return map_batches(df.select(*(F.col(f"`{f.name}`") for f in kept if f.name != text), text), schema, start)


def document_rules() -> dict[str, Column]:
    """The rules a document can fail, on the columns of ``with_measures``."""
    words = F.col("n_words")
    return {
        "too_short": words < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * words,
        "symbol_heavy": 10 * F.col("n_symbols") > words,
        "repeated_lines": 100 * F.col("n_dup_lines") > 5 * words,
    }


def host_verdicts(measured: DataFrame, host: str, max_rate: float = 0.6) -> DataFrame:
    """Judge each host: columns host, n_docs, one shrunk failure rate for each rule, rejected.

    The prior of a rule is the beta distribution whose mean and variance match the failure rates
    of the hosts, each weighted by its documents. If all hosts fail alike, the prior outweighs any
    single host and all get the common rate. NULL hosts are no host and get no verdict.
    """
    rules = document_rules()
    counts = save_stage(
        measured.filter(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n_docs"), *(F.count_if(failed).alias(name) for name, failed in rules.items())),
        "host-failures",
    )
    total = F.sum("n_docs")
    moments = []
    for name in rules:
        rate = F.col(name) / F.col("n_docs")
        mean = F.sum(name) / total
        moments += [mean.alias(f"{name}_mean"), (F.sum(F.col("n_docs") * rate * rate) / total - mean * mean).alias(f"{name}_var")]
    prior = counts.agg(F.count("*").alias("hosts"), total.alias("docs"), *moments).first()

    shrunk = {}
    for name in rules:
        mean, variance = prior[f"{name}_mean"] or 0.0, prior[f"{name}_var"] or 0.0
        # The documents' own chance adds mean * (1 - mean) / n to the spread of the rates.
        chance = mean * (1 - mean) * (prior["hosts"] or 0) / (prior["docs"] or 1)
        between = max(variance - chance, 1e-9)
        weight = max(mean * (1 - mean) / between - 1, 1.0)
        shrunk[name] = (F.col(name) + F.lit(weight * mean)) / (F.col("n_docs") + F.lit(weight))
    rejected = F.greatest(*shrunk.values()) > max_rate
    return counts.select("host", "n_docs", *(r.alias(f"{n}_rate") for n, r in shrunk.items()), rejected.alias("rejected"))


def judge(df: DataFrame, host: str = "source", text: str = "text", max_rate: float = 0.6, keep_text: bool = False) -> DataFrame:
    """Measure every document and decide whether it is kept.

    Returns the columns of ``df`` (``text`` only if ``keep_text``), the measures, ``base_failed`` (too short, or more
    than half of its words in repeated windows), ``host_rejected`` and ``kept``; like-named columns are replaced. A document without
    a host is judged by its own measures. Each row gives one row, repeated rows included, and an empty table none.
    """
    own = ("base_failed", "host_rejected", "kept", *MEASURES)
    measured = save_stage(with_measures(df.drop(*own), text, keep_text), "measures")
    mine = "_" * max(map(len, measured.columns))  # begins names that no column of the caller can have
    verdicts = host_verdicts(measured, host, max_rate).select(F.col("host").alias(f"{mine}host"), F.col("rejected").alias(f"{mine}rejected"))
    rules = document_rules()
    failed = rules["too_short"] | rules["repetitive"]
    return (
        measured.join(verdicts, F.col(host) == F.col(f"{mine}host"), "left")
        .withColumn("base_failed", failed)
        .withColumn("host_rejected", F.coalesce(f"{mine}rejected", F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
        .drop(f"{mine}host", f"{mine}rejected")
    )


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document, its source taken as the host."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return judge(docs).select("doc_id", *MEASURES, "base_failed", "kept")
