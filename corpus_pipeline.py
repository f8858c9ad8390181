"""From raw documents to token ids: quality, near duplicates, benchmark leaks, personal data, encoding.

Each stage takes the documents that the stage before it kept. All but the last return the columns of
the documents table. A stage's result is saved before the next one reads it, so a run that loses
executors repeats only tasks of the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontaminate, hosts, pii, simhash
from ledgerline.llm.frames import save_stage
from ledgerline.sources import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules and whose host does."""
    return hosts.judge(docs, keep_text=True).filter("kept").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, or any if none has an id."""
    rows = save_stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows, key="_row", shingle_words=3, max_bits=3).select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"), "_row")
    first = rows.select("_row", order.alias("order")).join(groups, "_row").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return decontaminate.with_leaks(docs, read_table(spark, sf_dir, "benchmark")).filter(F.size("leaks") == 0).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the word-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary, ids="token_ids")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_stage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
