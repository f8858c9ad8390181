"""Language identification by known words, backing off to ever shorter character n-grams.

A word that the model knows is scored by its log frequency in each language. For an unseen word the
longest n-grams with a known member decide, then the next shorter ones, down to single letters.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import held_out, map_batches, replace_columns, save_stage
from ledgerline.llm.word_counts import count_words
from ledgerline.sources import read_table

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
SHIPPED_WORDS = 200_000


def letter_words(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    words = LETTERS.findall(text.lower()) if text else []
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in text.lower()).split()  # the pattern takes signs such as ½ for letters


def gram_column(word: Column, n: int) -> Column:
    """Character n-grams of a word with a space at both ends; single letters come without them."""
    padded = F.concat(F.lit(" "), word, F.lit(" ")) if n > 1 else word
    starts = F.when(F.length(padded) >= n, F.sequence(F.lit(1), F.length(padded) - (n - 1)))
    return F.transform(starts, lambda i: F.substring(padded, i, F.lit(n)))


def learn(df: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Frequencies of words (length 0) and n-grams by language: columns lang, length, part and share.

    Counts cover all labelled rows, and every word and n-gram stays in the saved table.
    """
    words = save_stage(count_words(df.filter(F.col(lang).isNotNull()), text, letter_words, group=lang), "language-words")
    parts = [words.select("group", F.lit(0).alias("length"), F.col("word").alias("part"), "n")]
    for n in range(1, LONGEST_GRAM + 1):
        found = words.select("group", "n", F.explode(gram_column(F.col("word"), n)).alias("part"))
        parts.append(found.groupBy("group", F.lit(n).alias("length"), "part").agg(F.sum("n").alias("n")))
    counted = save_stage(functools.reduce(DataFrame.unionByName, parts), "language-parts")
    totals = counted.groupBy("group", "length").agg(F.sum("n").alias("total"))
    shares = counted.join(F.broadcast(totals), ["group", "length"])
    return shares.select(F.col("group").alias("lang"), "length", "part", (F.col("n") / F.col("total")).alias("share"))


def score_columns(langs: list[str]) -> list[str]:
    """Names of the columns that hold the scores in each language."""
    return [f"in_{i}" for i in range(len(langs))]


def part_scores(model: DataFrame, langs: list[str]) -> DataFrame:
    """Log frequency of every part in each language: columns length, part, ``score_columns`` and ``most``.

    Where a language lacks a part, half the smallest frequency of any part of that length stands in,
    the same for all languages. ``most`` is the part's highest frequency.
    """
    least = model.groupBy("length").agg((F.min("share") / 2).alias("least"))
    shares = [F.max(F.when(F.col("lang") == lang, F.col("share"))).alias(c) for lang, c in zip(langs, score_columns(langs), strict=True)]
    found = model.groupBy("length", "part").agg(*shares, F.max("share").alias("most")).join(F.broadcast(least), "length")
    return found.select("length", "part", "most", *(F.log(F.coalesce(c, "least")).alias(c) for c in score_columns(langs)))


class Numbers(dict):
    """Numbers of the shipped words; other words get the next ones until they are forgotten."""

    def __init__(self, words: list[str]):
        super().__init__(zip(words, range(len(words)), strict=True))
        self.shipped, self.others = len(words), []

    def __missing__(self, word: str) -> int:
        number = self[word] = self.shipped + len(self.others)
        self.others.append(word)
        return number

    def forget(self) -> None:
        for word in self.others:
            del self[word]
        self.others = []


def add_shipped(df: DataFrame, shipped: pa.Table, text: str) -> DataFrame:
    """Replace ``text`` by n_words, ``total`` and ``rare``.

    ``total`` sums the scores of the shipped words, and ``rare`` lists the other words with their
    number in the text, for a join with the scores of all words.
    """
    shared = df.sparkSession.sparkContext.broadcast(shipped)
    kept = [f for f in df.schema if f.name != text]

    def start():
        numbers = Numbers(shared.value.column("part").to_pylist())
        scores = np.stack([c.to_numpy() for c in shared.value.drop_columns("part").columns], 1)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            sizes, totals, rare, times, ends = [], [], [], [], [0]
            for value in batch.column(batch.schema.names.index(text)):
                words = letter_words(value.as_py())
                found = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                is_rare = found >= numbers.shipped
                others, n = np.unique(found[is_rare] - numbers.shipped, return_counts=True)
                sizes.append(len(words))
                totals.append(scores[found[~is_rare]].sum(0))
                rare += map(numbers.others.__getitem__, others.tolist())
                times += n.tolist()
                ends.append(len(rare))
            numbers.forget()
            pairs = pa.StructArray.from_arrays([pa.array(rare, pa.string()), pa.array(times, pa.int64())], ["word", "times"])
            columns = {
                "n_words": pa.array(sizes, pa.int64()),
                "total": pa.array(totals, pa.list_(pa.float64())),
                "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs),
            }
            return replace_columns(batch, columns, drop=(text,))

        return work

    own = "n_words long, total array<double>, rare array<struct<word:string,times:long>>"
    return map_batches(df, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), own]), start)


def unseen_scores(words: DataFrame, parts: DataFrame, columns: list[str]) -> DataFrame:
    """Mean scores of the longest known n-grams of each word; words without any are left out.

    All words are looked up by their longest n-grams, and only those without a known one go on to the
    next shorter length.
    """
    found = []
    for n in range(LONGEST_GRAM, 0, -1):
        grams = words.select("word", F.explode_outer(gram_column(F.col("word"), n)).alias("part"))
        known = parts.filter(F.col("length") == n).select("part", *columns)
        scored = save_stage(grams.join(known, "part", "left").groupBy("word").agg(*(F.avg(c).alias(c) for c in columns)), "unseen-words")
        found.append(scored.dropna())
        words = scored.filter(F.col(columns[0]).isNull()).select("word")
    return functools.reduce(DataFrame.unionByName, found)


def identify(df: DataFrame, model: DataFrame | list[tuple[str, int, str, float]], text: str = "text") -> DataFrame:
    """Replace the column ``text`` by ``lang_pred`` and ``score``, its probability among the learned languages.

    ``model`` holds what ``learn`` returns. Its most frequent words are sent to every task; the other
    words of the texts are joined with it. Ties go to the first language by name. Texts that are NULL
    or have no letter are ``und`` with score 0, and so is every text if nothing was learned. Other
    columns stay, like-named ones are replaced, and each row gives one row.
    """
    if not isinstance(model, DataFrame):
        model = df.sparkSession.createDataFrame(model, "lang string, length int, part string, share double")
    kept = [n for n in df.columns if n not in (text, "lang_pred", "score")]
    langs = sorted(r[0] for r in model.select("lang").distinct().collect())
    if not langs:
        return df.select(*(F.col(f"`{n}`") for n in kept), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    columns = score_columns(langs)
    parts = save_stage(part_scores(model, langs), "language-scores")
    words = parts.filter("length = 0").select(F.col("part").alias("word"), *columns)
    shipped = parts.filter("length = 0").orderBy(F.desc("most"), "part").limit(SHIPPED_WORDS).select("part", *columns).toArrow()

    aside = F.struct(F.monotonically_increasing_id().alias("row"), *(F.col(f"`{n}`").alias(f"c{i}") for i, n in enumerate(kept)))
    rows = df.select(aside.alias("kept"), F.col(f"`{text}`").alias("text"))
    read = save_stage(add_shipped(rows, shipped, "text"), "language-texts")
    rare = read.select("kept.row", F.explode("rare").alias("rare")).select("row", "rare.*")
    unseen = rare.select("word").distinct().join(words, "word", "left_anti")
    scored = words.unionByName(unseen_scores(unseen, parts.filter("length > 0"), columns))
    sums = rare.join(scored, "word").groupBy("row").agg(*(F.sum(F.col("times") * F.col(c)).alias(c) for c in columns))

    totals = F.array(*(F.get("total", F.lit(i)) + F.coalesce(c, F.lit(0.0)) for i, c in enumerate(columns)))
    found = read.drop("rare").join(sums, F.col("kept.row") == F.col("row"), "left").select("kept", "n_words", totals.alias("totals")).withColumn("best", F.array_max("totals"))
    likeliest = F.get(F.array(*map(F.lit, langs)), (F.array_position("totals", F.col("best")) - 1).cast("int"))
    others = F.aggregate("totals", F.lit(0.0), lambda total, t: total + F.exp(t - F.col("best")))
    return found.select(
        *(F.col(f"kept.c{i}").alias(n) for i, n in enumerate(kept)),
        F.when(F.col("n_words") > 0, likeliest).otherwise("und").alias("lang_pred"),
        F.when(F.col("n_words") > 0, 1 / others).otherwise(0.0).alias("score"),
    )


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id"), 4).alias("held_out"))
    model = learn(docs.filter(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model)
