"""Group spelling variants: frequent words, their rare near misses, and the form that each one stands for.

Two words are near if one inserted, deleted or replaced letter turns one into the other. They are
found with a trie of all words, held as a table of edges. The search is a table of states: two trie
nodes that spell the same letters but for one edit. Each pass joins both nodes with the edge table
and moves them on by a common letter; where both nodes end a word, the two words are near. All words that share a
beginning share its node, so they move as one state, and a state needs no words until it ends.

Work grows with the trie and the branches of its nodes, not with the pairs of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import save_stage
from ledgerline.llm.word_counts import count_words

LETTERS = re.compile("[a-zÀ-ÿ]+")
ROOT = 0
EDGES_AT_ONCE = 200_000


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and all other letters as they are."""
    return text.encode().lower().decode()


def letter_runs(text: str | None) -> list[str]:
    """The text's longest runs of Latin letters, A-Z in lower case."""
    return LETTERS.findall(lower_ascii(text)) if text else []


def trie_edges(words: DataFrame) -> DataFrame:
    """One row per edge of the trie of ``words`` (word, n): parent, letter, child, and ``end``, the word that ends there.

    A node's number is the hash of the letters that lead to it, so every task numbers it alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges: dict[int, tuple] = {}

        def passed_on() -> pa.RecordBatch:
            parents, letters, ends = zip(*edges.values(), strict=True)
            end = pa.array(ends, pa.struct([("word", pa.string()), ("n", pa.int64())]))
            columns = {"parent": pa.array(parents, pa.int64()), "letter": pa.array(letters), "child": pa.array(edges.keys(), pa.int64()), "end": end}
            edges.clear()
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                spelled, child = xxhash.xxh64(), ROOT
                for letter in word:
                    parent = child
                    spelled.update(letter.encode())
                    child = spelled.intdigest() - 2**63
                    edges.setdefault(child, (parent, letter, None))
                    if len(edges) > EDGES_AT_ONCE:
                        yield passed_on()
                if word:
                    edges[child] = (parent, letter, {"word": word, "n": n})
        if edges:
            yield passed_on()

    found = words.select("word", "n").mapInArrow(run, "parent long, letter string, child long, end struct<word:string,n:long>")
    return found.groupBy("parent", "letter", "child").agg(F.max("end").alias("end"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words among ``words`` (word, n; each word once): ``one`` and ``other``, structs of word and n.

    Each pair comes once. An inserted letter is taken to be the last of a run of equal letters, so
    that a pair has only one way to be found; ``added`` holds it until the next letter shows this.
    """
    edges = save_stage(trie_edges(words), "spelling-trie")
    left = edges.select(*(F.col(c).alias(f"left_{c}") for c in edges.columns))
    right = edges.select(*(F.col(c).alias(f"right_{c}") for c in edges.columns))
    state = [F.col("left_child").alias("left"), F.col("right_child").alias("right"), "left_end", "right_end"]

    replaced = left.join(right, (F.col("left_parent") == F.col("right_parent")) & (F.col("left_letter") < F.col("right_letter")))
    replaced = replaced.select(*state, F.lit(None).cast("string").alias("added"))
    inserted = right.join(left, F.col("left_child") == F.col("right_parent"), "left")
    inserted = inserted.select(F.col("right_parent").alias("left"), F.col("right_child").alias("right"), "left_end", "right_end", F.col("right_letter").alias("added"))
    states = save_stage(replaced.unionByName(inserted), "spelling-states")

    found = None
    while not states.isEmpty():
        ended = states.filter("left_end IS NOT NULL AND right_end IS NOT NULL").select(F.col("left_end").alias("one"), F.col("right_end").alias("other"))
        found = ended if found is None else found.unionByName(ended)
        moved = states.select("left", "right", "added").join(left, (F.col("left") == F.col("left_parent")) & ~F.col("added").eqNullSafe(F.col("left_letter")))
        moved = moved.join(right, (F.col("right") == F.col("right_parent")) & (F.col("left_letter") == F.col("right_letter")))
        states = save_stage(moved.select(*state, F.lit(None).cast("string").alias("added")), "spelling-states")
    return found if found is not None else words.select(F.struct("word", "n").alias("one"), F.struct("word", "n").alias("other")).limit(0)


def variant_forms(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """For each word of ``counts`` (word, n; each word once) the form that it is taken to be a variant of.

    That is its most frequent near word, the first in code point order on ties, if it is at least ``ratio`` times as
    frequent; else NULL. ``root`` follows forms to the last one and is the word itself if it has no
    form. Returns word, form, root, n, n_near (number of near words) and form_n.
    """
    pairs = save_stage(near_words(counts), "near-words")
    both = pairs.unionByName(pairs.select(F.col("other").alias("one"), F.col("one").alias("other")))
    rank = F.struct((-F.col("other.n")).alias("minus_n"), F.col("other.word").alias("word"))
    near = both.groupBy(F.col("one.word").alias("word")).agg(F.count("*").alias("n_near"), F.min(rank).alias("most"))
    is_form = -F.col("most.minus_n") >= ratio * F.col("n")
    forms = counts.select("word", "n").join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("most.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("most.minus_n")).alias("form_n"),
    )
    forms = save_stage(forms, "spelling-forms")
    return forms.join(roots(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def roots(links: DataFrame) -> DataFrame:
    """Follow ``links`` (word, root) until no root has a link. Each pass doubles the steps taken, and links never form a circle."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = save_stage(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        links = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return links


def group_spellings(df: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Spelling variants among the words of all texts: see ``variant_forms`` for the result, one row a word.

    Words are the longest runs of Latin letters with A-Z in lower case; those with fewer letters or occurrences
    are left out. NULL and empty texts have no words, a repeated row counts again, other columns
    don't matter, and an empty table gives an empty result.
    """
    counts = count_words(df, text, letter_runs).filter((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    return variant_forms(save_stage(counts, "spelling-counts"), ratio)
