"""Preference pairs formatted for training: the shared prompt once, and two masked completions.

Everything is a DataFrame expression. The turns of a pair meet in one row, since the formatted
conversation is one row as well; exact repeats of a turn are dropped before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


def header(turn: Column) -> Column:
    """What opens a turn: its role in angle brackets on a line of its own."""
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def body(turn: Column) -> Column:
    """A turn's text and its end mark."""
    return F.concat(turn["text"], F.lit("<|end|>\n"))


def common_turns(one: Column, other: Column) -> Column:
    """Length of the longest common prefix of two arrays of turns."""
    shorter = F.least(F.size(one), F.size(other))
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1)).otherwise(F.array().cast("array<int>"))
    differing = F.filter(places, lambda i: F.get(one, i) != F.get(other, i))
    return F.coalesce(F.get(differing, F.lit(0)), shorter)


def completion(turns: Column, trained_role: str) -> Column:
    """Segments of (text, trained): headers and other roles' turns are masked, replies are trained on."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(header(t).alias("text"), F.lit(False).alias("trained")),
                F.struct(body(t).alias("text"), (t["role"] == trained_role).alias("trained")),
            ),
        )
    )


def format_preferences(turns: DataFrame, pair: str = "pair_id", trained_role: str = "assistant") -> DataFrame:
    """Format chosen and rejected conversations as one prompt and two masked completions.

    ``turns`` has the columns ``pair``, side (chosen or rejected), turn, role and text. The result has
    a row for each pair: ``pair``, ``prompt_turns``, ``prompt`` (the longest common turn prefix) and
    ``chosen`` and ``rejected``, arrays of segments (text, trained) that follow the prompt.

    Turns are ordered by number, then role and text, NULL first; exact repeats count once, and two
    different turns of one number both stay. A NULL role reads ``unknown``, a NULL text is empty, and
    turns are compared after that. Where one conversation is the start of the other, or is missing,
    its completion is empty. Rows of no known side belong to neither conversation. Each
    row with a NULL pair is a pair of its own. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = [F.array_sort(F.collect_set(F.when(F.col("side") == side, turn))).alias(side) for side in SIDES]
    said = lambda side: F.transform(side, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(side)
    alone = F.when(F.col(pair).isNull(), F.monotonically_increasing_id())
    pairs = turns.withColumn("_alone", alone).groupBy(pair, "_alone").agg(*sides).select(pair, *map(said, SIDES))
    pairs = pairs.withColumn("prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    return pairs.select(
        pair,
        "prompt_turns",
        F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(header(t), body(t))), "").alias("prompt"),
        *(completion(rest(side), trained_role).alias(side) for side in SIDES),
    )
