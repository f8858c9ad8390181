"""Paths over directed edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

PARTS_MERGED = 25


def two_hop_pairs(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct pairs one edge apart or two edges apart (through any middle node).

    Edges are deduplicated before the self-join, which bounds the join by distinct
    edges rather than by raw rows. A NULL node never matches in the join, but an
    edge with a NULL end is itself returned.
    """
    e = edges.select(src, dst).distinct()
    a, b = e.alias("a"), e.alias("b")
    hop2 = a.join(b, F.col(f"a.{dst}") == F.col(f"b.{src}")).select(
        F.col(f"a.{src}").alias(src), F.col(f"b.{dst}").alias(dst)
    )
    return e.unionByName(hop2).distinct()


def reachable_pairs(edges: DataFrame, src: str, dst: str, hops: str = "min_hops") -> DataFrame:
    """Every (a, c) joined by a path of one or more edges, with the fewest hops.

    Breadth-first: each round extends only the pairs found in the previous round by
    one edge and keeps those not seen before, until no new pair appears, however long
    the paths are. Each round saves only its new pairs in the shared folder; the saved
    parts are merged now and then, so that the plan stays small.
    The result is bounded by the square of the node count.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = edges.select(src, dst).filter(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct()
    e = e.checkpoint()
    known = e.select(F.col(src).alias("_a"), F.col(dst).alias("_c"), F.lit(1).alias(hops)).checkpoint()
    frontier = known
    step = 1
    while True:
        step += 1
        nxt = (
            frontier.join(e, frontier["_c"] == e[src])
            .select(frontier["_a"], e[dst].alias("_c"))
            .distinct()
            .join(known, ["_a", "_c"], "left_anti")
            .withColumn(hops, F.lit(step))
        ).checkpoint()
        if nxt.isEmpty():
            break
        known = known.unionByName(nxt)
        if step % PARTS_MERGED == 0:
            known = known.checkpoint()
        frontier = nxt
    return known.select(F.col("_a").alias(src), F.col("_c").alias(dst), F.col(hops).cast("int"))


def safest_paths(edges: DataFrame, src: str, dst: str, safety: str) -> DataFrame:
    """The path with the largest product of ``safety`` between every two different nodes, however long.

    ``edges`` has one row per pair of nodes and safeties from 0 to 1. Returns src, dst, the product and
    ``route``, the nodes in travel order. Each round extends only the paths that the last one improved. A path is
    replaced only by a safer one, so none passes a node twice. The result is bounded by the square of
    the node count.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.filter(F.col(src) != F.col(dst)).select(F.col(src).alias("a"), F.col(dst).alias("c"), F.col(safety).alias("safety")).checkpoint()
    onward = edges.select(F.col("a").alias("b"), F.col("c").alias("next"), F.col("safety").alias("step"))
    best = better = edges.withColumn("route", F.array("a", "c")).checkpoint()
    while not better.isEmpty():
        longer = better.withColumnRenamed("c", "b").join(onward, "b").filter("next != a")
        found = longer.select("a", F.col("next").alias("c"), F.struct((F.col("safety") * F.col("step")).alias("safety"), F.concat("route", F.array("next")).alias("route")).alias("path"))
        found = found.groupBy("a", "c").agg(F.max("path").alias("path")).select("a", "c", "path.*")
        known = best.select("a", "c", F.col("safety").alias("known"))
        better = found.join(known, ["a", "c"], "left").filter("known IS NULL OR safety > known").drop("known").checkpoint()
        best = best.join(better, ["a", "c"], "left_anti").unionByName(better).checkpoint()
    return best.select(F.col("a").alias(src), F.col("c").alias(dst), F.col("safety").alias(safety), "route")
