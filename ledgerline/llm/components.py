"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import save_stage


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Give each node the smallest label among all nodes that it can reach.

    ``nodes`` has the columns node and label, one row a node; ``links`` has src and dst and counts in
    both directions. Works on root nodes: each pass hooks every root to the smallest neighbouring
    root and follows those pointers, and links inside a group are dropped, so the links shrink and
    a chain of n nodes takes about log n passes. Each pass is saved in the shared checkpoint folder.
    Nodes without a link keep their label, and NULL labels lose to all others.
    """
    links = links.filter(F.col("src") != F.col("dst"))
    edges = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    edges = save_stage(edges.distinct(), "component-links")
    roots = None  # node, root: of the nodes that have a link
    while not edges.isEmpty():
        parents = edges.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root")).withColumnRenamed("src", "node")
        parents = _follow(save_stage(parents, "component-parents"))
        if roots is None:
            roots = parents
        else:
            moved = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = save_stage(
                roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "component-roots"
            )
        to = lambda side: parents.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))
        edges = save_stage(
            edges.join(to("src"), "src")
            .join(to("dst"), "dst")
            .select(F.col("src_root").alias("src"), F.col("dst_root").alias("dst"))
            .filter(F.col("src") != F.col("dst"))
            .distinct(),
            "component-links",
        )
    if roots is None:
        return nodes.select("node", "label")
    rooted = nodes.join(roots, "node", "left").select("node", "label", F.coalesce("root", "node").alias("root"))
    rooted = save_stage(rooted, "component-rooted")
    linked = rooted.join(roots.select("root").distinct(), "root", "left_semi")
    smallest = linked.groupBy("root").agg(F.min("label").alias("smallest"))
    return rooted.join(smallest, "root", "left").select("node", F.coalesce("smallest", "label").alias("label"))


def _follow(parents: DataFrame) -> DataFrame:
    """Replace each parent by its parent until all point to a root (pointers only lead to smaller nodes)."""
    while True:
        up = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = save_stage(
            parents.join(up, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")),
            "component-parents",
        )
        parents = jumped.select("node", "root")
        if jumped.filter("moved").isEmpty():
            return parents
