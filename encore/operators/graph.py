"""Artist collaboration graph: connected components and PageRank as iterative Spark jobs.

Components run on the bipartite membership (artist, track) rather than on
artist pairs: a track takes the smallest label of its artists, an artist the
smallest label of its tracks, until nothing changes. No track ever emits the
pairs of its artists. Each round's labels are written to the shared
folder, so the lineage stays one round long and a lost executor only
recomputes one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.workspace import materialize


def connected_components(membership: DataFrame, node: str, group: str, max_rounds: int = 100) -> DataFrame:
    """(node, component_id, component_size): component_id is the smallest node reachable.

    `membership` holds (node, group) rows; two nodes are linked when they share
    a group. Each round is one job: a group takes the smallest label of its
    nodes, a node the smallest label of its groups, then jumps to the label of
    that label (labels are node names, so this halves long chains and the
    rounds grow with the logarithm of the component's diameter). The node's
    previous label rides along so the round also tells whether anything changed.
    """
    m = materialize(membership.select(node, group).distinct(), "components_membership")
    labels = materialize(m.select(node).distinct().withColumn("label", F.col(node)), "components_labels")
    for _ in range(max_rounds):
        ml = m.join(labels, node)
        group_label = ml.groupBy(group).agg(F.min("label").alias("g"))
        step = (ml.join(group_label, group).groupBy(node)
                .agg(F.min("g").alias("label"), F.min("label").alias("old")))
        hop = step.select(F.col(node).alias("label"), F.col("label").alias("hop"))
        new = materialize(
            step.join(hop, "label", "left")
            .select(node, F.least("label", F.coalesce("hop", "label")).alias("label"), "old"),
            "components_labels")
        labels = new.select(node, "label")
        if new.where(F.col("label") != F.col("old")).isEmpty():
            break
    else:
        raise RuntimeError(f"components still changed after {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(node, F.col("label").alias("component_id"), "component_size")


def co_membership_edges(membership: DataFrame, node: str, group: str) -> DataFrame:
    """Distinct directed edges (src, dst) between nodes that share at least one group."""
    m = membership.select(node, group).distinct()
    a = m.select(F.col(node).alias("src"), group)
    b = m.select(F.col(node).alias("dst"), group)
    return a.join(b, group).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, cut_every: int = 10) -> DataFrame:
    """(node, degree, score): the PageRank fixed point over an undirected edge list.

    `edges` holds both directions of each link. Every node has a neighbour, so
    no rank leaks and scores sum to 1. Each round shrinks the L1 distance to
    the fixed point by the damping factor, and it starts at most 2 away, so
    after ceil(log(tol / 2) / log(damping)) rounds every score is within `tol`
    of the fixed point; that many rounds run, with no convergence checks.
    Nodes are numbered, and links and scores meet in shuffles by number, so
    nothing that grows with the graph passes through the driver. Scores are
    written to the shared folder every `cut_every` rounds to keep the lineage
    short; the rounds between share one shuffle of the links.
    """
    deg = (edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
           .withColumn("number", F.monotonically_increasing_id()).transform(materialize))
    n = deg.count()
    if n == 0:
        return deg.select(F.col("src").alias("node"), "degree", F.lit(0.0).alias("score"))
    to = deg.select(F.col("src").alias("dst"), F.col("number").alias("to"))
    out_edges = (edges.join(deg.hint("merge"), "src").join(to.hint("merge"), "dst")
                 .select(F.col("number").alias("from"), "to", (F.lit(1.0) / F.col("degree")).alias("w")))
    out_edges = out_edges.transform(materialize)
    base = (1.0 - damping) / n
    rounds = math.ceil(math.log(tol / 2.0) / math.log(damping))
    scores = deg.select("number", F.lit(1.0 / n).alias("score"))
    for i in range(1, rounds + 1):
        contrib = (out_edges.join(scores.hint("shuffle_hash"), out_edges["from"] == scores["number"])
                   .groupBy("to").agg(F.sum(F.col("score") * F.col("w")).alias("s")))
        scores = contrib.select(F.col("to").alias("number"),
                                (F.lit(base) + F.lit(damping) * F.col("s")).alias("score"))
        if i % cut_every == 0:
            scores = scores.transform(materialize)
    return (scores.hint("merge").join(deg, "number")
            .select(F.col("src").alias("node"), "degree", "score"))
