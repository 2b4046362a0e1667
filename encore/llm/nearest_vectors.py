"""Nearest neighbours by inner product, through a tree of k-means clusters.

One more coordinate makes all vectors equally long, so that the largest inner
product belongs to the nearest point. A tree of clusters is fitted on a sample;
every vector then sinks to one leaf. A search walks the tree best bin first: a
priority queue always opens the nearest node seen so far, and the leaves come
out in the order in which they are worth visiting. How many leaves to visit is
measured: for a sample of queries the true neighbours are found by comparing
all vectors, and visits widen until the wanted share of them lies in the
visited leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.workspace import materialize

#: Vectors that the tree is fitted on at most; every vector is indexed. They set the number of leaves, and with it
#: how many leaves a search visits; larger tables have fuller leaves, which are compared in blocks.
SAMPLE = 5_000
#: Queries whose true neighbours calibrate the search at most.
CALIBRATION = 200
BRANCHES = 8
LEAF_SAMPLE = 40
#: Share of true neighbours that the visited leaves must hold on the calibration queries.
RECALL = 0.97
#: Vectors, and queries, that one task compares at most at once.
BLOCK = 4096


class ClusterTree:
    """Cluster centres of every node; node 0 is the root, and leaves have no children."""

    def __init__(self, points: np.ndarray, seed: int = 5):
        self.centres: list[np.ndarray] = [np.zeros(points.shape[1])]
        self.children: list[list[int]] = [[]]
        rng = np.random.default_rng(seed)
        waiting = [(0, points)]
        while waiting:
            node, own = waiting.pop()
            parts = self._split(own, rng) if len(own) > LEAF_SAMPLE else []
            for centre, members in parts:
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), members))
                self.centres.append(centre)
                self.children.append([])
        leaves = [i for i, c in enumerate(self.children) if not c]
        self.leaf_no = {node: n for n, node in enumerate(leaves)}
        self.leaves = len(leaves)

    @staticmethod
    def _split(points: np.ndarray, rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
        centres = points[rng.choice(len(points), BRANCHES, replace=False)]
        for _ in range(8):
            nearest = np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
            centres = np.stack([points[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c]
                                for c in range(BRANCHES)])
        nearest = np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        parts = [(centres[c], points[nearest == c]) for c in range(BRANCHES) if (nearest == c).any()]
        return parts if len(parts) > 1 else []

    def _nearness(self, points: np.ndarray, nodes: list[int]) -> np.ndarray:
        """Larger is nearer; the same for all nodes but for a term of the point alone."""
        centres = np.stack([self.centres[n] for n in nodes])
        return points @ centres.T - (centres**2).sum(axis=1) / 2

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point sinks to."""
        leaf = np.zeros(len(points), dtype=np.int64)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, own = waiting.pop()
            if not self.children[node]:
                leaf[own] = self.leaf_no[node]
            elif len(own):
                best = np.argmax(self._nearness(points[own], self.children[node]), axis=1)
                waiting += [(child, own[best == c]) for c, child in enumerate(self.children[node])]
        return leaf

    def visits(self, point: np.ndarray, most: int) -> list[int]:
        """The first leaves of a best-bin-first walk."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                near = self._nearness(point[None, :], self.children[node])[0]
                for child, n in zip(self.children[node], near, strict=True):
                    heapq.heappush(queue, (-n, child))
            else:
                found.append(self.leaf_no[node])
        return found


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0.0))
    return np.hstack([vectors, rest[:, None]])


def _directions(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Queries keep their direction; their length doesn't change which products are largest."""
    scaled = vectors * (np.sqrt(longest) / np.linalg.norm(vectors, axis=1))[:, None]
    return np.hstack([scaled, np.zeros((len(vectors), 1))])


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k largest products of each query with the vectors; ties go to the smaller key."""
    vectors = vectors.sort_values("key", ignore_index=True)
    matrix, keys = np.stack(vectors["vector"]).astype(np.float64), vectors["key"].to_numpy()
    found = []
    for start in range(0, len(queries), 512):
        part = queries.iloc[start:start + 512]
        scores = np.stack(part["vector"]).astype(np.float64) @ matrix.T
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        found.append(pd.DataFrame({"query": np.repeat(part["key"].to_numpy(), top.shape[1]), "key": keys[top].ravel(),
                                   "score": np.take_along_axis(scores, top, axis=1).ravel()}))
    return pd.concat(found) if found else pd.DataFrame({"query": [], "key": [], "score": []})


def _top(rows: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, row_id: str = "vec_id", embedding: str = "embedding",
                    recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k rows with the largest inner product found for every query.

    `is_query` is a condition on the rows; every row but the query's own is a
    candidate, nearest first, and ties go to the smaller id. Rows whose vector is
    null, empty, zero, of another length than most, or holds a null or non-finite
    number take no part. Equal vectors are compared once and listed all the same.
    With at most k other rows all of them are listed. Repeated ids count once.
    """
    valid = (vectors.select(F.col(row_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"),
                            F.expr(is_query).alias("asks"))
             .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                    & F.exists("vector", lambda x: x != 0)))
    sizes = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], empty)
    valid = valid.where(F.size("vector") == sizes["size"]).withColumn("code", F.xxhash64("vector"))
    # No answer needs more than the k + 1 smallest ids of equal vectors.
    same = Window.partitionBy("code", "vector").orderBy("vec_id")
    points = materialize(valid.select("vec_id", "code", "vector").withColumn("copy", F.dense_rank().over(same))
                         .where(F.col("copy") <= k + 1).groupBy("code", "vector")
                         .agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).withColumn("key", F.col("ids")[0]), "vectors")
    asked = valid.where("asks").select(F.col("vec_id").alias("query_id"), "code", "vector").dropDuplicates(["query_id"])
    asked = materialize(asked.join(points.select("code", "vector", "key"), ["code", "vector"])
                        .select("query_id", "key"), "queries")
    count, longest = points.agg(F.count("key"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()

    sample = points.orderBy(F.xxhash64("key"), "key").select("vector").limit(SAMPLE).toPandas()
    tree = ClusterTree(_lifted(np.stack(sample["vector"]), longest))

    def sink(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaf_of(_lifted(np.stack(batch["vector"]), longest)))

    placed = materialize(points.select("key", "vector").mapInPandas(sink, "key long, vector array<double>, leaf long"), "leaves")
    queries = materialize(placed.select("key", "vector").join(asked.select("key").distinct(), "key"), "query_vectors")

    tried = queries.orderBy(F.xxhash64("key"), "key").limit(CALIBRATION).toPandas()
    if not len(tried):
        return vectors.sparkSession.createDataFrame([], empty)

    def compare_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.iloc[start:start + BLOCK]
                yield _best(tried, part, k + 1).merge(part[["key", "leaf"]], on="key")

    true = _top(placed.mapInPandas(compare_all, "query long, key long, score double, leaf long"), k + 1).toPandas()
    order = {q: {leaf: n for n, leaf in enumerate(tree.visits(v, tree.leaves), 1)} for q, v in
             zip(tried["key"], _directions(np.stack(tried["vector"]), longest), strict=True)}
    needed = np.sort([order[q][leaf] for q, leaf in zip(true["query"], true["leaf"], strict=True)])
    visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=[tree.visits(v, visits) for v in _directions(np.stack(batch["vector"]), longest)])

    walks = queries.mapInPandas(walk, "key long, vector array<double>, leaf array<long>").withColumn("leaf", F.explode("leaf"))
    walks = materialize(walks, "walks")
    # Full leaves are cut into blocks, and so are the queries that visit them; every block of one meets every block of the other.
    cuts = (placed.groupBy("leaf").agg(F.ceil(F.count("key") / BLOCK).alias("parts"))
            .join(walks.groupBy("leaf").agg(F.ceil(F.count("key") / BLOCK).alias("turns")), "leaf"))
    cuts = F.broadcast(materialize(cuts, "leaf_sizes"))  # one row per leaf of a tree of bounded size
    stored = (placed.join(cuts, "leaf").withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
              .withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1))))
    asking = (walks.join(cuts, "leaf").withColumn("turn", F.pmod(F.xxhash64("key"), "turns"))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    keys = ["leaf", "part", "turn"]

    def search(own: pd.DataFrame, visiting: pd.DataFrame) -> pd.DataFrame:
        if own.empty or visiting.empty:
            return pd.DataFrame({"query": [], "key": [], "score": []})
        return _best(visiting, own, k + 1)

    found = (stored.select(*keys, "key", "vector").groupBy(*keys).cogroup(asking.select(*keys, "key", "vector").groupBy(*keys))
             .applyInPandas(search, "query long, key long, score double"))
    rows = (_top(found, k + 1).join(points.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("key")))
    answers = _top(rows, k + 1).groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("place", F.col("key").alias("vec_id"), "score"))).alias("near"))
    listed = asked.join(answers, asked["key"] == answers["query"]).select(
        "query_id", F.posexplode(F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)).alias("rank", "n"))
    return listed.select("query_id", (F.col("rank") + 1).alias("rank"), "n.vec_id", "n.score")
