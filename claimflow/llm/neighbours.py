"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and small enough for every task.  All
vectors are dealt to its leaves.  A query visits leaves best first, from a
priority queue over the tree's centres.  The number of visits is calibrated:
for a sample of queries the exact neighbours are computed over all vectors,
and visits widen until the wanted share of them lies in visited leaves.

The largest inner product becomes the smallest distance by giving every
vector one more component that fills its length up to the longest one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.storage import in_sample, saved

SAMPLE_VECTORS = 20_000
CALIBRATION_QUERIES = 200
LEAF_VECTORS = 1_000
# Vectors and queries of a leaf that meet in one group; larger leaves are cut into several.
GROUP_ROWS = 4_096


@dataclass
class Node:
    """A node's children and their centres; a leaf has a number and no children."""

    leaf: int = -1
    centres: np.ndarray | None = None
    children: list["Node"] = field(default_factory=list)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(axis=1) - 2 * points @ centres.T


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        near = _distances(points, centres).argmin(axis=1)
        centres = np.stack([points[near == c].mean(axis=0) for c in np.unique(near)])
    return centres


@dataclass
class Tree:
    root: Node
    leaves: int
    longest: float

    @classmethod
    def fit(cls, vectors: np.ndarray, longest: float, leaves: int, branches: int = 8) -> "Tree":
        """A tree of about ``leaves`` leaves over a sample of vectors."""
        rng = np.random.default_rng(0)
        tree = cls(Node(), 0, longest)
        largest = max(1, len(vectors) // max(1, leaves))

        def grow(points: np.ndarray) -> Node:
            if len(points) > 1.5 * largest:
                k = int(min(branches, -(-len(points) // largest)))
                centres = _kmeans(points, k, rng)
                near = _distances(points, centres).argmin(axis=1)
                used = np.unique(near)
                if len(used) > 1:
                    return Node(centres=centres[used], children=[grow(points[near == c]) for c in used])
            tree.leaves += 1
            return Node(leaf=tree.leaves - 1)

        tree.root = grow(tree.filled(vectors))
        return tree

    def filled(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that gives all of them the same length."""
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        found = np.zeros(len(vectors), np.int64)

        def descend(node: Node, rows: np.ndarray, points: np.ndarray) -> None:
            if not node.children:
                found[rows] = node.leaf
                return
            near = _distances(points, node.centres).argmin(axis=1)
            for c in np.unique(near):
                descend(node.children[c], rows[near == c], points[near == c])

        if len(vectors):
            descend(self.root, np.arange(len(vectors)), self.filled(vectors))
        return found

    def best_first(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves that a best-bin-first walk reaches."""
        point = np.append(query * (self.longest / np.linalg.norm(query)), 0.0)[None, :]
        queue, order, reached = [(0.0, 0, self.root)], 1, []
        while queue and len(reached) < visits:
            _, _, node = heapq.heappop(queue)
            if not node.children:
                reached.append(node.leaf)
                continue
            for distance, child in zip(_distances(point, node.centres)[0].tolist(), node.children):
                heapq.heappush(queue, (distance, order, child))
                order += 1
        return reached


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, dimensions)


def top_scores(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best ``k`` vectors per query, itself excluded: positions of queries and vectors, and scores.

    Ties go to the smaller id.  The matrix product only selects candidates;
    scores are summed the same way for every pair, so equal vectors tie.
    """
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    cut = np.partition(rough, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(cut), cut, 0)))
    who, where = np.nonzero((rough >= (cut - slack)[:, None]) & np.isfinite(rough))
    scores = (queries[who] * vectors[where]).sum(axis=1)
    order = np.lexsort((ids[where], -scores, who))
    who, where, scores = who[order], where[order], scores[order]
    rank = np.arange(len(who)) - np.searchsorted(who, who)
    return who[rank < k], where[rank < k], scores[rank < k]


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector can be compared: of the usual length, finite and not zero."""
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        "vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
        " AND exists(vector, x -> x <> 0)")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def _calibrated_visits(tree: Tree, dealt: DataFrame, queries: DataFrame, dimensions: int, k: int,
                       recall: float) -> int:
    """Visits after which a sample of queries has reached ``recall`` of its exact neighbours."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).toArrow()
    if not sample.num_rows:
        return 1
    points = _matrix(sample["vector"].combine_chunks(), dimensions)
    ids = np.asarray(sample["vec_id"])

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = np.asarray(batch.column("vec_id"))
                who, where, scores = top_scores(points, ids, _matrix(batch.column("vector"), dimensions), own, k)
                yield pa.record_batch([pa.array(ids[who]), pa.array(own[where]), pa.array(scores),
                                       batch.column("leaf").take(pa.array(where))],
                                      names=["query_id", "vec_id", "score", "leaf"])

    truth = _best(dealt.select("vec_id", "vector", "leaf").mapInArrow(
        exact, "query_id long, vec_id long, score double, leaf long"), k).select("query_id", "leaf").collect()
    place = {}
    for query_id, point in zip(ids.tolist(), points):
        place[query_id] = {leaf: n + 1 for n, leaf in enumerate(tree.best_first(point, tree.leaves))}
    needed = sorted(place[r["query_id"]][r["leaf"]] for r in truth)
    return needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1


def nearest_neighbours(embeddings: DataFrame, is_query: str, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row that ``is_query`` selects.

    ``embeddings`` has vec_id and embedding; ``is_query`` is a condition on
    vec_id.  Returns query_id, rank from 1, vec_id and score, the product in
    double precision.  A row is never its own neighbour; ties go to the
    smaller vec_id; fewer candidates give fewer rows.  Null vectors, zero
    vectors, those with a null or non-finite component and those of another
    length than most take no part.  Of rows that share a vec_id the one with
    the smallest vector counts.  Further columns are ignored.
    """
    rows = saved(usable_vectors(embeddings), "vectors")
    if not rows.groupBy("vec_id").count().where("count > 1").isEmpty():
        rows = saved(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "distinct-vectors")
    facts = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(
        F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))).first()
    count, dimensions, longest = facts[0], facts[1] or 0, facts[2] or 0.0
    sample = rows.where(in_sample("vec_id", min(1.0, SAMPLE_VECTORS / max(count, 1)))).orderBy("vec_id").select("vector").toArrow()
    points = _matrix(sample["vector"].combine_chunks(), dimensions) if sample.num_rows else np.zeros((0, dimensions))
    tree = Tree.fit(points, longest, min(-(-count // LEAF_VECTORS), SAMPLE_VECTORS // 16))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.leaf_of(_matrix(batch.column("vector"), dimensions))))

    dealt = saved(rows.mapInArrow(deal, "vec_id long, vector array<double>, leaf long"), "dealt")
    queries = rows.where(is_query)
    visits = _calibrated_visits(tree, dealt, queries, dimensions, k, recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            reached = [tree.best_first(q, visits) for q in _matrix(batch.column("vector"), dimensions)]
            ids = np.repeat(np.asarray(batch.column("vec_id")), [len(r) for r in reached])
            yield pa.record_batch([pa.array(ids), pa.array(np.concatenate(reached).astype(np.int64)),
                                   pa.array(np.concatenate([np.arange(len(r)) for r in reached]))],
                                  names=["query_id", "leaf", "step"])

    visited = saved(queries.mapInArrow(visit, "query_id long, leaf long, step long"), "visits")
    asked = queries.withColumnRenamed("vec_id", "query_id")
    first = saved(_best(_compared(asked.withColumn("bound", F.lit(float("-inf"))), dealt,
                                  visited.where("step = 0"), dimensions, k), k).drop("rank"), "first-leaf")
    # What the best leaf offers bounds a query's last place; other leaves report only what reaches it.
    bounds = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("bound"))
    bounded = asked.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
    rest = _compared(bounded, dealt, visited.where("step > 0"), dimensions, k)
    return _best(first.unionByName(rest), k).select("query_id", "rank", "vec_id", "score")


def _compared(asked: DataFrame, dealt: DataFrame, visited: DataFrame, dimensions: int, k: int) -> DataFrame:
    """The best vectors of every visited leaf for each query, if their score reaches the query's bound."""
    # One row per leaf, so both counts fit every task.
    sizes = F.broadcast(dealt.groupBy("leaf").count().withColumnRenamed("count", "_vectors").join(
        visited.groupBy("leaf").count().withColumnRenamed("count", "_queries"), "leaf"))

    def cut(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Deal a leaf's rows to one of its groups and copy them to every group of the other side."""
        groups = lambda size: F.ceil(F.col(size) / GROUP_ROWS)
        return (side.join(sizes, "leaf").withColumn(own, F.pmod(F.xxhash64(key), groups(f"_{own}")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), groups(f"_{other}") - 1)))
                .drop("_vectors", "_queries"))

    left = cut(visited.select("query_id", "leaf").join(asked, "query_id"), "query_id", "queries", "vectors")
    right = cut(dealt, "vec_id", "vectors", "queries")

    def compare(some: pa.Table, stored: pa.Table) -> pa.Table:
        ids, own = np.asarray(some["query_id"]), np.asarray(stored["vec_id"])
        if len(ids) and len(own):
            who, where, scores = top_scores(_matrix(some["vector"].combine_chunks(), dimensions), ids,
                                            _matrix(stored["vector"].combine_chunks(), dimensions), own, k)
            kept = scores >= np.asarray(some["bound"])[who]
            ids, own, scores = ids[who[kept]], own[where[kept]], scores[kept]
        else:
            ids, own, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return pa.table({"query_id": ids, "vec_id": own, "score": scores})

    keys = ["leaf", "vectors", "queries"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        compare, "query_id long, vec_id long, score double")
