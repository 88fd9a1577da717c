"""Approximate nearest neighbours by inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample: each node's vectors are split around a few
centres until leaves are small. Every vector of the table then goes to its leaf. A query
visits leaves best first: a priority queue holds the branches passed by, nearest centre
first. How many leaves it visits is calibrated: on the sample, visits widen until
the wanted share of exact neighbours is found.

Some rows of all leaves tell which score a query's neighbours must reach: ``k`` of those
that it visits do. One matrix product then rules out almost all rows of a leaf, and only the
few that may be neighbours are scored exactly and leave the task.

Largest inner product isn't smallest distance. Vectors get one more component that brings
all to the same length, queries a zero; then both orders agree, whatever the lengths were.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.functions import ship_with_tasks
from terrapulse.llm.texts import store

SAMPLE = 20_000
BRANCHES = 8
LEAF = 64
CALIBRATION_QUERIES = 200
# Vectors of a leaf that one task compares with its queries; fuller leaves are split into blocks of this size.
BLOCK = 2_000
# Queries that one matrix product takes.
STEP = 100


def usable(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``id``, ``vector`` (doubles), ``length``; without vectors that are NULL, zero, or hold NULL, NaN or infinity."""
    vector = F.transform(column, lambda x: x.cast("double"))
    df = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    return df.where(F.col("vector").isNotNull() & fine).withColumn("length", length).where("length > 0")


class Tree:
    """Nodes hold their children's centres; leaves are numbered from 0."""

    def __init__(self, vectors: np.ndarray, branches: int = BRANCHES, leaf: int = LEAF, seed: int = 7):
        self.nodes: list[tuple[np.ndarray, list[int]]] = []  # centres; children, a leaf as -1 - number
        self.leaves = 0
        self.random = np.random.default_rng(seed)
        self.root = self._split(vectors, branches, leaf)

    def _split(self, x: np.ndarray, branches: int, leaf: int) -> int:
        if len(x) > leaf:
            centres = x[self.random.choice(len(x), branches, replace=False)]
            for _ in range(8):
                nearest = self._distances(x, centres).argmin(1)
                centres = np.array([x[nearest == k].mean(0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
            nearest = self._distances(x, centres).argmin(1)
            parts = [k for k in range(branches) if (nearest == k).any()]
            if len(parts) > 1:  # else all vectors are alike
                at = len(self.nodes)
                self.nodes.append((centres[parts], []))
                self.nodes[at][1].extend([self._split(x[nearest == k], branches, leaf) for k in parts])
                return at
        self.leaves += 1
        return -self.leaves

    @staticmethod
    def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return (centres**2).sum(1) - 2 * x @ centres.T + (x**2).sum(1)[:, None]

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row: down the nearest centres."""
        out, todo = np.zeros(len(x), np.int64), [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -1 - node
            elif len(rows):
                nearest = self._distances(x[rows], self.nodes[node][0]).argmin(1)
                todo += [(child, rows[nearest == k]) for k, child in enumerate(self.nodes[node][1])]
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves in best-bin-first order."""
        queue, found = [(0.0, self.root)], []
        while queue and len(found) < most:
            node = heapq.heappop(queue)[1]
            while node >= 0:
                centres, children = self.nodes[node]
                far = self._distances(query[None], centres)[0]
                best = int(far.argmin())
                for k, child in enumerate(children):
                    if k != best:
                        heapq.heappush(queue, (float(far[k]), child))
                node = children[best]
            found.append(-1 - node)
        return found


def matrix(vectors: pa.Array) -> np.ndarray:
    """One row for each vector; raises an error if their lengths differ."""
    return vectors.cast(pa.list_(pa.float64(), len(vectors[0]))).flatten().to_numpy().reshape(len(vectors), -1)


def level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Adds the component that brings each vector to the length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(1)))])


def as_queries(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Queries at the same length, so distances to them compare well with those between vectors."""
    scaled = vectors * (longest / np.sqrt((vectors**2).sum(1)))[:, None]
    return np.column_stack([scaled, np.zeros(len(scaled))])


def calibrate(tree: Tree, sample: np.ndarray, longest: float, k: int, recall: float, seed: int = 8) -> int:
    """Leaves to visit so that sample queries find ``recall`` of their exact ``k`` nearest in the sample."""
    chosen = np.random.default_rng(seed).choice(len(sample), min(CALIBRATION_QUERIES, len(sample)), replace=False)
    leaf, needed = tree.leaf_of(level(sample, longest)), []
    for i, query in zip(chosen, as_queries(sample[chosen], longest)):
        near = sample @ sample[i]
        near[i] = -np.inf
        place = np.full(tree.leaves, tree.leaves)
        order = tree.visits(query, tree.leaves)
        place[order] = np.arange(len(order))
        needed += place[leaf[np.argsort(-near)[: min(k, len(sample) - 1)]]].tolist()
    return int(np.quantile(needed, recall)) + 1 if needed else 1


def kth_largest(scores: np.ndarray, k: int) -> float:
    """Minus infinity if there are fewer."""
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def likely_neighbours(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """``query_id``, ``vec_id`` and exact ``score`` of rows that reach a query's ``least`` score, at most ``k`` for each of its vectors."""
    found: list = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    ids = rows["id"].to_numpy()
    if queries.num_rows and rows.num_rows:
        x = matrix(rows["vector"].combine_chunks())
        for batch in queries.to_batches(STEP):
            query_ids, asking = batch["id"].to_numpy(), matrix(batch["vector"])
            near = ~(asking @ x.T < batch["least"].to_numpy()[:, None]) & (ids != query_ids[:, None])
            for i in np.flatnonzero(near.any(1)):
                some = np.flatnonzero(near[i])
                # Row by row, so equal vectors get equal scores.
                scores = (x[some] * asking[i]).sum(1)
                best = np.lexsort((ids[some], -scores))[:k]
                found.append((np.full(len(best), query_ids[i]), some[best], scores[best]))
    query_id, row, score = map(np.concatenate, zip(*found))
    # A query with several vectors finds a row once, with its best score.
    once = pa.table({"query_id": query_id, "row": row, "score": score}).group_by(["query_id", "row"], use_threads=False).aggregate([("score", "max")])
    return pa.table({"query_id": once["query_id"], "vec_id": rows["id"].take(once["row"]), "score": once["score_max"]})


def nearest(vectors: DataFrame, every: int, k: int, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest rows of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; candidates all other rows.
    ``score`` is the inner product in double precision; ties go to the smaller ``vec_id``.
    Unusable vectors (see ``usable``) take no part, and an empty table gives no rows. With
    fewer than ``k`` candidates all of them are returned. A repeated ``vec_id`` counts as
    further candidates and is never its own neighbour. As a query it is one, with all its
    different vectors: a row scores by the best of those that visit its leaf, and counts once.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors)
    rows, longest = vectors.agg(F.count("*"), F.max("length")).first()
    names = "query_id long, rank int, vec_id long, score double"
    if not rows:
        return spark.createDataFrame([], names)
    is_sampled = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE / rows)
    chosen = vectors.where(is_sampled).select("vector").limit(2 * SAMPLE)
    sample = np.array([r[0] for r in chosen.collect()] or [vectors.first()["vector"]])
    tree = Tree(level(sample, longest))
    # With few rows for each leaf, k neighbours need k rows to look at.
    visits = tree.leaves if rows <= LEAF * k else calibrate(tree, sample, longest, k, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.leaf_of(level(matrix(batch["vector"]), longest))
                yield pa.RecordBatch.from_arrays([pa.array(leaf), batch["id"], batch["vector"]], ["leaf", "id", "vector"])

    placed = store(vectors.select("id", "vector").mapInArrow(place, "leaf long, id long, vector array<double>"), "vector-leaves")
    known = placed.where(is_sampled).limit(2 * SAMPLE).toArrow()
    known_leaves, known_ids = known["leaf"].to_numpy(), known["id"].to_numpy()
    known_vectors = matrix(known["vector"].combine_chunks()) if known.num_rows else sample[:0]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                queries = matrix(part["vector"])
                leaves, least = [tree.visits(q, visits) for q in as_queries(queries, longest)], []
                for query_id, found, scores in zip(part["id"].to_pylist(), leaves, queries @ known_vectors.T):
                    visited = np.zeros(tree.leaves, bool)
                    visited[found] = True
                    least.append(kth_largest(scores[visited[known_leaves] & (known_ids != query_id)], k))
                # Matrix products round differently from exact scores.
                least = np.array(least) - 1e-9 * longest * np.sqrt((queries**2).sum(1))
                yield pa.RecordBatch.from_arrays([part["id"], part["vector"], pa.array(least), pa.array(leaves, pa.list_(pa.int64()))], ["id", "vector", "least", "leaves"])

    # Full leaves are cut into blocks by a hash, and their queries go to every block.
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = F.broadcast(blocks)  # one row for each leaf of the tree
    held = placed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("id", "vector"), "blocks").cast("int")).drop("blocks")
    asked = placed.where(F.col("id") % every == 0).select("id", "vector").distinct().repartition(spark.sparkContext.defaultParallelism * 4, "id")
    asked = asked.mapInArrow(route, "id long, vector array<double>, least double, leaves array<long>")
    asked = asked.select(F.explode("leaves").alias("leaf"), "id", "vector", "least").join(blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    def compare(key: tuple, queries: pa.Table, rows: pa.Table) -> pa.Table:
        return likely_neighbours(queries, rows, k)

    found = asked.groupBy("leaf", "block").cogroup(held.groupBy("leaf", "block")).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


ship_with_tasks(__name__)
