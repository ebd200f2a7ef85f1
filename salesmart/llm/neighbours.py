"""Approximate nearest neighbours with learned partitions.

A neighbour graph over a bounded sample is cut into parts of equal size, and a
linear classifier learns to name the parts in which a vector's neighbours lie.
Every row is then stored under its most probable part, each query visits its
several most probable parts, and what lies there is ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

SAMPLE = 8192  # vectors that the graph and the classifier are fitted on, whatever the table's size
PARTS = 32
PROBES = 22  # enough for a recall of 0.9 where vectors have hardly any clusters
BLOCK = 20_000  # vectors, or queries, that one comparison holds


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k rows with the largest inner product with each row, itself left out."""
    out = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1024):
        scores = vectors[at : at + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        out[at : at + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Parts of nearly equal size that cut few edges: regions grown from seeds, then refined by moves."""
    n = len(graph)
    label = np.full(n, -1)
    room = -(-n // parts)
    reverse: list[list[int]] = [[] for _ in range(n)]
    for i, row in enumerate(graph.tolist()):
        for j in row:
            reverse[j].append(i)
    around = [list(set(row) | set(back)) for row, back in zip(graph.tolist(), reverse)]
    free = 0
    for part in range(parts):
        size, edge = 0, {}
        while size < room:
            if edge:
                node = max(edge, key=edge.get)
                del edge[node]
            else:
                while free < n and label[free] >= 0:
                    free += 1
                if free == n:
                    break
                node = free
            label[node] = part
            size += 1
            for other in around[node]:
                if label[other] < 0:
                    edge[other] = edge.get(other, 0) + 1
    most, sizes = int(room * 1.1) + 1, np.bincount(label, minlength=parts)
    for _ in range(rounds):
        for node in range(n):
            near = np.bincount(label[around[node]], minlength=parts)
            near[sizes >= most] = 0
            best = int(near.argmax())
            if near[best] > (label[around[node]] == label[node]).sum():
                sizes[label[node]] -= 1
                sizes[best] += 1
                label[node] = best
    return label


@dataclass
class Router:
    weights: np.ndarray  # [dimensions + 1, parts]

    def ranked(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The most probable parts of each vector, best first."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.argsort(-(unit @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")[:, :probes]


def fit_router(vectors: np.ndarray, parts: int = PARTS, steps: int = 300) -> Router:
    """Learn the parts of each sample vector's neighbours by softmax regression."""
    if len(vectors) < 4 * parts:
        parts = 1
    k = min(10, len(vectors) - 1)
    if parts == 1 or k < 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)))
    graph = neighbour_graph(vectors, k)
    label = balanced_parts(graph, parts)
    wanted = np.zeros((len(vectors), parts))
    for column in (label, *label[graph].T):
        wanted[np.arange(len(vectors)), column] += 1 / (k + 1)
    x = np.hstack((vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones((len(vectors), 1))))
    weights, speed = np.zeros((x.shape[1], parts)), 0.0
    for _ in range(steps):
        logits = x @ weights
        chance = np.exp(logits - logits.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        speed = 0.9 * speed + x.T @ (wanted - chance) / len(x) * 20
        weights = weights + speed
    return Router(weights)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def usable(rows: DataFrame) -> DataFrame:
    """vec_id and vector of the rows with an id whose vector is finite, not zero, and as long as most are.

    Of rows that share an id the one with the smallest vector counts.
    """
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    length = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = (F.size("vector") == (length or 0)) & finite & F.exists("vector", lambda x: x != 0)
    return rows.where(F.col("vec_id").isNotNull() & sound).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest(rows: DataFrame, queries: DataFrame, k: int, parts: int = PARTS, probes: int = PROBES) -> DataFrame:
    """query_id, rank, vec_id and score: the k rows found with the largest inner product with each query.

    ``rows`` and ``queries`` hold vec_id and embedding; a query does not find the
    row with its own id.  Null, zero and non-finite vectors take no part, nor do
    rows without an id.  Ties go to the smaller vec_id; an empty side gives an
    empty result.  Repeated rows count once.  A part that holds very many rows is
    compared in blocks.
    """
    rows = stored(usable(rows), "vectors")
    queries = usable(queries)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    if not len(sample):
        return queries.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0d as score").limit(0)
    router = fit_router(_matrix(sample["vector"]), parts)

    def routed(count: int):
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    best = router.ranked(_matrix(batch["vector"]), count)
                    yield pa.record_batch([batch["vec_id"], batch["vector"], pa.array(list(best.astype(np.int32)))], names=["vec_id", "vector", "parts"])

        return route

    kind = f"vec_id long, vector {rows.schema['vector'].dataType.simpleString()}, parts array<int>"
    index = stored(rows.mapInArrow(routed(1), kind).withColumn("part", F.explode("parts")).drop("parts"), "vector-index")
    asked = stored(queries.mapInArrow(routed(probes), kind).withColumn("part", F.explode("parts")).drop("parts"), "vector-queries")
    blocks = index.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("row_blocks")).join(
        asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("query_blocks")), "part"
    )
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    left = asked.join(blocks, "part").withColumn("x", own("query_blocks")).withColumn("y", spread("row_blocks"))
    right = index.join(blocks, "part").withColumn("y", own("row_blocks")).withColumn("x", spread("query_blocks"))

    def rank(asked: pa.Table, found: pa.Table) -> pa.Table:
        out: list[np.ndarray] = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        parts: list[list[np.ndarray]] = [[x] for x in out]
        if len(asked) and len(found):
            ids = found["vec_id"].to_numpy()
            order = np.argsort(ids)
            ids, vectors = ids[order], _matrix(found["vector"])[order]
            for at in range(0, len(asked), 256):
                some = asked.slice(at, 256)
                scores = _matrix(some["vector"]) @ vectors.T
                for query, vector, row in zip(some["vec_id"].to_pylist(), _matrix(some["vector"]), scores):
                    row[ids == query] = -np.inf
                    least = np.partition(row, -k)[-k] if k < len(row) else -np.inf
                    best = np.flatnonzero((row > -np.inf) & (row >= least - 1e-9 * abs(least)))
                    # A matrix product may round equal vectors differently, which would break ties wrongly.
                    exact = (vectors[best] * vector).sum(1)
                    order = np.argsort(-exact, kind="stable")[:k]
                    for column, values in zip(parts, (np.full(len(order), query), ids[best[order]], exact[order])):
                        column.append(values)
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, parts))))

    keys = ["part", "x", "y"]
    found = left.select(*keys, "vec_id", "vector").groupBy(keys).cogroup(right.select(*keys, "vec_id", "vector").groupBy(keys))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        found.applyInArrow(rank, "query_id long, vec_id long, score double")
        .withColumn("rank", place)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
