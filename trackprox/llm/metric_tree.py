"""Exact search for the largest inner products with M-trees.

Vectors are dealt to shards, each with a tree of pages. An inner node has a vector, a radius that
covers all below it, and its distance to the parent. A query visits the most promising node first
and skips nodes that the triangle inequality rules out, often by stored distances alone.

One more component makes all vectors of a shard equally long; the nearest are then those with the
largest inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors on a leaf page, and children of an inner node.
PAGE, FAN_OUT = 256, 16
#: Vectors of a tree, and queries that a task answers.
SHARD, BLOCK = 8192, 4096


class Node:
    __slots__ = ("center", "radius", "to_parent", "children", "rows")

    def __init__(self, points: np.ndarray, rows: np.ndarray, parent: np.ndarray | None):
        own = points[rows]
        self.center = own[np.argmin(np.linalg.norm(own - own.mean(0), axis=1))]
        away = np.linalg.norm(own - self.center, axis=1)
        self.radius = away.max()
        self.to_parent = 0.0 if parent is None else float(np.linalg.norm(self.center - parent))
        self.children, self.rows = [], rows
        if len(rows) <= PAGE or self.radius == 0:
            return
        # Centers far from each other; every vector goes to the nearest.
        near, owner = away, np.zeros(len(rows), np.int64)
        for k in range(1, FAN_OUT):
            to = np.linalg.norm(own - own[np.argmax(near)], axis=1)
            owner[to < near] = k
            near = np.minimum(near, to)
        groups = [rows[owner == k] for k in range(FAN_OUT)]
        self.children = [Node(points, g, self.center) for g in groups if len(g)]


def nearest(root: Node, query: np.ndarray, leaf, worst) -> None:
    """Best-first search: calls ``leaf`` with the rows of each page that may hold a vector nearer
    than ``worst()``, the most promising page first."""
    first = float(np.linalg.norm(query - root.center))
    heap = [(max(0.0, first - root.radius), 0, first, root)]
    count = 1
    while heap:
        bound, _, distance, node = heapq.heappop(heap)
        if bound > worst():
            return
        if not node.children:
            leaf(node.rows)
            continue
        for child in node.children:
            if abs(distance - child.to_parent) - child.radius > worst():
                continue
            to = float(np.linalg.norm(query - child.center))
            if (low := max(0.0, to - child.radius)) <= worst():
                heapq.heappush(heap, (low, count, to, child))
                count += 1


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(vectors) and len(queries):
            order = np.argsort(vectors["vec_id"].to_numpy())
            ids = vectors["vec_id"].to_numpy()[order]
            sizes = set(pc.list_value_length(vectors["v"]).to_pylist()
                        + pc.list_value_length(queries["v"]).to_pylist())
            if len(sizes) > 1:
                raise ValueError(f"vectors of different lengths: {sorted(sizes)}")
            matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(
                len(t), -1).astype(np.float64)
            points, asked = matrix(vectors)[order], matrix(queries)
            squares = (points ** 2).sum(1)
            longest = squares.max()
            level = np.column_stack([points, np.sqrt(longest - squares)])
            root = Node(level, np.arange(len(ids)), None)
            slack = 1e-6 * (1 + np.sqrt(longest))
            for own, query in zip(queries["query_id"].to_pylist(), asked):
                best: list[tuple[float, int]] = []
                far = query @ query + longest

                def leaf(rows):
                    nonlocal best
                    scores = points[rows] @ query
                    pick = ids[rows] != own
                    best = heapq.nsmallest(k, best + list(zip(
                        (-scores[pick]).tolist(), ids[rows][pick].tolist())))

                def worst():
                    return np.inf if len(best) < k else slack + max(
                        0.0, far + 2 * best[-1][0]) ** 0.5

                nearest(root, np.append(query, 0.0), leaf, worst)
                out += [(own, vec, int(-score)) for score, vec in best]
        return pa.table([pa.array(x, pa.int64()) for x in zip(*out)] or [pa.array([], pa.int64())] * 3,
                        ["query_id", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, v) with the largest inner product for each of
    ``queries`` (query_id, v), leaving out the row with the query's own id.

    ``v`` is an array of whole numbers, all of one length, whose products stay below 2**53. Returns
    (query_id, rank from 1, vec_id, score), ties to the smaller vec_id. Null and empty vectors take
    no part.
    """
    vectors = vectors.filter("vec_id is not null and size(v) > 0").select("vec_id", "v").distinct()
    queries = queries.filter("query_id is not null and size(v) > 0").select(
        "query_id", "v").distinct()
    shards = max(1, -(-vectors.count() // SHARD))
    blocks = max(1, -(-queries.count() // BLOCK))
    part = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    a = vectors.withColumn("shard", part("vec_id", shards)).withColumn("block", every(blocks))
    b = queries.withColumn("block", part("query_id", blocks)).withColumn("shard", every(shards))
    keys = [F.col("shard").cast("int"), F.col("block").cast("int")]
    found = a.groupBy(*keys).cogroup(b.groupBy(*keys)).applyInArrow(
        lambda left, right: _search(k)(left, right), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))
