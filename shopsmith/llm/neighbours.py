"""Approximate nearest neighbours by largest inner product.

A forest of random-projection trees is grown on a bounded sample; every
vector of the table is then routed to one leaf per tree. A query walks all
trees with one shared priority queue, which always opens the most promising
branch of any tree, until the leaves it has reached hold enough vectors.
The vectors of those leaves are ranked by their exact inner product.

One more coordinate gives all vectors the same length, so that the largest
inner product is the smallest angle, which is what the trees separate.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsmith.llm.tables import read_table
from shopsmith.sources.checkpoints import materialize_table

NEAREST = 20
TREES = 8
#: Vectors that the trees are grown on; every vector is indexed.
SAMPLE = 40_000
#: Leaves of a tree, at most. A fixed number keeps what each query ranks in
#: the same number of pieces, however many vectors there are.
LEAVES = 32
#: A query opens leaves until they hold this many times the sample, counted over all
#: trees. Vectors without clusters in 64 dimensions need that for a recall above 0.9.
SEARCH_SHARE = 1.5
#: Indexed vectors of a leaf, and queries that open it, that meet in one piece.
CHUNK = 32_768


class Forest:
    """Random-projection trees as arrays: node i has a plane and two children (leaves are negative)."""

    def __init__(self, vectors: np.ndarray, trees: int, leaf: int, seed: int = 7):
        random = np.random.default_rng(seed)
        planes, offsets, children, self.roots, self.sizes = [], [], [], [], []

        def grow(rows: np.ndarray) -> int:
            if len(rows) > leaf:
                one, two = vectors[random.choice(rows, 2, replace=False)]
                plane = one - two
                norm = np.linalg.norm(plane)
                plane = plane / norm if norm > 0 else random.normal(size=vectors.shape[1])
                side = vectors[rows] @ plane
                middle = float(np.median(side))
                left = side < middle
                if 0 < left.sum() < len(rows):
                    node = len(planes)
                    planes.append(plane)
                    offsets.append(middle)
                    children.append((0, 0))
                    children[node] = (grow(rows[left]), grow(rows[~left]))
                    return node
            self.sizes.append(len(rows))  # equal vectors stay together
            return -len(self.sizes)

        for _ in range(trees):
            self.roots.append(grow(np.arange(len(vectors))))
        self.planes = np.array(planes, np.float32).reshape(len(planes), vectors.shape[1])
        self.offsets, self.children = np.array(offsets), np.array(children, np.int64).reshape(-1, 2)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in each tree."""
        out = np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            while (inner := np.flatnonzero(at >= 0)).size:
                nodes = at[inner]
                right = np.einsum("ij,ij->i", vectors[inner], self.planes[nodes]) >= self.offsets[nodes]
                at[inner] = self.children[nodes, right.astype(int)]
            out[:, tree] = -at - 1
        return out

    def search(self, vector: np.ndarray, enough: float) -> list[int]:
        """Leaves to open for a query, best first, until they hold ``enough`` sampled vectors."""
        margins = self.planes @ vector - self.offsets
        queue = [(-np.inf, root) for root in self.roots]
        heapq.heapify(queue)
        found, held = [], 0
        while queue and held < enough:
            worst, node = heapq.heappop(queue)
            while node >= 0:
                margin, (left, right) = margins[node], self.children[node]
                near, far = (right, left) if margin >= 0 else (left, right)
                heapq.heappush(queue, (max(worst, abs(margin)), far))
                node = near
            found.append(-int(node) - 1)
            held += self.sizes[-int(node) - 1]
        return found


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors of the commonest length that are finite and not zero, as doubles."""
    found = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    good = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists("v", lambda x: x != 0)
    found = found.where(F.col("id").isNotNull() & F.col("v").isNotNull() & good)
    common = found.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("v") == (common["n"] if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def nearest(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest other vectors found for every vector where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the exact
    inner product; ties go to the smaller id. Vectors that are null, zero,
    of another length than most, or hold a null or non-finite component take
    no part. With up to ``k`` candidates all are returned. The vectors of a
    leaf and the queries that open it meet in blocks of bounded size, so no
    task holds a whole leaf or all of its queries. An id that several rows
    share stands for all of them: it comes up once per query, with its best
    score, and never among its own neighbours.
    """
    usable = materialize_table(_usable(vectors, id_col, vector_col))
    size = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    count, longest = usable.agg(F.count(F.lit(1)), F.max(size)).first()
    chosen = F.pmod(F.xxhash64(F.lit("forest"), F.col("id")), F.lit(1_000_000)) < int(min(1.0, SAMPLE / max(1, count)) * 1_000_000) + 1
    sample = usable.where(chosen).orderBy("id").select("v").toArrow().column(0).combine_chunks() if count else pa.array([], pa.list_(pa.float64()))

    def level(v: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - (v * v).sum(axis=1), 0))
        return np.concatenate([v, rest[:, None]], axis=1).astype(np.float32)

    if not count:
        return usable.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score"))
    forest = spark_broadcast(usable, Forest(level(_matrix(sample)), TREES, -(-len(sample) // LEAVES)))
    enough = max(SEARCH_SHARE * len(sample), 3 * k * TREES)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.value.leaves(level(_matrix(batch.column(1))))
            each = pa.array(np.repeat(np.arange(len(leaves)), leaves.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(leaves.ravel()), *(c.take(each) for c in batch.columns)], names=["leaf", "id", "v"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(1)).astype(np.float32)
            found = [forest.value.search(np.append(q, np.float32(0)), enough) for q in v]
            each = pa.array(np.repeat(np.arange(len(v)), [len(f) for f in found]))
            leaves = pa.array(np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([leaves, *(c.take(each) for c in batch.columns)], names=["leaf", "id", "v"])

    schema = "leaf long, id long, v array<double>"
    held = materialize_table(usable.mapInArrow(route, schema))
    asked = materialize_table(usable.where(is_query(F.col("id"))).mapInArrow(walk, schema))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg((F.floor(F.count(F.lit(1)) / CHUNK) + 1).cast("long").alias(name))

    sizes = blocks(held, "chunks").join(blocks(asked, "turns"), "leaf")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, for every block of the other side."""
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        block = F.pmod(F.xxhash64("id"), F.col(own))
        return rows.join(sizes, "leaf").select("leaf", "id", "v", block.alias(own), each.alias(other))

    place = ("leaf", "chunks", "turns")
    members, queries = dealt(held, "chunks", "turns").groupBy(*place), dealt(asked, "turns", "chunks").groupBy(*place)

    def rank(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or members.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        members = members.sort_values("id")
        q, v = np.stack(queries["v"]), np.stack(members["v"])
        ids, asked_ids, parts = members["id"].to_numpy(), queries["id"].to_numpy(), []
        for start in range(0, len(q), 512):
            scores = q[start : start + 512] @ v.T
            keep = min(k + 1, len(ids))  # one more, as a query may meet itself
            row, column = np.nonzero(scores >= np.partition(scores, -keep, axis=1)[:, -keep, None])
            order = np.lexsort((column, -scores[row, column], row))
            row, column = row[order], column[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            row, column = row[place < keep], column[place < keep]
            parts.append((asked_ids[start + row], ids[column], scores[row, column]))
        out = pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*parts)))))
        return out[out["query_id"] != out["id"]]

    found = queries.cogroup(members).applyInPandas(rank, "query_id long, id long, score double")
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def spark_broadcast(df: DataFrame, value):
    """Send a value of bounded size to the executors once."""
    return df.sparkSession.sparkContext.broadcast(value)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    found = nearest(read_table(spark, tables_dir, "embeddings"), lambda vec_id: vec_id % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")
