"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X with n rows, spread over the
cluster. Bidiagonalisation builds orthonormal vectors v and u with
X V = U B, where B has only two diagonals: each step multiplies X with the
newest v, and its transpose with the newest u. The singular value
decomposition of the small B gives the principal components.

A vector u has n entries and is never stored. As u = X w for a short w, each
task works out its part of u for the rows it holds, and only sums as short
as one embedding leave the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from shopsmith.llm.tables import read_table
from shopsmith.sources.checkpoints import materialize_table

COMPONENTS = 8
#: Entries are counted in steps of 1 / SCALE from -SHIFT / SCALE on.
SCALE, SHIFT = 1024, 100_000
#: Relative size below which a direction counts as empty.
NOTHING = 1e-12


class Whitening(NamedTuple):
    """Sums of all ``n`` rows, and components (rows) with their variances."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean()) @ (self.components / np.sqrt(self.variances)[:, None]).T


def integer_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``_id`` and the entries ``x`` as whole numbers, written once.

    Vectors that are null, or hold a null, infinite or undefined entry, are
    left out; so are those of another length than most.
    """
    entry = F.transform(F.col(vector_col).cast("array<double>"), lambda c: F.floor(SCALE * c) + SHIFT)
    finite = F.forall(F.col(vector_col).cast("array<double>"), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where(F.col(vector_col).isNotNull() & finite & (F.size(vector_col) > 0))
    rows = materialize_table(rows.select(F.col(id_col).alias("_id"), entry.alias("x")))
    usual = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("x") == usual.length) if usual else rows


def _matrix(x: pa.ListArray) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of what ``part`` returns for blocks of rows: short arrays of one length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                now = part(_matrix(batch.column(0)))
                total = now if total is None else total + now
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    parts = vectors.select("x").mapInArrow(run, f"place long, value {kind}")
    return np.array([r[0] for r in parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").select("value").collect()])


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """``V`` (one vector a row) and the bidiagonal ``B``.

    ``product(w)`` returns Xᵀ(Xw) and the squared length of Xw as its last
    entry. Every new vector is made orthogonal to all earlier ones. Where the
    search has nowhere to go, it starts again in a new direction, so equal
    singular values are all found. One pass over the rows a dimension.
    """
    random = np.random.default_rng(0)
    v, w, z = (np.zeros((0, size)) for _ in range(3))  # u = X w, z = Xᵀ u
    matrix = np.zeros((size, size))

    def next_direction(rest: np.ndarray, least: float) -> tuple[np.ndarray, float]:
        for _ in range(2):
            rest = rest - v.T @ (v @ rest)
        length = float(np.linalg.norm(rest))
        if length > least:
            return rest / length, length
        fresh = random.standard_normal(size)
        for _ in range(3):
            fresh = fresh - v.T @ (v @ fresh)
            fresh /= np.linalg.norm(fresh)
        return fresh, 0.0

    largest = 0.0
    newest, beta = next_direction(np.zeros(size), 0.0)
    for step in range(size):
        v = np.vstack([v, newest])
        image = newest - (beta * w[-1] if step else 0)
        image = image - w.T @ (z @ image)  # X image is orthogonal to every earlier u
        *back, squared = product(image)
        alpha = float(np.sqrt(max(squared, 0.0)))
        largest = max(largest, alpha)
        if step:
            matrix[step - 1, step] = beta
        if alpha > NOTHING * largest:
            matrix[step, step] = alpha
            w, z = np.vstack([w, image / alpha]), np.vstack([z, np.array(back) / alpha])
        else:
            w, z = np.vstack([w, np.zeros(size)]), np.vstack([z, np.zeros(size)])
        if step + 1 < size:
            newest, beta = next_direction(z[-1] - matrix[step, step] * newest, NOTHING * largest)
    return v, matrix


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all ``integer_vectors``. Directions without any variance are no
    components; None if there are no vectors."""
    n = vectors.count()
    if not n:
        return None
    sums = tuple(int(s) for s in summed(vectors, lambda x: x.sum(axis=0), "long"))
    mean = np.array([s / n for s in sums])

    def product(w: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            u = (x - mean) @ w
            return np.append((x - mean).T @ u, u @ u)

        return summed(vectors, part)

    v, bidiagonal = bidiagonalise(product, len(mean))
    values, right = np.linalg.svd(bidiagonal)[1:]
    some = (np.arange(len(values)) < components) & (values > 1e-9 * max(values[0], 1))
    total = float(summed(vectors, lambda x: np.array([((x - mean) ** 2).sum()]))[0])
    return Whitening(n, sums, (right @ v)[some], values[some] ** 2 / n, total / n)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest distance of an entry of the whitened rows' covariance from the identity matrix."""

    def part(x: np.ndarray) -> np.ndarray:
        white = fitted.apply(x)
        return (white.T @ white).ravel()

    size = len(fitted.variances)
    return float(np.abs(summed(vectors, part).reshape(size, size) / fitted.n - np.eye(size)).max()) if size else 0.0


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``_id``, ``whitened`` (one number per component) and ``deviation`` (sum
    over the entries of the squares of n * x - sum, exact) of every vector."""
    schema = StructType(
        [vectors.schema["_id"], StructField("deviation", DecimalType(38, 0)), StructField("whitened", ArrayType(DoubleType()))]
    )
    sums = np.array(fitted.sums, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                far = max(abs(fitted.n * int(e) - s) for e, s in zip([*x.max(axis=0), *x.min(axis=0)], [*sums, *sums]))
                fits = far**2 * len(sums) < 2**63  # else Python's own numbers, which have no limit
                gap = fitted.n * x - sums.astype(np.int64) if fits else fitted.n * x.astype(object) - sums
                deviation = pa.array([int(d) for d in (gap * gap).sum(axis=1)], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), deviation, pa.array(list(fitted.apply(x)), pa.list_(pa.float64()))], names=schema.names
                )

    return vectors.select("_id", "x").mapInArrow(run, schema)


def whitened_embeddings(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: the whitened value, and how well the whole fits.

    Repeated rows are returned each. Vectors without variance have no
    components and so no rows, as has an empty table.
    """
    vectors = integer_vectors(embeddings, id_col, vector_col)
    fitted = fit_whitening(vectors, components)
    if fitted is None:
        fitted = Whitening(0, (), np.zeros((0, 0)), np.zeros(0), 0.0)
    explained = F.array(*(F.lit(float(e / fitted.total_variance)) for e in fitted.variances)).cast("array<double>")
    rows = whiten(vectors, fitted).select("_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        F.col("_id").alias(id_col),
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(vectors, fitted)).alias("identity_error"),
    )


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first whitened components of all embeddings."""
    rows = whitened_embeddings(read_table(spark, tables_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").cast("long"))
