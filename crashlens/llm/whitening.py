"""Whitens embeddings on their leading principal components.

The components are eigenvectors of the covariance of all distinct vectors. They
are found by the Jacobi-Davidson method without ever forming the covariance: it
only takes products with a few directions at a time, and each product is one pass
over the vectors where they lie. A small space of directions is searched for the
best approximations (Rayleigh-Ritz); each one is improved by a correction
equation, which a few steps of MINRES solve; what has reached double precision is
locked. Vectors are whole numbers, so counts, sums and deviations are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.deploy import ship_package
from crashlens.llm.words import small_batches
from crashlens.sources.storage import materialize
from crashlens.sources.tables import read_table

#: Steps that an embedding's unit is divided into.
STEPS = 256
#: Steps of MINRES for each correction.
INNER_STEPS = 4


def whole_numbers(vector: Column) -> Column:
    """The entries as numbers of steps, rounded down; null if an entry is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long")))


def matrix(lists: pa.Array) -> np.ndarray:
    """[rows, dimensions] of a column of equally long lists."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


class Covariance:
    """The covariance of the distinct vectors in column ``x``, as an operator: ``covariance @ directions``."""

    def __init__(self, vectors: DataFrame, dimensions: int) -> None:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, 4096):
                yield pa.RecordBatch.from_arrays([pa.array([matrix(batch["x"]).tobytes()])], ["vectors"])

        self.dimensions = dimensions
        self.blocks = materialize(vectors.select("x").distinct().mapInArrow(pack, "vectors binary"), "whitening")
        self.groups = math.isqrt(self.blocks.rdd.getNumPartitions()) + 1
        sums = self.total(lambda x: np.array([len(x), *x.sum(0)]), np.int64)
        self.n, self.sums = int(sums[0]), sums[1:]
        self.mean = self.sums / max(self.n, 1)
        self.trace = float(self.centred_total(lambda z: np.array([(z * z).sum()]))[0])

    def total(self, values: Callable[[np.ndarray], np.ndarray], dtype: type = np.float64) -> np.ndarray:
        """Sum of ``values(x)`` over blocks of vectors: per task, then per group of tasks, then here."""
        dimensions = self.dimensions

        def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (np.frombuffer(b.as_py(), np.int64).reshape(-1, dimensions) for batch in batches for b in batch["vectors"])
            yield from one_row([values(x) for x in blocks])

        def per_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from one_row([np.frombuffer(b.as_py(), dtype) for batch in batches for b in batch["total"]])

        def one_row(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array([sum(parts).astype(dtype).tobytes()])], ["total"])

        tasks = self.blocks.mapInArrow(per_task, "total binary")
        rows = tasks.repartition(self.groups).mapInArrow(per_group, "total binary").collect()
        return sum(np.frombuffer(r["total"], dtype) for r in rows) if rows else np.zeros(dimensions + 1, dtype)

    def centred_total(self, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Mean of ``values`` over blocks of vectors less their mean."""
        mean = self.mean
        return self.total(lambda x: values(x - mean)) / max(self.n, 1)

    def __matmul__(self, directions: np.ndarray) -> np.ndarray:
        return self.centred_total(lambda z: (z.T @ (z @ directions)).ravel()).reshape(directions.shape)


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``apply(t) = right`` for a symmetric operator, each
    column by itself; every step makes its remainder as small as it can be."""

    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    beta = np.linalg.norm(right, axis=0)
    solution, before, w, w_before = (np.zeros_like(right) for _ in range(4))
    v, left = ratio(right, beta + np.zeros_like(right)), beta
    c = c_before = np.ones_like(beta)
    s = s_before = beta = np.zeros_like(beta)
    for _ in range(steps):
        p = apply(v) - beta * before
        alpha = (v * p).sum(0)
        p -= alpha * v
        beta_next = np.linalg.norm(p, axis=0)
        diagonal = c * alpha - c_before * s * beta
        length = np.hypot(diagonal, beta_next)
        w, w_before = ratio(v - s_before * beta * w_before - (s * alpha + c_before * c * beta) * w, length + np.zeros_like(v)), w
        c, c_before, s, s_before = ratio(diagonal, length), c, ratio(beta_next, length), s
        solution += c * left * w
        left = -s * left
        v, before, beta = ratio(p, beta_next + np.zeros_like(p)), v, beta_next
    return solution


def leading_eigenpairs(operator: Covariance | np.ndarray, dimensions: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors): the ``count`` largest eigenvalues of a covariance and their unit eigenvectors."""
    precision = 8 * dimensions * np.finfo(float).eps
    count = min(count, dimensions)
    values, locked = np.zeros(0), np.zeros((dimensions, 0))
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((dimensions, min(2 * count, dimensions))))[0]
    image, last = operator @ space, np.full(count, np.inf)
    while True:
        small = space.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        wanted = count - len(values)
        remainder = image[:, :wanted] - space[:, :wanted] * ritz[:wanted]
        remainder -= locked @ (locked.T @ remainder)
        size = np.linalg.norm(remainder, axis=0) / max([*values, ritz[0], np.finfo(float).tiny])
        # Rounding ends the fall of a remainder; a space of all directions leaves none.
        done = (size <= precision) | ((size < 1e-11) & (size > last[-wanted:] / 2)) | (locked.shape[1] + space.shape[1] == dimensions)
        last[-wanted:] = size
        ready = wanted if done.all() else int(np.argmin(done))
        values, locked = np.append(values, ritz[:ready]), np.hstack([locked, space[:, :ready]])
        if ready == wanted:
            return values, locked
        space, image, ritz, remainder = space[:, ready:], image[:, ready:], ritz[ready:wanted], remainder[:, ready:]
        known = np.hstack([locked, space[:, : wanted - ready]])

        def project(v: np.ndarray, known: np.ndarray = known) -> np.ndarray:
            return v - known @ (known.T @ v)

        def shifted(v: np.ndarray, ritz: np.ndarray = ritz, project: Callable = project) -> np.ndarray:
            return project(operator @ v - v * ritz)

        correction = project(minres(shifted, -project(remainder), INNER_STEPS))
        if space.shape[1] > 8 * count:
            space, image = space[:, : 3 * count], image[:, : 3 * count]
        new = correction / np.maximum(np.linalg.norm(correction, axis=0), np.finfo(float).tiny)
        for _ in range(2):
            new -= locked @ (locked.T @ new) + space @ (space.T @ new)
            new, weight, _ = np.linalg.svd(new, full_matrices=False)
            new = new[:, weight > 1e-10]
        if new.shape[1]:
            space, image = np.hstack([space, new]), np.hstack([image, operator @ new])


def whiten_embeddings(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: (``id_col``, component, n, deviation, whitened, explained, identity_error).

    Entries become whole numbers of 1/256, rounded down. ``n`` distinct vectors make
    the mean and the covariance, so copies weigh nothing. ``whitened`` is the vector's
    place on the component, with mean 0 and variance 1 over the distinct vectors;
    ``explained`` the component's share of all variance; ``deviation`` the exact
    squared distance of n times the vector from the sum of all; ``identity_error``
    how far the covariance of all whitened components is from the identity.

    Vectors that are null, empty, or hold a null or an entry that isn't finite are left
    out, and so are those of another length than most. Components without variance are left
    out too, so an empty table or a single vector gives no rows. Repeated rows are each
    returned. Other columns are ignored. Entries may have up to 2 ** 53 / n steps."""
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col)).alias("x")).where(F.size("x") > 0)
    schema = T.StructType([
        T.StructField(id_col, rows.schema["id"].dataType), T.StructField("component", T.IntegerType()),
        T.StructField("n", T.LongType()), T.StructField("deviation", T.DecimalType(38, 0)),
        *(T.StructField(c, T.DoubleType()) for c in ("whitened", "explained", "identity_error")),
    ])
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("x") == length["length"])
    covariance = Covariance(rows, length["length"])
    values, directions = leading_eigenpairs(covariance, length["length"], components)
    varied = values > 64 * length["length"] * np.finfo(float).eps * max(covariance.trace, np.finfo(float).tiny)
    values, directions = values[varied], directions[:, varied]
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled, explained = directions / np.sqrt(values), values / covariance.trace
    spread = covariance.centred_total(lambda z: ((z @ scaled).T @ (z @ scaled)).ravel()).reshape(len(values), -1)
    error = float(np.abs(spread - np.eye(len(values))).max())
    n, sums, mean = covariance.n, covariance.sums, covariance.mean

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in small_batches(batches, 4096):
            x = matrix(batch["x"])
            high, low = np.divmod(n * x - sums, 1 << 26)  # squares of halves fit 64 bits
            parts = ((v * w).sum(1).tolist() for v, w in ((high, high), (high, low), (low, low)))
            deviation = pa.array([Decimal((a << 52) + (b << 27) + c) for a, b, c in zip(*parts, strict=True)], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(k * len(x), n)),
                 deviation.take(each), pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(k * len(x), error))],
                schema.names,
            )

    return rows.mapInArrow(whiten, schema)


def whitened_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first four components. A deviation beyond 64 bits is null."""
    white = whiten_embeddings(read_table(spark, data_dir, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
