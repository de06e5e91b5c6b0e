"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With the centred vectors as rows of X, the method alternates products ``X v``
and ``Xᵀ u``. Each new ``v`` and ``u`` is made orthogonal to all earlier ones,
and X becomes a small bidiagonal matrix, whose singular values and vectors give
the principal components and the deviations along them.

``v`` has one entry per dimension and stays on the driver. ``u`` has one per row
and is never stored: it is kept as the ``p`` with ``u = X p``, so one pass over
the data makes both products, and inner products of different ``u`` follow from
``Xᵀ u``. A pass sends one short vector per task to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.session import checkpoint_root

#: Components with less than this share of all variance are noise of the arithmetic and left out.
LEAST_SHARE = 1e-12
#: Bytes of vectors that one task reads in a pass; for less, starting the task would cost more than its work.
TASK_BYTES = 8 << 20
#: A component has converged when its residual is below this share of the largest deviation.
TOLERANCE = 1e-14


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: ``components`` are unit rows, by falling ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    #: Largest absolute entry of the covariance of the whitened vectors minus the identity.
    identity_error: float

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors * self.n - self.sums) / self.n

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centre(vectors) @ (self.components / np.sqrt(self.variances)[:, None]).T


def usable(vector: Column | str) -> Column:
    """Whether a vector is not null and holds neither nulls nor non-finite numbers."""
    vector = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _numbers(column: pa.Array) -> np.ndarray:
    """All entries of a column of equally long vectors, as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _totals(rows: DataFrame, dtype: str, size: int, measure: Callable[[np.ndarray], np.ndarray],
            out: str = "float64") -> np.ndarray:
    """The sum over all stored vectors of ``measure``, which turns a block of vectors into one array of type ``out``."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                column = batch.column(0)
                data = np.frombuffer(column.buffers()[2], np.uint8)
                start = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
                block = data[start : start + len(column) * size * 8].view(dtype).reshape(-1, size)
                total = measure(block) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    found = rows.mapInArrow(partial, "total binary").collect()
    return np.sum([np.frombuffer(r["total"], out) for r in found], axis=0)


def _bidiagonalise(products: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int, total: float,
                   wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors (as rows) and singular values of X.

    ``products(w)`` gives the length of ``X w`` and ``Xᵀ X w``. Stops when the
    wanted vectors have converged and what the steps have not seen of the total
    is too small to hold a further one, at the latest after ``size`` steps.
    """
    random = np.random.default_rng(5)
    v, p, g = np.zeros((0, size)), np.zeros((0, size)), np.zeros((0, size))
    diagonal: list[float] = []
    above: list[float] = []
    least = np.sqrt(total * LEAST_SHARE) * 1e-3
    rest = random.standard_normal(size)
    while True:
        # A vanished remainder ends an invariant subspace; a random direction starts the next.
        beta = float(np.linalg.norm(rest)) if len(v) else 0.0
        if beta <= least:
            beta, rest = 0.0, random.standard_normal(size)
        for _ in range(2):
            rest = rest - v.T @ (v @ rest)
        v = np.vstack([v, rest / np.linalg.norm(rest)])
        w = v[-1] - p.T @ (g @ v[-1])
        alpha, product = products(w)
        if alpha <= least:
            alpha, w, product = 0.0, np.zeros(size), np.zeros(size)
        p, g = np.vstack([p, w / (alpha or 1.0)]), np.vstack([g, product / (alpha or 1.0)])
        diagonal.append(alpha)
        above.append(beta)
        rest = g[-1] - alpha * v[-1]
        for _ in range(2):
            rest = rest - v.T @ (v @ rest)
        steps = len(v)
        left, values, right = np.linalg.svd(np.diag(diagonal) + np.diag(above[1:], 1))
        if steps < size:
            residuals = np.linalg.norm(rest) * np.abs(left[-1, :wanted])
            unseen = total - float(np.sum(values**2))
            if steps < wanted or residuals.max() > TOLERANCE * values[0] or unseen > values[wanted - 1] ** 2:
                continue
        return right[:wanted] @ v, values[:wanted]


def learn_whitening(vectors: DataFrame, components: int = 16, column: str = "embedding") -> Whitening | None:
    """Learn up to ``components`` principal components from the distinct usable vectors of ``column``.

    Copies of a vector count once. Whole numbers (``array<bigint>``) are summed
    exactly. Vectors of different lengths are an error. None if there is no
    vector, or no variance at all.
    """
    checkpoint_root(vectors.sparkSession)
    whole = vectors.schema[column].dataType.elementType in (T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType())
    kind, dtype = ("array<bigint>", "int64") if whole else ("array<double>", "float64")
    distinct = (vectors.select(F.col(column).alias("vector")).where(usable("vector") & (F.size("vector") > 0))
                .select(F.col("vector").cast(kind).alias("vector")).distinct())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes)]) * 8
            data = np.ascontiguousarray(lists.flatten().to_numpy(zero_copy_only=False)).tobytes()
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(lists), [
                None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([packed], ["vector"])

    rows = distinct.mapInArrow(pack, "vector binary").checkpoint()
    n, shortest, longest = rows.agg(F.count(F.lit(1)), F.min(F.octet_length("vector")), F.max(F.octet_length("vector"))).first()
    if not n:
        return None
    if shortest != longest:
        raise ValueError(f"vectors have between {shortest // 8} and {longest // 8} dimensions")
    size = longest // 8
    rows = rows.coalesce(-(-n * longest // TASK_BYTES))
    sums = _totals(rows, dtype, size, lambda block: block.sum(axis=0), dtype)
    centre = Whitening(n, sums, np.zeros((0, size)), np.zeros(0), 0.0, 0.0).centre
    total = float(_totals(rows, dtype, size, lambda block: np.array([np.sum(centre(block) ** 2)]))[0])
    if not total > 0:
        return None

    def products(w: np.ndarray) -> tuple[float, np.ndarray]:
        def both(block: np.ndarray) -> np.ndarray:
            x = centre(block)
            u = x @ w
            return np.append(u @ x, u @ u)

        found = _totals(rows, dtype, size, both)
        return float(np.sqrt(found[-1])), found[:-1]

    found, deviations = _bidiagonalise(products, size, total, min(components, size))
    keep = deviations**2 > LEAST_SHARE * total
    learned = Whitening(n, sums, found[keep], deviations[keep] ** 2 / n, total / n, 0.0)

    def moments(block: np.ndarray) -> np.ndarray:
        white = learned.apply(block)
        return np.append(white.T @ white, white.sum(axis=0))

    k = len(learned.variances)
    second = _totals(rows, dtype, size, moments) / n
    covariance = second[: k * k].reshape(k, k) - np.outer(second[k * k :], second[k * k :])
    error = float(np.abs(covariance - np.eye(k)).max())
    return Whitening(n, sums, learned.components, learned.variances, learned.total_variance, error)


def whiten(vectors: DataFrame, learned: Whitening | None, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened array<double>``: the place along each component, in deviations from the mean.

    It is null for unusable and empty vectors, and for all if ``learned`` is
    None. Every row comes back once; a column named ``whitened`` is replaced.
    """
    vectors = vectors.drop("whitened")
    schema = vectors.select("*", F.lit(None).cast("array<double>").alias("whitened")).schema
    if learned is None:
        return vectors.withColumn("whitened", F.lit(None).cast("array<double>"))
    marked = vectors.withColumn("whitened", usable(column) & (F.size(column) > 0))
    names, k = schema.names, len(learned.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = batch.column("whitened").to_numpy(zero_copy_only=False).astype(bool)
            found = learned.apply(_numbers(batch.column(column).filter(pa.array(good)))) if good.any() else np.zeros((0, k))
            offsets = np.concatenate([[0], np.cumsum(good)]) * k
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.reshape(-1)),
                                             mask=pa.array(~good))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names)

    return marked.mapInArrow(project, schema)
