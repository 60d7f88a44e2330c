"""Whitening of vectors by the principal components of their covariance.

The scatter of the centred vectors is summed in Spark.  A Cholesky factor with
pivoting stands for it from then on: one-sided Jacobi rotations turn the columns
of that factor until they are orthogonal.  Their squared lengths are then the
eigenvalues and their directions the components, small ones included, since no
product of the factor with itself is ever formed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.rows import stored
from ledgerscope.session import ship_package

LARGEST = float(1 << 40)
SUM_TASKS = 32
MOST_SWEEPS = 60
EPSILON = float(np.finfo(float).eps)


class Whitening(NamedTuple):
    """What whitening needs to know of the vectors it was fitted to."""

    count: int  # different vectors
    sums: np.ndarray  # of their components, exact
    eigenvalues: np.ndarray  # falling, none of them zero
    components: np.ndarray  # one column each
    variance: float  # sum of all eigenvalues
    error: float  # largest difference between the whitened vectors' covariance and the identity


def whole_vectors(df: DataFrame, scale: float, shift: int = 0, vector_col: str = "embedding") -> DataFrame:
    """Rows with a usable vector, and ``_whole``: its components as ``floor(scale * x) + shift``.

    Null vectors and those with a null or non-finite component are left out.
    Shorter vectors count as zero in the dimensions they lack, and scaled
    components beyond 2**40 as that number.
    """
    df = df.withColumn("_whole", F.col(vector_col).cast("array<double>"))
    usable = df.where("_whole is not null and forall(_whole, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    width = usable.agg(F.coalesce(F.max(F.size("_whole")), F.lit(0))).first()[0]
    full = F.concat("_whole", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("_whole")))
    return usable.withColumn("_whole", F.transform(full, lambda x: F.floor(F.least(F.greatest(x * scale, F.lit(-LARGEST)), F.lit(LARGEST))) + F.lit(shift)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _centred(whole: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Differences from the mean; the mean's whole part is taken off before anything is rounded."""
    return (whole - sums // count) - (sums % count) / count


def _scatter(vectors: DataFrame, model: Whitening, whiten: bool) -> np.ndarray:
    """Sum of the products of every two entries of the centred vectors, or of the whitened ones and a 1."""
    width = len(model.sums)

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = _centred(_matrix(batch["_whole"], width), model.count, model.sums)
            if whiten:
                rows = np.hstack((rows @ (model.components / np.sqrt(model.eigenvalues)), np.ones((len(rows), 1))))
            total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["matrix"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(x) for batch in batches for x in batch["matrix"].to_pylist()]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0).tobytes()], pa.binary())], ["matrix"])

    partial = vectors.select("_whole").mapInArrow(multiply, "matrix binary")
    for tasks in (SUM_TASKS, 1):
        partial = partial.repartition(tasks).mapInArrow(add, "matrix binary")
    size = len(model.eigenvalues) + 1 if whiten else width
    return np.frombuffer(partial.first()["matrix"]).reshape(size, size)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``, triangular in the order of its pivots.

    The largest remaining diagonal entry comes next, and the factor ends where
    what remains is rounding, so it has as many columns as the matrix has rank.
    """
    size = len(matrix)
    factor, left = np.zeros((size, size)), np.diag(matrix).copy()
    least = size * EPSILON * left.max(initial=0)
    for k in range(size):
        pivot = int(np.argmax(left))
        column = matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        if left[pivot] <= least or column[pivot] <= least:
            return factor[:, :k]
        column[np.isneginf(left)] = 0
        factor[:, k] = column / np.sqrt(column[pivot])
        left -= np.square(factor[:, k])
        left[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times rotations that make its columns orthogonal, by one-sided Jacobi.

    Every round rotates as many separate pairs of columns as there are at once,
    and a sweep of rounds meets every pair.
    """
    columns = factor.shape[1]
    turned = np.hstack((factor, np.zeros((len(factor), columns % 2))))
    order, half = np.arange(turned.shape[1]), turned.shape[1] // 2
    for _ in range(MOST_SWEEPS):
        largest = 0.0
        for _ in range(len(order) - 1):
            a, b = order[:half], order[half:][::-1]
            x, y = turned[:, a], turned[:, b]
            xx, yy, xy = np.square(x).sum(0), np.square(y).sum(0), (x * y).sum(0)
            both = np.sqrt(xx) * np.sqrt(yy)
            askew = np.abs(xy) > EPSILON * both
            largest = max(largest, (np.abs(xy[askew]) / both[askew]).max(initial=0))
            ratio = (yy - xx) / np.where(askew, 2 * xy, 1)
            tangent = np.where(askew, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            turned[:, a], turned[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order[1:] = np.roll(order[1:], 1)
        if largest <= len(factor) * EPSILON:
            break
    return turned[:, :columns]


def fit_whitening(whole: DataFrame, most: int | None = None) -> Whitening:
    """Components of the covariance of the different vectors in ``_whole``, see :func:`whole_vectors`.

    At most ``most`` components are kept, those with the largest eigenvalues.
    Directions without variance have no component, so equal vectors, a single
    one or none give a whitening without components.  Only sums over all
    vectors reach the driver: one number per dimension or pair of dimensions.
    """
    ship_package(whole.sparkSession)
    different = stored(whole.select("_whole").distinct(), "different-vectors")
    count = different.count()
    totals = different.select(F.posexplode("_whole")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    sums = np.array([row.total for row in totals], np.int64)
    model = Whitening(count, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0, 0.0)
    if not len(sums):
        return model
    covariance = _scatter(different, model, whiten=False) / count
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    lengths = np.sqrt(np.square(turned).sum(0))
    order = np.argsort(-lengths, kind="stable")[:most]
    components = turned[:, order] / lengths[order]
    ends = components[np.argmax(np.abs(components), axis=0), np.arange(len(order))]
    model = model._replace(eigenvalues=np.square(lengths[order]), components=components * np.sign(ends), variance=float(np.trace(covariance)))
    if not len(order):
        return model
    products = _scatter(different, model, whiten=True) / count
    means = products[:-1, -1]
    return model._replace(error=float(np.abs(products[:-1, :-1] - np.outer(means, means) - np.eye(len(order))).max()))


def _deviations(whole: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Sum over dimensions of ``(count * x - sum) ** 2``, exact up to the largest 64-bit number, which stands for all beyond."""
    rough = np.square(whole.astype(float) * count - sums).sum(1)
    exact = np.square(whole * count - sums).sum(1)
    most = (1 << 63) - 1
    for k in np.flatnonzero(rough > 1 << 61):
        exact[k] = min(most, sum((int(x) * count - int(s)) ** 2 for x, s in zip(whole[k], sums)))
    return exact


def whiten(whole: DataFrame, model: Whitening) -> DataFrame:
    """The rows of :func:`whole_vectors` with ``whitened`` and ``deviation`` in place of ``_whole``.

    ``whitened`` has one entry per component: the centred vector along it, over
    the root of its eigenvalue.  ``deviation`` is the squared distance from the
    mean times the squared count, a whole number.  Every row has its own
    result, also repeated ones; other columns stay, unless they have the names
    of the new ones.
    """
    ship_package(whole.sparkSession)
    whole = whole.drop("whitened", "deviation")
    names = [x for x in whole.columns if x != "_whole"]
    schema = whole.select(*names, F.lit(None).cast("array<double>").alias("whitened"), F.lit(None).cast("long").alias("deviation")).schema
    width, scaled = len(model.sums), model.components / np.sqrt(model.eigenvalues)

    def turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch["_whole"], width) if width else np.zeros((batch.num_rows, 0), np.int64)
            values = _centred(rows, model.count, model.sums) @ scaled
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1]
            columns = [batch[x] for x in names]
            columns += [pa.ListArray.from_arrays(offsets, values.ravel()), pa.array(_deviations(rows, model.count, model.sums))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "whitened", "deviation"])

    return whole.mapInArrow(turn, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the first sixteen components, one row for each, with what the components explain."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    whole = whole_vectors(vectors, scale=64.0, shift=1_000_000)
    model = fit_whitening(whole, most=16)
    explained = F.array(*[F.lit(float(x / model.variance)) for x in model.eigenvalues]).cast("array<double>")
    rows = whiten(whole.select("vec_id", "_whole"), model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.error).alias("identity_error"),
    )
