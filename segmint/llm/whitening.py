"""Whitens embeddings: rotates and scales them so that their components are uncorrelated with variance 1.

The covariance of two dimensions follows from three variances, those of both
dimensions and that of their sum. So the tasks only add up squares of centred
whole numbers, which is exact in any order, and the driver gets one number for
each pair of dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read

#: Entries become whole numbers: 1024 steps for each unit, moved up by 100,000.
STEPS, SHIFT = 1024, 100_000
#: Vectors with an entry of this size or more are taken for broken.
LARGEST = 1e6


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions and the whole-numbered entries of the vectors that have ``size`` sound entries."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
    place = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    flat = column.filter(fits).flatten().cast(pa.float64())
    values = pc.fill_null(flat, np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
    sound = (np.abs(values) < LARGEST).all(axis=1)
    return place[sound], np.floor(values[sound] * STEPS).astype(np.int64) + SHIFT


def square_sums(values: np.ndarray) -> np.ndarray:
    """Sums of squares of each column, then of each sum of two columns (0+1, 0+2, ..., 1+2, ...)."""
    if np.abs(values).max(initial=0) > 1 << 20:  # squares might not fit into 64 bits
        values = values.astype(object)
    sums = [(values * values).sum(axis=0)]
    for i in range(values.shape[1] - 1):
        pair = values[:, i + 1 :] + values[:, i : i + 1]
        sums.append((pair * pair).sum(axis=0))
    return np.concatenate(sums).astype(object)


def _totals(vectors: DataFrame, size: int, of) -> list[int]:
    """Adds up what ``of`` gives for the whole-numbered vectors of each batch, exactly."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = of(whole_vectors(batch.column(0), size)[1])
            total = part if total is None else total + part
        if total is not None:
            exact = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), exact], names=["place", "total"])

    parts = vectors.select("embedding").mapInArrow(add, "place int, total decimal(38, 0)")
    return [int(r["total"]) for r in parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]


@dataclass
class Whitening:
    """``n`` vectors with ``sums`` by dimension; ``values`` and ``axes`` (as columns) by falling variance; its ``trace``."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    trace: float


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Variances and axes of all sound vectors; None if there are none."""
    sizes = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]
    totals = _totals(vectors, size, lambda x: np.append(x.sum(axis=0), len(x)).astype(object))
    *sums, n = totals
    if n == 0:
        return None
    centre = np.array([round(s / n) for s in sums], np.int64)
    squares = _totals(vectors, size, lambda x: square_sums(x - centre))
    # What the rounding of the centre left; with it, n * squares - rest**2 is n**2 times the variance.
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    own = [n * q - r * r for q, r in zip(squares, rest, strict=False)]
    covariance = np.diag([v / n**2 for v in own])
    pairs = zip(*np.triu_indices(size, 1), squares[size:], strict=True)
    for i, j, q in pairs:
        both = n * q - (rest[i] + rest[j]) ** 2
        covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) // 2 / n**2
    values, axes = np.linalg.eigh(covariance)
    return Whitening(n, np.array(sums, object), values[::-1], axes[:, ::-1], float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The whitened components of each vector, one row for each of the ``components`` with the largest variances.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored,
    and repeated rows stay. Vectors that are null, hold a null, a non-finite
    entry or one of a million or more, or have another length than most are
    left out; without any vector the result is empty. Columns: ``vec_id``,
    ``component`` (from 1), ``n`` (vectors used), ``deviation`` (squared
    distance from the mean, times n squared, in whole numbers; null if over 64
    bits), ``whitened``, ``explained`` (share of the whole variance) and
    ``identity_error`` (how far the covariance of the result is from the
    identity). Where the vectors don't vary, ``whitened`` is null.
    """
    spark = vectors.sparkSession
    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    fit = fit_whitening(vectors)
    if fit is None:
        return spark.createDataFrame(
            [], f"vec_id {vec_id}, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    size, components = len(fit.sums), min(components, len(fit.sums))
    varied = fit.values[:components] > max(fit.trace, 0) * size * np.finfo(float).eps
    scale = np.where(varied, np.sqrt(np.where(varied, fit.values[:components], 1)), np.nan)
    n, sums, axes = fit.n, fit.sums, fit.axes[:, :components] / scale

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, x = whole_vectors(batch.column("embedding"), size)
            largest = n * (int(np.abs(x).max(initial=0)) + SHIFT)
            away = x * n - sums.astype(np.int64) if largest < 1 << 62 else x.astype(object) * n - sums
            exact = away if float(np.abs(away).max(initial=0)) ** 2 * size < 1 << 62 else away.astype(object)
            deviation = [v if v < 1 << 63 else None for v in (exact * exact).sum(axis=1).tolist()]
            rows = (away / n).astype(np.float64) @ axes
            flat = pa.array(rows.ravel(), from_pandas=True)
            yield pa.record_batch(
                [
                    batch.column("vec_id").take(pa.array(place)),
                    pa.array(deviation, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(place) + 1) * components, pa.int32()), flat),
                ],
                names=["vec_id", "deviation", "rows"],
            )

    rows = vectors.select("vec_id", "embedding").mapInArrow(project, f"vec_id {vec_id}, deviation long, rows array<double>")
    pairs = [(i, j) for i in np.flatnonzero(varied).tolist() for j in np.flatnonzero(varied).tolist() if i <= j]
    found = rows.agg(F.count("*"), *[F.covar_pop(F.col("rows")[i], F.col("rows")[j]) for i, j in pairs]).first()[1:]
    error = max((abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True)), default=None)
    shares = [float(v) / fit.trace if fit.trace > 0 else None for v in fit.values[:components]]
    return rows.select("vec_id", "deviation", F.posexplode("rows").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(s).cast("double") for s in shares])[F.col("at")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def run_whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whiten(read(spark, tables, "embeddings"))
