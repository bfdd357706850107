"""Whitening of embeddings: projection on the strongest principal components, each scaled to unit variance.

The covariance matrix V is never formed. Subspace iteration multiplies it by a
block of vectors, one distributed pass a product; between Rayleigh-Ritz steps
a Chebyshev polynomial of V damps the unwanted end of the spectrum. The driver
holds matrices of the vectors' width only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcheck.llm.common import staged


class Whitening(NamedTuple):
    n: int  # vectors of the fit
    sums: list  # their sum in each dimension
    values: np.ndarray  # eigenvalues of the covariance, falling
    axes: np.ndarray  # unit eigenvectors, one a column
    total: float  # trace of the covariance
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n, with one rounding where x and sums are integers."""
    return (n * x - sums) / n


def _product(vectors: DataFrame, n: int, sums: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, float]:
    """Covariance times block, and the covariance's trace, in one pass over the vectors."""
    width, columns = block.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = np.zeros((width + 1, columns))
        for batch in batches:
            x = _centred(_matrix(batch.column(0), width), n, sums)
            partial[:width] += x.T @ (x @ block)
            partial[width, 0] += (x * x).sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(partial.size), pa.int32()), pa.array(partial.ravel())], ["cell", "value"])

    cells = vectors.mapInArrow(multiply, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    result = cells.sort_values("cell")["value"].to_numpy().reshape(width + 1, columns) / n
    return result[:width], result[width, 0]


def leading_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], width: int, count: int,
                       tolerance: float = 1e-13, passes: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """The strongest eigenpairs of a positive semidefinite matrix that is known by its products.

    Ends once every pair's residual is below ``tolerance`` times the largest
    eigenvalue. A block wider than ``count`` needs fewer passes, as the wanted
    eigenvalues then lie further from the damped interval.
    """
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, 3 * count))))[0]
    image, used, low, high = multiply(block), 1, None, np.inf
    while True:
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)
        if residual[:count].max() <= tolerance * max(values[0], 0) or block.shape[1] == width:
            return values[:count], block[:, :count]
        if used >= passes:
            raise RuntimeError(f"no convergence within {passes} passes: residual {residual[:count].max()}")
        if low is None:
            low = min(max(0.0, values[-1] - residual[-1]), 0.99 * values[-1])
        elif values[-1] < 0.999 * high:
            low = 0.0  # a falling bound shows that eigenvalues lie below the interval
        high = max(values[-1], 1e-9 * values[0])
        centre, half = (high + low) / 2, (high - low) / 2
        # A higher degree would drown the weaker wanted directions in the strongest.
        degree = int(np.clip(np.log(1e6) / np.arccosh(max(1.1, (values[0] - centre) / half)), 2, 12))
        before, block = block, (image - centre * block) / half
        for _ in range(degree - 1):
            before, block = block, 2 * (multiply(block) - centre * block) / half - before
        block = np.linalg.qr(block / np.linalg.norm(block, axis=0))[0]
        image, used = multiply(block), used + degree


def usable(column: str = "embedding"):
    """Whether a vector is there, with no null and only finite entries."""
    return F.coalesce(F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def fit(vectors: DataFrame, column: str, components: int = 16) -> Whitening | None:
    """Fit to the different vectors of ``column``, each counted once.

    The vectors must be usable and of one width, which is checked. Integer
    entries keep sums exact. Components without variance are left out; no
    vectors give None.
    """
    different = staged(vectors.select(column).distinct(), "vectors")
    widths = different.agg(F.count("*").alias("n"), F.min(F.size(column)).alias("least"), F.max(F.size(column)).alias("most")).first()
    if not widths.n or not widths.most:
        return None
    if widths.least != widths.most:
        raise ValueError(f"vectors of {widths.least} to {widths.most} entries cannot be whitened together")
    n, width = widths.n, widths.most
    sums = [r.total for r in different.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    shift = np.array(sums)
    values, axes = leading_eigenpairs(lambda block: _product(different, n, shift, block)[0], width, min(components, width))
    kept = values > 1e-12 * max(values[0], 0)
    values, axes = values[kept], axes[:, kept]
    scaled = axes / np.sqrt(values)
    image, total = _product(different, n, shift, scaled if kept.any() else np.zeros((width, 1)))
    error = float(np.abs(scaled.T @ image - np.eye(len(values))).max()) if kept.any() else 0.0
    return Whitening(n, sums, values, axes, total, error)


def whiten(table: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Add ``whitened``, an array with one entry per component, to rows of usable vectors; a column of that name is replaced."""
    n, sums, width = model.n, np.array(model.sums), len(model.sums)
    projection = model.axes / np.sqrt(model.values)
    kept = [c for c in table.columns if c.lower() != "whitened"]
    rows = table.select(*[F.col(f"`{c}`") for c in kept])
    place = kept.index(column)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _centred(_matrix(batch.column(place), width), n, sums) @ projection
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(scores), pa.list_(pa.float64()))], [*kept, "whitened"])

    added = T.StructField("whitened", T.ArrayType(T.DoubleType()))
    return rows.mapInArrow(project, T.StructType([*rows.schema.fields, added]))
