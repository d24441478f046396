"""Whitened principal components of vectors, fitted on each distinct vector once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.llm.common import stored
from roomscope.llm.exact_search import integer_vectors

#: A vector with more than one in this many of all rows is sent to the rows instead of shuffling them, so at most this many are.
FREQUENT = 1_000


def _table(column, width: int) -> np.ndarray:
    """A column of lists as one row a list; a shorter list is followed by zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    table = np.zeros((len(sizes), width), flat.dtype)
    row = np.repeat(np.arange(len(sizes)), sizes)
    table[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return table


def _exact(numbers: np.ndarray, factor: int) -> np.ndarray:
    """``numbers`` in a type in which their products with ``factor`` and sums of these don't overflow."""
    largest = max(-int(numbers.min(initial=0)), int(numbers.max(initial=0)))
    return numbers if largest * factor < 2**62 else numbers.astype(object)


def _sums(points: DataFrame, width: int) -> list[int]:
    """The weighted sum of each dimension, exactly."""
    def partial(batches):
        totals = [0] * width
        for batch in batches:
            weight = batch.column("weight").to_numpy()
            x = _exact(_table(batch.column("x"), width), int(weight.sum()))
            totals = [a + int(b) for a, b in zip(totals, (x * weight[:, None]).sum(axis=0))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width), pa.int32()), pa.array(totals, pa.decimal128(38, 0))], ["dimension", "total"])

    found = points.select("x", "weight").mapInArrow(partial, "dimension int, total decimal(38,0)")
    return [int(r["total"]) for r in found.groupBy("dimension").agg(F.sum("total").alias("total")).orderBy("dimension").collect()]


def _offsets(column, n: int, sums: list[int]) -> np.ndarray:
    """n times each vector less the sums: n times its distance from the mean, as whole numbers."""
    x = _exact(_table(column, len(sums)), n)
    exact = x.dtype != object and max(map(abs, sums), default=0) < 2**62
    return x * n - np.array(sums, np.int64) if exact else x.astype(object) * n - np.array(sums, object)


def _covariance(points: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Weighted covariance of the dimensions; each task multiplies its centred vectors, tables of products are added up by row."""
    width = len(sums)

    def partial(batches):
        products = np.zeros((width, width))
        for batch in batches:
            centred = (_offsets(batch.column("x"), n, sums) / n).astype(np.float64)
            products += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(products), pa.list_(pa.float64()))],
                                         ["dimension", "products"])

    def added(table):
        return pa.table({"dimension": table.column("dimension")[:1],
                         "products": pa.array([_table(table.column("products").combine_chunks(), width).sum(axis=0)])})

    kind = "dimension int, products array<double>"
    rows = points.select("x", "weight").mapInArrow(partial, kind).groupBy("dimension").applyInArrow(added, kind)
    return np.array([r["products"] for r in rows.orderBy("dimension").collect()]).reshape(width, width) / n


def _axes(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as rows) of the ``most`` largest eigenvalues above rounding error."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors.T[::-1][:most]
    real = values > max(np.trace(covariance), 0.0) * 1e-12
    values, vectors = values[real], vectors[real]
    largest = np.abs(vectors).argmax(axis=1)
    return values, vectors * np.sign(vectors[np.arange(len(vectors)), largest])[:, None]


def _identity_error(white: DataFrame, n: int, kept: int) -> float:
    """Largest absolute entry of the whitened components' covariance less the identity."""
    if not kept:
        return 0.0
    weight, values = F.col("weight"), [F.col("whitened")[k] for k in range(kept)]
    means = white.agg(*[F.sum(weight * v) / n for v in values]).first()
    centred = [v - F.lit(m) for v, m in zip(values, means)]
    pairs = [(a, b) for a in range(kept) for b in range(a, kept)]
    found = white.agg(*[F.sum(weight * centred[a] * centred[b]) / n for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs))


def whitened(vectors: DataFrame, key: str = "vec_id", values: str = "embedding", scale: int = 256,
             components: int = 4, by_count: bool = False) -> DataFrame:
    """One row per vector and component: (key, component, n, deviation, whitened, explained, identity_error).

    Entries are multiplied by ``scale`` and rounded down.  Vectors that are
    then equal are fitted and whitened once and weigh 1, or with ``by_count``
    as much as they have rows; ``n`` is the sum of weights.  ``deviation`` is
    the squared distance from the mean times n squared, exactly, or NULL if a
    long can't hold it.  ``explained`` is the component's share of all
    variance, ``identity_error`` how far the whitened components are from
    being uncorrelated with variance 1.

    Vectors that are NULL or have a NULL, infinite or NaN entry are left out; a
    repeated row comes out as often as it went in; a shorter vector counts as
    followed by zeros.  Components without variance have no rows, so there are
    fewer than ``components`` for few or equal vectors and none for an empty
    table.

    The driver receives one table of dimensions x dimensions, whatever the number of rows.
    """
    rows = integer_vectors(vectors, key, values, scale).withColumnRenamed("weights", "x")
    points = stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("rows")), "distinct-vectors").withColumn(
        "weight", F.col("rows") if by_count else F.lit(1).cast("long"))
    n, total, width = points.agg(F.sum("weight"), F.sum("rows"), F.max(F.size("x"))).first()
    n, total = n or 0, total or 0
    sums = _sums(points, width) if width else []
    covariance = _covariance(points, n, sums) if width else np.zeros((0, 0))
    sizes, axes = _axes(covariance, components) if width else (np.zeros(0), np.zeros((0, 0)))
    explained = (sizes / np.trace(covariance)).tolist() if len(sizes) else []

    def whiten(batches):
        for batch in batches:
            offsets = _offsets(batch.column("x"), n, sums)
            squares = (offsets.astype(np.float64) ** 2).sum(axis=1)
            deviation = [int(d) if about < 2**63 * 1.001 and (d := (row.astype(object) ** 2).sum()) < 2**63 else None
                         for row, about in zip(offsets, squares)] if squares.max(initial=0) > 2**62 else (
                             offsets * offsets).sum(axis=1).astype(np.int64)
            white = (offsets / n).astype(np.float64) @ axes.T / np.sqrt(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("rows"), batch.column("weight"), pa.array(deviation, pa.int64()),
                 pa.array(list(white), pa.list_(pa.float64()))], ["x", "rows", "weight", "deviation", "whitened"])

    white = points.where(F.lit(bool(len(sizes)))).mapInArrow(
        whiten, "x array<long>, rows long, weight long, deviation long, whitened array<double>")
    white = stored(white, "whitened-vectors")
    error = _identity_error(white, n, len(sizes))
    often = F.col("rows") * FREQUENT > total
    parts = white.select("x", "deviation", "whitened", "rows")
    frequent, rare = F.broadcast(parts.where(often).drop("rows")), parts.where(~often).drop("rows")
    joined = rows.join(frequent, "x").unionByName(rows.join(frequent, "x", "left_anti").join(rare, "x"))
    return joined.select(F.col("id").alias(key), "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        key, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.lit(explained).cast("array<double>"), F.col("at") + 1).alias("explained"),
        F.lit(error).alias("identity_error"))
