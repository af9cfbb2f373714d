"""Whitening of embeddings: no correlation between components, and the same spread along each.

Equal vectors are grouped.  Mean and covariance are fitted on the distinct vectors, each weighted by
its copies or counted once, every distinct vector is whitened once, and the result is joined back to
the rows.  Vectors are whole numbers (embeddings on a grid), so that equal ones meet and sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoweave.session import stored

#: Components with less than this share of the whole variance are left out: nothing is left to scale.
LEAST_SHARE = 1e-12


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def _sums(rows: DataFrame, column: str, add_up: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of what ``add_up`` makes of vectors and their weights, entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = add_up(_matrix(batch.column(0), len(batch)), batch.column(1).to_numpy()).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    parts = rows.select(column, "weight").mapInArrow(run, f"at long, value {kind}")
    return parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow().column("value").to_numpy()


def covariance(rows: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the vectors in ``column``, weighted by ``weight`` and centred before multiplying."""

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred * weight[:, None]).T @ centred

    return _sums(rows, column, products, "double").reshape(len(mean), len(mean)) / n


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = 16, by_copies: bool = False) -> DataFrame:
    """Whitened vectors of all rows with an ``array<long>`` vector.

    Returns ``vec_id``, ``n`` (weight of the fit), ``deviation`` (sum of the squares of n * x - S, where S
    are the sums of the fit; exact), ``whitened`` and ``explained`` (arrays over the components, by falling
    variance) and ``identity_error`` (largest difference between the covariance of the whitened vectors
    and the identity).  ``by_copies`` weighs distinct vectors by their rows instead of equally.

    Vectors that are null or empty or hold nulls are left out, as are those of another dimension than
    most rows have (the smaller one among equals).  Components without variance are left out, so equal
    vectors alone give empty arrays and a null error.  Other columns are not read; an empty table gives
    no rows.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<long>").alias("x"))
    rows = rows.where((F.size("x") > 0) & F.forall("x", lambda x: x.isNotNull()))
    sizes = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").head(1)
    rows = rows.where(F.size("x") == (sizes[0]["size"] if sizes else 0))
    weight = F.count("*") if by_copies else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("x").agg(weight.alias("weight")), "distinct_vectors")
    n = distinct.agg(F.sum("weight")).first()[0] or 0
    total = _sums(distinct, "x", lambda x, weight: weight @ x, "long")
    values, axes = np.linalg.eigh(covariance(distinct, "x", total / n, n)) if n else (np.zeros(0), np.zeros((0, 0)))
    whole = float(values.sum())
    order = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > LEAST_SHARE * whole]
    scaled, explained = axes[:, order] / np.sqrt(values[order]), (values[order] / (whole or 1)).tolist()

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(0), len(batch))
            apart = n * x - total
            if float(np.abs(apart).max()) ** 2 * x.shape[1] >= 2**63:
                apart = apart.astype(object)
            deviation = [Decimal(int(y)) for y in (apart * apart).sum(axis=1)]
            white = pa.array(list((x - total / n) @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(deviation, pa.decimal128(38, 0)), white], ["x", "weight", "deviation", "whitened"])

    white = stored(distinct.mapInArrow(whiten, "x array<long>, weight long, deviation decimal(38,0), whitened array<double>"), "whitened_vectors")
    error = None
    if order:
        mean = _sums(white, "whitened", lambda x, weight: weight @ x, "double") / n
        error = float(np.abs(covariance(white, "whitened", mean, n) - np.eye(len(order))).max())
    return rows.join(white, "x").select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
