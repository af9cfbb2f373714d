"""Exact search for the vectors with the highest inner products, through distances to pivots.

Integer vectors get one more component that makes them equally long; queries get 0 there.  The
highest inner products then belong to the nearest vectors.  Every vector is keyed by its nearest
pivot and its distance to it, which falls into a ring.  A query first searches the rings of its own
nearest pivot; the distance of its k-th result bounds how far others can be.  By the triangle
inequality, a ring of any pivot at a distance further from the query's own than that bound holds
nothing nearer, so only the other rings are searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecoweave.llm.vectors import usable_vectors
from ecoweave.session import stored

PIVOTS = 32
#: Rings for each pivot, and vectors and queries multiplied at once.
RINGS, BLOCK, QUERIES = 16, 4096, 2048
SCALE = 1024
_ITEM = "vec_id long, vector array<double>"


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def _keyed(items: DataFrame, pivots: np.ndarray, length: float) -> DataFrame:
    """Nearest pivot and distance to each pivot, with vectors made equally long."""
    shared = items.sparkSession.sparkContext.broadcast(pivots)

    def run(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), -1) if len(batch) else np.zeros((0, shared.value.shape[1] - 1))
            square = (x * x).sum(axis=1)
            last = np.sqrt(np.maximum(length - square, 0))
            full = np.column_stack([x, last])
            far = np.sqrt(np.maximum((full**2).sum(1)[:, None] + (shared.value**2).sum(1) - 2 * full @ shared.value.T, 0))
            near = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(near, pa.int32()), pa.array(far[np.arange(len(near)), near])],
                ["vec_id", "vector", "pivot", "far"],
            )

    return items.select("vec_id", "vector").mapInArrow(run, f"{_ITEM}, pivot int, far double")


def _best(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner products for every query row, itself left out.

    Components become ``floor(1024 x)``.  ``is_query`` is a condition on ``vec_id``.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id; fewer rows
    if there are fewer others.  Vectors that are null or hold null or non-finite components take no
    part (see ``usable_vectors``).  Of equal vectors, only the first ``k + 1`` by id can be in a
    result, so no more are indexed.  An empty table gives no rows.
    """
    items = usable_vectors(vectors, id_col, vector_col).withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")))
    queries = items.where(is_query)
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    items = stored(items.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("vec_id", "vector"), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    stats = items.agg(F.max(square).alias("length"), F.count("*").alias("n")).first()
    sample = items.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    length = stats["length"] or 0.0
    width = len(sample[0]["vector"]) if sample else 1
    points = np.array([row["vector"] for row in sample]).reshape(-1, width) if sample else np.zeros((1, width))
    pivots = np.column_stack([points, np.sqrt(np.maximum(length - (points**2).sum(axis=1), 0))])

    step = max(1.0, 2 * length**0.5 / RINGS)
    ring = F.floor(F.col("far") / step).cast("int")
    keyed = stored(_keyed(items, pivots, length).withColumn("ring", ring), "index")
    # Each ring is split by its own size, so that a dense one fills no task.
    sizes = keyed.groupBy("pivot", "ring").agg(F.ceil(F.count("*") / BLOCK).alias("salts"))
    index = keyed.join(F.broadcast(sizes), ["pivot", "ring"]).withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.col("salts")))
    rings = index.groupBy("pivot", "ring", "salt").agg(F.min("far").alias("nearest"), F.max("far").alias("farthest"))
    asked = queries.count()
    parts = 1 + asked // QUERIES
    shared = items.sparkSession.sparkContext.broadcast(pivots)

    def distances(batches):
        """Each query with its distance to every pivot; queries have 0 in the last component."""
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), -1) if len(batch) else np.zeros((0, width))
            far = np.sqrt(np.maximum((x**2).sum(1)[:, None] + (shared.value**2).sum(1) - 2 * x @ shared.value[:, :-1].T, 0))
            lists = pa.array(list(far), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists, pa.array((x**2).sum(1))], ["query_id", "query", "fars", "square"])

    queries = queries.mapInArrow(distances, "query_id long, query array<double>, fars array<double>, square double")
    queries = stored(queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts))), "queries")

    def search(wanted: DataFrame) -> DataFrame:
        """The best ``k`` of each ring for the queries that ask it; a task has one ring and one block of queries."""

        def multiply(left: pa.Table, right: pa.Table) -> pa.Table:
            out = [np.empty(0, np.int64)] * 3
            if len(left) and len(right):
                order = np.argsort(right.column("vec_id").to_numpy())
                asks, ids = left.column("query_id").to_numpy(), right.column("vec_id").to_numpy()[order]
                scores = _matrix(left.column("query"), len(left)) @ _matrix(right.column("vector"), len(right))[order].T
                scores[asks[:, None] == ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(scores, best, 1)
                real = np.isfinite(found)
                out = [np.repeat(asks, real.sum(axis=1)), ids[best][real], found[real].astype(np.int64)]
            return pa.table(dict(zip(("query_id", "vec_id", "score"), out, strict=True)))

        key = ["pivot", "ring", "salt", "part"]
        left = wanted.join(queries.select("query_id", "query", "part"), "query_id").select(*key, "query_id", "query")
        right = index.join(wanted.join(queries.select("query_id", "part"), "query_id").select(*key).distinct(), ["pivot", "ring", "salt"])
        right = right.select(*key, "vec_id", "vector").toDF(*key, "vec_id", "vector")
        return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(multiply, "query_id long, vec_id long, score long")

    asks = queries.select("query_id", "square", F.posexplode("fars").alias("pivot", "own")).join(rings, "pivot")
    nearest = queries.select("query_id", (F.array_position("fars", F.array_min("fars")) - 1).cast("int").alias("pivot"))
    first = stored(_best(search(asks.join(nearest, ["query_id", "pivot"]).select("query_id", "pivot", "ring", "salt")), k), "first-results")
    # Squared distance of the k-th result; without k results, nothing is ruled out.
    bound = first.where(F.col("rank") == k).select("query_id", "score")
    gap = F.greatest(F.col("nearest") - F.col("own"), F.col("own") - F.col("farthest"), F.lit(0.0))
    reach = F.sqrt(F.greatest(F.col("square") + length - 2 * F.col("score"), F.lit(0.0))) + 1e-6 * (1 + length**0.5)
    more = asks.join(nearest, ["query_id", "pivot"], "left_anti").join(bound, "query_id", "left")
    more = search(more.where(F.col("score").isNull() | (gap <= reach)).select("query_id", "pivot", "ring", "salt"))
    return _best(first.select("query_id", "vec_id", "score").unionByName(more), k).select("query_id", "rank", "vec_id", "score")
