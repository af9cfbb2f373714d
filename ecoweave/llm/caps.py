"""Near-duplicate vectors by comparing every pair.

Vectors are compared in matrix products: one part of the table at a time goes to all tasks, which
multiply it with the rows they hold.  No vector is shuffled, and no link can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoweave.llm.components import smallest_reached
from ecoweave.llm.vectors import usable_vectors
from ecoweave.operators.groups import connected_components
from ecoweave.session import side_path, stored

ALIKE = 0.9
#: Components of the vectors that go to all tasks at once, and products that a task holds at once.
PART, PRODUCTS = 1 << 21, 1 << 22
#: Vectors in each stored file, so that also small tables are compared by several tasks.
FILE = 2048


def _matrix(column: pa.Array, rows: int, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, width)


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        x = _matrix(batch.column(1), len(batch), -1)
        # Scaling first keeps squares of very large or small components finite.
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(x), pa.list_(pa.float64())), batch.column(2)], ["vec_id", "unit", "copies"])


def _links(units: DataFrame, count: int, width: int) -> DataFrame:
    """Links of unit vectors: ``vec_id``, ``n`` of them, and ``to``, one of the vectors they reach.

    A vector has a row for each task that found links of it; the ``to`` of all rows join whole groups.
    """
    spark = units.sparkSession
    parts = 1 + count * width // PART
    units = units.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    units = stored(units.repartition(1 + count // FILE), "units")
    path = side_path(spark, "links")
    for part in range(parts):
        table = units.where(F.col("part") == part).toArrow().combine_chunks()
        others = _matrix(table.column("unit").combine_chunks(), len(table), width)
        shared = spark.sparkContext.broadcast((part, table.column("vec_id").to_numpy(), others, table.column("copies").to_numpy()))

        def compare(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            part, ids, others, copies = shared.value
            size = len(ids)
            n, joined = np.zeros(size, np.int64), [np.empty((2, 0), np.int64)]

            def found(vec_id: np.ndarray, n: np.ndarray, to: np.ndarray) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array(vec_id), pa.array(n.astype(np.int64)), pa.array(ids[to])], ["vec_id", "n", "to"])

            step = max(1, PRODUCTS // max(size, 1))
            for batch in batches:
                own, own_copies, own_part = (batch.column(c).to_numpy() for c in ("vec_id", "copies", "part"))
                x = _matrix(batch.column("unit"), len(batch), width)
                for lo in range(0, len(own), step):
                    row, other = np.nonzero(x[lo : lo + step] @ others.T >= ALIKE)
                    # Two vectors of one part meet twice, and each meets itself.
                    once = (own_part[lo + row] != part) | (own[lo + row] < ids[other])
                    row, other = row[once], other[once]
                    if not len(row):
                        continue
                    low = smallest_reached(other, size + row, size + step)
                    linked = np.unique(row)
                    yield found(own[lo + linked], np.bincount(row, copies[other])[linked], low[size + linked])
                    n += np.bincount(other, own_copies[lo + row], size).astype(np.int64)
                    moved = np.flatnonzero(low[:size] != np.arange(size))
                    joined.append(np.stack([moved, low[moved]]))
            linked = np.flatnonzero(n)
            yield found(ids[linked], n[linked], smallest_reached(*np.concatenate(joined, axis=1), size)[linked])

        units.where(F.col("part") <= part).mapInArrow(compare, "vec_id long, n long, to long").write.mode("append").parquet(path)
        shared.destroy()
    return spark.read.schema("vec_id long, n long, to long").parquet(path)


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of 0.9 or more: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id reachable
    by links, and ``kept`` marks that one.  All pairs are compared, so every link is found; the work
    grows with the square of the number of different vectors.  Vectors that are null, zero or hold
    null or non-finite components link with nothing (see ``usable_vectors``).
    Equal vectors are compared once and counted each.  An empty table gives no rows.
    """
    everything = vectors.select(F.col(id_col).cast("long").alias("vec_id")).where("vec_id is not null")
    rows = usable_vectors(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    prints = [F.xxhash64("vector").alias("p"), F.xxhash64(F.lit(1), "vector").alias("q")]
    rows = stored(rows.select("vec_id", "vector", *prints), "vectors")
    first = rows.groupBy("p", "q").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    copies = stored(rows.select("vec_id", "p", "q").join(first, ["p", "q"]).select("vec_id", "first", "copies"), "copies")
    single = rows.select("vec_id", "vector").join(copies.where("vec_id = first").select("vec_id", "copies"), "vec_id")
    size = single.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    units = single.select("vec_id", "vector", "copies").mapInArrow(_unit, "vec_id long, unit array<double>, copies long")
    near = _links(units, size["n"], size["width"] or 1)
    links = near.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = connected_components(near.select("vec_id", "to").unionByName(copies.select("vec_id", F.col("first").alias("to"))))
    out = everything.join(copies, "vec_id", "left").join(links.withColumnRenamed("vec_id", "first"), "first", "left")
    out = out.join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").withColumn("component_id", F.coalesce("component", "vec_id"))
    n_links = F.coalesce(F.col("n"), F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return out.select("vec_id", n_links.alias("n_links"), "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
