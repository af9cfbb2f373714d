"""Table helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoweave.llm.wordcache import release_memory


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row that has an id; no other column is read."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")


def keep_rows(docs: DataFrame, id_col: str, text_col: str, judge: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The rows that ``judge`` marks, with all their columns; it sees ids and texts only."""
    names = docs.columns
    at = [names.index(id_col), names.index(text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                seen = pa.RecordBatch.from_arrays([part.column(i) for i in at], ["id", "text"])
                yield part.filter(pa.array(judge(seen), pa.bool_()))
        release_memory()

    return docs.mapInArrow(run, docs.schema)
