"""Streaming jobs over stored fetches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ecoweave.session import side_path
from ecoweave.streaming.ingest import run_ingest


def ingest_pages_incrementally(spark: SparkSession, base: str) -> DataFrame:
    """URL status of every product page fetched, maintained by an incremental stream.

    The fetch table of ``base`` is the stream source; state, log and results live in a fresh
    folder under the shared checkpoint folder.
    """
    # A stream takes a single file only through a pattern; this one also finds a folder of files.
    return run_ingest(spark, os.path.join(base, "shop_pages[.]parquet"), side_path(spark, "page-ingest"))
