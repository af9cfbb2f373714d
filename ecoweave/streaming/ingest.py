"""Incremental ingestion of stored product-page fetches as a Structured Streaming job.

The fetch table is read as a file stream (new files are new fetches).  Each micro-batch keeps
only what the URL bookkeeping needs -- page id, url, fetch time and whether the fetch was
usable -- and is written by ``foreachBatch`` to a new folder named by the batch id and the
attempt.  A batch that is replayed after a failure or a restart writes its fetches again, and
those copies are harmless (see below); the checkpoint makes a restart resume after the last
committed batch.

The URL table is derived from that log: fetches are de-duplicated by page id (so replays and
repeated files never count twice), then aggregated per URL.  A URL is ``ok`` once some fetch
succeeded (its earliest successful fetch is kept), otherwise ``failed`` with its latest
fetch; failed URLs form the retry list.  Each run publishes the URL table and the retry list
as a new snapshot folder (``snapshots/<time>-<id>``) and never rewrites an older one, so a
result read from an earlier run stays valid while later runs publish.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoweave.sources.tables import SHOP_PAGES_SCHEMA


def usable_fetch(df: DataFrame) -> DataFrame:
    """The bookkeeping columns of product fetches, with ``usable`` for a 200 with a body."""
    usable = (F.col("http_status") == 200) & F.col("body").isNotNull() & F.col("body").rlike(r"\S")
    return df.filter(F.col("kind") == "product").select("page_id", "url", "fetched_at", usable.alias("usable"))


def url_status(log: DataFrame) -> DataFrame:
    """One row per URL: status, the fetch that decides it and the number of fetches."""
    fetches = log.dropDuplicates(["page_id"])
    ok_first = F.min(F.when(F.col("usable"), F.struct("fetched_at", "page_id")))
    last = F.max(F.struct("fetched_at", "page_id"))
    per = fetches.groupBy("url").agg(
        ok_first.alias("_ok"), last.alias("_last"), F.count_distinct("page_id").alias("attempts")
    )
    return per.select(
        "url",
        F.when(F.col("_ok").isNotNull(), "ok").otherwise("failed").alias("status"),
        F.coalesce(F.col("_ok.page_id"), F.col("_last.page_id")).alias("page_id"),
        "attempts",
    )


def run_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every fetch file not yet seen under ``source_dir`` and return the URL table.

    ``out_dir`` holds the checkpoint, the fetch log, the URL table and the retry list; run
    again with the same ``out_dir`` to pick up new files only.
    """
    reader = spark.readStream.schema(SHOP_PAGES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = usable_fetch(reader.parquet(source_dir))
    log_dir = os.path.join(out_dir, "fetch_log")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Every attempt writes its own folder; a replayed batch only adds copies of fetches
        # that the URL table de-duplicates by page id, so nothing is ever overwritten.
        batch.write.parquet(os.path.join(log_dir, f"batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"))

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    log = (
        spark.read.schema("page_id long, url string, fetched_at timestamp_ntz, usable boolean")
        .option("recursiveFileLookup", "true")
        .parquet(log_dir)
    )
    snap = os.path.join(out_dir, "snapshots", f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")
    url_status(log).write.parquet(os.path.join(snap, "url_status"))
    result = spark.read.parquet(os.path.join(snap, "url_status"))
    result.filter(F.col("status") == "failed").select("url").write.parquet(os.path.join(snap, "retry_urls"))
    return result


def latest_snapshot(spark: SparkSession, out_dir: str) -> str:
    """Folder of the newest published snapshot under ``out_dir`` (names sort by time)."""
    root = os.path.join(out_dir, "snapshots")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory())
    return os.path.join(root, names[-1])
