"""Incremental page ingestion: new files only, replays and restarts add no duplicates, and the
result equals the same bookkeeping computed in one batch."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ecoweave.plans.streaming import ingest_pages_incrementally
from ecoweave.streaming.ingest import latest_snapshot, run_ingest, url_status, usable_fetch


def _expected(spark, pages):
    return sorted(map(tuple, url_status(usable_fetch(pages)).collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restart_and_replay_give_the_batch_result(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no tables in {base}")
    pages = spark.read.parquet(os.path.join(base, "shop_pages.parquet"))
    src = tempfile.mkdtemp(prefix="ingest-src-")
    out = tempfile.mkdtemp(prefix="ingest-out-")
    # Two arrivals: the fetches of 2023, then the later ones.
    early = F.col("fetched_at") < F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    first = pages.filter(early)
    second = pages.filter(~early)

    first.coalesce(1).write.parquet(os.path.join(src, "batch1"))
    run_ingest(spark, os.path.join(src, "*"), out)

    # A restart over the same files processes nothing new and gives the same table.
    second.coalesce(1).write.parquet(os.path.join(src, "batch2"))
    run_ingest(spark, os.path.join(src, "*"), out)
    again = run_ingest(spark, os.path.join(src, "*"), out)
    got = sorted(map(tuple, again.collect()))
    assert got == _expected(spark, pages)
    assert again.count() == again.select("url").distinct().count()

    # A replayed copy of already-seen fetches changes nothing.
    first.coalesce(1).write.parquet(os.path.join(src, "batch3_replay"))
    replayed = run_ingest(spark, os.path.join(src, "*"), out)
    assert sorted(map(tuple, replayed.collect())) == got

    # The result of an earlier run stays readable after later runs published theirs.
    assert sorted(map(tuple, again.collect())) == got
    retry = spark.read.parquet(os.path.join(latest_snapshot(spark, out), "retry_urls"))
    failed = {r["url"] for r in again.filter(F.col("status") == "failed").collect()}
    assert {r["url"] for r in retry.collect()} == failed


@pytest.mark.parametrize("files", [1, 3])
def test_the_fetch_table_may_be_a_folder_of_files(spark, files):
    base = tempfile.mkdtemp(prefix="ingest-folder-")
    pages = spark.range(12).selectExpr(
        "id AS page_id",
        "'shop' AS retailer",
        "concat('https://shop.example/', id % 4) AS url",
        "'product' AS kind",
        "timestamp_ntz'2024-01-01 00:00:00' AS fetched_at",
        "int(if(id % 4 = 3, 404, 200)) AS http_status",
        "'<p>made up for the test</p>' AS body",
    )
    pages.repartition(files).write.parquet(os.path.join(base, "shop_pages.parquet"))
    got = sorted(map(tuple, ingest_pages_incrementally(spark, base).collect()))
    assert got == [(f"https://shop.example/{i}", "failed" if i == 3 else "ok", 11 if i == 3 else i, 3) for i in range(4)]
