"""No record is lost between a job's result and its review outputs."""

from __future__ import annotations

from ecoweave.operators.normalize import ranked_within_groups
from ecoweave.operators.pages import fetch_status
from ecoweave.plans.scoring import score_catalog_job
from ecoweave.session import side_path


def test_positions_do_not_need_a_reused_exchange(spark):
    rows = [(f"g{i % 3}", i * 7919 % 5000) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v long")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {(r.g, r.v): r["_pos"] for r in ranked_within_groups(df, ["g"], "v", partitions=7).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert len(got) == 5000
    for g in ("g0", "g1", "g2"):
        assert [got[g, v] for v in sorted(v for h, v in rows if h == g)] == list(range(sum(h == g for h, _ in rows)))


def test_every_product_without_a_score_is_listed_with_a_reason(spark, data_dir):
    out = score_catalog_job(spark, f"{data_dir}/sf0.01", side_path(spark, "unscored-test"))
    missing = {r.clothing_id for r in out["scores"].where("overall_score is null").collect()}
    listed = {r.clothing_id: r.reason for r in out["unscored"].collect()}
    assert set(listed) == missing
    assert all(listed.values())


def test_a_body_of_line_breaks_is_a_failed_fetch(spark):
    # Made-up fetches.
    rows = [(1, "u1", "product", 200, " \n\t\r\n"), (2, "u2", "product", 200, "x\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, kind string, http_status int, body string")
    assert {r.page_id: r.status for r in fetch_status(pages).collect()} == {1: "failed", 2: "ok"}
