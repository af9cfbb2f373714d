"""Composition parsing cases, TF-IDF and image metrics against brute-force NumPy versions,
ranking properties and plan checks.  Every input row here is made up for the test."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pytest

from ecoweave.operators import composition
from ecoweave.plans import recommend as recommend_jobs
from ecoweave.plans import scoring as scoring_jobs
from ecoweave.sources.tables import Tables


def _items(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "record_id long, material_text string")


def test_joined_parts_explode_to_material_rows(spark):
    rows, rejects = composition.composition_rows(
        _items(spark, ["Shell: Cotton 60%, Polyester 40%Lining: Polyester 100%", "Cotton 100%"])
    )
    got = sorted((r["record_id"], r["part"], r["raw_material"].lower(), float(r["percentage"])) for r in rows.collect())
    assert got == [
        (1, "Lining", "polyester", 100.0),
        (1, "Shell", "cotton", 60.0),
        (1, "Shell", "polyester", 40.0),
        (2, "All", "cotton", 100.0),
    ]
    assert rejects.count() == 0


def test_percent_scan_stops_at_one_hundred(spark):
    df = composition.percent_scan_materials(
        _items(spark, ["60% Organic Cotton, 40% Polyester. Lining: 100% Silk", None, "100%"])
    )
    got = sorted((r["record_id"], r["position"], r["material"], float(r["pct"])) for r in df.collect())
    assert [(m, p) for _, _, m, p in got] == [("organic cotton", 60.0), ("polyester", 40.0)]


# --- TF-IDF against a direct computation -------------------------------------------------

DOCS = [
    ("a", "Soft organic cotton tee", "Cotton Tee", "tops", "Women", 3.0),
    ("b", "Organic cotton tee with a soft feel, cotton cotton", "Soft Tee", "tops", "Women", 4.0),
    ("c", None, "Tee", "tops", "Unisex", 4.0),
    ("d", "", "Linen Shirt", "tops", "Women", 5.0),
    ("e", "Wool coat, warm wool", "Wool Coat", "tops", "Men", 3.5),
    ("f", "x y z", "A B", "tops", "Women", 4.0),
]


def _garments(spark):
    return spark.createDataFrame(
        DOCS, "clothing_id string, description string, display_name string, low_level string, gender string, overall_score double"
    )


def _tokens(text):
    return re.findall(r"\b\w\w+\b", (text or "").lower())


def _cosine_per_target(target, cands, texts):
    """TF-IDF cosine of target against each candidate, fitted on the candidate set."""
    n = len(cands)
    toks = {c: _tokens(texts[c]) for c in cands}
    df = {}
    for c in cands:
        for t in set(toks[c]):
            df[t] = df.get(t, 0) + 1
    idf = {t: math.log((1 + n) / (1 + d)) + 1 for t, d in df.items()}

    def vec(c):
        v = {}
        for t in toks[c]:
            v[t] = v.get(t, 0) + 1
        return {t: k * idf[t] for t, k in v.items()}

    tv = vec(target)
    tn = math.sqrt(sum(x * x for x in tv.values()))
    out = {}
    for c in cands:
        cv = vec(c)
        cn = math.sqrt(sum(x * x for x in cv.values()))
        dot = sum(x * cv.get(t, 0.0) for t, x in tv.items())
        out[c] = dot / (tn * cn) if tn > 0 and cn > 0 else 0.0
    return out


# --- Image metrics -----------------------------------------------------------------------


def _ssim_direct(x, y, k=7, peak=255.0):
    c1, c2 = (0.01 * peak) ** 2, (0.03 * peak) ** 2
    h, w, ch = x.shape
    vals = []
    for c in range(ch):
        for i in range(h - k + 1):
            for j in range(w - k + 1):
                a = x[i : i + k, j : j + k, c].ravel()
                b = y[i : i + k, j : j + k, c].ravel()
                mx, my = a.mean(), b.mean()
                vx, vy = a.var(ddof=1), b.var(ddof=1)
                cxy = ((a - mx) * (b - my)).sum() / (a.size - 1)
                vals.append(((2 * mx * my + c1) * (2 * cxy + c2)) / ((mx * mx + my * my + c1) * (vx + vy + c2)))
    return float(np.mean(vals))


# --- Properties and plans ----------------------------------------------------------------


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_without_python(spark, data_dir):
    plan = _plan(scoring_jobs.score_catalog_frame(Tables(spark, os.path.join(data_dir, "sf0.001"))))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_candidate_pairs_use_an_equi_join(spark, data_dir):
    plan = _plan(recommend_jobs.alternative_candidates(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_best_alternatives_build_no_pairs(spark, data_dir):
    plan = _plan(recommend_jobs.best_alternatives(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def _shown_products(spark, n, side):
    """``n`` products of one category, each with one image of random pixels; the last shows the first one's image."""
    rng = np.random.default_rng(7)
    name = lambda i: f"p{i:04d}"
    rows = [(name(i), f"cotton tee number{i % 9}", "Tee", [f"u{i % (n - 1)}"], "tops", ["Women", "Unisex", None][i % 3], float(i // 4)) for i in range(n)]
    g = spark.createDataFrame(rows, "clothing_id string, description string, display_name string, image_urls array<string>, low_level string, gender string, overall_score double")
    rows = [(f"u{i}", name(i), side, side, 3, bytearray(rng.bytes(side * side * 3))) for i in range(n)]
    return g, spark.createDataFrame(rows, "image_url string, clothing_id string, height int, width int, channels int, pixels binary")


def _bytes_on_disk(spark) -> int:
    """Size of the files that Spark keeps for its shuffles and in the checkpoint folder."""
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    roots = [*map(str, manager.localDirsString()), spark.conf.get("spark.checkpoint.dir")]
    return sum(os.path.getsize(os.path.join(at, x)) for root in roots for at, _, names in os.walk(root) for x in names)
