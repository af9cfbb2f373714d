"""Material scoring and record eligibility against direct Python versions, over whole tables."""

from __future__ import annotations

import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
import regex

from ecoweave.plans import classification, scoring

SCALES = ["sf0.01", "odd"]
IMPACTS = ["globalwarming", "eutrophication", "waterscarcity", "abioticresourcedepletion", "chemistry"]
NULL_LIKE = {"", "N/A", "NA", "Na", "NaN", "None"}


def _base(data_dir, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no tables in {base}")
    return base


def _half_up(x, places=1):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return math.floor(x * 10**places + 0.5 + 1e-9) / 10**places


@pytest.mark.parametrize("scale", SCALES)
def test_material_rank_scores(spark, data_dir, scale):
    base = _base(data_dir, scale)
    m = pd.read_parquet(os.path.join(base, "material_impacts.parquet"))
    raw = {}
    for c in IMPACTS:
        ranks = m.groupby("material_type")[c].rank(method="average")
        counts = m.groupby("material_type")[c].transform("count")
        raw[c] = (1 - ranks / counts) * 4 + 1
    overall = sum(raw[c] for c in IMPACTS) / len(IMPACTS)
    want = {}
    for i, mid in enumerate(m["material_id"]):
        want[mid] = tuple(_half_up(raw[c].iloc[i]) for c in IMPACTS) + (_half_up(overall.iloc[i]),)
    got = {
        r["material_id"]: tuple(r[f"score_{c}"] for c in IMPACTS) + (r["score_overall"],)
        for r in scoring.material_rank_scores(spark, base).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_eligible_records(spark, data_dir, scale):
    base = _base(data_dir, scale)
    rules = []
    for r in sorted(
        (r for r in pq.read_table(os.path.join(base, "match_rules.parquet")).to_pylist() if r["rule_set"] == "category"),
        key=lambda r: (r["priority"], r["rule_id"]),
    ):
        try:
            rules.append((regex.compile(r["pattern"]), regex.compile(r["unless_pattern"]) if r["unless_pattern"] else None))
        except regex.error:
            continue

    def matched(name):
        low = name.lower()
        return any(p.search(low) and not (g is not None and g.search(low)) for p, g in rules)

    want = set()
    for r in pq.read_table(os.path.join(base, "scraped_items.parquet")).to_pylist():
        t = r["material_text"]
        if t is None or t.strip() in NULL_LIKE or "%" not in t or t.startswith("Lid: ") or t.startswith("Case"):
            continue
        if t.strip() == "OUTER SHELL" or r["display_name"] is None or not matched(r["display_name"]):
            continue
        want.add(r["record_id"])
    got = {r["record_id"] for r in classification.eligible_records(spark, base).collect()}
    assert got == want


def _in_order(words, text):
    pos = 0
    for w in words:
        i = text.find(w, pos)
        if i < 0:
            return False
        pos = i + len(w)
    return True


@pytest.mark.parametrize("scale", SCALES)
def test_dimension_search_matches(spark, data_dir, scale):
    base = _base(data_dir, scale)
    requests = {
        r["material_id"].strip().lower()
        for r in pq.read_table(os.path.join(base, "garment_parts.parquet"), columns=["material_id"]).to_pylist()
        if r["material_id"] is not None
    }
    materials = [r["material_id"] for r in pq.read_table(os.path.join(base, "material_impacts.parquet"), columns=["material_id"]).to_pylist()]
    want = set()
    for q in requests:
        hits = []
        for mid in materials:
            m = mid.lower()
            words = m.split()
            if m in q or q in m or (len(words) in (2, 3) and (_in_order(words, q) or _in_order(words[::-1], q))):
                hits.append(mid)
        n = len(hits)
        if not hits:
            want.add((q, None, 0, "none"))
        want |= {(q, mid, n, "one" if n == 1 else "many") for mid in hits}
    got = {tuple(r) for r in scoring.dimension_search_matches(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_inferred_missing_materials(spark, data_dir, scale):
    from .test_composition_rules import _scan_with_total

    base = _base(data_dir, scale)
    rules = []
    for r in sorted(
        (r for r in pq.read_table(os.path.join(base, "match_rules.parquet")).to_pylist() if r["rule_set"] == "material"),
        key=lambda r: (r["priority"], r["rule_id"]),
    ):
        try:
            rules.append((r["label"], regex.compile(r["pattern"])))
        except regex.error:
            continue
    want = {}
    records = {r["record_id"]: r for r in pq.read_table(os.path.join(base, "scraped_items.parquet")).to_pylist()}
    for k, r in records.items():
        # The scan's running total counts repeated materials, which it lists once.
        scanned, total = _scan_with_total(r["material_text"])
        if scanned and total >= 100:
            continue
        text = " ".join(x or "" for x in (r["description"], r["display_name"], r["material_text"])).lower()
        hits = []
        for label, pat in rules:
            if pat.search(text) and label not in hits:
                hits.append(label)
        if len(hits) == 1:
            want[k] = (hits[0], 100.0)
        elif "organic cotton" in hits and "cotton" in hits:
            want[k] = ("organic cotton", 100.0)
        elif len(hits) > 1 and "leather" in hits:
            want[k] = ("leather", 100.0)
    got = {r["record_id"]: (r["material"], r["pct"]) for r in classification.inferred_missing_materials(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_score_histograms(spark, data_dir, scale):
    base = _base(data_dir, scale)
    scaled = scoring.material_scaled_scores(spark, base).collect()
    cols = [c for c in scaled[0].asDict() if c != "material_id"] if scaled else []
    want = {}
    for c in cols:
        xs = [r[c] for r in scaled if r[c] is not None and not math.isnan(r[c])]
        if not xs:
            continue
        lo, hi = min(xs), max(xs)
        width = (hi - lo) / 11
        counts = [0] * 11
        for x in xs:
            b = 10 if x == hi or width == 0 else min(int((x - lo) / width), 10)
            counts[b] += 1
        for b in range(11):
            want[(c, b + 1)] = (lo + b * width, lo + (b + 1) * width, counts[b])
    got = {(r["score"], r["bin"]): (r["lower"], r["upper"], r["n"]) for r in scoring.score_histograms(spark, base).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][2] == want[k][2], k
        assert got[k][:2] == pytest.approx(want[k][:2]), k
