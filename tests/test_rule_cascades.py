"""First-match rule cascades against a direct Python evaluation of the same rule tables, over
whole tables.  Python's ``regex`` module stands in for Java regular expressions; the rule
patterns use the syntax both share."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
import regex

from ecoweave.plans import classification

SCALES = ["sf0.01", "odd"]


def _base(data_dir, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no tables in {base}")
    return base


def _rules(base, rule_set):
    """(label, priority, compiled pattern, compiled guard) in evaluation order; rules whose
    pattern or guard does not compile are left out."""
    rows = [r for r in pq.read_table(os.path.join(base, "match_rules.parquet")).to_pylist() if r["rule_set"] == rule_set]
    out = []
    for r in sorted(rows, key=lambda r: (r["priority"], r["rule_id"])):
        try:
            pat = regex.compile(r["pattern"])
            guard = regex.compile(r["unless_pattern"]) if r["unless_pattern"] is not None else None
        except regex.error:
            continue
        out.append((r["label"], r["priority"], pat, guard))
    return out


def _first(text, rules, value, default):
    if text is None:
        return default
    for label, priority, pat, guard in rules:
        if pat.search(text) and not (guard is not None and guard.search(text)):
            return value(label, priority)
    return default


def _label(label, _priority):
    return label.strip()


def _priority(_label, priority):
    return priority


def _pad(s):
    return f" {s.strip().lower()} "


def _records(base, *cols):
    rows = pq.read_table(os.path.join(base, "scraped_items.parquet"), columns=["record_id", *cols]).to_pylist()
    return {r["record_id"]: r for r in rows}


@pytest.mark.parametrize("scale", SCALES)
def test_category_by_name(spark, data_dir, scale):
    base = _base(data_dir, scale)
    rules = _rules(base, "category")
    want = {
        k: _first(r["display_name"].lower() if r["display_name"] is not None else None, rules, _label, "other")
        for k, r in _records(base, "display_name").items()
    }
    got = {r["record_id"]: r["category"] for r in classification.category_by_name(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_category_with_description_fallback(spark, data_dir, scale):
    base = _base(data_dir, scale)
    rules = _rules(base, "category")
    low = lambda s: s.lower() if s is not None else None
    want = {
        k: _first(low(r["display_name"]), rules, _label, None) or _first(low(r["description"]), rules, _label, None) or "Other"
        for k, r in _records(base, "display_name", "description").items()
    }
    got = {r["record_id"]: r["category"] for r in classification.category_with_description_fallback(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_canonical_parts_and_materials(spark, data_dir, scale):
    base = _base(data_dir, scale)
    parts = pq.read_table(os.path.join(base, "garment_parts.parquet"), columns=["part", "material_id"]).to_pylist()
    part_rules, material_rules = _rules(base, "part"), _rules(base, "material")
    want_parts = {p: _first(_pad(p), part_rules, _label, "other") for p in {r["part"] for r in parts if r["part"] is not None}}
    want_mats = {
        m: _first(_pad(m), material_rules, _label, "other") for m in {r["material_id"] for r in parts if r["material_id"] is not None}
    }
    got_parts = {r["raw_part"]: r["canonical"] for r in classification.canonical_parts(spark, base).collect()}
    got_mats = {r["raw_name"]: r["material_id"] for r in classification.canonical_materials(spark, base).collect()}
    assert got_parts == want_parts
    assert got_mats == want_mats


@pytest.mark.parametrize("scale", SCALES)
def test_shape_codes(spark, data_dir, scale):
    base = _base(data_dir, scale)
    coarse, fine = _rules(base, "shape_coarse"), _rules(base, "shape_fine")
    rows = pq.read_table(os.path.join(base, "garments.parquet"), columns=["clothing_id", "display_name"]).to_pylist()
    want = {}
    for r in rows:
        name = r["display_name"].lower() if r["display_name"] is not None else None
        want[r["clothing_id"]] = (_first(name, coarse, _priority, 0), _first(name, fine, _priority, 0))
    got = {r["clothing_id"]: (r["coarse_code"], r["fine_code"]) for r in classification.shape_codes(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_validate_rules(spark, data_dir, scale):
    base = _base(data_dir, scale)
    rows = pq.read_table(os.path.join(base, "match_rules.parquet")).to_pylist()

    def compiles(p):
        try:
            regex.compile(p)
            return True
        except regex.error:
            return False

    seen = {}
    for r in rows:
        seen[(r["rule_set"], r["priority"])] = seen.get((r["rule_set"], r["priority"]), 0) + 1
    want = {
        r["rule_id"]: (
            r["rule_set"],
            r["label"].strip(),
            compiles(r["pattern"]) and (r["unless_pattern"] is None or compiles(r["unless_pattern"])),
            seen[(r["rule_set"], r["priority"])] > 1,
        )
        for r in rows
    }
    got = {r["rule_id"]: tuple(r)[1:] for r in classification.validate_rules(spark, base).collect()}
    assert got == want
