"""Composition text jobs against direct Python versions of their rules, over whole tables."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
import regex

from ecoweave.operators import composition
from ecoweave.plans import classification

SCALES = ["sf0.01", "odd"]
NUMBER = r"\d+(?:[.,]\d+)?"
ANCILLARY = {"other", "other materials", "additional material", "others", "microcontent"}
QUALIFIERS = {"organic", "recycled", "tencel™"}


def _base(data_dir, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no tables in {base}")
    return base


def _texts(base):
    rows = pq.read_table(os.path.join(base, "scraped_items.parquet"), columns=["record_id", "material_text"]).to_pylist()
    return {r["record_id"]: r["material_text"] for r in rows}


def _strip(s):
    return s.strip(" \t\r\n\f\v ")


def _joined(text):
    segs = regex.split(r"(?<=%)(?=\p{L})", text)
    out = []
    for i, s in enumerate(segs, 1):
        if ":" in s:
            head, body = s.split(":", 1)
            out.append((_strip(head), _strip(body)))
        else:
            out.append(("All" if len(segs) == 1 else f"Part{i}", _strip(s)))
    return out


def _headed(text):
    text = regex.sub(r"(?s)\* (?:EXCLUSIVE OF|EXCEPT).*$", "", text)
    parts = []
    for line in (_strip(x) for x in text.split("\n")):
        if not line:
            continue
        if "%" not in line and line == line.upper() and regex.search(r"\p{L}", line):
            parts.append([line, []])
        elif "%" in line:
            if not parts:
                parts.append(["All", []])
            parts[-1][1].append(line)
    # A heading with no percentage line under it names no material and gives no segment.
    return [(p, ", ".join(b)) for p, b in parts if b]


def _segments(text):
    return _headed(text) if "\n" in text else _joined(text)


def _kept(text):
    return [(i, p, b) for i, (p, b) in enumerate(_segments(text), 1) if _strip(p).lower() not in ANCILLARY]


def _items(body):
    out = []
    for pos, it in enumerate((_strip(x) for x in regex.split(r", |;", body)), 1):
        nums = regex.findall(rf"({NUMBER})%", it)
        m_after = regex.search(rf"(?s){NUMBER}%(.*)$", it)
        m_before = regex.search(rf"(?s)^(.*?){NUMBER}%", it)
        after = _strip(m_after.group(1)) if m_after else ""
        before = _strip(m_before.group(1)) if m_before else ""
        name = (after or before).lower()
        if len(nums) != 1 or not name:
            return None
        out.append((pos, name, float(nums[0].replace(",", "."))))
    return out


def _scan(text):
    return _scan_with_total(text)[0]


def _scan_with_total(text):
    """(kept materials, total of all tokens met: repeated ones and those beyond 100 included)."""
    t = (text or "").lower().replace("organically", "organic")
    t = regex.sub(r"\b(?:solvent|grown)\b", "", t)
    t = regex.sub(r"[\p{P}--[%.,]]", "", t, flags=regex.V1)
    t = regex.sub(r"(?<!\d)[.,]|[.,](?!\d)", "", t)
    toks = [x for x in regex.split(r"\s+", _strip(t)) if x]
    pct = regex.compile(rf"^{NUMBER}%$")
    met, out, seen = Decimal(0), [], set()
    for i, tok in enumerate(toks):
        nxt = toks[i + 1] if i + 1 < len(toks) else None
        if not pct.match(tok) or nxt is None or pct.match(nxt):
            continue
        nxt2 = toks[i + 2] if i + 2 < len(toks) else None
        material = f"{nxt} {nxt2}" if nxt in QUALIFIERS and nxt2 is not None else nxt
        met += Decimal(tok[:-1].replace(",", "."))
        if met > 100:
            continue
        if material not in seen:
            seen.add(material)
            out.append((material, float(Decimal(tok[:-1].replace(",", ".")))))
    return [(i, m, p) for i, (m, p) in enumerate(out, 1)], met


@pytest.mark.parametrize("scale", SCALES)
def test_joined_and_headed_segments(spark, data_dir, scale):
    base = _base(data_dir, scale)
    texts = {k: t for k, t in _texts(base).items() if t is not None}
    want_j = sorted((k, i, p, b) for k, t in texts.items() if "\n" not in t for i, (p, b) in enumerate(_joined(t), 1))
    want_h = sorted((k, i, p, b) for k, t in texts.items() if "\n" in t for i, (p, b) in enumerate(_headed(t), 1))
    got_j = sorted(map(tuple, classification.joined_part_segments(spark, base).collect()))
    got_h = sorted(map(tuple, classification.headed_part_segments(spark, base).collect()))
    assert got_j == want_j
    assert got_h == want_h


@pytest.mark.parametrize("scale", SCALES)
def test_drop_ancillary_parts(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = sorted((k, i, p, b) for k, t in _texts(base).items() if t is not None for i, p, b in _kept(t))
    got = sorted(map(tuple, classification.drop_ancillary_parts(spark, base).collect()))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_composition_rows(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = []
    for k, t in _texts(base).items():
        if t is None:
            continue
        segs = [(p, _items(b)) for _, p, b in _kept(t)]
        if not segs or any(items is None for _, items in segs):
            continue
        want.extend((k, p, pos, name, pct) for p, items in segs for pos, name, pct in items)
    got = sorted(map(tuple, classification.composition_rows(spark, base).collect()))
    assert got == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_percent_scan_materials(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = sorted((k, i, m, p) for k, t in _texts(base).items() for i, m, p in _scan(t))
    got = sorted(map(tuple, classification.percent_scan_materials(spark, base).collect()))
    assert got == want


def _delimited(text):
    pieces = regex.split(r" / | \+ |, | - |; | and ", text)
    finer = []
    for p in pieces:
        if len(regex.findall(NUMBER, p)) > 1:
            finer += regex.split(r"(?<=\p{L})\s+(?=\d)", p) if p.strip()[:1].isdigit() else regex.split(r"(?<=%)\s+(?=\p{L})", p)
        else:
            finer.append(p)
    out = []
    for p in finer:
        nums = regex.findall(NUMBER, p)
        name = _strip(regex.sub(r"\s+", " ", regex.sub(rf"{NUMBER}|%", " ", p))).lower()
        if len(nums) == 1 and name:
            out.append((name, float(nums[0].replace(",", "."))))
    return [(i, n, p) for i, (n, p) in enumerate(out, 1)]


@pytest.mark.parametrize("scale", SCALES)
def test_delimited_material_split(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = sorted((k, i, n, p) for k, t in _texts(base).items() if t is not None and "\n" not in t for i, n, p in _delimited(t))
    got = sorted(map(tuple, classification.delimited_material_split(spark, base).collect()))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_description_material_mining(spark, data_dir, scale):
    from .test_rule_cascades import _rules

    base = _base(data_dir, scale)
    rules = _rules(base, "material")
    rows = pq.read_table(os.path.join(base, "scraped_items.parquet"), columns=["record_id", "description"]).to_pylist()
    want = {}
    for r in rows:
        desc = (r["description"] or "").lower()
        if "%" not in desc:
            continue
        found = {}
        for label, _, pat, _ in rules:
            # A word is a run without white space or '%': a percentage never skips another.
            m = regex.search(rf"({NUMBER})%\s*(?:[^\s%]+\s+){{0,2}}?(?:{pat.pattern})", desc)
            if m:
                found[label.strip()] = float(m.group(1).replace(",", "."))
        for material, pct in found.items():
            want[(r["record_id"], material)] = pct
    got = {(r["record_id"], r["material_id"]): r["pct"] for r in classification.description_material_mining(spark, base).collect()}
    assert got == want


def test_mining_coverage_is_written(spark, monkeypatch):
    """Three made-up records, one of them with two materials."""
    written = {}
    hits = spark.createDataFrame([("a", "Wool", 60.0), ("a", "Silk", 40.0)], "record_id string, material_id string, pct double")
    misses = spark.createDataFrame([("b", "none"), ("c", "none")], "record_id string, reason string")
    monkeypatch.setattr(classification, "Tables", lambda spark, base: type("T", (), {"scraped_items": None, "match_rules": None}))
    monkeypatch.setattr(classification.composition, "mined_descriptions", lambda items, rules: hits)
    monkeypatch.setattr(classification.composition, "mining_results", lambda mined: (hits, misses))
    monkeypatch.setattr(classification, "publish", lambda spark, name, tables: written.update(tables) or tables)
    assert classification.description_material_mining(spark, "").count() == 2
    assert written["coverage"].first()["coverage"] == pytest.approx(1 / 3)


def test_rules_are_matched_once_per_record(spark):
    """Made-up record and rules: choosing a material and dropping records without one look for each pattern once."""
    items = spark.createDataFrame([(1, "soft", "Raw  silk scarf", None), (2, "", "Scarf", "100% x")], "record_id long, description string, display_name string, material_text string")
    rules = spark.createDataFrame([(1, "material", 1, "silk", r"raw\s+silk", None), (2, "material", 2, "wool", "wool", None)], "rule_id long, rule_set string, priority int, label string, pattern string, unless_pattern string")
    found = composition.inferred_missing_materials(items, rules)
    assert [tuple(r) for r in found.collect()] == [(1, "silk", 100.0)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count(r"raw\s+silk") == 1
