"""Spelling variants against all pairs of words, and whitening against numpy, on made-up rows."""

from __future__ import annotations

import random

import numpy as np

from ecoweave.llm import spelling
from ecoweave.llm.spelling import spelling_variants
from ecoweave.llm.whitening import whiten_vectors


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def made_up_counts() -> dict[str, int]:
    """Words of few letters, so that many are near each other; counts with ties and chains of forms."""
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.choice([6, 6, 7, 8]))) for _ in range(220)}
    return {w: draw.choice([5, 5, 6, 30, 31, 155, 800]) for w in sorted(words)} | {"q" * 3000: 5, "q" * 2999: 25, "zzzzzz": 4}


def variants_by_all_pairs(counts: dict[str, int]) -> dict[str, tuple]:
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 5 * n:
            form[w] = best
    out = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (n, len(near[w]), form.get(w), counts.get(form.get(w)), root)
    return out


def test_spelling_variants(spark, monkeypatch):
    counts = made_up_counts()
    rows = [(i, " ".join([w.upper().replace("É", "é")] * n), "x") for i, (w, n) in enumerate(counts.items())]
    odd = [(9000, None, "x"), (9001, "", "x"), (9002, "5 \U0001f600 tiny Words", "x"), (None, "aaaaaa " * 50, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, word string")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(docs).collect()}
    assert got == variants_by_all_pairs(counts)
    # Filters too small for the words of one length are cut, and used one after another.
    monkeypatch.setattr(spelling, "BLOCKS", 8)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(docs).collect()} == got
    assert spelling_variants(docs.where("doc_id < 0")).count() == 0


def test_whitening(spark):
    draw = np.random.default_rng(2)
    x = np.floor(64 * draw.standard_normal((200, 5)) @ draw.standard_normal((5, 5))).astype(int) + 1_000_000
    x = np.concatenate([x, np.repeat(x[:1], 100, axis=0)])
    odd = [None, [], [1, None, 3, 4, 5], [1, 2, 3]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate([*x.tolist(), *odd])], "vec_id long, vector array<long>, x string")
    for by_copies, fit in ((False, np.unique(x, axis=0)), (True, x)):
        got = {r.vec_id: r for r in whiten_vectors(table, components=3, by_copies=by_copies).collect()}
        assert sorted(got) == list(range(300))
        n, total = len(fit), fit.sum(axis=0)
        white = np.array([got[i].whitened for i in range(300)])
        assert white.shape == (300, 3) and got[0].n == n and got[0].identity_error < 1e-9
        values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
        expected = ((x - fit.mean(axis=0)) @ axes / np.sqrt(values))[:, ::-1][:, :3]
        assert np.allclose(np.abs(white), np.abs(expected), atol=1e-8)
        assert np.allclose(got[0].explained, values[::-1][:3] / values.sum())
        assert all(int(got[i].deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], total, strict=True)) for i in range(300))


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    got = whiten_vectors(table).collect()
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in got] == [(1, 0, [], None)] * 2
    assert whiten_vectors(table.where("vec_id > 5")).count() == 0
    # Deviations beyond 64 bits stay exact.
    far = spark.createDataFrame([(1, [0, 0]), (2, [3_000_000_000, 1])], "vec_id long, vector array<long>")
    assert {int(r.deviation) for r in whiten_vectors(far).collect()} == {9_000_000_000_000_000_001}
