"""Text quality by a generalised additive model with pairwise interactions.

Every feature is cut into bins and has a table with one score for each bin; some pairs of features
have a table with two dimensions.  Cyclic boosting learns the tables: in turn, each feature gets a
shallow tree fitted to what the model still gets wrong, and the tree is added to its table.  A text's
score is the sum of its bins' entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoweave.llm.hashing import SEPARATOR, slices, word_bounds, word_hashes
from ecoweave.llm.tables import id_and_text

#: Labelled rows to learn from at most, chosen by a hash of the id.
SAMPLE_ROWS = 50_000
BINS, ROUNDS, PAIRS, RATE = 32, 200, 8, 0.1
_LEAST = 20
FEATURES = (
    "log_bytes", "log_words", "word_length", "capitals", "digits", "sentence_marks", "exclamations",
    "other_symbols", "beyond_ascii", "distinct_words", "repeated_neighbours", "most_frequent_word", "lines",
)
_RANGE = np.arange(256)
_CLASSES = [
    (_RANGE >= 65) & (_RANGE <= 90),
    (_RANGE >= 48) & (_RANGE <= 57),
    np.isin(_RANGE, list(b".,;:?'\"()-")),
    _RANGE == ord("!"),
    np.isin(_RANGE, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    _RANGE >= 128,
]


def text_features(batch: pa.RecordBatch) -> np.ndarray:
    """Features of each whole text, in the order of ``FEATURES``; 0 where there is nothing to count."""
    out = np.zeros((len(batch), len(FEATURES)))
    for row, end, data, offsets in slices(batch):
        own = out[row:end]
        size = np.maximum(np.diff(offsets), 1)
        starts, ends, first = word_bounds(data, offsets)
        words, n = word_hashes(data, starts, ends), np.diff(first)
        seen = lambda flags, cut: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[cut])
        own[:, 0], own[:, 1] = np.log1p(np.diff(offsets)), np.log1p(n)
        own[:, 2] = seen(~SEPARATOR[data], offsets) / np.maximum(n, 1)
        for k, kind in enumerate(_CLASSES, 3):
            own[:, k] = seen(kind[data], offsets) / size
        order = np.lexsort((words, np.repeat(np.arange(end - row), n)))
        ranked = words[order]
        new = np.ones(len(words), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        new[first[:-1][n > 0]] = True
        own[:, 9] = seen(new, first) / np.maximum(n, 1)
        same = np.zeros(len(words), bool)
        same[1:] = words[1:] == words[:-1]
        own[:, 10] = seen(same, first) / np.maximum(n, 1)
        at = np.flatnonzero(new)
        if len(at):
            filled = np.flatnonzero(n)
            own[filled, 11] = np.maximum.reduceat(np.diff(np.append(at, len(words))), np.searchsorted(at, first[:-1][filled])) / n[filled]
        own[:, 12] = seen(data == 10, offsets) / np.maximum(n, 1)
    return out


def feature_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the array ``features`` for every row with an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.FixedSizeListArray.from_arrays(pa.array(text_features(batch).ravel()), len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows.cast(pa.list_(pa.float64()))], ["doc_id", "features"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, features array<double>")


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Value of each bin by the best tree with one cut, and one more cut on either side."""

    def cut(lo: int, hi: int) -> int | None:
        left, n = np.cumsum(slope[lo:hi])[:-1], np.cumsum(weight[lo:hi])[:-1]
        total, all_n = slope[lo:hi].sum(), weight[lo:hi].sum()
        fair = (n > _LEAST / 8) & (all_n - n > _LEAST / 8)
        gain = np.where(fair, left**2 / (n + 1) + (total - left) ** 2 / (all_n - n + 1) - total**2 / (all_n + 1), 0)
        return lo + 1 + int(gain.argmax()) if len(gain) and gain.max() > 1e-9 else None

    out = np.empty(len(slope))
    middle = cut(0, len(slope))
    edges = {0, len(slope)} | ({middle, cut(0, middle), cut(middle, len(slope))} - {None} if middle else set())
    edges = sorted(edges)
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        out[lo:hi] = slope[lo:hi].sum() / (weight[lo:hi].sum() + 1)
    return out


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts both features of a pair once."""
    a, w = (np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (slope, weight))
    corner = lambda t: (t, t[-1:, :] - t, t[:, -1:] - t, t[-1, -1] - t[-1:, :] - t[:, -1:] + t)
    parts = list(zip(corner(a), corner(w), strict=True))
    gain = sum(x**2 / (n + 1) for x, n in parts)
    i, j = np.unravel_index(gain[1:-1, 1:-1].argmax(), (gain.shape[0] - 2, gain.shape[1] - 2))
    i, j = i + 1, j + 1
    low, down, right, high = (x[i, j] / (n[i, j] + 1) for x, n in parts)
    out = np.empty_like(slope)
    out[:i, :j], out[i:, :j], out[:i, j:], out[i:, j:] = low, down, right, high
    return float(gain[i, j]), out


class AdditiveModel:
    """Bin edges, tables of single features and of pairs, and the base score."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in features.T]
        bins = self.bins(features)
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(share / (1 - share)))
        self.single = np.zeros((features.shape[1], BINS))
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        score = np.full(len(labels), self.base)

        def errors() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-score))
            return labels - p, p * (1 - p)

        for _ in range(ROUNDS):
            for k, column in enumerate(bins.T):
                slope, weight = errors()
                step = RATE * _tree(np.bincount(column, slope, BINS), np.bincount(column, weight, BINS))
                self.single[k] += step
                score += step[column]
        cells = {(i, j): bins[:, i] * BINS + bins[:, j] for i, j in combinations(range(features.shape[1]), 2)}
        fit = lambda cell: _quadrants(*(np.bincount(cell, x, BINS * BINS).reshape(BINS, BINS) for x in errors()))
        gains = {pair: fit(cell)[0] for pair, cell in cells.items()}
        chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
        self.pairs = {pair: np.zeros(BINS * BINS) for pair in chosen}
        for _ in range(ROUNDS // 4):
            for pair in chosen:
                step = RATE * fit(cells[pair])[1].ravel()
                self.pairs[pair] += step
                score += step[cells[pair]]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T, strict=True)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        bins = self.bins(features)
        total = self.base + self.single[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i] * BINS + bins[:, j]]
        return 1 / (1 + np.exp(-total))


def learn_quality(features: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) and the features of their documents.

    Labels that are null or have no document are left out.  Without any, every text scores 0.5.
    """
    rows = features.join(labels.where("label is not null").select("doc_id", "label"), "doc_id")
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).select("features", "label").toPandas()
    table = np.stack(rows["features"].tolist()) if len(rows) else np.zeros((0, len(FEATURES)))
    if not len(rows):
        table, labels_seen = np.zeros((2, len(FEATURES))), np.array([0.0, 1.0])
    else:
        labels_seen = rows["label"].to_numpy(float)
    return AdditiveModel(table, labels_seen)


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1; higher: label 1 likelier) for every row of a feature table.

    Null and empty texts have features too and are scored; equal texts score equally.
    """
    shared = features.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.column(1).flatten().to_numpy().reshape(len(batch), -1) if len(batch) else np.zeros((0, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(table))], ["doc_id", "score"])

    return features.select("doc_id", "features").mapInArrow(run, "doc_id long, score double")
