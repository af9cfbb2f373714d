"""Removal of word passages that recur anywhere in a corpus.

Three reads of the texts, none of which sends a row per word:

1. Every window of words is represented by its smallest n-gram hash.  Equal windows have the same
   one, so only windows whose smallest hash recurs can recur.
2. Those windows are confirmed by counting their own hashes over the corpus.
3. The confirmed passages are compiled into Aho-Corasick automata, one for each slice of documents
   that holds them, and every document is streamed through the automaton of its slice, which
   locates every occurrence.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ecoweave.llm.hashing import changes, inside, portions, runs_of, slices, smallest, word_bounds, word_hashes
from ecoweave.llm.recurrence import held, recurring_entries, recurring_filter
from ecoweave.llm.tables import id_and_text

WINDOW = 35
GRAM = 8


def _windows(data: np.ndarray, offsets: np.ndarray, window: int):
    """Word hashes, each document's first word, the starts of all windows and their smallest n-gram."""
    starts, ends, first = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    gram = min(GRAM, window)
    grams = runs_of(words, gram)
    at = np.flatnonzero(inside(first, window))
    return words, first, at, grams, smallest(grams, window - gram + 1)[at]


def recurring_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of word windows whose words also start elsewhere: ``doc_id``, ``first`` and ``last``.

    ``first`` and ``last`` are arrays with the word index where a run's first and last window start.
    """

    def keys(batch: pa.RecordBatch) -> np.ndarray:
        found = [np.empty(0, np.uint64)]
        for _, _, data, offsets in slices(batch):
            *_, grams, least = _windows(data, offsets, window)
            found.append(grams[least[changes(least)]])
        return np.concatenate(found)

    likely = docs.sparkSession.sparkContext.broadcast(recurring_filter(docs, keys)[0])

    def entries(batch: pa.RecordBatch):
        ids = np.asarray(batch.column(0).to_numpy(zero_copy_only=False), np.int64)
        none = np.empty(0, np.int64)
        parts = [(np.empty(0, np.uint64), none, none)]
        for row, _, data, offsets in slices(batch):
            words, first, at, grams, least = _windows(data, offsets, window)
            at = at[held(likely.value, grams[least])]
            if len(at):
                doc = np.searchsorted(first, at, "right") - 1
                parts.append((runs_of(words, window)[at], ids[row + doc], at - first[doc]))
        return *(np.concatenate(x) for x in zip(*parts, strict=True)), none, none

    def fold(owners: np.ndarray, starts: np.ndarray) -> pa.Table:
        new = np.ones(len(owners), bool)
        new[1:] = (owners[1:] != owners[:-1]) | (starts[1:] != starts[:-1] + 1)
        at = np.flatnonzero(new)
        end = np.append(at[1:], len(owners)) - 1 if len(at) else at
        ids, runs = np.unique(owners[at], return_counts=True)
        cut = np.concatenate([[0], np.cumsum(runs)])
        lists = [pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(x, pa.int64())) for x in (starts[at], starts[end])]
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "first": lists[0], "last": lists[1]})

    return recurring_entries(docs, entries, fold, "doc_id long, first array<long>, last array<long>")


def _tiles(firsts: list[int], lasts: list[int], window: int) -> Iterator[int]:
    """Starts of confirmed windows that together cover every run."""
    for first, last in zip(firsts, lasts, strict=True):
        yield from range(first, last, window)
        yield last


def locate(texts: list[list[str]], phrases: set[str]) -> list[np.ndarray]:
    """For each text, given as words, which words an occurrence of a phrase covers.

    Phrases are words joined and surrounded by single spaces.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases:
        automaton.add_word(phrase)
    if phrases:
        automaton.make_automaton()
    out = []
    for words in texts:
        hit = np.zeros(len(words) + 1, np.int32)
        found = list(automaton.iter(f" {' '.join(words)} ")) if phrases else []
        if found:
            begins = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
            stop, length = np.array(found, np.int64).T
            np.add.at(hit, np.searchsorted(begins, stop - length + 1), 1)
            np.add.at(hit, np.searchsorted(begins, stop), -1)
        out.append(np.cumsum(hit[:-1]) > 0)
    return out


def cut_words(text: bytes, gone: np.ndarray) -> str:
    """The text without the marked words; all other words keep their line breaks and indentation.

    One space after each run of marked words goes with it.
    """
    spans = [word.span() for word in re.finditer(rb"\S+", text)]
    kept, at = [], 0
    for first, end in np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist():
        kept.append(text[at : spans[first][0]])
        at = spans[end - 1][1]
        at += text[at : at + 1] == b" "
    return b"".join([*kept, text[at:]]).decode()


def drop_recurring_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts anywhere else.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the remaining words joined by one
    space) and ``kept_sha256`` for every row with an id.  Windows are judged on the input.  Texts
    that are null, empty or shorter than a window lose nothing; null counts as empty; equal texts
    lose all they share; an empty table gives no rows.  Columns named in ``carry`` come along
    unchanged in the struct ``carried``, and with them ``rest``, the text as it was written without
    the removed words (null if none was removed); others are not read.
    """
    carried = F.struct(*carry) if carry else F.lit(None).cast("struct<none: int>")
    whole = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), carried.alias("carried"))
    runs = recurring_windows(id_and_text(docs, id_col, text_col), window)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            for row, end, data, offsets in slices(batch.select(["doc_id", "text"])):
                data = data.tobytes()
                texts = [[w.decode() for w in data[lo:hi].split()] for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                part = batch.slice(row, end - row)
                phrases = {
                    f" {' '.join(words[i : i + window])} "
                    for words, first, last in zip(texts, part.column("first").to_pylist(), part.column("last").to_pylist(), strict=True)
                    if first
                    for i in _tiles(first, last, window)
                }
                covered = locate(texts, phrases)
                kept = [" ".join([w for w, x in zip(words, hit.tolist(), strict=True) if not x] if hit.any() else words) for words, hit in zip(texts, covered, strict=True)]
                written = zip(offsets[:-1].tolist(), offsets[1:].tolist(), covered, strict=True)
                rest = [cut_words(data[lo:hi], hit) if carry and hit.any() else None for lo, hi, hit in written]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(map(len, texts), pa.int64()),
                        pa.array([int(x.sum()) for x in covered], pa.int64()),
                        pa.array(kept, pa.string()),
                        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in kept], pa.string()),
                        pa.array(rest, pa.string()),
                        part.column("carried"),
                    ],
                    schema.names,
                )

    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, kept string, kept_sha256 string, rest string")
    schema.add(whole.schema["carried"])
    found = whole.where("doc_id is not null").join(runs, "doc_id", "left").mapInArrow(stream, schema)
    return found if carry else found.drop("rest", "carried")
