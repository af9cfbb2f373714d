"""Removal of byte strings that recur anywhere in a corpus, by column-wise suffix sorting.

Equal 200-byte windows choose the same 64-byte gram, their anchor, in the same place, so it is
enough to compare windows around equal anchors:

1. Anchors that occur once in the corpus drop out with all windows they stand for.
2. The text around each remaining anchor becomes one document of a collection, with the anchor in a
   fixed column.  Anchors are dealt to blocks by their hash.
3. Each block builds the order of its collection column by column from the right: every round adds
   one symbol to each document, sorts stably by it and updates the common prefixes of neighbours.
   The column read in that order is the positional Burrows-Wheeler transform.  A window whose
   common prefix with a neighbour reaches 200 bytes recurs.

A block reads its columns one after the other, each once; Spark's shuffle files are the external
storage, so no task keeps files of its own.  Anchors that a large share of the text has are chosen
only by windows that have no other, and those windows are equal enough to collapse before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ecoweave.llm.hashing import changes, inside, mix, portions, slices, smallest, word_hashes
from ecoweave.llm.recurrence import ENTRIES, block_bits, by_owner, held, known_rows, recurring_filter, to_owners
from ecoweave.llm.tables import id_and_text

WINDOW = 200
GRAM = 64
_SLICE = 1 << 20
_NOBODY = np.int64(np.iinfo(np.int64).min)
_HEAD = np.dtype([("doc", "<i8"), ("start", "<i8"), ("size", "<i4"), ("left", "<i4")])
#: Bits of a value that hold how many windows start in a row.
_RUN_BITS = 12


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the 64 bytes from each place on: too many to recur by chance, as common phrases do."""
    if len(data) < GRAM:
        return np.empty(0, np.uint64)
    out = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    for size in (8, 16, 32):
        out = out[:-size] * np.uint64(0x9E3779B97F4A7C15) + (out[size:] ^ (out[size:] >> np.uint64(29)))
    return mix(out)


def recurring_columns(text: np.ndarray, sizes: np.ndarray, left: np.ndarray, window: int) -> np.ndarray:
    """Which windows of aligned documents recur in the same column of another one.

    Document ``i`` has ``sizes[i]`` bytes of ``text`` and its anchor after ``left[i]`` of them.
    Returns a matrix of documents by columns that marks where such a window starts.
    """
    anchor, columns = window - GRAM, 2 * window - GRAM
    begin = anchor - left[:, None]
    place = np.arange(columns)
    filled = (place >= begin) & (place < begin + sizes[:, None])
    table = np.full((len(sizes), columns), 0xFF, np.uint8)  # a byte that no UTF-8 text has
    table[filled] = text
    table = np.ascontiguousarray(table.T)
    begin = begin[:, 0]
    order, common = np.arange(len(sizes)), np.zeros(len(sizes) + 1, np.int32)
    found = np.zeros((columns, len(sizes)), bool)
    for column in range(columns - 1, -1, -1):
        symbols = table[column][order]
        turn = np.argsort(symbols, kind="stable")
        same = np.flatnonzero(symbols[turn][1:] == symbols[turn][:-1]) + 1
        # Neighbours with one symbol share it and the least that all between them shared so far.
        spans = np.column_stack([turn[same - 1] + 1, turn[same] + 1]).ravel()
        after = np.zeros_like(common)
        if len(same):
            after[same] = np.minimum.reduceat(common, spans)[::2] + 1
        order, common = order[turn], after
        if column <= anchor:
            equal = common >= window
            found[column, order[equal[:-1] | equal[1:]]] = True
    return (found & (place[:, None] >= begin) & (place[:, None] <= begin + sizes - window)).T


def recurring_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Maximal byte spans covered by strings of ``window`` bytes that also start elsewhere.

    Returns ``doc_id`` with the arrays ``begins`` and ``ends``, for documents that have a span.
    """
    width = window - GRAM + 1

    def least_of(batch: pa.RecordBatch):
        for row, _, data, offsets in slices(batch, _SLICE):
            at = np.flatnonzero(inside(offsets, window))
            if len(at):
                grams = _grams(data)
                yield row, data, offsets, at, grams, smallest(grams, width)[at]

    def keys(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint64), *(grams[least[changes(least)]] for *_, grams, least in least_of(batch))])

    bit_set, hot = recurring_filter(docs, keys)
    is_hot = np.zeros(1 << 24, bool)
    is_hot[(hot >> np.uint64(40)).astype(np.int64)] = True
    any_hot = len(hot) > 0
    shared = docs.sparkSession.sparkContext.broadcast((bit_set, is_hot))
    bits = block_bits(docs)

    def collect(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Anchors, hashes, heads and bytes of the documents to compare."""
        likely, is_hot = shared.value
        ids = np.asarray(batch.column(0).to_numpy(zero_copy_only=False), np.int64)
        parts = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, _HEAD))]
        texts: list[np.ndarray] = []
        for row, data, offsets, at, grams, least in least_of(batch):
            keep = held(likely, grams[least])
            at, least = at[keep], least[keep]
            if not len(at):
                continue
            if any_hot:
                ranked = (grams >> np.uint64(1)) | (is_hot[(mix(grams) >> np.uint64(40)).astype(np.int64)].astype(np.uint64) << np.uint64(63))
                least = smallest(ranked, width)[at]
            new = np.concatenate([[True], (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)])
            lo = at[new]
            hi = at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] + window
            least = least[new]
            doc = np.searchsorted(offsets, lo, "right") - 1
            heads = np.empty(len(lo), _HEAD)
            heads["doc"], heads["start"], heads["size"], heads["left"] = ids[row + doc], lo - offsets[doc], hi - lo, least - lo
            parts.append((grams[least], mix(word_hashes(data, lo, hi) + (least - lo).astype(np.uint64)), heads))
            texts += [data[a:b] for a, b in zip(lo.tolist(), hi.tolist(), strict=True)]
        return *(np.concatenate(x) for x in zip(*parts, strict=True)), texts

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            anchors, prints, heads, texts = collect(batch)
            _, first, group, n = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
            again = heads[n[group] > 1]
            yield known_rows(again["doc"], (again["start"] << _RUN_BITS) + again["size"] - window, int(prints[0] >> np.uint64(40)) if len(prints) else 0, bits)
            # Of documents that this batch holds twice, one copy without an id goes on.
            anchors, heads = anchors[first], heads[first]
            heads["doc"][n > 1] = _NOBODY
            block = (mix(anchors) >> np.uint64(64 - bits)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            at = changes(block[order])
            cut = [order[a:b] for a, b in zip(at, np.append(at[1:], len(order)), strict=len(at) > 0)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block[order][at], pa.int32()),
                    pa.array([b"".join(texts[first[i]].tobytes() for i in own) for own in cut], pa.binary()),
                    pa.array([heads[own].tobytes() for own in cut], pa.binary()),
                    pa.array([b""] * len(cut), pa.binary()),
                ],
                ["block", "keys", "docs", "vals"],
            )

    def match(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        heads = np.frombuffer(b"".join(x["docs"] for x in rows if x["keys"] is not None), _HEAD)
        text = np.frombuffer(b"".join(x["keys"] for x in rows if x["keys"] is not None), np.uint8)
        docs = [np.frombuffer(b"".join(x["docs"] for x in rows if x["keys"] is None), np.int64)]
        vals = [np.frombuffer(b"".join(x["vals"] for x in rows if x["keys"] is None), np.int64)]
        if len(heads):
            found = recurring_columns(text, heads["size"], heads["left"], window)
            found[heads["doc"] == _NOBODY] = False
            edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (who, first), (_, stop) = np.nonzero(edge == 1), np.nonzero(edge == -1)
            start = heads["start"][who] + first - (window - GRAM - heads["left"][who])
            docs.append(heads["doc"][who])
            vals.append((start << _RUN_BITS) + (stop - first - 1))
        return pa.Table.from_batches([to_owners(np.concatenate(docs), np.concatenate(vals), bits)])

    def fold(owners: np.ndarray, vals: np.ndarray) -> pa.Table:
        ids, begins, ends = [], [], []
        at = changes(owners)
        for lo, hi in zip(at, np.append(at[1:], len(owners)), strict=len(at) > 0):
            start = vals[lo:hi] >> _RUN_BITS
            stop = np.maximum.accumulate(start + (vals[lo:hi] & ((1 << _RUN_BITS) - 1)) + window)
            new = np.flatnonzero(np.concatenate([[True], start[1:] > stop[:-1]]))
            ids.append(owners[lo])
            begins.append(start[new])
            ends.append(stop[np.append(new[1:], hi - lo) - 1])
        spans = pa.list_(pa.int64())
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "begins": pa.array(begins, spans), "ends": pa.array(ends, spans)})

    found = docs.mapInArrow(send, ENTRIES).groupBy("block").applyInArrow(match, ENTRIES)
    return by_owner(found, fold, "doc_id long, begins array<long>, ends array<long>")


def drop_recurring_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove every UTF-8 byte covered by a string of ``window`` bytes that also starts anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (the
    remaining bytes; a cut may split a character) and ``kept_sha256`` for every row with an id.
    Overlapping repeats and repeats inside one document count.  Strings are judged on the input.
    Texts that are null, empty or shorter than the window lose nothing; null counts as empty; equal
    texts of that length go whole; an empty table gives no rows.  Other columns are not read.
    """
    docs = id_and_text(docs, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            begins, ends = batch.column("begins").to_pylist(), batch.column("ends").to_pylist()
            for row, _, data, offsets in slices(batch.select(["doc_id", "text"])):
                data = data.tobytes()
                for i, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True), row):
                    b, e = begins[i] or [], ends[i] or []
                    sizes.append(hi - lo)
                    spans.append(len(b))
                    removed.append(sum(e) - sum(b))
                    kept.append(b"".join(data[lo + x : lo + y] for x, y in zip([0, *e], [*b, hi - lo], strict=True)))
            sums = [hashlib.sha256(x).hexdigest() for x in kept]
            columns = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns, pa.array(kept, pa.binary()), pa.array(sums, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    spans = recurring_spans(docs, window)
    return docs.join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
