"""Find hash keys that occur at least twice in a corpus, without a row per key.

Keys travel as packed arrays, one row for each block of the hash space, so the JVM moves few rows.
Each task first combines the keys of a few megabytes of text: a key held twice there is known to recur, so only one
marker of it is sent on.  A key held by a third of all documents thus adds one entry for each such portion.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ecoweave.llm.hashing import changes, mix, portions
from ecoweave.llm.wordcache import release_memory

#: Bits of the filter of recurring keys: 8 MB, whatever the size of the corpus.
FILTER_BITS = 26
#: Bound on the number of hot keys, and the least places of one.
HOT_KEYS, HOT_LEAST = 1_000_000, 50_000
_NOBODY = np.int64(np.iinfo(np.int64).min)
_ENTRIES = pa.schema([("block", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary()), ("vals", pa.binary())])
ENTRIES = "block int, keys binary, docs binary, vals binary"


def block_bits(docs: DataFrame) -> int:
    """Blocks (as a power of two) that grow with the input and the configured parallelism."""
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * docs.rdd.getNumPartitions())
    return min(18, max(3, (n - 1).bit_length()))


def _cuts(keys: np.ndarray, bits: int) -> np.ndarray:
    inner = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(keys, inner), [len(keys)]])


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in table.column(name).to_pylist() if x), kind)


def recurring_filter(docs: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A bit set of fixed size that holds every key occurring twice, and few others; and the hot keys, mixed.

    ``keys_of`` gives the keys of a batch, one for each place.  Each block of the hash space fills
    its own part of the bit set, so the parts are only put side by side here.  A key is hot if it
    holds more than a ``HOT_KEYS``-th of all places (as its block shows them), so there are about
    ``HOT_KEYS`` of them at most.
    """
    bits = block_bits(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            # Keys chosen for being small would crowd into a few blocks and bits.
            keys, n = np.unique(mix(keys_of(batch)), return_counts=True)
            at = _cuts(keys, bits)
            full = np.flatnonzero(np.diff(at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), *(pa.array([x[at[b] : at[b + 1]].tobytes() for b in full], pa.binary()) for x in (keys, n))],
                ["block", "keys", "counts"],
            )

    def merge(table: pa.Table) -> pa.Table:
        keys, n = _joined(table, "keys", np.uint64), _joined(table, "counts", np.int64)
        order = np.argsort(keys)
        at = changes(keys[order])
        keys, n = keys[order][at], np.add.reduceat(n[order], at)
        release_memory()
        found, hot = keys[n > 1], keys[n > max(HOT_LEAST, int(n.sum()) * (1 << bits) // HOT_KEYS)]
        own = np.zeros(1 << (FILTER_BITS - bits), np.uint8)
        own[((found >> np.uint64(64 - FILTER_BITS)) & np.uint64(len(own) - 1)).astype(np.int64)] = 1
        return pa.table({"block": table.column("block")[:1], "bits": pa.array([np.packbits(own).tobytes()], pa.binary()), "hot": pa.array([hot.tobytes()], pa.binary())})

    sent = docs.mapInArrow(send, "block int, keys binary, counts binary")
    parts = sent.groupBy("block").applyInArrow(merge, "block int, bits binary, hot binary").collect()
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for part in parts:
        own = np.frombuffer(part["bits"], np.uint8)
        out[part["block"] * len(own) : (part["block"] + 1) * len(own)] = own
    return out, np.frombuffer(b"".join(part["hot"] for part in parts), np.uint64)


def held(bit_set: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter holds each key."""
    at = (mix(keys) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bit_set[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0


def _repeated(keys: np.ndarray) -> np.ndarray:
    same = keys[1:] == keys[:-1]
    return np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(keys) else same


def _rows(blocks, keys: np.ndarray | None, owners: np.ndarray, vals: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    cut = lambda x: pa.array([None if x is None else x[at[i] : at[i + 1]].tobytes() for i in range(len(blocks))], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), cut(keys), cut(owners), cut(vals)], schema=_ENTRIES)


def to_owners(owners: np.ndarray, vals: np.ndarray, bits: int) -> pa.RecordBatch:
    """Packed rows of (document, value) entries by the block of their document."""
    own = (owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
    order = np.lexsort((owners, own))
    own = own[order]
    at = np.searchsorted(own, np.arange((1 << bits) + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(at))
    return _rows(full, None, owners[order], vals[order], np.append(at[full], len(own)))


def known_rows(owners: np.ndarray, vals: np.ndarray, spread: int, bits: int) -> pa.RecordBatch:
    """Entries that need no match, spread evenly over the blocks that others are matched in."""
    at = np.linspace(0, len(owners), 5).astype(int)
    return _rows([(spread + i) % (1 << bits) for i in range(4)], None, owners, vals, at)


def by_owner(found: DataFrame, fold: Callable[[np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Bring packed entries together by document; ``fold`` gets both arrays in ascending order."""

    def gather(table: pa.Table) -> pa.Table:
        owners, vals = _joined(table, "docs", np.int64), _joined(table, "vals", np.int64)
        order = np.lexsort((vals, owners))
        return fold(owners[order], vals[order])

    return found.groupBy("block").applyInArrow(gather, schema)


def _added_up(owners: np.ndarray, vals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One entry for each document, with the sum of its values."""
    order = np.argsort(owners, kind="stable")
    at = changes(owners[order])
    return owners[order][at], np.add.reduceat(vals[order], at) if len(at) else vals


def recurring_entries(
    docs: DataFrame,
    entries_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]],
    fold: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
    totals: bool = False,
) -> DataFrame:
    """Entries (document, value) whose key occurs at least twice, brought together by document.

    ``entries_of`` gives keys, documents and values of a batch, then documents and values that
    count in any case.  ``fold`` gets documents in order with their values and makes the rows.

    With ``totals``, only the sum of each document's values matters, and may be slightly high: values
    are added up on the way, and keys travel as the 32 bits after those that choose the block.  As
    blocks grow in number with the input, about one key in a thousand meets another at any size.
    """
    bits = block_bits(docs)
    kind = np.uint32 if totals else np.uint64

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            keys, owners, vals, sure, sure_vals = entries_of(batch)
            order = np.argsort(keys)
            keys, owners, vals = keys[order], owners[order], vals[order]
            twice = _repeated(keys)
            sure, sure_vals = np.concatenate([sure, owners[twice]]), np.concatenate([sure_vals, vals[twice]])
            if totals:
                sure, sure_vals = _added_up(sure, sure_vals)
            yield known_rows(sure, sure_vals, int(keys[0] >> np.uint64(40)) if len(keys) else 0, bits)
            first = np.zeros(len(keys), bool)
            first[changes(keys)] = True
            # Of a key that this batch holds twice, one entry without a document goes on.
            owners = np.where(twice, _NOBODY, owners)[first]
            keys, vals = keys[first], vals[first]
            at = _cuts(keys, bits)
            full = np.flatnonzero(np.diff(at))
            # Documents in order within a block compress well.
            order = np.lexsort((owners, np.repeat(np.arange(len(at) - 1), np.diff(at))))
            keys = (keys[order] << np.uint64(bits) >> np.uint64(32)).astype(kind) if totals else keys[order]
            yield _rows(full, keys, owners[order], vals[order], np.append(at[full], len(keys)))

    def match(table: pa.Table) -> pa.Table:
        keyed = table.filter(table.column("keys").is_valid())
        known = table.filter(table.column("keys").is_null())
        keys = _joined(keyed, "keys", kind)
        order = np.argsort(keys)
        order = order[_repeated(keys[order])]
        owners, vals = _joined(keyed, "docs", np.int64)[order], _joined(keyed, "vals", np.int64)[order]
        release_memory()
        real = owners != _NOBODY
        owners = np.concatenate([owners[real], _joined(known, "docs", np.int64)])
        vals = np.concatenate([vals[real], _joined(known, "vals", np.int64)])
        return pa.Table.from_batches([to_owners(*(_added_up(owners, vals) if totals else (owners, vals)), bits)])

    return by_owner(docs.mapInArrow(send, ENTRIES).groupBy("block").applyInArrow(match, ENTRIES), fold, schema)
