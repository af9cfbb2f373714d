"""Near-duplicate documents by the Jaccard similarity of their word 5-grams.

The document by n-gram incidence matrix is multiplied with its transpose in blocks, and sizes rule
out most of it first: of documents with similarity ``t``, at least ``t`` of each one's n-grams
occur in the other, so a document with fewer recurring n-grams links with nothing.  The rest are
multiplied in blocks around common documents.  What that leaves between groups is found through
n-grams that several groups share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecoweave.functions.dimensions import spread
from ecoweave.llm.components import smallest_reached
from ecoweave.llm.hashing import LOWER, mix, portions, runs_of, slices, word_bounds, word_hashes
from ecoweave.llm.recurrence import recurring_entries
from ecoweave.llm.tables import id_and_text
from ecoweave.operators.groups import connected_components
from ecoweave.session import stored

WORDS = 5
#: Similarity as a fraction of whole numbers, so that the bound itself counts exactly.
ALIKE, OF = 75, 100
#: Documents multiplied at once: the block of overlap counts has this many rows and columns.
BLOCK = 1024
#: Ids fall into a bit set of this many bits (8 MB).
ID_BITS = 1 << 26
_LOW = 0xFFFFFFFF


def shingle_sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct 5-gram hashes of every document; a shorter text is one n-gram."""
    for row, _, data, offsets in slices(batch):
        data = LOWER[data]
        starts, ends, first = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        grams = runs_of(words, WORDS)
        for i, (lo, hi) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
            if hi - lo >= WORDS:
                yield row + i, np.unique(grams[lo : hi - WORDS + 1])
            elif hi > lo:
                whole = np.uint64(hi - lo)
                for word in words[lo:hi]:
                    whole = mix(np.array([whole]) ^ word)[0]
                yield row + i, np.array([whole], np.uint64)
            else:
                yield row + i, np.empty(0, np.uint64)


def shared_counts(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, and ``n_shared``, those that occur in another document too (or slightly more)."""

    def entries(batch: pa.RecordBatch):
        ids = np.asarray(batch.column(0).to_numpy(zero_copy_only=False), np.int64)
        sets = [grams for _, grams in shingle_sets(batch)]
        sizes = np.array([len(x) for x in sets], np.int64)
        keys = np.concatenate(sets) if sets else np.empty(0, np.uint64)
        # A value adds 1 to the recurring n-grams; the size counts in the upper half.
        return keys, np.repeat(ids, sizes), np.ones(len(keys), np.int64), ids, sizes << 32

    def fold(owners: np.ndarray, vals: np.ndarray) -> pa.Table:
        at = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]])) if len(owners) else np.empty(0, int)
        total = np.add.reduceat(vals, at) if len(at) else vals
        return pa.table({"doc_id": owners[at], "n_shingles": total >> 32, "n_shared": total & _LOW})

    return recurring_entries(docs, entries, fold, "doc_id long, n_shingles long, n_shared long", totals=True)


def _id_set(ids: DataFrame) -> np.ndarray:
    """Bit set of fixed size over the remainders of the ids."""
    at = F.pmod("doc_id", F.lit(ID_BITS))
    parts = ids.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros(ID_BITS + (1 << 15), bool)
    for part in parts.collect():
        own = np.unpackbits(np.frombuffer(part["bits"], np.uint8), bitorder="little")
        # Bucket 1 begins at number 1; number 0 has a bucket of its own.
        at = (part["part"] - 1) * len(own) + 1 if part["part"] else 0
        out[max(at, 0) : at + len(own)] |= own[: len(out) - at].astype(bool)
    return np.packbits(out)


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The n-gram sets of the given documents, with a fingerprint and three smallest hashes each.

    Large ids may bring in a few other documents, which changes no result.  N-grams keep the upper 32
    bits of their hash: two usual documents then seem to share a ten-thousandth n-gram too many.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(_id_set(ids))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in portions(batches):
            at = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64) % ID_BITS
            batch = batch.filter(pa.array((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0))
            rows = [(r, g) for r, g in shingle_sets(batch) if len(g)]
            lows = [[int(mix(g ^ np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64))).min().astype(np.int64)) for k in (1, 2, 3)] for _, g in rows]
            prints = [[int(np.add.reduce(mix(g + np.uint64(k))).astype(np.int64)) for k in (1, 2)] for _, g in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([r for r, _ in rows], pa.int64())).cast(pa.int64()),
                    pa.array([len(g) for _, g in rows], pa.int64()),
                    pa.array(prints, pa.list_(pa.int64())),
                    pa.array(lows, pa.list_(pa.int64())),
                    pa.array([(g >> np.uint64(32)).astype(np.uint32).view(np.int32) for _, g in rows], pa.list_(pa.int32())),
                ],
                ["doc_id", "n", "print", "lows", "grams"],
            )

    return docs.mapInArrow(read, "doc_id long, n long, print array<long>, lows array<long>, grams array<int>")


def overlap_links(sizes: np.ndarray, rows: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multiply a block of the incidence matrix with its transpose; return the pairs alike enough.

    ``rows`` and ``grams`` are the entries of the matrix.  Counts add up n-gram by n-gram.
    """
    order = np.argsort(grams, kind="stable")
    rows, grams = rows[order], grams[order]
    _, column, held = np.unique(grams, return_inverse=True, return_counts=True)
    keep = held[column] > 1
    _, column = np.unique(column[keep], return_inverse=True)
    rows = rows[keep]
    counts = np.zeros((len(sizes), len(sizes)), np.float32)
    for lo in range(0, int(column.max()) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [lo, lo + 4096]))
        dense = np.zeros((len(sizes), 4096), np.float32)
        dense[rows[part], column[part] - lo] = 1
        counts += dense @ dense.T
    counts = np.rint(counts).astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - counts
    return np.nonzero(np.triu(OF * counts >= ALIKE * union, 1))


def _multiplied(members: DataFrame, *keys: str) -> DataFrame:
    """Multiply each group of documents (``doc_id``, ``n``, ``grams``); a link joins each to the first it reaches."""

    def multiply(table: pa.Table) -> pa.Table:
        ids, sizes = (table.column(c).to_numpy() for c in ("doc_id", "n"))
        a, b = overlap_links(sizes, np.repeat(np.arange(len(ids)), sizes), table.column("grams").combine_chunks().flatten().to_numpy())
        low = smallest_reached(a, b, len(ids))
        linked = np.flatnonzero(low != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[low[linked]]})

    return members.groupBy(*keys).applyInArrow(multiply, "a long, b long")


def _block_links(sets: DataFrame) -> DataFrame:
    """Links among documents with a smallest hash in common, a block at a time around the first."""
    lows = sets.select("doc_id", F.posexplode("lows").alias("k", "low"))
    first = lows.groupBy("k", "low").agg(F.min("doc_id").alias("centre"))
    near = lows.join(spread(first), ["k", "low"]).groupBy("doc_id").agg(F.min("centre").alias("centre")).where("doc_id != centre")
    parts = near.groupBy("centre").agg(F.ceil(F.count("*") / (BLOCK // 4)).alias("parts"))
    near = near.join(spread(parts), "centre").select("centre", "doc_id", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
    centres = near.select("centre", F.col("centre").alias("doc_id"), "part").distinct()
    members = spread(near.unionByName(centres)).join(sets.select("doc_id", "n", "grams"), "doc_id")
    return _multiplied(members, "centre", "part")


def _links_between(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between different groups, complete.

    All that such a pair has in common are n-grams held by several groups.  Documents with fewer
    of them than the bound drop out.  The others are similar only if they share one of their rarest
    such n-grams: of ``n``, the first ``n - ceil(t n) + 1``.  Documents joined by those are a family,
    whose blocks are multiplied two by two.
    """
    sets = sets.join(spread(groups.withColumnRenamed("id", "doc_id")), "doc_id", "left")
    sets = sets.withColumn("component", F.coalesce("component", "doc_id"))
    # Sets are in order of hash, whose first n-grams by the same rule tell who can be concerned at all.
    prefix = F.slice("grams", 1, (F.col("n") - F.ceil(ALIKE * F.col("n") / OF) + 1).cast("int"))
    some = sets.select("doc_id", "component", F.explode(prefix).alias("gram"))
    mixed = some.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    sets = stored(sets.join(spread(some.join(spread(mixed), "gram", "left_semi").select("doc_id").distinct()), "doc_id", "left_semi"), "concerned")
    held = sets.select("doc_id", "component", F.explode("grams").alias("gram"))
    mixed = held.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("df")).where("x != y")
    held = stored(held.join(spread(mixed.select("gram", "df")), "gram"), "mixed")
    enough = held.groupBy("doc_id").agg(F.count("*").alias("m")).join(spread(sets.select("doc_id", "n")), "doc_id")
    held = held.join(spread(enough.where(OF * F.col("m") >= ALIKE * F.col("n"))), "doc_id")
    rarest = Window.partitionBy("doc_id").orderBy("df", "gram")
    # Missing n-grams count as the rarest: they use up places of the prefix.
    place = F.row_number().over(rarest) + F.col("n") - F.col("m")
    prefix = held.withColumn("place", place).where(F.col("place") <= F.col("n") - F.ceil(ALIKE * F.col("n") / OF) + 1)
    first = prefix.groupBy("gram").agg(F.min("doc_id").alias("first"))
    families = connected_components(prefix.join(spread(first), "gram").select("doc_id", "first")).toDF("doc_id", "family")
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / (BLOCK // 2)).cast("int").alias("blocks"))
    own = families.join(spread(sizes), "family").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    # Every two blocks of a family are multiplied together, which covers each block by itself too.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("own")) | (F.col("blocks") == 1))
    met = own.select("doc_id", "family", "own", F.explode(others).alias("other"))
    met = met.select("doc_id", "family", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    return _multiplied(spread(met).join(sets.select("doc_id", "n", "grams"), "doc_id"), "family", "x", "y")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word 5-grams have a Jaccard similarity of 0.75 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.
    A-Z count as a-z.  A text of one to four words is one n-gram.  Null, empty and blank texts have
    none and link with nothing; equal texts are linked; an empty table gives no rows.  Other
    columns are not read.  Ids are whole numbers, unique and not null.
    """
    docs = id_and_text(docs, id_col, text_col)
    sizes = stored(shared_counts(docs), "shingle-counts")
    likely = sizes.where((F.col("n_shingles") > 0) & (OF * F.col("n_shared") >= ALIKE * F.col("n_shingles")))
    sets = stored(_sets_of(docs, likely), "shingle-sets")
    # Equal sets are represented by their first document from here on.
    first = sets.groupBy("print", "n").agg(F.min("doc_id").alias("first"))
    copies = stored(sets.select("doc_id", "print", "n").join(spread(first), ["print", "n"]).select("doc_id", "first"), "copies")
    sets = sets.select("doc_id", "n", "lows", "grams").join(spread(copies.where("doc_id = first").select("doc_id")), "doc_id", "left_semi")
    sets = stored(sets, "distinct-sets")
    inner = stored(_block_links(sets), "block-links")
    groups = connected_components(inner)
    links = inner.unionByName(_links_between(sets, groups)).unionByName(copies.where("doc_id != first").toDF("a", "b"))
    groups = connected_components(links).withColumnRenamed("id", "doc_id")
    return sizes.join(spread(groups), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
