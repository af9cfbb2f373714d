"""Spelling variants: rare words that one edit turns into a far more frequent one.

Edits of every word are generated and looked up in Bloom filters of the vocabulary, one for each word
length.  Only edits that a filter lets through are joined with the vocabulary itself, which removes
its false alarms.  Words are kept as Latin-1 bytes: one byte a letter, in the order of code points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoweave.llm.tables import id_and_text
from ecoweave.session import side_path, stored

LEAST_LETTERS, LEAST_COUNT, RATIO = 6, 5, 5
_CODES = np.arange(256, dtype=np.uint8)
LETTER = (_CODES >= 0xC0) | ((_CODES | 32) >= ord("a")) & ((_CODES | 32) <= ord("z"))
LOWER = np.where((_CODES >= ord("A")) & (_CODES <= ord("Z")), _CODES | 32, _CODES)
#: Text taken up at once, in characters, and letters whose edits are generated at once.
_TEXT, _LETTERS = 1 << 24, 1 << 20
#: Filters that go to all tasks at once hold so many blocks of 64 bits (32 MB); more are used one after another.
BLOCKS = 1 << 22
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_WORDS = pa.schema([("word", pa.binary()), ("n", pa.int64())])


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of the joined texts, and where each run of letters begins and ends."""
    data = LOWER[np.frombuffer("\n".join(x or "" for x in texts).encode("latin-1", "replace"), np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], LETTER[data], [False]]).view(np.int8)))
    return data, edges[::2], edges[1::2]


def _bytes_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given stretches of ``data`` as an array of bytes."""
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    kept = data[np.cumsum(change[:-1], dtype=np.int8).view(bool)]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(texts: list[str | None]) -> pa.RecordBatch:
        data, starts, ends = letter_runs(texts)
        long = ends - starts >= LEAST_LETTERS
        found = pc.value_counts(_bytes_of(data, starts[long], ends[long]))
        return pa.RecordBatch.from_arrays([found.field(0), found.field(1)], schema=_WORDS)

    held, size = [], 0
    for batch in batches:
        for text in batch.column("text"):
            held.append(text.as_py())
            size += len(held[-1] or "")
            if size >= _TEXT:
                yield counted(held)
                held, size = [], 0
    yield counted(held)


def vocabulary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` (Latin-1 bytes) and its number of occurrences ``n`` over all whole texts.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased, of at
    least 6 letters and 5 occurrences.
    """
    words = id_and_text(docs, id_col, text_col).select("text").mapInArrow(_count_words, "word binary, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _segments(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters of some words, where each word begins, and the word of each letter."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    starts = offsets - offsets[0]
    return data, starts, np.repeat(np.arange(len(words)), np.diff(starts))


def _powers(n: int) -> np.ndarray:
    out = np.full(n + 1, _BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


def _prefix_sums(data: np.ndarray, place: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Sums of letter times power of its place; differences of them identify words."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[place], dtype=np.uint64)])


def _slots(keys: np.ndarray, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of each key in a filter of so many blocks: five bits of one block."""
    x = (keys ^ (keys >> np.uint64(32))) * _MIX
    x ^= x >> np.uint64(29)
    y = (x * _BASE) ^ (x >> np.uint64(31))
    bits = np.zeros(len(keys), np.uint64)
    for k in range(5):
        bits |= np.uint64(1) << ((y >> np.uint64(8 + 6 * k)) & np.uint64(63))
    return ((x >> np.uint64(32)) * np.asarray(sizes, np.uint64)) >> np.uint64(32), bits


def _word_keys(words: pa.Array) -> np.ndarray:
    data, starts, word = _segments(words)
    place = np.arange(len(data)) - starts[word]
    sums = _prefix_sums(data, place, _powers(int(np.diff(starts).max(initial=0))))
    return sums[starts[1:]] - sums[starts[:-1]]


class Filters:
    """Blocked Bloom filters of words, one for each length: ``first`` and ``size`` say where its blocks lie.

    Filters of very many words of one length are cut by hash; ``part`` of ``parts`` is held.
    """

    def __init__(self, sizes: dict[int, int], part: int = 0, parts: int = 1):
        self.first = np.zeros(max(sizes) + 2, np.int64)
        self.size = np.zeros(max(sizes) + 2, np.int64)
        at = 0
        for length, size in sizes.items():
            self.first[length], self.size[length] = at, size
            at += size
        self.part, self.parts = np.uint64(part), np.uint64(parts)
        self.blocks = np.zeros(at, np.uint64)

    def slots(self, keys: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the keys whose filter is held here, their blocks and their bits."""
        lengths = np.minimum(lengths, len(self.size) - 1)
        held = np.flatnonzero((self.size[lengths] > 0) & ((keys >> np.uint64(7)) % self.parts == self.part))
        block, bits = _slots(keys[held], self.size[lengths[held]])
        return held, self.first[lengths[held]] + block.astype(np.int64), bits

    def hits(self, keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Places of the keys that may be in the vocabulary."""
        held, block, bits = self.slots(keys, lengths)
        return held[self.blocks[block] & bits == bits]


def _filters(words: DataFrame) -> Iterator[Filters]:
    """Filters of the vocabulary, of a bounded size each; together they hold every word.

    Lengths are put together until a filter is full; a length with more words is cut by hash.
    """
    counts = words.groupBy(F.length("word").alias("letters")).agg(F.count("*").alias("n")).orderBy("letters").collect()
    groups: list[tuple[dict[int, int], int]] = []
    for row in counts:
        size = 1 + row["n"] // 4  # 16 bits a word
        parts = -(-size // BLOCKS)
        if parts > 1 or not groups or groups[-1][1] > 1 or sum(groups[-1][0].values()) + size > BLOCKS:
            groups.append(({}, parts))
        groups[-1][0][row["letters"]] = -(-size // parts)
    for sizes, parts in groups:
        for part in range(parts):
            out = Filters(sizes, part, parts)

            def fill(batches: Iterator[pa.RecordBatch], empty: Filters = out) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    keys = _word_keys(batch.column("word"))
                    _, block, bits = empty.slots(keys, pc.binary_length(batch.column("word")).to_numpy())
                    yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

            held = words.select("word").where(F.length("word").isin(list(sizes)))
            filled = held.mapInArrow(fill, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
            out.blocks[filled.column("block").to_numpy()] = filled.column("bits").to_numpy().view(np.uint64)
            yield out


def _near(words: pa.Array, filters: Filters, letters: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Places of words, and what one edit makes of them, as far as the filters know the result.

    Letters are deleted or replaced by later ones: every two near words meet from one side.
    """
    data, starts, word = _segments(words)
    lengths = np.diff(starts)
    place = np.arange(len(data)) - starts[word]
    powers = _powers(int(lengths.max(initial=0)))
    sums = _prefix_sums(data, place, powers)
    whole = sums[starts[1:]] - sums[starts[:-1]]
    text = data.tobytes()

    def edited(at: np.ndarray, new: bytes) -> tuple[np.ndarray, list[bytes]]:
        spans = zip(starts[word[at]].tolist(), at.tolist(), starts[word[at] + 1].tolist(), strict=True)
        return word[at], [text[lo:k] + new + text[k + 1 : hi] for lo, k, hi in spans]

    # Deleting any of several equal letters in a row gives the same word: only the first is deleted.
    single = np.flatnonzero((place == 0) | (data != np.concatenate([data[:1], data[:-1]])))
    before = sums[single] - sums[starts[word[single]]]
    after = sums[starts[word[single] + 1]] - sums[single + 1]
    yield edited(single[filters.hits(before + after * _UNBASE, lengths[word[single]] - 1)], b"")
    for letter in letters.tolist():
        at = np.flatnonzero(data < letter)
        keys = whole[word[at]] + (np.uint64(letter) - data[at].astype(np.uint64)) * powers[place[at]]
        yield edited(at[filters.hits(keys, lengths[word[at]])], bytes([letter]))


def _candidates(letters: np.ndarray, shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("word")).to_numpy(), dtype=np.int64)
            at = 0
            while at < len(batch):
                done = ends[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(ends, done + _LETTERS, "right")))
                part = batch.slice(at, end - at)
                for rows, found in _near(part.column("word"), shared.value, letters):
                    if len(rows):
                        own = part.take(pa.array(rows))
                        yield pa.RecordBatch.from_arrays([*own.columns, pa.array(found, pa.binary())], ["word", "n", "other"])
                at = end

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words of a vocabulary that one inserted, deleted or replaced letter tells apart.

    Every pair comes once: ``word`` and ``n``, ``other`` and ``other_n``.
    """
    spark = words.sparkSession
    used = words.select(F.explode(F.array_distinct(F.split(F.decode("word", "ISO-8859-1"), ""))).alias("letter")).distinct()
    letters = np.array(sorted(ord(row["letter"]) for row in used.collect() if row["letter"]), np.uint8)
    path, schema = side_path(spark, "edits"), "word binary, n long, other binary"
    spark.createDataFrame([], schema).write.parquet(path)
    for filters in _filters(words):
        shared = spark.sparkContext.broadcast(filters)
        words.select("word", "n").mapInArrow(_candidates(letters, shared), schema).write.mode("append").parquet(path)
        shared.destroy()
    found = spark.read.schema(schema).parquet(path)
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    return found.join(known, "other").select("word", "n", "other", "other_n")


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every word of a corpus with its likely proper form.

    Returns ``word``, ``n``, ``n_near`` (words one edit away), ``form``, ``form_n`` and ``root``.  A word's
    form is its most frequent near word (the first in code-point order among equals) if that occurs at
    least 5 times as often; else null.  The root is the last of the forms that follow from each other,
    or the word itself.  Null and empty texts have no words, repeated rows count each, rows without an
    id are left out, other columns are not read, and an empty table gives no rows.
    """
    words = stored(vocabulary(docs, id_col, text_col), "vocabulary")
    pairs = near_words(words)
    sides = F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")), F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    near = pairs.select(F.explode(sides).alias("side")).select("side.*")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    has_form = -F.col("best.less") >= RATIO * F.col("n")
    out = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n")
    )
    out = stored(out, "forms")
    # Every form is 5 times as frequent as the last, so chains are short.
    steps = stored(out.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    next_form = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
    while not steps.join(next_form, "root", "left_semi").isEmpty():
        steps = stored(steps.join(next_form, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    text = lambda column: F.decode(column, "ISO-8859-1").alias(column)
    out = out.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return out.select(text("word"), "n", "n_near", text("form"), "form_n", text("root"))
