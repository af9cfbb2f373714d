"""Packing of tokenised documents into as few training sequences as possible.

Texts are encoded once.  Only how many pieces have each length (at most one number for each length
up to a sequence's) comes together to plan the sequences: each starts with the longest piece left,
and its gap is filled exactly by one, two or three lengths whose sum is the gap, if available;
otherwise by the longest piece that fits, and the search goes on with the smaller gap.  A plan step
holds for as many sequences as its lengths allow.  Pieces then take their places by their rank among
those of equal length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecoweave.llm.tables import id_and_text
from ecoweave.llm.wordcache import WordCache, kept
from ecoweave.session import stored

SEQUENCE = 2048
END_ID = 0
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space on both sides of a space: words cannot be cut there.
_JOINED = re.compile(r"\s \s")


def _letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(x): x for x in seen} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in seen)}


@kept
def word_encoder(model: str) -> tuple[WordCache, re.Pattern[str]]:
    """Encoder of words by a byte-level BPE vocabulary file's text, and the pattern of its special tokens.

    A vocabulary that numbers its pieces in the order of merges needs no list of merges; such words
    are encoded by tiktoken, which gives the same ids sooner.  Others go to the tokenizers library.
    """
    spec = json.loads(model)
    vocab, special = spec["model"]["vocab"], {x["content"]: x["id"] for x in spec["added_tokens"]}
    apart = re.compile(f"({'|'.join(map(re.escape, sorted(special, reverse=True)))})" if special else r"(?!)")
    pairs = [x if isinstance(x, list) else x.split(" ") for x in spec["model"]["merges"]]
    merged = [vocab["".join(x)] for x in pairs]
    if merged == sorted(set(merged)) and spec["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True} and not spec["normalizer"]:
        letters = _letters()
        ranks = {bytes(letters[c] for c in piece): i for piece, i in vocab.items() if piece not in special}
        plain = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        encode = lambda word: [special[word]] if word in special else plain(word)
    else:
        library = tokenizers.Tokenizer.from_str(model)
        encode = lambda word: library.encode(word, add_special_tokens=False).ids
    return WordCache(lambda words: (np.array(encode(x), "<u4").tobytes() for x in words)), apart


def words_of(text: str, special: re.Pattern[str]) -> list[str]:
    """Cut a text around special tokens and before its spaces, where the cut does not change any token."""
    if special.search(text):
        # The parts at odd places are the special tokens themselves.
        return [word for i, part in enumerate(special.split(text)) if part for word in ([part] if i % 2 else words_of(part, special))]
    if not text or _JOINED.search(text):
        return [text]
    first, *rest = text.split(" ")
    return [first, *(" " + x for x in rest)]


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, list[int]]]:
    """Steps (number of sequences, lengths in each) that place every piece of the given lengths."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n

    def exact(gap: int) -> list[int]:
        """Up to three available lengths that fill the gap, the longest first."""
        if left[gap]:
            return [gap]
        pair = np.flatnonzero((left[: gap + 1] > 0) & (left[gap::-1] > 0))
        pair = pair[(pair * 2 != gap) | (left[pair] > 1)]
        if len(pair):
            return [int(pair[-1]), gap - int(pair[-1])]
        for a in np.flatnonzero(left[: gap + 1])[::-1].tolist():
            rest = gap - a
            left[a] -= 1
            b = np.flatnonzero((left[: rest + 1] > 0) & (left[rest::-1] > 0))
            b = b[(b * 2 != rest) | (left[b] > 1)]
            left[a] += 1
            if len(b):
                return [a, int(b[-1]), rest - int(b[-1])]
        return []

    steps = []
    while left.any():
        lengths = [int(np.flatnonzero(left)[-1])]
        left[lengths[0]] -= 1
        while gap := size - sum(lengths):
            fits = np.flatnonzero(left[: gap + 1])
            if not len(fits):
                break
            more = exact(gap) or [int(fits[-1])]
            lengths += more
            np.subtract.at(left, more, 1)
        used, each = np.unique(lengths, return_counts=True)
        more = int((left[used] // each).min())
        left[used] -= more * each
        steps.append((1 + more, lengths))
    return steps


def tokenised_pieces(docs: DataFrame, model_path: str, size: int) -> DataFrame:
    """Each document's pieces with length and checksum, and their rank by length in their part."""
    with open(model_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoder, special), ranks, part = word_encoder(model.value), np.zeros(size + 1, np.int64).tolist(), TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for lo in range(0, len(ids), 500):
                rows = []
                texts = [words_of(x or "", special) for x in batch.column(1)[lo : lo + 500].to_pylist()]
                for doc, tokens in zip(ids[lo : lo + 500], encoder.encode(texts), strict=True):
                    tokens += end
                    total, start = len(tokens) // 4, 0
                    for piece, stop in enumerate(range((total - 1) % size + 1, total + 1, size)):
                        length = stop - start
                        rows.append((doc, piece, start, length, zlib.crc32(tokens[4 * start : 4 * stop]), part, ranks[length]))
                        ranks[length] += 1
                        start = stop
                columns = zip(*rows, strict=True)
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long")


def pack_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE) -> DataFrame:
    """Pack all documents, each followed by id 0, into sequences of at most ``size`` tokens.

    Only documents longer than that are cut, so that all pieces but the first are full.  Returns a
    row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``; sequences have no gaps.  Null counts as the empty text, which has one token.  Equal
    texts are packed each; an empty table gives no rows; rows without an id are left out; other
    columns are not read.
    """
    pieces = stored(tokenised_pieces(id_and_text(docs, id_col, text_col), model_path, size), "pieces")
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "lengths")
    counts = {row["length"]: row["n"] for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    places: dict[int, list[tuple[int, int, int]]] = {length: [] for length in counts}
    taken, sequence = dict.fromkeys(counts, 0), 0
    for copies, lengths in plan_sequences(counts, size):
        offset = 0
        for length in lengths:
            places[length].append((taken[length], sequence, offset))
            taken[length] += copies
            offset += length
        sequence += copies
    plan = {length: np.array(x, np.int64).T for length, x in places.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("length", "rank"))
            rank = rank + batch.column("before").to_numpy(zero_copy_only=False)
            to, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                first, sequences, offsets = plan[int(length[own[0]])]
                step = np.searchsorted(first, rank[own], "right") - 1
                to[own], offset[own] = sequences[step] + rank[own] - first[step], offsets[step]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in ("doc_id", "piece", "start", "length", "ids_crc32")), pa.array(to), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    ranked = pieces.join(parts.select("length", "part", "before"), ["length", "part"])
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
