"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is merged from single characters: an agenda holds every pair of neighbours that forms a
piece, best score first, and each merge puts the new neighbours' pairs on it.  No piece holds a
space mark after another character, so words with the marks before them are merged apart and each
distinct one only once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ecoweave.llm.tables import id_and_text
from ecoweave.llm.wordcache import WordCache, kept

MARK = "▁"
#: Documents encoded at once.
_ROWS = 500


class PieceCodec:
    """Encoder and decoder over the pieces of a model file's bytes."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(lib.get_piece_size())
        names = [lib.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {names[i]: i for i in plain}
        self.ranks = {names[i]: -lib.get_score(i) for i in plain}
        self.bytes = {int(names[i][1:-1], 16): i for i in ids if lib.is_byte(i)}
        self.unknown = lib.unk_id()
        self.texts = [b""] * len(names)
        for i in plain:
            self.texts[i] = names[i].replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        self.texts[self.unknown] = " ⁇ ".encode()
        if any(MARK in name.lstrip(MARK) for name in self.ids):
            raise ValueError("the vocabulary has pieces that span words")
        self.cache = WordCache(self._words)

    def merge(self, text: str) -> list[int]:
        """Ids of a text whose spaces are marks."""
        ranks = self.ranks
        parts: list[str | None] = list(text)
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(ranks[pair], i, pair) for i in range(size - 1) if (pair := text[i : i + 2]) in ranks]
        heapify(agenda)
        while agenda:
            _, i, piece = heappop(agenda)
            j = after[i]
            if parts[i] is None or j == size or parts[i] + parts[j] != piece:
                continue  # one of the two has merged with another neighbour
            parts[i], parts[j] = piece, None
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (pair := piece + parts[k]) in ranks:
                    heappush(agenda, (ranks[pair], i, pair))
            if (h := before[i]) >= 0 and (pair := parts[h] + piece) in ranks:
                heappush(agenda, (ranks[pair], h, pair))
        out = []
        for part in parts:
            if part is not None:
                if part in self.ids:
                    out.append(self.ids[part])
                else:
                    out += [self.bytes.get(x, self.unknown) for x in part.encode()] if self.bytes else [self.unknown]
        return out

    def _words(self, words: list[str]) -> Iterator[bytes]:
        """Own ids of each word after its first space; the library's where the two ever differ."""
        for word, theirs in zip(words, self.library.encode(words, num_threads=1) if words else [], strict=True):
            own = self.merge(MARK + word.replace(" ", MARK)) if word else self.merge(MARK)
            yield np.array(theirs if word and own != theirs else own, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids with begin and end id of each text, as little-endian unsigned 32-bit integers."""
        ends = [np.array([x], "<u4").tobytes() for x in (self.library.bos_id(), self.library.eos_id())]
        words = []
        for text in texts:
            text = text.replace(MARK, " ")
            if "  " in text or text.startswith(" ") or text.endswith(" "):
                words.append([x[1:] for x in re.findall(" +[^ ]*", " " + text)])
            else:
                words.append(text.split(" ") if text else [])
        return [ends[0] + ids + ends[1] for ids in self.cache.encode(words)]

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of encoded ids: pieces joined, without the space put before the first."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).removeprefix(b" ")


@kept
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    ``model_path`` is read here and sent along, so executors need no such file.  Returns
    ``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit integers with begin and end id),
    ``n_tokens``, ``ids_sha256``, ``decoded`` and ``decoded_sha256`` for every row with an id.  Null
    counts as the empty text, which has the begin and end ids only.  Rows do not affect each other;
    an empty table gives no rows; other columns are not read.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for lo in range(0, len(batch), _ROWS):
                part = batch.slice(lo, _ROWS)
                ids = codec.encode([x or "" for x in part.column(1).to_pylist()])
                decoded = [codec.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(ids, pa.binary()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                        pa.array([x.decode() for x in decoded], pa.string()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in decoded], pa.string()),
                    ],
                    ["doc_id", "ids", "n_tokens", "ids_sha256", "decoded", "decoded_sha256"],
                )

    schema = "doc_id long, ids binary, n_tokens long, ids_sha256 string, decoded string, decoded_sha256 string"
    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)
