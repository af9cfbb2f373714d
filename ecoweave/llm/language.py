"""Language identification by cross-parsing.

Sample text of each language is compiled into a suffix automaton, which recognises every string
that occurs in the sample.  A text is parsed greedily into phrases, each the longest match in the
sample; the language that needs fewest phrases, normalised by the size of its sample, wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecoweave.llm.tables import id_and_text

#: Sample of each language: so many characters in a row, from a hashed place, of each of so many texts.
SAMPLE_TEXTS, SAMPLE_CHARS = 60, 400
UNKNOWN = "und"
#: Text of a learned language takes about 0.2 to 0.35 phrases per letter, other text mostly 0.45 to 0.75, and
#: 1 in an unknown script.  Texts with fewer letters than ``FEW_LETTERS`` are too short to tell and pass.
EXPLAINED, FEW_LETTERS = 0.45, 40
#: Texts are parsed in blocks of so many characters, all blocks of a batch at once.
BLOCK = 512
_SYMBOLS = 64
#: The most frequent letters are one symbol each, from 1 on.  Others of the samples are spelled with the
#: hexadecimal digits of their code points, so that any number of letters is told apart.
_LETTERS, _DIGITS = 44, 5
_ZERO, _SPELLED, _OTHER, _PAD = 45, 61, 62, 63


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that recognises every substring; state 0 starts."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and code not in moves[state]:
            moves[state][code] = new
            state = link[state]
        if state >= 0:
            to = moves[state][code]
            if length[to] == length[state] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[state] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while state >= 0 and moves[state].get(code) == to:
                    moves[state][code] = copy
                    state = link[state]
        last = new
    return moves


def _parser(codes: list[int]) -> np.ndarray:
    """Moves by ``state * 64 + symbol``: 64 times the next state, plus 1 where a new phrase begins.

    A symbol that the sample lacks is a phrase by itself.  Padding changes nothing.
    """
    moves = suffix_automaton(codes)
    table = np.empty((len(moves), _SYMBOLS), np.int32)
    table[:] = 1
    for code, to in moves[0].items():
        table[:, code] = to * _SYMBOLS + 1
    for state, known in enumerate(moves[1:], 1):
        for code, to in known.items():
            table[state, code] = to * _SYMBOLS
    table[:, _PAD] = np.arange(len(moves)) * _SYMBOLS
    return table.ravel()


class CrossParser:
    """Parsers of several languages, from sample texts by language."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        seen = Counter(c for texts in samples.values() for text in texts for c in text.lower() if c.isalpha())
        self.codes = np.zeros(0x110000, np.uint8)  # all that is no letter is one symbol
        letters = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)
        self.codes[letters] = _OTHER
        for i, (letter, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0])), 1):
            self.codes[ord(letter)] = i if i <= _LETTERS else _SPELLED
        self.parsers, self.bits = [], []
        for language in self.languages:
            codes = self.symbols([" ".join(samples[language]).lower()])[0].tolist()
            self.parsers.append(_parser([c for c in codes if c != _OTHER]))
            self.bits.append(np.log2(len(codes) + 2))

    def symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts in a row, and how many each text has."""
        points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), "<u4")
        codes, sizes = self.codes[points], np.fromiter(map(len, texts), np.int64, len(texts))
        spelled = np.flatnonzero(codes == _SPELLED)
        if len(spelled):
            length = np.ones(len(codes), np.int64)
            length[spelled] = _DIGITS
            begin = np.concatenate([[0], np.cumsum(length)])
            codes = np.repeat(codes, length)
            digit = np.arange(_DIGITS)
            codes[begin[spelled][:, None] + digit] = _ZERO + (points[spelled][:, None] >> (4 * digit[::-1]) & 15)
            sizes = np.diff(begin[np.concatenate([[0], np.cumsum(sizes)])])
        return codes, sizes

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Normalised phrases of each text in each language."""
        codes, sizes = self.symbols([x.lower() for x in texts])
        blocks = -(-sizes // BLOCK)
        symbols = np.full(int(blocks.sum()) * BLOCK, _PAD, np.uint8)
        begin = (np.cumsum(blocks) - blocks) * BLOCK
        flat = np.arange(int(sizes.sum())) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
        symbols[flat] = codes
        columns = np.ascontiguousarray(symbols.reshape(-1, BLOCK).T)
        out = np.zeros((len(texts), len(self.languages)))
        owner = np.repeat(np.arange(len(texts)), blocks)
        for k, table in enumerate(self.parsers):
            state, count = np.zeros(columns.shape[1], np.int32), np.zeros(columns.shape[1], np.int32)
            for column in columns:
                state = table[state + column]
                new = state & 1
                count += new
                state -= new
            out[:, k] = np.bincount(owner, count, len(texts)) * self.bits[k]
        return out

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the first language in order among equals."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        need = self.phrases(texts)
        best = need.argmin(axis=1)
        # Bits beyond the best language's, tempered because neighbouring phrases depend on each other.
        share = np.exp2(-(need - need.min(axis=1, keepdims=True)) / 8).sum(axis=1)
        known = np.fromiter((any(map(str.isalpha, x)) for x in texts), bool, len(texts))
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist(), strict=True)], np.where(known, 1 / share, 0.0)

    def explained(self, texts: list[str]) -> np.ndarray:
        """Whether a learned language explains each text: it has letters, and few enough phrases for them.

        Without a learned language, letters are enough.
        """
        letters = np.fromiter((sum(map(str.isalpha, x)) for x in texts), np.int64, len(texts))
        if not self.languages:
            return letters > 0
        fewest = (self.phrases(texts) / self.bits).min(axis=1)
        return (letters > 0) & ((letters < FEW_LETTERS) | (fewest <= EXPLAINED * letters))


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> CrossParser:
    """Learn from a sample of fixed size: a piece of each of ``SAMPLE_TEXTS`` texts of each language.

    Texts and the places of the pieces are chosen by hashes of the id, so that what many texts open
    with does not stand for their language.
    """
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    begin = F.pmod(F.xxhash64(F.lit("piece"), "id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1)
    labelled = labelled.withColumn("text", F.substring("text", (begin + 1).cast("int"), SAMPLE_CHARS))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    samples: dict[str, list[str]] = {}
    for row in labelled.withColumn("place", place).where(F.col("place") <= SAMPLE_TEXTS).collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return CrossParser({lang: sorted(texts) for lang, texts in samples.items()})


def identify_language(docs: DataFrame, parser: CrossParser, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if no
    language was learned.  Only the text is used, so equal texts get equal results; an empty table
    gives no rows; rows without an id are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                texts = [x or "" for x in part.column(1).to_pylist()]
                names, scores = shared.value.identify(texts)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, lang_pred string, score double")
