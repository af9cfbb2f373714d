"""Document operators against brute force, on made-up texts with nulls, copies, ties and odd characters."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from ecoweave.llm.hashing import portions, word_bounds, word_hashes
from ecoweave.llm.language import UNKNOWN, CrossParser, identify_language, learn_languages
from ecoweave.llm.overlap import near_duplicate_groups
from ecoweave.llm.packing import pack_documents, plan_sequences
from ecoweave.llm.passages import drop_recurring_passages
from ecoweave.llm.pieces import PieceCodec, encode_pieces
from ecoweave.llm.quality import feature_table, learn_quality, score_quality
from ecoweave.llm.suffixes import drop_recurring_strings

SCHEMA = "doc_id long, text string, n_words string, block int, keys string"


def made_up_texts() -> list[str | None]:
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdeéß你") for _ in range(draw.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, long = prose(60), prose(900)
    texts = [None, "", " ", "one", "One", "a b c d", "A b\tc d", "x " * 400, "x\n" * 400, long, long, long + " end"]
    texts += [prose(40) + "\n" + shared + " " + prose(30) for _ in range(6)]
    words = long.split()
    for changes in (3, 12, 30, 60):  # near copies on both sides of the bound
        copy = list(words)
        for _ in range(changes):
            copy[draw.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    return texts + [prose(draw.randint(1, 120)) for _ in range(30)] + ["don't  <|endoftext|> ▁ </s> \r\n   y ", "🙂" * 80, " 你", " \tone", "a  <|endoftext|><|endoftext|> b"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), 100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, x, "other", 1, "columns") for i, x in texts.items()], SCHEMA).repartition(5)


def test_recurring_strings(docs, texts):
    data = {i: (x or "").encode() for i, x in texts.items()}
    seen = Counter(b[s : s + 200] for b in data.values() for s in range(len(b) - 199))
    got = {r.doc_id: r for r in drop_recurring_strings(docs).collect()}
    assert got.keys() == data.keys()
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for s in range(len(b) - 199):
            if seen[b[s : s + 200]] > 1:
                gone[s : s + 200] = True
        kept = bytes(x for x, out in zip(b, gone, strict=False) if not out)
        runs = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(b), int(gone.sum()), runs, kept)


def test_recurring_passages(docs, texts):
    words = {i: [w.decode() for w in (x or "").encode().split()] for i, x in texts.items()}
    seen = Counter(tuple(w[s : s + 35]) for w in words.values() for s in range(len(w) - 34))
    got = {r.doc_id: r for r in drop_recurring_passages(docs).collect()}
    for i, w in words.items():
        gone = [any(seen[tuple(w[s : s + 35])] > 1 for s in range(max(0, k - 34), min(k, len(w) - 35) + 1)) for k in range(len(w))]
        kept = " ".join(x for x, out in zip(w, gone, strict=True) if not out)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(w), sum(gone), kept)


def test_near_duplicate_groups(docs, texts):
    sets = {}
    for i, x in texts.items():
        words = (x or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_pieces_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in encode_pieces(docs, path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids)
    with open(path, "rb") as file:
        codec = PieceCodec(file.read())
    for word in {w for x in texts.values() for w in (x or "").split()}:
        assert codec.merge("▁" + word) == library.encode(word)


def test_packing(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = sorted(pack_documents(docs, path, size=512).collect(), key=lambda r: (r.doc_id, r.piece))
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    for i, x in texts.items():
        ids = [*library.encode(x or "", add_special_tokens=False).ids, 0]
        own = [r for r in rows if r.doc_id == i]
        assert [r.piece for r in own] == list(range(-(-len(ids) // 512)))
        assert sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())


def test_plan_fills_gaps_exactly():
    steps = plan_sequences({6: 3, 4: 1, 3: 1, 1: 3, 2: 1}, 10)
    assert sum(n for n, _ in steps) == 3
    assert sorted(x for n, lengths in steps for x in lengths * n) == [1, 1, 1, 2, 3, 4, 6, 6, 6]


def test_languages_and_quality_on_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = "crc32(cast(doc_id as string)) % 5 = 0"
    found = identify_language(docs, learn_languages(docs.where(f"not {held}"))).join(docs.where(held).select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").selectExpr("doc_id", "quality as label")
    features = feature_table(docs)
    found = score_quality(features, learn_quality(features, labels.where(f"not {held}"))).join(labels.where(held), "doc_id").collect()
    assert sum((r.score >= 0.3) == (r.label == 1) for r in found) >= 0.9 * len(found)


def test_texts_without_letters_have_no_language(spark):
    known = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "de"), (4, "x", None)], "doc_id long, text string, lang string")
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "Hund und Katze")], "doc_id long, text string")
    assert [r.lang_pred for r in identify_language(rows, learn_languages(known)).orderBy("doc_id").collect()] == [UNKNOWN] * 3 + ["de"]


def test_languages_of_several_scripts_are_told_apart():
    """Made-up languages: random words over their own letters, far more letters than any one alphabet has."""
    draw = random.Random(5)
    letters = {"a": "abcdefghijklmnopqrstuvwxyz", "b": "бвгджзиклмнпрстуфхцчшщ", "c": [chr(0x4E00 + i) for i in range(300)], "d": [chr(0x6E00 + i) for i in range(300)]}
    text = lambda name, n: " ".join("".join(draw.choices(letters[name], k=4)) for _ in range(n))
    parser = CrossParser({name: [text(name, 100 + 100 * i)] for i, name in enumerate(letters)})
    names = list(letters) * 5
    assert parser.identify([text(name, 20) for name in names])[0] == names


def test_languages_are_learned_beyond_a_common_opening(spark):
    """Made-up German texts that all open with the same English notice."""
    notice = "this text may be copied and shared by all who keep this notice with it " * 6
    german = "der hund und die katze schlafen heute nicht weil sie hunger haben " * 40
    english = "the dog and the cat do not sleep today because they are hungry " * 40
    known = spark.createDataFrame([(i, *((notice + german, "de") if i % 2 else (english, "en"))) for i in range(40)], "doc_id long, text string, lang string")
    rows = spark.createDataFrame([(1, "die katze schlafen nicht weil sie hunger haben"), (2, "the cat and the dog are hungry today")], "doc_id long, text string")
    assert [r.lang_pred for r in identify_language(rows, learn_languages(known)).orderBy("doc_id").collect()] == ["de", "en"]


def test_hashes_do_not_depend_on_the_place():
    """One text of several megabytes, far beyond what is hashed at once, and one word longer than that."""
    text = np.frombuffer(b"same words " * 500_000 + b"x" * 3_000_000 + b" same words", np.uint8)
    starts, ends, first = word_bounds(text, np.array([0, len(text)]))
    found = word_hashes(text, starts, ends)
    assert first.tolist() == [0, 1_000_003] == [0, len(found)]
    assert len(np.unique(found[:1_000_000:2])) == 1 and len(np.unique(found)) == 3
    assert found[0] == found[-2] == word_hashes(text[:4], np.array([0]), np.array([4]))[0]


def test_portions_keep_all_rows():
    texts = ["a" * 3_000_000, None, "b" * 3_000_000, "", "c" * 9_000_000, "d"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(texts)], ["doc_id", "text"])
    parts = list(portions(iter([batch, batch.slice(3, 0)])))
    assert [x.column(0).to_pylist() for x in parts] == [[0, 1], [2, 3], [4], [5]]
    assert pa.Table.from_batches(parts).column("text").to_pylist() == texts


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    assert drop_recurring_strings(none).count() == 0
    assert drop_recurring_passages(none).count() == 0
    assert near_duplicate_groups(none).count() == 0
    assert pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    assert hashlib.sha256(b"").hexdigest() == drop_recurring_strings(docs.where("text is null")).first().kept_sha256


def test_tables_that_grow_with_the_documents_are_not_gathered_at_the_driver(spark):
    texts = ["one two three four five six seven"] * 2 + ["eight nine ten eleven twelve thirteen"]
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted((r["doc_id"], r["component_id"]) for r in found.collect()) == [(0, 0), (1, 0), (2, 2)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
