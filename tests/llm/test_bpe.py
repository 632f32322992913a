import gc
import hashlib
import os
import random
import weakref

import pyarrow as pa
import pytest

from kestrel.llm import bpe, near_duplicates
from kestrel.llm.texts import held, in_slices

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(bpe.tokenizer_file("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(bpe.tokenizer_file("word_bpe_49k.json"))


def test_every_character_is_encoded_as_by_the_library(codec, library):
    texts = [f"a{chr(c)}B {chr(c)}1" for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x3100 or c % 97 == 0)]
    wrong = [t for t, e in zip(texts, library.encode_batch(texts, add_special_tokens=False)) if codec.encode(t) != e.ids]
    assert not wrong, (len(wrong), [hex(ord(t[1])) for t in wrong[:40]])


def test_long_and_special_texts(codec, library):
    rng = random.Random(5)
    texts = ["", " ", "x<|endoftext|>y <|startoftext|>", "<|endoftext", "DON'T we'll 'S", "ΟΣ İx é",
             "a" * 5000, "".join(rng.choice("thern") for _ in range(20_000)), "\U0001f600" * 300, "one\x1ctwo three\x85four"]
    for text in texts:
        assert codec.encode(text) == library.encode(text, add_special_tokens=False).ids, text[:30]


def test_lookahead_is_sufficient_for_random_merge_lists():
    rng = random.Random(1)
    for _ in range(300):
        width, merges = {0: 1, 1: 1, 2: 1}, []
        for new in range(3, 3 + rng.randint(1, 8)):
            a, b = rng.choice([*width]), rng.choice([*width])
            if width[a] + width[b] <= 8 and (a, b) not in {m[:2] for m in merges}:
                width[new] = width[a] + width[b]
                merges.append((a, b, new))
        codec = object.__new__(bpe.BytePairCodec)
        codec._merge = {a << 32 | b: r << 32 | j for r, (a, b, j) in enumerate(merges)}
        codec._width, codec.lookahead = width, bpe.sufficient_lookahead(merges, width)
        for _ in range(4):
            symbols = [rng.randrange(3) for _ in range(400)]
            assert [*codec.merge_stream(symbols)] == codec._merged(symbols[:])


def test_decode_restores_words(codec):
    text = "Größe l'été \U0001f600!"
    assert "".join(codec.decode(codec.encode(text))).split() == ["größe", "l", "'", "été", "\U0001f600!"]


def test_documents_match_the_library(spark, tables, library):
    docs = spark.read.parquet(os.path.join(tables, "sf0.001", "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for row in bpe.document_round_trips(spark, os.path.join(tables, "sf0.001")).collect():
        ids = library.encode(texts.pop(row.doc_id), add_special_tokens=False).ids
        assert row[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    assert not texts


def test_odd_rows(spark, codec):
    rows = [(1, None), (2, ""), (2, ""), (None, "Hello hello"), (3, " \n\t ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS ids", "1 AS n_tokens")
    got = bpe.encoded_texts(docs, bpe.tokenizer_file("word_bpe_49k.json")).collect()
    hello = codec.encode("hello")[0]
    assert sorted(map(str, got)) == sorted(map(str, [*(type(got[0])(doc_id=i, ids="", decoded="") for i in (1, 2, 2, 3)), type(got[0])(doc_id=None, ids=f"{hello} {hello}", decoded="hello</w> hello</w>")]))
    assert {r.n_tokens for r in bpe.round_trips(docs, bpe.tokenizer_file("word_bpe_49k.json")).collect()} == {0, 2}
    assert bpe.round_trips(docs.limit(0), bpe.tokenizer_file("word_bpe_49k.json")).count() == 0


def test_other_steps_free_the_tokenizer():
    """Python workers go on from one step to the next, so what they keep adds up."""
    texts = pa.RecordBatch.from_pydict({"text": ["one two three four five six"]})
    words = weakref.ref(held(bpe._remembered, bpe.tokenizer_file("word_bpe_49k.json")))
    assert words() is held(bpe._remembered, bpe.tokenizer_file("word_bpe_49k.json"))
    assert sum(b.num_rows for b in near_duplicates._count_shingles(iter([texts]))) <= 2
    gc.collect()
    assert words() is None


def test_texts_are_encoded_in_slices():
    batch = pa.RecordBatch.from_pydict({"text": [*"abcde"]})
    parts = [*in_slices(iter([batch, batch.slice(0, 0)]), 2)]
    assert [p.column("text").to_pylist() for p in parts] == [["a", "b"], ["c", "d"], ["e"]]
