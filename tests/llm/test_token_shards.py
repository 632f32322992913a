import os
import zlib

import numpy as np
import tokenizers

from kestrel.llm import token_shards as ts
from kestrel.llm.bpe import tokenizer_file

TOKENIZER = "word_bpe_49k.json"


def expected(docs):
    library = tokenizers.Tokenizer.from_file(tokenizer_file(TOKENIZER))
    out, start = [], 0
    for doc_id, text in sorted(docs, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [ts.END_ID]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return sorted(out, key=str)


def test_perfect_hash_numbers_every_key_once():
    for n in (0, 1, 2, 5000):
        keys = ts.key_hashes([*range(-n // 2, n - n // 2 - 1), None][: n])
        table = ts.PerfectHash.build(keys)
        assert sorted(table.number(keys)) == [*range(len(keys))]
        assert len(table.words) <= n // 14 + 30


def test_keyed_access(spark, tmp_path):
    rows = [(i, f"Word {i} <|endoftext|> é" * (i % 5)) for i in range(-50, 300, 3)] + [(None, "none"), (1000, None), (1001, ""), (7, "x"), (7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS start", "'p' AS path")
    shards = ts.write_shards(docs, str(tmp_path / "ids"), tokenizer_file(TOKENIZER))
    got = ts.read_documents(docs, shards).selectExpr("doc_id", "start", "n_tokens", "crc32(ids)").collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)
    foreign = spark.createDataFrame([(8,), (9999,), (-99,), (4,)], "doc_id long")
    assert [r.doc_id for r in ts.read_documents(foreign, shards).collect()] == [4]


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ts.read_documents(docs, ts.write_shards(docs, str(tmp_path), tokenizer_file(TOKENIZER))).count() == 0


def test_documents(spark, tables):
    root = os.path.join(tables, "sf0.001")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert sorted(map(tuple, ts.document_token_ids(spark, root).collect()), key=str) == expected(docs)
