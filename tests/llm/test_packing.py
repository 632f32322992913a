import os
import zlib

import numpy as np
import tokenizers

from kestrel.llm import packing as pk
from kestrel.llm.bpe import tokenizer_file

TOKENIZER = "byte_bpe_50k.json"


def check(pieces, docs, length):
    """Every id of every document lies in one piece, and sequences have neither gaps nor overlaps."""
    library = tokenizers.Tokenizer.from_file(tokenizer_file(TOKENIZER))
    want = sorted([*library.encode(text or "", add_special_tokens=False).ids, 0] for _, text in docs)
    by_start = sorted(pieces, key=lambda r: (r.sequence_id, r.offset))
    found, sizes = [], {}
    for r in by_start:
        if r.start == 0:
            found.append([])
        assert len(found[-1]) == r.start and sizes.get(r.sequence_id, 0) == r.offset
        found[-1] += np.frombuffer(r.ids, "<u4").tolist()
        assert len(r.ids) == 4 * r.length and len(found[-1]) <= r.doc_tokens
        sizes[r.sequence_id] = r.offset + r.length
    assert sorted(found) == want
    full, last = [sizes[s] for s in range(len(sizes) - 1)], sizes[len(sizes) - 1]
    assert set(full) <= {length} and last <= length


def test_curve_visits_every_cell_in_single_steps():
    for bits, dimensions in ((4, 2), (2, 4), (1, 3), (5, 1)):
        cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1).T
        keys = pk.hilbert_keys(cells, bits)
        assert sorted(keys) == [*range(len(cells))]
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_odd_rows_and_padding(spark):
    docs = [(i, f"text {i % 3} " * (i % 40)) for i in range(200)] + [(None, None), (1, ""), (1, "same"), (1, "same"), (2, "<|endoftext|>"), (3, "long text " * 90_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS start", "'x' AS row").repartition(6)
    pieces = pk.packed_pieces(frame, tokenizer_file(TOKENIZER), length=64)
    rows = pieces.collect()
    check(rows, docs, 64)
    last = max(r.sequence_id for r in rows)
    sequences = {r.sequence_id: r for r in pk.training_sequences(pieces, 64, pad_id=7).collect()}
    n = sequences[last].n_tokens
    assert all(len(s.ids) == 256 for i, s in sequences.items() if i != last)
    assert len(sequences[last].ids) == (4 * n if n.bit_count() == 1 else 256)
    assert set(np.frombuffer(sequences[last].ids, "<u4")[n:]) <= {7}
    assert pk.packed_pieces(frame.limit(0), tokenizer_file(TOKENIZER)).count() == 0


def test_neighbours_are_alike(spark):
    """Texts made up from four separate vocabularies, dealt in turn."""
    random = np.random.default_rng(2)
    docs = [(i, " ".join(f"{'abcd'[i % 4]}{n}" for n in random.integers(0, 50, 80))) for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    rows = sorted(pk.packed_pieces(frame, tokenizer_file(TOKENIZER)).where("start = 0").collect(), key=lambda r: (r.sequence_id, r.offset))
    kinds = np.array([r.doc_id % 4 for r in rows])
    assert (kinds[1:] == kinds[:-1]).mean() > 0.5


def test_documents(spark, tables):
    root = os.path.join(tables, "sf0.001")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    pieces = pk.packed_pieces(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file(TOKENIZER)).collect()
    check(pieces, docs, 1024)
    got = pk.document_sequences(spark, root).collect()
    assert sorted((r.doc_id, r.start, r.ids_crc32) for r in got) == sorted((r.doc_id, r.start, zlib.crc32(r.ids)) for r in pieces)
