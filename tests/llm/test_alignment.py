import os
from collections import Counter

import numpy as np
import pytest

from kestrel.llm import alignment as al
from kestrel.llm.bpe import tokenizer_file

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = ["Hello, wörld!", "", None, "a", " ", "  two  spaces\n\tand a tab ", "日本語のテキスト 😀🏳️‍🌈", "<|endoftext|> stays <s> text </s>",
         "the bar ▁ is taken for a space", "0" * 3000, "word " * 500, "é́é ﬁne \x00\x7f", "unbelievably antidisestablishmentarian"]


def ends(tokens):
    return np.cumsum([*map(len, tokens)]).tolist()


def plain(texts):
    """Every pair of tokens compared, with one result per text."""
    pair = al.tokenizer_pair(*map(tokenizer_file, FILES))
    rows, counts = [], Counter()
    for text in texts:
        data = b" " + (text or "").encode()
        a, b = pair.a.encode_ordinary(data.decode()), pair.b.encode(text or "")
        b_bytes = [pair.b_bytes[i] for i in b]
        if not text or b"".join(b_bytes) != data:
            rows.append((0, 0, 0, "", []))
            continue
        a_ends, b_ends = ends(map(pair.a.decode_single_token_bytes, a)), ends(b_bytes)
        links = [(x, y) for x, e, f in zip(a, [0, *a_ends], a_ends) for y, g, h in zip(b, [0, *b_ends], b_ends) if e < h and g < f]
        cuts = sorted({*a_ends} & {*b_ends})
        groups = [
            ",".join(str(x) for x, e in zip(a, a_ends) if low < e <= high) + "|" + ",".join(str(y) for y, e in zip(b, b_ends) if low < e <= high)
            for low, high in zip([0, *cuts], cuts)
        ]
        rows.append((len(a), len(b), len(cuts), ";".join(groups), links))
        counts.update(links)
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(most.get(y, 0), n)
    return [(*r[:3], len(r[4]), r[3], sum(counts[p] for p in r[4]), sum(counts[p] == most[p[1]] for p in r[4])) for r in rows]


@pytest.mark.parametrize("room", [0, 20, 1 << 20])
def test_against_every_pair_of_tokens(spark, room):
    texts = [t if t is None else t[:600] for t in TEXTS] + TEXTS[:1] * 3
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long").repartition(3)
    got = al.aligned_documents(docs, *map(tokenizer_file, FILES), room=room)
    got = got.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "count_sum", "n_best").collect()
    assert sorted(map(tuple, got)) == sorted((i // 2, *row) for i, row in enumerate(plain(texts)))


def test_shared_cuts_with_long_stretches_apart():
    random = np.random.default_rng(3)
    for _ in range(300):
        end = int(random.integers(1, 400))
        a, b = (np.unique([*random.integers(1, end + 1, random.integers(0, end + 1)), end]) for _ in "ab")
        b = b[(b == end) | (b % random.integers(1, 9) > 0)]
        assert np.array_equal(al.shared_cuts(a, b, np.array([len(a) - 1])), np.isin(a, b))


def test_very_long_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "naïve words, " * 60_000)], "doc_id long, text string")
    row = al.aligned_documents(docs, *map(tokenizer_file, FILES)).first()
    assert row.n_groups > 60_000 and row.n_links == row.n_a + row.n_b - row.n_groups
    assert al.aligned_documents(docs.limit(0), *map(tokenizer_file, FILES)).count() == 0


def test_documents(spark, tables):
    root = os.path.join(tables, "sf0.001")
    got = al.document_alignments(spark, root).collect()
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    want = plain([r.text if r.text and len(r.text) < 3000 else None for r in docs])
    sizes = {r.doc_id: w[:4] for r, w in zip(docs, want) if w[0]}
    assert len(got) == len(docs) and len(sizes) > 50
    assert all((r.n_a, r.n_b, r.n_groups, r.n_links) == sizes[r.doc_id] for r in got if r.doc_id in sizes)
    assert all(len(r.groups_sha256) == (64 if r.n_a else 0) for r in got)
