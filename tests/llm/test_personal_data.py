"""All addresses and numbers in these texts are made up for the tests."""

import os
import random
import re

import pytest

from kestrel.llm import personal_data as pd


def plain(text):
    """The patterns as written, without shortcuts."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    spans += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and pd.luhn(digits(m))]
    return spans + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


def test_patterns_without_shortcuts_find_the_same():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choice("ab@@..--++%_ 01234(5)é") for _ in range(rng.randrange(40)))
        assert pd.pattern_spans(text) == plain(text), text
    assert pd.pattern_spans("4539 5787 6362 1486 and 4539578763621487") == [(2, 0, 19)]
    assert pd.pattern_spans("a" * 300_000 + "1" * 300_000) == []


def test_long_runs_of_zeros_and_long_words():
    zeros = "0" * 5000
    assert pd.pattern_spans(f"{zeros}.1.1.{zeros}7") == [(1, 0, 10_006)]
    assert pd.pattern_spans(f"{zeros}256.1.1.1") == []
    assert [*pd.zones("to " + "a" * 90 + "1 b", [])] == [(3, 94)]


@pytest.fixture(scope="module")
def weights(spark, tables):
    return pd.train_field(spark.read.parquet(os.path.join(tables, "sf0.01", "documents.parquet")))


def test_the_field_adds_national_phone_numbers_only(weights):
    find = lambda text: [(pd.KINDS[k], text[a:b]) for k, a, b in pd.all_spans(text, weights)[1]]
    assert find("call (743) 555-3824 today") == [("phone", "(743) 555-3824")]
    assert find("write to ann@example.com now") == [("email", "ann@example.com")]
    for clean in ("in 1984 there were 40418 of them", "version 3.10.2 costs 12.50", "no numbers", "a@b", "id 94974608795"):
        assert find(clean) == [], clean


def test_long_lists_of_numbers_are_found_whole(weights):
    for line in ("{}. (743) 555-{}", "({1}) 743-555-{1}"):
        rows = [line.format(i, 3800 + i) for i in range(1, 400)]
        alone = [row[a:b] for row in rows for _, a, b in pd.all_spans(row, weights)[1]]
        text = "\n".join(rows)
        assert [text[a:b] for _, a, b in pd.all_spans(text, weights)[1]] == alone, line
    assert pd.masked(text := "\n".join(f"{i}. (743) 555-{3800 + i}" for i in range(1, 400)), pd.all_spans(text, weights)[1]).count("[phone]") == 399


def test_best_spans_are_optimal(weights):
    """Compare the dynamic program with trying every set of spans."""
    text = "x 743 555-3824 (12) 1.2"
    zone = next(pd.candidates(text, 2, 19))
    rng = pd.np.random.default_rng(4)
    for _ in range(20):
        w = rng.normal(0, 1.5, weights.shape)
        gains = (zone.features @ w - pd.MARGIN).max(axis=1)

        def best(at):
            return max([0.0, *(gains[i] + best(b) for i, (a, b) in enumerate(zone.spans) if a >= at and gains[i] > 0)])

        value = dict(zip(zone.places, gains))
        assert abs(sum(value[a, b] for _, a, b in pd.best_spans(zone, w)) - best(0)) < 1e-9


def test_odd_rows(spark, weights):
    rows = [(1, None), (2, ""), (3, "é +1 (988) 555-2485."), (3, "é +1 (988) 555-2485."), (4, "12 34 " * 30_000), (None, "1.2.3.4")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS spans", "1 AS base")
    got = {r.doc_id: r for r in pd.find_personal_data(docs, weights).collect()}
    assert len(got) == 5 and not got[1].spans and not got[2].spans and got[1].masked == ""
    assert got[3].masked == "é [phone]." and [tuple(s) for s in got[3].base] == [("phone", 2, 19)]
    assert got[None].masked == "[ip]"
    assert pd.find_personal_data(docs.limit(0), pd.train_field(docs.limit(0))).count() == 0


def test_documents(spark, tables):
    root = os.path.join(tables, "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = pd.document_personal_data(spark, root).collect()
    assert len(found) == len(texts)
    for r in found:
        base = [f"{pd.KINDS[k]}:{a}:{b}" for k, a, b in plain(texts[r.doc_id])]
        assert set(base) <= set(r.spans.split(",")) and r.n_email + r.n_ip + r.n_card + r.n_phone == len(base)
        assert r.base_sha256 == pd_sha(",".join(base))


def pd_sha(text):
    import hashlib

    return hashlib.sha256(text.encode()).hexdigest()
