import hashlib
import os
import random
import re

from kestrel.llm import contamination as co

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    wanted = {}
    for item_id, text in items:
        w = words(text)
        n = min(len(w), 13)
        for i in range(len(w) - n + 1 if w else 0):
            wanted.setdefault(tuple(w[i : i + n]), set()).add(str(item_id))
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in wanted}:
            for i in range(len(w) - n + 1):
                if ids := wanted.get(tuple(w[i : i + n])):
                    hit |= {*range(i, i + n)}
                    found |= ids
        sha = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), sha, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def test_equals_brute_force_on_made_up_texts(spark):
    rng = random.Random(7)
    line = lambda n, of="abcdefgh": " ".join(rng.choice(of) for _ in range(n))
    items = [(i, line(rng.choice([1, 3, 12, 13, 14, 40]), "abcdefghij" * 3 + "kl")) for i in range(1, 12)]
    items += [(12, "a a a a a a a a a a a a a a a a"), (13, ""), (14, None), (15, "Été ÉTÉ x-Y_z 42"), (12, "b b b b b b b b b b b b b b")]
    docs = [(i, line(rng.randrange(60))) for i in range(60)]
    for i in range(60, 100):
        text = rng.choice(items)[1] or ""
        cut = text.split()[rng.randrange(3) :]
        docs.append((i, f"{line(rng.randrange(200), 'mnopqrst')}, {' '.join(cut).upper()}! {line(9)} {' '.join(cut)}"))
    docs += [(100, None), (101, ""), (102, "?!"), (103, "a " * 300), (60, docs[60][1]), (None, items[11][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS words", "2 AS hash")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, co.benchmark_hits(frame, bench).collect()), key=str) == brute_force(docs, items)
    assert co.benchmark_hits(frame.limit(0), bench).count() == 0
    assert co.benchmark_hits(frame, bench.limit(0)).where("n_hit > 0 OR contaminated").count() == 0


def test_tables_equal_brute_force(spark, tables):
    root = os.path.join(tables, "sf0.01")
    read = lambda t: [tuple(r)[:2] for r in spark.read.parquet(f"{root}/{t}.parquet").collect()]
    got = sorted(map(tuple, co.document_contamination(spark, root).collect()), key=str)
    assert got == brute_force(read("documents"), read("benchmark"))
    assert any(r[5] for r in got)
