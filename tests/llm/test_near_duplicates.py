import os
import random
import re

from kestrel.llm import near_duplicates as nd


def brute_force(docs):
    """(doc_id, set size, smallest linked doc_id), comparing all pairs that share a shingle."""
    sets, owners = [], {}
    for at, (_, text) in enumerate(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
        for s in sets[-1]:
            owners.setdefault(s, []).append(at)
    group = [*range(len(docs))]

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for at, own in enumerate(sets):
        for other in {o for s in own for o in owners[s] if o < at}:
            if 100 * len(own & sets[other]) >= 75 * len(own | sets[other]):
                group[find(at)] = find(other)
    least = {}
    for at, (doc_id, _) in enumerate(docs):
        least[find(at)] = min(least.get(find(at), doc_id), doc_id)
    return sorted((d, len(sets[at]), least[find(at)]) for at, (d, _) in enumerate(docs))


def result(frame):
    return sorted(map(tuple, nd.near_duplicate_groups(frame).collect()))


def test_equals_brute_force_on_made_up_texts(spark, monkeypatch):
    monkeypatch.setattr(nd, "FREQUENT", 5)
    rng = random.Random(3)
    line = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    shared, docs = line(30), []
    for base in range(12):
        words = line(rng.choice([3, 5, 8, 40, 120]))
        for _ in range(rng.choice([1, 2, 30])):
            own = [rng.choice(["x", w]) if rng.random() < 0.02 else w for w in words]
            docs.append((len(docs), " ".join(own[: len(own) - rng.randrange(3)])))
    docs += [(len(docs) + i, " ".join(line(rng.randrange(60)) + shared)) for i in range(40)]
    n = len(docs)
    docs += [(n, None), (n + 1, ""), (n + 2, " \t\n"), (n + 3, "One"), (n + 4, "one "), (0, docs[0][1]), (n + 5, "a b c d e " * 40_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS set_id", "'x' AS tiles")
    assert result(frame) == brute_force(docs)


def test_empty_table(spark):
    assert result(spark.createDataFrame([], "doc_id long, text string")) == []


def test_python_gets_few_long_texts_at_once(spark, monkeypatch):
    monkeypatch.setattr(nd, "BATCH_ROWS", 7)
    count = nd._count_shingles

    def checked(batches):
        for batch in batches:
            assert batch.num_rows <= 7
            yield from count(iter([batch]))

    monkeypatch.setattr(nd, "_count_shingles", checked)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('made up text ', id div 2) AS text").coalesce(1)
    assert result(docs) == [(i, 1, i - i % 2) for i in range(40)]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_tables_equal_brute_force(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "sf0.01", "documents.parquet"))
    assert result(docs) == brute_force([(r.doc_id, r.text) for r in docs.collect()])
