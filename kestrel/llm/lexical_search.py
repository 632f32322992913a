"""Exact ranked search by words, with the Best Position Algorithm.

Documents are reduced once to the counts of the words that the queries use. A block of documents
then has one list per word, by falling impact on the score. A query reads its lists from the top.
Each new document is looked up in all of them at once, which gives its score and also tells where
it stands in every list. A list's best position is the end of its unbroken run of places known in
this way, and no unseen document can score more than the values behind the best positions add up
to. Reading stops when that sum is strictly below the k-th best score, so ties are never cut off.

Scores are sums of whole numbers, with corpus statistics taken over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.texts import pieces, texts_of
from kestrel.runtime import pinned
from kestrel.sources.tables import read_table

#: Documents searched together; a query keeps a few numbers for each.
BLOCK_DOCUMENTS = 1 << 15
#: Bytes of query texts answered together; more queries take further passes over the documents.
QUERY_BYTES = 1 << 24
#: A-Z in lower case, letters, digits and all other than ASCII as they are, the rest blank.
_FOLDED = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in UTF-8, piece by piece."""
    for piece in pieces((text or "").encode().translate(_FOLDED)):
        yield piece.split()


class ImpactLists:
    """One list per term over a block of documents, by falling impact, with access by document."""

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_documents: int, n_terms: int) -> None:
        order = np.lexsort((documents, terms))
        self.documents, self.impacts, terms = documents[order], impacts[order], terms[order]
        self.bounds = np.searchsorted(terms, np.arange(n_terms + 1))
        self.ranked = np.lexsort((-self.impacts, terms))
        self.places = np.empty(len(order), np.int64)
        self.places[self.ranked] = np.arange(len(order))
        self.n_documents = n_documents
        #: documents that searches have looked up so far
        self.looked_up = 0

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above 0, and these scores; ties go to the smaller number."""
        lists = [(int(a), int(b), int(r)) for a, b, r in zip(self.bounds[terms], self.bounds[terms + 1], repeats) if a < b]
        scores, known = np.zeros(self.n_documents, np.int64), np.zeros(self.n_documents, bool)
        seen = [np.zeros(b - a + 1, bool) for a, b, _ in lists]
        best = [0] * len(lists)
        depth, step = 0, 2 * k
        while True:
            read = [self.documents[self.ranked[min(a + depth, b) : min(a + depth + step, b)]] for a, b, _ in lists]
            new = np.unique(np.concatenate([np.zeros(0, np.int64), *read]))
            new = new[~known[new]]
            known[new] = True
            self.looked_up += len(new)
            ceiling = 0
            for i, (a, b, r) in enumerate(lists):
                at = a + np.searchsorted(self.documents[a:b], new)
                held = self.documents[np.minimum(at, b - 1)] == new
                at = at[held & (at < b)]
                scores[self.documents[at]] += r * self.impacts[at]
                seen[i][self.places[at] - a] = True
                best[i] += int(np.argmin(seen[i][best[i] :]))
                if a + best[i] < b:
                    ceiling += r * int(self.impacts[self.ranked[a + best[i]]])
            found = np.flatnonzero(known)
            least = np.partition(scores[found], -k)[-k] if len(found) >= k else 0
            if ceiling == 0 or ceiling < least:
                found = found[scores[found] > 0]
                found = found[np.lexsort((found, -scores[found]))[:k]]
                return found, scores[found]
            depth, step = depth + step, 2 * step


def _term_counts(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per document its id, number of words ``n``, and packed numbers and counts of the terms in ``number``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n, held = 0, []
                for part in words(text.as_py()):
                    n += len(part)
                    held.append(np.array([number[w] for w in part if w in number], np.uint32))
                terms, times = np.unique(np.concatenate(held), return_counts=True)
                rows.append((n, terms.tobytes(), times.astype("<u4").tobytes()))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "terms", "times"])

    return texts_of(docs).mapInArrow(count, f"doc_id {kind}, n long, terms binary, times binary")


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All packed numbers of a column, and the row that each comes from."""
    rows = [np.frombuffer(v, "<u4") for v in column.to_pylist()]
    return np.concatenate([np.zeros(0, np.uint32), *rows]).astype(np.int64), np.repeat(np.arange(len(rows)), [*map(len, rows)])


def term_weights(counted: DataFrame, n_terms: int) -> tuple[np.ndarray, int, int]:
    """Each term's weight, the number of documents that hold a word, and the number of all words."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column("terms"))[0], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    size = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    found = counted.select("terms").mapInArrow(frequencies, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(n_terms, np.int64)
    df[found["term"].to_numpy()] = found["df"].to_numpy()
    weights = [math.floor(1000 * math.log((2 * size.documents + 2) / (2 * int(d) + 1))) for d in df]
    return np.array(weights, np.int64), size.documents, size.words


def _search(docs: DataFrame, items: list[tuple[object, str]], item_type: pa.DataType, columns: str, k: int) -> DataFrame:
    """The ``k`` best documents of each item within every block of documents."""
    number: dict[bytes, int] = {}
    asked = []
    for _, text in items:
        terms = [number.setdefault(w, len(number)) for part in words(text) for w in part]
        asked.append(np.unique(np.array(terms, np.int64), return_counts=True))
    query = docs.sparkSession.sparkContext.broadcast((number, asked, [i for i, _ in items]))
    counted = pinned(_term_counts(docs, number), "term-counts")
    weights, n_documents, n_words = term_weights(counted, len(number))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, asked, ids = query.value
        for block in _blocks(batches):
            # documents are numbered by id, which settles ties
            block = block.take(pc.sort_indices(block.column("doc_id"), null_placement="at_start"))
            terms, rows = _unpacked(block.column("terms"))
            times, _ = _unpacked(block.column("times"))
            length = 25 + 75 * block.column("n").to_numpy()[rows] * n_documents // max(n_words, 1)
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length))
            lists = ImpactLists(rows, terms, impacts, block.num_rows, len(weights))
            of_item, documents, scores = [], [], []
            for item, (own, repeats) in enumerate(asked):
                found, score = lists.best(own, repeats, k)
                of_item.append(np.full(len(found), item))
                documents.append(found)
                scores.append(score)
            item, document, score = (np.concatenate([np.zeros(0, np.int64), *c]) for c in (of_item, documents, scores))
            found = [pa.array(ids, item_type).take(pa.array(item)), block.column("doc_id").take(pa.array(document)), pa.array(score)]
            yield pa.RecordBatch.from_arrays(found, ["item_id", "doc_id", "score"])

    return counted.mapInArrow(rank, columns)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BLOCK_DOCUMENTS``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_DOCUMENTS:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` that score highest for each row of ``items`` (``item_id``, ``text``).

    Columns: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Only scores above 0 count, and equal ones go
    by ascending ``doc_id``, null first. A null text has no words. An ``item_id`` that repeats is answered once, for
    the least of its texts; a repeated document can take several ranks. Without documents or items there are no rows.
    """
    items = items.groupBy("item_id").agg(F.min("text").alias("text")).where("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")).first()["size"]
    parts = max(1, -(-size // QUERY_BYTES))
    types = {c: f.schema[c].dataType.simpleString() for f, c in ((items, "item_id"), (docs, "doc_id"))}
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()
        columns = f"item_id {types['item_id']}, doc_id {types['doc_id']}, score long"
        best = _search(docs, [*zip(own["item_id"].to_pylist(), own["text"].to_pylist())], own["item_id"].type, columns, k)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
