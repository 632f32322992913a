"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut a text into tokens that cover its bytes without a gap. Offsets where a token
of each ends are shared cuts, and the tokens between two of them form a group. Cuts are found by
divide and conquer: from the middle of an interval, bisection in one tokenizer's ends and the
other's in turn leads to the next common end, and both halves are searched in the same way. An
interval without a common end is a group. All intervals of many texts take each step at once.

Two tokens are linked when their bytes overlap. How often each pair of ids is linked in the whole
corpus tells which token stands for which: those counts are added up by Spark, the most frequent
ones are sent to every task, and the others are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.bpe import tokenizer_file
from kestrel.llm.byte_level import byte_level_encoder
from kestrel.llm.texts import texts_of
from kestrel.runtime import pinned
from kestrel.sources.tables import read_table

#: Texts are aligned together until they have this many bytes.
ALIGNED_BYTES = 1 << 19
#: Most frequent pairs whose counts every task holds, 17 bytes each.
PAIRS_IN_MEMORY = 1 << 20


class TokenizerPair:
    """A byte-level BPE vocabulary (A) beside a SentencePiece model with byte fallback (B)."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.a = byte_level_encoder(byte_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        size = self.b.get_piece_size()
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
        self.b_widths = np.array([*map(len, self.b_bytes)], np.int64)
        self.a_widths = np.zeros(self.a.n_vocab, np.int64)
        for token in self.a.token_byte_values():
            self.a_widths[self.a.encode_single_token(token)] = len(token)
        #: a pair of ids is one number: A's id times this, plus B's id
        self.b_size = size
        self.pair_type = "<u4" if self.a.n_vocab * size < 1 << 32 else "<u8"
        # an id as it stands in the text form of a group, inside its list and at the list's end
        self.a_forms = np.array([[f"{i}{end}" for i in range(self.a.n_vocab)] for end in ",|"], object)
        self.b_forms = np.array([[f"{i}{end}" for i in range(size)] for end in ",;"], object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and B for the text behind a space, or none if B's tokens don't spell it."""
        if text:
            b = self.b.encode(text, num_threads=1)
            if b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode():
                return self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)


@lru_cache(maxsize=2)
def tokenizer_pair(byte_path: str, piece_path: str) -> TokenizerPair:
    return TokenizerPair(byte_path, piece_path)


def shared_cuts(a: np.ndarray, b: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Which of the ascending ends ``a`` also lie in ``b``.

    ``sections`` holds places in ``a``, ascending, of ends known to be common, the last one included;
    the search starts with the intervals between them.
    """
    common = np.zeros(len(a), bool)
    common[sections] = True
    low, high = np.concatenate([[0], sections[:-1] + 1]), sections.copy()
    while (wide := low < high).any():
        low, high = low[wide], high[wide]
        middle = (low + high) // 2
        at = middle.copy()
        open_ = np.arange(len(at))
        while len(open_):
            end = a[at[open_]]
            other = b[np.searchsorted(b, end)]
            missed = other != end
            open_, other = open_[missed], other[missed]
            at[open_] = np.searchsorted(a, other)
            open_ = open_[at[open_] < high[open_]]
        found = at < high
        common[at[found]] = True
        low, high = np.concatenate([low, at[found] + 1]), np.concatenate([middle, high[found]])
    return common


def align_block(pair: TokenizerPair, encoded: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, int, int, str, bytes, bytes]]:
    """Per text, given its ids: tokens of A and of B, groups, links, the groups as text
    (``a1,a2|b1;a3|b2,b3``), and its distinct linked pairs with the number of times each is linked."""
    a, b = (np.concatenate(ids) for ids in zip(*encoded))
    n_a, n_b = (np.array([*map(len, ids)], np.int64) for ids in zip(*encoded))
    a_ends, b_ends = np.cumsum(pair.a_widths[a]), np.cumsum(pair.b_widths[b])
    a_cut = shared_cuts(a_ends, b_ends, np.cumsum(n_a)[n_a > 0] - 1)
    b_cut = np.zeros(len(b), bool)
    b_cut[np.searchsorted(b_ends, a_ends[a_cut])] = True

    # A's tokens of a group stand before B's, after all tokens of earlier groups
    a_through, b_through = (np.concatenate([[0], np.flatnonzero(cut) + 1]) for cut in (a_cut, b_cut))
    forms = np.empty(len(a) + len(b), object)
    forms[np.arange(len(a)) + b_through[np.cumsum(a_cut) - a_cut]] = pair.a_forms[a_cut.astype(int), a]
    forms[np.arange(len(b)) + a_through[np.cumsum(b_cut) - b_cut + 1]] = pair.b_forms[b_cut.astype(int), b]

    # the ends of both cut the text into stretches, each covered by one token of A and one of B
    a_of_b, b_of_a = np.searchsorted(a_ends, b_ends), np.searchsorted(b_ends, a_ends[~a_cut])
    linked = np.concatenate([a[a_of_b] * pair.b_size + b, a[~a_cut] * pair.b_size + b[b_of_a]])
    texts = np.arange(len(encoded))
    of_text = np.concatenate([np.repeat(texts, n_b), np.repeat(texts, n_a)[~a_cut]])
    every = pair.b_size * pair.a.n_vocab
    distinct, times = np.unique(of_text * every + linked, return_counts=True)
    bounds = np.searchsorted(distinct, np.arange(len(encoded) + 1) * every)
    pairs, times = (distinct % every).astype(pair.pair_type), times.astype("<u4")
    groups = np.bincount(np.repeat(texts, n_a)[a_cut], minlength=len(encoded))
    ends = np.cumsum(n_a + n_b)
    for i, (first, last) in enumerate(zip(bounds, bounds[1:])):
        text = "".join(forms[ends[i] - n_a[i] - n_b[i] : ends[i]].tolist())[:-1]
        yield int(n_a[i]), int(n_b[i]), int(groups[i]), int(n_a[i] + n_b[i] - groups[i]), text, pairs[first:last].tobytes(), times[first:last].tobytes()


def align_texts(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, form: Callable[[str], str] = str) -> DataFrame:
    """Align the tokens of every text of ``docs``.

    Columns: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (``form`` of the groups
    as text), ``pairs`` and ``times`` (distinct linked pairs of ids and how often each is linked, as
    packed numbers). A text that is null or empty, or that the second tokenizer changes, has no
    tokens: numbers are 0 and ``groups`` is empty. Repeated rows each get their own result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    types = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_tokenizer, piece_tokenizer)
        for batch in batches:
            first, held, size = 0, [], 0
            for row, text in enumerate(batch.column("text"), 1):
                held.append(pair.encode(text.as_py()))
                size += len(text.as_py())
                if size < ALIGNED_BYTES and row < batch.num_rows:
                    continue
                found = [(*r[:4], r[4] and form(r[4]), *r[5:]) for r in align_block(pair, held)]
                columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(held)), *columns], ["doc_id", *names])
                first, held, size = row, [], 0

    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"
    return texts_of(docs).mapInArrow(align, schema)


def _joined(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All packed numbers of a column in one array, and where each row's begin and the last one's end."""
    rows = [np.frombuffer(v, kind) for v in column.to_pylist()]
    return np.concatenate([np.zeros(0, kind), *rows]), np.cumsum([0, *map(len, rows)])


def link_counts(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """How often each pair is linked in all texts: ``pair``, ``n`` and ``best``, whether no other token of A
    is linked with this token of B more often."""
    kind = pair.pair_type

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, _ = _joined(batch.column("pairs"), kind)
            distinct, at = np.unique(pairs, return_inverse=True)
            # sums of 32-bit numbers stay exact in floating point
            n = np.bincount(at, _joined(batch.column("times"), "<u4")[0], len(distinct))
            yield pa.RecordBatch.from_arrays([pa.array(distinct.astype(np.int64)), pa.array(n.astype(np.int64))], ["pair", "n"])

    counts = aligned.select("pairs", "times").mapInArrow(add_up, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # a token of B meets at most A's whole vocabulary here
    same_b = Window.partitionBy(F.col("pair") % pair.b_size)
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_b))


def frequent_links(counts: DataFrame, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs, counts and best marks of the most frequent links, as many whole levels of frequency as fit in ``room``."""
    level = F.floor(8 * F.log2("n"))
    sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    fits = np.cumsum([r["count"] for r in sizes]) <= room
    least = min((r.level for r, ok in zip(sizes, fits) if ok), default=None)
    held = counts.where(F.lit(False) if least is None else level >= least).toArrow()
    pairs, n, best = (held[c].to_numpy() for c in ("pair", "n", "best"))
    order = np.argsort(pairs)
    return pairs[order], n[order], best[order].astype(np.int64)


def link_strengths(aligned: DataFrame, counts: DataFrame, pair: TokenizerPair, room: int = PAIRS_IN_MEMORY) -> DataFrame:
    """Add ``count_sum`` (counts of a text's links, added up) and ``n_best`` (its links marked best).

    ``aligned`` and ``counts`` are stored tables, ``aligned`` with a unique ``row``. Counts of frequent
    links are looked up in memory, at most ``room`` of them; the others are joined, and as
    none of them is frequent, no key of that join is hot.
    """
    kind = pair.pair_type
    held = aligned.sparkSession.sparkContext.broadcast(frequent_links(counts, room))

    def look_up(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        known, n, best = held.value
        (pairs, bounds), (times, _) = _joined(batch.column("pairs"), kind), _joined(batch.column("times"), "<u4")
        at = np.minimum(np.searchsorted(known, pairs.astype(np.int64)), max(len(known) - 1, 0))
        hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
        return pairs, times.astype(np.int64), bounds, hit, at

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, n, best = held.value
        for batch in batches:
            _, times, bounds, hit, at = look_up(batch)
            sums = []
            for values in (n, best):
                total = np.zeros(len(times) + 1, np.int64)
                total[1:][hit] = times[hit] * values[at[hit]]
                total = np.cumsum(total)
                sums.append(pa.array(total[bounds[1:]] - total[bounds[:-1]]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *sums], [*kept, "held_sum", "held_best"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times, bounds, hit, _ = look_up(batch)
            rows = np.repeat(batch.column("row").to_numpy(), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([pa.array(c[~hit]) for c in (rows, pairs.astype(np.int64), times)], ["row", "pair", "times"])

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    main = aligned.mapInArrow(frequent, f"{schema}, held_sum long, held_best long")
    others = aligned.select("row", "pairs", "times").mapInArrow(rare, "row long, pair long, times long").join(counts, "pair")
    others = others.groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("best"))
    both = main.join(others, "row", "left")
    totals = {"count_sum": F.col("held_sum") + F.coalesce("sum", F.lit(0)), "n_best": F.col("held_best") + F.coalesce("best", F.lit(0))}
    return both.withColumns(totals).drop("row", "held_sum", "held_best", "sum", "best")


def aligned_documents(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, form: Callable[[str], str] = str, room: int = PAIRS_IN_MEMORY) -> DataFrame:
    """The columns of ``align_texts`` but for the packed ones, with those of ``link_strengths``."""
    pair = tokenizer_pair(byte_tokenizer, piece_tokenizer)
    aligned = pinned(align_texts(docs, byte_tokenizer, piece_tokenizer, form).withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    return link_strengths(aligned, pinned(link_counts(aligned, pair), "link-counts"), pair, room)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Align the byte-level and the SentencePiece tokens of all documents; groups as SHA-256 digests."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found = aligned_documents(read_table(spark, root, "documents"), *files, _digest)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return found.select(*columns, F.col("groups").alias("groups_sha256"))
