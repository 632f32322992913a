"""Near duplicates: an exact Jaccard join of word 5-gram sets, as groups of linked documents.

Texts with equal sets are one node. Two sets of similarity 0.75 or more share one of the
first quarter of their shingles in any common order, so sets meet in one tile per such
shingle; frequent shingles come last in that order, which keeps tiles small. Within a tile
only sets of compatible sizes meet, and only if enough shingles follow the tile's own in both:
two short texts around one common passage don't. Then bit signatures bound their overlap from
above, and sorted-array intersection decides what is left.

First each set is compared with the set that leads most of its tiles. That links nearly all
members of a large group at once. Those left over try one more set per tile, and then only
sets of different groups are still compared, so a group of any size never turns into all its
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.texts import mix, release, texts_of, word_hashes
from kestrel.runtime import arrow_batches, pinned
from kestrel.sources.tables import read_table

SHINGLE = 5
#: Signature bits of sets of up to half as many elements; each doubling of the size doubles them.
SIGNATURE_BITS = 512
#: A shingle in this many texts moves behind the others in the common order ...
FREQUENT = 8
#: ... if it is among this many most frequent ones (8 MB to broadcast). The order decides
#: only how many sets meet, never which links are found.
MOST_FREQUENT = 1_000_000
#: Texts to compare exactly are picked by a broadcast of up to this many ids (about 50 MB), else by a shuffle join.
BROADCAST_ROWS = 1_000_000
#: Shingles with hashes below this are counted in full, of the others only those that a task meets
#: again. Tiles are the smallest quarter of a text's hashes, or somewhat more if some are frequent.
COUNTED_BELOW = np.uint64(2 * (1 << 64) // 5)
#: Texts, or pairs of their shingle sets, that a Python worker gets at once: a few MB.
BATCH_ROWS = 1000
#: Shingles that a task counts at once.
COUNTED_AT_ONCE = 2_000_000


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``SHINGLE`` words; of all words if there are fewer."""
    words = word_hashes(text)
    size = min(SHINGLE, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    h = np.full(n, size, np.uint64)
    for k in range(size):
        h = mix(h ^ words[k : k + n])
    h.sort()
    return h[np.concatenate([[True], h[1:] != h[:-1]])]


def needed_overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest intersection with which sets of sizes a and b have 100 * shared >= 75 * union."""
    return -(-3 * (a + b) // 7)


def room_for_overlap(a: str, b: str) -> Column:
    """Whether sets ``a`` and ``b`` (structs with ``n``, ``room``) can be similar if the tile's shingle
    is their first common one, so that all they share is among the last ``room`` of each."""
    return 7 * F.least(f"{a}.room", f"{b}.room") >= 3 * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a task each shingle occurs that may become a tile."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate(held)
        held.clear()
        found, n = np.unique(found, return_counts=True)
        keep = (n > 1) | (found < COUNTED_BELOW)
        return pa.RecordBatch.from_arrays([pa.array(found[keep].view(np.int64)), pa.array(n[keep])], ["shingle", "n"])

    release()
    held, size = [], 0
    for batch in batches:
        for text in batch.column("text"):
            held.append(shingles(text.as_py()))
            size += len(held[-1])
            if size > COUNTED_AT_ONCE:
                yield counted(held)
                size = 0
    if held:
        yield counted(held)


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """The most frequent shingles of all texts, sorted: at most ``MOST_FREQUENT``."""
    counts = texts.select("text").mapInArrow(_count_shingles, "shingle long, n long")
    top = pinned(counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT), "frequent-shingles")
    found = top.orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).select("shingle").toPandas()
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def _signature(found: np.ndarray) -> bytes:
    width = max(SIGNATURE_BITS, 1 << (2 * len(found) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[found % np.uint64(width)] = True
    return np.packbits(bits).tobytes()


def shingle_sets(texts: DataFrame) -> DataFrame:
    """Per text: ``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets, null for an empty one),
    ``signature`` and ``tiles``, the shingles under which it meets similar sets."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent_shingles(texts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        frequent = shared.value
        for batch in batches:
            sizes, ids, signatures, tiles = [], [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                sizes.append(n := len(found))
                ids.append(xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if n else None)
                signatures.append(_signature(found) if n else None)
                at = np.searchsorted(frequent, found)
                late = frequent[np.minimum(at, len(frequent) - 1)] == found if len(frequent) else np.zeros(n, bool)
                first = n - -(-3 * n // 4) + 1 if n else 0
                tiles.append(np.concatenate([found[~late], found[late]])[:first].view(np.int64))
            bounds = np.cumsum([0, *map(len, tiles)])
            values = np.concatenate(tiles) if tiles else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                    pa.array(signatures, pa.binary()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values)),
                ],
                ["doc_id", "n_shingles", "set_id", "signature", "tiles"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(describe, f"doc_id {kind}, n_shingles long, set_id long, signature binary, tiles array<long>")


def _folded(signatures: list[bytes], width: int) -> np.ndarray:
    """Signatures of one width as rows of 64-bit words, folded to ``width`` bytes."""
    words = np.frombuffer(b"".join(signatures), np.uint64).reshape(len(signatures), -1, width // 8)
    return np.bitwise_or.reduce(words, axis=1)


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures leave room for enough shared shingles: an element whose bit the
    other signature lacks is certainly not shared."""
    for batch in batches:
        n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
        of_a, of_b = (batch.column(c).to_pylist() for c in ("signature_a", "signature_b"))
        bands: dict[tuple[int, int], list[int]] = {}
        for i, widths in enumerate(zip(map(len, of_a), map(len, of_b))):
            bands.setdefault(widths, []).append(i)
        keep = np.zeros(batch.num_rows, bool)
        for widths, rows in bands.items():
            a, b = (_folded([of[i] for i in rows], min(widths)) for of in (of_a, of_b))
            only_a, only_b = (np.bitwise_count(x & ~y).sum(axis=1).astype(np.int64) for x, y in ((a, b), (b, a)))
            keep[rows] = np.minimum(n_a[rows] - only_a, n_b[rows] - only_b) >= needed_overlap(n_a[rows], n_b[rows])
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that are similar indeed, by intersecting their sorted shingles."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            keep.append(bool((b[at] == a).sum() >= needed_overlap(len(a), len(b))))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _with_both(pairs: DataFrame, values: DataFrame, names: list[str]) -> DataFrame:
    """Attach the ``names`` columns of ``values`` (by ``set_id``) to both sides of ``pairs``."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("set_id").alias(side), *[F.col(n).alias(f"{n}_{side}") for n in names]), side)
    return pairs


def similar_pairs(pairs: DataFrame, sets: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs (``a`` < ``b``) of set ids that are similar enough, as a stored table."""
    sized = _with_both(pairs, sets.withColumnRenamed("n_shingles", "n"), ["n", "signature"])
    possible = pinned(sized.select("a", "b", "n_a", "n_b", "signature_a", "signature_b").mapInArrow(_possible, "a long, b long"), "possible-pairs")
    needed = possible.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(members, "set_id")
    needed = pinned(needed.select("set_id", F.col("doc_id").alias("member")), "compared-sets")
    if needed.count() <= BROADCAST_ROWS:
        needed = F.broadcast(needed)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py()) for t in batch.column("text")]
            # a repeated doc_id may belong to another text
            ids = [xxhash.xxh3_64_intdigest(x.tobytes()) - (1 << 63) if len(x) else None for x in found]
            keep = pa.array([i == s for i, s in zip(ids, batch.column("set_id").to_pylist())], pa.bool_())
            columns = [batch.column("set_id"), pa.array([x.tobytes() for x in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "shingles"]).filter(keep)

    compared = texts.join(needed, F.col("doc_id").eqNullSafe(F.col("member"))).select("set_id", "text")
    arrays = pinned(compared.mapInArrow(resolve, "set_id long, shingles binary").dropDuplicates(["set_id"]), "compared-shingles")
    both = _with_both(possible, arrays, ["shingles"])
    return pinned(both.select("a", "b", "shingles_a", "shingles_b").mapInArrow(_similar, "a long, b long"), "similar-pairs")


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for the nodes of ``links`` (``a``, ``b``), where the root is the group's
    smallest node and has no row itself.

    Each round hangs a node's neighbours on its smallest one, first the larger neighbours,
    then the smaller. A hub's minimum is aggregated before the shuffle, and rounds are stored,
    so the plan doesn't grow and lost executors cost little.
    """

    def hang(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least, "a")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = pinned(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        larger = hang(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        smaller = hang(larger)
        smaller = smaller.select("a", F.col("least").alias("b")).union(smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = pinned(smaller.distinct(), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their sets of word 5-grams (white space separates words, A-Z
    count as a-z; a shorter text is one shingle) have a Jaccard similarity of 0.75 or more;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts without words, null
    ones included, are linked with nothing. Repeated rows are copies of each other. A null
    ``doc_id`` is never the smallest unless the group has no other.
    """
    with arrow_batches(docs.sparkSession, BATCH_ROWS):
        return _groups(texts_of(docs))


def _groups(texts: DataFrame) -> DataFrame:
    """``near_duplicate_groups`` of texts without nulls."""
    sets = pinned(shingle_sets(texts), "shingle-sets")
    members = pinned(sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "set-members")
    known = sets.where("set_id IS NOT NULL")
    nodes = known.select("set_id", "n_shingles", "signature").dropDuplicates(["set_id"])
    rows = known.select("set_id", "n_shingles", "tiles").dropDuplicates(["set_id"]).select("set_id", "n_shingles", F.posexplode("tiles").alias("at", "tile"))
    rows = rows.select("tile", "set_id", (F.col("n_shingles") - F.col("at")).cast("int").alias("room"))
    tiles = pinned(_shared_tiles(rows), "tiles")

    links = similar_pairs(_partners(tiles), nodes, texts, members)
    left = _unsettled(tiles, nodes, links)
    chosen = left.groupBy("tile").agg(F.max_by("x", F.xxhash64("x.set_id", "tile")).alias("leader"))
    tried = left.join(chosen, "tile").where("x.set_id <> leader.set_id AND x.root <> leader.root").where(room_for_overlap("x", "leader"))
    tried = tried.select(F.least("x.set_id", "leader.set_id").alias("a"), F.greatest("x.set_id", "leader.set_id").alias("b")).distinct()
    links = links.union(similar_pairs(tried, nodes, texts, members))
    left = _unsettled(tiles, nodes, links)
    across = (
        left.withColumnRenamed("x", "a").join(left.withColumnRenamed("x", "b"), "tile")
        .where("a.set_id < b.set_id AND a.root <> b.root").where(room_for_overlap("a", "b"))
        .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()
    )
    more = similar_pairs(across, nodes, texts, members)
    roots = connected_components(links.union(more))

    placed = members.join(roots, F.col("set_id") == F.col("node"), "left").select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = placed.join(smallest, "root").select("set_id", "component_id")
    return (
        sets.select("doc_id", "n_shingles", "set_id").join(component, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def _shared_tiles(rows: DataFrame) -> DataFrame:
    """Rows of the tiles in which several sets meet, with the tile's number of ``members``.

    The shingles of a passage are tiles of exactly the same sets. Only the first of them in the
    common order stays, which leaves most room for an overlap; ``weight`` is how many it stands for.
    """
    who = [F.bit_xor(F.xxhash64("set_id", F.lit(seed))).alias(f"who_{seed}") for seed in (0, 1)]
    shared = rows.groupBy("tile").agg(F.count("*").alias("members"), F.max("room").alias("room"), *who).where("members > 1")
    first = shared.groupBy("members", "who_0", "who_1").agg(F.max_by("tile", "room").alias("tile"), F.count("*").alias("weight"))
    return rows.join(first.select("tile", "members", "weight"), "tile")


def _unsettled(tiles: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The tiles where sets of different groups still meet: ``tile`` and, per set, ``x`` with its
    ``set_id``, ``n``, ``room`` and ``root``."""
    grouped = connected_components(links)
    rooted = nodes.join(grouped, F.col("set_id") == F.col("node"), "left").select("set_id", F.col("n_shingles").alias("n"), F.coalesce("root", "set_id").alias("root"))
    placed = tiles.select("tile", "set_id", "room").join(rooted, "set_id")
    mixed = placed.groupBy("tile").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return pinned(placed.join(mixed.select("tile"), "tile").select("tile", F.struct("set_id", "n", "room", "root").alias("x")), "unsettled-tiles")


def _partners(tiles: DataFrame) -> DataFrame:
    """One promising pair per set: with the set that leads most of its tiles.

    A tile's leader is the set that meets most others over all its tiles. In a group of edited
    copies that is the text nearest to the original, to which the others are linked.
    """
    met = tiles.groupBy("set_id").agg(F.sum(F.col("members") * F.col("weight")).alias("met"))
    leaders = tiles.join(met, "set_id").groupBy("tile").agg(F.max_by("set_id", F.struct("met", "set_id")).alias("leader"))
    led = tiles.join(leaders, "tile").where("set_id <> leader").groupBy("set_id", "leader").agg(F.sum("weight").alias("count"))
    best = led.groupBy("set_id").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
    return best.select(F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b")).distinct()


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
