"""Training sequences of a fixed length from documents that resemble each other.

Each document becomes a vector: its tokens are hashed to buckets, and a fixed random projection
takes the bucket counts to a few dimensions. A Hilbert curve through that space gives every
document one key, and documents that are near on the curve are alike. In order of the key all
documents form one stream of tokens, which is cut every ``length`` ids. So only the last
sequence can need padding, and a sequence holds documents that are alike.

Only keys and lengths are sorted; token ids move once, to meet their place in the stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.bpe import tokenizer_file
from kestrel.llm.byte_level import byte_level_encoder
from kestrel.llm.texts import mix, texts_of
from kestrel.runtime import pinned
from kestrel.sources.tables import read_table

#: Buckets that token ids are hashed to, and dimensions that the bucket counts are projected to.
BUCKETS, DIMENSIONS = 4096, 4
#: Bits per dimension of the curve's grid; all dimensions together must fit a signed 64-bit key.
BITS = 15
#: Projected coordinates have about unit variance; the grid reaches this far to both sides of 0.
REACH = 4.0


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of ``cells``, whole numbers below ``2**bits``.

    The curve visits every cell of the grid once, and each step moves to a cell next to the last.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            upper = axis >> level & 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axis ^= swapped
            axes[0] ^= swapped | upper * low
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turned = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= (axes[-1] >> level & 1) * ((1 << level) - 1)
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ turned) >> level & 1
    return keys


def _projection() -> np.ndarray:
    """The random projection, the same in every process."""
    return np.random.Generator(np.random.PCG64(11)).standard_normal((BUCKETS, DIMENSIONS))


def document_cells(documents: list[np.ndarray], projection: np.ndarray) -> np.ndarray:
    """Grid cell of each document, given its token ids."""
    found = np.zeros((len(documents), DIMENSIONS))
    for row, ids in enumerate(documents):
        counts = np.bincount((mix(ids.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        held = np.flatnonzero(counts)
        weights = np.log1p(counts[held])
        found[row] = weights @ projection[held] / max(np.linalg.norm(weights), 1.0)
    scaled = (np.clip(found, -REACH, REACH) + REACH) / (2 * REACH)
    return np.minimum(scaled * (1 << BITS), (1 << BITS) - 1).astype(np.int64)


def _encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Per document its ids with ``end_id`` behind them, their number and its curve key.

    Ids take two bytes where all of the document's fit, else four.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, projection = byte_level_encoder(tokenizer), _projection()
        for batch in batches:
            found = [encoder.encode_to_numpy(t.as_py(), allowed_special="all") for t in batch.column("text")]
            keys = hilbert_keys(document_cells(found, projection), BITS)
            ids = [np.append(f, end_id) for f in found]
            stored = [i.astype("<u2" if i.max() < 1 << 16 else "<u4").tobytes() for i in ids]
            columns = [batch.column("doc_id"), pa.array(stored, pa.binary()), pa.array([len(i) for i in ids], pa.int64()), pa.array(keys)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "doc_tokens", "curve_key"])

    return texts_of(docs).mapInArrow(encode, f"doc_id {kind}, ids binary, doc_tokens long, curve_key long")


def stream_places(rows: DataFrame) -> DataFrame:
    """``row`` and ``place``, the number of tokens before it, for all ``rows`` in order of ``curve_key``.

    Ties go by ``row``. Ranges of the order are added up apart, so any number of equal keys spreads
    over many tasks; only one total per range is brought together.
    """
    ranges = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sorted_rows = rows.select("curve_key", "row", "doc_tokens").repartitionByRange(ranges, "curve_key", "row")
    ranged = pinned(sorted_rows.withColumn("range", F.spark_partition_id()), "packing-order")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.sum("doc_tokens").alias("total"))
    starts = totals.select("range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("range_start"))
    inside = Window.partitionBy("range").orderBy("curve_key", "row").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("inside", F.coalesce(F.sum("doc_tokens").over(inside), F.lit(0)))
    return local.join(starts, "range").select("row", (F.col("range_start") + F.col("inside")).alias("place"))


def packed_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Deal the tokens of ``docs`` to sequences of ``length`` ids.

    One row per piece of a document: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence) and ``ids``
    (unsigned 32-bit, little-endian). ``end_id`` follows each document, so a null or empty text is
    that id alone. Repeated rows are packed one by one; an empty table gives no rows.
    """
    encoded = pinned(_encoded(docs, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id()), "packing-ids")
    placed = encoded.join(stream_places(encoded), "row")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            rows, pieces = [], []
            for row, (stored, n, place) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("ids", "doc_tokens", "place")))):
                ids = np.frombuffer(stored, f"<u{len(stored) // n}").astype("<u4")
                start = 0
                while start < n:
                    sequence, offset = divmod(place + start, length)
                    size = min(length - offset, n - start)
                    rows.append(row)
                    pieces.append((start, size, n, sequence, offset, ids[start : start + size].tobytes()))
                    start += size
            if rows:
                columns = [pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in zip(names, zip(*pieces))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *columns], ["doc_id", *names])

    columns = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return placed.select("doc_id", "ids", "doc_tokens", "place").mapInArrow(cut, f"doc_id {kind}, {columns}")


def training_sequences(pieces: DataFrame, length: int = 1024, pad_id: int = 0) -> DataFrame:
    """``sequence_id``, ``n_tokens`` and ``ids`` of whole sequences, from the rows of ``packed_pieces``.

    A sequence that is not full gets ``pad_id`` up to ``length``, unless its length is a power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    padded = F.rpad(ids, F.lit(4 * length), F.lit(pad_id.to_bytes(4, "little")))
    return joined.select("sequence_id", "n_tokens", F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 byte-level tokens, neighbours on the curve together."""
    pieces = packed_pieces(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
