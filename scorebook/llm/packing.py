"""Packing documents into training sequences along a space-filling curve.

Every document becomes a vector: the mean of a fixed random vector for each of its
token ids, in a few dimensions.  A Hilbert curve through that space gives each
document a place on a line on which neighbours are alike.  Documents are range-sorted
by this place, and each range is cut into sequences, so that a sequence holds
documents that lie near each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.staging import saved, table
from scorebook.llm.tokens import ID, encoder, vocabulary_path

LENGTH = 2048
DIMENSIONS = 4
BITS = 15  # for each dimension
ROWS = 1_000  # documents whose ids a task holds at once
SPREAD = 8.0  # document vectors lie within about an eighth of the unit cube


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points``, integers below ``2 ** bits``.

    From the highest bit down, each step undoes the turns and mirrorings that the curve
    makes inside the half-cube reached so far; the Gray code of what is left is the place.
    """
    x = points.T.astype(np.int64).copy()
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for row in x:
            far = row >> b & 1 == 1
            swap = np.where(far, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(far, low, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> b & 1 == 1, (1 << b) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> b & 1
    return key


@cache
def _directions() -> np.ndarray:
    return np.random.default_rng(0).uniform(-1, 1, (np.iinfo(ID).max + 1, DIMENSIONS)).astype(np.float32)


def _place(vocabulary: str) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            held, means = [], np.zeros((batch.num_rows, DIMENSIONS))
            for i, ids in enumerate(encoder(vocabulary).encode(batch["text"])):
                means[i] = _directions()[ids].mean(axis=0)
                held.append(ids.tobytes())
            points = ((np.tanh(SPREAD * means) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(hilbert_keys(points)), pa.array(held, pa.binary())], ["doc_id", "place", "ids"])

    return place


def cuts(used: int, size: int, length: int) -> Iterator[int]:
    """Lengths of the pieces of a document of ``size`` ids when ``used`` ids of a sequence are taken."""
    while size:
        piece = min(size, length - used)
        yield piece
        used, size = (used + piece) % length, size - piece


def _packer(length: int) -> Callable:
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, used = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids = memoryview(ids.as_buffer())
                n, start = len(ids) // ID.itemsize, 0
                for piece in cuts(used, n, length):
                    rows.append((doc_id, start, piece, ids[start * ID.itemsize: (start + piece) * ID.itemsize], n, sequence, used))
                    start, used = start + piece, used + piece
                    if used == length:
                        sequence, used = sequence + 1, 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return pack


def pack_documents(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``) into sequences of at most ``length`` ids.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (its document's ids before
    it), ``length``, ``ids`` (little-endian 16-bit), ``doc_tokens``, ``sequence_id`` and ``offset``,
    its place in the sequence.  Every id lies in exactly one piece.  Only the last sequence of
    each range is not full.

    A NULL or empty text is one closing id.  Rows that repeat a ``doc_id``, or have none, are
    packed each.  Other columns are ignored.
    """
    placed = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _place(vocabulary or vocabulary_path()), "doc_id long, place long, ids binary"), "placed")
    # Copies share a place; the document's id lets a range end among them.
    along = placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", F.xxhash64("ids"))
    return along.mapInArrow(_packer(length), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def checksum(ids: str) -> Column:
    """Unsigned CRC-32 of a column of stored ids, as little-endian 32-bit integers."""
    return F.crc32(F.unhex(F.regexp_replace(F.hex(ids), "(....)", "$10000")))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum in place of its ids."""
    return pack_documents(table(spark, root, "documents")).withColumn("ids_crc32", checksum("ids")).drop("ids")
