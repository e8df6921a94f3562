"""Token ids on disk as equal-length sequences that can be read in any order.

A shard is an Arrow IPC file.  Its batches hold two fixed-size-list columns, ``ids``
and ``mask``, with one row for each sequence; the mask is false on the padding after
the last document.  Sequence ``i`` is found by arithmetic alone, and a memory-mapped
shard gives it without a copy.  Beside it, ``<shard>.docs`` lists the documents whose
ids follow each other in the shard.

Tasks write under names that no other attempt uses, and only shards named in the
returned table count, so a repeated task does no harm.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorebook.llm.staging import saved, table
from scorebook.llm.tokens import ID, encoder, vocabulary_path
from scorebook.store.workspace import fresh_dir, make_dirs

LENGTH = 2048
BATCH = 256  # sequences in a batch
_DOCS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def _schema(length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length))])


class ShardWriter:
    """Writes documents' ids, end to end, as sequences of one length."""

    def __init__(self, path: str, length: int = LENGTH):
        files, name = arrow_fs.FileSystem.from_uri(path)
        self.length, self.room = length, np.zeros(BATCH * length, ID)
        self.used = self.tokens = self.docs = 0
        self.sinks = [files.open_output_stream(name), files.open_output_stream(name + ".docs")]
        self.sequences = pa.ipc.new_file(self.sinks[0], _schema(length))
        self.index = pa.ipc.new_file(self.sinks[1], _DOCS)

    def add(self, doc_ids: pa.Array, tokens: Iterator[np.ndarray]) -> None:
        sizes = []
        for ids in tokens:
            sizes.append(len(ids))
            while len(ids):
                part = ids[: len(self.room) - self.used]
                self.room[self.used: self.used + len(part)] = part
                self.used, ids = self.used + len(part), ids[len(part):]
                if self.used == len(self.room):
                    self._flush()
        self.index.write(pa.record_batch([doc_ids.cast(pa.int64()), pa.array(sizes, pa.int64())], schema=_DOCS))
        self.tokens, self.docs = self.tokens + sum(sizes), self.docs + len(sizes)

    def _flush(self) -> None:
        rows = -(-self.used // self.length)
        self.room[self.used:] = 0
        mask = np.arange(rows * self.length) < self.used
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (self.room[: rows * self.length], mask)]
        self.sequences.write(pa.record_batch(columns, schema=_schema(self.length)))
        self.used = 0

    def close(self) -> None:
        if self.used:
            self._flush()
        for file in (self.sequences, self.index, *self.sinks):
            file.close()


class Shard:
    """Random access to a shard; local files are memory-mapped."""

    def __init__(self, path: str):
        files, name = arrow_fs.FileSystem.from_uri(path)
        local = isinstance(files, arrow_fs.LocalFileSystem)
        opened = [pa.memory_map(n) if local else files.open_input_file(n) for n in (name, name + ".docs")]
        self.sequences, self.index = map(pa.ipc.open_file, opened)

    def batch(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids of batch ``i``, a row for each sequence, and its masks."""
        found = self.sequences.get_batch(i)
        length = found.schema.field("ids").type.list_size
        return found["ids"].values.to_numpy().reshape(-1, length), found["mask"]

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i``."""
        ids, mask = self.batch(i // BATCH)
        return ids[i % BATCH], np.array(mask[i % BATCH].as_py())

    def documents(self) -> Iterator[tuple[int | None, list[np.ndarray]]]:
        """Each document's id and its token ids, in pieces of a batch at most."""
        at, ids = -1, np.empty(0, ID)
        for k in range(self.index.num_record_batches):
            batch = self.index.get_batch(k)
            for doc_id, n in zip(batch["doc_id"].to_pylist(), batch["n_tokens"].to_pylist()):
                parts = []
                while n:
                    if not len(ids):
                        at += 1
                        ids = self.batch(at)[0].reshape(-1)
                    parts.append(ids[:n])
                    n, ids = n - len(parts[-1]), ids[n:]
                yield doc_id, parts


def _writer(folder: str, vocabulary: str, length: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, shard = None, TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if batch.num_rows:
                writer = writer or ShardWriter(path, length)
                writer.add(batch["doc_id"], encoder(vocabulary).encode(batch["text"]))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "docs": writer.docs, "tokens": writer.tokens}])

    return write


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, length: int = LENGTH) -> DataFrame:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) to ``folder``, in ascending ``doc_id`` order.

    Returns a table of the shards in that order: ``shard``, ``path``, ``docs``, ``tokens`` and
    ``start``, the ids in all shards before.  A NULL or empty text is one closing id, a NULL
    ``doc_id`` comes first, and rows that repeat a ``doc_id`` follow each other.  An empty
    table has no shard.
    """
    make_dirs(docs.sparkSession, folder)
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    write = _writer(folder, vocabulary or vocabulary_path(), length)
    shards = saved(ordered.mapInArrow(write, "shard long, path string, docs long, tokens long"), "shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(shards: DataFrame) -> DataFrame:
    """Every document in ``shards``: ``doc_id``, ``start`` (ids before it), ``n_tokens``, and the CRC-32 of its ids.

    The checksum is taken over little-endian unsigned 32-bit ids.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                out, start = [], row["start"]
                for doc_id, parts in Shard(row["path"]).documents():
                    crc = 0
                    for part in parts:
                        crc = zlib.crc32(part.astype("<u4"), crc)
                    n = sum(map(len, parts))
                    out.append((doc_id, start, n, crc))
                    start += n
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = shards.select("path", "start").repartition(max(1, shards.count()))
    return shards.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, then read every document back."""
    return read_token_files(write_token_files(table(spark, root, "documents"), fresh_dir(spark, "tokens")))
