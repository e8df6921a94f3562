"""Texts of an Arrow batch as bytes, and their words, found for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION = 4 << 20  # bytes of text looked at together; a longer text is a portion of its own


def char_table(chars: str) -> np.ndarray:
    """Which of the 256 bytes are one of these ASCII characters."""
    table = np.zeros(256, bool)
    table[np.frombuffer(chars.encode("ascii"), np.uint8)] = True
    return table


def portions(batch: pa.RecordBatch, length: int = PORTION, column: str = "text") -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts together are not much longer than ``length`` bytes."""
    size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // length
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all ``texts`` end to end, and where each begins, with the end of the last; NULL is empty."""
    texts = pc.fill_null(texts, "")
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    if not edges[-1] > edges[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[edges[0]: edges[-1]], edges - edges[0]


def words_in(data: np.ndarray, edges: np.ndarray, apart: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Every word of the texts, and where it starts in ``data``.

    Words are maximal runs of bytes that the table ``apart`` doesn't hold; a text's end also ends one.
    """
    inside = ~apart[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = edges[:-1][edges[:-1] < len(data)]
    first[begins] = inside[begins]
    ends = begins[begins > 0] - 1
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    offsets = np.concatenate([[0], np.cumsum(np.flatnonzero(last) + 1 - starts)])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])), starts
