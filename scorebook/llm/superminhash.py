"""Word shingles of whole texts and their SuperMinHash signatures.

A text is lower-cased over A-Z and cut into words at ASCII white space.  Its set
holds one 64-bit hash per distinct run of five words; a shorter text is one
shingle made of all its words, and a text without words has an empty set.

SuperMinHash (Ertl, 2017) gives every shingle a random permutation of the
signature's slots.  Step ``j`` offers the value ``j + random`` to the ``j``-th slot
of that permutation, and each slot keeps its smallest offer.  Offers grow with
``j``, so the work stops as soon as no slot can still improve: after two or three
steps for an ordinary text.
"""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5
SLOTS = 80
_BLOCK = 1 << 15  # shingles whose permutations are held at once
_CACHE = 200_000  # word hashes kept by a worker
_FRACTION = 24  # bits of the random part of an offer

_G1, _G2, _G3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _G2
    x = (x ^ (x >> np.uint64(27))) * _G3
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def forget_words() -> None:
    """Drop the word hashes that this worker keeps."""
    _hashes.clear()


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word runs."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(h))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix(out + _G1 + h[i: len(h) - width + 1 + i])
    return np.unique(out)


def signature(items: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature of a set of 64-bit hashes: ``slots`` 32-bit values."""
    best = np.full(slots, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(items), _BLOCK):
        block = items[at: at + _BLOCK]
        rows = np.arange(len(block))
        order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint32), (len(block), 1))
        for j in range(slots):
            if best.max() < j << _FRACTION:
                break
            draw = mix(block + np.uint64(0x9E3779B97F4A7C15 * (j + 1) % (1 << 64)))
            other = j + ((draw >> np.uint64(32)) % np.uint64(slots - j)).astype(np.int64)
            slot = order[rows, other]
            order[rows, other] = order[:, j]
            offer = (draw & np.uint64((1 << _FRACTION) - 1)).astype(np.uint32) + np.uint32(j << _FRACTION)
            np.minimum.at(best, slot, offer)
    return best
