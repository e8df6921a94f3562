"""Token ids of whole texts, encoded by the ``tokenizers`` library.

Texts are cut where the vocabulary's own splitting cuts too, and each worker asks the
library only for words that it does not remember.  The ids equal those of the whole
text; most words of a corpus are repeats, so this takes a fraction of the time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from scorebook.llm.staging import remember_only

VOCABULARY = "word_bpe_49k.json"
END = 1  # the id that closes a document
ID = np.dtype("<u2")  # stored ids
_PLACES = 1 << 20  # words that a worker remembers at most, in 40 bytes each
_IDS = 11  # ids of a remembered word at most
_TEXTS = 1_000  # texts encoded together
_ASKED = 5_000  # words that the library encodes at once
_PART = 1 << 17  # words turned into ids together
_WORD = np.dtype([("name", np.uint64, 2), ("size", np.uint16), ("ids", ID, _IDS)])

# Texts whose ids could change with the steps below: those with marks that join the letter before, or with special tokens.
_DELICATE = r"[\x{0300}-\x{036F}]|<\|"
# Punctuation after a letter starts a new word.  Only letters that stay letters in lower case count.
_WORD_END = r"([a-zÀ-ÖØ-öø-įı-ɏ])([!-/:-@\[-`{-~])"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _one_by_one(texts: pa.Array) -> pa.Array:
    """Words of each text, the more of them alike the better: in lower case, and without punctuation."""
    plain = pc.replace_substring_regex(pc.ascii_lower(texts), _WORD_END, r"\1 \2")
    delicate = pc.match_substring_regex(texts, _DELICATE)
    if delicate.true_count:
        plain = pc.if_else(delicate, texts, plain)
    return pc.split_pattern(pc.replace_substring(plain, "\n", " ").cast(pa.large_string()), " ")


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


class Encoder:
    """Encodes texts with a lower-case vocabulary whose words end at white space.

    Ids of words are remembered in a table of fixed size.  A word's 128-bit hash names it
    and gives its place, which it takes over from the word that was there.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > np.iinfo(ID).max + 1:
            raise ValueError(f"{path} has ids beyond {np.iinfo(ID).max}")
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(_PLACES, _WORD)

    def _ask(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words``, end to end, and how many each has."""
        found = [np.empty(0, ID)]
        sizes = []
        for at in range(0, len(words), _ASKED):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(words[at: at + _ASKED], add_special_tokens=False)]
            sizes += map(len, ids)
            found.append(np.fromiter(chain.from_iterable(ids), ID))
        return np.concatenate(found), np.array(sizes, np.int64)

    def _of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different ``words`` in some order, where those of each word start, and how many they are."""
        names = np.frombuffer(b"".join(map(xxh3_128_digest, words)), np.uint64).reshape(-1, 2)
        place = names[:, 0] % _PLACES
        rows = self.known[place]
        met = (rows["name"] == names).all(axis=1)
        old, new = np.nonzero(met)[0], np.nonzero(~met)[0]
        rows = rows[old]
        remembered = rows["ids"][np.arange(_IDS) < rows["size"][:, None]]
        asked, many = self._ask([words[i] for i in new])

        sizes, starts = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        sizes[old], sizes[new] = rows["size"], many
        starts[old], starts[new] = _starts(sizes[old]), len(remembered) + _starts(many)

        short = many <= _IDS
        rows = np.zeros(int(short.sum()), _WORD)
        rows["name"], rows["size"] = names[new[short]], many[short]
        rows["ids"][np.arange(_IDS) < rows["size"][:, None]] = asked[np.repeat(short, many)]
        self.known[place[new[short]]] = rows
        return np.concatenate([remembered, asked]), starts, sizes

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each text in turn (NULL: empty) its ids and the id that closes it."""
        remember_only(self.forget)
        for at in range(0, len(texts), _TEXTS):
            yield from self._encode(pc.fill_null(texts.slice(at, _TEXTS), ""))
        pa.default_memory_pool().release_unused()

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = _one_by_one(texts)
        bounds = words.offsets.to_numpy()
        coded = words.values.dictionary_encode()
        codes = coded.indices.to_numpy()
        ids, starts, sizes = self._of_words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _PART)) - 1)
            last = min(last, len(texts))
            code = codes[bounds[first]: bounds[last]]
            many = sizes[code]
            ends = np.cumsum(many)
            part = ids[np.repeat(starts[code] - ends + many, many) + np.arange(ends[-1] if len(ends) else 0)]
            ends = np.concatenate([[0], ends])[bounds[first: last + 1] - bounds[first]]
            for i, j in zip(ends[:-1], ends[1:]):
                yield np.append(part[i:j], ID.type(END))
            first = last


@cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file."""
    return Encoder(path)
