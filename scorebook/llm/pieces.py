"""SentencePiece encoding and decoding with one pass over each text.

An Aho-Corasick automaton over the vocabulary reports, for every position, the pieces
that end there, by following its output links.  Each of them extends the best
segmentation up to where it begins, and the best extension is kept:

* in a unigram model the best has the highest sum of scores;
* in a byte-pair model it is the piece that merging by rank would leave there.  A
  segmentation is what merging gives exactly when each two neighbouring pieces, merged
  alone, stay as they are, and only one piece at each position passes that test.

Pieces never reach past certain places, such as the start of a word, so each worker
remembers the parts between them that it has met.  Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable
from functools import cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from scorebook.llm.staging import table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
_NORMAL, _UNIGRAM = 1, 1  # values of the model format
_WORDS = 500_000  # words kept by a worker, and pairs of pieces
INF = float("inf")


def _word_pattern(pieces: Iterable[str]) -> str:
    """Matches the parts of a text that no piece reaches across."""
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        return ".+"
    if any(regex.search(r"\p{L}\P{L}", p) for p in pieces):
        return f"{SPACE}*[^{SPACE}]+|{SPACE}+"
    return rf"{SPACE}*[^\p{{L}}{SPACE}]*\p{{L}}*"  # here they end with the last of some letters, too


class PieceModel:
    """Encodes and decodes with the pieces and scores of a model file."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        with open(path, "rb") as file:
            proto = ModelProto.FromString(file.read())
        self.unigram = proto.trainer_spec.model_type == _UNIGRAM
        self.prefixed = proto.normalizer_spec.add_dummy_prefix
        self.names = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.bytes)}
        self.unknown = min(self.scores.values()) - 10
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.word = regex.compile(_word_pattern(self.ids), regex.S)
        self.known: dict[str, bytes] = {}
        self.stays: dict[tuple[str, str], bool] = {}
        self.rank = {p: -s for p, s in self.scores.items()}
        self.edges: dict[str, tuple[list, list] | None] = {"": ([], [])}

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """How the first and the last part of ``piece`` grow while it is merged from characters.

        Merging joins the best-scored neighbours, the leftmost first.  Each entry is a part and the
        rank at which it is merged further.  None if merging does not end in ``piece``.
        """
        parts, now, first, last = list(piece), -INF, [], []
        while len(parts) > 1:
            found = [(self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
            if not found:
                return None
            rank, i = min(found)
            now = max(now, rank)
            if i == 0:
                first.append((parts[0], now))
            if i == len(parts) - 2:
                last.append((parts[-1], now))
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
        return [*first, (piece, INF)], [*last, (piece, INF)]

    def _stay(self, left: str, right: str) -> bool:
        """Whether merging leaves these two neighbours as they are: nothing ever joins across their border."""
        for piece in (left, right):
            if piece not in self.edges:
                self.edges[piece] = self._edges(piece)
        if not self.edges[right] or not self.edges[left]:
            return False
        i, j, before, after = 0, 0, self.edges[left][1], self.edges[right][0]
        while left:
            (a, a_until), (b, b_until) = before[i], after[j]
            rank = self.rank.get(a + b, INF)
            if rank < a_until and rank <= b_until and rank < INF:
                return False
            if a_until == b_until == INF:
                break
            i, j = (i + 1, j) if a_until <= b_until else (i, j + 1)
        return True

    def _stays(self, left: str, right: str) -> bool:
        found = self.stays.get((left, right))
        if found is None:
            if len(self.stays) >= _WORDS:
                self.stays.clear()
            found = self.stays[left, right] = self._stay(left, right)
        return found

    def segment(self, word: str) -> list[str]:
        """The best pieces of ``word``; a character outside the vocabulary is a piece of its own."""
        best: list[tuple[float, str] | None] = [(0.0, "")] + [None] * len(word)
        matches: list[list[str]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            matches[end].append(piece)
        for end, pieces in enumerate(matches, 1):
            for piece in pieces:
                before = best[end - len(piece)]
                if before is None:
                    continue
                if self.unigram:
                    score = before[0] + self.scores[piece]
                    if best[end] is None or score > best[end][0]:
                        best[end] = (score, piece)
                elif self._stays(before[1], piece):
                    best[end] = (0.0, piece)
                    break
            if best[end] is None and word[end - 1] not in self.ids and best[end - 1] is not None:
                best[end] = (best[end - 1][0] + self.unknown, word[end - 1])
        out, at = [], len(word)
        while at:
            out.append(best[at][1])
            at -= len(out[-1])
        return out[::-1]

    def _word_ids(self, word: str) -> bytes:
        ids = array("I")
        for piece in self.segment(word):
            ids.extend([self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")])
        return ids.tobytes()

    def encode(self, text: str | None) -> array:
        """Piece ids of the whole text; none for a NULL or empty one."""
        if len(self.known) >= _WORDS:
            self.known.clear()
        parts = []
        for word in self.word.findall(self.library.normalize(text or "")):
            ids = self.known.get(word)
            if ids is None:
                ids = self.known[word] = self._word_ids(word)
            parts.append(ids)
        return array("I", b"".join(parts))

    def decode(self, ids: array) -> str:
        """The normalised text that ``ids`` stand for."""
        raw = b"".join(bytes([self.byte_of[i]]) if i in self.byte_of else self.names[i].encode() for i in ids)
        text = raw.decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if self.prefixed and text.startswith(" ") else text


@cache
def piece_model(path: str) -> PieceModel:
    """The worker's model for a file."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, text: str = "text", model: str | None = None) -> DataFrame:
    """``docs`` with ``pieces``, the ids of each whole text, and ``decoded``, the text they give back.

    A NULL or empty text has no pieces and decodes to an empty text.  Columns of these names that
    ``docs`` has are replaced.  ``model`` is by default the byte-pair model in ``TOKENIZER_DIR``.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    @F.arrow_udf("struct<pieces:binary,decoded:string>")
    def coded(texts: pa.Array) -> pa.Array:
        known = piece_model(path)
        ids = [known.encode(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(map(known.decode, ids), pa.string())], ["pieces", "decoded"])

    out = docs.withColumn("_coded", coded(F.col(text)))
    return out.withColumns({f: F.col("_coded")[f] for f in ("pieces", "decoded")}).drop("_coded")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Number and CRC-32 of the piece ids of every document, and whether they decode to its text.

    The checksum is taken over little-endian unsigned 32-bit ids.
    """
    coded = encode_pieces(table(spark, root, "documents").select("doc_id", "text"))
    return coded.select("doc_id", (F.octet_length("pieces") / 4).cast("long").alias("n_pieces"), F.crc32("pieces").alias("ids_crc32"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
