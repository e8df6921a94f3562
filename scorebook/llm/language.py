"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  One binary classifier for each bit reads
hashed character n-grams and says, by how far its log-odds lie from zero, whether
the bit is set.  The language whose codeword loses least against all these answers
wins, so a few wrong bits do not matter; a narrow win is flagged.

Training counts n-grams for each language in one pass over all labelled texts; what
reaches the Spark driver is one number for each language and n-gram slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.staging import remember_only, saved, table

SLOTS = 1 << 16  # hashed n-grams
MAX_COUNTS = 500 * SLOTS  # numbers that reach the Spark driver; more languages share fewer slots
MAX_LANGUAGES = 30_000
AMBIGUOUS = 0.6  # a winner below this score is flagged
UNKNOWN = "und"
_PART = 1 << 20  # code points looked at together


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_slots(text: str | None) -> Iterator[np.ndarray]:
    """Slots of the lower-cased text's 1-, 2- and 3-grams, part by part.

    Runs of anything but letters count as one blank; a text without letters yields
    nothing.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, points, 32)[letter | np.concatenate([[True], letter[:-1]])] if letter.any() else points[:0]
    for at in range(0, len(points), _PART):
        c = points[max(0, at - 2): at + _PART].astype(np.uint64)
        new = c[min(at, 2):]
        grams = [new * np.uint64(3)]
        for n in (2, 3):
            h = np.full(max(0, len(c) - n + 1), n, np.uint64)
            for i in range(n):
                h = (h + c[i: len(c) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
                h ^= h >> np.uint64(29)
            grams.append(h)
        yield (np.concatenate(grams) % np.uint64(SLOTS)).astype(np.int64)


def codewords(n: int) -> np.ndarray:
    """A matrix of -1 and 1 with a row for each of ``n`` languages.

    Up to six languages get every useful split into two sides.  More get a random code
    of about ten bits for each doubling: the one of 50 draws whose closest rows lie
    farthest apart.  Over a thousand get twice as many bits from a single draw.
    """
    if n < 2:
        return np.ones((n, 0))
    if n <= 6:
        return np.array([[1 if i == 0 or not split >> (i - 1) & 1 else -1 for split in range(1, 1 << (n - 1))] for i in range(n)])
    rng = np.random.default_rng(n)
    if n > 1000:
        return rng.choice([-1, 1], (n, int(np.ceil(20 * np.log2(n)))))
    draws = [rng.choice([-1, 1], (n, int(np.ceil(10 * np.log2(n))))) for _ in range(50)]
    return max(draws, key=lambda d: -(d @ d.T - 2 * d.shape[1] * np.eye(n)).max())


@dataclass
class LanguageModel:
    """Languages, their codewords, and a weight for each n-gram slot and bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    usual: np.ndarray  # each language's own answer to each bit

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score between 0 and 1, and whether the choice is ambiguous."""
        total, n = np.zeros(self.code.shape[1]), 0
        for slots in ngram_slots(text):
            total += self.weights[slots % len(self.weights)].sum(axis=0)
            n += len(slots)
        if not n or not self.languages:
            return UNKNOWN, 0.0, True
        # A bit counts by how well it parts the languages; its answer by how clear it is.
        reach = np.abs(self.usual).mean(axis=0)
        trust = np.clip((self.code * self.usual).min(axis=0) / reach, 0.05, None)
        losses = (np.log1p(np.exp(-4 * self.code * (total / n / reach))) * trust).sum(axis=1)
        chance = np.exp(losses.min() - losses)
        score = 1 / chance.sum()
        return self.languages[int(losses.argmin())], float(score), bool(score < AMBIGUOUS)


_HELD = 100  # languages counted at a time in one task


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    remember_only()
    counts: dict[str, np.ndarray] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, n in counts.items():
            slot = np.nonzero(n)[0]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot), pa.string()), pa.array(slot), pa.array(n[slot])], ["lang", "slot", "n"])
        counts.clear()

    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
            if lang not in counts and len(counts) == _HELD:
                yield from counted()
            for slots in ngram_slots(text.as_py()):
                counts.setdefault(lang, np.zeros(SLOTS, np.int64))
                counts[lang] += np.bincount(slots, minlength=SLOTS)
    yield from counted()


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled`` (``text``, ``lang``) that has both and a letter.

    Every value of ``lang`` is learned.  Beyond 500 of them n-grams share ever fewer slots, which
    makes the model coarser; beyond ``MAX_LANGUAGES`` the column is taken for something else.
    """
    rows = saved(labelled.select("text", "lang").where("text is not null and lang is not null")
                 .mapInArrow(_count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")), "ngrams")
    languages = sorted(r.lang for r in rows.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values; it can't hold languages")
    slots = SLOTS
    while slots * len(languages) > MAX_COUNTS:
        slots //= 2
    counts = np.zeros((len(languages), slots))
    if languages:
        found = rows.groupBy("lang", (F.col("slot") % slots).alias("slot")).agg(F.sum("n").alias("n")).toPandas() if slots < SLOTS else rows.toPandas()
        counts[np.searchsorted(languages, found["lang"]), found["slot"]] = found["n"]
    share = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * slots)
    code = codewords(len(languages))
    ones, others = (code > 0).astype(float), (code < 0).astype(float)
    weights = np.log((ones.T @ share) / ones.sum(axis=0)[:, None]) - np.log((others.T @ share) / others.sum(axis=0)[:, None])
    return LanguageModel(languages, code, np.ascontiguousarray(weights.T, np.float32), share @ weights.T)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``, from the text alone.

    A NULL text, or one without a letter, is ``und`` with a score of 0, as is any text
    when nothing was learned.  Columns of these names that ``docs`` has are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double,ambiguous:boolean>")
    def predicted(texts: pa.Array) -> pa.Array:
        lang, score, unclear = zip(*(shared.value.predict(t.as_py()) for t in texts))
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(unclear)], ["lang_pred", "score", "ambiguous"])

    out = docs.withColumn("_language", predicted(F.col(text)))
    return out.withColumns({f: F.col("_language")[f] for f in ("lang_pred", "score", "ambiguous")}).drop("_language")


def held_out_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    ``held_out`` marks the documents that training did not see: those whose id, as text,
    has a CRC-32 that five divides.
    """
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = train(docs.where(fold != 0))
    return identify(docs, model).select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")
