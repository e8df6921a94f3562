"""Document quality by hierarchical empirical Bayes.

A logistic classifier turns a text's hashed letter sequences and its shape, such as its
share of letters and of repeated words and lines, into evidence for one document.  What
it says about the other documents of a site, and of a section of it, becomes a prior.
Sites with few documents are drawn towards the overall rate and sections towards
their site, the more so the less such groups differ in this corpus.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.language import ngram_slots
from scorebook.llm.staging import saved, table

SAMPLE = 20_000  # labelled documents that the classifier is fitted on
LEVELS = ("source", "lang")  # site, then section
KEEP = 0.5
NGRAMS = 256  # slots that letter sequences are hashed to
SHAPE = 12
WIDTH = SHAPE + NGRAMS
_CLIP = 12.0  # no document counts for more than e**12 to one


def shape(text: str) -> list[float]:
    """A constant and eleven measures of a whole text."""
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n, chars = max(1, len(words)), max(1, len(text))
    raw = text.encode("utf-8", "surrogatepass")
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(1, len(raw))
    counts = Counter(words)
    return [1.0, np.log1p(n), len(text) / n, len(counts) / n, max(counts.values(), default=0) / n, len(set(lines)) / max(1, len(lines)),
            kinds[65:91].sum(), kinds[97:123].sum(), kinds[48:58].sum(), kinds[[46, 44]].sum(), kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum(), len(lines) / chars * 100]


def features(text: str | None) -> np.ndarray:
    """What the classifier looks at: the shape of a whole text, then how common each slot of n-grams is."""
    grams = np.zeros(NGRAMS)
    for slots in ngram_slots(text):
        grams += np.bincount(slots % NGRAMS, minlength=NGRAMS)
    return np.concatenate([shape(text or ""), np.sqrt(grams / max(1, grams.sum()))])


def fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale and weights of a ridge logistic regression, by Newton's method.

    The many n-gram weights are held closer to zero than those of the shape.
    """
    scale = np.maximum(np.abs(x).max(axis=0, initial=0), 1e-9)
    x, w = x / scale, np.zeros(x.shape[1])
    ridge = np.where(np.arange(len(w)) < SHAPE, 0.01, 1.0)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
    return scale, w


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learned from ``labels`` (``doc_id``, ``quality`` 0 or 1), ``SAMPLE`` of them at most.

    The sample is the same on every run.  An id counts once, however many rows or labels it
    has; labels that disagree are averaged.  Without labels every document gets even odds.
    """
    known = (labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", F.xxhash64("text").alias("tie"), measured("text").alias("x"), "quality")
    # An id that many rows share counts once, with one of its texts.
    rows = labelled.groupBy("doc_id").agg(F.min_by("x", "tie").alias("x"), F.avg("quality").alias("quality")).toArrow()
    if not len(rows):
        return np.zeros(WIDTH)
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(rows), WIDTH)
    scale, w = fit(x, rows["quality"].to_numpy())
    return w / scale


def _log_odds(rate):
    return F.ln(rate / (1 - rate))


def _rate(seen: Column, strengths: list[float], overall: float, own: Column | None = None) -> Column:
    """Rate of the narrowest of the groups in ``seen``, each drawn towards the one around it.

    ``own`` is the chance of a document that the groups hold and that must not count.
    """
    rate = F.lit(overall)
    for i, strength in enumerate(strengths):
        n, good = seen[i]["n"], seen[i]["good"]
        if own is not None:
            n, good = n - 1, F.greatest(good - own, F.lit(0.0))
        rate = (good + strength * rate) / (n + strength)
    return rate


def rate_quality(docs: DataFrame, weights: np.ndarray, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """``docs`` with ``quality``, the probability that a document is good.

    ``levels`` name the columns that tell a site and its ever narrower sections apart; NULL is a
    site or section of its own.  The only document of a site is judged by its text alone.  A NULL
    text is judged as an empty one.  A column ``quality`` that ``docs`` has is replaced; others may
    have any name.
    """
    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([float(np.clip(features(t.as_py()) @ weights, -_CLIP, _CLIP)) for t in texts], pa.float64())

    others = [F.col(f"`{c}`") for c in docs.drop("quality").columns]
    keys = [f"level{i}" for i in range(len(levels))]
    rows = docs.select(F.struct(*others).alias("doc"), *(F.col(f"`{c}`").alias(k) for c, k in zip(levels, keys)), evidence("text").alias("evidence"))
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    sums = saved(rows.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(chance).alias("good")), "sections")
    total = sums.agg(F.coalesce(F.sum("good") / F.sum("n"), F.lit(0.5))).first()[0]
    overall = min(max(total, 1e-6), 1 - 1e-6)

    # ``seen`` lists the documents of a section, and before it those of each group around it.
    groups, strengths = None, []
    for depth in range(1, len(levels) + 1):
        inner = sums.groupBy(*keys[:depth]).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        inner = inner.select(*keys[:depth], F.array(F.struct("n", "good")).alias("seen"))
        if groups is not None:
            outer = groups.select(*(F.col(k).alias(f"outer_{k}") for k in keys[:depth - 1]), F.col("seen").alias("around"))
            same = [F.col(k).eqNullSafe(F.col(f"outer_{k}")) for k in keys[:depth - 1]]
            inner = inner.join(outer, same).select(*keys[:depth], F.concat("around", "seen").alias("seen"))
        groups = saved(inner, "groups")
        # Groups whose rates differ no more than chance would have it share the rate above; strength is worth that many documents.
        n, good, above = F.col("seen")[depth - 1]["n"], F.col("seen")[depth - 1]["good"], _rate(F.col("seen"), strengths, overall)
        noise, spread = groups.agg(F.avg(above * (1 - above) / n), F.avg((good / n - above) ** 2)).first()
        between = max((spread or 0) - (noise or 0), 1e-6)
        strengths.append(max(1.0, overall * (1 - overall) / between - 1))

    groups = groups.select(*(F.col(k).alias(f"of_{k}") for k in keys), "seen")
    rate = _rate(F.col("seen"), strengths, overall, chance)
    odds = F.col("evidence") + _log_odds(F.greatest(F.least(rate, F.lit(1 - 1e-6)), F.lit(1e-6))) - _log_odds(F.lit(overall))
    return rows.join(groups, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys], "left").select("doc.*", (1 / (1 + F.exp(-odds))).alias("quality"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels.

    ``held_out`` marks documents whose labels were not used: those whose id, as text, has a CRC-32
    that five divides.  ``kept`` is true from a probability of ``KEEP`` on.
    """
    docs, labels = table(spark, root, "documents").select("doc_id", "text", *LEVELS), table(spark, root, "labels")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    rated = rate_quality(docs, train(docs, labels.where(fold != 0)))
    return rated.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "quality", (F.col("quality") >= KEEP).alias("kept"))
