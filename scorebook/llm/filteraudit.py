"""How document filters interact: what each removes, alone and in every order of application.

Five filters are audited, each by what makes a document fail:

* A: too few words;
* B: too few distinct words among them;
* C: too many capital letters;
* D: a character that belongs to code or markup;
* E: a text that a document with a smaller id has as well.

A and B come from a sparse document-term matrix.  Texts are cut into shards, whose words
are encoded with one dictionary over all documents; each shard's rows are kept in
compressed form, and a row's sum and its number of entries are the document's words and
distinct words.  The others are properties of the text, found in the same pass.

Whatever the order of the filters, all that matters of a document is which of them it
fails.  So documents are counted by that before any order is tried.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.staging import saved, table
from scorebook.llm.textbytes import char_table, portions, text_bytes, words_in

LETTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT = 50  # in a hundred words
MOST_CAPITALS = 3  # in a hundred characters
MARKS = "#$%&*|"

APART = char_table(" \t\n\x0b\x0c\r")
CAPITAL = char_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
MARK = char_table(MARKS)
CONTINUES = np.arange(256) & 0xC0 == 0x80  # bytes that don't begin a character

FACTS = "doc_id long, part string, n_chars long, n_capitals long, marked boolean, digest binary"
SHARDS = "shard long, code int, word string, whole binary"
SHARD = 16 << 20  # bytes of text in a shard; a longer text has one of its own


@dataclass
class Shard:
    """Some rows of a document-term matrix: ``terms[i]`` occurs ``counts[i]`` times, ``edges`` parts the rows."""

    edges: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(document: np.ndarray, term: np.ndarray, rows: int) -> Shard:
        """From one entry per word: the row it is in, and its term."""
        width = int(term.max(initial=0)) + 1
        cell, counts = np.unique(document * width + term, return_counts=True)
        return Shard(np.searchsorted(cell, np.arange(rows + 1) * width), cell % width, counts)

    def row_entries(self) -> np.ndarray:
        return np.diff(self.edges)

    def row_sums(self) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(self.counts)])[self.edges])


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set between each two ``edges``."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), edges))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of two kinds: a shard's words, and its matrix in their codes with what else the texts tell."""
    shard = TaskContext.get().partitionId() << 12
    for batch in batches:
        for portion in portions(batch, SHARD):
            data, edges = text_bytes(portion["text"])
            words, starts = words_in(data, edges, APART)
            words = words.dictionary_encode()
            document = np.searchsorted(edges, starts, "right") - 1
            matrix = Shard.of(document, words.indices.to_numpy().astype(np.int64), len(portion))
            rows = pa.array(matrix.edges, pa.int32())
            whole = pa.table({
                "doc_id": portion["doc_id"], "part": portion["part"],
                "n_chars": np.diff(edges) - _sums(CONTINUES[data], edges), "n_capitals": _sums(CAPITAL[data], edges),
                "marked": _sums(MARK[data], edges) > 0,
                "digest": pa.array([hashlib.md5(data[a:b]).digest() for a, b in zip(edges, edges[1:])], pa.binary()),
                "terms": pa.ListArray.from_arrays(rows, pa.array(matrix.terms, pa.int32())),
                "counts": pa.ListArray.from_arrays(rows, pa.array(matrix.counts, pa.int32()))})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, whole.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(whole)
            n = len(words.dictionary)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n + 1, shard)), pa.concat_arrays([pa.array(np.arange(n), pa.int32()), pa.nulls(1, pa.int32())]),
                 pa.concat_arrays([words.dictionary.cast(pa.string()), pa.nulls(1, pa.string())]),
                 pa.concat_arrays([pa.nulls(n, pa.binary()), pa.array([sink.getvalue().to_pybytes()], pa.binary())])],
                ["shard", "code", "word", "whole"])
            shard += 1


def _counted(group: pa.Table) -> pa.Table:
    """Words and distinct words of a shard's documents, from its matrix in the common dictionary."""
    held = pc.is_valid(group["whole"])
    entries = group.filter(pc.invert(held))
    term = np.zeros(len(entries), np.int64)
    term[entries["code"].to_numpy()] = entries["term"].to_numpy()
    rows = pa.ipc.open_stream(group["whole"].filter(held)[0].as_py()).read_all().combine_chunks()
    terms, counts = rows["terms"].combine_chunks(), rows["counts"].combine_chunks()
    matrix = Shard(terms.offsets.to_numpy(), term[terms.values.to_numpy()], counts.values.to_numpy())
    return rows.drop_columns(["terms", "counts"]).append_column("n_words", pa.array(matrix.row_sums(), pa.int64())).append_column(
        "n_distinct", pa.array(matrix.row_entries(), pa.int64()))


def text_facts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``part``): counts of words, distinct words, characters and capitals,
    whether the text holds one of ``MARKS``, and a digest that equal texts share.

    A NULL text counts as empty.
    """
    shards = saved(docs.select("doc_id", "part", "text").mapInArrow(_shards, SHARDS), "shards")
    # A word's number in the common dictionary is its first place: the shard, and its code there.
    first = Window.partitionBy("word").orderBy("shard", "code")
    term = F.shiftleft(F.first("shard").over(first), 31) + F.first("code").over(first)
    encoded = shards.where("whole is null").select("shard", "code", term.alias("term"))
    whole = shards.where("whole is not null").select("shard", "code", "whole")
    return (encoded.unionByName(whole, allowMissingColumns=True)
            .groupBy("shard").applyInArrow(_counted, f"{FACTS}, n_words long, n_distinct long"))


def _orders() -> list[tuple[str, int, int, int]]:
    """``(order, step, the step's filter, the filters before it)`` for every order, filters as bits."""
    return [("".join(order), i + 1, 1 << LETTERS.index(letter), sum(1 << LETTERS.index(x) for x in order[:i]))
            for order in permutations(LETTERS) for i, letter in enumerate(order)]


def failures(facts: DataFrame) -> DataFrame:
    """``fails``, the filters A to D that each row fails, as bits."""
    tests = [F.col("n_words") < LEAST_WORDS, 100 * F.col("n_distinct") < LEAST_DISTINCT * F.col("n_words"),
             100 * F.col("n_capitals") > MOST_CAPITALS * F.col("n_chars"), F.col("marked")]
    return facts.withColumn("fails", sum((F.when(t, 1 << i).otherwise(0) for i, t in enumerate(tests)), F.lit(0)))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every place of every order, for each language of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``
    for some of them.  Returns for each ``part`` (a language, empty for NULL), ``filter_order`` and
    ``step``: documents ``kept`` after it, ``removed`` by it, ``redundant`` (it would remove them,
    but they are gone), ``unique_fails`` (no other filter would), ``good_lost`` and ``toxic_lost``
    (removed ones of good quality, or toxic), and ``shapley``, what the filter removes
    over all orders together.

    A NULL text counts as empty.  Of equal texts the row with the smallest id passes
    filter E, one without an id only if none has one, and one row if an id is repeated.
    A document counts as good or toxic if any of its labels says so.
    """
    facts = failures(text_facts(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(c) == 1, F.lit(False)).alias(c) for c in ("quality", "toxic")])
    known = facts.join(marks, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("quality", "toxic")})
    judged = saved(known.select("doc_id", "part", "digest", "fails", "quality", "toxic"), "judged")

    # Every row fails E, except the first of each text: so no text's rows have to meet.
    kinds, last = ["part", "fails", "quality", "toxic"], 1 << LETTERS.index("E")
    first = judged.groupBy("digest").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *kinds)).alias("first"))
    groups = judged.groupBy(*kinds).agg(F.count("*").alias("n"))
    firsts = first.select("first.*").groupBy(*kinds).agg(F.count("*").alias("n"))
    again = F.col("fails").bitwiseOR(F.lit(last)).alias("fails")
    tally = (groups.select("part", again, "quality", "toxic", "n")
             .union(firsts.select("part", again, "quality", "toxic", -F.col("n")))
             .union(firsts.select(*kinds, "n")))

    orders = F.array(*[F.struct(F.lit(order).alias("filter_order"), F.lit(step).alias("step"), F.lit(own).alias("own"), F.lit(before).alias("before"))
                       for order, step, own, before in _orders()])
    tried = tally.groupBy(*kinds).agg(F.sum("n").alias("n")).select("*", F.inline(orders))
    fails_own = F.col("fails").bitwiseAND(F.col("own")) != 0
    gone = F.col("fails").bitwiseAND(F.col("before")) != 0
    removed = fails_own & ~gone

    def documents(condition, name):
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)

    # In an equal share of all orders, each filter that a document fails comes first among those.
    share = F.expr(f"{len(_orders()) // len(LETTERS)} div greatest(bit_count(fails), 1)")
    return tried.groupBy("part", "filter_order", "step").agg(
        documents(~fails_own & ~gone, "kept"), documents(removed, "removed"), documents(fails_own & gone, "redundant"),
        documents(F.col("fails") == F.col("own"), "unique_fails"), documents(removed & F.col("quality"), "good_lost"),
        documents(removed & F.col("toxic"), "toxic_lost"),
        F.sum(F.when(fails_own, F.col("n") * share).otherwise(0)).alias("shapley"))


def corpus_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The interaction of the five filters over all documents."""
    return audit_filters(table(spark, root, "documents"), table(spark, root, "labels"))
