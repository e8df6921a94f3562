"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Texts are cut into blocks, and each block writes its sequence of words as codes with a
small dictionary of its own.  Then, for phrases of two words, of three and so on:

1. The counts of all blocks are summed; what is frequent enough gets an id.
2. Each block gets back the ids of its own frequent entries, by a join.
3. It ranks them by frequency and counts neighbours.  The pairs fall into square tiles
   of ranks.  Tiles with many pairs are counted in an array with a cell for each, the
   others by sorting.  The pairs found are the block's next dictionary.

Two overlapping phrases of two words make one of three, so the same step serves every
length.  All parts of a frequent phrase are frequent, so nothing is lost on the way.  A
block never sees more than its own entries, and no dictionary has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.staging import discard, few_or_shuffled, remember_only, saved, table
from scorebook.llm.textbytes import char_table, portions, text_bytes, words_in

BLOCK = 700_000  # words after which a block ends
TILE = 1 << 10  # ranks along a side of a tile
TILED = 8  # tiles along each side that may be counted by cells
DENSE = TILE * TILE // 8  # pairs from which this is faster than sorting

STOPS = char_table(".,;:!?\n\x0b\x0c\r")
APART = STOPS | char_table(" \t")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32


def _sequence(codes: np.ndarray) -> bytes:
    return pa.compress(codes.astype(np.int32).tobytes(), codec="zstd", asbytes=True) if len(codes) else b""


def _codes(sequence: bytes, length: int) -> np.ndarray:
    raw = pa.decompress(sequence, decompressed_size=4 * length, codec="zstd", asbytes=True) if length else b""
    return np.frombuffer(raw, np.int32)


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of ``texts``, and for each whether a new piece begins with it."""
    data, edges = text_bytes(texts)
    words, starts = words_in(LOWER[data], edges, APART)
    stops = STOPS[data].astype(np.int32)
    begins = edges[:-1][edges[:-1] < len(data)]
    stops[begins] += 1  # a text's first character ends the piece before it
    piece = np.cumsum(stops, dtype=np.int32)[starts]
    return words, np.diff(piece, prepend=-1) != 0


def _encode_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows of two kinds: a block's words with their counts, and its sequence of their codes."""
    remember_only()
    block = TaskContext.get().partitionId() << 32
    texts: dict[str, list] = {}

    def written() -> Iterator[pa.RecordBatch]:
        sequence, known = [], 0
        for lang, parts in texts.items():
            words = pa.concat_arrays([w for w, _ in parts]).dictionary_encode()
            codes, entries = words.indices.to_numpy() + known, len(words.dictionary)
            new = np.flatnonzero(np.concatenate([b for _, b in parts]))
            sequence.append(np.insert(codes, new, -1))
            yield _block_rows(block, codes=np.arange(known, known + entries), lang=pa.array([lang] * entries, pa.string()),
                              word=words.dictionary.cast(pa.string()), n=np.bincount(codes - known, minlength=entries))
            known += entries
        codes = np.concatenate(sequence)
        yield _block_rows(block, n=[len(codes)], seq=[_sequence(codes)])

    size = 0
    for batch in batches:
        for portion in portions(batch):
            for lang in pc.unique(portion["lang"]):
                words, new = _pieces(portion["text"].filter(pc.equal(portion["lang"], lang)))
                if len(words):
                    texts.setdefault(lang.as_py(), []).append((words, new))
                    size += len(words)
            if size >= length:
                yield from written()
                texts, size, block = {}, 0, block + 1
                pa.default_memory_pool().release_unused()
    if size:
        yield from written()


def _block_rows(block: int, n, codes=None, lang=None, word=None, seq=None) -> pa.RecordBatch:
    def column(values, kind):
        return pa.nulls(len(n), kind) if values is None else values if isinstance(values, pa.Array) else pa.array(values, kind)

    return pa.RecordBatch.from_arrays(
        [column([block] * len(n), pa.int64()), column(codes, pa.int32()), column(lang, pa.string()),
         column(word, pa.string()), column(n, pa.int64()), column(seq, pa.binary())],
        ["block", "code", "lang", "word", "n", "seq"])


def count_tiles(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of ranks ``(a, b)``: both columns, their counts, and which of them each pair is."""
    key = a.astype(np.int64) << 32 | b
    which = np.empty(len(a), np.int64)
    rest = np.ones(len(a), bool)
    keys, counts, known = [], [], 0
    tile = np.where((a < TILE * TILED) & (b < TILE * TILED), a // TILE * TILED + b // TILE, TILED * TILED)
    for t in np.flatnonzero(np.bincount(tile, minlength=TILED * TILED + 1)[:-1] >= DENSE):
        here = np.flatnonzero(tile == t)
        cell = a[here] % TILE * TILE + b[here] % TILE
        cells = np.bincount(cell, minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        place = np.zeros(TILE * TILE, np.int64)
        place[used] = np.arange(known, known + len(used))
        which[here], rest[here] = place[cell], False
        keys.append((t // TILED * TILE + used // TILE) << 32 | (t % TILED * TILE + used % TILE))
        counts.append(cells[used])
        known += len(used)
    sparse, where, n = np.unique(key[rest], return_inverse=True, return_counts=True)
    which[rest] = where + known
    found = np.concatenate([*keys, sparse])
    return found >> 32, found & 0xFFFFFFFF, np.concatenate([*counts, n]), which


PAIRS = "block long, code int, a long, b long, n long, seq binary"


def _count_neighbours(group: pa.Table) -> pa.Table:
    """A block's pairs of neighbouring frequent entries, and the sequence of these pairs."""
    whole = pc.is_valid(group["seq"])
    entries = group.filter(pc.invert(whole)).sort_by([("n", "descending"), ("code", "ascending")])
    sequence = group.filter(whole)
    old = _codes(sequence["seq"][0].as_py(), sequence["n"][0].as_py())
    rank = np.full(max(int(old.max(initial=-1)), 0) + 2, -1)  # the last place is for -1, between pieces
    rank[entries["code"].to_numpy()] = np.arange(len(entries))
    ranks = rank[old]
    both = (ranks[:-1] >= 0) & (ranks[1:] >= 0)
    a, b, n, which = count_tiles(ranks[:-1][both], ranks[1:][both])
    new = np.full(len(both), -1)
    new[both] = which
    ends = np.zeros(len(both), bool)
    ends[1:] = both[:-1]
    new = new[both | ends]  # one -1 is enough between runs
    ids, end = entries["id"].to_numpy(), pa.nulls(1, pa.int64())
    block = group["block"][0].as_py()
    found = pa.table({
        "block": pa.array([block] * (len(a) + 1), pa.int64()),
        "code": pa.concat_arrays([pa.array(np.arange(len(a)), pa.int32()), pa.nulls(1, pa.int32())]),
        "a": pa.concat_arrays([pa.array(ids[a], pa.int64()), end]), "b": pa.concat_arrays([pa.array(ids[b], pa.int64()), end]),
        "n": pa.array([*n, len(new)], pa.int64()),
        "seq": pa.concat_arrays([pa.nulls(len(a), pa.binary()), pa.array([_sequence(new)], pa.binary())])})
    return found if len(a) else found.slice(0, 0)


def _longer(blocks: DataFrame, keys: list[str], phrases: DataFrame) -> DataFrame:
    """The pairs of neighbouring ``phrases`` in every block."""
    entries = blocks.where("seq is null").join(few_or_shuffled(phrases.select(*keys, "id")), keys).select("block", "code", "id", "n", F.lit(None).cast("binary").alias("seq"))
    sequences = blocks.where("seq is not null").select("block", "code", F.lit(None).cast("long").alias("id"), "n", "seq")
    return saved(entries.unionByName(sequences).groupBy("block").applyInArrow(_count_neighbours, PAIRS), "neighbours")


def _weakest_cut(words: int) -> Column:
    """The lowest score over all cuts of a phrase of that many words, exact beyond 64 bits."""
    big = "decimal(38,0)"
    cuts = [F.struct(
        F.expr(f"cast(1000 as {big}) * f * n div (cast(heads[{k - 1}] as {big}) * tails[{words - k - 1}])").alias("score"),
        F.lit(k).alias("k"), F.col("heads")[k - 1].alias("l"), F.col("tails")[words - k - 1].alias("r"))
        for k in range(1, words)]
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000, block: int = BLOCK) -> DataFrame:
    """The ``best`` phrases of every language of ``docs`` (``text``, ``lang``).

    Texts, with A-Z in lower case, are split into pieces at ``.,;:!?`` and line ends and
    these into words at spaces and tabs.  A phrase has 2 to ``longest`` words of one piece
    and occurs ``least`` times or more, overlaps included.  Its score is the lowest, over
    all places where it can be cut in two, of ``1000 a n / (l r)``, rounded down: ``a``,
    ``l`` and ``r`` count the phrase and both parts, ``n`` all words of the language.  A
    phrase that only occurs inside one longer phrase is left out.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  Equal
    scores rank by ``a`` and then by text.  Documents without ``lang`` count as ``und``; a
    NULL or empty text has no words; repeated rows count each; other columns are ignored.
    ``block`` is how many words a task looks at together; it doesn't change the result.
    """
    first = saved(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        lambda batches: _encode_blocks(batches, block), "block long, code int, lang string, word string, n long, seq binary"), "blocks")
    blocks = first
    total = first.where("seq is null").groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = blocks.where("seq is null").groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    # ``heads`` and ``tails`` count the first and the last 1, 2, ... words of a phrase.
    phrases = saved(frequent.select(F.monotonically_increasing_id().alias("id"), "lang", "word", F.array("word").alias("words"),
                                    F.array("f").alias("heads"), F.array("f").alias("tails"), "f"), "words")
    keys, levels = ["lang", "word"], []
    for words in range(2, longest + 1):
        longer_blocks = _longer(blocks, keys, phrases)
        if blocks is not first:
            discard(blocks)
        blocks = longer_blocks
        keys = ["a", "b"]
        counted = blocks.where("seq is null").groupBy(*keys).agg(F.sum("n").alias("f")).where(F.col("f") >= least)
        head = phrases.select(F.col("id").alias("a"), "lang", "words", "heads", F.col("f").alias("head"))
        tail = phrases.select(F.col("id").alias("b"), F.element_at("words", -1).alias("last"), "tails", F.col("f").alias("tail"))
        longer = saved(counted.join(head, "a").join(tail, "b").select(
            F.monotonically_increasing_id().alias("id"), "a", "b", "lang", F.concat("words", F.array("last")).alias("words"),
            F.concat("heads", F.array("f")).alias("heads"), F.concat("tails", F.array("f")).alias("tails"), "f", "head", "tail"), "phrases")
        if levels:
            inside = longer.where("f = head").select(F.col("a").alias("id")).union(longer.where("f = tail").select("b"))
            levels[-1] = levels[-1].join(inside, "id", "left_anti")
        levels.append(longer)
        phrases = longer

    scored = reduce(DataFrame.unionByName, [
        level.join(total, "lang").select(
            "lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "n", _weakest_cut(k).alias("cut"))
        for k, level in enumerate(levels, 2)]).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First among a share of a language's phrases each, so that none sends them all to one task.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    ahead = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= best)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language over all documents."""
    return collocations(table(spark, root, "documents"))
