"""SimHash fingerprints of whole texts, in SQL expressions only.

The terms of a text are its pairs of neighbouring words.  Each term hashes to 128
bits and votes on every bit of the fingerprint, for it where its own bit is set and
against it elsewhere, with a weight that follows the length of the words; pairs of
short, common words say little.  Long strings, and scripts that may not part words by
spaces, are cut into overlapping runs of characters, which count as words.  Texts that share most terms agree in most bits.

Votes are counted four to a 64-bit number: the number's four 16-bit lanes add up side
by side, and long texts are counted in parts that cannot overflow a lane.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.staging import saved, table

HALVES = 2  # 64-bit parts of a fingerprint
BITS = 64 * HALVES
HEAVIEST = 15  # the largest weight of a term
PART = 2048  # terms counted together: PART * HEAVIEST fits a lane and leaves the sign bit alone
LONGEST = 20  # characters of a word that stays whole
RUN = 3  # characters in a run
BLOCK_ROWS = 500  # documents that stand in order in one block
MAX_BLOCKS = 10_000  # bounds what one task orders when blocks are chained

_LANES = 0x0001_0001_0001_0001


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """The fingerprint of each row's ``text``: an array of ``HALVES`` 64-bit numbers.

    ``keys`` name the columns that identify a row; they are returned with ``fingerprint``.  When
    ``texts`` is already partitioned by some of them, nothing is shuffled.  Equal texts have equal
    fingerprints; a NULL, empty or blank text has all bits unset.
    """
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), "[\\s,.]+")
    pairs = (texts.select(*keys, _runs(words).alias("a")).withColumn("b", F.slice("a", 2, F.size("a")))
             .select(*keys, F.posexplode(F.arrays_zip("a", "b")).alias("at", "pair")))
    hashed = pairs.select(
        *keys, F.floor(F.col("at") / PART).alias("part"),
        F.least(F.length("pair.a") + F.coalesce(F.length("pair.b"), F.lit(0)), F.lit(HEAVIEST)).cast("long").alias("w"),
        *(F.xxhash64("pair.a", "pair.b", F.lit(i)).alias(f"h{i}") for i in range(HALVES)))
    votes = {f"v{i}_{s}": F.sum(F.col("w") * F.shiftrightunsigned(f"h{i}", s).bitwiseAND(F.lit(_LANES))) for i in range(HALVES) for s in range(16)}
    parts = hashed.groupBy(*keys, "part").agg(F.sum("w").alias("w"), *(v.alias(n) for n, v in votes.items()))
    counts = F.array("w", *(F.shiftrightunsigned(f"v{i}_{b % 16}", b // 16 * 16).bitwiseAND(F.lit(0xFFFF)) for i in range(HALVES) for b in range(64)))
    summed = F.reduce("parts", F.array_repeat(F.lit(0).cast("long"), BITS + 1), lambda x, y: F.zip_with(x, y, lambda m, n: m + n))
    totals = parts.select(*keys, counts.alias("n")).groupBy(*keys).agg(F.collect_list("n").alias("parts")).select(*keys, summed.alias("n"))
    return totals.select(*keys, F.array(*(_signs(F.col("n"), i) for i in range(HALVES))).alias("fingerprint"))


def _runs(words: Column) -> Column:
    """``words`` with those cut up that are long or whose characters mostly take three bytes, as Chinese or Thai ones do."""
    cut = lambda w: (F.length(w) > LONGEST) | (F.octet_length(w) > 2 * F.length(w))
    pieces = F.transform(words, lambda w: F.when(cut(w), F.split(w, "")).otherwise(F.array(w)))
    return F.flatten(F.transform(pieces, lambda p: F.transform(p, lambda _, i: F.concat_ws("", F.slice(p, i + 1, F.lit(RUN))))))


def _signs(votes: Column, half: int) -> Column:
    """The bits of one half that more than half of all weight votes for."""
    return F.reduce(F.reverse(F.slice(votes, 64 * half + 2, 64)), F.lit(0).cast("long"),
                    lambda bits, n: F.shiftleft(bits, 1).bitwiseOR((2 * n > votes[0]).cast("long")))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return reduce(Column.__add__, (F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(HALVES)))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits in which two fingerprints agree."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def readable(fingerprint: Column) -> Column:
    """Fixed-width hexadecimal form."""
    return F.lower(F.concat(*(F.lpad(F.hex(fingerprint[i]), 16, "0") for i in range(HALVES))))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int, spare: int = 2) -> DataFrame:
    """Every pair of a query's and a document's fingerprint that differ in at most ``radius`` bits.

    Both tables have an ``id`` and a ``fingerprint``.  Bits are cut into ``radius + spare``
    blocks.  Two fingerprints within the radius agree in ``spare`` blocks at least, so there
    is a table for each choice of that many blocks, keyed by their bits, and a pair meets in
    one of them.  Returns ``fingerprint``, ``other`` and their ``distance``, once for each pair
    of different or equal values; equal fingerprints are compared once, whoever holds them.
    """
    cuts = [BITS * i // (radius + spare) for i in range(radius + spare + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x

    def keyed(df: DataFrame, name: str) -> DataFrame:
        tables = [F.struct(F.lit(t).alias("t"), *(F.col("fingerprint")[i].bitwiseAND(F.lit(signed(sum(chosen) >> 64 * i & (1 << 64) - 1))).alias(f"k{i}") for i in range(HALVES)))
                  for t, chosen in enumerate(combinations(masks, spare))]
        return df.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.explode(F.array(*tables)).alias("key"))

    near = distance(F.col("fingerprint"), F.col("other"))
    return (keyed(queries, "fingerprint").join(keyed(fingerprints, "other"), "key").where(near <= radius)
            .select("fingerprint", "other", near.alias("distance")).distinct())


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in blocks of descending ``doc_id``, ready for ``F.lead``.

    Adds ``block``, ``rank`` (to order a block by) and ``borrowed``: each block ends with a borrowed
    copy of the next block's first row, the last block with that of the very first, so that every
    row finds its successor without a sort of all rows in one task.
    """
    rank = F.struct(F.coalesce(-F.col("doc_id"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("tie"))
    known = docs.where("doc_id is not null")
    blocks = min(MAX_BLOCKS, known.count() // BLOCK_ROWS + 1)
    cuts = known.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    # Rows without an id come last, in the block of the smallest ids.
    placed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("double"), F.lit(-float("inf"))).alias("place"))
    if cuts:
        splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
        placed = Bucketizer(splits=splits, inputCol="place", outputCol="bucket").transform(placed)
    else:
        placed = placed.withColumn("bucket", F.lit(0))
    placed = placed.select("doc_id", "text", (-F.col("bucket")).cast("int").alias("block"), rank.alias("rank"))
    first = saved(placed.groupBy("block").agg(F.min("rank").alias("rank")), "first")
    chain = Window.orderBy("block")
    lender = first.select(F.coalesce(F.lag("block").over(chain), F.max("block").over(Window.partitionBy())).alias("to"), "block", "rank")
    borrowed = (placed.join(F.broadcast(lender), ["block", "rank"]).dropDuplicates(["to"])
                .select("doc_id", "text", F.col("to").alias("block"), "rank", F.lit(True).alias("borrowed")))
    return placed.withColumn("borrowed", F.lit(False)).unionByName(borrowed)


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How far fingerprints tell an edited text from another document.

    The last third of each text is replaced by as many characters from the start of the next
    document in descending ``doc_id``.  Returns, for each row of ``docs``, ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness of its fingerprint to
    the edited text's (``near_edited``) and the next document's (``near_next``).

    A NULL text counts as empty.  Rows without ``doc_id`` come last, and rows that share one
    are ordered by a hash of their texts.  A lone document is its own successor.
    """
    rows = with_next(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    order = Window.partitionBy("block").orderBy("borrowed", "rank")
    rows = rows.withColumns({"next_text": F.lead("text").over(order), "row": F.row_number().over(order)})
    n = F.length("text")
    tail = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - tail), F.substring("next_text", F.lit(1), tail))
    rows = (rows.select("block", "row", "borrowed", "doc_id", n.cast("long").alias("n_chars"), F.posexplode(F.array("text", F.coalesce(edited, F.lit("")))).alias("edited", "text"))
            .withColumn("sha256", F.when(F.col("edited") == 1, F.sha2("text", 256))))

    keys = ["block", "row", "borrowed", "doc_id", "n_chars", "edited", "sha256"]
    of = lambda column, edited: F.max(F.when(F.col("edited") == edited, F.col(column)))
    found = (fingerprints(rows, keys).groupBy("block", "row", "borrowed", "doc_id", "n_chars")
             .agg(of("sha256", 1).alias("edited_sha256"), of("fingerprint", 0).alias("own"), of("fingerprint", 1).alias("changed")))
    found = found.withColumn("next", F.lead("own").over(Window.partitionBy("block").orderBy("row"))).where("not borrowed")
    own, changed = F.col("own"), F.col("changed")
    return found.select("doc_id", "n_chars", "edited_sha256", readable(own).alias("fingerprint"), readable(changed).alias("edited_fingerprint"),
                        likeness(own, changed).alias("near_edited"), likeness(own, F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, of their edited texts, and how alike they are."""
    return edited_likeness(table(spark, root, "documents"))
