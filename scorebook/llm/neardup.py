"""Near-duplicate documents by SuperMinHash, banding, verification and union-find.

1. One pass over the texts gives the size of each shingle set and one key for each
   band of its signature.
2. Equal texts become one node before anything is compared.
3. Nodes that share a band key fall into one bucket.  Each is first compared with the
   bucket's head, its smallest node, and only once however many buckets they share.
   That links most copies, so that a large group of them costs little more than its size.
4. In buckets that are not one group by then, the members outside the head's group are
   compared with all others.  So every pair of a bucket is either compared or linked already.
5. Links are merged into groups.

Comparisons are exact: whole texts meet in tasks of bounded size, where an inverted index
over the full sets gives every intersection.  A task returns only a spanning forest of its
links, never the pairs.

The bands follow from the similarity asked for.  A pair at exactly 0.85 is missed once in
12,000 times (16 bands of 5 slots) and one at 0.80 once in 38,000 (20 bands of 4), a more
similar pair less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.components import Forest, components
from scorebook.llm.staging import discard, few_or_shuffled, remember_only, saved, table
from scorebook.llm.superminhash import SLOTS, forget_words, mix, shingles, signature

ROWS = (5, 4, 2, 1)  # slots that a band may have; fewer find less similar pairs and compare more
MISSED = 1e-4  # share of the pairs at the threshold that may never meet
BLOCK_SHINGLES = 250_000  # shingles that one block of texts holds


def missed(percent: int, rows: int) -> float:
    """Chance that a pair of that similarity shares no band of ``rows`` slots."""
    return (1 - (percent / 100) ** rows) ** (SLOTS // rows)


def band_rows(percent: int) -> int:
    """The most slots a band can have for ``MISSED`` to hold at that similarity, or else one."""
    return next((rows for rows in ROWS if missed(percent, rows) <= MISSED), ROWS[-1])


def _band_keys(rows: int):
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remember_only(forget_words)
        for batch in batches:
            sizes, keys = [], []
            for text in batch["text"]:
                items = shingles(text.as_py())
                sizes.append(len(items))
                key = np.zeros(SLOTS // rows, np.uint64)
                for column in signature(items).reshape(-1, rows).T:
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
                keys.append(key.view(np.int64) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "bands"])

    return keyed


def intersections(sets: list[np.ndarray], asked: int) -> Iterator[np.ndarray]:
    """For each of the first ``asked`` sets in turn, the size of its intersection with every set."""
    lengths = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), lengths)[np.argsort(codes, kind="stable")]
    ends = np.cumsum(np.bincount(codes))
    begins = np.concatenate([[0], ends[:-1]])
    at = 0
    for n in lengths[:asked]:
        mine = codes[at: at + n]
        at += n
        first, many = begins[mine], ends[mine] - begins[mine]
        shift = np.repeat(first - np.concatenate([[0], np.cumsum(many)[:-1]]), many)
        yield np.bincount(owner[np.arange(len(shift)) + shift], minlength=len(sets))


def _linker(percent: int):
    """Links between the texts of a group that ask and all of its texts."""
    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by([("asks", "descending"), ("node", "ascending")])
        ids = group["node"].to_numpy()
        sets = [shingles(t.as_py()) for t in group["text"]]
        size = np.array([len(s) for s in sets])
        forest = Forest(len(ids))
        for i, both in enumerate(intersections(sets, pc.sum(group["asks"].cast(pa.int64())).as_py())):
            linked = np.nonzero(100 * both >= percent * (size + size[i] - both))[0]
            forest.join(i, linked[linked != i])
        roots = forest.roots()
        return pa.table({"a": ids, "b": ids[roots]}).filter(pa.array(roots != np.arange(len(ids))))

    return link


def _links(asking: DataFrame, asked: DataFrame, texts: DataFrame, place: list[str], percent: int) -> DataFrame:
    """Compare the texts of ``asking`` with those of ``asked`` at the same ``place``."""
    meeting = asking.withColumn("asks", F.lit(True)).unionByName(asked.withColumn("asks", F.lit(False)))
    return saved(meeting.join(texts, ["node", "text_key"]).select(*place, "node", "text", "asks")
                 .groupBy(*place).applyInArrow(_linker(percent), "a long, b long"), "forests")


def _blocks(shingles: Column) -> Column:
    return F.ceil(shingles / BLOCK_SHINGLES).cast("int")


def _block(of: str) -> Column:
    return F.pmod(F.xxhash64("node", "text_key"), of).cast("int")


def _every(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _compare_with_heads(placed: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links of every node with the heads of its buckets."""
    pairs = saved(placed.where("text_key != head.text_key").select("head", "node", "text_key", "size").distinct(), "pairs")
    heads = pairs.groupBy("head").agg(_blocks(F.sum("size")).alias("blocks"))
    asked = pairs.join(heads, "head").select("head", _block("blocks").alias("block"), "node", "text_key")
    asking = heads.select("head", _every("blocks").alias("block"), "head.node", "head.text_key")
    links = _links(asking, asked, texts, ["head", "block"], percent)
    discard(pairs)
    return links


def _compare_the_rest(placed: DataFrame, groups: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links of the nodes that are not in the group of their bucket's head yet."""
    member = placed.join(groups, "node", "left").withColumn("own", F.coalesce("component", "node")).drop("component")
    main = F.max(F.when(F.col("text_key") == F.col("head.text_key"), F.col("own")))
    members = [F.bit_xor(F.xxhash64("text_key", F.lit(seed))).alias(f"members_{seed}") for seed in (0, 1)]
    buckets = member.groupBy("band", "key").agg(
        main.alias("main"), F.min("own").alias("low"), F.max("own").alias("high"), F.count("*").alias("n"), F.sum("size").alias("total"), *members)
    # Buckets with the same members are compared once.
    open_buckets = (buckets.where("n > 2 and low != high").groupBy("n", "members_0", "members_1", "main", "total")
                    .agg(F.min(F.struct("band", "key")).alias("first")).select("first.*", "main", "total"))
    rest = saved(member.join(open_buckets, ["band", "key"]).withColumn("outside", F.col("own") != F.col("main")), "rest")
    sizes = rest.where("outside").groupBy("band", "key").agg(_blocks(F.sum("size")).alias("rows"))
    dealt = rest.join(sizes, ["band", "key"]).withColumn("columns", _blocks(F.col("total")))
    place = ["band", "key", "i", "j"]
    asking = dealt.where("outside").select("band", "key", _block("rows").alias("i"), _every("columns").alias("j"), "node", "text_key")
    asked = dealt.select("band", "key", _every("rows").alias("i"), _block("columns").alias("j"), "node", "text_key")
    links = _links(asking, asked, texts, place, percent)
    discard(rest)
    return links


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their shingle sets share at least ``percent`` in a
    hundred of their union; a group is whatever links reach.  Returns, for each row,
    ``doc_id``, ``n_shingles`` (0 for a NULL, empty or blank text),
    ``component_id`` (the smallest ``doc_id`` of the group) and ``kept``, true for that
    document.

    A text without words links with nothing.  Rows that repeat a ``doc_id`` count as
    one document and are returned each.  A row without ``doc_id`` joins the group of
    an equal text; otherwise it stays alone, kept, without ``component_id``.  Other
    columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.unhex(F.md5("text")))
    signed = saved(texts.mapInArrow(_band_keys(band_rows(percent)), "doc_id long, text_key binary, n_shingles long, bands array<long>"), "signed")

    worded = signed.where("n_shingles > 0 and doc_id is not null")
    nodes = saved(worded.groupBy("text_key").agg(
        F.min("doc_id").alias("node"), F.min("n_shingles").alias("size"), F.min("bands").alias("bands")), "nodes")

    banded = nodes.select("node", "text_key", "size", F.posexplode("bands").alias("band", "key"))
    shared = (banded.groupBy("band", "key").agg(F.count("*").alias("n"), F.min(F.struct("node", "text_key")).alias("head"))
              .where("n > 1").drop("n"))
    placed = saved(banded.join(shared, ["band", "key"]), "placed")
    wanted = few_or_shuffled(saved(placed.select("node", "text_key").distinct(), "wanted"))
    found = saved(texts.withColumnRenamed("doc_id", "node").join(wanted, ["node", "text_key"]).dropDuplicates(["node", "text_key"]), "texts")
    links = _compare_with_heads(placed, found, percent)
    # A repeated doc_id with several texts has one node for each: its smallest id ties them.
    groups = saved(components(links), "groups")
    more = _compare_the_rest(placed, groups, found, percent)
    discard(placed, found)
    if more.head(1):
        groups = saved(components(links.union(more)), "groups")

    named = signed.join(nodes.select("text_key", "node"), "text_key", "left").join(groups, "node", "left")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    return (named.select("doc_id", "n_shingles", group.alias("component_id"))
            .withColumn("kept", F.when(F.col("component_id").isNull(), True).otherwise(F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))))


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicates(table(spark, root, "documents"))
