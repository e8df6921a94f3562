"""From raw documents to training sequences.

``STAGES`` lists the steps in order.  Each is a function of ``(spark, docs, root)``, where
``docs`` is what the step before kept and ``root`` the folder of the input tables.  All but
the last return documents with the columns they came with.  ``run`` applies them to the
``documents`` table and writes each step's result, so that a lost executor never sets the
pipeline back by more than a step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import language, neardup, packing, quality
from scorebook.llm.staging import saved, table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language is clear; texts without letters or between languages go.

    The languages are learned from the documents that say theirs; if none does, all stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    judged = language.identify(docs.select(F.struct("*").alias("doc"), F.col("text").alias("text")), model)
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & ~F.col("ambiguous")).select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are more likely good than not, as learned from the ``labels`` table."""
    weights = quality.train(docs, table(spark, root, "labels"))
    columns = dict.fromkeys(["text", *quality.LEVELS])
    rated = quality.rate_quality(docs.select(F.struct("*").alias("doc"), *columns), weights)
    return rated.where(F.col("quality") >= quality.KEEP).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id.

    Rows are told apart by their texts, whether they share an id or have none; texts without words all stay.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("tie"))
    # Written once, so that every later step sees the same row numbers.
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), order.alias("order"), F.struct("*").alias("doc")), "rows")
    groups = neardup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), percent=80)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "order"), "row")
    kept = members.groupBy("component_id").agg(F.min(F.struct("order", "row")).alias("first")).select("first.row")
    return rows.join(saved(kept, "kept"), "row").select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences, similar documents side by side."""
    return packing.pack_documents(docs)


STAGES = [("language", known_language), ("quality", good_quality), ("near duplicates", one_of_each_group), ("packing", packed)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of all documents that every stage keeps."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
