"""Approximate distinct counts and quantiles.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``):
each map task builds a sketch per group and only sketches cross the shuffle,
so a group holding a third of all rows costs one sketch per task, not its
rows.  Small sets stay in the sketch's exact list mode, so small counts come
out exact.  ``lg_k`` sets the accuracy: the relative standard error is about
``1.04 / sqrt(2 ** lg_k)``.

Quantiles use ``percentile_approx``, whose result is always one of the input
values, with a rank error of at most ``1 / accuracy`` of the group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c, lg_k: int = 12) -> Column:
    """Aggregate: estimated number of distinct non-NULL values of ``c``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_by(df: DataFrame, groups, value: str, alias: str, lg_k: int = 12,
                       buckets: int = 64, extra=()) -> DataFrame:
    """Per group, the estimated number of distinct non-NULL ``value``.

    Values are split by hash into ``buckets`` disjoint parts and each part
    is sketched and estimated on its own; a group's count is the sum over
    its parts.  A group holding a large share of all rows is thus merged by
    ``buckets`` tasks instead of one, parts of small groups stay in the
    sketch's exact mode, and the errors of the parts partly cancel.
    ``extra`` aggregates that add up over parts (counts, sums) ride along and
    are summed the same way.
    """
    groups = list(groups)
    part = F.pmod(F.xxhash64(F.col(value)), F.lit(buckets)).alias("part")
    extras = list(extra)
    per_part = df.groupBy(*groups, part).agg(
        approx_distinct(value, lg_k).alias(alias), *extras)
    names = [alias] + [c for c in per_part.columns if c not in groups + ["part", alias]]
    return per_part.groupBy(*groups).agg(*[F.sum(n).alias(n) for n in names])


def approx_quantiles(c, probabilities, accuracy: int = 10000) -> Column:
    """Aggregate: array of approximate quantiles of ``c``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, list(probabilities), accuracy)
