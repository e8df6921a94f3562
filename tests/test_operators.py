"""Generic operators on rows built here, odd rows included."""

# Values here are made up for the tests.

import math
from collections import Counter

from pyspark.sql import functions as F

from scorebook.operators import approx_distinct_by, key_collisions, last_by, last_per_key


def test_last_by_orders_nulls_and_nan(spark):
    rows = [
        ("a", 1, None, 1.0),
        ("a", 2, None, None),          # later, NULL value: chosen, stays NULL
        ("b", 1, 5, 0.1),
        ("b", 1, 5, float("nan")),     # tie on order: NaN sorts above every number
        ("c", None, None, 2.0),
        ("c", 0, None, None),          # NULL order value sorts lowest
    ]
    df = spark.createDataFrame(rows, "k string, o1 int, o2 int, v double")
    got = {r.k: r.v for r in df.groupBy("k").agg(last_by("v", "o1", "o2").alias("v")).collect()}
    assert got["a"] is None and math.isnan(got["b"]) and got["c"] is None


def test_last_per_key_deals_rows_before_it_sorts_them(spark):
    """A task that sorted what it reads would hold a whole file's rows."""
    df = spark.range(10).selectExpr("id % 3 as k", "cast(id as string) as s")
    plan = last_per_key(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    before, after = plan.split("Exchange", 1)
    assert "Aggregate" in before and "Aggregate" not in after and "Sort" not in after


def test_last_per_key_flags_keys_with_different_rows(spark):
    rows = [(1, "x", 1), (1, "x", 1), (2, "y", 1), (2, "y", 2), (3, None, None), (3, "z", None)]
    df = spark.createDataFrame(rows, "k int, s string, n int")
    got = {r.k: (r.s, r.n, r.colliding) for r in last_per_key(df, ["k"]).collect()}
    assert got == {1: ("x", 1, False), 2: ("y", 2, True), 3: ("z", None, True)}


def test_key_collisions_against_brute_force(spark):
    rows = [(k % 7, k % 3, (k * 5) % 4) for k in range(60)] + [(1, 1, None), (1, 1, None)]
    df = spark.createDataFrame(rows, "year int, id int, v int")
    got = {(r.year, r.id): (r.rows, r.distinct_rows) for r in key_collisions(df, ["year", "id"]).collect()}
    groups = {}
    for y, i, v in rows:
        groups.setdefault((y, i), Counter())[v] += 1
    want = {k: (sum(c.values()), len(c)) for k, c in groups.items() if len(c) > 1}
    assert got == want


def test_bucketed_distinct_counts_are_exact_for_small_groups(spark):
    rows = [(g, v) for g in range(5) for v in range(g * 7) for _ in range(2)] + [(9, None)]
    df = spark.createDataFrame(rows, "g int, v int")
    out = approx_distinct_by(df, ["g"], "v", "n", buckets=4,
                             extra=[F.count(F.lit(1)).alias("rows")])
    got = {r.g: (r.n, r.rows) for r in out.collect()}
    assert got == {**{g: (g * 7, g * 14) for g in range(1, 5)}, 9: (0, 1)}


def test_rows_with_swapped_nulls_collide(spark):
    from scorebook.operators.dedup import key_collisions
    rows = [("a", None, 1, [None, 1]), ("a", 1, None, [None, 1]), ("b", 1, 1, [None, 1]), ("b", 1, 1, [1, None]), ("c", 1, 1, None), ("c", 1, 1, None)]
    df = spark.createDataFrame(rows, "id string, x int, y int, z array<int>")
    assert sorted(tuple(r) for r in key_collisions(df, ["id"]).collect()) == [("a", 2, 2), ("b", 2, 2)]
