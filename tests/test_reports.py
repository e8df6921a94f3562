"""Input audit and document-id collision report against brute force."""

import os
from collections import Counter

import pytest

from scorebook.jobs.slices import MATCHUP_INPUTS, MATCHUP_SLICES, STATS_INPUTS, STATS_SLICES, Inputs
from scorebook.plans.collisions import document_id_collisions
from scorebook.sources import MissingColumnError
from scorebook.sources.audit import input_column_audit
from scorebook.sources.tables import INPUT_TABLES
from tests.compare import duck


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audit_counts_rows_and_nulls(spark, scale):
    got = {(r.table_name, r.column_name): (r.data_type, r.row_count, r.null_count)
           for r in input_column_audit(spark, _root(scale)).collect()}
    con = duck(_root(scale))
    want = {}
    for t in INPUT_TABLES:
        cols = [c[0] for c in con.sql(f"DESCRIBE {t}").fetchall()]
        n = con.sql(f"SELECT count(*) FROM {t}").fetchall()[0][0]
        for c in cols:
            nulls = con.sql(f'SELECT count(*) FROM {t} WHERE "{c}" IS NULL').fetchall()[0][0]
            want[(t, c)] = (n, nulls)
    assert set(got) == set(want)
    assert {k: v[1:] for k, v in got.items()} == want
    assert got[("batter_games", "seasonAVG")][0] == "double"
    assert got[("batter_games", "ingested_at")][0] == "timestamp"
    assert got[("batter_splits", "year")][0] == "int"


def test_audit_names_missing_column(spark, scratch):
    root = _root("sf0.001")
    for t in INPUT_TABLES:
        df = spark.read.parquet(os.path.join(root, f"{t}.parquet"))
        if t == "running_seasons":
            df = df.drop("CS")
        df.write.parquet(os.path.join(scratch, f"{t}.parquet"))
    with pytest.raises(MissingColumnError, match="running_seasons.*CS"):
        input_column_audit(spark, scratch)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_collisions_match_brute_force(spark, scale):
    got = {(r.slice, r.year, r.id): (r.rows, r.distinct_rows)
           for r in document_id_collisions(spark, _root(scale)).collect()}
    inputs = Inputs(spark, _root(scale), STATS_INPUTS + MATCHUP_INPUTS, persist=False)
    want = {}
    per_slice = {}
    for s in STATS_SLICES + MATCHUP_SLICES:
        df = s.build(inputs)
        cols = df.columns
        per_slice.setdefault(s.query, []).extend(
            (r["year"], r["id"], tuple(r[c] for c in cols)) for r in df.collect())
    for name, rows in per_slice.items():
        groups = {}
        for year, ident, full in rows:
            groups.setdefault((year, ident), Counter())[full] += 1
        for (year, ident), c in groups.items():
            if len(c) > 1:
                want[(name, year, ident)] = (sum(c.values()), len(c))
    assert got == want
    assert any(k[0] == "batter_daily" for k in got)
