"""Sketch-based tables stay within their stated error of the exact answer."""

import os

import pytest

from scorebook.plans import batting, pitching
from scorebook.plans.duckdb_sql import BATTER_YEARLY
from tests.compare import duck


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_batters_faced_within_error(spark, scale):
    got = {(r.pitcher_id, r.year): r.batters_faced
           for r in pitching.approx_batters_faced(spark, _root(scale)).collect()}
    exact = dict(((p, y), n) for p, y, n in duck(_root(scale)).sql(
        "SELECT pitcher_id, year, count(DISTINCT batter_id) FROM matchups GROUP BY ALL").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[k] - n) / n for k, n in exact.items()]
    assert all(got[k] == n for k, n in exact.items() if n <= 20)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_season_players_within_error(spark, scale):
    got = {r.year: (r.players, r.game_rows)
           for r in batting.approx_season_players(spark, _root(scale)).collect()}
    exact = {y: (n, rows) for y, n, rows in duck(_root(scale)).sql(
        "SELECT year(date), count(DISTINCT id), count(*) FROM batter_games GROUP BY ALL").fetchall()}
    assert set(got) == set(exact)
    for y, (n, rows) in exact.items():
        players, game_rows = got[y]
        assert game_rows == rows
        if n < 100:
            assert players == n
        else:
            assert abs(players - n) <= 0.02 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ops_quantiles_ranks_within_one_percent(spark, scale):
    got = {r.year: r for r in batting.approx_ops_quantiles(spark, _root(scale)).collect()}
    con = duck(_root(scale))
    values = {}
    for year, ops in con.sql(
            f"SELECT year, OPS FROM ({BATTER_YEARLY}) WHERE is_regulated = 'Y' AND OPS IS NOT NULL"
    ).fetchall():
        values.setdefault(year, []).append(ops)
    assert set(got) == set(values)
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[year]
        assert row.qualified == n
        slack = max(1, 0.01 * n)
        for p, name in ((0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = getattr(row, name)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{name} of {year} is not one of the values"
            target = p * n
            assert min(abs(r - target) for r in ranks) <= slack
