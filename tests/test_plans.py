"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

import os

import pytest

from scorebook.plans import batting, collisions, current, fielding, form, leaders, matchups, pitching, players, teams
from scorebook.sources import audit, roster

QUERIES = {
    **{n: getattr(batting, n) for n in (
        "batter_yearly", "batting_totals", "batter_last_average", "batter_season_assembly",
        "qualified_batters", "batter_daily", "batter_situation", "batter_split_classes",
        "batter_handedness", "batter_profile", "late_rows_affected_seasons",
        "approx_season_players", "approx_ops_quantiles")},
    **{n: getattr(pitching, n) for n in (
        "pitcher_yearly", "pitching_totals", "pitching_decisions", "pitcher_last_era",
        "pitcher_innings", "qualified_pitchers", "pitcher_daily", "pitcher_situation",
        "pitcher_split_classes", "pitcher_handedness", "pitcher_profile", "approx_batters_faced")},
    "fielder_yearly": fielding.fielder_yearly,
    "runner_yearly": fielding.runner_yearly,
    "team_documents": teams.team_documents,
    "matchup_documents": matchups.matchup_documents,
    "matchup_pitchers": matchups.matchup_pitchers,
    "matchup_batters": matchups.matchup_batters,
    "career_matchups": matchups.career_matchups,
    "batter_recent_form": form.batter_recent_form,
    "season_leaders": leaders.season_leaders,
    "season_record_reconciliation": players.season_record_reconciliation,
    "player_master": players.player_master,
    "roster_games": roster.roster_games,
    "input_column_audit": audit.input_column_audit,
    "document_id_collisions": collisions.document_id_collisions,
    "batter_current_season": current.batter_current_season,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(QUERIES[name](spark, root))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_totals_scan_reads_only_the_columns_it_needs(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(batting.batting_totals(spark, root))
    assert "opponent" not in plan and "throwing" not in plan and "seasonAVG" not in plan


def test_game_log_is_scanned_once_for_totals_and_latest_value(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(batting.batter_yearly(spark, root))
    assert plan.count("batter_games.parquet") == 1
    plan = _plan(pitching.pitcher_yearly(spark, root))
    assert plan.count("pitcher_games.parquet") == 1
