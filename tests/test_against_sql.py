"""Every table with a SQL statement matches it, at two scales and on odd data."""

import os

import pytest

from scorebook.plans import batting, collisions, current, fielding, form, leaders, matchups, pitching, players, teams
from scorebook.plans.duckdb_sql import TABLES as PLAN_SQL
from scorebook.plans.reports_sql import TABLES as REPORT_SQL
from scorebook.sources import audit, roster
from scorebook.sources.audit_sql import TABLES as AUDIT_SQL
from scorebook.sources.roster_sql import TABLES as ROSTER_SQL
from tests.compare import assert_same, duck

TABLES = {**PLAN_SQL, **REPORT_SQL, **ROSTER_SQL, **AUDIT_SQL}

BUILDERS = {
    **{n: getattr(batting, n) for n in (
        "batting_totals", "batter_last_average", "batter_season_assembly", "batter_yearly",
        "qualified_batters", "batter_daily", "batter_situation", "batter_split_classes",
        "batter_handedness", "batter_profile", "late_rows_affected_seasons")},
    **{n: getattr(pitching, n) for n in (
        "pitching_totals", "pitching_decisions", "pitcher_last_era", "pitcher_innings",
        "pitcher_yearly", "qualified_pitchers", "pitcher_daily", "pitcher_situation",
        "pitcher_split_classes", "pitcher_handedness", "pitcher_profile")},
    "fielder_yearly": fielding.fielder_yearly,
    "runner_yearly": fielding.runner_yearly,
    "player_positions": fielding.player_positions,
    "team_documents": teams.team_documents,
    "matchup_documents": matchups.matchup_documents,
    "matchup_pitchers": matchups.matchup_pitchers,
    "matchup_batters": matchups.matchup_batters,
    "career_matchups": matchups.career_matchups,
    "batter_recent_form": form.batter_recent_form,
    "season_leaders": leaders.season_leaders,
    "season_record_reconciliation": players.season_record_reconciliation,
    "player_master": players.player_master,
    "document_id_collisions": collisions.document_id_collisions,
    "batter_current_season": current.batter_current_season,
    "input_column_audit": audit.input_column_audit,
    "roster_ids": roster.roster_ids,
    "roster_games": roster.roster_games,
}


def test_every_sql_table_has_a_builder():
    assert set(TABLES) == set(BUILDERS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TABLES))
def test_matches_sql(spark, scale, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = BUILDERS[name](spark, root)
    assert_same(df, duck(root), TABLES[name])


@pytest.mark.parametrize("name", ["batter_yearly", "pitcher_yearly", "late_rows_affected_seasons",
                                  "batter_daily", "fielder_yearly", "runner_yearly"])
def test_matches_sql_with_ansi_on_in_another_time_zone(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    old = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = BUILDERS[name](spark, root)
        assert_same(df, duck(root), TABLES[name])
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
