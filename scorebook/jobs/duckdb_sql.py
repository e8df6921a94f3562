"""What the jobs leave in the store, restated as DuckDB SQL for the tests.

A slice stores one document per ``(year, id)``, so the documents per year
are the distinct ids per year of the slice's rows.
"""

from __future__ import annotations

from scorebook.plans.duckdb_sql import (
    BATTER_DAILY,
    BATTER_PROFILE,
    BATTER_SITUATION,
    BATTER_YEARLY,
    FIELDER_YEARLY,
    MATCHUP_BATTERS,
    MATCHUP_DOCUMENTS,
    MATCHUP_PITCHERS,
    PITCHER_DAILY,
    PITCHER_PROFILE,
    PITCHER_SITUATION,
    PITCHER_YEARLY,
    RUNNER_YEARLY,
    TEAM_DOCUMENTS,
)


def _documents(container: str, data_type: str, rows_sql: str) -> str:
    return f"""
SELECT '{container}' AS container, '{data_type}' AS data_type, year, count(DISTINCT id) AS documents
FROM ({rows_sql}) GROUP BY year
"""


_TEAMS = f"""
SELECT 'team' AS container, data_type, year, count(DISTINCT id) AS documents
FROM ({TEAM_DOCUMENTS}) GROUP BY data_type, year
"""

STATS_JOB = "UNION ALL".join([
    _documents("fielder", "yearly", FIELDER_YEARLY),
    _documents("runner", "yearly", RUNNER_YEARLY),
    _TEAMS,
    _documents("batter", "yearly", BATTER_YEARLY),
    _documents("batter", "daily", BATTER_DAILY),
    _documents("batter", "situation", BATTER_SITUATION),
    _documents("pitcher", "yearly", PITCHER_YEARLY),
    _documents("pitcher", "daily", PITCHER_DAILY),
    _documents("pitcher", "situation", PITCHER_SITUATION),
    _documents("consolidated", "batter", BATTER_PROFILE),
    _documents("consolidated", "pitcher", PITCHER_PROFILE),
])

MATCHUP_JOB = "UNION ALL".join([
    _documents("versus", "versus", MATCHUP_DOCUMENTS),
    _documents("versus", "player_pitcher", MATCHUP_PITCHERS),
    _documents("versus", "player_batter", MATCHUP_BATTERS),
])

MATCHUP_JOB_RERUN = """
SELECT * FROM (VALUES ('versus', 0::BIGINT, 0::BIGINT), ('player_pitcher', 0::BIGINT, 0::BIGINT),
                      ('player_batter', 0::BIGINT, 0::BIGINT))
  AS t(data_type, rows_written, years_rewritten)
"""

STATS_JOB_RERUN = """
SELECT container, data_type, 0::BIGINT AS rows_written, 0::BIGINT AS years_rewritten
FROM (VALUES ('fielder', 'yearly'), ('runner', 'yearly'), ('team', 'batter'), ('team', 'pitcher'), ('team', 'fielder'),
             ('team', 'runner'), ('batter', 'yearly'), ('batter', 'daily'), ('batter', 'situation'),
             ('pitcher', 'yearly'), ('pitcher', 'daily'), ('pitcher', 'situation'), ('consolidated', 'batter'),
             ('consolidated', 'pitcher')) AS t(container, data_type)
"""

GAME_LOG_INTAKE = "UNION ALL".join(f"""
SELECT '{role}' AS role, year(date)::INT AS year, sum(sent)::BIGINT AS delivered, sum(sent - 1)::BIGINT AS resent,
  count(*) FILTER (NOT usable) AS set_aside, count(*) FILTER (usable) AS stored
FROM (SELECT *, coalesce({usable}, FALSE) AS usable FROM (SELECT *, count(*) AS sent FROM {role}_games GROUP BY ALL))
GROUP BY ALL
""" for role, usable in (
    ("batter", "AB >= 0 AND H >= 0 AND SO >= 0 AND H <= AB"),
    ("pitcher", "H >= 0 AND HR >= 0 AND BB >= 0 AND HBP >= 0 AND SO >= 0 AND R >= 0 AND ER >= 0 AND ER <= R")))

TABLES: dict[str, str] = {
    "game_log_intake": GAME_LOG_INTAKE,
    "stats_job": STATS_JOB,
    "stats_job_rerun": STATS_JOB_RERUN,
    "matchup_job": MATCHUP_JOB,
    "matchup_job_rerun": MATCHUP_JOB_RERUN,
}
