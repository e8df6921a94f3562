"""Form, leaders, reconciliation and player records restated as DuckDB SQL for the tests."""

from __future__ import annotations

from scorebook.plans.duckdb_sql import (
    BATTER_LAST_AVERAGE,
    BATTING_TOTALS,
    PITCHER_LAST_ERA,
    PITCHING_TOTALS,
    QUALIFIED_BATTERS,
    QUALIFIED_PITCHERS,
)

_AVERAGE = "round(CAST(CAST(H / NULLIF(AB, 0) AS VARCHAR) AS DECIMAL(38,20)), 3)::DOUBLE"

BATTER_RECENT_FORM = f"""
SELECT *, {_AVERAGE} AS form_AVG FROM (
  SELECT d.id AS player_id, d.date, count(*) AS games, CAST(sum(g.AB) AS BIGINT) AS AB, CAST(sum(g.H) AS BIGINT) AS H
  FROM (SELECT DISTINCT id, date FROM batter_games) d
  JOIN batter_games g ON g.id = d.id AND g.date BETWEEN d.date - 29 AND d.date
  GROUP BY d.id, d.date)
"""

CAREER_MATCHUPS = f"""
SELECT *, {_AVERAGE} AS AVG FROM (
  SELECT pitcher_id, batter_id, count(DISTINCT year) AS seasons, CAST(sum(PA) AS BIGINT) AS PA,
    CAST(sum(AB) AS BIGINT) AS AB, CAST(sum(H) AS BIGINT) AS H, CAST(sum(HR) AS BIGINT) AS HR,
    CAST(sum(BB) AS BIGINT) AS BB, CAST(sum(SO) AS BIGINT) AS SO
  FROM matchups GROUP BY pitcher_id, batter_id)
"""

SEASON_LEADERS = f"""
WITH candidates AS (
  SELECT year, 'HR' AS category, id, HR::DOUBLE AS value FROM ({BATTING_TOTALS})
  UNION ALL SELECT year, 'RBI', id, RBI FROM ({BATTING_TOTALS})
  UNION ALL SELECT year, 'W', id, W FROM ({PITCHING_TOTALS})
  UNION ALL SELECT year, 'SO', id, SO FROM ({PITCHING_TOTALS})
  UNION ALL SELECT year, 'AVG', id, AVG FROM ({BATTER_LAST_AVERAGE})
    WHERE (id, year) IN (SELECT (player_id, year) FROM ({QUALIFIED_BATTERS}))
  UNION ALL SELECT year, 'ERA', id, ERA FROM ({PITCHER_LAST_ERA})
    WHERE (id, year) IN (SELECT (player_id, year) FROM ({QUALIFIED_PITCHERS}))),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY year, category
                         ORDER BY CASE category WHEN 'ERA' THEN value ELSE -value END) AS rank
  FROM candidates WHERE value IS NOT NULL)
SELECT year, category, rank, id AS player_id, value FROM ranked WHERE rank <= 5
"""


def _reconciled(role: str, games: str, records: str) -> str:
    return f"""
SELECT '{role}' AS role, id AS player_id, year, coalesce(game_rows, 0) AS game_rows,
  coalesce(game_rows - different, 0) AS resent_rows, coalesce(season_rows, 0) AS season_rows
FROM (SELECT id, CAST(year(date) AS INTEGER) AS year, count(*) AS game_rows FROM {games} GROUP BY ALL)
JOIN (SELECT id, CAST(year(date) AS INTEGER) AS year, count(*) AS different
      FROM (SELECT DISTINCT * FROM {games}) GROUP BY ALL) USING (id, year)
FULL JOIN (SELECT id, year, count(*) AS season_rows FROM {records} GROUP BY ALL) USING (id, year)
"""


SEASON_RECORD_RECONCILIATION = (_reconciled("batter", "batter_games", "batter_season_basic") + "UNION ALL"
                                + _reconciled("pitcher", "pitcher_games", "pitcher_seasons"))


def _latest(column: str, when: str, rows: str) -> str:
    return f"""(SELECT trim({column}, ' ') FROM ({rows}) WHERE id = p.id AND {column} IS NOT NULL
    ORDER BY {when} DESC, trim({column}, ' ') DESC LIMIT 1) AS {column}"""


_SEASONS = ("SELECT id, year, name, team FROM batter_season_basic "
            "UNION ALL SELECT id, year, name, team FROM pitcher_seasons")
_GAMES = ("SELECT id, date, throwing, hitting FROM batter_games "
          "UNION ALL SELECT id, date, throwing, hitting FROM pitcher_games")

PLAYER_MASTER = f"""
SELECT p.id AS player_id, {_latest('name', 'year', _SEASONS)}, {_latest('team', 'year', _SEASONS)},
  {_latest('throwing', 'date', _GAMES)}, {_latest('hitting', 'date', _GAMES)},
  (SELECT trim(POS, ' ') FROM fielding_seasons WHERE id = p.id GROUP BY 1 ORDER BY sum(G) DESC, 1 DESC LIMIT 1) AS position,
  CAST(min(p.year) AS INTEGER) AS first_year, CAST(max(p.year) AS INTEGER) AS last_year
FROM (SELECT id, year FROM ({_SEASONS}) UNION ALL SELECT id, year(date) FROM ({_GAMES})
      UNION ALL SELECT id, year FROM fielding_seasons) p
GROUP BY p.id
"""

TABLES: dict[str, str] = {
    "batter_recent_form": BATTER_RECENT_FORM,
    "career_matchups": CAREER_MATCHUPS,
    "season_leaders": SEASON_LEADERS,
    "season_record_reconciliation": SEASON_RECORD_RECONCILIATION,
    "player_master": PLAYER_MASTER,
}
