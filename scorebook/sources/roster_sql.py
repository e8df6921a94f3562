"""The roster tables restated as DuckDB SQL over the input tables, for the tests."""

ROSTER_IDS = "SELECT DISTINCT id FROM roster"

ROSTER_GAMES = """
SELECT * FROM batter_games
WHERE date >= DATE '2025-01-01' AND date < DATE '2026-01-01'
  AND id IN (SELECT id FROM roster)
"""

# Every table above, by the name it is registered under.
TABLES: dict[str, str] = {
    "roster_ids": ROSTER_IDS,
    "roster_games": ROSTER_GAMES,
}
