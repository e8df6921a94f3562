"""What publishing the batter daily slice stores, restated as DuckDB SQL for the tests.

The stored row of a key is the one that sorts last by ``ingested_at`` and
then by the other columns in output order, NULL lowest, text by code point.
"""

from __future__ import annotations

from scorebook.plans.duckdb_sql import BATTER_DAILY

_ORDER = ", ".join(f'"{c}" DESC NULLS LAST' for c in (
    "ingested_at", "player_id", "date", "PA", "AB", "R", "H", "2B", "3B", "HR", "RBI", "BB",
    "HBP", "SO", "GDP", "seasonAVG", "throwing", "hitting", "opponent", "gameAVG", "data_type"))

PUBLISH_FIRST_LOAD = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY year, id ORDER BY {_ORDER}) AS rn
  FROM ({BATTER_DAILY}))
WHERE rn = 1
"""

PUBLISH_RERUN_NOOP = """
SELECT 0::BIGINT AS rows_new, 0::BIGINT AS rows_changed, 0::BIGINT AS years_rewritten
"""

TABLES: dict[str, str] = {
    "publish_first_load": PUBLISH_FIRST_LOAD,
    "publish_rerun_noop": PUBLISH_RERUN_NOOP,
}
