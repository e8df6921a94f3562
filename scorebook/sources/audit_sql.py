"""The input audit restated as DuckDB SQL over the input tables, for the tests.

DuckDB type names are mapped to Spark SQL's: BIGINT is bigint, INTEGER int,
DOUBLE double, VARCHAR string, DATE date and a time-zone-aware TIMESTAMP
timestamp.
"""

from __future__ import annotations

from scorebook.sources.tables import INPUT_TABLES

_SPARK_TYPE = """CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
    WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date'
    WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(c.data_type) END"""


def _audit(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, u.column_name, {_SPARK_TYPE} AS data_type,
  CAST(u.row_count AS BIGINT) AS row_count, CAST(u.null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM {table})
      ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count) u
JOIN duckdb_columns() c ON c.table_name = '{table}' AND c.column_name = u.column_name
"""


INPUT_COLUMN_AUDIT = "UNION ALL".join(_audit(t) for t in INPUT_TABLES)

TABLES: dict[str, str] = {"input_column_audit": INPUT_COLUMN_AUDIT}
