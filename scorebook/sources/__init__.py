"""Reading the input tables."""

from scorebook.sources.tables import (
    INPUT_TABLES,
    REQUIRED_COLUMNS,
    MissingColumnError,
    read_game_log,
    read_stored,
    read_table,
    require_columns,
    table_path,
)

__all__ = [
    "INPUT_TABLES", "REQUIRED_COLUMNS", "MissingColumnError",
    "read_game_log", "read_stored", "read_table", "require_columns", "table_path",
]
