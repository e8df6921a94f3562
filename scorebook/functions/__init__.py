"""Column expressions shared by the statistics tables."""

from scorebook.functions.documents import doc_id, with_id_first, with_id_last
from scorebook.functions.innings import innings_from_outs, outs, round_innings
from scorebook.functions.rates import ratio, rounded_ratio, total
from scorebook.functions.splits import (
    BATTER_SPLIT_RULES,
    DEFAULT_SPLIT_CLASS,
    PITCHER_SPLIT_RULES,
    classify,
)

__all__ = [
    "doc_id", "with_id_first", "with_id_last",
    "innings_from_outs", "outs", "round_innings",
    "ratio", "rounded_ratio", "total",
    "BATTER_SPLIT_RULES", "PITCHER_SPLIT_RULES", "DEFAULT_SPLIT_CLASS", "classify",
]
