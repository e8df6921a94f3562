"""Situational split labels and their super categories.

A split label such as ``3-2`` (ball count), ``7회`` (seventh inning) or
``좌투수`` (left-handed pitcher) is mapped to a super category by the first
rule whose substring the label contains.  Labels are compared exactly as
stored: case, spaces and Unicode are not normalised.  A NULL label, or one
that matches no rule, gets the default.  Batters and pitchers use different
rules in a different order, so ``좌타자`` is a batting-order label for
batters but a batter-type label for pitchers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Batter split rules, in order: (substrings, super category).
BATTER_SPLIT_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("-",), "볼카운트"),          # ball count
    (("회", "연장"), "이닝"),       # inning, extra innings
    (("투수",), "투수유형"),        # pitcher type
    (("아웃",), "아웃카운트"),      # outs
    (("타자",), "타순"),            # batting order
)

# Pitcher split rules, in order: (substrings, super category).
PITCHER_SPLIT_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("-",), "볼카운트"),              # ball count
    (("회", "연장"), "이닝"),           # inning, extra innings
    (("아웃",), "아웃카운트"),          # outs
    (("좌타자", "우타자"), "타자유형"),  # batter type
    (("번",), "타순"),                  # batting order
)

# Super category for NULL labels and labels that match no rule.
DEFAULT_SPLIT_CLASS = "주자상황"  # runners on base


def classify(category, rules, default: str = DEFAULT_SPLIT_CLASS) -> Column:
    """First-match substring classification as one CASE expression."""
    c = F.col(category) if isinstance(category, str) else category
    expr = None
    for needles, label in rules:
        cond = None
        for n in needles:
            hit = c.contains(n)
            cond = hit if cond is None else (cond | hit)
        # contains() on NULL is NULL, which CASE treats as no match.
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
