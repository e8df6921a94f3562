"""Innings pitched.

Innings are stored as true thirds (one out is 1/3 or 0.333).  They are
summed as whole outs, ``round(3 * IP)``, which is exact however the value was
rounded, and shown again as thirds with three places: ``0``, ``.333`` or
``.667`` after the whole innings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fraction shown for 0, 1 and 2 extra outs.
THIRDS = (0.0, 0.333, 0.667)


def outs(ip="IP") -> Column:
    """Outs recorded in one appearance: ``round(3 * IP)`` as a long, NULL where it is not a number."""
    c = F.col(ip) if isinstance(ip, str) else ip
    return F.round(c * F.lit(3.0)).try_cast("long")


def innings_from_outs(outs_col="outs") -> Column:
    """Innings in thirds: ``floor(outs / 3)`` plus .333 or .667 for the rest."""
    o = F.col(outs_col) if isinstance(outs_col, str) else outs_col
    rest = o % 3
    frac = (F.when(rest == 0, F.lit(THIRDS[0]))
             .when(rest == 1, F.lit(THIRDS[1]))
             .otherwise(F.lit(THIRDS[2])))
    return F.floor(o / F.lit(3)).cast("double") + frac


def round_innings(df, col: str = "IP", places: int = 3, to_end: bool = False):
    """Round an innings column to ``places``; ``to_end`` moves it to the last column."""
    rounded = F.round(F.col(col), places)
    if not to_end:
        return df.withColumn(col, rounded)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != col], rounded.alias(col))
