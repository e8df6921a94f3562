"""Rounded ratios with the semantics the statistics tables need.

* A zero or NULL divisor gives NULL, whatever the session's ANSI setting:
  every division goes through ``try_divide``.
* Rounding is half up on the double value, as Spark's ``round`` does, so the
  order of operations shows: ``23 / 80 * 100`` rounds to 28.7 at one place.
* Metrics built from other metrics use the already rounded inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col(num), col(den))


def rounded_ratio(num, den, places: int, scale: float | None = None) -> Column:
    """``round(num / den [* scale], places)``, NULL on a zero divisor.

    ``scale`` multiplies *after* dividing and *before* rounding, which is what
    per-nine and percentage rates need.
    """
    q = ratio(num, den)
    if scale is not None:
        q = q * F.lit(float(scale))
    return F.round(q, places)


def total(*cols) -> Column:
    """Sum of columns; NULL when any of them is NULL."""
    out = col(cols[0])
    for c in cols[1:]:
        out = out + col(c)
    return out
