"""Value of the last row of a group, chosen by a total order.

The value published after a player's last game of a season (the running
season average or ERA) is taken from the row with the latest ``date``; ties
(doubleheaders, repeated rows) are broken by the latest ``ingested_at`` and
then by the largest value, a NULL value ranking below any other.  A NULL value
that is chosen stays NULL.

The selection is an aggregate expression, not a window, so it sits in the
same ``groupBy`` as the season totals: one scan of the game log, partial
aggregation before the shuffle, and one row per group out of every map task,
however many rows a hot player holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_by(value, *order) -> Column:
    """Aggregate: ``value`` from the row that sorts last by ``order``.

    ``order`` columns are compared left to right, ascending, NULL lowest; the
    value itself is the final tie-break, NULL lowest.
    """
    v = F.col(value) if isinstance(value, str) else value
    keys = [F.col(o) if isinstance(o, str) else o for o in order]
    fields = [k.alias(f"k{i}") for i, k in enumerate(keys)]
    key = F.struct(*fields, v.isNotNull().alias("has_value"), v.alias("value"))
    return F.max(key).getField("value")
