"""Trend arithmetic and labels of the chart.

A track's change against the previous tick is an integer percentage, computed
in integer arithmetic and truncated toward zero, exactly as a chart that keeps
its counts as longs does: 3 -> 4 is +33, 3 -> 2 is -33.  The change is undefined
when the previous count is zero; such rows are labelled ``NEW!``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_LABEL = "NEW!"


def change_pct(plays: Column, prev_plays: Column) -> Column:
    """``(plays - prev) * 100 / prev`` truncated toward zero; NULL when prev is 0.

    ``%`` keeps the dividend's sign, so ``d - d % p`` is the multiple of ``p``
    nearest zero and the division that follows is exact."""
    d = (plays.cast("long") - prev_plays.cast("long")) * 100
    return F.when(prev_plays > 0, ((d - d % prev_plays) / prev_plays).cast("long"))


def trend_label(change: Column) -> Column:
    """``+33.00%``-style label with the sign always shown; ``NEW!`` for NULL."""
    return F.when(change.isNull(), F.lit(NEW_LABEL)).otherwise(F.format_string("%+d.00%%", change))
