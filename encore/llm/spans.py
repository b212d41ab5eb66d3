"""Writing found spans as text, to compare and to count them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
