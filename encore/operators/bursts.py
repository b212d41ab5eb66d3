"""Bursts: one track played again and again within seconds.

A track may hold a third of all plays, so its plays are never ordered in one task.  Time is
cut into blocks, bursts are formed inside each block of a track, and only the bursts that
come within the gap of a block's edge are carried across blocks: at most two per block, or
one where the block is shorter than the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timing import micros

DEFAULT_GAP = "2 seconds"
DEFAULT_MIN_PLAYS = 5
DEFAULT_BLOCK = "1 hour"


def _joined(runs: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join the ``(first, last, plays)`` runs of each key that follow one another within ``gap``."""
    ordered = Window.partitionBy(*keys).orderBy("first")
    apart = F.col("first") - F.lag("last").over(ordered) > gap
    numbered = runs.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("long")).withColumn("_burst", F.sum("_apart").over(ordered))
    return numbered.groupBy(*keys, "_burst").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("plays").alias("plays")).drop("_burst")


def play_bursts(plays: DataFrame, gap=DEFAULT_GAP, min_plays: int = DEFAULT_MIN_PLAYS, block=DEFAULT_BLOCK) -> DataFrame:
    """Bursts of at least ``min_plays`` plays of one ``id``: ``id, burst_start, burst_end, plays``.

    A play at most ``gap`` after the one before it belongs to the same burst, however long that
    burst lasts.  Order of arrival doesn't matter; plays at one instant are one step of a burst.
    ``block`` only sets how finely the work is cut: results don't depend on it."""
    gap_us, block_us = micros(gap), micros(block)
    at = F.unix_micros("ts")
    moments = plays.groupBy("id", at.alias("first")).agg(F.count(F.lit(1)).alias("plays")).withColumn("last", F.col("first"))
    start = F.col("first") - F.pmod("first", F.lit(block_us))
    inside = _joined(moments.withColumn("block", start), ["id", "block"], gap_us)
    at_edge = (F.col("first") - F.col("block") < gap_us) | (F.col("block") + block_us - F.col("last") <= gap_us)
    # One aggregate feeds both branches through the same exchange.
    across = _joined(inside.where(at_edge).drop("block"), ["id"], gap_us)
    return (inside.where(~at_edge).select("id", "first", "last", "plays").unionByName(across.select("id", "first", "last", "plays"))
            .where(F.col("plays") >= min_plays)
            .select("id", F.timestamp_micros("first").alias("burst_start"), F.timestamp_micros("last").alias("burst_end"), "plays"))
