"""Bounded-memory estimates for very large topics.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): each task
builds a sketch per group, sketches merge in the shuffle, and no set of ids is
ever materialized.  At small cardinalities the sketch keeps exact coupons, so
small counts come out exact; ``lg_k = 14`` gives a relative standard error of
about 0.8%.

Heavy hitters use Misra-Gries summaries, which Spark has no built-in for.  Each
task summarizes its share of the plays with ``m`` counters in pandas
(``mapInPandas``); the summaries are then summed per id by an ordinary
aggregation.  A task's summary undercounts any id by at most ``n_task / (m+1)``,
so the sum undercounts by at most ``N / (m + 1)`` and never overcounts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.timing import floor_to, micros
from encore.sources.checkpoints import materialize

DEFAULT_LG_K = 14


def hll_estimate(col: str, lg_k: int = DEFAULT_LG_K):
    """HLL estimate of the distinct values of ``col`` within a group.

    The sketch ignores empty strings, but ``''`` is a real track id, so values
    enter as their 64-bit hash; a collision between two ids is about as likely
    as one in 2**64 pairs."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(col), lg_k)).cast("double")


def approx_distinct(df: DataFrame, group: list, col: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per group, an HLL estimate of the distinct values of ``col`` as ``est``."""
    return df.groupBy(*group).agg(hll_estimate(col, lg_k).alias("est"))


def approx_distinct_tracks_per_artist(credits: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct track ids per credited artist name."""
    return approx_distinct(credits, ["artist"], "id", lg_k).withColumnRenamed("est", "est_tracks")


def approx_active_tracks_per_window(plays: DataFrame, every="1 hour", lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per tumbling UTC window (hourly by default): the exact play count and an
    estimate of the distinct track ids played."""
    start = floor_to(F.col("ts"), micros(every))
    return plays.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("plays"),
        hll_estimate("id", lg_k).alias("est_tracks"),
    )


def misra_gries_task(counters: int):
    """A ``mapInPandas`` function that turns one task's ``id`` batches into its
    Misra-Gries summary: at most ``counters`` rows of ``(id, count)``, plus one row
    with a NULL id whose count is the number of plays the task saw.

    Built as a closure over plain pandas so executors need nothing but pandas to
    run it."""

    def summarize(batches):
        import pandas

        summary = pandas.Series(dtype="int64")
        seen = 0
        for batch in batches:
            if batch.empty:
                continue
            seen += len(batch)
            summary = summary.add(batch["id"].value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        ids = list(summary.index.astype(str)) + [None]
        counts = list(summary.values.astype("int64")) + [seen]
        yield pandas.DataFrame({"id": pandas.Series(ids, dtype="object"), "count": pandas.Series(counts, dtype="int64")})

    return summarize


def approx_top_tracks(plays: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Track ids holding at least ``phi`` of all plays, with undercounting
    estimates ``est_plays`` within ``eps * N`` of the truth.  No id whose true
    share is below ``phi - eps`` is returned."""
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    counters = math.ceil(1 / eps)
    ids = plays.select(F.col("id").cast("string").alias("id"))
    # At most counters + 1 rows per task: written once, then read twice.
    summaries = materialize(ids.mapInPandas(misra_gries_task(counters), "id string, count long"))
    n = summaries.where(F.col("id").isNull()).select(F.sum("count")).scalar()
    est = summaries.where(F.col("id").isNotNull()).groupBy("id").agg(F.sum("count").cast("double").alias("est_plays"))
    return est.where(F.col("est_plays") >= F.lit(phi - eps) * n)
