"""Influence of artists in the network of shared credits: PageRank with weighted links.

In an undirected network an artist's PageRank divided by the weight of its links, its
*rate*, is a damped average of its partners' rates.  The links' matrix is then symmetric
and its spectrum lies within the damping factor, so Chebyshev's iteration applies: each
step shrinks the error by 0.56 instead of 0.85, which saves two steps of three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.checkpoints import materialize

DAMPING = 0.85
TOLERANCE = 5e-5


def artist_influence(pairs: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``artist, partners, shared_plays, influence`` for every artist in ``pairs``
    (``artist_a, artist_b, plays``, each pair once).

    Every value is within ``tolerance`` of the exact solution, as a share of it.  Values sum to 1
    up to that tolerance; without pairs there are no rows.  A step joins links with rates and sums
    them by artist, with partial sums before the shuffle; only three numbers reach the driver."""
    links = materialize(pairs.select(F.explode(F.array(
        F.struct(F.col("artist_a").alias("artist"), F.col("artist_b").alias("partner"), "plays"),
        F.struct(F.col("artist_b").alias("artist"), F.col("artist_a").alias("partner"), "plays"))).alias("link")).select("link.*"))
    nodes = links.groupBy("artist").agg(F.count(F.lit(1)).alias("partners"), F.sum("plays").alias("shared_plays"))
    size = nodes.agg(F.count(F.lit(1)), F.sum("shared_plays")).first()
    if not size[0]:
        return nodes.withColumn("influence", F.lit(0.0))
    base = F.lit((1 - damping) / size[0]) / F.col("shared_plays")
    # Without damping every artist would have this rate.
    state = materialize(nodes.withColumns({"rate": F.lit(1.0 / size[1]), "previous": F.lit(0.0)}))
    weight = 1.0
    while True:
        rates = state.select(F.col("artist").alias("partner"), "rate")
        pulled = links.join(rates, "partner").groupBy("artist").agg(F.sum(F.col("plays") * F.col("rate")).alias("pulled"))
        averaged = base + damping * F.col("pulled") / F.col("shared_plays")
        state = materialize(state.join(pulled, "artist").select(
            "artist", "partners", "shared_plays",
            (weight * (averaged - F.col("previous")) + F.col("previous")).alias("rate"),
            F.col("rate").alias("previous"), F.abs(averaged - F.col("rate")).alias("residual"), averaged.alias("averaged")))
        weight = 1 / (1 - damping**2 / (2 if weight == 1.0 else 4) * weight)
        # No rate is further from the exact one than the greatest residual / (1 - damping).
        residual, least = state.agg(F.max("residual"), F.min("averaged")).first()
        if residual * damping / (1 - damping) <= tolerance * least / (1 + tolerance):
            return state.select("artist", "partners", "shared_plays", (F.col("averaged") * F.col("shared_plays")).alias("influence"))
