"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.checkpoints import materialize


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links(a, b)``; the component is its smallest id.

    Alternating large-star and small-star steps replace links by links to smaller
    neighbours until each id links to the smallest of its component.  Minima are
    combined before each shuffle and joined back as a table of their own, so the
    links of one id can be dealt over many tasks."""
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = materialize(both.groupBy("a").agg(F.min("b").alias("least"))
                            .select(F.col("a").alias("id"), F.least("a", "least").alias("least")))
        large = materialize(both.join(least, F.col("a") == F.col("id")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .distinct())
        least = materialize(large.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "id"))
        small = large.join(least, F.col("a") == F.col("id")).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(small.union(least.select("id", "least")).distinct().toDF("a", "b"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = now
