"""Checks on what the landing delivered: repeated records, late records and
offset gaps on the topic, and hourly acceptance counts of the listen feed.

A topic partition can hold a large share of all records, so nothing here
orders a whole partition in one task.  Offsets are cut into fixed blocks; work
inside a block runs in parallel, and only one summary row per block is carried
across blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timing import floor_to

BLOCK_OFFSETS = 1 << 20


def duplicate_topic_records(records: DataFrame) -> DataFrame:
    """``(partition, offset)`` keys landed more than once, with their copy count."""
    return (
        records.groupBy("partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("ts").alias("ts"))
        .where(F.col("copies") > 1)
        .select("partition", "offset", "ts", "copies")
    )


def _blocked(records: DataFrame, block: int) -> DataFrame:
    return records.select("partition", "offset", "ts").distinct().withColumn(
        "block", F.floor(F.col("offset") / F.lit(block)).cast("long")
    )


def late_topic_records(records: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """Records whose ts is below the greatest ts of an earlier offset of their
    partition; ``lag_us`` is by how much, in microseconds."""
    rows = _blocked(records, block)
    summary = rows.groupBy("partition", "block").agg(F.max("ts").alias("block_max"))
    before = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("partition", "block", F.max("block_max").over(before).alias("carry"))
    inside = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("local_max", F.max("ts").over(inside))
    m = F.greatest(F.col("local_max"), F.col("carry"))
    return (
        local.join(carried, ["partition", "block"], "left")
        .where(F.col("ts") < m)
        .select("partition", "offset", "ts", (F.unix_micros(m) - F.unix_micros("ts")).alias("lag_us"))
    )


def topic_offset_gaps(records: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """Missing offset ranges between consecutive present offsets of each partition."""
    rows = records.select("partition", "offset").distinct().withColumn(
        "block", F.floor(F.col("offset") / F.lit(block)).cast("long")
    )
    inside = Window.partitionBy("partition", "block").orderBy("offset")
    local = rows.select("partition", "offset", F.lead("offset").over(inside).alias("next"))
    summary = rows.groupBy("partition", "block").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    across = summary.select(
        "partition",
        F.col("hi").alias("offset"),
        F.lead("lo").over(Window.partitionBy("partition").orderBy("block")).alias("next"),
    )
    pairs = local.where(F.col("next").isNotNull()).unionByName(across.where(F.col("next").isNotNull()))
    return pairs.where(F.col("next") - F.col("offset") > 1).select(
        "partition",
        (F.col("offset") + 1).alias("first_missing"),
        (F.col("next") - 1).alias("last_missing"),
        (F.col("next") - F.col("offset") - 1).alias("missing"),
    )


def publish_audit(accepted: DataFrame, plays: DataFrame) -> DataFrame:
    """Hours and track ids with more or fewer published plays than accepted messages:
    ``hour_start, id, accepted, published, difference``.

    ``accepted`` has a row per accepted message (``received_at, id``), ``plays`` one per published
    record (``ts, id``), whose time is that of its message.  A negative difference means lost plays,
    a positive one repeated or foreign ones.  Both sides are counted in one aggregation, which
    combines before the shuffle; nothing is joined."""
    def counted(rows: DataFrame, time: str, messages: int) -> DataFrame:
        return rows.select(floor_to(F.col(time), 3_600_000_000).alias("hour_start"), "id",
                           F.lit(messages).cast("long").alias("accepted"), F.lit(1 - messages).cast("long").alias("published"))

    both = counted(accepted, "received_at", 1).unionByName(counted(plays, "ts", 0))
    return (both.groupBy("hour_start", "id").agg(F.sum("accepted").alias("accepted"), F.sum("published").alias("published"))
            .withColumn("difference", F.col("published") - F.col("accepted")).where("difference <> 0"))


def ingest_quality_hourly(checked: DataFrame) -> DataFrame:
    """Per UTC hour of ``received_at`` and feed: landed rows, distinct messages,
    accepted and rejected.  ``checked`` is :func:`encore.operators.ingest.validate`
    output; a message's copies share time and feed, so each lands in one group."""
    per_msg = checked.groupBy(
        floor_to(F.col("received_at"), 3_600_000_000).alias("hour_start"), "feed", "msg_id"
    ).agg(F.count(F.lit(1)).alias("copies"), F.max(F.col("reason").isNull()).alias("ok"))
    return per_msg.groupBy("hour_start", "feed").agg(
        F.sum("copies").alias("received"),
        F.count(F.lit(1)).alias("distinct_msgs"),
        F.count_if("ok").alias("accepted"),
        F.count_if(~F.col("ok")).alias("rejected"),
    )
