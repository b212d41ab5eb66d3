"""Album plays per window with a fixed lateness allowance, late plays in a table of their own.

A play is late if its time lies more than the allowance before the newest record that its
partition holds at smaller offsets.  That depends on the topic alone, not on how it is cut
into micro-batches, so a restart or another trigger changes no row.

The state keeps the offsets met so far as ranges, each with its newest time.  It tells landed
repeats from new records and grows with the gaps between offsets, not with the records.
Offsets are cut into blocks: the records of a partition are put in order a block at a time,
and one row per block carries the newest time across.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.timing import micros
from encore.operators import charts
from encore.operators.decode import decode_values
from encore.operators.quality import BLOCK_OFFSETS
from encore.streaming.batches import read_batches, run_of, state_before, write_batch_rows, write_state

DEFAULT_ALLOWANCE = "1 hour"
LATE_SCHEMA = "partition int, offset bigint, ts timestamp, album_name string, id string"
_COUNTS = "window_start timestamp, album_name string, plays bigint"
_RANGES = "partition int, block bigint, first bigint, last bigint, newest bigint"


def _earlier_in_block():
    return Window.partitionBy("partition", "block").orderBy("first", "new").rowsBetween(Window.unboundedPreceding, -1)


def new_records(rows: DataFrame, ranges: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """The ``rows`` whose offsets lie in none of ``ranges``, once each, with ``newest_before``:
    the newest time (in microseconds) at smaller offsets of the partition, NULL at its start."""
    arrived = rows.dropDuplicates(["partition", "offset"]).select(
        "partition", F.floor(F.col("offset") / F.lit(block)).cast("long").alias("block"), F.col("offset").alias("first"),
        F.col("offset").alias("last"), F.unix_micros("ts").alias("newest"), F.lit(True).alias("new"), F.struct(*rows.columns).alias("row"))
    both = arrived.unionByName(ranges.withColumn("new", F.lit(False)), allowMissingColumns=True)
    earlier_blocks = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("partition", "block").agg(F.max("newest").alias("block_newest")).select(
        "partition", "block", F.max("block_newest").over(earlier_blocks).alias("carried"))
    placed = both.withColumns({"covered": F.max(F.when(~F.col("new"), F.col("last"))).over(_earlier_in_block()),
                               "inside": F.max("newest").over(_earlier_in_block())})
    return (placed.where(F.col("new") & (F.col("covered").isNull() | (F.col("covered") < F.col("first"))))
            .join(carried, ["partition", "block"]).select("row.*", F.greatest("inside", "carried").alias("newest_before")))


def with_offsets(ranges: DataFrame, rows: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """``ranges`` with the offsets of ``rows`` added; ranges that touch inside a block become one."""
    added = rows.select("partition", F.floor(F.col("offset") / F.lit(block)).cast("long").alias("block"), F.col("offset").alias("first"),
                        F.col("offset").alias("last"), F.unix_micros("ts").alias("newest"))
    both = ranges.unionByName(added).withColumn("new", F.lit(True))
    apart = F.coalesce(F.col("first") > F.max("last").over(_earlier_in_block()) + 1, F.lit(False)).cast("long")
    numbered = both.withColumn("apart", apart).withColumn(
        "number", F.sum("apart").over(Window.partitionBy("partition", "block").orderBy("first")))
    return numbered.groupBy("partition", "block", "number").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("newest").alias("newest")).drop("number")


class _LateSplit:
    """foreachBatch function that writes final on-time counts to ``out`` and late plays to ``late_out``."""

    def __init__(self, out: str, late_out: str, run: str, state: str, partitions: int, every, allowance, block: int):
        self.out, self.late_out, self.run, self.state = out, late_out, run, state
        self.partitions, self.every, self.allowance, self.block = partitions, micros(every), micros(allowance), block

    def _final_until(self, ranges: DataFrame) -> int | None:
        """Up to here no play can be on time any more; None until every partition has records."""
        newest = ranges.groupBy("partition").agg(F.max("newest").alias("newest")).agg(F.count(F.lit(1)), F.min("newest")).first()
        return newest[1] - self.allowance if newest[0] >= self.partitions else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ranges = state_before(spark, f"{self.state}/offsets", batch_id, _RANGES)
        ranges = spark.createDataFrame([], _RANGES) if ranges is None else ranges
        waiting = state_before(spark, f"{self.state}/counts", batch_id, _COUNTS)
        waiting = spark.createDataFrame([], _COUNTS) if waiting is None else waiting
        at = F.unix_micros("ts")
        start = at - F.pmod(at, F.lit(self.every))
        late = F.coalesce(F.col("newest_before") - at > self.allowance, F.lit(False))
        written_until = self._final_until(ranges)
        if written_until is not None:
            # Only an offset that lands after greater ones can still meet a written window.
            late = late | (start + self.every <= written_until)
        rows = new_records(batch, ranges, self.block).withColumn("late", late).persist()
        write_state(with_offsets(ranges, rows, self.block), f"{self.state}/offsets", batch_id)
        final_until = self._final_until(state_before(spark, f"{self.state}/offsets", batch_id + 1, _RANGES))
        on_time = rows.where(~F.col("late")).select(F.timestamp_micros(start).alias("window_start"), "album_name",
                                                    F.lit(1).cast("long").alias("plays"))
        counts = waiting.unionByName(on_time).groupBy("window_start", "album_name").agg(F.sum("plays").alias("plays")).persist()
        final = F.lit(False) if final_until is None else F.unix_micros("window_start") + self.every <= final_until
        write_batch_rows(counts.where(final), self.out, self.run, batch_id)
        write_batch_rows(rows.where("late").select("partition", "offset", "ts", "album_name", "id"), self.late_out, self.run, batch_id)
        write_state(counts.where(~final), f"{self.state}/counts", batch_id)
        counts.unpersist()
        rows.unpersist()


def start_late_plays(spark: SparkSession, source, out: str, late_out: str, checkpoint: str, partitions: int,
                     every=charts.DEFAULT_EVERY, allowance=DEFAULT_ALLOWANCE, trigger: dict | None = None,
                     block: int = BLOCK_OFFSETS) -> StreamingQuery:
    """Count on-time plays per album and window into ``out``, each count once, when only late plays
    can still fall in its window, and add every late play to the table at ``late_out``.

    ``source`` names the topic, as in :mod:`encore.streaming.jobs`, and ``partitions`` says how many
    partitions it has: the slowest decides when a window is final, and none is before all have
    records.  A record that lands after greater offsets still counts, as late if its window is written."""
    plays = decode_values(source.topic(spark)).select("partition", "offset", "ts", "album_name", "id")
    split = _LateSplit(out, late_out, run_of(spark, checkpoint), f"{checkpoint.rstrip('/')}/late-state", partitions, every, allowance, block)
    return (plays.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(split).start())


def read_late_table(spark: SparkSession, late_out: str) -> DataFrame:
    """One row per late play."""
    return read_batches(spark, late_out, LATE_SCHEMA)


def read_album_plays(spark: SparkSession, out: str, late_out: str, every=charts.DEFAULT_EVERY) -> DataFrame:
    """``window_start, album_name, on_time_plays, late_plays``; windows still waiting show late plays only."""
    none = F.lit(0).cast("long")
    on_time = read_batches(spark, out, _COUNTS).select("window_start", "album_name", F.col("plays").alias("on_time_plays"), none.alias("late_plays"))
    late = charts.album_plays(read_late_table(spark, late_out), every).select(
        "window_start", "album_name", none.alias("on_time_plays"), F.col("plays").alias("late_plays"))
    return on_time.unionByName(late).groupBy("window_start", "album_name").agg(
        F.sum("on_time_plays").alias("on_time_plays"), F.sum("late_plays").alias("late_plays"))
