"""Plays from a stream of topic records.

Records landed twice count once, also across micro-batches: plays are
deduplicated on ``(partition, offset, ts)`` under an event-time watermark, so
the dedupe state only holds keys within the lateness allowance and is evicted
after it.  Copies of a record are identical, so including ``ts`` in the key
changes nothing but makes the state bounded.

``lateness`` is how far behind the newest record a record may arrive and still
count in its own window.  Records later than that are dropped by the watermark;
windowed results are emitted once, after the watermark passes their end.  Spark
judges a row late against the watermark of the micro-batch before the one that
reads it, so a row is dropped only once that earlier watermark has passed it,
and a window already emitted can never receive a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.operators.decode import decode_values

DEFAULT_LATENESS = "1 day"


def stream_plays(records: DataFrame, fields: list[str], lateness: str | None = DEFAULT_LATENESS,
                 on_malformed: str = "fail") -> DataFrame:
    """Deduplicated, decoded plays with ``partition, offset, ts`` and ``fields``.

    With ``lateness=None`` no record is too late: results that close no window (running
    totals) count them all, and the dedupe state keeps every record's partition and offset."""
    if lateness is None:
        decoded = decode_values(records, on_malformed).select("partition", "offset", "ts", *fields)
        return decoded.dropDuplicates(["partition", "offset"])
    watermarked = records.withWatermark("ts", lateness)
    decoded = decode_values(watermarked, on_malformed).select("partition", "offset", "ts", *fields)
    return decoded.dropDuplicates(["partition", "offset", "ts"])
