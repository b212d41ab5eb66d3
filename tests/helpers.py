"""Small DataFrames built by the tests."""

from datetime import datetime, timedelta

from encore import schemas

ORIGIN = datetime(2026, 5, 4, 12, 0, 0)


def at(seconds: float) -> datetime:
    return ORIGIN + timedelta(microseconds=round(seconds * 1_000_000))


def topic(spark, rows):
    """Topic records from ``(partition, offset, ts, value)`` tuples."""
    full = [(p, o, ts, "track-plays", None, v) for p, o, ts, v in rows]
    return spark.createDataFrame(full, schemas.TOPIC_RECORD)


def envelopes(spark, rows):
    """Listen messages from ``(msg_id, received_at, payload)`` tuples."""
    full = [(m, ts, "ws-feed-1", p) for m, ts, p in rows]
    return spark.createDataFrame(full, schemas.LISTEN_ENVELOPE)
