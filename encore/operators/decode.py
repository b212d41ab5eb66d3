"""Decode landed topic records into typed plays.

A topic record's value is a flat JSON track written by one of several
producers.  Decoding is lenient (see :mod:`encore.functions.coerce`): a missing
field takes ``''``, ``0.0``, ``false`` or ``[]``, and ``is_playable`` defaults to
false here, unlike the ingest validator where it defaults to true.  A value that
is not JSON at all fails the job by default, because silently skipping it would
lose a play; ``on_malformed="drop"`` skips such records instead.

The landing may write a record twice, so plays are the distinct
``(partition, offset)`` records.  Decoding comes before the dedupe so that only
the fields a query uses cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.coerce import (as_double, as_flag, as_text, as_written, duplicate_keys_last_wins, kind, member, named_elements,
                                     numbers_as_text, parsed_whole)
from encore.schemas import TRACK_COLUMNS

# How each track field is read from a flat track value.
_FIELD_READERS = [
    ("album_name", as_text),
    ("artists", None),
    ("disc_number", as_double),
    ("duration_ms", as_double),
    ("explicit", as_flag),
    ("id", as_text),
    ("is_playable", as_flag),
    ("name", as_text),
    ("popularity", as_double),
    ("track_number", as_double),
]


def decode_values(records: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Decode every record (repeats included): partition, offset, ts and the ten fields.

    Each field's value and JSON kind are looked up once, in their own projection,
    and the coercions read those columns; Spark keeps the two projections apart
    because merging them would repeat the lookups."""
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    parsed = parsed_whole(records.select("partition", "offset", "ts", "value"), "value", "_v", strict=on_malformed == "fail")
    if on_malformed == "drop":
        parsed = parsed.where(F.col("_v").isNotNull())
    v = F.col("_v")
    looked_up = parsed.select(
        "partition",
        "offset",
        "ts",
        "value",
        *[member(v, name).alias(f"_m_{name}") for name, _ in _FIELD_READERS],
        *[kind(member(v, name)).alias(f"_k_{name}") for name, read in _FIELD_READERS if read in (as_text, as_flag)],
    )
    fields = []
    for name, read in _FIELD_READERS:
        m, written = F.col(f"_m_{name}"), member(numbers_as_text("value"), name)
        if read is None:
            fields.append(named_elements(m, written).alias(name))
        elif read is as_double:
            fields.append(as_double(m).alias(name))
        elif read is as_text:
            fields.append(as_written(m, F.col(f"_k_{name}"), written).alias(name))
        else:
            fields.append(as_flag(m, F.col(f"_k_{name}"), written).alias(name))
    with duplicate_keys_last_wins(records.sparkSession):
        return looked_up.select("partition", "offset", "ts", *fields)


def plays(records: DataFrame, columns: list[str] | None = None, on_malformed: str = "fail", tasks: int | None = None) -> DataFrame:
    """Plays: one row per distinct ``(partition, offset)`` record with ``ts`` and the
    requested track fields (all ten by default).

    Copies of a record are identical, so a plain ``distinct`` over the decoded
    columns removes them.  It plans as a hash aggregate with map-side combine and
    shuffles only the requested fields, never the raw JSON.  ``tasks`` deals a large landing
    over so many tasks instead of the session's shuffle partitions."""
    wanted = ["partition", "offset", "ts"] + [c for c in (columns or TRACK_COLUMNS) if c not in ("partition", "offset", "ts")]
    decoded = decode_values(records, on_malformed).select(*wanted)
    return (decoded.repartition(tasks, "partition", "offset") if tasks else decoded).distinct()


def decode_tracks(records: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Every distinct record decoded: partition, offset, ts and the ten track fields."""
    return plays(records, None, on_malformed)
