"""Ingest: validate landed listen messages, flatten them to track records and
encode those as topic values.

A listen message is a JSON envelope ``{"eventType": [...], "eventElement":
[track, ...]}``.  Only the first element is read.  Validation is strict where
decoding of topic values is lenient: a message passes only if the envelope is a
JSON object, its first element is an object, the album is an object with a
``name``, the eight required track keys are present (their values may be
null), and every element of an ``artists`` array is an object with a ``name``.
Present values are coerced as in :mod:`encore.functions.coerce`, ``is_playable``
defaults to true when absent, and ``duration_ms`` is truncated to a whole
number.  Messages that fail are kept with the reason of the first failed check
instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.coerce import (as_double, as_flag, as_written, duplicate_keys_last_wins, kind, member, named_elements,
                                     numbers_as_text, parsed_whole)
from encore.schemas import TRACK_COLUMNS

DEFAULT_TOPIC = "track-plays"

# Record times in published JSON lines keep their microseconds (Spark's default
# JSON format stops at milliseconds).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
PUBLISHED_SCHEMA = "msg_id long, ts timestamp, value string"

# Keys the first element must carry, besides ``album``, in the order they are checked.
REQUIRED_KEYS = ["artists", "disc_number", "duration_ms", "explicit", "id", "name", "popularity", "track_number"]


def _is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def _is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def _text(holder: Column, written: Column, key: str) -> Column:
    return as_written(member(holder, key), kind(member(holder, key)), member(written, key))


def _truncate(d: Column) -> Column:
    """Toward zero; ``d - d % 1`` is exact for every double."""
    return d - d % F.lit(1.0)


def validate(envelopes: DataFrame) -> DataFrame:
    """Every landed row with ``reason`` (NULL when it passes) and the ten track
    fields (meaningful only when it passes)."""
    staged = parsed_whole(envelopes.select("msg_id", "received_at", "feed", "payload"), "payload", "_env")
    elements = F.try_variant_get(F.col("_env"), "$['eventElement']", "array<variant>")
    staged = staged.select("*", elements.alias("_elements")).select(
        "*", F.when(F.size("_elements") > 0, F.col("_elements")[0]).alias("_e"),
    )
    e, written = F.col("_e"), F.try_variant_get(numbers_as_text("payload"), "$['eventElement'][0]", "variant")
    album = member(e, "album")
    artists = member(e, "artists")
    artists_elems = F.try_variant_get(artists, "$", "array<variant>")
    bad_artist = F.exists(
        F.coalesce(artists_elems, F.array().cast("array<variant>")),
        lambda a: ~_is_object(a) | member(a, "name").isNull(),
    )
    reason = (
        F.when(F.col("_env").isNull(), F.lit("malformed JSON"))
        .when(~_is_object(F.col("_env")), F.lit("payload is not a JSON object"))
        .when(F.col("_elements").isNull(), F.lit("no eventElement array"))
        .when(F.col("_e").isNull(), F.lit("no first element"))
        .when(~_is_object(e), F.lit("first element is not an object"))
        .when(~_is_object(album) | member(album, "name").isNull(), F.lit("album without name"))
    )
    for key in REQUIRED_KEYS:
        reason = reason.when(member(e, key).isNull(), F.lit(f"missing field {key}"))
    reason = reason.when(bad_artist, F.lit("artist without name"))
    playable = member(e, "is_playable")
    with duplicate_keys_last_wins(envelopes.sparkSession):
        return staged.select(
            "msg_id",
            "received_at",
            "feed",
            "payload",
            reason.alias("reason"),
            _text(album, member(written, "album"), "name").alias("album_name"),
            named_elements(artists, member(written, "artists")).alias("artists"),
            as_double(member(e, "disc_number")).alias("disc_number"),
            _truncate(as_double(member(e, "duration_ms"))).alias("duration_ms"),
            as_flag(member(e, "explicit"), written=member(written, "explicit")).alias("explicit"),
            _text(e, written, "id").alias("id"),
            F.when(playable.isNull(), F.lit(True)).otherwise(as_flag(playable, written=member(written, "is_playable"))).alias("is_playable"),
            _text(e, written, "name").alias("name"),
            as_double(member(e, "popularity")).alias("popularity"),
            as_double(member(e, "track_number")).alias("track_number"),
        )


def _message(accepted: Column) -> Column:
    """A checked message with its ``track`` when accepted and its raw ``payload`` when rejected."""
    return F.struct("received_at", "feed", "reason", F.when(accepted, F.struct(*TRACK_COLUMNS)).alias("track"),
                    F.when(~accepted, F.col("payload")).alias("payload"))


def messages_once(checked: DataFrame) -> DataFrame:
    """:func:`messages` for a stream, which keeps the first copy of each message it meets."""
    return checked.select("msg_id", _message(F.col("reason").isNull()).alias("_m")).dropDuplicates(["msg_id"]).select("msg_id", "_m.*")


def messages(checked: DataFrame) -> DataFrame:
    """One row per msg_id: ``received_at``, ``feed``, ``reason``, the flattened
    ``track`` when accepted and the raw ``payload`` when rejected.

    Copies of a message are identical, so any copy stands for it.  Grouping
    before filtering on ``reason`` also keeps the validation in one place: a
    filter on an aggregate's result is evaluated after it, so the optimizer
    cannot copy the whole validation expression into an earlier filter."""
    record = F.any_value(_message(F.col("reason").isNull())).alias("_m")
    return checked.groupBy("msg_id").agg(record).select("msg_id", "_m.*")


def normalize_events(checked: DataFrame) -> DataFrame:
    """Accepted messages: one row per distinct msg_id with received_at and the ten
    track fields."""
    return messages(checked).where(F.col("reason").isNull()).select("msg_id", "received_at", "track.*")


def rejected_events(checked: DataFrame) -> DataFrame:
    """Rejected messages, once per msg_id, exactly as landed, with the reason."""
    return rejected(messages(checked))


def rejected(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("reason").isNotNull()).select("msg_id", "received_at", "feed", "payload", "reason")


def topic_records(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The topic's records for accepted messages: one partition, the msg_id as offset, the receive time as ``ts``."""
    return messages.where(F.col("reason").isNull()).select("msg_id", "received_at", "track.*").select(
        F.lit(0).alias("partition"), F.col("msg_id").alias("offset"), F.col("received_at").alias("ts"),
        F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), track_json().alias("value"))


def track_json(prefix: str = "") -> Column:
    """The ten track fields as one JSON object with exactly those keys."""
    return F.to_json(F.struct(*[F.col(prefix + c).alias(c) for c in TRACK_COLUMNS]))


def encode_tracks(tracks: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Topic records for accepted messages: ``msg_id, topic, value``."""
    return tracks.select("msg_id", F.lit(topic).alias("topic"), track_json().alias("value"))


def published_records(tracks: DataFrame) -> DataFrame:
    """What the ingest job publishes: ``msg_id``, ``ts`` (the receive time, used as
    the record time) and the JSON ``value``."""
    return tracks.select("msg_id", F.col("received_at").alias("ts"), track_json().alias("value"))
