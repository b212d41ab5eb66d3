"""Validation and flattening of landed listen messages, quarantine of the rest,
and the encode/decode round trip."""

import json

import pytest

from encore.operators import decode, ingest
from encore.plans import reports

from .conftest import data_dir
from .helpers import at, envelopes, topic

TRACK = {
    "id": "4XsK2bRx",
    "name": "Echo Orbit",
    "disc_number": 1,
    "track_number": 8,
    "duration_ms": 194360,
    "popularity": 76,
    "explicit": False,
    "album": {"name": "Winter Comet", "id": "al1", "images": [], "available_markets": ["DE", "US"]},
    "artists": [{"name": "Wenju", "id": "ar1"}],
    "available_markets": ["DE"],
    "href": "https://example.invalid/t",
}


def envelope(**changes):
    track = dict(TRACK)
    for k, v in changes.items():
        if v is KeyError:
            track.pop(k, None)
        else:
            track[k] = v
    return json.dumps({"eventType": ["play"], "eventElement": [track]})


def _check(spark, payloads):
    rows = [(i + 1, at(i), p) for i, p in enumerate(payloads)]
    return ingest.validate(envelopes(spark, rows))


def _accepted(spark, payload):
    rows = ingest.normalize_events(_check(spark, [payload])).collect()
    assert len(rows) == 1, payload
    return rows[0]


def test_full_message_flattens(spark):
    r = _accepted(spark, envelope())
    assert (r.album_name, [a.name for a in r.artists], r.id, r.popularity, r.duration_ms) == (
        "Winter Comet", ["Wenju"], "4XsK2bRx", 76.0, 194360.0)
    assert r.is_playable is True


def test_playable_absent_is_true_and_null_is_false(spark):
    assert _accepted(spark, envelope(is_playable=KeyError)).is_playable is True
    assert _accepted(spark, envelope(is_playable=None)).is_playable is False
    assert _accepted(spark, envelope(is_playable=1)).is_playable is True


def test_only_first_element_and_any_event_type(spark):
    second = dict(TRACK, id="other")
    r = _accepted(spark, json.dumps({"eventElement": [TRACK, second]}))
    assert r.id == "4XsK2bRx"
    assert _accepted(spark, json.dumps({"eventType": ["skip"], "eventElement": [TRACK]})).id == "4XsK2bRx"


@pytest.mark.parametrize("raw, expected", [(1234.9, 1234.0), (-1234.9, -1234.0), ("1234.9", 1234.0), (7, 7.0)])
def test_duration_is_truncated(spark, raw, expected):
    assert _accepted(spark, envelope(duration_ms=raw)).duration_ms == expected


def test_coercions(spark):
    assert _accepted(spark, envelope(name=None)).name == "null"
    assert _accepted(spark, envelope(popularity="71")).popularity == 71.0
    assert _accepted(spark, envelope(popularity="high")).popularity == 0.0
    assert _accepted(spark, envelope(artists=[])).artists == []
    assert _accepted(spark, envelope(artists=None)).artists == []
    assert _accepted(spark, envelope(explicit="yes")).explicit is False


@pytest.mark.parametrize(
    "payload",
    [
        '{"eventElement": [{"id": "x"',  # truncated JSON
        "ping",
        "",
        "null",
        "[]",
        "{}",
        json.dumps({"eventElement": []}),
        json.dumps({"eventElement": None}),
        json.dumps({"eventElement": ["not an object"]}),
        envelope(id=KeyError),
        envelope(album=None),
        envelope(album={"id": "al1"}),
        envelope(artists=[{}]),
        envelope(artists=[{"name": "a"}, "b"]),
        envelope(popularity=KeyError),
    ],
)
def test_invalid_messages_are_quarantined_with_a_reason(spark, payload):
    checked = _check(spark, [payload])
    assert ingest.normalize_events(checked).count() == 0
    rejected = ingest.rejected_events(checked).collect()
    assert len(rejected) == 1
    assert rejected[0].payload == payload and rejected[0].reason


def test_repeats_count_once(spark):
    rows = [(1, at(0), envelope()), (1, at(0), envelope()), (2, at(1), "ping"), (2, at(1), "ping")]
    checked = ingest.validate(envelopes(spark, rows))
    assert ingest.normalize_events(checked).count() == 1
    assert ingest.rejected_events(checked).count() == 1


def test_every_message_is_accepted_or_rejected_once(spark):
    table_dir = data_dir("odd")
    ok = {r.msg_id for r in reports.normalize_events(spark, table_dir).select("msg_id").collect()}
    bad = [r.msg_id for r in reports.rejected_events(spark, table_dir).select("msg_id").collect()]
    assert len(bad) == len(set(bad))
    assert not ok & set(bad)
    every = {r.msg_id for r in spark.read.parquet(f"{table_dir}/listen_envelopes.parquet").select("msg_id").distinct().collect()}
    assert ok | set(bad) == every


def test_encoded_values_decode_to_the_same_tracks(spark):
    table_dir = data_dir("odd")
    tracks = reports.normalize_events(spark, table_dir)
    encoded = ingest.encode_tracks(tracks)
    assert set(encoded.columns) == {"msg_id", "topic", "value"}
    keys = [json.loads(r.value).keys() for r in encoded.limit(5).collect()]
    assert all(sorted(k) == sorted(ingest.TRACK_COLUMNS) for k in keys)
    as_topic = encoded.selectExpr("0 AS partition", "msg_id AS offset", "current_timestamp() AS ts", "topic",
                                  "CAST(NULL AS STRING) AS key", "value")
    back = decode.decode_tracks(as_topic).drop("partition", "ts").withColumnRenamed("offset", "msg_id")
    flattened = tracks.drop("received_at")
    assert back.exceptAll(flattened).count() == 0
    assert flattened.exceptAll(back).count() == 0


def test_hourly_quality_counts_obey_their_laws(spark):
    from pyspark.sql import functions as F

    table_dir = data_dir("odd")
    q = reports.ingest_quality_hourly(spark, table_dir)
    assert q.where("accepted + rejected <> distinct_msgs OR distinct_msgs > received").count() == 0
    totals = q.agg(F.sum("distinct_msgs"), F.sum("received"), F.sum("accepted")).first()
    landed = spark.read.parquet(f"{table_dir}/listen_envelopes.parquet")
    assert totals[0] == landed.select("msg_id").distinct().count()
    assert totals[1] == landed.count()
    assert totals[2] == reports.normalize_events(spark, table_dir).count()
    assert q.where("minute(hour_start) <> 0 OR second(hour_start) <> 0").count() == 0


def test_repeated_key_in_a_message_keeps_the_last_value(spark):
    payload = envelope().replace('"id": "4XsK2bRx"', '"id": "first", "id": "4XsK2bRx"', 1)
    assert _accepted(spark, payload).id == "4XsK2bRx"
