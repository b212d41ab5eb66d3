"""Lenient decoding of topic values: defaults for missing fields, coercion of
present ones, repeats counted once, malformed JSON failing the job."""

import json

import pytest

from encore.operators import decode

from .helpers import at, topic


def _decode_one(spark, value):
    df = decode.decode_tracks(topic(spark, [(0, 1, at(0), value)]))
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_empty_object_takes_every_default(spark):
    r = _decode_one(spark, "{}")
    assert (r.album_name, r.artists, r.disc_number, r.duration_ms, r.explicit) == ("", [], 0.0, 0.0, False)
    assert (r.id, r.is_playable, r.name, r.popularity, r.track_number) == ("", False, "", 0.0, 0.0)


@pytest.mark.parametrize(
    "raw, flag",
    [("true", True), ("false", False), ("2", True), ("0", False), ("-3", True), ("123456789012345678901", True), ("1.0", False), ('"true"', True),
     ('"TRUE"', False), ('"yes"', False), ("1.5", False), ("null", False), ("[1]", False), ('{"a": 1}', False)],
)
def test_flag_coercion(spark, raw, flag):
    assert _decode_one(spark, '{"explicit": %s}' % raw).explicit is flag


@pytest.mark.parametrize(
    "raw, number",
    [("71", 71.0), ('"71"', 71.0), ('" 71 "', 71.0), ('"high"', 0.0), ('"7O"', 0.0), ('""', 0.0),
     ("70.5", 70.5), ("true", 1.0), ("false", 0.0), ("null", 0.0), ("[71]", 0.0)],
)
def test_number_coercion(spark, raw, number):
    assert _decode_one(spark, '{"popularity": %s}' % raw).popularity == number


@pytest.mark.parametrize(
    "raw, text",
    [('"Ghost"', "Ghost"), ("null", "null"), ("123", "123"), ("1.0", "1.0"), ("1e3", "1e3"), ("-2.50", "-2.50"), ("true", "true"), ('{"a": 1}', ""),
     ("[1, 2]", ""), ('"\\u00e9t\\u00e9"', "été"), ('"  spaced  "', "  spaced  ")],
)
def test_text_coercion(spark, raw, text):
    assert _decode_one(spark, '{"name": %s}' % raw).name == text


def test_fractional_duration_is_kept(spark):
    assert _decode_one(spark, '{"duration_ms": 1234.9}').duration_ms == 1234.9


def test_artists_keep_named_elements_in_order(spark):
    value = '{"artists": [{"name": "x"}, {}, {"name": null}, "loose", {"name": "x"}, {"name": 7}]}'
    names = [a.name for a in _decode_one(spark, value).artists]
    assert names == ["x", "null", "x", "7"]


def test_number_names_keep_their_text_beside_loose_elements(spark):
    value = '{"artists": [{"name": "a"}, {"name": 1.0}, {"x": 1}, 3, {"name": null}, {"name": 1e3}, {"name": {"q": 1}}, {"name": [2.5]}]}'
    assert [a.name for a in _decode_one(spark, value).artists] == ["a", "1.0", "null", "1e3", "", ""]


@pytest.mark.parametrize("raw", ["null", "[]", '"Toan"', '{"name": "Toan"}'])
def test_artists_other_than_a_named_array_give_nothing(spark, raw):
    assert _decode_one(spark, '{"artists": %s}' % raw).artists == []


def test_pretty_printed_value_with_extra_fields(spark):
    value = json.dumps({"market": "PB", "id": "T1", "artists": [{"name": "A"}], "popularity": 33}, indent=2)
    r = _decode_one(spark, value)
    assert (r.id, [a.name for a in r.artists], r.popularity) == ("T1", ["A"], 33.0)


def test_landed_repeats_count_once(spark):
    v = '{"id": "T1"}'
    df = decode.decode_tracks(topic(spark, [(0, 1, at(0), v), (0, 1, at(0), v), (1, 1, at(0), v)]))
    assert sorted((r.partition, r.offset) for r in df.collect()) == [(0, 1), (1, 1)]


def test_malformed_value_fails_the_job(spark):
    df = decode.decode_tracks(topic(spark, [(0, 1, at(0), '{"id": "T1"'), (0, 2, at(0), '{"id": "T2"}')]))
    with pytest.raises(Exception):
        df.collect()


def test_malformed_value_can_be_dropped(spark):
    df = decode.decode_tracks(
        topic(spark, [(0, 1, at(0), '{"id": "T1"'), (0, 2, at(0), '{"id": "T2"}')]), on_malformed="drop"
    )
    assert [r.id for r in df.collect()] == ["T2"]


def test_repeated_key_keeps_the_last_value_and_leaves_the_session_alone(spark):
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys", None)
    r = _decode_one(spark, '{"id": "first", "popularity": 1, "id": "last"}')
    assert (r.id, r.popularity) == ("last", 1.0)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) == before


@pytest.mark.parametrize("value", ['{"id": "T1"} more', '{"id": "T1"}{"id": "T2"}', '{"id": "T1"}, {"id": "T2"}', '{"id": "T1"}]', "", " "])
def test_only_a_single_json_value_is_accepted(spark, value):
    records = topic(spark, [(0, 1, at(0), value), (0, 2, at(0), ' {"id": "T2"}\n')])
    assert [r.id for r in decode.decode_tracks(records, on_malformed="drop").collect()] == ["T2"]
    with pytest.raises(Exception, match="not a JSON value"):
        decode.decode_tracks(records).collect()


def test_numbers_read_as_text_are_kept_as_written(spark):
    values = [
        '{"name": 1.0, "id": 3.00, "album_name": -1e3, "artists": [{"name": 1.0}, {"x": {"name": 7.10}, "name": 1.00}, {"name": 5}]}',
        '{"artists": [{"name": 1.00}], "name": 1.0, "id": "1.0 \\"2.50\\" 3"}',
        '{"name": 1.0, "name": 2.00, "explicit": 12345678901234567890123456789012345678901234567890, "is_playable": 1e3}',
        '{"n\\u0061me": 1.50, "explicit": 1.5, "popularity": 71.50}',
    ]
    rows = topic(spark, [(0, i, at(i), v) for i, v in enumerate(values)])
    got = decode.decode_tracks(rows).orderBy("offset").collect()
    assert [r.name for r in got] == ["1.0", "1.0", "2.00", "1.50"]
    assert [r.id for r in got] == ["3.00", '1.0 "2.50" 3', "", ""]
    assert got[0].album_name == "-1e3"
    assert [[a.name for a in r.artists] for r in got] == [["1.0", "1.00", "5"], ["1.00"], [], []]
    assert [(r.explicit, r.is_playable) for r in got] == [(False, False), (False, False), (True, False), (False, False)]
    assert got[3].popularity == 71.5
