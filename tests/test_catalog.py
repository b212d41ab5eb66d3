"""Catalog upserts, their laws, and the popularity filter."""

import json
import math
import random

from encore.operators import catalog, decode
from encore.schemas import CATALOG

from .conftest import rows_of
from .helpers import at, topic


def _track(i, popularity, artists=("Ana",), **extra):
    return json.dumps(dict({"id": i, "name": f"n{i}", "popularity": popularity,
                            "artists": [{"name": a} for a in artists]}, **extra))


def _snapshot(spark, rows):
    full = [(a, t, 1.0, 1000.0, None, None, p, 1.0, at(-86400)) for a, t, p in rows]
    return spark.createDataFrame(full, CATALOG)


def _rows(df):
    return {(r.artist, r.trackid): r for r in df.collect()}


def test_latest_play_wins_and_filter_sees_only_final_rows(spark):
    plays = topic(spark, [(0, 1, at(0), _track("T1", 71)), (0, 2, at(1), _track("T1", 69))])
    latest = _rows(catalog.catalog_latest(decode.decode_values(plays)))
    assert latest[("Ana", "T1")].popularity == 69.0
    assert latest[("Ana", "T1")].written_at == at(1)
    assert catalog.popular_tracks(catalog.catalog_latest(decode.decode_values(plays))).count() == 0


def test_ties_on_time_break_by_partition_then_offset(spark):
    plays = topic(spark, [(1, 5, at(0), _track("T1", 10)), (2, 1, at(0), _track("T1", 20)),
                          (2, 0, at(0), _track("T1", 30))])
    assert _rows(catalog.catalog_latest(decode.decode_values(plays)))[("Ana", "T1")].popularity == 20.0


def test_each_credited_artist_is_a_key_and_no_artists_write_nothing(spark):
    plays = topic(spark, [(0, 1, at(0), _track("T1", 80, ("Ana", "ana", " Ana"))),
                          (0, 2, at(0), _track("T2", 80, ()))])
    keys = set(_rows(catalog.catalog_latest(decode.decode_values(plays))))
    assert keys == {("Ana", "T1"), ("ana", "T1"), (" Ana", "T1")}


def test_upsert_keeps_unwritten_rows_and_is_idempotent(spark):
    snap = _snapshot(spark, [("Ana", "T1", 50.0), ("Bo", "T9", float("nan")), ("Cy", "", 75.0)])
    records = topic(spark, [(0, 1, at(0), _track("T1", 72)), (0, 2, at(5), _track("T2", 40, ("Bo",)))])
    writes = catalog.catalog_writes(decode.decode_values(records))
    once = _rows(catalog.upsert_catalog(snap, writes))
    twice = _rows(catalog.upsert_catalog(catalog.upsert_catalog(snap, writes), writes.unionByName(writes)))
    assert once.keys() == twice.keys() == {("Ana", "T1"), ("Bo", "T9"), ("Cy", ""), ("Bo", "T2")}
    assert once[("Ana", "T1")].popularity == 72.0 and once[("Ana", "T1")].explicit is False
    assert math.isnan(once[("Bo", "T9")].popularity) and once[("Bo", "T9")].explicit is None
    assert {k: tuple(v) for k, v in once.items() if k != ("Bo", "T9")} == {
        k: tuple(v) for k, v in twice.items() if k != ("Bo", "T9")}


def test_order_of_writes_does_not_matter(spark):
    records = [(0, i, at(i % 7), _track("T1", float(i))) for i in range(30)]
    forward = catalog.catalog_latest(decode.decode_values(topic(spark, records))).collect()
    backward = catalog.catalog_latest(decode.decode_values(topic(spark, records[::-1]).repartition(5))).collect()
    assert forward == backward


def test_popularity_threshold_is_strict_and_skips_nan_and_null(spark):
    snap = _snapshot(spark, [("a", "1", 70.0), ("a", "2", 70.5), ("a", "3", float("nan")), ("a", "4", None),
                             ("a", "5", 100.0)])
    assert sorted(r.trackid for r in catalog.popular_tracks(snap).collect()) == ["2", "5"]


def test_changes_classify_every_key(spark):
    snap = _snapshot(spark, [("Ana", "T1", 50.0), ("Ana", "T2", 60.0), ("Ana", "T3", 1.0)])
    records = topic(spark, [
        (0, 1, at(0), json.dumps({"id": "T1", "name": "nT1", "popularity": 55, "artists": [{"name": "Ana"}]})),
        (0, 2, at(0), json.dumps({"id": "T2", "popularity": 60, "disc_number": 1, "duration_ms": 1000,
                                  "track_number": 1, "artists": [{"name": "Ana"}]})),
        (0, 3, at(0), _track("T4", 90)),
    ])
    got = {r.trackid: (r.change, r.old_popularity, r.new_popularity)
           for r in catalog.catalog_changes(snap, catalog.catalog_writes(decode.decode_values(records))).collect()}
    assert got["T1"] == ("updated", 50.0, 55.0)
    assert got["T3"] == ("untouched", 1.0, 1.0)
    assert got["T4"] == ("inserted", None, 90.0)
    assert got["T2"][0] == "updated"


def test_track_sets_and_catalog_rows_agree(spark):
    from pyspark.sql import functions as F

    from encore.plans import reports

    from .conftest import data_dir

    table_dir = data_dir("odd")
    sets = reports.artist_track_sets(spark, table_dir)
    rows = reports.catalog_rows(spark, table_dir)
    assert sets.agg(F.sum("n_tracks")).first()[0] == rows.count()
    assert sets.where("n_tracks <> size(tracks)").count() == 0
    flat = sets.select("window_start", "artist", F.explode("tracks").alias("t")).select(
        "window_start", "artist", F.col("t.id").alias("trackid"), "t.disc_number", "t.duration_ms", "t.explicit",
        "t.name", "t.popularity", "t.track_number")
    assert flat.exceptAll(rows).count() == 0 and rows.exceptAll(flat).count() == 0


def test_history_equals_a_replay_of_all_writes(spark):
    rng = random.Random(5)
    snap = [(a, "T", 1.0, 1.0, None, None, float("nan"), 1.0, at(9999)) for a in ("x", "y", "quiet")]
    records = []
    for offset in range(120):
        names = [{"name": n} for n in rng.choices(["x", "y", "z"], k=2)]
        value = json.dumps({"id": "T", "popularity": rng.choice([1, 2]), "artists": names})
        records += [(0, offset, at(rng.randrange(3000)), value)] * rng.choice([1, 2])
    want = {a: [[("NaN",), at(9999), 0]] for a in ("x", "y", "quiet")}
    for _, _, ts, value in sorted(set(records), key=lambda r: (r[2], r[1])):
        track = json.loads(value)
        for artist in {a["name"] for a in track["artists"]}:
            versions = want.setdefault(artist, [])
            if not versions or versions[-1][0] != (track["popularity"],):
                versions.append([(track["popularity"],), ts, 0])
            versions[-1][2] += 1
    want = sorted((artist, number + 1, row[0], since, versions[number + 1][1] if number + 1 < len(versions) else None, plays)
                  for artist, versions in want.items() for number, (row, since, plays) in enumerate(versions))
    writes = catalog.catalog_writes(decode.decode_values(topic(spark, records)))
    got = catalog.catalog_history(spark.createDataFrame(snap, CATALOG), writes, "5 minutes")
    got = got.select("artist", "version", "popularity", "valid_from", "valid_to", "plays")
    assert rows_of(got) == sorted(want, key=repr)
