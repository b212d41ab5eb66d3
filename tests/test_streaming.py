"""Streaming jobs on small landed files: results equal the batch operators,
repeats count once across micro-batches, late records count until the
watermark passes them, restarts resume from the checkpoint, and replayed
micro-batches change nothing."""

import json
import os
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from encore.operators import catalog, charts, decode
from encore.sources.snapshots import current_version
from encore.streaming import jobs
from encore.streaming.batches import run_of
from encore.streaming.jobs import LandedFiles

from .conftest import normalize
from .helpers import ORIGIN, at, envelopes, topic

FAR = 10 * 86400  # seconds; an end-of-input record this late closes every real window


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(normalize(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def _land(spark, folder, rows):
    """Land one file of topic records ``(partition, offset, seconds, track dict)``."""
    recs = [(p, o, at(s), json.dumps(t)) for p, o, s, t in rows]
    topic(spark, recs).coalesce(1).write.mode("append").parquet(folder)


def _play(p, o, s, track_id, **fields):
    return (p, o, s, dict({"id": track_id, "album_name": f"alb-{track_id}", "artists": [{"name": f"art-{track_id}"}],
                           "popularity": 50}, **fields))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="encore-stream-")


# Made-up plays: bursts on three tracks, a landed repeat in a later file, a late
# record in the last file, and the end-of-input record.
FILES = [
    [_play(0, 0, 0.1, "A"), _play(0, 1, 0.2, "A"), _play(1, 0, 0.5, "B"), _play(0, 2, 1.0, "A")],
    [_play(0, 3, 2.2, "A"), _play(1, 1, 4.5, "B"), _play(0, 4, 2.7, "A"), _play(0, 1, 0.2, "A")],
    [_play(1, 2, 3.5, "C"), _play(0, 5, 9.0, "C"), _play(1, 3, 0.3, "A")],
    [(2, 0, FAR, {"id": "end"})],
]


def _landed_all(spark, folder):
    for f in FILES:
        _land(spark, folder, f)
    return LandedFiles(folder, max_files_per_trigger=1)


def _batch_plays(spark, fields):
    rows = [(p, o, at(s), json.dumps(t)) for f in FILES for p, o, s, t in f if t.get("id") != "end"]
    return decode.plays(topic(spark, rows), fields)


def test_trend_stream_equals_batch_with_repeats_and_late_records(spark, work):
    src = _landed_all(spark, f"{work}/landed")
    _run(jobs.start_play_trend(spark, src, f"{work}/out", f"{work}/cp"))
    got = _rows(jobs.read_sink(spark, f"{work}/out"))
    assert got == _rows(charts.play_trend(_batch_plays(spark, ["id"])))
    assert any(r[1] == "A" and r[2] == 4 for r in got)  # the repeat did not count twice, the late play did count


def test_album_plays_stream_restarts_from_checkpoint(spark, work):
    landed = f"{work}/landed"
    for f in FILES[:2]:
        _land(spark, landed, f)
    src = LandedFiles(landed, max_files_per_trigger=1)
    _run(jobs.start_album_plays(spark, src, f"{work}/out", f"{work}/cp"))
    for f in FILES[2:]:
        _land(spark, landed, f)
    _run(jobs.start_album_plays(spark, src, f"{work}/out", f"{work}/cp"))
    got = _rows(jobs.read_sink(spark, f"{work}/out"))
    assert got == _rows(charts.album_plays(_batch_plays(spark, ["album_name"])))
    assert len(got) == len(set((r[0], r[2]) for r in got))  # each window emitted once


def test_records_behind_the_watermark_are_dropped(spark, work):
    # Late rows are judged against the watermark of the micro-batch before the
    # one that reads them, so the watermark gets two batches to move ahead.
    landed = f"{work}/landed"
    _land(spark, landed, [_play(0, 0, 100.0, "A")])
    _land(spark, landed, [_play(0, 1, 200.0, "A")])
    _land(spark, landed, [_play(0, 2, 10.0, "B")])  # 190 s late, beyond a 30 s allowance
    _land(spark, landed, [(1, 0, FAR, {"id": "end"})])
    src = LandedFiles(landed, max_files_per_trigger=1)
    _run(jobs.start_sliding_plays(spark, src, f"{work}/out", f"{work}/cp", lateness="30 seconds"))
    emitted = jobs.read_sink(spark, f"{work}/out")
    assert {r.id for r in emitted.collect()} == {"A"}
    counts = charts.sliding_plays(decode.plays(spark.read.parquet(landed), ["id"]))
    late = jobs.late_counts(counts, emitted, "tick")
    assert _rows(late) == [(normalize(at(s)), "B", 1) for s in (11, 12)]
    assert _rows(emitted.unionByName(late)) == _rows(counts.where("id <> 'end'"))


def test_malformed_value_stops_the_query(spark, work):
    landed = f"{work}/landed"
    topic(spark, [(0, 0, at(0), '{"id": "A"'), (0, 1, at(1), '{"id": "B"}')]).write.parquet(landed)
    q = jobs.start_sliding_plays(spark, LandedFiles(landed), f"{work}/out", f"{work}/cp")
    with pytest.raises(Exception):
        q.awaitTermination()


def test_dense_and_chart_streams_equal_batch(spark, work):
    src = _landed_all(spark, f"{work}/landed")
    _run(jobs.start_play_trend_dense(spark, src, f"{work}/dense", f"{work}/cp-dense"))
    _run(jobs.start_chart_job(spark, src, f"{work}/chart", f"{work}/cp-chart", k=2))
    dense_batch = charts.play_trend_dense(_batch_plays(spark, ["id"]))
    assert _rows(jobs.read_batch_rows(spark, f"{work}/dense", jobs.TREND_SCHEMA)) == _rows(dense_batch)
    assert _rows(jobs.read_batch_rows(spark, f"{work}/chart", jobs.CHART_SCHEMA)) == _rows(charts.top_chart(dense_batch, 2))


def test_totals_streams_equal_batch(spark, work):
    from encore.operators import totals

    src = _landed_all(spark, f"{work}/landed")
    _run(jobs.start_album_play_totals(spark, src, f"{work}/albums", f"{work}/cp-a"))
    _run(jobs.start_track_play_totals(spark, src, f"{work}/tracks", f"{work}/cp-t"))
    plays = _batch_plays(spark, None)
    # The end-of-input record is a real play for running totals, so compare without it.
    albums = jobs.read_album_play_totals(spark, f"{work}/albums").where("album_name <> ''")
    assert _rows(albums) == _rows(totals.album_play_totals(plays))
    tracks = jobs.read_track_play_totals(spark, f"{work}/tracks").where("id <> 'end'")
    assert _rows(tracks) == _rows(totals.track_play_totals(plays))


def test_catalog_stream_upserts_and_replays_are_idempotent(spark, work):
    from encore.schemas import CATALOG

    snap = f"{work}/snapshot"
    spark.createDataFrame([("art-A", "A", 1.0, 1.0, True, "old", 90.0, 1.0, at(-86400)),
                           ("art-Z", "Z", 1.0, 1.0, None, None, float("nan"), 1.0, at(-86400))], CATALOG).write.parquet(snap)
    landed = f"{work}/landed"
    _land(spark, landed, [_play(0, 0, 5.0, "A", popularity=75), _play(0, 1, 6.0, "B", popularity=80)])
    _land(spark, landed, [_play(0, 2, 1.0, "A", popularity=10), _play(0, 1, 6.0, "B", popularity=80)])
    src = LandedFiles(landed, max_files_per_trigger=1)
    _run(jobs.start_catalog_upsert(spark, src, snap, f"{work}/catalog", f"{work}/cp"))
    got = {(r.artist, r.trackid): r for r in jobs.read_catalog(spark, f"{work}/catalog").collect()}
    assert got[("art-A", "A")].popularity == 75.0  # the late play at 1.0 s does not overwrite the one at 5.0 s
    assert got[("art-B", "B")].popularity == 80.0
    assert got[("art-Z", "Z")].explicit is None
    popular = {(r.artist, r.trackid) for r in jobs.read_popular_tracks(spark, f"{work}/catalog").collect()}
    assert popular == {("art-A", "A"), ("art-B", "B")}

    # A replayed micro-batch leaves the table, and what a reader has open, as they are.
    before = jobs.read_catalog(spark, f"{work}/catalog")
    rows = _rows(before)
    writes = catalog.catalog_writes(decode.decode_values(spark.read.parquet(landed)))
    catalog.catalog_table(f"{work}/catalog").add(writes, run_of(spark, f"{work}/cp"), 1)
    assert _rows(jobs.read_catalog(spark, f"{work}/catalog")) == rows == _rows(before)


def test_additions_become_a_version_and_count_once(spark, work):
    from encore.sources.changes import ChangingTable

    table = ChangingTable(f"{work}/table", "id string, n bigint", lambda rows: rows.groupBy("id").agg(F.sum("n").alias("n")), 2)
    for batch in (0, 1, 1, 2, 0):
        table.add(spark.createDataFrame([("A", 10**batch), (f"B{batch}", 1)], "id string, n bigint"), "run", batch)
    assert {r.id: r.n for r in table.read(spark).collect()} == {"A": 111, "B0": 1, "B1": 1, "B2": 1}
    assert current_version(spark, f"{work}/table") == 1


def test_totals_refuse_a_table_counted_under_another_checkpoint(spark, work):
    _land(spark, f"{work}/landed", FILES[0])
    _run(jobs.start_track_play_totals(spark, LandedFiles(f"{work}/landed"), f"{work}/out", f"{work}/one"))
    with pytest.raises(ValueError, match="another checkpoint"):
        jobs.start_track_play_totals(spark, LandedFiles(f"{work}/landed"), f"{work}/out", f"{work}/two")


@pytest.mark.parametrize("name", ["chart", "dense", "ranked", "albums", "tracks"])
def test_streams_resume_after_any_file(spark, work, name):
    """Stopping after each file and starting again gives what one run over all files gives."""
    start, read = {
        "chart": (jobs.start_chart_job, lambda out: jobs.read_batch_rows(spark, out, jobs.CHART_SCHEMA)),
        "dense": (jobs.start_play_trend_dense, lambda out: jobs.read_batch_rows(spark, out, jobs.TREND_SCHEMA)),
        "ranked": (jobs.start_top_chart, lambda out: jobs.read_batch_rows(spark, out, jobs.CHART_SCHEMA)),
        "albums": (jobs.start_album_play_totals, lambda out: jobs.read_album_play_totals(spark, out)),
        "tracks": (jobs.start_track_play_totals, lambda out: jobs.read_track_play_totals(spark, out)),
    }[name]
    for rows in FILES:
        _land(spark, f"{work}/landed", rows)
        _run(start(spark, LandedFiles(f"{work}/landed"), f"{work}/out", f"{work}/cp"))
    _run(start(spark, LandedFiles(f"{work}/landed"), f"{work}/whole", f"{work}/cp-whole"))
    _land(spark, f"{work}/landed", [(2, 1, FAR + 1, {"id": "end"})])
    _run(start(spark, LandedFiles(f"{work}/landed"), f"{work}/whole", f"{work}/cp-whole"))
    _run(start(spark, LandedFiles(f"{work}/landed"), f"{work}/out", f"{work}/cp"))
    got = _rows(read(f"{work}/out"))
    assert got and got == _rows(read(f"{work}/whole"))


def test_ingest_stream_publishes_each_message_once(spark, work):
    good = json.dumps({"eventElement": [{"id": "T1", "name": "n", "disc_number": 1, "track_number": 1,
                                         "duration_ms": 1000.7, "popularity": 71, "explicit": False,
                                         "album": {"name": "al"}, "artists": [{"name": "x"}]}]})
    landed = f"{work}/landed"
    # Made-up listen messages: message 1 lands in both files, message 2 is junk,
    # message 3 was received an hour before its neighbours.
    envelopes(spark, [(1, at(10), good), (2, at(11), "ping")]).coalesce(1).write.mode("append").parquet(landed)
    envelopes(spark, [(1, at(10), good), (3, at(-3600), good)]).coalesce(1).write.mode("append").parquet(landed)
    src = LandedFiles(landed, max_files_per_trigger=1)
    _run(jobs.start_ingest(spark, src, f"{work}/topic", f"{work}/quarantine", f"{work}/cp"))
    published = jobs.read_published(spark, f"{work}/topic").collect()
    assert sorted(r.msg_id for r in published) == [1, 3]
    assert {r.msg_id: r.ts for r in published}[3] == at(-3600)
    assert json.loads(published[0].value)["duration_ms"] == 1000.0
    assert [r.msg_id for r in jobs.read_quarantine(spark, f"{work}/quarantine").collect()] == [2]


def test_catalog_job_side_outputs_equal_batch(spark, work):
    from encore.schemas import CATALOG

    snap = f"{work}/snapshot"
    spark.createDataFrame([("art-A", "A", 1.0, 1.0, True, "old", 90.0, 1.0, at(-86400))], CATALOG).write.parquet(snap)
    src = _landed_all(spark, f"{work}/landed")
    for q in jobs.start_catalog_job(spark, src, snap, f"{work}/catalog", f"{work}/albums", f"{work}/sets", f"{work}/cp"):
        _run(q)
    plays = _batch_plays(spark, None)
    assert _rows(jobs.read_sink(spark, f"{work}/albums")) == _rows(charts.album_plays(plays))
    assert _rows(jobs.read_sink(spark, f"{work}/sets")) == _rows(catalog.artist_track_sets(plays))
    end_play = topic(spark, [(2, 0, at(FAR), '{"id": "end"}')])
    want = catalog.catalog_upsert(spark.read.parquet(snap), decode.decode_values(end_play).unionByName(
        decode.decode_values(topic(spark, [(p, o, at(s_), json.dumps(t)) for f in FILES for p, o, s_, t in f]))))
    assert _rows(jobs.read_catalog(spark, f"{work}/catalog")) == _rows(want)


def test_album_and_artist_trend_streams_equal_batch(spark, work):
    src = _landed_all(spark, f"{work}/landed")
    _run(jobs.start_album_trend(spark, src, f"{work}/albums", f"{work}/cp-a"))
    _run(jobs.start_artist_trend(spark, src, f"{work}/artists", f"{work}/cp-r"))
    plays = _batch_plays(spark, ["album_name", "artists"])
    assert _rows(jobs.read_sink(spark, f"{work}/albums")) == _rows(charts.trend(plays, "album_name"))
    credits = catalog.artist_plays(plays, [])
    assert _rows(jobs.read_sink(spark, f"{work}/artists")) == _rows(charts.trend(credits, "artist"))


def test_running_totals_count_records_that_land_days_late(spark, tmp_path):
    from encore.streaming import jobs as streams

    value = '{"id": "T1", "album_name": "A"}'
    landing = str(tmp_path / "landing")
    topic(spark, [(0, 2, at(400_000), value), (0, 3, at(400_001), value)]).coalesce(1).write.mode("append").parquet(landing)
    source, out, checkpoint = streams.LandedFiles(landing), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    streams.start_track_play_totals(spark, source, out, checkpoint).awaitTermination()
    topic(spark, [(0, 0, at(0), value), (0, 1, at(1), value), (0, 3, at(400_001), value)]).coalesce(1).write.mode("append").parquet(landing)
    streams.start_track_play_totals(spark, source, out, checkpoint).awaitTermination()
    assert [row.plays for row in streams.read_track_play_totals(spark, out).collect()] == [4]


def _message(track_id, **changes):
    track = {"id": track_id, "name": "n", "disc_number": 1, "track_number": 1, "duration_ms": 1000, "popularity": 71,
             "explicit": False, "album": {"name": "al"}, "artists": [{"name": "x"}]}
    return json.dumps({"eventElement": [track | changes]})


# Made-up listen messages: message 1 lands twice, 3 and 6 are rejected, 5 was received before its neighbours.
LISTENED = [
    [(1, at(0.1), _message("B")), (2, at(0.4), _message("B")), (3, at(0.5), "ping")],
    [(1, at(0.1), _message("B")), (4, at(5.2), _message("A")), (5, at(1.5), _message("C"))],
    [(6, at(6), _message("D", album=None)), (7, at(6.5), _message("B"))],
    [(8, at(FAR), _message("end"))],
]


@pytest.mark.parametrize("stop_after", [None, "publishing", "chart"])
def test_listen_messages_reach_the_chart_once(spark, work, stop_after):
    """Also if all streams stop after each file, or only the chart falls behind."""
    def start(**more):
        return jobs.start_listen_to_chart(spark, LandedFiles(f"{work}/landed", max_files_per_trigger=1), f"{work}/topic",
                                          f"{work}/rejected", f"{work}/chart", f"{work}/cp", k=2, **more)

    for i, rows in enumerate(LISTENED):
        envelopes(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/landed")
        if stop_after == "chart":
            list(map(_run, start()))
        elif stop_after == "publishing" and i < 3:
            list(map(_run, jobs.start_publishing(spark, LandedFiles(f"{work}/landed"), f"{work}/topic", f"{work}/rejected", f"{work}/cp/ingest")))
    list(map(_run, start()))
    assert sorted(r.offset for r in jobs.read_sink(spark, f"{work}/topic").collect()) == [1, 2, 4, 5, 7, 8]
    assert sorted((r.msg_id, r.reason) for r in jobs.read_sink(spark, f"{work}/rejected").collect()) == [
        (3, "malformed JSON"), (6, "album without name")]
    played = [(0, i, at(s), json.dumps({"id": t})) for i, s, t in [(1, 0.1, "B"), (2, 0.4, "B"), (4, 5.2, "A"), (5, 1.5, "C"), (7, 6.5, "B")]]
    want = charts.top_chart(charts.play_trend_dense(decode.plays(topic(spark, played), ["id"])), 2)
    assert _rows(jobs.read_batch_rows(spark, f"{work}/chart", jobs.CHART_SCHEMA)) == _rows(want)


def test_chart_state_is_read_by_number(spark, work, monkeypatch):
    """A micro-batch looks at no folder that lists what earlier ones wrote."""
    from encore.sources import snapshots

    write = jobs._DenseTrend(f"{work}/out", "run", f"{work}/state", "1 second", 2)
    trend = "tick timestamp, id string, plays bigint, prev_plays bigint, change_pct bigint, label string"
    monkeypatch.setattr(snapshots, "versions", None)
    for batch, rows in enumerate([[], [(at(1), "B", 1, 0, None, "NEW!")], [], [(at(3), "A", 2, 0, None, "NEW!")]]):
        write(spark.createDataFrame(rows, trend), batch)
        write(spark.createDataFrame(rows, trend), batch)
    found = _rows(jobs.read_batch_rows(spark, f"{work}/out", jobs.CHART_SCHEMA))
    assert found == [(at(1), 1, "B", 1, "NEW!"), (at(2), 1, "B", 0, "NEW!"), (at(3), 1, "A", 2, "NEW!"), (at(3), 2, "B", 0, "NEW!")]


def test_chart_fills_in_no_ids_that_cannot_chart(spark, work, monkeypatch):
    """Also not in the first micro-batch, which knows no smallest ids yet."""
    made = []
    idle_rows = charts._idle_rows
    monkeypatch.setattr(charts, "_idle_rows", lambda *args: made.append(idle_rows(*args)) or made[-1])
    write = jobs._DenseTrend(f"{work}/out", "run", f"{work}/state", "1 second", 2)
    first = [(at(1), f"id{i:02}", 1, 0, None, "NEW!") for i in range(50)] + [(at(100), "id00", 1, 0, None, "NEW!")]
    write(spark.createDataFrame(first, jobs.TREND_SCHEMA), 0)
    write(spark.createDataFrame([(at(200), "id49", 1, 0, None, "NEW!")], jobs.TREND_SCHEMA), 1)
    assert [idle.count() for idle in made] == [200, 201]
    found = jobs.read_batch_rows(spark, f"{work}/out", jobs.CHART_SCHEMA)
    assert found.count() == 400
    assert {(r["rank"], r["id"]) for r in found.where(F.col("tick") == at(200)).collect()} == {(1, "id49"), (2, "id00")}
