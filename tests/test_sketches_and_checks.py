"""Estimates against exact counts, and the topic checks with blocks small enough
that gaps and late records cross block boundaries."""

import pytest

from encore.operators import quality, sketches
from encore.plans import reference_sql as R
from encore.plans import reports
from encore.sources import tables

from .conftest import data_dir, duck_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_dir(request):
    return data_dir(request.param)


def test_distinct_tracks_per_artist_estimate(spark, table_dir):
    est = {r.artist: r.est_tracks for r in reports.approx_distinct_tracks_per_artist(spark, table_dir).collect()}
    exact = {r.artist: r.tracks for r in reports.artist_play_totals(spark, table_dir).collect()}
    assert est.keys() == exact.keys()
    within = sum(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)
    assert within >= 0.95 * len(exact)
    assert all(est[a] == exact[a] for a in exact if exact[a] < 20)


def test_active_tracks_per_hour_estimate(spark, table_dir):
    got = {r.window_start: (r.plays, r.est_tracks) for r in reports.approx_active_tracks_per_window(spark, table_dir).collect()}
    plays = reports.decode_tracks(spark, table_dir)
    from pyspark.sql import functions as F

    hours = plays.groupBy(F.window("ts", "1 hour").start.alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("d")).collect()
    exact = {r.h: (r.n, r.d) for r in hours}
    assert got.keys() == exact.keys()
    assert all(got[h][0] == exact[h][0] for h in exact)
    assert sum(abs(got[h][1] - exact[h][1]) <= 0.05 * exact[h][1] for h in exact) >= 0.95 * len(exact)
    assert all(got[h][1] == exact[h][1] for h in exact if exact[h][1] < 20)


@pytest.mark.parametrize("phi, eps", [(0.01, 0.001), (0.02, 0.01)])
def test_heavy_hitters_meet_their_bounds(spark, table_dir, phi, eps):
    exact = {r.id: r.plays for r in reports.track_play_totals(spark, table_dir).collect()}
    n = sum(exact.values())
    got = {r.id: r.est_plays for r in reports.approx_top_tracks(spark, table_dir, phi, eps).collect()}
    assert {i for i, c in exact.items() if c >= phi * n} <= got.keys()
    assert all(exact[i] >= (phi - eps) * n for i in got)
    assert all(exact[i] - eps * n <= got[i] <= exact[i] for i in got)


def test_misra_gries_summary_is_bounded_and_undercounts():
    import pandas as pd

    ids = ["hot"] * 500 + [f"t{i % 37}" for i in range(700)] + ["warm"] * 120
    batches = [pd.DataFrame({"id": ids[i:i + 50]}) for i in range(0, len(ids), 50)]
    (summary,) = list(sketches.misra_gries_task(9)(iter(batches)))
    assert summary["count"][summary["id"].isna()].tolist() == [len(ids)]
    summary = summary[summary["id"].notna()]
    assert len(summary) <= 9
    counts = dict(zip(summary["id"], summary["count"]))
    truth = pd.Series(ids).value_counts()
    for key, true in truth.items():
        assert true - len(ids) / 10 <= counts.get(key, 0) <= true


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_checks_across_small_blocks(spark, folder):
    table_dir = data_dir(folder)
    records = tables.read_topic(spark, table_dir)
    assert rows_of(quality.late_topic_records(records, block=37)) == duck_rows(table_dir, R.LATE_TOPIC_RECORDS_SQL)
    assert rows_of(quality.topic_offset_gaps(records, block=37)) == duck_rows(table_dir, R.TOPIC_OFFSET_GAPS_SQL)
