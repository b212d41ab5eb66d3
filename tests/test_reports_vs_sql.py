"""Every report with reference SQL returns exactly the rows of that SQL, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from encore.plans import reference_sql as R
from encore.plans import reports

from .conftest import data_dir, duck_rows, rows_of

CASES = {
    "decode_tracks": R.DECODE_TRACKS_SQL,
    "artist_plays": R.ARTIST_PLAYS_SQL,
    "artist_collaborations": R.ARTIST_COLLABORATIONS_SQL,
    "play_bursts": R.PLAY_BURSTS_SQL,
    "album_plays": R.ALBUM_PLAYS_SQL,
    "sliding_plays": R.SLIDING_PLAYS_SQL,
    "play_trend": R.PLAY_TREND_SQL,
    "artist_trend": R.ARTIST_TREND_SQL,
    "album_trend": R.ALBUM_TREND_SQL,
    "top_chart": R.TOP_CHART_SQL,
    "chart_new_entries": R.CHART_NEW_ENTRIES_SQL,
    "chart_runs": R.CHART_RUNS_SQL,
    "chart_movers": R.CHART_MOVERS_SQL,
    "top_albums_per_window": R.TOP_ALBUMS_PER_WINDOW_SQL,
    "top_artists_per_window": R.TOP_ARTISTS_PER_WINDOW_SQL,
    "album_play_totals": R.ALBUM_PLAY_TOTALS_SQL,
    "track_play_totals": R.TRACK_PLAY_TOTALS_SQL,
    "top_tracks_overall": R.TOP_TRACKS_OVERALL_SQL,
    "artist_play_totals": R.ARTIST_PLAY_TOTALS_SQL,
    "artist_track_sets_total": R.ARTIST_TRACK_SETS_TOTAL_SQL,
    "track_versions": R.TRACK_VERSIONS_SQL,
    "catalog_rows": R.CATALOG_ROWS_SQL,
    "catalog_latest": R.CATALOG_LATEST_SQL,
    "catalog_upsert": R.CATALOG_UPSERT_SQL,
    "popular_tracks_current": R.POPULAR_TRACKS_CURRENT_SQL,
    "artist_catalog_summary": R.ARTIST_CATALOG_SUMMARY_SQL,
    "catalog_changes": R.CATALOG_CHANGES_SQL,
    "duplicate_topic_records": R.DUPLICATE_TOPIC_RECORDS_SQL,
    "late_topic_records": R.LATE_TOPIC_RECORDS_SQL,
    "topic_offset_gaps": R.TOPIC_OFFSET_GAPS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    table_dir = data_dir(folder)
    got = rows_of(getattr(reports, name)(spark, table_dir))
    want = duck_rows(table_dir, CASES[name])
    assert len(got) == len(want)
    assert got == want
