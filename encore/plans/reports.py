"""Reports over the landed tables of one folder.

Each function takes a session and a folder holding ``track_topic.parquet``,
``listen_envelopes.parquet`` and ``catalog_snapshot.parquet`` and returns a
DataFrame; nothing is collected.  Durations and sizes are keyword parameters
with the production defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import bursts, catalog, charts, decode, forecast, influence, ingest, quality, sketches, totals
from encore.sources import tables
from encore.sources.checkpoints import store

# Track fields each report needs; decoding the rest is pruned away.
_TREND_FIELDS = ["id"]
_CREDIT_FIELDS = ["artists", "id", "album_name", "popularity"]


def _plays(spark: SparkSession, table_dir: str, fields=None) -> DataFrame:
    return decode.plays(tables.read_topic(spark, table_dir), fields, tasks=_tasks(spark, table_dir))


def _tasks(spark: SparkSession, table_dir: str) -> int | None:
    return tables.shuffle_tasks(tables.read_topic(spark, table_dir))


def _credits(spark: SparkSession, table_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Artist credits carrying only ``fields`` of each play (all credit fields by
    default), so the dedupe before the fan-out shuffles nothing else."""
    if fields is None:
        return catalog.artist_plays(_plays(spark, table_dir, _CREDIT_FIELDS))
    return catalog.artist_plays(_plays(spark, table_dir, ["artists", *fields]), fields)


def _checked(spark: SparkSession, table_dir: str) -> DataFrame:
    return ingest.validate(tables.read_envelopes(spark, table_dir))


def _snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    return tables.read_table(spark, table_dir, tables.CATALOG_SNAPSHOT)


def _writes(spark: SparkSession, table_dir: str) -> DataFrame:
    # Upserts ignore repeated records by construction, so no dedupe shuffle here.
    values = decode.decode_values(tables.read_topic(spark, table_dir))
    return catalog.catalog_writes(values)


# Decoding and ingest -------------------------------------------------------


def decode_tracks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct landed topic record decoded into a typed play, with lenient defaults."""
    return decode.decode_tracks(tables.read_topic(spark, table_dir))


def normalize_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accepted listen messages flattened to the ten-field track record, once per msg_id."""
    return ingest.normalize_events(_checked(spark, table_dir))


def rejected_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Listen messages that fail validation, as landed, with the first failed check."""
    return ingest.rejected_events(_checked(spark, table_dir))


def encode_tracks(spark: SparkSession, table_dir: str, topic: str = ingest.DEFAULT_TOPIC) -> DataFrame:
    """Topic records for accepted messages: msg_id, topic and the track as JSON."""
    return ingest.encode_tracks(normalize_events(spark, table_dir), topic)


def ingest_quality_hourly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per UTC hour and feed: landed rows, distinct messages, accepted and rejected."""
    return quality.ingest_quality_hourly(_checked(spark, table_dir))


# Topic checks ---------------------------------------------------------------


def duplicate_topic_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Topic records the landing wrote more than once, with their copy count."""
    return quality.duplicate_topic_records(tables.read_topic(spark, table_dir))


def late_topic_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records whose time lags an earlier offset of their partition, and by how much."""
    return quality.late_topic_records(tables.read_topic(spark, table_dir))


def topic_offset_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing offset ranges between present offsets of each topic partition."""
    return quality.topic_offset_gaps(tables.read_topic(spark, table_dir))


def publish_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hours and tracks whose accepted listen messages and published plays differ in number."""
    return quality.publish_audit(normalize_events(spark, table_dir), _plays(spark, table_dir, ["id"]))


def play_bursts(spark: SparkSession, table_dir: str, gap=bursts.DEFAULT_GAP, min_plays: int = bursts.DEFAULT_MIN_PLAYS) -> DataFrame:
    """One track played again and again within seconds: stuck players and bought plays."""
    return bursts.play_bursts(_plays(spark, table_dir, ["id"]), gap, min_plays)


def play_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Plays per hour forecast for the last day, beside what was played, and for the day after."""
    return forecast.play_forecast(tables.read_topic(spark, table_dir).select("partition", "offset", "ts").distinct())


# Catalog ---------------------------------------------------------------------


def artist_plays(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per play and credited artist position: the basis of artist counts."""
    return _credits(spark, table_dir)


def artist_collaborations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of artists credited together, with their common plays and tracks."""
    return catalog.artist_collaborations(_plays(spark, table_dir, ["artists", "id"]))


def artist_influence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Artists rated by their place in the network of shared credits."""
    return influence.artist_influence(artist_collaborations(spark, table_dir))


def artist_track_sets(spark: SparkSession, table_dir: str, every=charts.DEFAULT_EVERY) -> DataFrame:
    """Per window and artist, the sorted set of distinct ten-field tracks played."""
    return catalog.artist_track_sets(_plays(spark, table_dir), every)


def catalog_rows(spark: SparkSession, table_dir: str, every=charts.DEFAULT_EVERY) -> DataFrame:
    """Per window, the catalog rows the catalog job writes: one per artist and track version."""
    return catalog.catalog_rows(_plays(spark, table_dir), every)


def catalog_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The catalog built from topic plays alone: the latest row per artist and track id."""
    return catalog.upsert_catalog(None, _writes(spark, table_dir))


def catalog_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """The catalog snapshot with every topic play merged in, latest play per key winning."""
    return catalog.upsert_catalog(_snapshot(spark, table_dir), _writes(spark, table_dir))


def popular_tracks_current(spark: SparkSession, table_dir: str,
                           threshold: float = catalog.POPULARITY_THRESHOLD) -> DataFrame:
    """Rows of the merged catalog with popularity strictly above the threshold."""
    return catalog.popular_tracks(catalog_upsert(spark, table_dir), threshold)


def catalog_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per catalog key: inserted, updated, unchanged or untouched by the topic's plays."""
    return catalog.catalog_changes(_snapshot(spark, table_dir), _writes(spark, table_dir))


def catalog_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every version each catalog key took, from the snapshot through all plays."""
    return catalog.catalog_history(_snapshot(spark, table_dir), _writes(spark, table_dir))


def artist_catalog_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per artist in the merged catalog: rows, popular rows and the last write time."""
    return catalog.artist_catalog_summary(catalog_upsert(spark, table_dir))


# Windows and charts -----------------------------------------------------------


def album_plays(spark: SparkSession, table_dir: str, every=charts.DEFAULT_EVERY) -> DataFrame:
    """Plays per album name per tumbling window (one second by default)."""
    return charts.album_plays(_plays(spark, table_dir, ["album_name"]), every)


def top_albums_per_window(spark: SparkSession, table_dir: str, every=charts.DEFAULT_EVERY, k: int = 10) -> DataFrame:
    """The k most played albums of each tumbling window."""
    return charts.top_albums_per_window(album_plays(spark, table_dir, every), k)


def sliding_plays(spark: SparkSession, table_dir: str, length=charts.DEFAULT_LENGTH,
                  slide=charts.DEFAULT_SLIDE) -> DataFrame:
    """Each track's plays per sliding window, the first stage of the chart."""
    return charts.sliding_plays(_plays(spark, table_dir, _TREND_FIELDS), length, slide, _tasks(spark, table_dir))


def play_trend(spark: SparkSession, table_dir: str, length=charts.DEFAULT_LENGTH,
               slide=charts.DEFAULT_SLIDE) -> DataFrame:
    """Each track's plays per tick, change against the previous tick, and its label."""
    return charts.play_trend(_plays(spark, table_dir, _TREND_FIELDS), length, slide, _tasks(spark, table_dir))


def play_trend_dense(spark: SparkSession, table_dir: str, length=charts.DEFAULT_LENGTH,
                     slide=charts.DEFAULT_SLIDE) -> DataFrame:
    """The chart trend with idle tracks kept on every tick after they were first seen."""
    # The trend feeds three branches (last tick, gaps, rows); decode it once.
    trend = store(play_trend(spark, table_dir, length, slide))
    return charts.dense_trend(trend, "id", slide)


def top_chart(spark: SparkSession, table_dir: str, length=charts.DEFAULT_LENGTH,
              slide=charts.DEFAULT_SLIDE, k: int = 10) -> DataFrame:
    """The k most played tracks per tick with their trend labels."""
    return charts.top_chart(play_trend(spark, table_dir, length, slide), k)


def dense_top_chart(spark: SparkSession, table_dir: str, length=charts.DEFAULT_LENGTH,
                    slide=charts.DEFAULT_SLIDE, k: int = 10) -> DataFrame:
    """The chart as the live chart job prints it: top ``k`` per tick ranked over the
    trend with idle tracks kept, so idle tracks fill ranks on quiet ticks."""
    trend = store(play_trend(spark, table_dir, length, slide))
    return charts.dense_top_chart(trend, slide, k)


def chart_movers(spark: SparkSession, table_dir: str, length=charts.DEFAULT_LENGTH,
                 slide=charts.DEFAULT_SLIDE, k: int = 10) -> DataFrame:
    """Per tick, the k tracks with the largest percentage gain on the previous tick."""
    return charts.chart_movers(play_trend(spark, table_dir, length, slide), k)


def chart_new_entries(spark: SparkSession, table_dir: str, length=charts.DEFAULT_LENGTH,
                      slide=charts.DEFAULT_SLIDE, k: int = 10) -> DataFrame:
    """Chart rows of tracks whose previous-tick count was zero."""
    return charts.chart_new_entries(top_chart(spark, table_dir, length, slide, k))


def chart_runs(spark: SparkSession, table_dir: str, length=charts.DEFAULT_LENGTH,
               slide=charts.DEFAULT_SLIDE, k: int = 10) -> DataFrame:
    """Per track: ticks on the chart, best rank, peak plays, first and last charted tick."""
    return charts.chart_runs(top_chart(spark, table_dir, length, slide, k))


def top_artists_per_window(spark: SparkSession, table_dir: str, length=charts.DEFAULT_LENGTH,
                           slide=charts.DEFAULT_SLIDE, k: int = 10) -> DataFrame:
    """The k most credited artists per sliding window."""
    return charts.top_artists_per_window(_credits(spark, table_dir, []), length, slide, k, _tasks(spark, table_dir))


def artist_trend(spark: SparkSession, table_dir: str, length=charts.DEFAULT_LENGTH,
                 slide=charts.DEFAULT_SLIDE) -> DataFrame:
    """Each artist's credited plays per tick against the previous tick, labelled."""
    return charts.trend(_credits(spark, table_dir, []), "artist", length, slide, _tasks(spark, table_dir))


def album_trend(spark: SparkSession, table_dir: str, length=charts.DEFAULT_LENGTH,
                slide=charts.DEFAULT_SLIDE) -> DataFrame:
    """Each album's plays per tick against the previous tick, labelled."""
    return charts.trend(_plays(spark, table_dir, ["album_name"]), "album_name", length, slide, _tasks(spark, table_dir))


def album_trend_dense(spark: SparkSession, table_dir: str, length=charts.DEFAULT_LENGTH,
                      slide=charts.DEFAULT_SLIDE) -> DataFrame:
    """The album trend with idle albums kept on every tick after they were first seen."""
    return charts.dense_trend(store(album_trend(spark, table_dir, length, slide)), "album_name", slide)


# Totals --------------------------------------------------------------------------


def album_play_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Plays, distinct tracks and first/last play time per album over the whole topic."""
    return totals.album_play_totals(_plays(spark, table_dir, ["album_name", "id"]))


def track_play_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Plays and first/last play per track id, with values of its latest play."""
    return totals.track_play_totals(_plays(spark, table_dir, ["id", "popularity", "name", "album_name"]))


def top_tracks_overall(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The all-time chart: the k most played track ids."""
    return totals.top_tracks_overall(track_play_totals(spark, table_dir), k)


def artist_play_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Credited plays and distinct tracks per artist over the whole topic."""
    return totals.artist_play_totals(_credits(spark, table_dir, ["id"]))


def artist_track_sets_total(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per artist: distinct track versions and distinct track ids played."""
    return totals.artist_track_sets_total(_plays(spark, table_dir))


def track_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per track and popularity value: plays and when that version was seen."""
    return totals.track_versions(_plays(spark, table_dir, ["id", "popularity"]))


# Estimates -------------------------------------------------------------------------


def approx_distinct_tracks_per_artist(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct track ids per artist, from mergeable HLL sketches."""
    return sketches.approx_distinct_tracks_per_artist(_credits(spark, table_dir, ["id"]))


def approx_top_tracks(spark: SparkSession, table_dir: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Track ids holding at least phi of all plays, with bounded undercounts."""
    return sketches.approx_top_tracks(_plays(spark, table_dir, ["id"]), phi, eps)


def approx_active_tracks_per_window(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact plays and estimated distinct tracks per UTC hour."""
    return sketches.approx_active_tracks_per_window(_plays(spark, table_dir, ["id"]))
