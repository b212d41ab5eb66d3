"""Whole-topic totals per album, track and artist, and the all-time chart.

All of these are single aggregations with map-side combine; the hot track that
draws a tenth of all plays reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.catalog import each_artist
from encore.schemas import TRACK_COLUMNS


def _latest_order():
    """Order of plays by recency: ``(ts, partition, offset)``."""
    return F.struct("ts", "partition", "offset")


def album_play_totals(plays: DataFrame) -> DataFrame:
    """Plays, distinct track ids and first/last play time per album name."""
    return plays.groupBy("album_name").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("id").alias("tracks"),
        F.min("ts").alias("first_play"),
        F.max("ts").alias("last_play"),
    )


def track_play_totals(plays: DataFrame) -> DataFrame:
    """Plays and first/last play time per track id, with popularity, name and album
    of its latest play by ``(ts, partition, offset)``."""
    latest = F.max_by(F.struct("popularity", "name", "album_name"), _latest_order())
    return plays.groupBy("id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("ts").alias("first_play"),
        F.max("ts").alias("last_play"),
        latest.alias("_latest"),
    ).select("id", "plays", "first_play", "last_play", "_latest.popularity", "_latest.name", "_latest.album_name")


def artist_play_totals(credits: DataFrame) -> DataFrame:
    """Credits and distinct track ids per artist name."""
    return credits.groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("id").alias("tracks"),
    )


def artist_track_sets_total(plays: DataFrame) -> DataFrame:
    """Per credited artist: distinct ten-field track versions and distinct ids.

    Counted over deduplicated (artist, version) rows rather than with sets, so an
    artist with millions of versions never becomes one array."""
    credited = each_artist(plays, *TRACK_COLUMNS).select(F.col("_artist.name").alias("artist"), *TRACK_COLUMNS)
    return credited.distinct().groupBy("artist").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("id").alias("tracks"),
    )


def track_versions(plays: DataFrame) -> DataFrame:
    """Per track id and popularity value: plays and first/last seen time."""
    return plays.groupBy("id", "popularity").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def top_tracks_overall(track_totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played track ids, ties broken by id in byte order.

    ``orderBy(...).limit(k)`` plans as a per-task top-k, so only ``k`` rows per
    task reach the final ranking."""
    top = track_totals.orderBy(F.desc("plays"), F.asc("id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("plays"), F.asc("id")))
    return top.select(rank.alias("rank"), "id", "plays", "name", "popularity")
