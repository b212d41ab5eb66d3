"""The artist-to-track catalog: credits, track sets, upserts and popularity.

The catalog holds one row per ``(artist, trackid)``.  A play writes one row per
artist it credits; a write replaces the whole row of its key, and the play with
the greatest ``(ts, partition, offset)`` wins.  Merging is a single aggregation
(``max_by``) over the old rows and the written rows, not a join: it combines
map-side, so a key written by a third of all plays still reaches the shuffle as
one row per task, and it ignores repeated or replayed records by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timing import interval, micros
from encore.schemas import CATALOG, CATALOG_COLUMNS, CATALOG_KEY, CATALOG_VALUE_COLUMNS, TRACK_COLUMNS
from encore.sources.changes import ChangingTable
from encore.sources.checkpoints import materialize

POPULARITY_THRESHOLD = 70.0


CREDIT_COLUMNS = ["id", "album_name", "popularity"]


def each_artist(plays: DataFrame, *columns) -> DataFrame:
    """One row per play and element of its artists list: ``columns``, ``_pos`` (0-based) and ``_artist``.

    A plain explode makes Spark look for empty lists first, in a filter that it moves below the
    decoding and that parses every value again for each use of it.  Empty lists go afterwards here."""
    return plays.select(*columns, F.posexplode_outer("artists").alias("_pos", "_artist")).where(F.col("_pos").isNotNull())


def artist_plays(plays: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per play and position in its artists list (``ordinal`` 1-based),
    with the play's ``columns`` (id, album_name and popularity by default) and ts.

    A play without artists gives no row; a name listed twice gives two."""
    carried = CREDIT_COLUMNS if columns is None else columns
    return each_artist(plays, "partition", "offset", *carried, "ts").select(
        "partition",
        "offset",
        (F.col("_pos") + 1).cast("int").alias("ordinal"),
        F.col("_artist.name").alias("artist"),
        *carried,
        "ts",
    )


def credited_tracks(plays: DataFrame) -> DataFrame:
    """Plays fanned out by artist name, keeping all ten track fields and the record
    identity: the rows a play writes to the catalog before projection."""
    return each_artist(plays, "partition", "offset", "ts", *TRACK_COLUMNS).select(
        "partition", "offset", "ts", *TRACK_COLUMNS, F.col("_artist.name").alias("artist")
    )


def artist_track_sets(plays: DataFrame, every="1 second") -> DataFrame:
    """Per tumbling window and artist, the set of distinct ten-field tracks played.

    Distinct over all ten fields: one id played with two popularity values is two
    entries.  Arrays are built only here; the catalog path stays row-wise."""
    win = F.window("ts", interval(micros(every)))
    return (
        credited_tracks(plays)
        .groupBy(win.alias("w"), "artist")
        .agg(F.array_sort(F.collect_set(F.struct(*TRACK_COLUMNS))).alias("tracks"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "artist",
            F.size("tracks").cast("long").alias("n_tracks"),
            "tracks",
        )
    )


def catalog_rows(plays: DataFrame, every="1 second") -> DataFrame:
    """Per window, the catalog rows written: one per artist and distinct track
    version, projected to catalog columns.  Versions that differ only in dropped
    fields (album, playability, co-artists) give equal rows, and both are kept."""
    win = F.window("ts", interval(micros(every)))
    versions = (
        credited_tracks(plays)
        .select(win.start.alias("window_start"), "artist", *TRACK_COLUMNS)
        .distinct()
    )
    return versions.select(
        "window_start",
        "artist",
        F.col("id").alias("trackid"),
        *CATALOG_VALUE_COLUMNS,
    )


def catalog_writes(plays: DataFrame) -> DataFrame:
    """The catalog rows plays write, with the record identity that orders them:
    ``artist, trackid, <values>, written_at, partition, offset``."""
    return each_artist(plays, "id", *CATALOG_VALUE_COLUMNS, "ts", "partition", "offset").select(
        F.col("_artist.name").alias("artist"),
        F.col("id").alias("trackid"),
        *CATALOG_VALUE_COLUMNS,
        F.col("ts").alias("written_at"),
        "partition",
        "offset",
    )


def current_rows(rows: DataFrame) -> DataFrame:
    """One row per key of ``rows`` (as :func:`catalog_writes` gives them): that of its
    greatest ``(written_at, partition, offset)``.  Rows without an offset were exported,
    not written, and lose to any write."""
    written = F.col("offset").isNotNull()
    order = F.struct(written.alias("written"), F.when(written, F.col("written_at")).alias("at"), "partition", "offset")
    last = F.max_by(F.struct(*CATALOG_VALUE_COLUMNS, "written_at", "partition", "offset"), order)
    return rows.groupBy(*CATALOG_KEY).agg(last.alias("_last")).select(*CATALOG_KEY, "_last.*")


def catalog_table(root: str) -> ChangingTable:
    """The stored catalog at ``root``.  Its rows keep the identity of the record that wrote
    them, so later writes, late ones too, find their place."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CATALOG.fields)
    return ChangingTable(root, f"{columns}, partition int, offset bigint", current_rows)


def upsert_catalog(catalog: DataFrame | None, writes: DataFrame) -> DataFrame:
    """Apply ``writes`` (from :func:`catalog_writes`) to ``catalog``.

    Each written key takes the values of its greatest ``(written_at, partition,
    offset)`` write; keys nobody writes keep their row unchanged, nulls and NaN
    included.  Applying the same writes twice, or in any order, gives the same
    table."""
    if catalog is not None:
        never = [F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset")]
        writes = catalog.select(*CATALOG_COLUMNS, *never).unionByName(writes)
    return current_rows(writes).select(*CATALOG_COLUMNS)


def catalog_upsert(catalog: DataFrame, plays: DataFrame) -> DataFrame:
    """The catalog after every play is merged into it."""
    return upsert_catalog(catalog, catalog_writes(plays))


def catalog_latest(plays: DataFrame) -> DataFrame:
    """The catalog built from plays alone: the latest row per artist and track id."""
    return upsert_catalog(None, catalog_writes(plays))


def is_popular(popularity, threshold: float = POPULARITY_THRESHOLD):
    """Strictly above ``threshold``; NaN and NULL are never popular."""
    col = F.col(popularity) if isinstance(popularity, str) else popularity
    return F.coalesce((col > F.lit(float(threshold))) & ~F.isnan(col), F.lit(False))


def popular_tracks(catalog: DataFrame, threshold: float = POPULARITY_THRESHOLD) -> DataFrame:
    """Catalog rows with popularity strictly above ``threshold``, unchanged."""
    popularity = F.col("popularity")
    return catalog.where((popularity > F.lit(float(threshold))) & ~F.isnan(popularity))


def catalog_changes(snapshot: DataFrame, writes: DataFrame) -> DataFrame:
    """What ``writes`` do to ``snapshot``, per key in either: ``inserted`` (new key),
    ``untouched`` (not written), ``updated`` (a value changed; NULL equals NULL and
    NaN equals NaN) or ``unchanged``; with old and new popularity.

    Old rows and the latest written rows meet in one aggregation by key rather
    than a full outer join."""
    row_type = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in snapshot.schema.fields if f.name in CATALOG_VALUE_COLUMNS)
    row_type = f"struct<{row_type}>"
    old = snapshot.select(
        *CATALOG_KEY,
        F.struct(*CATALOG_VALUE_COLUMNS).alias("_old"),
        F.lit(None).cast(row_type).alias("_new"),
    )
    latest = upsert_catalog(None, writes)
    new = latest.select(
        *CATALOG_KEY,
        F.lit(None).cast(row_type).alias("_old"),
        F.struct(*CATALOG_VALUE_COLUMNS).alias("_new"),
    )
    both = old.unionByName(new).groupBy(*CATALOG_KEY).agg(
        F.first("_old", ignorenulls=True).alias("_old"),
        F.first("_new", ignorenulls=True).alias("_new"),
    )
    same = F.lit(True)
    for c in CATALOG_VALUE_COLUMNS:
        same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    change = (
        F.when(F.col("_old").isNull(), F.lit("inserted"))
        .when(F.col("_new").isNull(), F.lit("untouched"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return both.select(
        *CATALOG_KEY,
        change.alias("change"),
        F.col("_old.popularity").alias("old_popularity"),
        F.coalesce(F.col("_new.popularity"), F.col("_old.popularity")).alias("new_popularity"),
    )


def catalog_history(snapshot: DataFrame, writes: DataFrame, block="10 minutes") -> DataFrame:
    """Every version each key took: its snapshot row, then each write that changed a value
    (NULL equals NULL and NaN equals NaN), numbered from 1 with the time it was valid and the
    plays that wrote it.  A repeated record, or an artist named twice, counts once.

    Writes are compared with the one before inside blocks of time, and then only the blocks'
    first and last rows with each other, so a key with most of the plays is shared out."""
    span = micros(block)
    exported = snapshot.select(*CATALOG_KEY, F.struct(*CATALOG_VALUE_COLUMNS).alias("row"), F.col("written_at").alias("at"),
                               F.lit(None).cast("struct<partition: int, offset: bigint>").alias("record"), F.lit(-(2**62)).alias("block"))
    written = writes.select(*CATALOG_KEY, F.struct(*CATALOG_VALUE_COLUMNS).alias("row"), F.col("written_at").alias("at"),
                            F.struct("partition", "offset").alias("record"),
                            F.floor(F.unix_micros("written_at") / F.lit(span)).alias("block"))
    inside = Window.partitionBy(*CATALOG_KEY, "block").orderBy("at", "record")
    compared = exported.unionByName(written).select(
        "*", (~F.lag("row").over(inside).eqNullSafe(F.col("row"))).cast("long").alias("starts"),
        (~F.lag("record").over(inside).eqNullSafe(F.col("record"))).cast("long").alias("plays"))
    runs = materialize(compared.withColumn("run", F.sum("starts").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
                       .groupBy(*CATALOG_KEY, "block", "run")
                       .agg(F.any_value("row").alias("row"), F.min("at").alias("at"), F.sum("plays").alias("plays")))

    blocks = Window.partitionBy(*CATALOG_KEY).orderBy("block")
    ends = runs.groupBy(*CATALOG_KEY, "block").agg(
        F.min_by("row", "run").alias("first"), F.max_by("row", "run").alias("last"), F.max("run").alias("runs"))
    ends = ends.withColumn("goes_on", F.lag("last").over(blocks).eqNullSafe(F.col("first")).cast("long"))
    earlier = F.sum(F.col("runs") - F.col("goes_on")).over(blocks.rowsBetween(Window.unboundedPreceding, -1))
    shift = ends.select(*CATALOG_KEY, "block", (F.coalesce(earlier, F.lit(0)) - F.col("goes_on")).alias("shift"))
    versions = materialize(
        runs.join(shift, [*CATALOG_KEY, "block"]).groupBy(*CATALOG_KEY, (F.col("run") + F.col("shift")).alias("version"))
        .agg(F.any_value("row").alias("row"), F.min_by("at", F.struct("block", "run")).alias("valid_from"), F.sum("plays").alias("plays")))
    following = versions.select(*CATALOG_KEY, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, [*CATALOG_KEY, "version"], "left").select(
        *CATALOG_KEY, "version", "row.*", "valid_from", "valid_to", "plays")


def artist_catalog_summary(catalog: DataFrame, threshold: float = POPULARITY_THRESHOLD) -> DataFrame:
    """Per artist: catalog rows, popular rows and the last write time."""
    return catalog.groupBy("artist").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count_if(is_popular("popularity", threshold)).alias("popular"),
        F.max("written_at").alias("last_written"),
    )


def artist_collaborations(plays: DataFrame) -> DataFrame:
    """Artists credited together: one row per pair of different names that a play credits, the
    lesser name (in byte order) first, with the plays and distinct track ids of the pair.

    Plays with the same names and id are counted before they are fanned out to pairs, so a hit
    played by millions makes its pairs once per task, not once per play.  Single names make no pair and
    go then: a filter before would decode the plays again, as in :func:`each_artist`."""
    names = F.array_sort(F.array_distinct(F.col("artists")["name"]))
    counted = (plays.select("id", "ts", names.alias("names"))
               .groupBy("names", "id").agg(F.count(F.lit(1)).alias("plays"), F.min("ts").alias("first_play"), F.max("ts").alias("last_play")))
    pairs = F.flatten(F.transform("names", lambda a, i: F.transform(
        F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("artist_a"), b.alias("artist_b")))))
    summed = [F.sum("plays").alias("plays"), F.min("first_play").alias("first_play"), F.max("last_play").alias("last_play")]
    by_track = (counted.select(F.explode_outer(pairs).alias("pair"), "id", "plays", "first_play", "last_play").where("pair IS NOT NULL")
                .groupBy("pair.artist_a", "pair.artist_b", "id").agg(*summed))
    return by_track.groupBy("artist_a", "artist_b").agg(summed[0], F.count(F.lit(1)).alias("tracks"), *summed[1:])
