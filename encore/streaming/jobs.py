"""The streaming jobs.

Each ``start_*`` function builds one streaming query from a landed-file source
and starts it; ``trigger`` defaults to ``availableNow`` (process what has landed,
then stop), and any ``DataStreamWriter.trigger`` keywords run it continuously,
e.g. ``{"processingTime": "1 second"}`` for the one-second cadence of a live
chart.  All state and progress live under ``checkpoint``, so a restarted query
resumes where it stopped without losing or repeating a record.

Windowed results use append mode behind the watermark of
:mod:`encore.streaming.topic`: each window is written once, with its final
count, by an exactly-once file sink.  Results that need a whole tick at once
(rankings, idle tracks) or a table that changes (totals, the catalog) are
written from ``foreachBatch``: rows by :mod:`encore.streaming.batches`, tables by
:mod:`encore.sources.changes`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from encore import schemas
from encore.operators import catalog, charts, ingest, totals
from encore.operators.decode import decode_values
from encore.sources import kafka, snapshots, tables
from encore.sources.changes import ChangingTable
from encore.streaming.batches import read_batches, run_of, state_before, write_batch_rows, write_state
from encore.streaming.topic import DEFAULT_LATENESS, stream_plays


@dataclass(frozen=True)
class KafkaTopic:
    """A live Kafka topic as the source of topic records (needs Spark's Kafka connector)."""

    bootstrap_servers: str
    name: str
    starting_offsets: str = "latest"
    max_offsets_per_trigger: int | None = None

    def topic(self, spark: SparkSession) -> DataFrame:
        return kafka.read_topic_stream(spark, self.bootstrap_servers, self.name, self.starting_offsets,
                                       self.max_offsets_per_trigger)


@dataclass(frozen=True)
class LandedFiles:
    """Where landed Parquet files arrive: a folder, an optional file-name glob and
    an optional bound on files per micro-batch."""

    folder: str
    glob: str | None = None
    max_files_per_trigger: int | None = None

    def topic(self, spark: SparkSession) -> DataFrame:
        return tables.stream_topic(spark, self.folder, self.max_files_per_trigger, self.glob)

    def envelopes(self, spark: SparkSession) -> DataFrame:
        return tables.stream_envelopes(spark, self.folder, self.max_files_per_trigger, self.glob)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, *, out: str | None = None,
           batch_fn=None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").start(out)


# Windowed counts, each window emitted once when final ---------------------------


def start_album_plays(spark: SparkSession, source: LandedFiles, out: str, checkpoint: str,
                      every=charts.DEFAULT_EVERY, lateness: str = DEFAULT_LATENESS,
                      trigger: dict | None = None) -> StreamingQuery:
    plays = stream_plays(source.topic(spark), ["album_name"], lateness)
    return _start(charts.album_plays(plays, every), checkpoint, trigger, out=out)


def start_sliding_plays(spark: SparkSession, source: LandedFiles, out: str, checkpoint: str,
                        length=charts.DEFAULT_LENGTH, slide=charts.DEFAULT_SLIDE,
                        lateness: str = DEFAULT_LATENESS, trigger: dict | None = None) -> StreamingQuery:
    plays = stream_plays(source.topic(spark), ["id"], lateness)
    return _start(charts.sliding_plays(plays, length, slide), checkpoint, trigger, out=out)


def start_play_trend(spark: SparkSession, source: LandedFiles, out: str, checkpoint: str,
                     length=charts.DEFAULT_LENGTH, slide=charts.DEFAULT_SLIDE,
                     lateness: str = DEFAULT_LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """The chart trend without idle rows.  State is bounded by the watermark: a
    tick's widened window is dropped once the watermark passes its end."""
    plays = stream_plays(source.topic(spark), ["id"], lateness)
    return _start(charts.play_trend(plays, length, slide), checkpoint, trigger, out=out)


def start_album_trend(spark: SparkSession, source: LandedFiles, out: str, checkpoint: str,
                      length=charts.DEFAULT_LENGTH, slide=charts.DEFAULT_SLIDE,
                      lateness: str = DEFAULT_LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """Each album's plays per tick against the previous tick, emitted once per tick."""
    plays = stream_plays(source.topic(spark), ["album_name"], lateness)
    return _start(charts.trend(plays, "album_name", length, slide), checkpoint, trigger, out=out)


def start_artist_trend(spark: SparkSession, source: LandedFiles, out: str, checkpoint: str,
                       length=charts.DEFAULT_LENGTH, slide=charts.DEFAULT_SLIDE,
                       lateness: str = DEFAULT_LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """Each artist's credited plays per tick against the previous tick."""
    plays = stream_plays(source.topic(spark), ["artists"], lateness)
    credits = catalog.artist_plays(plays, [])
    return _start(charts.trend(credits, "artist", length, slide), checkpoint, trigger, out=out)


def start_artist_track_sets(spark: SparkSession, source: LandedFiles, out: str, checkpoint: str,
                            every=charts.DEFAULT_EVERY, lateness: str = DEFAULT_LATENESS,
                            trigger: dict | None = None) -> StreamingQuery:
    plays = stream_plays(source.topic(spark), schemas.TRACK_COLUMNS, lateness)
    return _start(catalog.artist_track_sets(plays, every), checkpoint, trigger, out=out)


def read_sink(spark: SparkSession, out: str) -> DataFrame:
    """Rows committed by a file sink (its log excludes files of failed attempts)."""
    return spark.read.parquet(out)


def late_counts(counts: DataFrame, emitted: DataFrame, time_column: str) -> DataFrame:
    """Plays that a stream's windows lack because they landed after their window was written.

    ``emitted`` holds the stream's windows, ``counts`` the same windows counted over all
    that has landed, and ``time_column`` tells a window's end.  Returns the missing plays
    per window and key: added to ``emitted`` they give every play up to the newest window."""
    keys = [c for c in emitted.columns if c != "plays"]
    closed = counts.where(F.col(time_column) <= emitted.select(F.max(time_column)).scalar())
    both = closed.select(*keys, "plays").unionByName(emitted.select(*keys, (-F.col("plays")).alias("plays")))
    return both.groupBy(*keys).agg(F.sum("plays").alias("plays")).where("plays <> 0")


# Rankings and idle tracks, a tick at a time ------------------------------------------


def _ranked_batches(out: str, run: str, k: int):
    def write(trend_rows: DataFrame, batch_id: int) -> None:
        write_batch_rows(charts.top_chart(trend_rows, k), out, run, batch_id)

    return write


def start_top_chart(spark: SparkSession, source: LandedFiles, out: str, checkpoint: str,
                    length=charts.DEFAULT_LENGTH, slide=charts.DEFAULT_SLIDE, k: int = 10,
                    lateness: str = DEFAULT_LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """Top ``k`` per tick.  Every window of a tick closes in the same micro-batch,
    so each ranking sees all of its tick's rows."""
    plays = stream_plays(source.topic(spark), ["id"], lateness)
    return _start(charts.play_trend(plays, length, slide), checkpoint, trigger,
                  batch_fn=_ranked_batches(out, run_of(spark, checkpoint), k))


TREND_SCHEMA = "tick timestamp, id string, plays bigint, prev_plays bigint, change_pct bigint, label string"
CHART_SCHEMA = "tick timestamp, rank int, id string, plays bigint, label string"
#: One row per id carried along; a single row without an id if there is none.
_CHART_STATE = "horizon timestamp, id string"


class _DenseTrend:
    """foreachBatch function that keeps idle tracks on the chart.

    A micro-batch brings the trend rows of the ticks that just closed, all later
    than the horizon (the last tick emitted so far).  Every track seen so far gets
    a row on each of those ticks up to the newest, idle ticks as
    ``0, 0, NULL, 'NEW!'``.  The horizon only moves to ticks that have trend rows,
    so a quiet stream never invents ticks past its last play.

    With ``k`` set, only the top ``k`` per tick are written.  The idle rows that can
    reach them belong to the ``k`` smallest ids seen so far (zero rows rank by id),
    so the state is those ``k`` ids and the horizon, and :func:`charts.dense_top_chart`
    goes on from there; also in the first micro-batch it never fills in all ids.
    Every micro-batch writes this state under ``state``, so a replayed batch starts from the same state.
    Without ``k``, every id seen is kept with its first tick, in a table that each
    micro-batch adds its new ids to."""

    def __init__(self, out: str, run: str, state: str, slide, k: int | None):
        self.out, self.run, self.state, self.slide, self.k = out, run, state, slide, k
        self.seen = ChangingTable(f"{state}/seen", "id string, first_tick timestamp",
                                  lambda rows: rows.groupBy("id").agg(F.min("first_tick").alias("first_tick")))

    def _anchors(self, ids: DataFrame, prev_h) -> DataFrame:
        return ids.select(
            F.lit(prev_h).cast("timestamp").alias("tick"),
            "id",
            F.lit(0).cast("long").alias("plays"),
            F.lit(0).cast("long").alias("prev_plays"),
            F.lit(None).cast("long").alias("change_pct"),
            F.lit(charts.NEW_LABEL).alias("label"),
        )

    def _filled(self, rows: DataFrame, carried: DataFrame | None, prev_h, new_h) -> DataFrame:
        combined = rows if carried is None or prev_h is None else rows.unionByName(self._anchors(carried, prev_h))
        dense = charts.dense_trend(combined, "id", self.slide, end_tick=new_h)
        return dense.where(F.col("tick") > F.lit(prev_h).cast("timestamp")) if prev_h is not None else dense

    def __call__(self, trend_rows: DataFrame, batch_id: int) -> None:
        spark = trend_rows.sparkSession
        rows = trend_rows.select("tick", "id", "plays", "prev_plays", "change_pct", "label").persist()
        newest = rows.agg(F.max("tick")).first()[0]
        state = state_before(spark, self.state, batch_id, _CHART_STATE)
        carried = state.collect() if state is not None else []  # at most k rows
        prev_h = carried[0]["horizon"] if carried else None
        if newest is None:
            self._keep(spark, carried, batch_id)
            rows.unpersist()
            return
        new_h = max(newest, prev_h) if prev_h is not None else newest
        kept = [None]
        if self.k:
            smallest = spark.createDataFrame([(row["id"],) for row in carried], "id string")
            write_batch_rows(charts.dense_top_chart(rows, self.slide, self.k, seen=smallest, since=prev_h), self.out, self.run, batch_id)
            kept = [row["id"] for row in smallest.unionByName(rows.select("id")).distinct().orderBy("id").limit(self.k).collect()]
        else:
            # A replay finds its own ids in the table too; those came after the horizon.
            seen = self.seen.read(spark).where(F.col("first_tick") <= F.lit(prev_h).cast("timestamp")).select("id")
            write_batch_rows(self._filled(rows, seen, prev_h, new_h), self.out, self.run, batch_id)
            firsts = rows.groupBy("id").agg(F.min("tick").alias("first_tick"))
            self.seen.add(firsts.join(seen, "id", "left_anti"), self.run, batch_id)
        self._keep(spark, [(new_h, id_) for id_ in kept], batch_id)
        rows.unpersist()

    def _keep(self, spark: SparkSession, state: list, batch_id: int) -> None:
        write_state(spark.createDataFrame(state, _CHART_STATE).coalesce(1), self.state, batch_id)


def start_play_trend_dense(spark: SparkSession, source: LandedFiles, out: str, checkpoint: str,
                           length=charts.DEFAULT_LENGTH, slide=charts.DEFAULT_SLIDE,
                           lateness: str = DEFAULT_LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """The chart trend with idle tracks kept; :func:`read_batch_rows` reads ``out``."""
    plays = stream_plays(source.topic(spark), ["id"], lateness)
    fn = _DenseTrend(out, run_of(spark, checkpoint), f"{checkpoint.rstrip('/')}/dense-state", slide, None)
    return _start(charts.play_trend(plays, length, slide), checkpoint, trigger, batch_fn=fn)


def start_chart_job(spark: SparkSession, source: LandedFiles, out: str, checkpoint: str,
                    length=charts.DEFAULT_LENGTH, slide=charts.DEFAULT_SLIDE, k: int = 10,
                    lateness: str = DEFAULT_LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """The chart job: sliding plays per track, change against the previous tick,
    idle tracks carried across ticks, top ``k`` per tick."""
    plays = stream_plays(source.topic(spark), ["id"], lateness)
    fn = _DenseTrend(out, run_of(spark, checkpoint), f"{checkpoint.rstrip('/')}/dense-state", slide, k)
    return _start(charts.play_trend(plays, length, slide), checkpoint, trigger, batch_fn=fn)


def read_batch_rows(spark: SparkSession, out: str, schema: str) -> DataFrame:
    return read_batches(spark, out, StructType.fromDDL(schema))


# Running totals -----------------------------------------------------------------------

_LATEST = "ts timestamp, partition int, offset bigint, popularity double, name string, album_name string"


def _summed(key: list[str], *more):
    """Merge counted plays by ``key``."""
    return lambda rows: rows.groupBy(*key).agg(
        F.sum("plays").alias("plays"), F.min("first_play").alias("first_play"), F.max("last_play").alias("last_play"), *more)


def _album_tracks(out: str) -> ChangingTable:
    """Plays per album and track: an album's distinct tracks are its rows."""
    return ChangingTable(out, "album_name string, id string, plays bigint, first_play timestamp, last_play timestamp",
                         _summed(["album_name", "id"]))


def _track_plays(out: str) -> ChangingTable:
    return ChangingTable(out, f"id string, plays bigint, first_play timestamp, last_play timestamp, latest struct<{_LATEST}>",
                         _summed(["id"], F.max("latest").alias("latest")))


def _start_totals(spark: SparkSession, plays: DataFrame, table: ChangingTable, checkpoint: str, trigger) -> StreamingQuery:
    """Count plays into ``table``.  Which records were counted is known to the checkpoint
    alone, so a table is refused that was counted under another one."""
    run = run_of(spark, checkpoint)
    if table.other_runs(spark, run):
        raise ValueError(f"{table.root} holds totals counted under another checkpoint; name a new folder")

    def count(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.withColumns({"plays": F.lit(1).cast("long"), "first_play": F.col("ts"), "last_play": F.col("ts")}),
                  run, batch_id)

    return _start(plays, checkpoint, trigger, batch_fn=count)


def start_album_play_totals(spark: SparkSession, source: LandedFiles, out: str, checkpoint: str,
                            lateness: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Running plays, distinct tracks and first/last play per album, kept as a table at
    ``out`` that :func:`read_album_play_totals` reads."""
    plays = stream_plays(source.topic(spark), ["album_name", "id"], lateness)
    return _start_totals(spark, plays, _album_tracks(out), checkpoint, trigger)


def read_album_play_totals(spark: SparkSession, out: str) -> DataFrame:
    return _album_tracks(out).read(spark).groupBy("album_name").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("tracks"),
        F.min("first_play").alias("first_play"), F.max("last_play").alias("last_play"))


def start_track_play_totals(spark: SparkSession, source: LandedFiles, out: str, checkpoint: str,
                            lateness: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Running plays and first/last play per track id with the popularity, name and
    album of its latest play by ``(ts, partition, offset)``: a late record updates
    counts but replaces those values only if it is the latest."""
    plays = stream_plays(source.topic(spark), ["id", "popularity", "name", "album_name"], lateness)
    latest = F.struct("ts", "partition", "offset", "popularity", "name", "album_name").alias("latest")
    return _start_totals(spark, plays.select("id", "ts", latest), _track_plays(out), checkpoint, trigger)


def read_track_play_totals(spark: SparkSession, out: str) -> DataFrame:
    return _track_plays(out).read(spark).select(
        "id", "plays", "first_play", "last_play", "latest.popularity", "latest.name", "latest.album_name")


# The catalog --------------------------------------------------------------------------


def start_catalog_upsert(spark: SparkSession, source: LandedFiles, snapshot_path: str, catalog_root: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the catalog at ``catalog_root`` current: every micro-batch adds the rows its
    plays write.  A catalog that is not there yet starts from the exported snapshot; one
    that is goes on, under whatever checkpoint.

    No dedupe state is needed: a repeated record writes the same values with
    the same ``(ts, partition, offset)``, which cannot change a ``max_by``, and a
    late record loses to the key's newer row for the same reason."""
    table, run = catalog.catalog_table(catalog_root), run_of(spark, checkpoint)
    if snapshots.current_version(spark, catalog_root) is None:
        snapshots.write_next_version(tables.read_catalog(spark, snapshot_path), catalog_root)
    plays = decode_values(source.topic(spark)).select("partition", "offset", "ts", "artists", "id", *catalog.CATALOG_VALUE_COLUMNS)
    return _start(plays, checkpoint, trigger,
                  batch_fn=lambda batch, batch_id: table.add(catalog.catalog_writes(batch), run, batch_id))


def read_catalog(spark: SparkSession, catalog_root: str) -> DataFrame:
    return catalog.catalog_table(catalog_root).read(spark).select(*schemas.CATALOG_COLUMNS)


def read_popular_tracks(spark: SparkSession, catalog_root: str, threshold: float = catalog.POPULARITY_THRESHOLD) -> DataFrame:
    """The popular rows of the catalog as of its last micro-batch."""
    return catalog.popular_tracks(read_catalog(spark, catalog_root), threshold)


def start_catalog_job(spark: SparkSession, source: LandedFiles, snapshot_path: str, catalog_root: str,
                      album_plays_out: str, track_sets_out: str, checkpoint: str,
                      every=charts.DEFAULT_EVERY, lateness: str = DEFAULT_LATENESS,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """The catalog job: per-window album play counts and artist track sets as side
    outputs, and the upserted catalog.  Three queries over the same source, each
    with its own checkpoint under ``checkpoint``."""
    cp = checkpoint.rstrip("/")
    return [
        start_catalog_upsert(spark, source, snapshot_path, catalog_root, f"{cp}/catalog", trigger=trigger),
        start_album_plays(spark, source, album_plays_out, f"{cp}/album-plays", every, lateness, trigger),
        start_artist_track_sets(spark, source, track_sets_out, f"{cp}/artist-track-sets", every, lateness, trigger),
    ]


# Ingest -------------------------------------------------------------------------------


def start_publishing(spark: SparkSession, source: LandedFiles, topic_out: str, quarantine_out: str, checkpoint: str,
                     topic: str = ingest.DEFAULT_TOPIC, trigger: dict | None = None) -> list[StreamingQuery]:
    """Publish the tracks of landed listen messages as a topic that other streams can follow.

    Accepted messages become topic records under ``topic_out``, rejected ones go to ``quarantine_out``
    with their reason, each once per msg_id.  Both are written by file sinks, whose logs name the
    committed files: a stream over ``topic_out`` reads each record once, and none of a failed attempt."""
    # The dedupe stands between validation and the filters on its result, which would otherwise repeat it.
    messages = ingest.messages_once(ingest.validate(source.envelopes(spark)))
    cp = checkpoint.rstrip("/")
    return [_start(ingest.topic_records(messages, topic), f"{cp}/topic", trigger, out=topic_out),
            _start(ingest.rejected(messages), f"{cp}/quarantine", trigger, out=quarantine_out)]


def start_listen_to_chart(spark: SparkSession, source: LandedFiles, topic_out: str, quarantine_out: str, chart_out: str,
                          checkpoint: str, length=charts.DEFAULT_LENGTH, slide=charts.DEFAULT_SLIDE, k: int = 10,
                          topic: str = ingest.DEFAULT_TOPIC, lateness: str = DEFAULT_LATENESS,
                          trigger: dict | None = None) -> list[StreamingQuery]:
    """From landed listen messages to the chart: :func:`start_publishing`, and :func:`start_chart_job`
    over the topic it writes.

    Each query resumes from its own checkpoint under ``checkpoint``, wherever the others stand: what
    is published stays published, and the chart goes on from the first record it hasn't read.
    Without a trigger, the chart starts once all landed messages are published."""
    published = start_publishing(spark, source, topic_out, quarantine_out, f"{checkpoint.rstrip('/')}/ingest", topic, trigger)
    if trigger is None:
        for query in published:
            query.awaitTermination()
    tables.make_folder(spark, topic_out)
    chart = start_chart_job(spark, LandedFiles(topic_out), chart_out, f"{checkpoint.rstrip('/')}/chart", length, slide, k,
                            lateness, trigger)
    return [*published, chart]


def _publish(topic_out: str | KafkaTopic, quarantine_out: str, run: str):
    def write(messages: DataFrame, batch_id: int) -> None:
        checked = ingest.validate(messages).persist()
        published = ingest.published_records(ingest.normalize_events(checked))
        if isinstance(topic_out, KafkaTopic):
            kafka.publish(published, topic_out.bootstrap_servers, topic_out.name)
        else:
            write_batch_rows(published, topic_out, run, batch_id, "json", timestampFormat=ingest.JSON_TIMESTAMP_FORMAT)
        write_batch_rows(ingest.rejected_events(checked), quarantine_out, run, batch_id)
        checked.unpersist()

    return write


def start_ingest(spark: SparkSession, source: LandedFiles, topic_out: str | KafkaTopic, quarantine_out: str,
                 checkpoint: str, lateness: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Validate landed listen messages as they arrive; publish accepted tracks as
    JSON-lines topic records under ``topic_out``, or on a live topic, and quarantine
    the rest, with a reason, under ``quarantine_out``.  A live topic may get the tracks
    of a micro-batch twice if it has to run again.

    A msg_id seen in an earlier micro-batch is neither published nor quarantined
    again.  By default the set of seen ids is kept for ever, so no message is
    lost however late it lands; ``lateness`` bounds that state by receive time
    instead, at the price of dropping messages later than it."""
    messages = source.envelopes(spark)
    if lateness:
        messages = messages.withWatermark("received_at", lateness).dropDuplicates(["msg_id", "received_at"])
    else:
        messages = messages.dropDuplicates(["msg_id"])
    return _start(messages, checkpoint, trigger, batch_fn=_publish(topic_out, quarantine_out, run_of(spark, checkpoint)))


def read_published(spark: SparkSession, topic_out: str) -> DataFrame:
    return read_batches(spark, topic_out, StructType.fromDDL(ingest.PUBLISHED_SCHEMA), "json",
                        timestampFormat=ingest.JSON_TIMESTAMP_FORMAT)


def read_quarantine(spark: SparkSession, quarantine_out: str) -> DataFrame:
    return read_batches(spark, quarantine_out, StructType.fromDDL(
        "msg_id bigint, received_at timestamp, feed string, payload string, reason string"))
