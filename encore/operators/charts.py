"""Play counts over time windows, the chart trend and top-k rankings.

Ticks are window ends.  With length ``W`` and slide ``S`` (``W`` a multiple of
``S``), the window of tick ``t`` is ``[t - W, t)`` and ticks are whole multiples
of ``S`` since the epoch.  A key's trend at ``t`` compares its count at ``t``
with its count at ``t - S``.

The trend needs no state and no ``lag``: one widened window ``[t - W - S, t)``
holds both counts, so a single aggregation with map-side combine produces
``plays`` and ``prev_plays`` together.  The same code therefore runs unchanged
on a stream with a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timing import interval, micros, utc_date
from encore.functions.trend import NEW_LABEL, change_pct, trend_label

DEFAULT_LENGTH = "2 seconds"
DEFAULT_SLIDE = "1 second"
DEFAULT_EVERY = "1 second"
WIDE_SLIDES = 8


def _check_sliding(length, slide) -> tuple[int, int]:
    w, s = micros(length), micros(slide)
    if s <= 0 or w <= 0 or w % s:
        raise ValueError(f"window length {length!r} must be a positive multiple of slide {slide!r}")
    return w, s


def tumbling_counts(df: DataFrame, key: str, every=DEFAULT_EVERY) -> DataFrame:
    """Rows per ``key`` in tumbling windows ``[window_start, window_end)``: one row per
    window and key with at least one row, ``plays`` the count."""
    win = F.window("ts", interval(micros(every)))
    return (
        df.groupBy(win.alias("w"), key)
        .agg(F.count(F.lit(1)).alias("plays"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "plays")
    )


def album_plays(plays: DataFrame, every=DEFAULT_EVERY) -> DataFrame:
    """Plays per album name per tumbling window.  A play counts once whatever its
    artists; albums are names, compared byte-exactly, and ``''`` is an album."""
    return tumbling_counts(plays, "album_name", every)


def _counted_by_slide(df: DataFrame, key: str, w: int, s: int) -> DataFrame:
    """``ts, key, n`` to count in windows of length ``w``: rows that fall into more than
    ``WIDE_SLIDES`` windows each are counted per slide first, and only the counts are
    copied into the windows.  A stream counts each row as it comes, because a count per
    slide would hold every window back until its slides are final."""
    if df.isStreaming or w // s <= WIDE_SLIDES:
        return df.select("ts", key, F.lit(1).cast("long").alias("n"))
    counted = tumbling_counts(df, key, f"{s} microseconds")
    return counted.select(F.col("window_start").alias("ts"), key, F.col("plays").alias("n"))


def _by_tick(rows: DataFrame, key: str, tasks: int | None):
    """``rows`` with a window ``w``, grouped by its end (``tick``) and ``key``.  With ``tasks``, whole ticks are
    dealt over so many tasks, where a ranking per tick finds them together."""
    if tasks:
        return rows.withColumn("tick", F.col("w.end")).repartition(tasks, "tick").groupBy("tick", key)
    return rows.groupBy("w", key)


def _tick(tasks: int | None):
    """The tick of rows grouped by :func:`_by_tick`."""
    return F.col("tick") if tasks else F.col("w.end").alias("tick")


def sliding_counts(df: DataFrame, key: str, length=DEFAULT_LENGTH, slide=DEFAULT_SLIDE, tasks: int | None = None) -> DataFrame:
    """Rows per ``key`` in each sliding window: ``tick, key, plays``, one row per tick
    and key with at least one row in ``[tick - length, tick)``.  ``tasks``: see :func:`trend`."""
    w, s = _check_sliding(length, slide)
    win = F.window("ts", interval(w), interval(s))
    windowed = _counted_by_slide(df, key, w, s).select(win.alias("w"), key, "n")
    return _by_tick(windowed, key, tasks).agg(F.sum("n").alias("plays")).select(_tick(tasks), key, "plays")


def sliding_plays(plays: DataFrame, length=DEFAULT_LENGTH, slide=DEFAULT_SLIDE, tasks: int | None = None) -> DataFrame:
    """Each track id's plays per sliding window, the first stage of the chart."""
    return sliding_counts(plays, "id", length, slide, tasks)


def trend(df: DataFrame, key: str, length=DEFAULT_LENGTH, slide=DEFAULT_SLIDE, tasks: int | None = None) -> DataFrame:
    """Per tick and ``key``: ``plays`` in ``[t - W, t)``, ``prev_plays`` in
    ``[t - W - S, t - S)``, ``change_pct`` and ``label``.  One row where either count
    is positive, so a key that stops playing shows one ``-100.00%`` row.

    ``tasks`` shares out the windows of a large batch, so that a task's memory doesn't grow with it;
    without it the session's shuffle partitions do."""
    w, s = _check_sliding(length, slide)
    win = F.window("ts", interval(w + s), interval(s))
    us = F.unix_micros("ts")
    end_us = F.unix_micros(F.col("w.end"))
    windowed = _counted_by_slide(df, key, w + s, s).select(win.alias("w"), key, us.alias("_us"), "n")
    counted = _by_tick(windowed, key, tasks).agg(
        F.sum(F.when(F.col("_us") >= end_us - w, F.col("n")).otherwise(0)).alias("plays"),
        F.sum(F.when(F.col("_us") < end_us - s, F.col("n")).otherwise(0)).alias("prev_plays"),
    )
    change = change_pct(F.col("plays"), F.col("prev_plays"))
    return counted.select(
        _tick(tasks),
        key,
        "plays",
        "prev_plays",
        change.alias("change_pct"),
        trend_label(change).alias("label"),
    )


def play_trend(plays: DataFrame, length=DEFAULT_LENGTH, slide=DEFAULT_SLIDE, tasks: int | None = None) -> DataFrame:
    """The chart trend of each track id."""
    return trend(plays, "id", length, slide, tasks)


def _spread_count(df: DataFrame) -> int:
    """Partitions for spreading a few small rows that each expand into many: an
    explicit count, which adaptive execution leaves as it is."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def _idle_rows(ranges: DataFrame, key: str, s: int) -> DataFrame:
    """Idle rows for ``(key, r0, r1)`` ranges of tick microseconds, both ends included."""
    return ranges.select(
        key, F.explode(F.sequence(F.col("r0"), F.col("r1"), F.lit(s))).alias("_t")
    ).select(
        F.timestamp_micros("_t").alias("tick"),
        key,
        F.lit(0).cast("long").alias("plays"),
        F.lit(0).cast("long").alias("prev_plays"),
        F.lit(None).cast("long").alias("change_pct"),
        F.lit(NEW_LABEL).alias("label"),
    )


def dense_trend(trend_rows: DataFrame, key: str, slide=DEFAULT_SLIDE, end_tick=None,
                chunk_ticks: int = 512) -> DataFrame:
    """Keep idle keys on the chart: from a key's first tick up to ``end_tick`` (by
    default the last tick of ``trend_rows``), every tick without a trend row gets
    ``plays 0, prev_plays 0, change_pct NULL, 'NEW!'``.

    Idle rows are the gaps between a key's consecutive trend rows, found with
    ``lead`` over that key's rows only.  Gaps are cut where a block of ``chunk_ticks``
    ends and spread over tasks before they are expanded, so a key idle for a week does
    not load one task with all its rows.  A task gets the gaps of few blocks: idle rows
    are by far the most, and a file whose rows share their ticks is many times smaller; short
    blocks repeat the same ticks often enough within a page to be compressed."""
    s = micros(slide)
    tick_us = F.unix_micros("tick")
    if end_tick is None:
        end_us = trend_rows.select(F.max(tick_us)).scalar()
    else:
        end_us = F.unix_micros(F.lit(end_tick).cast("timestamp"))
    nxt = F.lead(tick_us).over(Window.partitionBy(key).orderBy("tick"))
    gaps = (
        trend_rows.select(key, (tick_us + s).alias("g0"), F.coalesce(nxt - s, end_us).alias("g1"))
        .where(F.col("g0") <= F.col("g1"))
    )
    span = chunk_ticks * s
    first, last = (F.floor(F.col(end) / F.lit(span)).cast("long") for end in ("g0", "g1"))
    ranges = gaps.select("*", F.explode(F.sequence(first, last, F.lit(1).cast("long"))).alias("block")).select(
        key, "block", F.greatest("g0", F.col("block") * span + F.pmod("g0", F.lit(s))).alias("r0"),
        F.least("g1", (F.col("block") + 1) * span - 1).alias("r1"))
    spread = ranges.repartitionByRange(_spread_count(ranges), "block", F.xxhash64(key)).sortWithinPartitions("block", key)
    idle = _idle_rows(spread, key, s)
    return trend_rows.select("tick", key, "plays", "prev_plays", "change_pct", "label").unionByName(idle)


def play_trend_dense(plays: DataFrame, length=DEFAULT_LENGTH, slide=DEFAULT_SLIDE) -> DataFrame:
    """The chart trend with idle tracks kept until the last tick of the chart."""
    return dense_trend(play_trend(plays, length, slide), "id", slide)


def rank_with_idle(trend_rows: DataFrame, idle: DataFrame, k: int) -> DataFrame:
    """Top ``k`` per tick over trend rows and idle candidate rows; where both hold a
    (tick, id), the trend row stands.  An idle row has plays 0 and no change, so
    the greatest plays and change of a (tick, id) are the trend row's, and the
    label follows from the change.  One shuffle by tick serves the dedupe (a hash
    aggregate on longs) and the ranking."""
    cols = ["tick", "id", "plays", "change_pct"]
    # A trend row that k others outrank can't chart, and neither can an idle copy of it.
    leading = top_k(trend_rows.select(*cols), "tick", [F.desc("plays"), F.asc("id")], k)
    both = leading.select(*cols).unionByName(idle.select(*cols)).repartition("tick")
    kept = both.groupBy("tick", "id").agg(F.max("plays").alias("plays"), F.max("change_pct").alias("change_pct"))
    labelled = kept.select("tick", "id", "plays", trend_label(F.col("change_pct")).alias("label"))
    return top_chart(labelled, k)


def dense_top_chart(trend_rows: DataFrame, slide=DEFAULT_SLIDE, k: int = 10, block_ticks: int = 3600,
                    seen: DataFrame | None = None, since=None) -> DataFrame:
    """Top ``k`` per tick of the dense trend, without building the dense trend.

    On a tick, rows with plays come first and the zero rows follow by id, so the
    idle rows that can reach the top ``k`` belong to the ``k`` smallest ids seen so
    far.  Ticks are grouped in blocks of ``block_ticks``; the candidates of a block
    are the ``k`` smallest ids first seen before it, and ids first seen inside it
    that are smaller than the ``k``-th of those.  Only candidates get idle rows, so
    the work is about ``k`` rows per tick instead of every seen id on every tick.
    The block summaries carried forward hold at most ``k`` ids per block.

    To go on with a chart that ended at tick ``since``, pass the trend rows of later ticks
    and, as ``seen``, the ``k`` smallest ids seen until then."""
    s = micros(slide)
    blk = block_ticks * s
    tick_us = F.unix_micros("tick")
    end_us = trend_rows.select(F.max(tick_us)).scalar()
    last_block = F.floor(end_us / F.lit(blk)).cast("long")
    appeared = trend_rows.select("id", tick_us.alias("ft"))
    if seen is not None and since is not None:
        idle_from = F.unix_micros(F.lit(since).cast("timestamp")) + s
        appeared = appeared.unionByName(seen.select("id", idle_from.alias("ft")))
    firsts = appeared.groupBy("id").agg(F.min("ft").alias("ft")).withColumn(
        "b", F.floor(F.col("ft") / F.lit(blk)).cast("long")
    )
    lowest_new = top_k(firsts, "b", [F.asc("id")], k)
    later = F.when(F.col("b") < last_block, F.sequence(F.col("b") + 1, last_block, F.lit(1).cast("long")))
    carried = lowest_new.select("id", F.explode(later).alias("b"))
    before = top_k(carried, "b", [F.asc("id")], k)
    kth = before.groupBy("b").agg(F.max("id").alias("kth"), F.count(F.lit(1)).alias("n"))
    new = firsts.join(kth, "b", "left").where(
        F.col("kth").isNull() | (F.col("n") < k) | (F.col("id") < F.col("kth"))
    )
    block_end = (F.col("b") + 1) * blk - s
    # Of the ids first seen on one tick, only the k smallest can ever fill an idle rank.
    new = top_k(new, "ft", [F.asc("id")], k)
    ranges = before.select(
        "id", (F.col("b") * blk).alias("r0"), F.least(block_end, end_us).alias("r1")
    ).unionByName(new.select("id", F.col("ft").alias("r0"), F.least(block_end, end_us).alias("r1")))
    spread = ranges.where(F.col("r0") <= F.col("r1")).repartition(_spread_count(ranges), "id", "r0")
    return rank_with_idle(trend_rows, _idle_rows(spread, "id", s), k)


def top_k(df: DataFrame, part: str, order, k: int = 10) -> DataFrame:
    """Rows ranked within each ``part`` value by ``order`` (1-based, gapless), rank <= k.

    Planned as a window with a group limit, so each task keeps only its k best rows
    per group before the shuffle."""
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(part).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def top_chart(trend_rows: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tracks per tick by plays, ties broken by id in byte order."""
    return top_k(trend_rows, "tick", [F.desc("plays"), F.asc("id")], k).select(
        "tick", "rank", "id", "plays", "label"
    )


def top_albums_per_window(album_counts: DataFrame, k: int = 10) -> DataFrame:
    """Leading albums of each tumbling window."""
    return top_k(album_counts, "window_start", [F.desc("plays"), F.asc("album_name")], k).select(
        "window_start", "rank", "album_name", "plays"
    )


def top_artists_per_window(credits: DataFrame, length=DEFAULT_LENGTH, slide=DEFAULT_SLIDE, k: int = 10,
                           tasks: int | None = None) -> DataFrame:
    """Leading artists of each sliding window, counted by credits."""
    counts = sliding_counts(credits, "artist", length, slide, tasks)
    return top_k(counts, "tick", [F.desc("plays"), F.asc("artist")], k).select("tick", "rank", "artist", "plays")


def chart_movers(trend_rows: DataFrame, k: int = 10) -> DataFrame:
    """Biggest risers per tick among tracks with a defined change."""
    rising = trend_rows.where(F.col("change_pct").isNotNull())
    return top_k(rising, "tick", [F.desc("change_pct"), F.desc("plays"), F.asc("id")], k).select(
        "tick", "rank", "id", "plays", "prev_plays", "change_pct", "label"
    )


def chart_new_entries(chart: DataFrame) -> DataFrame:
    """Chart rows of tracks whose previous-tick count was zero."""
    return chart.where(F.col("label") == NEW_LABEL)


def chart_runs(chart: DataFrame) -> DataFrame:
    """Chart history per track id."""
    return chart.groupBy("id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("rank").alias("best_rank"),
        F.max("plays").alias("peak_plays"),
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
    )


def daily_charts(plays: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tracks of each UTC day with their chart history up to that day.

    ``name`` is the one the track had in its latest play of the day.  ``prev_rank`` is its rank on
    the chart of the calendar day before, ``best_rank`` and ``days_charted`` look back over all charts.
    The history reads only chart rows: at most one per day for a track."""
    latest = F.max_by("name", F.struct("ts", "partition", "offset")).alias("name")
    counts = plays.groupBy(utc_date(F.col("ts")).alias("chart_date"), "id").agg(F.count(F.lit(1)).alias("plays"), latest)
    chart = top_k(counts, "chart_date", [F.desc("plays"), F.asc("id")], k)
    earlier = Window.partitionBy("id").orderBy("chart_date")
    so_far = earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day_before = F.lag("chart_date").over(earlier) == F.date_sub("chart_date", 1)
    return chart.select(
        "chart_date", "rank", "id", "name", "plays", F.when(day_before, F.lag("rank").over(earlier)).alias("prev_rank"),
        F.min("rank").over(so_far).alias("best_rank"), F.count(F.lit(1)).over(so_far).alias("days_charted"))
