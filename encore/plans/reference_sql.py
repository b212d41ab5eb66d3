"""Reference SQL for the reports, in DuckDB's dialect, over the landed tables
registered as views named ``track_topic``, ``listen_envelopes`` and
``catalog_snapshot``.

Each constant states what one report returns in a different form from the
Spark plan (``lag`` instead of a widened window, joins instead of ``max_by``),
so tests can compare the two.  The JSON coercions are spelled out with
DuckDB's JSON functions and follow the same table as
:mod:`encore.functions.coerce`.
"""

from __future__ import annotations


def _text(src: str, path: str) -> str:
    t = f"json_type({src}, '{path}')"
    return (
        f"CASE WHEN {t} IS NULL THEN '' WHEN {t} = 'NULL' THEN 'null' "
        f"WHEN {t} IN ('OBJECT', 'ARRAY') THEN '' "
        f"WHEN {t} = 'VARCHAR' THEN json_extract_string({src}, '{path}') "
        f"ELSE CAST(json_extract({src}, '{path}') AS VARCHAR) END"
    )


def _double(src: str, path: str) -> str:
    t = f"json_type({src}, '{path}')"
    return (
        f"CASE WHEN {t} = 'VARCHAR' THEN COALESCE(TRY_CAST(trim(json_extract_string({src}, '{path}')) AS DOUBLE), 0.0) "
        f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract({src}, '{path}') AS DOUBLE) "
        f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN CAST(json_extract({src}, '{path}') AS BOOLEAN) THEN 1.0 ELSE 0.0 END "
        f"ELSE 0.0 END"
    )


def _flag(src: str, path: str) -> str:
    t = f"json_type({src}, '{path}')"
    return (
        f"COALESCE(CASE WHEN {t} = 'BOOLEAN' THEN CAST(json_extract({src}, '{path}') AS BOOLEAN) "
        f"WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string({src}, '{path}') AS HUGEINT) <> 0 "
        f"WHEN {t} = 'VARCHAR' THEN json_extract_string({src}, '{path}') = 'true' "
        f"ELSE false END, false)"
    )


def _artists(src: str, path: str) -> str:
    elems = (
        f"COALESCE(CASE WHEN json_type({src}, '{path}') = 'ARRAY' THEN json_extract({src}, '{path}[*]') END, "
        f"CAST([] AS JSON[]))"
    )
    keep = "lambda x: json_type(x) = 'OBJECT' AND json_type(x, '$.name') IS NOT NULL"
    return f"list_transform(list_filter({elems}, {keep}), lambda x: {{'name': {_text('x', '$.name')}}})"


def _track_fields(src: str, prefix: str = "$") -> str:
    p = prefix
    return ",\n    ".join(
        [
            f"{_text(src, p + '.album_name')} AS album_name",
            f"{_artists(src, p + '.artists')} AS artists",
            f"{_double(src, p + '.disc_number')} AS disc_number",
            f"{_double(src, p + '.duration_ms')} AS duration_ms",
            f"{_flag(src, p + '.explicit')} AS explicit",
            f"{_text(src, p + '.id')} AS id",
            f"{_flag(src, p + '.is_playable')} AS is_playable",
            f"{_text(src, p + '.name')} AS name",
            f"{_double(src, p + '.popularity')} AS popularity",
            f"{_double(src, p + '.track_number')} AS track_number",
        ]
    )


# NaN read from Parquet can carry a bit pattern that DuckDB's isnan() misses; its text is reliable.
def _popular(col: str = "popularity") -> str:
    return f"{col} > 70.0 AND lower(CAST({col} AS VARCHAR)) <> 'nan'"


# Distinct topic records, decoded leniently; then the artist credits of each play.
PLAYS_CTE = f"""WITH topic_records AS (
  SELECT DISTINCT "partition", "offset", ts, value FROM track_topic
),
plays AS (
  SELECT "partition", "offset", ts,
    {_track_fields('value')}
  FROM topic_records
),
credits AS (
  SELECT p."partition", p."offset", CAST(a.ordinal AS INTEGER) AS ordinal, a.artist,
         p.id, p.album_name, p.popularity, p.ts
  FROM plays p,
       LATERAL (SELECT generate_subscripts(p.artists, 1) AS ordinal, unnest(p.artists).name AS artist) a
)
"""

DECODE_TRACKS_SQL = PLAYS_CTE + "SELECT * FROM plays"

ARTIST_PLAYS_SQL = PLAYS_CTE + "SELECT * FROM credits"

ALBUM_PLAYS_SQL = PLAYS_CTE + """
SELECT to_timestamp(epoch_us(ts) // 1000000) AS window_start,
       to_timestamp(epoch_us(ts) // 1000000 + 1) AS window_end,
       album_name, count(*) AS plays
FROM plays GROUP BY 1, 2, 3
"""

# Sliding counts per tick: a play at second b lies in the windows of ticks b+1 and b+2.
SLIDING_PLAYS_SQL = PLAYS_CTE + """
SELECT to_timestamp(epoch_us(ts) // 1000000 + d) AS tick, id, count(*) AS plays
FROM plays, range(1, 3) r(d)
GROUP BY 1, 2
"""

# Trend by lag over the sliding counts, completed with the tick after each last window.
_TREND_BODY = """
counts AS (
  SELECT epoch_us(ts) // 1000000 + d AS t, {key} AS k, count(*) AS n
  FROM {src}, range(1, 3) r(d) GROUP BY 1, 2
),
grid AS (
  SELECT t, k FROM counts UNION SELECT t + 1, k FROM counts
),
joined AS (
  SELECT g.t, g.k, COALESCE(c.n, 0) AS plays, COALESCE(p.n, 0) AS prev_plays
  FROM grid g LEFT JOIN counts c ON c.t = g.t AND c.k = g.k
              LEFT JOIN counts p ON p.t = g.t - 1 AND p.k = g.k
),
trend AS (
  SELECT to_timestamp(t) AS tick, k AS {key}, plays, prev_plays,
         CASE WHEN prev_plays > 0 THEN CAST(trunc((plays - prev_plays) * 100 / prev_plays) AS BIGINT) END AS change_pct
  FROM joined WHERE plays > 0 OR prev_plays > 0
)
"""


def _trend_cte(key: str, src: str) -> str:
    return PLAYS_CTE + "," + _TREND_BODY.format(key=key, src=src)


_LABEL = "CASE WHEN change_pct IS NULL THEN 'NEW!' ELSE printf('%+d.00%%', change_pct) END"

PLAY_TREND_SQL = _trend_cte("id", "plays") + f"SELECT tick, id, plays, prev_plays, change_pct, {_LABEL} AS label FROM trend"

ARTIST_TREND_SQL = _trend_cte("artist", "credits") + (
    f"SELECT tick, artist, plays, prev_plays, change_pct, {_LABEL} AS label FROM trend"
)

ALBUM_TREND_SQL = _trend_cte("album_name", "plays") + (
    f"SELECT tick, album_name, plays, prev_plays, change_pct, {_LABEL} AS label FROM trend"
)

TOP_CHART_SQL = _trend_cte("id", "plays") + f""",
ranked AS (
  SELECT tick, CAST(row_number() OVER (PARTITION BY tick ORDER BY plays DESC, id) AS INTEGER) AS rank,
         id, plays, {_LABEL} AS label
  FROM trend
)
SELECT * FROM ranked WHERE rank <= 10"""

CHART_NEW_ENTRIES_SQL = f"SELECT * FROM ({TOP_CHART_SQL}) WHERE label = 'NEW!'"

CHART_RUNS_SQL = f"""SELECT id, count(*) AS ticks, min(rank) AS best_rank, max(plays) AS peak_plays,
       min(tick) AS first_tick, max(tick) AS last_tick
FROM ({TOP_CHART_SQL}) GROUP BY id"""

CHART_MOVERS_SQL = _trend_cte("id", "plays") + f""",
ranked AS (
  SELECT tick, CAST(row_number() OVER (PARTITION BY tick ORDER BY change_pct DESC, plays DESC, id) AS INTEGER) AS rank,
         id, plays, prev_plays, change_pct, {_LABEL} AS label
  FROM trend WHERE change_pct IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10"""

TOP_ALBUMS_PER_WINDOW_SQL = PLAYS_CTE + """,
counts AS (
  SELECT to_timestamp(epoch_us(ts) // 1000000) AS window_start, album_name, count(*) AS plays
  FROM plays GROUP BY 1, 2
)
SELECT window_start, rank, album_name, plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY plays DESC, album_name) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 10
"""

TOP_ARTISTS_PER_WINDOW_SQL = PLAYS_CTE + """,
counts AS (
  SELECT to_timestamp(epoch_us(ts) // 1000000 + d) AS tick, artist, count(*) AS plays
  FROM credits, range(1, 3) r(d) GROUP BY 1, 2
)
SELECT tick, rank, artist, plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY tick ORDER BY plays DESC, artist) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 10
"""

ALBUM_PLAY_TOTALS_SQL = PLAYS_CTE + """
SELECT album_name, count(*) AS plays, count(DISTINCT id) AS tracks, min(ts) AS first_play, max(ts) AS last_play
FROM plays GROUP BY album_name
"""

TRACK_PLAY_TOTALS_SQL = PLAYS_CTE + """,
latest AS (
  SELECT id, popularity, name, album_name,
         row_number() OVER (PARTITION BY id ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS r
  FROM plays
),
agg AS (SELECT id, count(*) AS plays, min(ts) AS first_play, max(ts) AS last_play FROM plays GROUP BY id)
SELECT a.id, a.plays, a.first_play, a.last_play, l.popularity, l.name, l.album_name
FROM agg a JOIN latest l ON l.id = a.id AND l.r = 1
"""

TOP_TRACKS_OVERALL_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY plays DESC, id) AS INTEGER) AS rank,
       id, plays, name, popularity
FROM ({TRACK_PLAY_TOTALS_SQL}) ORDER BY plays DESC, id LIMIT 10"""

ARTIST_PLAY_TOTALS_SQL = PLAYS_CTE + """
SELECT artist, count(*) AS plays, count(DISTINCT id) AS tracks FROM credits GROUP BY artist
"""

ARTIST_TRACK_SETS_TOTAL_SQL = PLAYS_CTE + """,
versions AS (
  SELECT DISTINCT a.name AS artist, p.album_name, p.artists, p.disc_number, p.duration_ms, p.explicit, p.id,
         p.is_playable, p.name, p.popularity, p.track_number
  FROM plays p, unnest(p.artists) t(a)
)
SELECT artist, count(*) AS versions, count(DISTINCT id) AS tracks FROM versions GROUP BY artist
"""

TRACK_VERSIONS_SQL = PLAYS_CTE + """
SELECT id, popularity, count(*) AS plays, min(ts) AS first_seen, max(ts) AS last_seen
FROM plays GROUP BY id, popularity
"""

CATALOG_ROWS_SQL = PLAYS_CTE + """,
versions AS (
  SELECT DISTINCT to_timestamp(epoch_us(p.ts) // 1000000) AS window_start, a.name AS artist,
         p.album_name, p.artists, p.disc_number, p.duration_ms, p.explicit, p.id, p.is_playable, p.name,
         p.popularity, p.track_number
  FROM plays p, unnest(p.artists) t(a)
)
SELECT window_start, artist, id AS trackid, disc_number, duration_ms, explicit, name, popularity, track_number
FROM versions
"""

_WRITES_CTE = PLAYS_CTE + """,
writes AS (
  SELECT c.artist, p.id AS trackid, p.disc_number, p.duration_ms, p.explicit, p.name, p.popularity,
         p.track_number, p.ts AS written_at, p."partition", p."offset"
  FROM plays p JOIN credits c ON c."partition" = p."partition" AND c."offset" = p."offset"
),
latest AS (
  SELECT artist, trackid, disc_number, duration_ms, explicit, name, popularity, track_number, written_at
  FROM (SELECT *, row_number() OVER (PARTITION BY artist, trackid
                                     ORDER BY written_at DESC, "partition" DESC, "offset" DESC) AS r
        FROM writes) WHERE r = 1
),
upserted AS (
  SELECT * FROM latest
  UNION ALL
  SELECT s.* FROM catalog_snapshot s ANTI JOIN latest l ON l.artist = s.artist AND l.trackid = s.trackid
)
"""

CATALOG_LATEST_SQL = _WRITES_CTE + "SELECT * FROM latest"

CATALOG_UPSERT_SQL = _WRITES_CTE + "SELECT * FROM upserted"

POPULAR_TRACKS_CURRENT_SQL = _WRITES_CTE + f"SELECT * FROM upserted WHERE {_popular()}"

POPULAR_TRACKS_JOB_SQL = f"SELECT * FROM catalog_snapshot WHERE {_popular()}"

ARTIST_CATALOG_SUMMARY_SQL = _WRITES_CTE + f"""
SELECT artist, count(*) AS tracks,
       count(*) FILTER (WHERE {_popular()}) AS popular,
       max(written_at) AS last_written
FROM upserted GROUP BY artist
"""

CATALOG_CHANGES_SQL = _WRITES_CTE + """
SELECT COALESCE(s.artist, l.artist) AS artist, COALESCE(s.trackid, l.trackid) AS trackid,
       CASE WHEN s.artist IS NULL THEN 'inserted'
            WHEN l.artist IS NULL THEN 'untouched'
            WHEN s.disc_number IS NOT DISTINCT FROM l.disc_number
             AND s.duration_ms IS NOT DISTINCT FROM l.duration_ms
             AND s.explicit IS NOT DISTINCT FROM l.explicit
             AND s.name IS NOT DISTINCT FROM l.name
             AND s.popularity IS NOT DISTINCT FROM l.popularity
             AND s.track_number IS NOT DISTINCT FROM l.track_number THEN 'unchanged'
            ELSE 'updated' END AS change,
       s.popularity AS old_popularity,
       CASE WHEN l.artist IS NULL THEN s.popularity ELSE l.popularity END AS new_popularity
FROM catalog_snapshot s FULL OUTER JOIN latest l ON l.artist = s.artist AND l.trackid = s.trackid
"""

DUPLICATE_TOPIC_RECORDS_SQL = """
SELECT "partition", "offset", max(ts) AS ts, count(*) AS copies
FROM track_topic GROUP BY 1, 2 HAVING count(*) > 1
"""

LATE_TOPIC_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", ts FROM track_topic),
m AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM r
)
SELECT "partition", "offset", ts, epoch_us(m) - epoch_us(ts) AS lag_us FROM m WHERE ts < m
"""

TOPIC_OFFSET_GAPS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset" FROM track_topic),
n AS (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt FROM r)
SELECT "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

DAILY_CHARTS_SQL = PLAYS_CTE + """,
counts AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS chart_date, id, count(*) AS plays,
         arg_max(name, (epoch_us(ts), "partition", "offset")) AS name
  FROM plays GROUP BY 1, 2
),
chart AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chart_date ORDER BY plays DESC, id) AS rank FROM counts) WHERE rank <= 10
)
SELECT c.chart_date, CAST(c.rank AS INTEGER) AS rank, c.id, c.name, c.plays,
       CAST((SELECT p.rank FROM chart p WHERE p.id = c.id AND p.chart_date = c.chart_date - 1) AS INTEGER) AS prev_rank,
       CAST((SELECT min(p.rank) FROM chart p WHERE p.id = c.id AND p.chart_date <= c.chart_date) AS INTEGER) AS best_rank,
       (SELECT count(*) FROM chart p WHERE p.id = c.id AND p.chart_date <= c.chart_date) AS days_charted
FROM chart c
"""

ARTIST_COLLABORATIONS_SQL = PLAYS_CTE + """,
names AS (SELECT DISTINCT "partition", "offset", ts, id, artist FROM credits)
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS plays, count(DISTINCT a.id) AS tracks,
       min(a.ts) AS first_play, max(a.ts) AS last_play
FROM names a JOIN names b ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.artist < b.artist
GROUP BY 1, 2
"""

PLAY_BURSTS_SQL = PLAYS_CTE + """,
steps AS (
  SELECT id, ts, CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY id ORDER BY ts) <= 2000000 THEN 0 ELSE 1 END AS starts
  FROM plays
),
numbered AS (SELECT id, ts, sum(starts) OVER (PARTITION BY id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS burst FROM steps)
SELECT id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS plays
FROM numbered GROUP BY id, burst HAVING count(*) >= 5
"""
