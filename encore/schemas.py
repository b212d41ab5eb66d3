"""Declared schemas of the landed tables and of the records derived from them.

Nothing is inferred: readers pass these schemas so a file with an unexpected
shape fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

ARTIST = T.StructType([T.StructField("name", T.StringType())])
ARTISTS = T.ArrayType(ARTIST)

# One landed broker record of the track-plays topic.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# One landed message of the live listen feed.
LISTEN_ENVELOPE = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("feed", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The ten fields of a track record, in the order the topic value carries them.
TRACK_FIELDS = [
    T.StructField("album_name", T.StringType()),
    T.StructField("artists", ARTISTS),
    T.StructField("disc_number", T.DoubleType()),
    T.StructField("duration_ms", T.DoubleType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("id", T.StringType()),
    T.StructField("is_playable", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("track_number", T.DoubleType()),
]
TRACK = T.StructType(TRACK_FIELDS)
TRACK_COLUMNS = [f.name for f in TRACK_FIELDS]

# A decoded play: record identity and time, then the ten track fields.
PLAY = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
    + TRACK_FIELDS
)

# The artist-to-track catalog, keyed by (artist, trackid).
CATALOG = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("trackid", T.StringType()),
        T.StructField("disc_number", T.DoubleType()),
        T.StructField("duration_ms", T.DoubleType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("name", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("track_number", T.DoubleType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]
CATALOG_KEY = ["artist", "trackid"]
# Catalog columns a play writes; written_at is the play's time.
CATALOG_VALUE_COLUMNS = [
    "disc_number",
    "duration_ms",
    "explicit",
    "name",
    "popularity",
    "track_number",
]
