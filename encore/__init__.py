"""encore: Spark analytics for music-play events.

Landed listen messages are validated and flattened into track records, track
records published on a topic are decoded into plays, and plays feed an
artist-to-track catalog, album and artist counts, and sliding-window charts
that show how each track moved since the previous window.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL built-ins, so the same
code runs on a laptop and on a cluster, and most of it on streams as well.
"""

__all__ = ["schemas"]
