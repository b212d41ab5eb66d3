"""Batch and streaming readers of the landed tables.

Every reader passes a declared schema, so Parquet column pruning and filter
pushdown apply and no schema is inferred from the data.  Locations are plain
paths: a table folder holds one Parquet file (or folder) per table named
``<table>.parquet``.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession

from encore import schemas

TRACK_TOPIC = "track_topic"
LISTEN_ENVELOPES = "listen_envelopes"
CATALOG_SNAPSHOT = "catalog_snapshot"

#: What one task of a shuffle gets of a large landing.
ROWS_PER_TASK = 200_000

_SCHEMAS = {
    TRACK_TOPIC: schemas.TOPIC_RECORD,
    LISTEN_ENVELOPES: schemas.LISTEN_ENVELOPE,
    CATALOG_SNAPSHOT: schemas.CATALOG,
}


def table_path(table_dir: str, table: str) -> str:
    return os.path.join(table_dir, f"{table}.parquet")


def read_table(spark: SparkSession, table_dir: str, table: str) -> DataFrame:
    """Read one landed table of ``table_dir`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[table]).parquet(table_path(table_dir, table))


def shuffle_tasks(rows: DataFrame) -> int | None:
    """Tasks over which to deal a landed table so that none gets more than about ``ROWS_PER_TASK``,
    or None where the session's shuffle partitions are enough.  Counting reads only Parquet footers."""
    tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    return tasks if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def read_topic(spark: SparkSession, table_dir: str, tasks: int | None = None) -> DataFrame:
    """Landed topic records.  ``tasks`` deals the rows of a landing in a few large files
    over so many tasks, at the price of a shuffle."""
    rows = read_table(spark, table_dir, TRACK_TOPIC)
    return rows.repartition(tasks) if tasks else rows


def read_envelopes(spark: SparkSession, table_dir: str, tasks: int | None = None) -> DataFrame:
    """Landed listen messages; ``tasks`` as in :func:`read_topic`."""
    rows = read_table(spark, table_dir, LISTEN_ENVELOPES)
    return rows.repartition(tasks) if tasks else rows


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog snapshot (a Parquet file or folder) with the catalog schema."""
    return spark.read.schema(schemas.CATALOG).parquet(path)


def stream_parquet(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None,
                   glob: str | None = None) -> DataFrame:
    """A file stream over the Parquet files landing in ``folder``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    ``glob`` restricts the stream to matching file names."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def stream_topic(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """Landed topic records arriving as Parquet files in ``folder``.

    A Kafka source gives the same columns after
    ``selectExpr("partition", "offset", "timestamp AS ts", "topic", "CAST(key AS STRING) AS key",
    "CAST(value AS STRING) AS value")``, so every streaming job also runs on a topic."""
    return stream_parquet(spark, folder, schemas.TOPIC_RECORD, max_files_per_trigger, glob)


def stream_envelopes(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                     glob: str | None = None) -> DataFrame:
    return stream_parquet(spark, folder, schemas.LISTEN_ENVELOPE, max_files_per_trigger, glob)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Make a folder that a stream may follow before anything has landed there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
