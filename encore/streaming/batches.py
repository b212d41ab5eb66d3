"""Exactly-once writes for ``foreachBatch`` sinks.

A micro-batch may run again after a failure, with the same input and the same id, and ids
start at 0 again under a new checkpoint.  Rows are therefore written under the name of the
run, which lives as long as its checkpoint, and the batch id.  Readers take committed
folders only, so they see a micro-batch whole or not at all.

State that only the query itself reads lies beside its checkpoint.  Every micro-batch writes
the version of its number, so the next one opens it by name, and a replay starts from the
version before its own.  Neither this nor a write looks at what earlier micro-batches left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from encore.sources import snapshots
from encore.sources.changes import committed_parts, part_name, write_part


def run_of(spark: SparkSession, checkpoint: str) -> str:
    """The name of the run that keeps its progress under ``checkpoint``."""
    root = f"{checkpoint.rstrip('/')}/run"
    if snapshots.current_version(spark, root) is None:
        snapshots.write_next_version(spark.createDataFrame([(uuid.uuid4().hex,)], "run string"), root)
    return snapshots.read_current(spark, root, "run string").first()["run"]


def write_batch_rows(df: DataFrame, out: str, run: str, batch_id: int, fmt: str = "parquet", **options) -> None:
    """Append one micro-batch's rows to ``out``, unless an earlier attempt has."""
    if not committed_parts(df.sparkSession, f"{out.rstrip('/')}/{part_name(run, batch_id)}/*"):
        write_part(df, out, run, batch_id, fmt, **options)


def read_batches(spark: SparkSession, out: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """All rows committed by :func:`write_batch_rows`."""
    paths = committed_parts(spark, f"{out.rstrip('/')}/*/*")
    return spark.read.format(fmt).schema(schema).options(**options).load(paths) if paths else spark.createDataFrame([], schema)


def state_before(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame | None:
    """The state that the micro-batch before ``batch_id`` left, if there was one."""
    return snapshots.read_version(spark, root, batch_id, schema) if batch_id else None


def write_state(df: DataFrame, root: str, batch_id: int) -> None:
    snapshots.write_version(df, root, batch_id + 1)
