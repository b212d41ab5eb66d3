"""Tables that streams keep current by small additions.

A table is a version written whole (see :mod:`encore.sources.snapshots`) plus the parts
added since, under ``changes-<version>``.  Rows of the version and its parts are merged
by key when they are read, so a micro-batch writes what it changed and nothing else.
After ``compact_after`` parts the merged rows become the next version.

A part carries the name of the run (one checkpoint) and the micro-batch that wrote it and
counts once its ``_SUCCESS`` marker stands.  A replayed micro-batch finds its committed
part and writes nothing; an attempt cut short is never read.  Nothing that a reader may
have open is changed or removed.  A table takes one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from encore.sources import snapshots


def committed_parts(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose writing job has committed."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def part_name(run: str, batch_id: int) -> str:
    return f"{run}-{batch_id:010d}"


def write_part(rows: DataFrame, folder: str, run: str, batch_id: int, fmt: str = "parquet", **options) -> None:
    """Write a micro-batch's rows under its name, in a folder that no other attempt shares."""
    rows.write.format(fmt).options(**options).save(f"{folder.rstrip('/')}/{part_name(run, batch_id)}/{uuid.uuid4().hex[:8]}")


@dataclass(frozen=True)
class ChangingTable:
    """``merge`` reduces rows of ``schema`` to one per key, whatever their order and grouping."""

    root: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 100

    def _folder(self, version: int | str) -> str:
        return f"{self.root.rstrip('/')}/changes-{version}"

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged rows; none if nothing was written yet."""
        version = snapshots.current_version(spark, self.root)
        paths = committed_parts(spark, f"{self._folder(version or 0)}/*/*")
        if version is not None:
            paths.append(snapshots.version_path(self.root, version))
        return self.merge(spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema))

    def add(self, rows: DataFrame, run: str, batch_id: int) -> None:
        """Merge a micro-batch's rows into the table, once."""
        spark = rows.sparkSession
        if not committed_parts(spark, f"{self._folder('*')}/{part_name(run, batch_id)}/*"):
            write_part(self.merge(rows), self._folder(snapshots.current_version(spark, self.root) or 0), run, batch_id)
        if len(committed_parts(spark, f"{self._folder(snapshots.current_version(spark, self.root) or 0)}/*/*")) >= self.compact_after:
            self.replace(self.read(spark))

    def replace(self, rows: DataFrame) -> str:
        """Commit ``rows`` as the next version, which starts without additions."""
        return snapshots.write_next_version(rows, self.root)

    def other_runs(self, spark: SparkSession, run: str) -> bool:
        """Whether another run has added to the table."""
        parts = committed_parts(spark, f"{self._folder('*')}/*/*")
        return any(not part.rsplit("/", 2)[1].startswith(f"{run}-") for part in parts)
