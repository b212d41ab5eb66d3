"""Versioned Parquet tables: replace a whole table in one step.

A table is a folder of versions, ``version-00000001`` and up.  A version
counts once Spark's job commit has written its ``_SUCCESS`` marker, so a job
that fails half-way leaves the previous version current and readers never see
a mix of old and new files.  Readers take the greatest committed version.
Writing the same version number again (a retried micro-batch) replaces it with
the same rows, which keeps replays idempotent.

Old versions are kept; removing them is a retention decision for operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version-"


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:08d}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all version folders under ``root``, committed or not."""
    fs, p = _hadoop_path(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return [int(name[len(_PREFIX):]) for name in names if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit()]


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    fs, marker = _hadoop_path(spark, f"{version_path(root, version)}/_SUCCESS")
    return fs.exists(marker)


def current_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The greatest committed version (below ``below`` if given), or None."""
    newest_first = sorted((v for v in versions(spark, root) if below is None or v < below), reverse=True)
    return next((v for v in newest_first if is_committed(spark, root, v)), None)


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None,
                  replace: bool = True) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``.

    With ``replace`` an earlier attempt at the same version (a replayed
    micro-batch of the same job) is replaced; without it the version must be
    new."""
    path = version_path(root, version)
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_next_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version after every existing one, committed or not."""
    existing = versions(df.sparkSession, root)
    return write_version(df, root, max(existing, default=0) + 1, partition_by, replace=False)


def read_current(spark: SparkSession, root: str, schema=None, below: int | None = None) -> DataFrame | None:
    """The current version of the table at ``root``, or None if it has none."""
    v = current_version(spark, root, below)
    return None if v is None else read_version(spark, root, v, schema)


def read_version(spark: SparkSession, root: str, v: int, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(root, v))
