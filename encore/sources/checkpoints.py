"""The shared folder named by ``spark.checkpoint.dir``, and lineage cuts in it.

A DataFrame consumed by several branches of one plan is recomputed by each of
them unless Spark can reuse an exchange, which optimizer rewrites often
prevent.  When such an input is much smaller than what produced it (an
aggregate, say), writing it once to the shared folder and reading it back is
cheaper than recomputing it, and a lost executor then costs a re-read instead
of a recomputation from the raw landing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder (a reliable checkpoint) and read back."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/lineage")
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder as Parquet and read back.  For inputs about as large
    as the landing: a checkpoint keeps every row in full, which takes several times the disk."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
