"""Reading the text tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, table_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{table}.parquet")
