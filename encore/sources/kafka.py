"""The track-plays topic on Kafka, as a source and a sink.

Kafka records are projected to the columns of a landed topic record, so every
topic job runs on a live topic unchanged.  Spark's Kafka connector must be on
the classpath (``spark-sql-kafka-0-10``); it is not bundled here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_landed(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows projected to the landed topic record columns."""
    return kafka_rows.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").alias("ts"),
        F.col("topic"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A stream of topic records with the landed columns.  Jobs start at the
    latest offset unless told otherwise; a checkpoint takes over after the first
    run."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return as_landed(reader.load())


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Every record currently on the topic, as a batch with the landed columns."""
    return as_landed(
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )


def as_messages(records: DataFrame) -> DataFrame:
    """Published records (as the ingest job makes them) as Kafka messages: values without
    keys, whose time is the time a listen message was received."""
    return records.select(F.col("value").cast("string").alias("value"), F.col("ts").alias("timestamp"))


def publish(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish records of the ingest job to the topic."""
    (
        as_messages(records)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
