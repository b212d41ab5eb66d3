"""Forecast of the plays per hour, to plan capacity.

An hour's forecast is the mean of the same hour over all earlier days.  Where plays rise or
fall, a mean that weighs recent days more is closer; it is used only for days whose week
before it would have forecast clearly better.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.checkpoints import materialize

HOUR = 3_600_000_000
RECENT_WEIGHT = 0.7
TEST_DAYS = 7
CLEARLY_BETTER = 0.98
SCHEMA = "hour_start timestamp, plays bigint, forecast double"


def play_forecast(plays: DataFrame) -> DataFrame:
    """``hour_start, plays, forecast`` for the last UTC day with a play and the day after it.

    The last day's forecasts use earlier days alone, so they test the model; its rows are left
    out if there are none.  ``plays`` is NULL on the day after.  Without plays there are no rows.
    Plays are counted per hour first; only that count, whose size is the time span's, is used again."""
    hours = F.floor(F.unix_micros("ts") / F.lit(HOUR)).cast("long")
    counted = materialize(plays.groupBy(hours.alias("at")).agg(F.count(F.lit(1)).alias("plays")))
    first, last = counted.agg(F.floor(F.min("at") / 24), F.floor(F.max("at") / 24)).first()
    spark = plays.sparkSession
    if last is None:
        return spark.createDataFrame([], SCHEMA)
    grid = spark.range(max(first + 1, last - TEST_DAYS) * 24, (last + 2) * 24).toDF("at").withColumn("hour", F.col("at") % 24)
    past = counted.select((F.col("at") % 24).alias("hour"), F.col("at").alias("past_at"), F.col("plays").alias("past_plays"))
    age = F.floor((F.col("at") - F.col("past_at")) / 24) - 1
    days = F.floor(F.col("at") / 24) - first
    forecasts = (
        grid.join(past.where("past_plays > 0"), "hour", "left")
        .withColumn("past_plays", F.when(age >= 0, F.col("past_plays")).otherwise(0)).groupBy("at")
        .agg(F.sum("past_plays").alias("steady"), F.sum(F.col("past_plays") * F.pow(F.lit(RECENT_WEIGHT), age)).alias("recent"))
        .select("at", F.floor(F.col("at") / 24).alias("day"), (F.col("steady") / days).alias("steady"),
                (F.col("recent") * (1 - RECENT_WEIGHT) / (1 - F.pow(F.lit(RECENT_WEIGHT), days))).alias("recent"))
        .join(counted, "at", "left").withColumn("plays", F.when(F.col("day") <= last, F.coalesce("plays", F.lit(0))))
    )
    missed = [F.sum(F.abs(F.col(model) - F.col("plays"))).alias(model) for model in ("steady", "recent")]
    errors = forecasts.where(F.col("day") <= last).groupBy("day").agg(*missed).collect()  # a row per day tested

    def recent_is_better(day: int) -> bool:
        tested = [e for e in errors if day - TEST_DAYS <= e.day < day]
        return sum(e.recent for e in tested) < CLEARLY_BETTER * sum(e.steady for e in tested)

    chosen = F.when(F.col("day") == last, F.col("recent" if recent_is_better(last) else "steady")).otherwise(
        F.col("recent" if recent_is_better(last + 1) else "steady"))
    return forecasts.where(F.col("day") >= last).select(F.timestamp_micros(F.col("at") * HOUR).alias("hour_start"), "plays", chosen.alias("forecast"))
