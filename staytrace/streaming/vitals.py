"""Hourly vital-sign summaries per stay, maintained from a vital-sign stream.

The stream keeps no aggregation state.  Each micro-batch is reduced to
partial aggregates per (stay, chart hour): the row count, the sum and count of
each averaged measure, and the lowest oxygen saturation.  These land in files of
the batch's own, so a row arriving days late adds a partial to its hour without
rewriting it, and nothing in memory grows with the number of stay-hours ever
seen.  Partials of an hour are added up, and means computed, when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staytrace.streaming.landing import land_new_rows, landed
from staytrace.streaming.sources import BATCH_BYTES

HOURLY_KEY = ("stay_id", "hour_start")
HOURLY_SCHEMA = T.StructType([
    T.StructField("stay_id", T.LongType()), T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("rows", T.LongType()), T.StructField("mean_heart_rate", T.DoubleType()),
    T.StructField("mean_mbp", T.DoubleType()), T.StructField("min_spo2", T.DoubleType()),
])
PARTIAL_SCHEMA = T.StructType([
    T.StructField("stay_id", T.LongType()), T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("rows", T.LongType()),
    T.StructField("heart_rate_sum", T.DoubleType()), T.StructField("heart_rate_n", T.LongType()),
    T.StructField("mbp_sum", T.DoubleType()), T.StructField("mbp_n", T.LongType()),
    T.StructField("min_spo2", T.DoubleType()),
])


def hourly_partials(vitals: DataFrame) -> DataFrame:
    """Per stay and chart hour: rows, sums and counts of heart rate and recorded
    pressure, and the lowest oxygen saturation.  Partials of disjoint row sets
    combine by adding sums and counts and taking the smaller minimum."""
    return vitals.groupBy("stay_id", F.window("charttime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("heart_rate").alias("heart_rate_sum"), F.count("heart_rate").cast("long").alias("heart_rate_n"),
        F.sum("mbp").alias("mbp_sum"), F.count("mbp").cast("long").alias("mbp_n"),
        F.min("spo2").alias("min_spo2"),
    ).select("stay_id", F.col("w.start").cast("timestamp_ntz").alias("hour_start"), "rows", "heart_rate_sum",
             "heart_rate_n", "mbp_sum", "mbp_n", "min_spo2")


def summarize(partials: DataFrame) -> DataFrame:
    """Means from partials: NULL where an hour has no value of the measure."""

    def mean(name: str):
        return F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_sum") / F.col(f"{name}_n"))

    return partials.select("stay_id", "hour_start", "rows", mean("heart_rate").alias("mean_heart_rate"),
                           mean("mbp").alias("mean_mbp"), "min_spo2")


def hourly_vitals(vitals: DataFrame) -> DataFrame:
    """The hourly summaries of a batch of vital-sign rows."""
    return summarize(hourly_partials(vitals))


def add_up(partials: DataFrame) -> DataFrame:
    """One row per stay and hour from the partials of any number of batches."""
    return partials.groupBy(*HOURLY_KEY).agg(
        F.sum("rows").alias("rows"),
        F.sum("heart_rate_sum").alias("heart_rate_sum"), F.sum("heart_rate_n").alias("heart_rate_n"),
        F.sum("mbp_sum").alias("mbp_sum"), F.sum("mbp_n").alias("mbp_n"), F.min("min_spo2").alias("min_spo2"))


def read_hourly(spark: SparkSession, target: str) -> DataFrame:
    """The hourly summaries held by the partials table ``target``."""
    return summarize(add_up(landed(spark, target, PARTIAL_SCHEMA)))


def stream_hourly_vitals(spark: SparkSession, root: str, target: str, checkpoint: str,
                         max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Maintain the hourly summaries in ``target`` from a stream of ``vitalsign``.

    The checkpoint records the files consumed, so a restart resumes where the last
    batch ended.  Runs until all available input is processed and returns the summaries.
    """
    land_new_rows(spark, root, "vitalsign", target, checkpoint, hourly_partials, max_bytes)
    return read_hourly(spark, target)


# Reference SQL (DuckDB) of the hourly summaries over the whole table.
VITALS_HOURLY_SQL = """
SELECT stay_id, date_trunc('hour', charttime) AS hour_start, count(*) AS rows, avg(heart_rate) AS mean_heart_rate,
       avg(mbp) AS mean_mbp, min(spo2) AS min_spo2
FROM vitalsign GROUP BY ALL
"""
