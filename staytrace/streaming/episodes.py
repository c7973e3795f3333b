"""Unbroken runs of bedside charting per stay, kept current from a vital-sign stream.

Rows arrive out of order, and one late row can join two runs into one, so runs can't be closed
while rows still come.  The stream therefore only lands the distinct chart times of each
micro-batch, and episodes are cut from all landed times when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staytrace.functions.time import day_index, minutes_between
from staytrace.streaming.landing import land_new_rows, landed
from staytrace.streaming.sources import BATCH_BYTES

PAUSE_HOURS = 2
TIMES_SCHEMA = T.StructType([T.StructField("stay_id", T.LongType()), T.StructField("charttime", T.TimestampNTZType())])


def charting_episodes(charted: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Episodes of each stay: ``episode_start, episode_end, chart_times, pause_minutes``.

    An episode starts at the stay's first chart time and at each one that lies ``pause_hours``
    or more after the one before; repeated times count once.  Runs are first cut inside single
    days, which leaves at most one per pause length and day, and only those are joined along the
    stay, so a long stay doesn't pass through one task row by row.
    """
    pause = F.expr(f"INTERVAL '{int(pause_hours)}' HOUR")

    def runs(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Join consecutive ``start, end, n`` rows of the same keys that no pause parts."""
        along = Window.partitionBy(*keys).orderBy("start")
        before = rows.withColumn("before", F.lag("end").over(along))
        opens = F.col("before").isNull() | (F.col("start") - F.col("before") >= pause)
        return (before.withColumn("opens", opens).withColumn("run", F.sum(F.col("opens").cast("long")).over(along))
                .groupBy(*keys, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"),
                                           F.max(F.when(F.col("opens"), F.col("before"))).alias("before")))

    times = charted.select("stay_id", F.col("charttime").alias("start")).distinct().withColumns(
        {"end": F.col("start"), "n": F.lit(1).cast("long"), "day": day_index("start")})
    daily = runs(times, ["stay_id", "day"]).select("stay_id", "start", "end", "n")
    return runs(daily, ["stay_id"]).select(
        "stay_id", F.col("start").alias("episode_start"), F.col("end").alias("episode_end"), F.col("n").alias("chart_times"),
        minutes_between("before", "start").alias("pause_minutes"))


def stream_charting_episodes(spark: SparkSession, root: str, landing: str, checkpoint: str,
                             pause_hours: int = PAUSE_HOURS, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Land all vital signs of ``root`` that are new since the checkpoint, and return the episodes."""
    land_new_rows(spark, root, "vitalsign", landing, checkpoint,
                  lambda batch: batch.select("stay_id", "charttime").distinct(), max_bytes)
    return charting_episodes(landed(spark, landing, TIMES_SCHEMA), pause_hours)


# What :func:`charting_episodes` returns for a pause of two hours, as DuckDB SQL.
CHARTING_EPISODES_SQL = """
WITH t AS (SELECT DISTINCT stay_id, charttime FROM vitalsign),
p AS (SELECT *, lag(charttime) OVER (PARTITION BY stay_id ORDER BY charttime) AS prev FROM t),
e AS (SELECT *, count(*) FILTER (prev IS NULL OR charttime - prev >= INTERVAL 2 HOUR)
                OVER (PARTITION BY stay_id ORDER BY charttime) AS k FROM p)
SELECT stay_id, min(charttime) AS episode_start, max(charttime) AS episode_end, count(*) AS chart_times,
       date_diff('minute', max(prev) FILTER (charttime - prev >= INTERVAL 2 HOUR), min(charttime)) AS pause_minutes
FROM e GROUP BY stay_id, k
"""
