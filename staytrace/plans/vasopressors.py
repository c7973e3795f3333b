"""Unbroken periods on vasopressors, from overlapping infusion segments.

Where segments overlap the highest dose holds, which takes a sweep along time that remembers
the doses still running.  Segments are first cut at every hour since entry, which changes
nothing in the result, so a stay with very many segments is swept in as many tasks as its window
has hours.  The pieces that the sweeps return no longer overlap, and native windows join those
that touch into periods.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staytrace.functions.time import add_hours

DOSE = "norepinephrine_equivalent_dose"
HOUR_US = 3_600_000_000


def infusion_segments(cohort: DataFrame, doses: DataFrame, hours: int = 72) -> DataFrame:
    """Segments of cohort stays with a positive dose, cut to the first ``hours`` hours:
    ``stay_id, intime``, the dose, and start and end in microseconds since entry.

    A segment without an end, and one with no time left after the cut, is left out.
    """
    rows = cohort.select("stay_id", "intime").join(doses, "stay_id").where(
        (F.col(DOSE) > 0) & ~F.isnan(DOSE) & F.col("endtime").isNotNull())
    start = F.greatest("starttime", "intime")
    end = F.least(F.col("endtime"), add_hours("intime", hours))

    def since_entry(time):
        return ((time - F.col("intime")).cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")

    return rows.where(start < end).select("stay_id", "intime", F.col(DOSE).alias("dose"),
                                          since_entry(start).alias("start"), since_entry(end).alias("end"))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches in which one dose is the highest, from segments sorted by stay, hour and start."""
    running: list[tuple[float, int]] = []
    group, now, pieces = None, 0, []

    def advance(until: int) -> None:
        nonlocal now
        while running and now < until:
            dose, end = running[0]
            if end <= now:
                heapq.heappop(running)
                continue
            stop = min(end, until)
            pieces.append((*group, now, stop, -dose))
            now = stop

    for batch in batches:
        for stay, intime, hour, dose, start, end in batch.itertuples(index=False, name=None):
            if group != (stay, intime):
                advance(1 << 62)
                running.clear()
                group, now = (stay, intime), start
            advance(start)
            now = start
            heapq.heappush(running, (-dose, end))
        yield pd.DataFrame(pieces, columns=["stay_id", "intime", "start", "end", "dose"])
        pieces.clear()
    if group:
        advance(1 << 62)
        yield pd.DataFrame(pieces, columns=["stay_id", "intime", "start", "end", "dose"])


def vasopressor_periods(cohort: DataFrame, doses: DataFrame, hours: int = 72) -> DataFrame:
    """Per stay and unbroken period on vasopressors: its ends, length in hours, time-weighted
    mean dose and highest dose.

    Segments that overlap or touch share a period.  Repeating a segment or splitting it in two
    changes nothing.  Stays without a period have no row.
    """
    hour = F.explode(F.sequence(F.floor(F.col("start") / HOUR_US), F.floor((F.col("end") - 1) / HOUR_US)))
    cut = (infusion_segments(cohort, doses, hours).distinct().withColumn("hour", hour)
           .withColumns({"start": F.greatest("start", F.col("hour") * HOUR_US),
                         "end": F.least("end", (F.col("hour") + 1) * HOUR_US)}))
    pieces = (cut.select("stay_id", "intime", "hour", "dose", "start", "end").repartition("stay_id", "hour")
              .sortWithinPartitions("stay_id", "hour", "start")
              .mapInPandas(_sweep, "stay_id long, intime timestamp_ntz, start long, end long, dose double"))
    by_start = Window.partitionBy("stay_id").orderBy("start")
    # Stretches don't overlap, so a pause lies exactly where one starts after the last has ended.
    breaks = F.coalesce(F.lag("end").over(by_start) < F.col("start"), F.lit(True)).cast("long")
    periods = (pieces.withColumn("_break", breaks).withColumn("_period", F.sum("_break").over(by_start))
               .groupBy("stay_id", "intime", "_period").agg(
                   F.min("start").alias("start"), F.max("end").alias("end"), F.max("dose").alias("max_dose"),
                   F.sum(F.col("dose") * (F.col("end") - F.col("start"))).alias("_given")))

    def at(offset: str):
        return F.col("intime") + F.make_dt_interval(secs=F.col(offset).cast("decimal(18,0)") / 1_000_000)

    length = F.col("end") - F.col("start")
    return periods.select("stay_id", at("start").alias("period_start"), at("end").alias("period_end"),
                          (length / HOUR_US).alias("hours"), (F.col("_given") / length).alias("mean_dose"), "max_dose")
