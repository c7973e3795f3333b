"""Orders in which measurements commonly reach their worst values.

A stay has one worst time per kind of measurement, so its history is at most fourteen timed
names and a sequence is a choice of them in time order.  Sequences are mined level by level:
only those that enough stays support are extended, since a longer sequence can't have more
support than its beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.functions.time import minutes_between
from staytrace.sources.sinks import materialize

#: Kinds whose low values are the dangerous ones; of all others high values are.
WORST_IS_LOW = ("ph", "baseexcess", "albumin", "mbp")


def worst_times(timeline: DataFrame) -> DataFrame:
    """When each kind first reached its worst value: ``stay_id, event, worst_time``.  NaN rows are ignored."""
    badness = F.when(F.col("event").isin(*WORST_IS_LOW), F.col("event_value")).otherwise(-F.col("event_value"))
    return (timeline.where(~F.isnan("event_value")).groupBy("stay_id", "event")
            .agg(F.min(F.struct(badness.alias("badness"), "charttime")).getField("charttime").alias("worst_time")))


def frequent_sequences(timed: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Sequences of event names that at least ``min_share`` of the stays go through in strict time order.

    ``timed`` has one ``worst_time`` per stay and event.  Columns ``sequence`` (names joined with
    ``>``), ``length``, ``support`` and ``mean_minutes`` from the first to the last worst time.

    A level holds the frequent sequences of each stay, written once; counting them is a partial
    aggregate.  A stay with n kinds goes through fewer than 2**n sequences, so at most
    2**n / min_share are frequent, and the lists joined back stay small however many stays there are.
    """
    stays = materialize(timed.groupBy("stay_id").agg(F.collect_list(F.struct("worst_time", "event")).alias("events")))
    least = stays.count() * min_share
    item = F.explode("events").alias("item")
    level = stays.select("stay_id", item).select(
        "stay_id", F.col("item.event").alias("sequence"), F.col("item.worst_time").alias("first"), F.col("item.worst_time").alias("last"))
    found, length = [], 1
    while True:
        level = materialize(level)
        frequent = materialize(
            level.groupBy("sequence").agg(
                F.lit(length).cast("long").alias("length"), F.count(F.lit(1)).alias("support"),
                F.avg(minutes_between("first", "last")).alias("mean_minutes"))
            # A share such as 0.1 isn't exact in binary; the margin keeps counts equal to it.
            .where(F.col("support") >= least * (1 - 1e-12)))
        found.append(frequent)
        if frequent.isEmpty():
            break
        later = F.filter("events", lambda e: e["worst_time"] > F.col("last"))
        level = (level.join(frequent.select("sequence"), "sequence", "left_semi").join(stays, "stay_id")
                 .select("stay_id", "sequence", "first", F.explode(later).alias("item"))
                 .select("stay_id", F.concat_ws(">", "sequence", "item.event").alias("sequence"), "first",
                         F.col("item.worst_time").alias("last")))
        length += 1
    result = found[0]
    for frequent in found[1:]:
        result = result.unionByName(frequent)
    return result
