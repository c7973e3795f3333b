"""The numbered event timeline of each cohort stay, and the gaps between events.

The timeline holds one row per event: ``stay_id, intime, charttime, event,
event_value, data_diff_adm_event, rownum``.  ``data_diff_adm_event`` counts
minute boundaries from ICU entry to the event; ``rownum`` numbers a stay's
events 1..n by time across all kinds.  Events tied on time are numbered by
kind and value, which is one of the valid orders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staytrace.functions.time import minutes_between
from staytrace.operators.numbering import number_within, pair_with_previous
from staytrace.plans.cohort import AS_WRITTEN, build_cohort
from staytrace.plans.events import build_events
from staytrace.sources.sinks import materialize

TIMELINE_COLUMNS = ("stay_id", "intime", "charttime", "event", "event_value", "data_diff_adm_event", "rownum")
TIMELINE_ORDER = ("stay_id", "rownum")


def number_events(events: DataFrame) -> DataFrame:
    """Add the minute offset and the per-stay sequence number to stacked events."""
    with_offset = events.withColumn("data_diff_adm_event", minutes_between("intime", "charttime"))
    numbered = number_within(with_offset, ["stay_id"], ["charttime", "event", "event_value"],
                             bucket="data_diff_adm_event")
    return numbered.select(*TIMELINE_COLUMNS)


def build_timeline(tables, rules: str = AS_WRITTEN, hours: int = 72, use_inr: bool = False,
                   cohort: DataFrame | None = None, events: Iterable[str] | None = None) -> DataFrame:
    """Cohort, events of its first ``hours`` hours, offsets and numbering.

    Pass ``cohort`` to reuse one already built (or materialized).
    """
    if cohort is None:
        cohort = build_cohort(tables, rules, use_inr)
    return number_events(build_events(tables, cohort, hours, events))


def build_timeline_staged(tables, rules: str = AS_WRITTEN, hours: int = 72, use_inr: bool = False,
                          cohort: DataFrame | None = None) -> DataFrame:
    """:func:`build_timeline` with the cohort and the stacked events each written once.

    The cohort feeds one interval join per key kind, and numbering reads the
    stacked events twice (numbers inside buckets, bucket totals).  Writing
    both to the session's checkpoint folder keeps the joins and scans from
    running once per reader, and cuts the lineage.  Pass ``cohort`` to reuse
    one already written.
    """
    if cohort is None:
        cohort = materialize(build_cohort(tables, rules, use_inr))
    return number_events(materialize(build_events(tables, cohort, hours)))


def event_gaps(timeline: DataFrame) -> DataFrame:
    """Each event with the stay's previous event (``prev_`` columns) and the
    minute boundaries between them (``datetime_diff``).

    Gaps run across event kinds, so simultaneous events give 0, and a stay
    with n events gives n - 1 rows.
    """
    pairs = pair_with_previous(timeline.select(*TIMELINE_COLUMNS), ["stay_id"], "rownum")
    return pairs.withColumn("datetime_diff", minutes_between("prev_charttime", "charttime"))


def same_type_gaps(timeline: DataFrame) -> DataFrame:
    """Minutes between consecutive events of the same kind within each stay.

    Columns ``stay_id, event, charttime, prev_charttime, gap_minutes``; a
    stay-kind with k events gives k - 1 rows.

    Rows are first collapsed to distinct times per (stay, kind) with their
    counts (a partial aggregate).  Each distinct time then pairs once with
    the previous distinct time (``lag``), and each extra copy at that time
    pairs with the time itself (gap 0).  In a timeline cut to windows of a
    few days a (stay, kind) holds at most one distinct time per second of the
    window, so the ``lag`` partition stays bounded however large a stay is.
    """
    times = (timeline.groupBy("stay_id", "event", "charttime").agg(F.count(F.lit(1)).alias("_copies"))
             .withColumn("_prev", F.lag("charttime").over(
                 Window.partitionBy("stay_id", "event").orderBy("charttime"))))
    partners = F.concat(F.filter(F.array(F.col("_prev")), lambda t: t.isNotNull()),
                        F.array_repeat(F.col("charttime"), (F.col("_copies") - 1).cast("int")))
    pairs = times.select("stay_id", "event", "charttime", F.explode(partners).alias("prev_charttime"))
    return pairs.withColumn("gap_minutes", minutes_between("prev_charttime", "charttime"))


def restrict_to_events(timeline: DataFrame, events: Iterable[str] | None) -> DataFrame:
    """Timeline rows of the listed event kinds (all rows when ``events`` is None)."""
    return timeline if events is None else timeline.where(F.col("event").isin(list(events)))
