"""Reports over the numbered timeline: frequencies, summaries and distributions.

Every report is an aggregate over timeline rows (or gap rows), so Spark runs
it as a partial aggregate per task, one shuffle on the grouping key and a
final aggregate; hot stays or event kinds are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staytrace.functions.time import add_hours
from staytrace.operators.aggregates import share_of_total, sort_by_count
from staytrace.operators.intervals import join_after_anchor
from staytrace.plans.events import EVENTS, LAB_EVENTS, REPORT_EVENTS, SOURCES, wide_rows
from staytrace.plans.timeline import restrict_to_events

FREQUENCY_COLUMNS = ("event", "number_of_cases", "total_count", "percent")


def event_frequency(timeline: DataFrame, events: Iterable[str] | None = REPORT_EVENTS) -> DataFrame:
    """Count and percentage share of each event kind, largest first.

    Only the listed kinds are counted and enter the total (all kinds when
    ``events`` is None).  ``number_of_cases`` counts timeline rows, not stays.
    """
    counts = (restrict_to_events(timeline, events).groupBy("event")
              .agg(F.count(F.lit(1)).cast("long").alias("number_of_cases")))
    return sort_by_count(share_of_total(counts)).select(*FREQUENCY_COLUMNS)


def daily_event_counts(timeline: DataFrame) -> DataFrame:
    """Events per stay, day since ICU entry (0..3) and kind."""
    day = F.floor(F.col("data_diff_adm_event") / 1440).cast("long")
    return timeline.groupBy("stay_id", day.alias("day"), "event").agg(
        F.count(F.lit(1)).cast("long").alias("events"))


def hourly_event_counts(timeline: DataFrame) -> DataFrame:
    """Events and distinct stays per kind and hour since ICU entry (0..72)."""
    hour = F.floor(F.col("data_diff_adm_event") / 60).cast("long")
    return timeline.groupBy("event", hour.alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("stay_id").cast("long").alias("stays"))


def timeline_event_density(timeline: DataFrame, burst_factor: float = 4.0) -> DataFrame:
    """How densely each kind is charted: events per active stay-hour.

    A stay-hour is one hour since entry (``floor(offset / 60)``) of one stay
    holding at least one event of the kind.  Per kind: active stay-hours,
    events, mean and largest count per active stay-hour, and the *burst*
    stay-hours whose count exceeds ``burst_factor`` times that mean.  Bursts
    (repeated entries, device feeds) would dominate per-hour features, so they
    are worth seeing before modelling.

    Counts per (stay, hour, kind) aggregate partially before the shuffle, so a
    stay holding a large share of rows is combined map-side.  The per-kind
    means joined back hold one row per event kind (fourteen at most), which is
    what makes broadcasting them safe.
    """
    hour = F.floor(F.col("data_diff_adm_event") / 60).cast("long")
    cells = timeline.groupBy("stay_id", hour.alias("hour"), "event").agg(F.count(F.lit(1)).alias("n"))
    per_kind = (cells.groupBy("event")
                .agg(F.count(F.lit(1)).cast("long").alias("stay_hours"),
                     F.sum("n").cast("long").alias("events"),
                     F.max("n").cast("long").alias("max_per_stay_hour"))
                .withColumn("mean_per_stay_hour", F.col("events") / F.col("stay_hours")))
    means = F.broadcast(per_kind.select("event", "mean_per_stay_hour"))
    bursts = (cells.join(means, "event")
              .where(F.col("n") > F.lit(burst_factor) * F.col("mean_per_stay_hour"))
              .groupBy("event").agg(F.count(F.lit(1)).cast("long").alias("burst_stay_hours")))
    return (per_kind.join(bursts, "event", "left").fillna(0, ["burst_stay_hours"])
            .select("event", "stay_hours", "events", "mean_per_stay_hour", "max_per_stay_hour",
                    "burst_stay_hours"))


def event_coverage(cohort: DataFrame, timeline: DataFrame, hours: Sequence[int] = (24, 48, 72)) -> DataFrame:
    """How many cohort stays have at least one event of each kind by each
    horizon, and what share of the cohort that is.

    A stay is covered by ``h`` hours when its first event of the kind has
    ``charttime <= intime + h hours``.  Shares are percentages of all cohort
    stays, those without any event included, rounded to two decimals.  This is
    the missingness to expect of a per-kind feature taken at that horizon.

    First times come from a partial aggregate per (stay, kind); the cohort
    size is a single count attached to the per-kind rows (one per kind) by a
    window over that small frame.
    """
    firsts = timeline.groupBy("stay_id", "intime", "event").agg(F.min("charttime").alias("_first"))
    covered = {h: F.sum(F.when(F.col("_first") <= add_hours("intime", h), 1).otherwise(0)).cast("long")
               for h in hours}
    per_kind = (firsts.groupBy("event").agg(*[c.alias(f"stays_{h}h") for h, c in covered.items()])
                .withColumn("_cohort", F.lit(None).cast("long")))
    size = cohort.agg(F.count_distinct("stay_id").cast("long").alias("_cohort"))
    rows = per_kind.unionByName(size, allowMissingColumns=True)
    with_size = rows.withColumn("cohort_stays", F.max("_cohort").over(Window.partitionBy()))
    shares = [F.round(F.try_divide(F.col(f"stays_{h}h") * F.lit(100.0), F.col("cohort_stays").cast("double")), 2)
              .alias(f"share_{h}h") for h in hours]
    return (with_size.where(F.col("event").isNotNull())
            .select("event", "cohort_stays", *[f"stays_{h}h" for h in hours], *shares))


def stay_event_summary(timeline: DataFrame) -> DataFrame:
    """Per stay: event count, distinct kinds, first and last times and offsets."""
    return timeline.groupBy("stay_id").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("event").cast("long").alias("event_types"),
        F.min("charttime").alias("first_charttime"),
        F.max("charttime").alias("last_charttime"),
        F.min("data_diff_adm_event").cast("long").alias("first_offset"),
        F.max("data_diff_adm_event").cast("long").alias("last_offset"))


def event_value_stats(timeline: DataFrame) -> DataFrame:
    """Per kind: rows, stays, min, max, mean and sample standard deviation.

    NaN ranks above every number, so it is the maximum when present and makes
    mean and deviation NaN; the deviation of a single value is NULL.
    """
    v = F.col("event_value")
    return timeline.groupBy("event").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_distinct("stay_id").cast("long").alias("n_stays"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"), F.stddev_samp(v).alias("stddev_value"))


def worst_sofa(timeline: DataFrame) -> DataFrame:
    """Highest organ-failure score per stay, when it was first reached, and the
    number of scores.  One aggregate: the minimum of (-score, time) is the
    highest score at its earliest time."""
    sofa = timeline.where(F.col("event") == "sofa")
    worst = F.min(F.struct((-F.col("event_value")).alias("neg"), F.col("charttime").alias("t")))
    return sofa.groupBy("stay_id").agg(worst.alias("w"), F.count(F.lit(1)).cast("long").alias("sofa_points")).select(
        "stay_id", (-F.col("w.neg")).alias("max_sofa"), F.col("w.t").alias("first_max_time"), "sofa_points")


def baseline_values(timeline: DataFrame) -> DataFrame:
    """First and last value of each kind per stay.

    The first value is taken at the earliest time (the smallest value on a
    tie), the last at the latest time (the largest on a tie): the minimum and
    maximum of ``(charttime, event_value)``.
    """
    pair = F.struct(F.col("charttime").alias("t"), F.col("event_value").alias("v"))
    return timeline.groupBy("stay_id", "event").agg(F.min(pair).alias("lo"), F.max(pair).alias("hi")).select(
        "stay_id", "event", F.col("lo.t").alias("first_charttime"), F.col("lo.v").alias("first_value"),
        F.col("hi.v").alias("last_value"))


def event_counts_by_stay(timeline: DataFrame, events: Sequence[str] = EVENTS) -> DataFrame:
    """One row per stay, one count column per event kind (0 when none).

    Conditional sums in one aggregate: no pivot discovery job, and the column
    set is fixed by ``events`` rather than by the data.
    """
    ev = F.col("event")
    return timeline.groupBy("stay_id").agg(*[
        F.sum(F.when(ev == F.lit(e), 1).otherwise(0)).cast("long").alias(e) for e in events])


def gap_stats_by_event(gaps: DataFrame) -> DataFrame:
    """Per kind of the later event: pairs, mean and largest gap, zero gaps."""
    d = F.col("datetime_diff")
    return gaps.groupBy("event").agg(
        F.count(F.lit(1)).cast("long").alias("pairs"), F.avg(d).alias("mean_gap"),
        F.max(d).cast("long").alias("max_gap"),
        F.sum(F.when(d == 0, 1).otherwise(0)).cast("long").alias("zero_gaps"))


def approx_event_value_quantiles(timeline: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each kind's non-NaN values.

    ``percentile_approx`` keeps a mergeable sketch per task, so the shuffle
    carries sketches, not values; the rank error is at most ``n / accuracy``.
    """
    v = F.col("event_value")
    q = F.percentile_approx(v, [0.05, 0.5, 0.95], accuracy)
    return (timeline.where(~F.isnan(v)).groupBy("event")
            .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
            .select("event", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))


def approx_gap_quantiles(gaps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of gaps per kind of the later event."""
    q = F.percentile_approx(F.col("datetime_diff"), [0.5, 0.9], accuracy)
    return (gaps.groupBy("event").agg(F.count(F.lit(1)).cast("long").alias("pairs"), q.alias("q"))
            .select("event", "pairs", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90")))


def stays_without_events(cohort: DataFrame, timeline: DataFrame) -> DataFrame:
    """Cohort stays with no timeline row."""
    return cohort.join(timeline.select("stay_id").distinct(), "stay_id", "left_anti")


def cohort_by_careunit(cohort: DataFrame, stays: DataFrame, timeline: DataFrame) -> DataFrame:
    """Cohort size, timeline rows and share of cohort stays per first care unit.

    Timeline rows are counted per stay first, so the join carries one row per
    stay rather than one per event.
    """
    per_stay = timeline.groupBy("stay_id").agg(F.count(F.lit(1)).alias("_rows"))
    units = (cohort.select("stay_id").join(stays.select("stay_id", "first_careunit"), "stay_id")
             .join(per_stay, "stay_id", "left"))
    by_unit = units.groupBy("first_careunit").agg(
        F.count(F.lit(1)).cast("long").alias("stays"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("timeline_events"))
    shared = share_of_total(by_unit, count="stays", total="_all", percent="_pct")
    return shared.select("first_careunit", "stays", "timeline_events",
                         F.try_divide(F.col("stays").cast("double"), F.col("_all").cast("double")).alias("share_of_stays"))


def vasopressor_exposure(cohort: DataFrame, doses: DataFrame, hours: int = 72) -> DataFrame:
    """Per cohort stay with a dose in its window: segments, distinct doses,
    largest dose and first start."""
    rows = (doses.select("stay_id", "starttime", "norepinephrine_equivalent_dose")
            .where(F.col("norepinephrine_equivalent_dose").isNotNull() & F.col("stay_id").isNotNull()))
    joined = join_after_anchor(cohort.select("stay_id", "intime"), rows, "stay_id", "starttime", hours)
    d = F.col("norepinephrine_equivalent_dose")
    return joined.groupBy("stay_id").agg(
        F.count(F.lit(1)).cast("long").alias("segments"), F.count_distinct(d).cast("long").alias("distinct_doses"),
        F.max(d).alias("max_dose"), F.min("starttime").alias("first_start"))


def computed_mbp_share(cohort: DataFrame, vitalsign: DataFrame, hours: int = 72) -> DataFrame:
    """How many mean-pressure events are computed rather than recorded (one row)."""
    rows = vitalsign.select("stay_id", "charttime", F.col("mbp").isNotNull().alias("recorded"),
                            (F.col("sbp").isNotNull() & F.col("dbp").isNotNull()).alias("computable"))
    rows = rows.where(F.col("stay_id").isNotNull() & (F.col("recorded") | F.col("computable")))
    joined = join_after_anchor(cohort.select("stay_id", "intime"), rows, "stay_id", "charttime", hours)
    return joined.agg(
        F.count(F.lit(1)).cast("long").alias("mbp_events"),
        F.sum(F.when(F.col("recorded"), 1).otherwise(0)).cast("long").alias("recorded"),
        F.sum(F.when(F.col("recorded"), 0).otherwise(1)).cast("long").alias("computed"),
    ).select("mbp_events", F.coalesce("recorded", F.lit(0)).cast("long").alias("recorded"),
             F.coalesce("computed", F.lit(0)).cast("long").alias("computed"),
             F.try_divide(F.col("computed").cast("double"), F.col("mbp_events").cast("double")).alias("computed_share"))


def shared_lab_events(cohort: DataFrame, timeline: DataFrame) -> DataFrame:
    """Laboratory results counted for two or more cohort stays of one admission."""
    labs = restrict_to_events(timeline, LAB_EVENTS).join(cohort.select("stay_id", "hadm_id"), "stay_id")
    return (labs.groupBy("hadm_id", "event", "charttime", "event_value")
            .agg(F.count_distinct("stay_id").cast("long").alias("stays"), F.count(F.lit(1)).cast("long").alias("rows"))
            .where(F.col("stays") >= 2))


def lab_event_log(tables) -> DataFrame:
    """Every laboratory value of every admission as one long event log.

    No cohort and no window: ``subject_id, hadm_id, charttime, event,
    event_value`` for each source row and non-NULL measure.
    """
    frames = []
    for spec in SOURCES:
        if spec.key != "hadm_id":
            continue
        src = tables[spec.table].select("subject_id", "hadm_id", "charttime",
                                        *[m.value().alias(m.event) for m in spec.measures])
        frames.append(src.unpivot(["subject_id", "hadm_id", "charttime"], list(spec.events()), "event", "event_value")
                      .where(F.col("event_value").isNotNull()))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def approx_distinct_stays_per_event(tables, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct stays having each event kind, over the
    whole tables (no cohort, no window).

    Laboratory rows reach stays through the admission; other rows must name a
    known stay.  Each kind keeps a HyperLogLog++ sketch per task
    (``approx_count_distinct``), so no list of stays is ever shuffled.
    """
    stays = tables["icustays"].select("stay_id", "hadm_id")
    frames = []
    for spec in SOURCES:
        rows = wide_rows(tables[spec.table], spec)
        long = rows.unpivot([spec.key], list(spec.events()), "event", "event_value").where(
            F.col("event_value").isNotNull()).select(spec.key, "event")
        if spec.key == "hadm_id":
            # Only which keys have a kind matters, so labs shrink to distinct
            # (admission, kind) pairs (aggregated map-side) before they fan out
            # to the stays of each admission.
            long = (long.distinct().join(stays.where(F.col("hadm_id").isNotNull()), "hadm_id")
                    .select("stay_id", "event"))
        else:
            long = long.distinct().join(stays.select("stay_id"), "stay_id", "left_semi")
        frames.append(long.select("stay_id", "event"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("event").agg(F.approx_count_distinct("stay_id", rsd).cast("long").alias("stays"))


# What the reports return, as DuckDB SQL over the input tables and views of what they are
# computed from: ``timeline``, its consecutive ``gaps``, and the cohort as ``cohort_all``.

def frequency_sql(events: Sequence[str] | None) -> str:
    """Reference SQL of :func:`event_frequency` over the listed kinds."""
    where = "" if events is None else "WHERE event IN (" + ", ".join(f"'{e}'" for e in events) + ")"
    return f"""
WITH counts AS (SELECT event, count(*) AS number_of_cases FROM timeline {where} GROUP BY event)
SELECT event, number_of_cases, CAST(sum(number_of_cases) OVER () AS BIGINT) AS total_count,
       round(100.0 * CAST(number_of_cases AS DOUBLE) / CAST(sum(number_of_cases) OVER () AS DOUBLE), 2) AS percent
FROM counts ORDER BY number_of_cases DESC, event"""


EVENT_FREQUENCY_REPORT_SQL = frequency_sql(REPORT_EVENTS)
EVENT_FREQUENCY_ALL_TYPES_SQL = frequency_sql(None)
EVENT_SUBSET_FREQUENCY_SQL = frequency_sql(("mbp", "ph"))

DAILY_EVENT_COUNTS_SQL = """
SELECT stay_id, CAST(floor(data_diff_adm_event / 1440) AS BIGINT) AS day, event, count(*) AS events
FROM timeline GROUP BY ALL"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT event, CAST(floor(data_diff_adm_event / 60) AS BIGINT) AS hour, count(*) AS events,
       count(DISTINCT stay_id) AS stays
FROM timeline GROUP BY ALL"""

TIMELINE_EVENT_DENSITY_SQL = """
WITH cells AS (SELECT stay_id, CAST(floor(data_diff_adm_event / 60) AS BIGINT) AS hour, event, count(*) AS n
            FROM timeline GROUP BY ALL),
kinds AS (SELECT event, count(*) AS stay_hours, sum(n) AS events, max(n) AS max_per_stay_hour,
                 sum(n) / count(*) AS mean_per_stay_hour FROM cells GROUP BY event)
SELECT k.event, k.stay_hours, k.events, k.mean_per_stay_hour, k.max_per_stay_hour,
       (SELECT count(*) FROM cells c WHERE c.event = k.event AND c.n > 4.0 * k.mean_per_stay_hour)
         AS burst_stay_hours
FROM kinds k"""

EVENT_COVERAGE_SQL = """
WITH firsts AS (SELECT stay_id, intime, event, min(charttime) AS first_time FROM timeline GROUP BY ALL),
size AS (SELECT count(DISTINCT stay_id) AS cohort_stays FROM cohort_all)
SELECT event, size.cohort_stays,
       sum(CASE WHEN first_time <= intime + INTERVAL 24 HOUR THEN 1 ELSE 0 END) AS stays_24h,
       sum(CASE WHEN first_time <= intime + INTERVAL 48 HOUR THEN 1 ELSE 0 END) AS stays_48h,
       sum(CASE WHEN first_time <= intime + INTERVAL 72 HOUR THEN 1 ELSE 0 END) AS stays_72h,
       round(100.0 * sum(CASE WHEN first_time <= intime + INTERVAL 24 HOUR THEN 1 ELSE 0 END) / size.cohort_stays, 2)
         AS share_24h,
       round(100.0 * sum(CASE WHEN first_time <= intime + INTERVAL 48 HOUR THEN 1 ELSE 0 END) / size.cohort_stays, 2)
         AS share_48h,
       round(100.0 * sum(CASE WHEN first_time <= intime + INTERVAL 72 HOUR THEN 1 ELSE 0 END) / size.cohort_stays, 2)
         AS share_72h
FROM firsts, size GROUP BY event, size.cohort_stays"""

STAY_EVENT_SUMMARY_SQL = """
SELECT stay_id, count(*) AS events, count(DISTINCT event) AS event_types, min(charttime) AS first_charttime,
       max(charttime) AS last_charttime, min(data_diff_adm_event) AS first_offset, max(data_diff_adm_event) AS last_offset
FROM timeline GROUP BY stay_id"""

EVENT_VALUE_STATS_SQL = """
SELECT event, count(*) AS n, count(DISTINCT stay_id) AS n_stays, min(event_value) AS min_value,
       max(event_value) AS max_value, avg(event_value) AS mean_value, stddev_samp(event_value) AS stddev_value
FROM timeline GROUP BY event"""

WORST_SOFA_72H_SQL = """
WITH s AS (SELECT *, max(event_value) OVER (PARTITION BY stay_id) AS mx FROM timeline WHERE event = 'sofa')
SELECT stay_id, max(mx) AS max_sofa, min(charttime) FILTER (WHERE event_value = mx) AS first_max_time,
       count(*) AS sofa_points
FROM s GROUP BY stay_id"""

BASELINE_VALUES_SQL = """
WITH b AS (SELECT *, min(charttime) OVER w AS t0, max(charttime) OVER w AS t1 FROM timeline
        WINDOW w AS (PARTITION BY stay_id, event))
SELECT stay_id, event, min(t0) AS first_charttime, min(event_value) FILTER (WHERE charttime = t0) AS first_value,
       max(event_value) FILTER (WHERE charttime = t1) AS last_value
FROM b GROUP BY stay_id, event"""

EVENT_COUNTS_BY_STAY_SQL = (
    "SELECT stay_id, " + ", ".join(f"count(*) FILTER (WHERE event = '{e}') AS {e}" for e in EVENTS)
    + " FROM timeline GROUP BY stay_id")


GAP_STATS_BY_EVENT_SQL = """
SELECT event, count(*) AS pairs, avg(datetime_diff) AS mean_gap, max(datetime_diff) AS max_gap,
       count(*) FILTER (WHERE datetime_diff = 0) AS zero_gaps
FROM gaps GROUP BY event"""

STAYS_WITHOUT_EVENTS_SQL = """
WITH cohort AS (SELECT DISTINCT stay_id, intime FROM timeline)
SELECT c.stay_id, c.hadm_id, c.intime FROM cohort_all c
WHERE c.stay_id NOT IN (SELECT stay_id FROM cohort)"""

COHORT_BY_CAREUNIT_SQL = """
WITH per_stay AS (SELECT stay_id, count(*) AS n FROM timeline GROUP BY stay_id),
units AS (SELECT i.first_careunit, count(*) AS stays, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS timeline_events
          FROM cohort_all c JOIN icustays i ON i.stay_id = c.stay_id LEFT JOIN per_stay p ON p.stay_id = c.stay_id
          GROUP BY i.first_careunit)
SELECT first_careunit, stays, timeline_events, stays / sum(stays) OVER () AS share_of_stays FROM units"""

SHARED_LAB_EVENTS_SQL = """
SELECT c.hadm_id, t.event, t.charttime, t.event_value, count(DISTINCT t.stay_id) AS stays, count(*) AS rows
FROM timeline t JOIN cohort_all c ON c.stay_id = t.stay_id
WHERE t.event IN (""" + ", ".join(f"'{e}'" for e in LAB_EVENTS) + """)
GROUP BY ALL HAVING count(DISTINCT t.stay_id) >= 2"""


VASOPRESSOR_EXPOSURE_72H_SQL = """
SELECT c.stay_id, count(*) AS segments, count(DISTINCT d.norepinephrine_equivalent_dose) AS distinct_doses,
       max(d.norepinephrine_equivalent_dose) AS max_dose, min(d.starttime) AS first_start
FROM cohort_all c JOIN norepinephrine_equivalent_dose d ON d.stay_id = c.stay_id
  AND d.starttime >= c.intime AND d.starttime <= c.intime + INTERVAL 72 HOUR
WHERE d.norepinephrine_equivalent_dose IS NOT NULL
GROUP BY c.stay_id"""

COMPUTED_MBP_SHARE_SQL = """
WITH v AS (SELECT v.mbp FROM cohort_all c JOIN vitalsign v ON v.stay_id = c.stay_id
          AND v.charttime >= c.intime AND v.charttime <= c.intime + INTERVAL 72 HOUR
        WHERE v.mbp IS NOT NULL OR (v.sbp IS NOT NULL AND v.dbp IS NOT NULL))
SELECT count(*) AS mbp_events, count(mbp) AS recorded, count(*) - count(mbp) AS computed,
       CASE WHEN count(*) > 0 THEN (count(*) - count(mbp)) / count(*) END AS computed_share
FROM v"""

LAB_EVENT_LOG_SQL = " UNION ALL ".join(
    f"SELECT subject_id, hadm_id, charttime, '{e}' AS event, {e} AS event_value FROM {s.table} WHERE {e} IS NOT NULL"
    for s in SOURCES if s.key == "hadm_id" for e in s.events())
