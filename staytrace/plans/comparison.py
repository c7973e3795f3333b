"""Comparing stays given enoxaparin with stays given heparin.

Stays weren't assigned a drug at random, so how they differed before their first dose says
whether their outcomes can be compared at all.  Matching stays that were about as likely to get
enoxaparin makes the two groups more alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.operators.asof import latest_before
from staytrace.operators.intervals import join_after_anchor
from staytrace.operators.matching import match_nearest
from staytrace.plans.evaluation import fit_and_score
from staytrace.plans.events import EVENTS
from staytrace.sources.sinks import materialize

DRUGS = ("enoxaparin", "heparin")
#: First doses lie within so many hours of ICU entry, so no timeline row before one is older.
DOSE_HOURS = 24


def baselines(first_doses: DataFrame, timeline: DataFrame, hours: int = DOSE_HOURS) -> DataFrame:
    """The latest value of each kind at or before a stay's first dose: ``stay_id, event, event_value``.

    NaN is no value.  Kinds without a value before the dose have no row.
    """
    readings = timeline.where(~F.isnan("event_value"))
    doses = first_doses.select("stay_id", "first_dose_time")
    return latest_before(doses, readings, "stay_id", "charttime", "event_value", "first_dose_time", hours, by=["event"]
                         ).select("stay_id", "event", "event_value")


#: Kinds that say how slowly the blood clots.
CLOTTING = ("inr", "pt", "ptt")


def change_after_dose(first_doses: DataFrame, timeline: DataFrame, events: Sequence[str] = CLOTTING,
                      hours: int = DOSE_HOURS) -> DataFrame:
    """Each kind's latest value up to a stay's first dose, and its highest in the ``hours`` after.

    Returns ``stay_id, drug, event, value_before, highest_after, change``, one row per stay and
    kind with a value on either side; what is missing is NULL, and so is the change then.  A
    value timed at the dose comes before it.  NaN is no value.
    """
    readings = timeline.where(F.col("event").isin(*events) & ~F.isnan("event_value"))
    before = baselines(first_doses, readings).withColumnRenamed("event_value", "value_before")
    after = (join_after_anchor(first_doses.select("stay_id", "first_dose_time"), readings.select("stay_id", "charttime", "event", "event_value"),
                               "stay_id", "charttime", hours, anchor_time="first_dose_time")
             .where("charttime > first_dose_time").groupBy("stay_id", "event").agg(F.max("event_value").alias("highest_after")))
    return (before.join(after, ["stay_id", "event"], "full").join(first_doses.select("stay_id", "drug"), "stay_id")
            .select("stay_id", "drug", "event", "value_before", "highest_after", (F.col("highest_after") - F.col("value_before")).alias("change")))


def balance(groups: DataFrame, values: DataFrame, events: Sequence[str] = EVENTS) -> DataFrame:
    """How alike two drugs' stays are in each kind of baseline.

    ``groups`` has ``stay_id, drug``; ``values`` is from :func:`baselines`.  One row per kind:
    each drug's stays with a baseline, their mean and sample standard deviation, and the
    difference of the means in units of the pooled deviation.  That is NULL where a deviation
    is, and where neither drug has two different values.
    """
    joined = values.join(groups.select("stay_id", "drug"), "stay_id")

    def of(drug: str, aggregate):
        return aggregate(F.when(F.col("drug") == drug, F.col("event_value")))

    measures = {"stays": F.count, "mean": F.avg, "sd": F.stddev_samp, "min": F.min, "max": F.max}
    found = joined.groupBy("event").agg(*[
        of(drug, aggregate).alias(f"{drug}_{name}") for name, aggregate in measures.items() for drug in DRUGS])
    kinds = values.sparkSession.createDataFrame([(e,) for e in events], "event string")
    varied = (F.col("enoxaparin_min") < F.col("enoxaparin_max")) | (F.col("heparin_min") < F.col("heparin_max"))
    pooled = F.sqrt((F.col("enoxaparin_sd") ** 2 + F.col("heparin_sd") ** 2) / 2)
    return kinds.join(found, "event", "left").fillna(0, [f"{d}_stays" for d in DRUGS]).select(
        "event", *[f"{drug}_{name}" for name in ("stays", "mean", "sd") for drug in DRUGS],
        F.when(varied, (F.col("enoxaparin_mean") - F.col("heparin_mean")) / pooled).alias("std_difference"))


#: Scores are log-odds within these ends on a grid, which bounds how many can differ.  Its steps
#: are a power of two, so distances between scores have no rounding.
SCORE_STEPS = 1 << 13
SCORE_LIMIT = 16.0


def propensity(groups: DataFrame, values: DataFrame, events: Sequence[str] = EVENTS) -> DataFrame:
    """Add ``score``, the estimated log-odds of getting enoxaparin, from a stay's baselines alone.

    A missing baseline counts as the mean, and that it is missing counts too.  The score is NULL
    if either drug has no stay.
    """
    wide = values.groupBy("stay_id").agg(*[F.max(F.when(F.col("event") == e, F.col("event_value"))).alias(e) for e in events])
    rows = groups.join(wide, "stay_id", "left").withColumns({f"no_{e}": F.col(e).isNull().cast("double") for e in events})
    rows = materialize(rows.withColumn("_enoxaparin", F.col("drug") == DRUGS[0]))
    scored = fit_and_score(rows, [*events, *[f"no_{e}" for e in events]], "_enoxaparin", F.lit(True), balanced=False)
    if scored is None:
        return groups.withColumn("score", F.lit(None).cast("double"))
    limited = F.greatest(F.lit(-SCORE_LIMIT), F.least(F.lit(SCORE_LIMIT), "log_odds"))
    return scored.select(*groups.columns, (F.round(limited * SCORE_STEPS) / SCORE_STEPS).alias("score"))


def comparable_stays(first_doses: DataFrame, labels: DataFrame, stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """``stay_id, drug, died_in_hospital`` of stays with a known outcome that lies after their first dose."""
    deaths = stays.select("stay_id", "hadm_id").join(admissions.select("hadm_id", "deathtime"), "hadm_id").select("stay_id", "deathtime")
    return (first_doses.join(labels.where(F.col("died_in_hospital").isNotNull()), "stay_id").join(deaths, "stay_id")
            .where(F.col("deathtime").isNull() | (F.col("deathtime") >= F.col("first_dose_time")))
            .select("stay_id", "drug", "died_in_hospital"))


def matched_pairs(scored: DataFrame, caliper_deviations: float = 0.2) -> DataFrame:
    """Add ``partner_stay_id``: the stay of the other drug with the closest score, each used once.

    Partners' scores differ by at most ``caliper_deviations`` standard deviations of the score.
    """
    whole = scored.where(F.col("score").isNotNull()).select(
        "stay_id", (F.col("drug") == DRUGS[0]).alias("first"), F.round(F.col("score") * SCORE_STEPS).cast("long").alias("level"))
    deviation = scored.agg(F.stddev_samp("score")).first()[0] or 0.0
    # The margin keeps a distance equal to the caliper within it after division.
    pairs = materialize(match_nearest(whole, "stay_id", "first", "level", caliper_deviations * deviation * SCORE_STEPS * (1 - 1e-9)))
    partners = pairs.select(F.col("one").alias("stay_id"), F.col("two").alias("partner_stay_id")).union(pairs.select("two", "one"))
    return scored.join(partners, "stay_id", "left")


def balance_after_matching(matched: DataFrame, values: DataFrame) -> DataFrame:
    """Each baseline's standardised difference among all stays and among matched ones."""
    before = balance(matched, values).select("event", F.col("std_difference").alias("before"))
    after = balance(matched.where(F.col("partner_stay_id").isNotNull()), values).select("event", F.col("std_difference").alias("after"))
    return before.join(after, "event")


def deaths_among_matched(matched: DataFrame) -> DataFrame:
    """Per drug: matched stays, deaths in hospital and their share."""
    return (matched.where(F.col("partner_stay_id").isNotNull()).groupBy("drug")
            .agg(F.count(F.lit(1)).alias("stays"), F.count_if("died_in_hospital").alias("deaths"))
            .withColumn("share", F.col("deaths") / F.col("stays")))


# What :func:`balance` returns for all first doses, as DuckDB SQL over views ``doses`` and ``timeline``.
BALANCE_BY_DRUG_SQL = """
WITH b AS (
  SELECT d.drug, t.event, max_by(t.event_value, (t.charttime, t.event_value)) AS v
  FROM timeline t JOIN doses d ON d.stay_id = t.stay_id AND t.charttime <= d.first_dose_time
  WHERE NOT isnan(t.event_value) GROUP BY d.stay_id, d.drug, t.event),
s AS (
  SELECT event, count(*) FILTER (drug = 'enoxaparin') AS enoxaparin_stays, count(*) FILTER (drug = 'heparin') AS heparin_stays,
         avg(v) FILTER (drug = 'enoxaparin') AS enoxaparin_mean, avg(v) FILTER (drug = 'heparin') AS heparin_mean,
         stddev_samp(v) FILTER (drug = 'enoxaparin') AS enoxaparin_sd, stddev_samp(v) FILTER (drug = 'heparin') AS heparin_sd
  FROM b GROUP BY event)
SELECT *, (enoxaparin_mean - heparin_mean) / nullif(sqrt((enoxaparin_sd ** 2 + heparin_sd ** 2) / 2), 0) AS std_difference
FROM s
"""
