"""Deaths in the ICU and in hospital, and survival after the first prophylactic dose.

Outcomes come from the admission of a stay.  An admission that is missing from the
admissions table has an unknown outcome, which is not the same as survival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staytrace.functions.time import minutes_between


def outcome_labels(cohort: DataFrame, stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Per cohort stay: ``died_in_icu, died_in_hospital, minutes_to_death``.

    A stay died in hospital if the admission's death is at or after its entry, and in the ICU if
    that death is also no later than its exit.  Without an exit time a death in hospital leaves
    the ICU label NULL; without an admission row both labels are NULL.  Each stay is judged by
    its own times, so an earlier stay of a fatal admission died in hospital but not in the ICU.
    """
    ends = stays.select("stay_id", "outtime")
    deaths = admissions.select("hadm_id", "deathtime", F.lit(True).alias("_known"))
    rows = cohort.join(ends, "stay_id").join(deaths, "hadm_id", "left")
    in_hospital = F.coalesce(F.col("deathtime") >= F.col("intime"), F.lit(False))
    in_icu = F.when(in_hospital, F.col("deathtime") <= F.col("outtime")).otherwise(F.lit(False))
    return rows.select(
        "stay_id",
        F.when(F.col("_known"), in_icu).alias("died_in_icu"),
        F.when(F.col("_known"), in_hospital).alias("died_in_hospital"),
        F.when(in_hospital, minutes_between("intime", "deathtime")).alias("minutes_to_death"))


def _full_days(start: Column, end: Column) -> Column:
    """Full 24-hour periods from ``start`` to a later ``end``."""
    return (end - start).cast("interval day").cast("long")


def survival_curves(times: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier estimates from one row per subject: its group, ``day`` and whether it ``died``.

    One row per group and day on which a subject ends, by death or censoring:
    ``at_risk, deaths, censored, survival``.  Subjects are counted per day before any window, so
    a window holds at most one row per day of follow-up.
    """
    daily = times.groupBy(group, "day").agg(F.count_if("died").alias("deaths"), F.count_if(~F.col("died")).alias("censored"))
    by_day = Window.partitionBy(group).orderBy("day")
    onward = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = daily.withColumn("at_risk", F.sum(F.col("deaths") + F.col("censored")).over(onward))
    return at_risk.select(group, "day", "at_risk", "deaths", "censored",
                          F.product(1 - F.col("deaths") / F.col("at_risk")).over(by_day).alias("survival"))


def survival_by_drug(first_doses: DataFrame, stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """In-hospital survival curves from the first prophylactic dose, per drug.

    A stay ends at death or, censored, at discharge.  Stays without an admission row or an end,
    or ending before their dose, are left out.
    """
    ends = admissions.select("hadm_id", F.coalesce("deathtime", "dischtime").alias("end"),
                             F.col("deathtime").isNotNull().alias("died"))
    times = (first_doses.join(stays.select("stay_id", "hadm_id"), "stay_id").join(ends, "hadm_id")
             .where(F.col("end") >= F.col("first_dose_time")))
    return survival_curves(times.withColumn("day", _full_days(F.col("first_dose_time"), F.col("end"))), "drug")


# What :func:`outcome_labels` returns, as DuckDB SQL; ``cohort`` is a view of the cohort.
OUTCOME_LABELS_SQL = """
SELECT c.stay_id,
       CASE WHEN a.hadm_id IS NULL THEN NULL WHEN a.deathtime IS NULL OR a.deathtime < c.intime THEN false
            WHEN i.outtime IS NULL THEN NULL ELSE a.deathtime <= i.outtime END AS died_in_icu,
       CASE WHEN a.hadm_id IS NOT NULL THEN a.deathtime IS NOT NULL AND a.deathtime >= c.intime END AS died_in_hospital,
       CASE WHEN a.deathtime >= c.intime THEN date_diff('minute', c.intime, a.deathtime) END AS minutes_to_death
FROM cohort c JOIN icustays i USING (stay_id) LEFT JOIN admissions a ON a.hadm_id = c.hadm_id
"""

# What :func:`survival_by_drug` returns; ``doses`` is a view of the first prophylactic doses.
SURVIVAL_BY_DRUG_SQL = """
WITH t AS (
  SELECT d.drug, a.deathtime IS NOT NULL AS died,
         epoch_us(coalesce(a.deathtime, a.dischtime) - d.first_dose_time) // 86400000000 AS day
  FROM doses d JOIN icustays i USING (stay_id) JOIN admissions a ON a.hadm_id = i.hadm_id
  WHERE coalesce(a.deathtime, a.dischtime) >= d.first_dose_time),
n AS (
  SELECT drug, day, (SELECT count(*) FROM t u WHERE u.drug = t.drug AND u.day >= t.day) AS at_risk,
         count(*) FILTER (died) AS deaths, count(*) FILTER (NOT died) AS censored
  FROM t GROUP BY drug, day)
SELECT *, (SELECT product(1 - m.deaths / m.at_risk) FROM n m WHERE m.drug = n.drug AND m.day <= n.day) AS survival
FROM n
"""
