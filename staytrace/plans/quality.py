"""Data-quality checks on the raw inputs: validation, quarantines and reports.

Checks run as ordinary aggregates and joins over whole tables.  Rows that
fail a check are returned (or written) with a reason; nothing is sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staytrace.functions.time import minutes_between
from staytrace.operators.reshape import join_present


class DataQualityError(RuntimeError):
    """An input breaks a rule the jobs rely on."""


def _first_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check that holds (NULL checks count as false)."""
    expr = None
    for name, cond in reversed(checks):
        hit = F.coalesce(cond, F.lit(False))
        expr = F.when(hit, F.lit(name)) if expr is None else F.when(hit, F.lit(name)).otherwise(expr)
    return expr


def stay_checks(stays: DataFrame) -> DataFrame:
    """Stays with a ``reason`` column: NULL when fit to anchor windows, else the
    first failing rule (``null_stay_id``, ``null_intime``, ``null_hadm_id``,
    ``duplicate_stay_id``).  Every row of a repeated ``stay_id`` is rejected.

    Repeats are found with an aggregate (partial counts per task), and joined
    back on ``stay_id``: a key repeated many times never gathers in one task.
    """
    repeated = (stays.groupBy("stay_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("stay_id", F.lit(True).alias("_repeated")))
    flagged = stays.join(repeated, "stay_id", "left")
    reason = _first_reason([
        ("null_stay_id", F.col("stay_id").isNull()),
        ("null_intime", F.col("intime").isNull()),
        ("null_hadm_id", F.col("hadm_id").isNull()),
        ("duplicate_stay_id", F.col("_repeated").isNotNull()),
    ])
    return flagged.withColumn("reason", reason).select(*stays.columns, "reason")


def has_repeated_stays(checked: DataFrame) -> bool:
    """Whether any ``stay_id`` of :func:`stay_checks` is repeated, whatever reason its rows got."""
    counts = checked.where(F.col("stay_id").isNotNull()).groupBy("stay_id").agg(F.count(F.lit(1)).alias("_n"))
    return not counts.where(F.col("_n") > 1).isEmpty()


def valid_stays(checked: DataFrame) -> DataFrame:
    """Rows of :func:`stay_checks` that pass, with the input columns only."""
    return checked.where(F.col("reason").isNull()).drop("reason")


def rejected_stays(checked: DataFrame) -> DataFrame:
    """Rows of :func:`stay_checks` that fail, with their reason."""
    return checked.where(F.col("reason").isNotNull())


def require_unique_stays(stays: DataFrame) -> None:
    """Fail when ``stay_id`` is NULL or repeated; anchors must be unique.

    Runs one small aggregate job; stops at the first offending key.
    """
    bad = (stays.groupBy("stay_id").agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("stay_id").isNull() | (F.col("_n") > 1)).limit(1).collect())
    if bad:
        raise DataQualityError(f"icustays.stay_id must be unique and non-NULL; offending key: {bad[0]['stay_id']}")


def emar_unusable_rows(emar: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Medication records no cohort rule can use, with the first reason found:
    ``no_admission``, ``no_schedule``, ``no_medication``, ``no_order`` or
    ``missing_order`` (the order id names no pharmacy row)."""
    orders = pharmacy.select("pharmacy_id", F.lit(True).alias("_order_found"))
    joined = join_present(emar.select("emar_id", "hadm_id", "scheduletime", "medication", "pharmacy_id"),
                          orders, "pharmacy_id")
    reason = _first_reason([
        ("no_admission", F.col("hadm_id").isNull()),
        ("no_schedule", F.col("scheduletime").isNull()),
        ("no_medication", F.col("medication").isNull()),
        ("no_order", F.col("pharmacy_id").isNull()),
        ("missing_order", F.col("_order_found").isNull()),
    ])
    return joined.select("emar_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def late_emar_records(emar: DataFrame, minutes: int = 60) -> DataFrame:
    """Records stored more than ``minutes`` after they were charted."""
    late = F.col("storetime") > F.col("charttime") + F.expr(f"INTERVAL '{int(minutes)}' MINUTE")
    return emar.where(late).select(
        "emar_id", "hadm_id", "charttime", "storetime",
        minutes_between("charttime", "storetime").alias("delay_minutes"))


def duplicate_rows(df: DataFrame, source: str) -> DataFrame:
    """Row count, distinct rows and repeated rows of one table (one row).

    Rows are grouped on every column (NULLs equal, NaN equal to NaN); partial
    counts per task combine copies before the shuffle.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select(F.lit(source).alias("source"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


DUPLICATE_CHECKED = ("bg", "coagulation", "chemistry", "enzyme", "vitalsign", "norepinephrine_equivalent_dose", "sofa")


def duplicate_measurement_rows(tables, names: Sequence[str] = DUPLICATE_CHECKED) -> DataFrame:
    """:func:`duplicate_rows` for each measurement table."""
    out = None
    for name in names:
        part = duplicate_rows(tables[name], name)
        out = part if out is None else out.unionByName(part)
    return out


# Tables tied to stays through the admission, and tables tied to a stay.
ADMISSION_KEYED = ("bg", "coagulation", "chemistry", "enzyme", "emar")
STAY_KEYED = ("sofa", "vitalsign", "norepinephrine_equivalent_dose")


def orphan_rows(df: DataFrame, key: str, known: DataFrame, source: str) -> DataFrame:
    """Rows, orphans (NULL key or key not in ``known``) and NULL keys of one table.

    Rows are counted per key before the join, so a key with many rows joins as one.
    """
    keys = known.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    joined = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).join(keys, key, "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.sum(F.when(F.col("_known").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("orphans"),
        F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_key"),
    ).select(F.lit(source).alias("source"), "rows", F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"),
             F.coalesce("null_key", F.lit(0)).cast("long").alias("null_key"))


def orphan_measurements(tables) -> DataFrame:
    """:func:`orphan_rows` for every table that refers to a stay or admission."""
    stays = tables["icustays"]
    parts = [orphan_rows(tables[n], "hadm_id", stays, n) for n in ADMISSION_KEYED]
    parts += [orphan_rows(tables[n], "stay_id", stays, n) for n in STAY_KEYED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def implausible_vitals(vitalsign: DataFrame) -> DataFrame:
    """Vital-sign rows with impossible values and the first failing check:
    ``heart_rate`` outside [1, 300], ``spo2`` outside [0, 100], ``pressure``
    (negative systolic or diastolic) or ``mbp_nan``.  NULL never triggers."""
    hr, spo2, sbp, dbp, mbp = (F.col(c) for c in ("heart_rate", "spo2", "sbp", "dbp", "mbp"))
    reason = _first_reason([
        ("heart_rate", ~hr.between(1, 300)),
        ("spo2", ~spo2.between(0, 100)),
        ("pressure", (sbp < 0) | (dbp < 0)),
        ("mbp_nan", F.isnan(mbp)),
    ])
    return (vitalsign.select("stay_id", "charttime", "heart_rate", "spo2", "mbp", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# Reference SQL (DuckDB) of the quality checks.

VALIDATED_STAYS_SQL = """
SELECT * FROM icustays
WHERE stay_id IS NOT NULL AND intime IS NOT NULL AND hadm_id IS NOT NULL
  AND stay_id IN (SELECT stay_id FROM icustays GROUP BY stay_id HAVING count(*) = 1)
"""

EMAR_UNUSABLE_ROWS_SQL = """
SELECT e.emar_id,
       CASE WHEN e.hadm_id IS NULL THEN 'no_admission' WHEN e.scheduletime IS NULL THEN 'no_schedule'
            WHEN e.medication IS NULL THEN 'no_medication' WHEN e.pharmacy_id IS NULL THEN 'no_order'
            WHEN p.pharmacy_id IS NULL THEN 'missing_order' END AS reason
FROM emar e LEFT JOIN pharmacy p ON p.pharmacy_id = e.pharmacy_id
WHERE e.hadm_id IS NULL OR e.scheduletime IS NULL OR e.medication IS NULL OR e.pharmacy_id IS NULL
   OR p.pharmacy_id IS NULL
"""

LATE_EMAR_RECORDS_SQL = """
SELECT emar_id, hadm_id, charttime, storetime, date_diff('minute', charttime, storetime) AS delay_minutes
FROM emar WHERE storetime > charttime + INTERVAL 60 MINUTE
"""

DUPLICATE_MEASUREMENT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, (SELECT count(*) FROM {t}) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS distinct_rows, (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in DUPLICATE_CHECKED)

ORPHAN_MEASUREMENTS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS source, count(*) AS rows, "
     f"count(*) FILTER (WHERE hadm_id IS NULL OR hadm_id NOT IN (SELECT hadm_id FROM icustays WHERE hadm_id IS NOT NULL)) AS orphans, "
     f"count(*) FILTER (WHERE hadm_id IS NULL) AS null_key FROM {t}" for t in ADMISSION_KEYED]
    + [f"SELECT '{t}' AS source, count(*) AS rows, "
       f"count(*) FILTER (WHERE stay_id IS NULL OR stay_id NOT IN (SELECT stay_id FROM icustays WHERE stay_id IS NOT NULL)) AS orphans, "
       f"count(*) FILTER (WHERE stay_id IS NULL) AS null_key FROM {t}" for t in STAY_KEYED])

IMPLAUSIBLE_VITALS_SQL = """
SELECT stay_id, charttime, heart_rate, spo2, mbp,
       CASE WHEN heart_rate < 1 OR heart_rate > 300 THEN 'heart_rate'
            WHEN spo2 < 0 OR spo2 > 100 THEN 'spo2'
            WHEN sbp < 0 OR dbp < 0 THEN 'pressure'
            WHEN isnan(mbp) THEN 'mbp_nan' END AS reason
FROM vitalsign
WHERE heart_rate < 1 OR heart_rate > 300 OR spo2 < 0 OR spo2 > 100 OR sbp < 0 OR dbp < 0 OR isnan(mbp)
"""
