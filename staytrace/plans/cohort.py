"""Prophylaxis cohort: inclusion and exclusion rules timed from ICU entry.

A stay is *included* when its admission has an administered enoxaparin or
subcutaneous heparin record scheduled in the first 24 hours of the stay.  Two
drug exclusions then remove stays, and an optional INR rule can remove more.

The rules exist in two readings:

``as_written``
    What the original SQL computes.  Its warfarin predicate lacks
    parentheses, so *any* warfarin record of the admission excludes (status
    and time apply to coumadin only), and its heparin predicate excludes
    heparin given by any known route *other than* intravenous.  Its disabled
    INR rule, switched on, drops stays with an INR below 2.
``as_commented``
    What the comments describe: no warfarin or coumadin given in the 48 hours
    before entry, no intravenous heparin then, and (INR rule) drop stays with
    an INR of 2 or more.

All medication rules read the same records, so they are evaluated together:
one join of the relevant medication records to the stays of their admission,
then one aggregate that folds every rule into a boolean flag per stay.  The
cohort, the exclusion lists and the attrition counts are filters and sums
over those flags.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staytrace.functions.text import contains_ci, startswith_ci
from staytrace.functions.time import add_hours, minutes_between, subtract_hours
from staytrace.operators.intervals import join_after_anchor
from staytrace.operators.reshape import join_present

AS_WRITTEN = "as_written"
AS_COMMENTED = "as_commented"
READINGS = (AS_WRITTEN, AS_COMMENTED)


@dataclass(frozen=True)
class ProphylaxisRules:
    """Names, statuses, routes and windows of the cohort rules."""

    administered: str = "Administered"
    inclusion_hours: int = 24
    lookback_hours: int = 48
    inr_hours: int = 48
    inr_limit: float = 2.0
    # Drug names matched as substrings for inclusion.
    enoxaparin: str = "ENOXAPARIN"
    heparin: str = "HEPARIN"
    # Route that makes a heparin record prophylactic.
    subcutaneous: str = "SC"
    # Vitamin K antagonist names matched as prefixes for exclusion.
    warfarin: str = "WARFARIN"
    coumadin: str = "COUMADIN"
    # Routes counted as intravenous heparin.
    intravenous: tuple[str, ...] = ("IV", "IV BOLUS")


DEFAULT_RULES = ProphylaxisRules()

FLAG_COLUMNS = (
    "included",
    "warfarin_as_written",
    "warfarin_as_commented",
    "heparin_as_written",
    "heparin_as_commented",
)


def _check_reading(rules: str) -> str:
    if rules not in READINGS:
        raise ValueError(f"rules must be one of {READINGS}, got {rules!r}")
    return rules


def anchors(stays: DataFrame) -> DataFrame:
    """The stay columns the rules need: ``stay_id, hadm_id, intime``."""
    return stays.select("stay_id", "hadm_id", "intime")


def _relevant_medication(med: Column, r: ProphylaxisRules) -> Column:
    return (contains_ci(med, r.enoxaparin) | contains_ci(med, r.heparin)
            | startswith_ci(med, r.warfarin) | startswith_ci(med, r.coumadin))


def medication_pairs(stays: DataFrame, emar: DataFrame, pharmacy: DataFrame,
                     r: ProphylaxisRules = DEFAULT_RULES) -> DataFrame:
    """Every (stay, medication record) pair of the same admission that a rule can use.

    Records are cut to the drug names any rule mentions before the join; the
    pharmacy order is attached by a left join, so ``has_order`` tells whether
    the record's order exists.
    """
    records = (emar.select("hadm_id", "pharmacy_id", "scheduletime", "storetime", "medication", "event_txt")
               .where(F.col("hadm_id").isNotNull() & _relevant_medication(F.col("medication"), r)))
    orders = pharmacy.select("pharmacy_id", "route", F.lit(True).alias("has_order"))
    with_orders = join_present(records, orders, "pharmacy_id")
    return anchors(stays).join(with_orders, "hadm_id", "inner")


def prophylactic(r: ProphylaxisRules = DEFAULT_RULES) -> Column:
    """Whether a :func:`medication_pairs` row names a prophylactic drug and order,
    whatever became of the dose."""
    med = F.col("medication")
    return F.col("has_order").isNotNull() & (
        contains_ci(med, r.enoxaparin) | (contains_ci(med, r.heparin) & (F.col("route") == F.lit(r.subcutaneous))))


def rule_predicates(r: ProphylaxisRules = DEFAULT_RULES) -> dict[str, Column]:
    """Per-record predicates of every rule, over a :func:`medication_pairs` row.

    A NULL anywhere makes a predicate NULL, which the flags treat as false.
    """
    med = F.col("medication")
    t = F.col("scheduletime")
    intime = F.col("intime")
    given = F.col("event_txt") == F.lit(r.administered)
    in_first_day = t.between(intime, add_hours(intime, r.inclusion_hours))
    in_lookback = t.between(subtract_hours(intime, r.lookback_hours), intime)
    route = F.col("route")
    heparin_before = startswith_ci(med, r.heparin) & given & in_lookback
    warfarin = startswith_ci(med, r.warfarin)
    coumadin = startswith_ci(med, r.coumadin)
    return {
        "included": given & in_first_day & prophylactic(r),
        "warfarin_as_written": warfarin | (coumadin & given & in_lookback),
        "warfarin_as_commented": (warfarin | coumadin) & given & in_lookback,
        "heparin_as_written": heparin_before & route.isNotNull() & ~route.isin(*r.intravenous),
        "heparin_as_commented": heparin_before & route.isin(*r.intravenous),
    }


def medication_flags(stays: DataFrame, emar: DataFrame, pharmacy: DataFrame,
                     r: ProphylaxisRules = DEFAULT_RULES) -> DataFrame:
    """One row per stay with any relevant record: ``stay_id, hadm_id, intime`` and
    one boolean per rule in :data:`FLAG_COLUMNS`.

    A flag is true when at least one record of the stay's admission satisfies
    the rule.  Stays absent here satisfy no rule.  The aggregate groups by the
    join key plus the stay, so it reuses the join's partitioning.
    """
    preds = rule_predicates(r)
    pairs = medication_pairs(stays, emar, pharmacy, r)
    return pairs.groupBy("hadm_id", "stay_id", "intime").agg(
        *[F.bool_or(F.coalesce(preds[name], F.lit(False))).alias(name) for name in FLAG_COLUMNS])


def inr_flags(stays: DataFrame, coagulation: DataFrame, r: ProphylaxisRules = DEFAULT_RULES) -> DataFrame:
    """Per stay tested in its first ``inr_hours``: whether any INR was below the
    limit (``inr_low``), any at or above it (``inr_high``), and the smallest INR
    below the limit (``min_low_inr``).  NaN is never below the limit.
    """
    tests = (coagulation.select("hadm_id", "charttime", "inr")
             .where(F.col("inr").isNotNull() & F.col("hadm_id").isNotNull()))
    pairs = join_after_anchor(anchors(stays), tests, "hadm_id", "charttime", r.inr_hours)
    low = F.col("inr") < F.lit(r.inr_limit)
    return pairs.groupBy("stay_id").agg(
        F.bool_or(low).alias("inr_low"),
        F.bool_or(F.col("inr") >= F.lit(r.inr_limit)).alias("inr_high"),
        F.min(F.when(low, F.col("inr"))).alias("min_low_inr"),
    )


def inr_exclusion_flag(rules: str) -> str:
    """The INR flag that removes a stay under a reading."""
    return "inr_low" if _check_reading(rules) == AS_WRITTEN else "inr_high"


def excluded(rules: str) -> Column:
    """True when a flagged stay is removed by a drug rule of the reading."""
    _check_reading(rules)
    return F.col(f"warfarin_{rules}") | F.col(f"heparin_{rules}")


def select_cohort(flags: DataFrame, rules: str = AS_WRITTEN) -> DataFrame:
    """Included stays hit by neither drug exclusion of the reading."""
    return (flags.where(F.col("included") & ~excluded(rules))
            .select("stay_id", "hadm_id", "intime"))


def include_prophylaxis(stays: DataFrame, emar: DataFrame, pharmacy: DataFrame,
                        r: ProphylaxisRules = DEFAULT_RULES) -> DataFrame:
    """Stays with a qualifying prophylactic dose in their first 24 hours."""
    return (medication_flags(stays, emar, pharmacy, r).where("included")
            .select("stay_id", "hadm_id", "intime"))


def exclude_warfarin(stays: DataFrame, emar: DataFrame, rules: str = AS_WRITTEN,
                     r: ProphylaxisRules = DEFAULT_RULES) -> DataFrame:
    """Stays removed by the warfarin rule of the reading, included or not.

    The rule looks at no route, so medication orders aren't read.
    """
    hit = rule_predicates(r)[f"warfarin_{_check_reading(rules)}"]
    med = F.col("medication")
    records = (emar.select("hadm_id", "scheduletime", "medication", "event_txt")
               .where(F.col("hadm_id").isNotNull() & (startswith_ci(med, r.warfarin) | startswith_ci(med, r.coumadin))))
    return (anchors(stays).join(records, "hadm_id").where(hit)
            .select("hadm_id", "stay_id", "intime").distinct().select("stay_id"))


def exclude_prior_heparin(stays: DataFrame, emar: DataFrame, pharmacy: DataFrame, rules: str = AS_WRITTEN,
                          r: ProphylaxisRules = DEFAULT_RULES) -> DataFrame:
    """Stays removed by the prior-heparin rule of the reading, included or not."""
    flag = f"heparin_{_check_reading(rules)}"
    return medication_flags(stays, emar, pharmacy, r).where(F.col(flag)).select("stay_id")


def exclude_by_inr(stays: DataFrame, coagulation: DataFrame, rules: str = AS_WRITTEN,
                   r: ProphylaxisRules = DEFAULT_RULES) -> DataFrame:
    """Stays the INR rule of the reading removes, with their smallest low INR."""
    flag = inr_exclusion_flag(rules)
    return inr_flags(stays, coagulation, r).where(F.col(flag)).select(
        "stay_id", F.col("min_low_inr").alias("min_inr"))


def build_cohort(tables, rules: str = AS_WRITTEN, use_inr: bool = False,
                 r: ProphylaxisRules = DEFAULT_RULES) -> DataFrame:
    """The cohort, one row per stay: ``stay_id, hadm_id, intime``.

    ``tables`` maps names to DataFrames (see :class:`staytrace.sources.Tables`).
    """
    flags = medication_flags(tables["icustays"], tables["emar"], tables["pharmacy"], r)
    cohort = select_cohort(flags, rules)
    if use_inr:
        removed = inr_flags(tables["icustays"], tables["coagulation"], r).where(F.col(inr_exclusion_flag(rules)))
        cohort = cohort.join(removed.select("stay_id"), "stay_id", "left_anti")
    return cohort


def cohort_attrition(tables, r: ProphylaxisRules = DEFAULT_RULES) -> DataFrame:
    """Stays admitted or removed by each rule, for both readings.

    Columns ``rules, step, stays``.  Steps: ``stays`` (all stays), ``included``,
    ``warfarin_excluded`` and ``heparin_excluded`` (included stays hit by that
    rule; they may overlap), ``cohort`` (included stays hit by neither) and
    ``inr_excluded`` (cohort stays the reading's INR rule would also remove).
    All counts come from one aggregate over the per-stay flags.
    """
    flags = medication_flags(tables["icustays"], tables["emar"], tables["pharmacy"], r)
    inr = inr_flags(tables["icustays"], tables["coagulation"], r).select("stay_id", "inr_low", "inr_high")
    f = flags.join(inr, "stay_id", "left")

    def n(cond: Column) -> Column:
        return F.sum(F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)).cast("long")

    inc = F.col("included")
    measures = {"included": n(inc)}
    for rules in READINGS:
        keep = inc & ~excluded(rules)
        measures[f"{rules}:warfarin_excluded"] = n(inc & F.col(f"warfarin_{rules}"))
        measures[f"{rules}:heparin_excluded"] = n(inc & F.col(f"heparin_{rules}"))
        measures[f"{rules}:cohort"] = n(keep)
        measures[f"{rules}:inr_excluded"] = n(keep & F.col(inr_exclusion_flag(rules)))
    counts = f.agg(*[expr.alias(name) for name, expr in measures.items()])
    per_reading = counts.select(F.explode(F.array(*[
        F.struct(F.lit(rules).alias("rules"), F.lit(step).alias("step"), F.col(col).alias("stays"))
        for rules in READINGS
        for step, col in (("included", "included"),
                          ("warfarin_excluded", f"{rules}:warfarin_excluded"),
                          ("heparin_excluded", f"{rules}:heparin_excluded"),
                          ("cohort", f"{rules}:cohort"),
                          ("inr_excluded", f"{rules}:inr_excluded"))
    ])).alias("row")).select("row.*")
    total = tables["icustays"].agg(F.count_distinct("stay_id").cast("long").alias("stays"))
    all_stays = total.select(F.explode(F.array(*[
        F.struct(F.lit(rules).alias("rules"), F.lit("stays").alias("step"), F.col("stays").alias("stays"))
        for rules in READINGS])).alias("row")).select("row.*")
    return all_stays.unionByName(per_reading)


def first_prophylaxis_dose(tables, r: ProphylaxisRules = DEFAULT_RULES) -> DataFrame:
    """First qualifying prophylactic dose of each cohort stay and its delay.

    Columns ``stay_id, first_dose_time, minutes_to_dose, drug, doses_24h``.
    ``drug`` is ``enoxaparin`` when any qualifying record at the first time is
    enoxaparin, else ``heparin``.  ``doses_24h`` counts qualifying records.
    """
    stays, emar, pharmacy = tables["icustays"], tables["emar"], tables["pharmacy"]
    pairs = medication_pairs(stays, emar, pharmacy, r).where(F.coalesce(rule_predicates(r)["included"], F.lit(False)))
    not_enox = F.when(contains_ci(F.col("medication"), r.enoxaparin), 0).otherwise(1)
    first = pairs.groupBy("stay_id", "intime").agg(
        F.min(F.struct(F.col("scheduletime").alias("t"), not_enox.alias("not_enox"))).alias("first"),
        F.count(F.lit(1)).cast("long").alias("doses_24h"),
    )
    cohort = build_cohort(tables, AS_WRITTEN, r=r).select("stay_id")
    return first.join(cohort, "stay_id", "left_semi").select(
        "stay_id",
        F.col("first.t").alias("first_dose_time"),
        minutes_between("intime", "first.t").alias("minutes_to_dose"),
        F.when(F.col("first.not_enox") == 0, F.lit("enoxaparin")).otherwise(F.lit("heparin")).alias("drug"),
        "doses_24h",
    )


def membership_history(tables, r: ProphylaxisRules = DEFAULT_RULES) -> DataFrame:
    """When each stay joined and left the written cohort as medication records were stored.

    At any moment only records with ``storetime`` up to it are known.  A stay joins when its
    first qualifying dose is known and leaves when its first exclusion is; ``removed_by`` names
    the exclusions known at that moment (``warfarin``, ``heparin`` or ``both``).  A stay
    excluded no later than it is included never belongs and has no row.
    """
    preds = rule_predicates(r)
    known = {name: F.min(F.when(preds[flag], F.col("storetime"))).alias(name)
             for name, flag in (("joined_at", "included"), ("_warfarin", "warfarin_as_written"),
                                ("_heparin", "heparin_as_written"))}
    firsts = (medication_pairs(tables["icustays"], tables["emar"], tables["pharmacy"], r)
              .groupBy("hadm_id", "stay_id").agg(*known.values()))
    # LEAST skips NULLs, so it is NULL only when neither exclusion is ever known.
    history = firsts.withColumn("left_at", F.least("_warfarin", "_heparin")).where(
        F.col("joined_at").isNotNull() & (F.col("left_at").isNull() | (F.col("joined_at") < F.col("left_at"))))
    return history.select(
        "stay_id", "joined_at", "left_at",
        F.when(F.col("_warfarin") == F.col("_heparin"), "both")
        .when(F.col("left_at") == F.col("_warfarin"), "warfarin")
        .when(F.col("left_at") == F.col("_heparin"), "heparin").alias("removed_by"))


def missed_doses(tables, r: ProphylaxisRules = DEFAULT_RULES) -> DataFrame:
    """Prophylactic doses scheduled and missed during each cohort stay.

    Records of one scheduled time are one dose, given if any of them was administered.
    ``longest_gap_minutes`` is the longest time between consecutive given doses, whatever was
    missed between them; NULL with fewer than two.  Records are folded to one row per stay and
    scheduled time by a partial aggregate, so copies of a dose never meet in the window.
    """
    stays = tables["icustays"]
    cohort = build_cohort(tables, r=r).select("stay_id")
    ends = stays.select("stay_id", "outtime")
    time = F.col("scheduletime")
    doses = (medication_pairs(stays, tables["emar"], tables["pharmacy"], r)
             .where(prophylactic(r) & (time >= F.col("intime"))).join(ends, "stay_id")
             .where(F.col("outtime").isNull() | (time <= F.col("outtime")))
             .groupBy("stay_id", "scheduletime")
             .agg(F.bool_or(F.coalesce(F.col("event_txt") == F.lit(r.administered), F.lit(False))).alias("given")))
    earlier = Window.partitionBy("stay_id").orderBy("scheduletime").rowsBetween(Window.unboundedPreceding, -1)
    last_given = F.max(F.when(F.col("given"), time)).over(earlier)
    counts = doses.withColumn("_last", last_given).groupBy("stay_id").agg(
        F.count(F.lit(1)).alias("scheduled"), F.count_if(~F.col("given")).alias("missed"),
        F.max(F.when(F.col("given"), minutes_between("_last", "scheduletime"))).alias("longest_gap_minutes"))
    return cohort.join(counts, "stay_id", "left").fillna(0, ["scheduled", "missed"])


def heparin_route_profile(emar: DataFrame, pharmacy: DataFrame, r: ProphylaxisRules = DEFAULT_RULES) -> DataFrame:
    """Administered heparin-family records by pharmacy route.

    ``route`` is NULL both for a NULL route and for a missing order;
    ``is_missing_order`` tells them apart.  ``records`` counts records and
    ``admissions`` distinct non-NULL admissions.
    """
    records = emar.where((F.col("event_txt") == F.lit(r.administered))
                         & contains_ci(F.col("medication"), r.heparin)).select("hadm_id", "pharmacy_id")
    orders = pharmacy.select("pharmacy_id", "route", F.lit(True).alias("has_order"))
    joined = join_present(records, orders, "pharmacy_id")
    return joined.groupBy("route", F.col("has_order").isNull().alias("is_missing_order")).agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_distinct("hadm_id").cast("long").alias("admissions"),
    )


# What :func:`heparin_route_profile` returns, as DuckDB SQL over views named like the tables.
HEPARIN_ROUTE_PROFILE_SQL = """
SELECT p.route, p.pharmacy_id IS NULL AS is_missing_order, count(*) AS records, count(DISTINCT e.hadm_id) AS admissions
FROM emar e LEFT JOIN pharmacy p ON p.pharmacy_id = e.pharmacy_id
WHERE e.event_txt = 'Administered' AND upper(e.medication) LIKE '%HEPARIN%'
GROUP BY ALL
"""
