"""Runnable jobs: each takes a session and the folder of input tables.

A job reads the tables it needs with their declared schemas, runs the plans
of this package, saves what it is meant to save under the session's output
root (see :mod:`staytrace.sources.workspace`), and returns a DataFrame of its
result.  Jobs that build the timeline write the cohort and the stacked events
once to the shared checkpoint folder: every measurement source joins the
cohort, numbering reads the events twice, and the written copies both avoid
recomputation and cut the lineage.  Reports over the 72-hour timeline read the
saved table, which is rebuilt only when the input tables changed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.plans import cohort as C
from staytrace.plans import comparison as P
from staytrace.plans import evaluation as E
from staytrace.plans import outcomes as O
from staytrace.plans import quality as Q
from staytrace.plans import reports as R
from staytrace.plans import timeline as TL
from staytrace.plans.courses import group_courses, hourly_courses
from staytrace.plans.events import EVENTS, REPORT_EVENTS, build_events, source_for
from staytrace.plans.events import extract as extract_events
from staytrace.plans.sequences import frequent_sequences, worst_times
from staytrace.plans.series import hourly_grid
from staytrace.plans.vasopressors import vasopressor_periods
from staytrace.sources.merge import read_merged, save_bucketed
from staytrace.sources.sinks import materialize, read_table, replace_table, write_csv_report, write_csv_table
from staytrace.sources.tables import TIMELINE_SCHEMA, TIMELINE_TABLES, Tables, table_path
from staytrace.sources.versions import inputs_version, read_stamp, write_stamp
from staytrace.sources.workspace import output_path, stream_checkpoint

TIMELINE_TABLE = "cohort_first_72h"
TIMELINE_SORT = ("stay_id", "intime", "charttime", "rownum")


def _tables(spark: SparkSession, source: str) -> Tables:
    return Tables(spark, source)


def _cohort(t: Tables, rules: str = C.AS_WRITTEN, use_inr: bool = False) -> DataFrame:
    return materialize(C.build_cohort(t, rules, use_inr))


def _timeline(t: Tables, rules: str = C.AS_WRITTEN, hours: int = 72, cohort: DataFrame | None = None) -> DataFrame:
    """The numbered timeline, with the cohort and the stacked events each written once."""
    return TL.build_timeline_staged(t, rules, hours, cohort=cohort)


# Bumped whenever the timeline's definition changes, so tables saved by an
# older definition are rebuilt rather than reused.
TIMELINE_FORMAT = "timeline-v2"
#: About a gigabyte of timeline rows.
BUCKET_ROWS = 50_000_000


def _timeline_version(spark: SparkSession, source: str, rules: str, hours: int = 72) -> str:
    paths = [table_path(source, name) for name in TIMELINE_TABLES]
    return inputs_version(spark, paths, salt=f"{TIMELINE_FORMAT}|{rules}|{hours}")


def save_timeline(spark: SparkSession, source: str, rules: str = C.AS_WRITTEN,
                  name: str = TIMELINE_TABLE) -> str:
    """Build the 72-hour timeline and save it, replacing contents and schema.

    Checks first that ``stay_id`` is unique and non-NULL in ``icustays``.
    Records the version of the inputs it was built from (see
    :func:`current_timeline`).  The table is bucketed by stay, with about ``BUCKET_ROWS`` rows
    a bucket, so :func:`refresh_saved_timeline` can replace single stays.  Returns its location.
    """
    t = _tables(spark, source)
    Q.require_unique_stays(t["icustays"])
    events = materialize(build_events(t, _cohort(t, rules)))
    buckets = 1 + events.count() // BUCKET_ROWS
    path = output_path(spark, source, name)
    version = _timeline_version(spark, source, rules)
    write_stamp(spark, path, None)
    save_bucketed(TL.number_events(events), path, ["stay_id"], buckets, sort_by=TL.TIMELINE_ORDER)
    write_stamp(spark, path, version)
    return path


def current_timeline(spark: SparkSession, source: str, rules: str = C.AS_WRITTEN,
                     name: str = TIMELINE_TABLE) -> DataFrame:
    """The saved 72-hour timeline of ``source``, rebuilt first only when missing
    or built from other versions of the input tables.

    Reports derive from the saved timeline, as the original analysis did, so
    the cohort, the interval joins and the numbering run once per change of
    the inputs rather than once per report.
    """
    path = output_path(spark, source, name)
    if read_stamp(spark, path) != _timeline_version(spark, source, rules):
        save_timeline(spark, source, rules, name)
    return read_saved_timeline(spark, path)


def read_saved_timeline(spark: SparkSession, path: str) -> DataFrame:
    # Merges leave a row of nulls in a bucket that lost all its rows.
    return read_table(spark, path, TIMELINE_SCHEMA).select(*TL.TIMELINE_COLUMNS).dropna("all")


def refresh_saved_timeline(spark: SparkSession, source: str, changed: dict[str, DataFrame],
                           rules: str = C.AS_WRITTEN, name: str = TIMELINE_TABLE) -> DataFrame:
    """Bring the saved timeline up to date after ``changed`` rows joined the input tables.

    Only the stays that those rows reach are computed again, and only their buckets rewritten.
    ``changed`` maps table names to all new or corrected rows since the table was last current.
    """
    from staytrace.plans.maintenance import refresh_timeline

    path = output_path(spark, source, name)
    version = _timeline_version(spark, source, rules)
    write_stamp(spark, path, None)
    refresh_timeline(_tables(spark, source), changed, path, rules)
    write_stamp(spark, path, version)
    return read_saved_timeline(spark, path)


# Cohort ------------------------------------------------------------------------------------------


def prophylaxis_inclusion(spark: SparkSession, source: str) -> DataFrame:
    """Stays with an administered enoxaparin or subcutaneous heparin dose in their first 24 hours."""
    t = _tables(spark, source)
    return C.include_prophylaxis(t["icustays"], t["emar"], t["pharmacy"])


def warfarin_exclusion(spark: SparkSession, source: str) -> DataFrame:
    """Stays the warfarin rule removes as the original predicate parses."""
    t = _tables(spark, source)
    return C.exclude_warfarin(t["icustays"], t["emar"], C.AS_WRITTEN)


def prior_heparin_exclusion(spark: SparkSession, source: str) -> DataFrame:
    """Stays with heparin given by a known non-intravenous route in the 48 hours before entry."""
    t = _tables(spark, source)
    return C.exclude_prior_heparin(t["icustays"], t["emar"], t["pharmacy"], C.AS_WRITTEN)


def low_inr_exclusion(spark: SparkSession, source: str) -> DataFrame:
    """Stays with an INR below 2 in their first 48 hours, and that smallest INR."""
    t = _tables(spark, source)
    return C.exclude_by_inr(t["icustays"], t["coagulation"], C.AS_WRITTEN)


def prophylaxis_cohort(spark: SparkSession, source: str) -> DataFrame:
    """The cohort as the original rules compute it."""
    return C.build_cohort(_tables(spark, source), C.AS_WRITTEN)


def prophylaxis_cohort_as_commented(spark: SparkSession, source: str) -> DataFrame:
    """The cohort following the rules' stated intent."""
    return C.build_cohort(_tables(spark, source), C.AS_COMMENTED)


def prophylaxis_cohort_inr_rule(spark: SparkSession, source: str) -> DataFrame:
    """The written cohort with the INR rule switched on as written (drop INR below 2)."""
    return C.build_cohort(_tables(spark, source), C.AS_WRITTEN, use_inr=True)


def prophylaxis_cohort_inr_rule_as_commented(spark: SparkSession, source: str) -> DataFrame:
    """The commented cohort with the INR rule as intended (drop INR of 2 or more)."""
    return C.build_cohort(_tables(spark, source), C.AS_COMMENTED, use_inr=True)


def cohort_attrition(spark: SparkSession, source: str) -> DataFrame:
    """Stays admitted or removed by each rule, for both readings."""
    return C.cohort_attrition(_tables(spark, source))


def first_prophylaxis_dose(spark: SparkSession, source: str) -> DataFrame:
    """First qualifying dose of each cohort stay and its delay after entry."""
    return C.first_prophylaxis_dose(_tables(spark, source))


def heparin_route_profile(spark: SparkSession, source: str) -> DataFrame:
    """Administered heparin-family records by pharmacy route."""
    t = _tables(spark, source)
    return C.heparin_route_profile(t["emar"], t["pharmacy"])


# Timeline ----------------------------------------------------------------------------------------


def cohort_first_72h(spark: SparkSession, source: str) -> DataFrame:
    """Flagship: build the cohort, gather its fourteen event kinds from each stay's
    first 72 hours into one numbered timeline, save it, and return it sorted."""
    path = save_timeline(spark, source)
    return read_saved_timeline(spark, path).orderBy(*TIMELINE_SORT)


def cohort_first_72h_as_commented(spark: SparkSession, source: str) -> DataFrame:
    """The 72-hour timeline of the commented cohort, saved under its own name."""
    path = save_timeline(spark, source, C.AS_COMMENTED, name="cohort_first_72h_as_commented")
    return read_saved_timeline(spark, path).orderBy(*TIMELINE_SORT)


def timeline_window_24h(spark: SparkSession, source: str) -> DataFrame:
    """The timeline cut to each stay's first 24 hours."""
    return _timeline(_tables(spark, source), hours=24)


def _event_job(event: str):
    spec = source_for(event)

    def job(spark: SparkSession, source: str) -> DataFrame:
        t = _tables(spark, source)
        return extract_events(C.build_cohort(t), t[spec.table], spec, 72, [event])

    job.__name__ = f"{event}_events_72h"
    job.__doc__ = f"Every ``{event}`` event in each cohort stay's first 72 hours."
    return job


ph_events_72h = _event_job("ph")
baseexcess_events_72h = _event_job("baseexcess")
lactate_events_72h = _event_job("lactate")
inr_events_72h = _event_job("inr")
pt_events_72h = _event_job("pt")
ptt_events_72h = _event_job("ptt")
albumin_events_72h = _event_job("albumin")
creatinine_events_72h = _event_job("creatinine")
alt_events_72h = _event_job("alt")
ast_events_72h = _event_job("ast")
sofa_events_72h = _event_job("sofa")
heart_rate_events_72h = _event_job("heart_rate")
mbp_events_72h = _event_job("mbp")
norepinephrine_dose_events_72h = _event_job("norepinephrine_equivalent_dose")


def event_gaps_72h(spark: SparkSession, source: str) -> DataFrame:
    """Each event of the saved timeline with the stay's previous event and the gap."""
    return TL.event_gaps(current_timeline(spark, source)).orderBy("stay_id", "rownum")


def same_type_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Minutes between consecutive events of the same kind within each stay."""
    return TL.same_type_gaps(current_timeline(spark, source))


# Reports -----------------------------------------------------------------------------------------


def event_frequency_report(spark: SparkSession, source: str) -> DataFrame:
    """Count and share of each laboratory and score event kind, written as CSV."""
    # Written once, so the CSV and the returned rows come from one computation.
    report = materialize(R.event_frequency(current_timeline(spark, source), REPORT_EVENTS))
    write_csv_report(report, output_path(spark, source, "event_frequency_report.csv"),
                     order=[F.col("number_of_cases").desc(), F.col("event").asc()])
    return report


def event_frequency_all_types(spark: SparkSession, source: str) -> DataFrame:
    """Frequency report over all fourteen event kinds."""
    return R.event_frequency(current_timeline(spark, source), None)


def event_subset_frequency(spark: SparkSession, source: str, events=("mbp", "ph")) -> DataFrame:
    """Frequency report over a chosen list of event kinds (mean pressure and pH)."""
    return R.event_frequency(current_timeline(spark, source), list(events))


def daily_event_counts(spark: SparkSession, source: str) -> DataFrame:
    """Events per cohort stay, day since entry and kind."""
    return R.daily_event_counts(current_timeline(spark, source))


def hourly_event_counts(spark: SparkSession, source: str) -> DataFrame:
    """Events and stays per kind and hour since entry."""
    return R.hourly_event_counts(current_timeline(spark, source))


def timeline_event_density(spark: SparkSession, source: str) -> DataFrame:
    """Events per active stay-hour by kind, with charting bursts counted."""
    return R.timeline_event_density(current_timeline(spark, source))


def stay_event_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per stay: how many events of how many kinds, and when they start and end."""
    return R.stay_event_summary(current_timeline(spark, source))


def event_value_stats(spark: SparkSession, source: str) -> DataFrame:
    """Distribution summary of values per event kind."""
    return R.event_value_stats(current_timeline(spark, source))


def worst_sofa_72h(spark: SparkSession, source: str) -> DataFrame:
    """Highest organ-failure score per stay and when it was first reached."""
    return R.worst_sofa(current_timeline(spark, source))


def baseline_values(spark: SparkSession, source: str) -> DataFrame:
    """First and last value of each event kind per stay."""
    return R.baseline_values(current_timeline(spark, source))


def event_counts_by_stay(spark: SparkSession, source: str) -> DataFrame:
    """Per-stay count of each event kind, one column per kind."""
    return R.event_counts_by_stay(current_timeline(spark, source), EVENTS)


def gap_stats_by_event(spark: SparkSession, source: str) -> DataFrame:
    """Gap statistics per kind of the later event."""
    return R.gap_stats_by_event(TL.event_gaps(current_timeline(spark, source)))


def approx_event_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of values per event kind."""
    return R.approx_event_value_quantiles(current_timeline(spark, source))


def approx_gap_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 90th percentile of gaps per event kind."""
    return R.approx_gap_quantiles(TL.event_gaps(current_timeline(spark, source)))


def approx_distinct_stays_per_event(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct stays having each event kind, over the whole tables."""
    return R.approx_distinct_stays_per_event(_tables(spark, source))


def event_coverage_72h(spark: SparkSession, source: str) -> DataFrame:
    """Cohort stays with each event kind by 24, 48 and 72 hours, and their share."""
    t = _tables(spark, source)
    return R.event_coverage(C.build_cohort(t), current_timeline(spark, source))


def stays_without_events(spark: SparkSession, source: str) -> DataFrame:
    """Cohort stays that contribute no event to the 72-hour timeline."""
    t = _tables(spark, source)
    cohort = _cohort(t)
    return R.stays_without_events(cohort, current_timeline(spark, source))


def cohort_by_careunit(spark: SparkSession, source: str) -> DataFrame:
    """Cohort size, event load and share of stays by first care unit."""
    t = _tables(spark, source)
    cohort = _cohort(t)
    return R.cohort_by_careunit(cohort, t["icustays"], current_timeline(spark, source))


def vasopressor_exposure_72h(spark: SparkSession, source: str) -> DataFrame:
    """Vasopressor burden per cohort stay in its first 72 hours."""
    t = _tables(spark, source)
    return R.vasopressor_exposure(C.build_cohort(t), t["norepinephrine_equivalent_dose"])


def computed_mbp_share(spark: SparkSession, source: str) -> DataFrame:
    """How often mean pressure is computed rather than recorded, in the cohort's windows."""
    t = _tables(spark, source)
    return R.computed_mbp_share(C.build_cohort(t), t["vitalsign"])


def shared_lab_events(spark: SparkSession, source: str) -> DataFrame:
    """Laboratory results falling in the windows of several stays of one admission."""
    t = _tables(spark, source)
    cohort = _cohort(t)
    return R.shared_lab_events(cohort, current_timeline(spark, source))


def lab_event_log(spark: SparkSession, source: str) -> DataFrame:
    """All laboratory values of all admissions as one long event log."""
    return R.lab_event_log(_tables(spark, source))


def timeline_csv_export(spark: SparkSession, source: str) -> DataFrame:
    """Export the saved timeline as comma-separated files ordered by stay and sequence.

    Returns the exported rows read back from the files.
    """
    from staytrace.sources.sinks import read_csv

    timeline = current_timeline(spark, source)
    path = output_path(spark, source, "cohort_first_72h_csv")
    write_csv_table(timeline, path, order=["stay_id", "rownum"])
    return read_csv(spark, path, TIMELINE_SCHEMA).orderBy("stay_id", "rownum")


# Data quality ------------------------------------------------------------------------------------


def validated_stays(spark: SparkSession, source: str) -> DataFrame:
    """Stays fit to anchor windows; rejected rows go to a quarantine table.

    Fails when a ``stay_id`` is repeated, after writing the quarantine.
    """
    stays = _tables(spark, source)["icustays"]
    checked = materialize(Q.stay_checks(stays))
    rejected = Q.rejected_stays(checked)
    rejected.write.mode("overwrite").parquet(output_path(spark, source, "icustays_quarantine"))
    if Q.has_repeated_stays(checked):
        raise Q.DataQualityError("icustays.stay_id is repeated; see the quarantine table")
    return Q.valid_stays(checked)


def emar_unusable_rows(spark: SparkSession, source: str) -> DataFrame:
    """Medication records no cohort rule can use, written to a quarantine table."""
    t = _tables(spark, source)
    path = output_path(spark, source, "emar_quarantine")
    Q.emar_unusable_rows(t["emar"], t["pharmacy"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def late_emar_records(spark: SparkSession, source: str) -> DataFrame:
    """Medication records stored more than an hour after they were charted."""
    return Q.late_emar_records(_tables(spark, source)["emar"], 60)


def duplicate_measurement_rows(spark: SparkSession, source: str) -> DataFrame:
    """Exact repeated rows per measurement table."""
    return Q.duplicate_measurement_rows(_tables(spark, source))


def orphan_measurements(spark: SparkSession, source: str) -> DataFrame:
    """Rows whose stay or admission is not in the stays table, per table."""
    return Q.orphan_measurements(_tables(spark, source))


def implausible_vitals(spark: SparkSession, source: str) -> DataFrame:
    """Vital-sign rows with impossible values, written to a quarantine table."""
    path = output_path(spark, source, "vitalsign_quarantine")
    Q.implausible_vitals(_tables(spark, source)["vitalsign"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)



# Streams and incremental upkeep --------------------------------------------------------------------


def emar_stream_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Stream medication records into a table keyed by ``emar_id`` (latest store time wins)."""
    from staytrace.streaming.ingest import ingest_emar

    return ingest_emar(spark, source, output_path(spark, source, "emar_by_id"),
                       stream_checkpoint(spark, source, "emar_stream_ingest"))


def vitals_hourly_stream(spark: SparkSession, source: str) -> DataFrame:
    """Hourly vital-sign summaries per stay, kept current from a vital-sign stream."""
    from staytrace.streaming.vitals import stream_hourly_vitals

    return stream_hourly_vitals(spark, source, output_path(spark, source, "vitals_hourly_landed"),
                                stream_checkpoint(spark, source, "vitals_hourly_landed"))


def event_frequency_stream(spark: SparkSession, source: str) -> DataFrame:
    """Running per-kind counts over the saved timeline read as a stream.

    The stream's checkpoint belongs to one saved version of the timeline (its
    files), so rebuilding the timeline starts a fresh count instead of adding
    the new files to the old totals.
    """
    from staytrace.streaming.frequency import stream_event_frequency

    path = output_path(spark, source, TIMELINE_TABLE)
    current_timeline(spark, source)
    files = sorted(spark.read.parquet(path).inputFiles())
    version = hashlib.sha1("\n".join(files).encode("utf-8")).hexdigest()[:12]
    return stream_event_frequency(spark, path, output_path(spark, source, "event_frequency_stream"),
                                  stream_checkpoint(spark, source, f"event_frequency_stream-{version}"))


def timeline_stream_72h(spark: SparkSession, source: str) -> DataFrame:
    """The 72-hour timeline kept current while all ten inputs arrive as streams."""
    from staytrace.streaming.timeline import stream_timeline

    result = stream_timeline(spark, source, output_path(spark, source, "cohort_first_72h_stream"),
                             output_path(spark, source, "stream_landing"),
                             stream_checkpoint(spark, source, "timeline_stream_72h"))
    return result.orderBy(*TIMELINE_SORT)


def timeline_upsert_by_stay(spark: SparkSession, source: str, changed: dict[str, DataFrame],
                            target: str) -> DataFrame:
    """Refresh the saved timeline at ``target`` for the stays ``changed`` rows reach.

    ``changed`` maps table names to their new or corrected rows, which are
    already part of the tables in ``source``.  Afterwards the table equals
    the timeline recomputed over the full tables.
    """
    from staytrace.plans.maintenance import refresh_timeline

    refresh_timeline(_tables(spark, source), changed, target)
    return read_merged(spark, target, TIMELINE_SCHEMA).orderBy(*TIMELINE_SORT)


def cohort_outcome_model(spark: SparkSession, source: str) -> DataFrame:
    """Class-weighted model of prolonged ICU stay from each cohort stay's first 72 hours."""
    from staytrace.plans.model import outcome_predictions

    t = _tables(spark, source)
    return outcome_predictions(current_timeline(spark, source), t["icustays"])


def charting_episodes_stream(spark: SparkSession, source: str) -> DataFrame:
    """Unbroken runs of bedside charting per stay, kept current from a vital-sign stream."""
    from staytrace.streaming.episodes import stream_charting_episodes

    return stream_charting_episodes(spark, source, output_path(spark, source, "chart_times"),
                                    stream_checkpoint(spark, source, "chart_times"))


# Outcomes and comparisons ---------------------------------------------------------------------------


def cohort_membership_history(spark: SparkSession, source: str) -> DataFrame:
    """When each stay joined and left the cohort as medication records were stored."""
    return C.membership_history(_tables(spark, source))


def missed_prophylaxis_doses(spark: SparkSession, source: str) -> DataFrame:
    """Prophylactic doses scheduled and missed during each cohort stay."""
    return C.missed_doses(_tables(spark, source))


def cohort_outcome_labels(spark: SparkSession, source: str) -> DataFrame:
    """Death in the ICU and in hospital for each cohort stay."""
    t = _tables(spark, source)
    return O.outcome_labels(C.build_cohort(t), t["icustays"], t["admissions"])


def survival_by_drug(spark: SparkSession, source: str) -> DataFrame:
    """In-hospital survival after the first prophylactic dose, per drug."""
    t = _tables(spark, source)
    return O.survival_by_drug(C.first_prophylaxis_dose(t), t["icustays"], t["admissions"])


def hourly_event_grid(spark: SparkSession, source: str) -> DataFrame:
    """Every event kind of each cohort stay as an hourly series, last known values carried forward."""
    return hourly_grid(_cohort(_tables(spark, source)), current_timeline(spark, source))


def vasopressor_periods_72h(spark: SparkSession, source: str) -> DataFrame:
    """Unbroken periods on vasopressors in each cohort stay's first 72 hours."""
    t = _tables(spark, source)
    return vasopressor_periods(C.build_cohort(t), t["norepinephrine_equivalent_dose"])


def baseline_balance_by_drug(spark: SparkSession, source: str) -> DataFrame:
    """How alike enoxaparin and heparin stays were before their first dose."""
    doses = materialize(C.first_prophylaxis_dose(_tables(spark, source)))
    return P.balance(doses, P.baselines(doses, current_timeline(spark, source)))


def clotting_after_first_dose(spark: SparkSession, source: str) -> DataFrame:
    """How far each stay's clotting tests rose in the day after its first prophylactic dose."""
    doses = materialize(C.first_prophylaxis_dose(_tables(spark, source)))
    return P.change_after_dose(doses, current_timeline(spark, source))


def frequent_event_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Orders in which at least a tenth of the stays reach their worst values."""
    return frequent_sequences(worst_times(current_timeline(spark, source)))


def outcome_model_evaluation(spark: SparkSession, source: str) -> DataFrame:
    """Held-out quality of a model of death in hospital, per fold of patients.

    Saves every evaluated stay's held-out probability as ``outcome_probabilities``.
    """
    t = _tables(spark, source)
    labels = O.outcome_labels(_cohort(t), t["icustays"], t["admissions"])
    rows = E.evaluated_stays(current_timeline(spark, source), labels, t["icustays"], t["admissions"])
    path = output_path(spark, source, "outcome_probabilities")
    replace_table(E.held_out_probabilities(rows), path)
    return E.evaluate(read_table(spark, path))


def matched_drug_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Enoxaparin and heparin stays matched one to one on how likely each was to get enoxaparin.

    Saves two reports: ``matched_balance``, each baseline's standardised difference before and
    after matching, and ``matched_deaths``, the deaths in hospital per drug among matched stays.
    """
    t = _tables(spark, source)
    doses = materialize(C.first_prophylaxis_dose(t))
    labels = O.outcome_labels(_cohort(t), t["icustays"], t["admissions"])
    values = materialize(P.baselines(doses, current_timeline(spark, source)))
    scored = materialize(P.propensity(P.comparable_stays(doses, labels, t["icustays"], t["admissions"]), values))
    matched = materialize(P.matched_pairs(scored))
    replace_table(P.balance_after_matching(matched, values), output_path(spark, source, "matched_balance"))
    replace_table(P.deaths_among_matched(matched), output_path(spark, source, "matched_deaths"))
    return matched


def sofa_course_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cohort stays in four groups by the course of their organ-failure score.

    Saves each group's size and mean course as ``sofa_courses``.
    """
    courses = materialize(hourly_courses(_cohort(_tables(spark, source)), current_timeline(spark, source), "sofa"))
    grouped, means = group_courses(courses)
    replace_table(means, output_path(spark, source, "sofa_courses"))
    return grouped
