"""Jobs and reports against SQL that states their results, run by DuckDB.

Runs on the small copy of the tables that holds NULLs, repeated rows and
repeated keys.  Report plans are applied to one saved timeline, so the
timeline is built once; the jobs that build it are compared on their own.
"""

import decimal
from collections import Counter

import duckdb
import pytest

from staytrace.plans import cohort, comparison, jobs, outcomes, quality, reports, series, timeline
from staytrace.sources.tables import SCHEMAS, Tables
from staytrace.streaming import episodes
from tests.conftest import data_dir

SOURCE = data_dir("odd")


@pytest.fixture(scope="module")
def duck(spark, saved_timeline):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{SOURCE}/{name}.parquet')")
    con.register("timeline", saved_timeline.toArrow())
    con.register("gaps", timeline.event_gaps(saved_timeline).toArrow())
    con.register("cohort_all", cohort.build_cohort(Tables(spark, SOURCE)).toArrow())
    con.execute("CREATE VIEW cohort AS FROM cohort_all")
    con.register("doses", cohort.first_prophylaxis_dose(Tables(spark, SOURCE)).toArrow())
    yield con
    con.close()


@pytest.fixture(scope="module")
def saved_timeline(spark):
    return jobs.read_saved_timeline(spark, jobs.save_timeline(spark, SOURCE))


def _canon(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        # Differences of equal means leave rounding noise around zero.
        return "nan" if v != v else float(f"{0.0 if abs(v) < 1e-12 else v:.8g}")
    return v


def assert_same(df, duck, sql):
    got = Counter(tuple(_canon(x) for x in r) for r in df.collect())
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    order = [names.index(c) for c in df.columns]
    want = Counter(tuple(_canon(r[i]) for i in order) for r in cur.fetchall())
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


JOB_SQL = {
    "heparin_route_profile": cohort.HEPARIN_ROUTE_PROFILE_SQL,
    "vasopressor_exposure_72h": reports.VASOPRESSOR_EXPOSURE_72H_SQL,
    "computed_mbp_share": reports.COMPUTED_MBP_SHARE_SQL,
    "lab_event_log": reports.LAB_EVENT_LOG_SQL,
    "validated_stays": quality.VALIDATED_STAYS_SQL,
    "emar_unusable_rows": quality.EMAR_UNUSABLE_ROWS_SQL,
    "late_emar_records": quality.LATE_EMAR_RECORDS_SQL,
    "duplicate_measurement_rows": quality.DUPLICATE_MEASUREMENT_ROWS_SQL,
    "orphan_measurements": quality.ORPHAN_MEASUREMENTS_SQL,
    "implausible_vitals": quality.IMPLAUSIBLE_VITALS_SQL,
    "cohort_outcome_labels": outcomes.OUTCOME_LABELS_SQL,
    "survival_by_drug": outcomes.SURVIVAL_BY_DRUG_SQL,
    "hourly_event_grid": series.HOURLY_GRID_SQL,
    "baseline_balance_by_drug": comparison.BALANCE_BY_DRUG_SQL,
    "charting_episodes_stream": episodes.CHARTING_EPISODES_SQL,
}


@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_job_matches_sql(spark, duck, name):
    assert_same(getattr(jobs, name)(spark, SOURCE), duck, JOB_SQL[name])


REPORT_SQL = {
    "frequency": (lambda t, c, s: reports.event_frequency(t), reports.EVENT_FREQUENCY_REPORT_SQL),
    "frequency_all": (lambda t, c, s: reports.event_frequency(t, None), reports.EVENT_FREQUENCY_ALL_TYPES_SQL),
    "frequency_subset": (lambda t, c, s: reports.event_frequency(t, ["mbp", "ph"]), reports.EVENT_SUBSET_FREQUENCY_SQL),
    "daily": (lambda t, c, s: reports.daily_event_counts(t), reports.DAILY_EVENT_COUNTS_SQL),
    "hourly": (lambda t, c, s: reports.hourly_event_counts(t), reports.HOURLY_EVENT_COUNTS_SQL),
    "summary": (lambda t, c, s: reports.stay_event_summary(t), reports.STAY_EVENT_SUMMARY_SQL),
    "density": (lambda t, c, s: reports.timeline_event_density(t), reports.TIMELINE_EVENT_DENSITY_SQL),
    "value_stats": (lambda t, c, s: reports.event_value_stats(t), reports.EVENT_VALUE_STATS_SQL),
    "worst_sofa": (lambda t, c, s: reports.worst_sofa(t), reports.WORST_SOFA_72H_SQL),
    "baseline": (lambda t, c, s: reports.baseline_values(t), reports.BASELINE_VALUES_SQL),
    "counts_by_stay": (lambda t, c, s: reports.event_counts_by_stay(t), reports.EVENT_COUNTS_BY_STAY_SQL),
    "gap_stats": (lambda t, c, s: reports.gap_stats_by_event(timeline.event_gaps(t)), reports.GAP_STATS_BY_EVENT_SQL),
    "without_events": (lambda t, c, s: reports.stays_without_events(c, t), reports.STAYS_WITHOUT_EVENTS_SQL),
    "coverage": (lambda t, c, s: reports.event_coverage(c, t), reports.EVENT_COVERAGE_SQL),
    "careunit": (lambda t, c, s: reports.cohort_by_careunit(c, s, t), reports.COHORT_BY_CAREUNIT_SQL),
    "shared_labs": (lambda t, c, s: reports.shared_lab_events(c, t), reports.SHARED_LAB_EVENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, duck, saved_timeline, name):
    t = Tables(spark, SOURCE)
    plan, sql = REPORT_SQL[name]
    assert_same(plan(saved_timeline, cohort.build_cohort(t), t["icustays"]), duck, sql)
