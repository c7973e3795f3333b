"""Hand-built timeline of one cohort stay: window edges, ties, computed pressure,
first-sighting doses and gaps."""

import datetime as dt

from staytrace.plans import reports as R
from staytrace.plans import timeline as TL
from tests.conftest import tables, ts

INTIME = ts("2150-01-01 00:00:30")


def _rows(spark, second_stay=False, repeat_bg=False):
    stays = [{"stay_id": 1, "subject_id": 1, "hadm_id": 10, "intime": INTIME}]
    emar = [{"emar_id": "1-1", "subject_id": 1, "hadm_id": 10, "pharmacy_id": 1, "medication": "Enoxaparin Sodium",
             "event_txt": "Administered", "scheduletime": ts("2150-01-01 01:00:00")}]
    pharmacy = [{"pharmacy_id": 1, "subject_id": 1, "hadm_id": 10, "medication": "Enoxaparin Sodium", "route": "SC"}]
    if second_stay:
        stays.append({"stay_id": 2, "subject_id": 1, "hadm_id": 10, "intime": ts("2150-01-03 00:00:00")})
        emar.append({"emar_id": "1-2", "subject_id": 1, "hadm_id": 10, "pharmacy_id": 2, "medication": "Enoxaparin",
                     "event_txt": "Administered", "scheduletime": ts("2150-01-03 01:00:00")})
        pharmacy.append({"pharmacy_id": 2, "subject_id": 1, "hadm_id": 10, "medication": "Enoxaparin", "route": "SC"})
    bg = [{"subject_id": 1, "hadm_id": 10, "charttime": ts("2150-01-01 00:00:29"), "ph": 7.3},
          {"subject_id": 1, "hadm_id": 10, "charttime": ts("2150-01-01 00:01:00"), "ph": 7.4, "baseexcess": -1.0}]
    if repeat_bg:
        bg.append(dict(bg[1]))
    return tables(
        spark,
        icustays=stays, emar=emar, pharmacy=pharmacy, bg=bg,
        sofa=[{"stay_id": 1, "hr": 1, "starttime": ts("2150-01-01 00:00:00"), "endtime": ts("2150-01-01 01:00:00"),
               "sofa_24hours": 3}],
        vitalsign=[
            {"subject_id": 1, "stay_id": 1, "charttime": ts("2150-01-01 02:00:00"), "sbp": 120.0, "dbp": 80.0},
            {"subject_id": 1, "stay_id": 1, "charttime": ts("2150-01-01 03:00:00"), "mbp": 70.25, "sbp": 120.0, "dbp": 80.0},
            {"subject_id": 1, "stay_id": 1, "charttime": ts("2150-01-01 03:30:00"), "sbp": 120.0},
        ],
        norepinephrine_equivalent_dose=[
            {"stay_id": 1, "starttime": ts("2150-01-01 04:00:00"), "norepinephrine_equivalent_dose": 0.1},
            {"stay_id": 1, "starttime": ts("2150-01-01 05:00:00"), "norepinephrine_equivalent_dose": 0.2},
            {"stay_id": 1, "starttime": ts("2150-01-01 06:00:00"), "norepinephrine_equivalent_dose": 0.1},
        ],
        chemistry=[
            {"subject_id": 1, "hadm_id": 10, "charttime": ts("2150-01-04 00:00:30"), "specimen_id": 1, "creatinine": 1.1},
            {"subject_id": 1, "hadm_id": 10, "charttime": ts("2150-01-04 00:00:31"), "specimen_id": 2, "creatinine": 1.2},
        ],
    )


EXPECTED = [
    (1, "baseexcess", -1.0, 1),
    (2, "ph", 7.4, 1),
    (3, "sofa", 3.0, 60),
    (4, "mbp", 93.3, 120),
    (5, "mbp", 70.25, 180),
    (6, "norepinephrine_equivalent_dose", 0.1, 240),
    (7, "norepinephrine_equivalent_dose", 0.2, 300),
    (8, "creatinine", 1.1, 4320),
]


def test_timeline_rows(spark):
    rows = TL.build_timeline(_rows(spark)).orderBy("rownum").collect()
    assert [(r.rownum, r.event, r.event_value, r.data_diff_adm_event) for r in rows] == EXPECTED
    assert all(r.stay_id == 1 and r.intime == INTIME for r in rows)


def test_gaps_run_across_kinds(spark):
    gaps = TL.event_gaps(TL.build_timeline(_rows(spark))).orderBy("rownum").collect()
    assert [(r.rownum, r.prev_rownum, r.datetime_diff) for r in gaps] == [
        (2, 1, 0), (3, 2, 59), (4, 3, 60), (5, 4, 60), (6, 5, 60), (7, 6, 60), (8, 7, 4020)]


def test_gaps_skip_missing_predecessor(spark):
    timeline = TL.build_timeline(_rows(spark)).where("rownum <> 3")
    assert sorted(r.rownum for r in TL.event_gaps(timeline).collect()) == [2, 5, 6, 7, 8]


def test_second_stay_gets_only_overlapping_labs(spark):
    rows = TL.build_timeline(_rows(spark, second_stay=True)).collect()
    first = sorted((r.rownum, r.event, r.event_value) for r in rows if r.stay_id == 1)
    second = sorted((r.rownum, r.event, r.event_value) for r in rows if r.stay_id == 2)
    assert first == [(n, e, v) for n, e, v, _ in EXPECTED]
    assert second == [(1, "creatinine", 1.1), (2, "creatinine", 1.2)]


def test_repeated_source_rows_give_repeated_events(spark):
    rows = TL.build_timeline(_rows(spark, repeat_bg=True)).collect()
    assert len(rows) == 10
    assert sorted(r.rownum for r in rows) == list(range(1, 11))


def test_subset_frequency(spark):
    report = R.event_frequency(TL.build_timeline(_rows(spark)), ["mbp", "ph"]).collect()
    assert [(r.event, r.number_of_cases, r.total_count, r.percent) for r in report] == [
        ("mbp", 2, 3, 66.67), ("ph", 1, 3, 33.33)]


def test_same_type_gaps(spark):
    rows = TL.same_type_gaps(TL.build_timeline(_rows(spark))).collect()
    got = sorted((r.event, r.gap_minutes) for r in rows)
    assert got == [("mbp", 60), ("norepinephrine_equivalent_dose", 60)]


def test_same_type_gaps_with_copies_and_ties(spark):
    """Three rows at one time and one later: two zero gaps, then one to the later time."""
    t0 = dt.datetime(2150, 1, 1, 8, 0, 30)
    timeline = spark.createDataFrame(
        [(1, t0, t0, "heart_rate", 80.0), (1, t0, t0, "heart_rate", 80.0), (1, t0, t0, "heart_rate", 81.0),
         (1, t0, t0 + dt.timedelta(seconds=45), "heart_rate", 82.0), (1, t0, t0, "mbp", 70.0),
         (2, t0, t0, "heart_rate", 90.0)],
        "stay_id long, intime timestamp_ntz, charttime timestamp_ntz, event string, event_value double")
    got = sorted((r.stay_id, r.event, r.charttime, r.prev_charttime, r.gap_minutes)
                 for r in TL.same_type_gaps(timeline).collect())
    later = t0 + dt.timedelta(seconds=45)
    assert got == [(1, "heart_rate", t0, t0, 0), (1, "heart_rate", t0, t0, 0),
                   (1, "heart_rate", later, t0, 1)]
