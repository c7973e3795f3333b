"""Data-quality checks on hand-built rows, and round trips through the sinks."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staytrace.operators import join_present
from staytrace.plans import jobs
from staytrace.plans import quality as Q
from staytrace.plans.reports import event_frequency
from staytrace.sources.sinks import read_csv, read_table, replace_table, write_csv_report, write_csv_table
from staytrace.sources.tables import TIMELINE_SCHEMA
from staytrace.sources.workspace import output_path
from tests.conftest import frame, tables

T0 = dt.datetime(2150, 1, 1, 8)


def test_stay_checks(spark):
    stays = frame(spark, "icustays", [
        {"stay_id": 1, "hadm_id": 10, "intime": T0},
        {"stay_id": 2, "hadm_id": 20, "intime": T0}, {"stay_id": 2, "hadm_id": 21, "intime": T0},
        {"stay_id": 3, "hadm_id": None, "intime": T0},
        {"stay_id": None, "hadm_id": 40, "intime": T0},
        {"stay_id": 5, "hadm_id": 50, "intime": None},
    ])
    checked = Q.stay_checks(stays)
    reasons = sorted((r.stay_id or -1, r.reason) for r in Q.rejected_stays(checked).collect())
    assert reasons == [(-1, "null_stay_id"), (2, "duplicate_stay_id"), (2, "duplicate_stay_id"),
                       (3, "null_hadm_id"), (5, "null_intime")]
    assert [r.stay_id for r in Q.valid_stays(checked).collect()] == [1]


def test_emar_reasons_in_order(spark):
    emar = frame(spark, "emar", [
        {"emar_id": "a", "hadm_id": None, "scheduletime": None, "medication": None, "pharmacy_id": None},
        {"emar_id": "b", "hadm_id": 1, "scheduletime": None, "medication": "x", "pharmacy_id": 1},
        {"emar_id": "c", "hadm_id": 1, "scheduletime": T0, "medication": None, "pharmacy_id": 1},
        {"emar_id": "d", "hadm_id": 1, "scheduletime": T0, "medication": "x", "pharmacy_id": None},
        {"emar_id": "e", "hadm_id": 1, "scheduletime": T0, "medication": "x", "pharmacy_id": 9},
        {"emar_id": "f", "hadm_id": 1, "scheduletime": T0, "medication": "x", "pharmacy_id": 1},
    ])
    pharmacy = frame(spark, "pharmacy", [{"pharmacy_id": 1, "route": "SC"}])
    got = sorted(tuple(r) for r in Q.emar_unusable_rows(emar, pharmacy).collect())
    assert got == [("a", "no_admission"), ("b", "no_schedule"), ("c", "no_medication"), ("d", "no_order"),
                   ("e", "missing_order")]


def test_late_records_and_implausible_vitals(spark):
    emar = frame(spark, "emar", [
        {"emar_id": "a", "charttime": T0, "storetime": T0 + dt.timedelta(minutes=60)},
        {"emar_id": "b", "charttime": T0, "storetime": T0 + dt.timedelta(minutes=60, seconds=1)},
    ])
    assert [(r.emar_id, r.delay_minutes) for r in Q.late_emar_records(emar).collect()] == [("b", 60)]
    vitals = frame(spark, "vitalsign", [
        {"stay_id": 1, "charttime": T0, "heart_rate": 0.0, "spo2": 101.0},
        {"stay_id": 1, "charttime": T0, "heart_rate": 80.0, "spo2": 101.0},
        {"stay_id": 1, "charttime": T0, "heart_rate": None, "sbp": -1.0},
        {"stay_id": 1, "charttime": T0, "heart_rate": 80.0, "mbp": float("nan")},
        {"stay_id": 1, "charttime": T0, "heart_rate": 80.0, "spo2": 97.0, "mbp": 70.0},
    ])
    assert sorted(r.reason for r in Q.implausible_vitals(vitals).collect()) == ["heart_rate", "mbp_nan", "pressure", "spo2"]


def test_duplicates_and_orphans(spark):
    bg = frame(spark, "bg", [{"hadm_id": 1, "charttime": T0, "ph": float("nan")}] * 3 + [{"hadm_id": None, "charttime": T0}])
    dup = Q.duplicate_rows(bg, "bg").first()
    assert (dup.rows, dup.distinct_rows, dup.repeated_rows) == (4, 2, 2)
    stays = frame(spark, "icustays", [{"stay_id": 7, "hadm_id": 1, "intime": T0}, {"stay_id": 8, "hadm_id": 1, "intime": T0}])
    o = Q.orphan_rows(bg, "hadm_id", stays, "bg").first()
    assert (o.rows, o.orphans, o.null_key) == (4, 1, 1)


def test_replace_table_replaces_contents_and_schema(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.range(5).withColumn("x", F.lit("a")), path)
    replace_table(spark.range(3).withColumn("y", F.lit(1.5)), path, sort_by=["id"])
    back = read_table(spark, path)
    assert back.columns == ["id", "y"] and back.count() == 3


def test_csv_round_trips(spark, tmp_path):
    rows = [(1, T0, T0 + dt.timedelta(seconds=30), "ph", 7.4, 1, 1), (1, T0, T0 + dt.timedelta(hours=2), "mbp", 93.3, 120, 2),
            (2, T0, T0, "sofa", 3.0, 0, 1)]
    timeline = spark.createDataFrame(rows, TIMELINE_SCHEMA)
    path = str(tmp_path / "timeline_csv")
    write_csv_table(timeline, path, order=["stay_id", "rownum"])
    assert sorted(tuple(r) for r in read_csv(spark, path, TIMELINE_SCHEMA).collect()) == sorted(rows)
    report = event_frequency(timeline, None)
    rpath = str(tmp_path / "report_csv")
    write_csv_report(report, rpath, order=[F.col("number_of_cases").desc(), F.col("event")])
    lines = "".join(open(f).read() for f in sorted((tmp_path / "report_csv").glob("part-*.csv"))).splitlines()
    assert lines[0] == "event,number_of_cases,total_count,percent"
    assert lines[1:] == ["mbp,1,3,33.33", "ph,1,3,33.33", "sofa,1,3,33.33"]


def test_repeated_stay_fails_whatever_else_is_wrong(spark, tmp_path):
    folder = str(tmp_path)
    frame(spark, "icustays", [{"stay_id": 1, "hadm_id": 10, "intime": T0}, {"stay_id": 2, "hadm_id": None, "intime": T0},
                              {"stay_id": 2, "hadm_id": None, "intime": T0}]).write.parquet(f"{folder}/icustays.parquet")
    with pytest.raises(Q.DataQualityError):
        jobs.validated_stays(spark, folder)
    quarantine = spark.read.parquet(output_path(spark, folder, "icustays_quarantine"))
    assert [r.reason for r in quarantine.collect()] == ["null_hadm_id"] * 2


def test_orphans_with_one_dominant_stay_and_many_missing_keys(spark):
    t = tables(spark, icustays=[{"stay_id": 1, "hadm_id": 10, "intime": T0}],
               vitalsign=[{"stay_id": 1}] * 500 + [{"stay_id": 7}] * 3 + [{}] * 40, bg=[{}] * 20 + [{"hadm_id": 10}])
    got = {r.source: (r.rows, r.orphans, r.null_key) for r in Q.orphan_measurements(t).collect()}
    assert got["vitalsign"] == (543, 43, 40)
    assert got["bg"] == (21, 20, 20)
    assert got["sofa"] == (0, 0, 0)


def test_rows_without_a_key_join_apart(spark, capsys):
    rows = spark.createDataFrame([(None, i) for i in range(50)] + [(1, 1), (1, 1), (2, 5)], "k long, v long")
    lookup = spark.createDataFrame([(1, "one"), (None, "none")], "k long, name string").hint("merge")
    joined = join_present(rows, lookup, "k")
    assert Counter(map(tuple, joined.collect())) == Counter(
        [(None, i, None) for i in range(50)] + [(1, 1, "one")] * 2 + [(2, 5, None)])
    joined.explain()
    assert "hashpartitioning(k#" in (plan := capsys.readouterr().out) and ", _spread#" in plan
