"""Streams and incremental upkeep: results equal the batch jobs, restarts add nothing."""

import datetime as dt
import os
from collections import Counter

import pytest
from staytrace.streaming import ingest
from staytrace.streaming.ingest import ingest_emar
from staytrace.streaming.landing import land
from tests.conftest import data_dir, frame


def _rows(df):
    """Rows as a multiset; NaN is made comparable."""
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_emar_ingest_keeps_latest_and_survives_restart(spark, tmp_path):
    t0 = dt.datetime(2150, 1, 1, 8)
    rows = [
        {"emar_id": "1-1", "subject_id": 1, "hadm_id": 10, "emar_seq": 1, "medication": "Heparin", "charttime": t0,
         "storetime": t0},
        {"emar_id": "1-1", "subject_id": 1, "hadm_id": 10, "emar_seq": 1, "medication": "Heparin Sodium",
         "charttime": t0, "storetime": t0 + dt.timedelta(hours=3)},
        {"emar_id": "1-1", "subject_id": 1, "hadm_id": 10, "emar_seq": 1, "medication": "Heparin", "charttime": t0,
         "storetime": t0},
        {"emar_id": "2-1", "subject_id": 2, "hadm_id": None, "emar_seq": 1, "medication": None, "charttime": t0,
         "storetime": t0},
    ]
    root = str(tmp_path / "in")
    frame(spark, "emar", rows).coalesce(1).write.parquet(os.path.join(root, "emar.parquet"))
    target, ckpt = str(tmp_path / "emar_by_id"), str(tmp_path / "ckpt")
    first = _rows(ingest_emar(spark, root, target, ckpt, buckets=4))
    again = _rows(ingest_emar(spark, root, target, ckpt, buckets=4))
    assert first == again
    assert sorted((r[0], r[6]) for r in first) == [("1-1", "Heparin Sodium"), ("2-1", None)]

    # A correction, an outdated version and a new record, one file each, so in batches of their own.
    later = [rows[3] | {"medication": "Warfarin", "storetime": t0 + dt.timedelta(hours=1)},
             rows[0] | {"medication": "Outdated", "storetime": t0 - dt.timedelta(hours=1)}, rows[0] | {"emar_id": "3-1"}]
    for row in later:
        frame(spark, "emar", [row]).coalesce(1).write.mode("append").parquet(os.path.join(root, "emar.parquet"))
    got = ingest_emar(spark, root, target, ckpt, buckets=4, max_bytes=1)
    assert sorted((r.emar_id, r.medication) for r in got.collect()) == [("1-1", "Heparin Sodium"), ("2-1", "Warfarin"), ("3-1", "Heparin")]


def test_records_landed_by_a_failed_run_are_merged_by_the_next(spark, tmp_path, monkeypatch):
    t0 = dt.datetime(2150, 1, 1, 8)
    root, target, ckpt = str(tmp_path / "in"), str(tmp_path / "emar_by_id"), str(tmp_path / "ckpt")
    row = {"emar_id": "1-1", "subject_id": 1, "hadm_id": 10, "emar_seq": 1, "medication": "Heparin", "charttime": t0, "storetime": t0}
    frame(spark, "emar", [row]).write.parquet(os.path.join(root, "emar.parquet"))

    def fail(*args, **options):
        raise OSError("no space left")
    with monkeypatch.context() as broken:
        broken.setattr(ingest, "merge_into", fail)
        with pytest.raises(OSError):
            ingest_emar(spark, root, target, ckpt)
    assert [r.emar_id for r in ingest_emar(spark, root, target, ckpt).collect()] == ["1-1"]


def _hourly_canon(df):
    """Hourly rows with means to 8 significant digits (sums may add in any order)."""
    def canon(v):
        if isinstance(v, float):
            return "NaN" if v != v else float(f"{v:.8g}")
        return v
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def test_hourly_vitals_fold_counts_late_rows_and_ignores_replays(spark, tmp_path):
    from staytrace.streaming.vitals import hourly_partials, hourly_vitals, read_hourly

    t0 = dt.datetime(2150, 1, 1, 8, 10)
    rows = [
        {"stay_id": 1, "subject_id": 1, "charttime": t0, "heart_rate": 80.0, "mbp": 70.0, "spo2": 97.0},
        {"stay_id": 1, "subject_id": 1, "charttime": t0 + dt.timedelta(minutes=40), "heart_rate": 90.0, "spo2": 95.0},
        {"stay_id": 1, "subject_id": 1, "charttime": t0 + dt.timedelta(minutes=55), "heart_rate": None},
        {"stay_id": 2, "subject_id": 2, "charttime": t0, "heart_rate": float("nan"), "mbp": None, "spo2": None},
        # A row for the first hour of stay 1, arriving two batches later.
        {"stay_id": 1, "subject_id": 1, "charttime": t0 + dt.timedelta(minutes=5), "heart_rate": 100.0, "mbp": 60.0,
         "spo2": 91.0},
    ]
    batches = [rows[:2], rows[2:4], rows[4:]]
    target = str(tmp_path / "hourly")
    for batch_id, part in enumerate(batches):
        before = {p: p.stat().st_mtime_ns for p in (tmp_path / "hourly").rglob("*.parquet")}
        land(hourly_partials(frame(spark, "vitalsign", part)), batch_id, target)
        assert all(p.stat().st_mtime_ns == changed for p, changed in before.items())
        if batch_id == 1:
            # The same batch again, as after a failure before its commit.
            land(hourly_partials(frame(spark, "vitalsign", part)), batch_id, target)
    got = _hourly_canon(read_hourly(spark, target))
    want = _hourly_canon(hourly_vitals(frame(spark, "vitalsign", rows)))
    assert got == want
    assert sum(n for r, n in got.items() if r[0] == 1) == 2  # stay 1: hours 08:00 and 09:00


def test_hourly_vitals_stream_equals_batch_sql(spark, tmp_path):
    import duckdb

    from staytrace.streaming.vitals import VITALS_HOURLY_SQL, stream_hourly_vitals

    source = data_dir("odd")
    target, ckpt = str(tmp_path / "hourly"), str(tmp_path / "ckpt")
    got = stream_hourly_vitals(spark, source, target, ckpt)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW vitalsign AS SELECT * FROM read_parquet('{source}/vitalsign.parquet')")
    want = con.execute(VITALS_HOURLY_SQL).fetchall()
    con.close()
    assert _hourly_canon(got) == Counter(
        tuple("NaN" if isinstance(v, float) and v != v else (float(f"{v:.8g}") if isinstance(v, float) else v)
              for v in r) for r in want)
    again = stream_hourly_vitals(spark, source, target, ckpt)
    assert _hourly_canon(again) == _hourly_canon(got)
