"""The saved timeline is reused while its inputs are unchanged and rebuilt when they change."""

from pyspark.sql import functions as F

from staytrace.plans import jobs
from staytrace.sources.tables import SCHEMAS, table_path
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def _copy_inputs(spark, target):
    for name in SCHEMAS:
        spark.read.parquet(table_path(data_dir("sf0.001"), name)).write.parquet(table_path(target, name))


def test_timeline_rebuilt_only_when_inputs_change(spark, tmp_path, monkeypatch):
    source = str(tmp_path / "tables")
    _copy_inputs(spark, source)
    builds = []
    original = jobs.save_timeline
    monkeypatch.setattr(jobs, "save_timeline", lambda *a, **k: builds.append(1) or original(*a, **k))

    first = jobs.current_timeline(spark, source).count()
    again = jobs.current_timeline(spark, source).count()
    assert (len(builds), first, again) == (1, again, first)

    # A late copy of one vital-sign row of a cohort stay inside its window:
    # the stay gains events, so the saved table must be rebuilt.
    stay = jobs.current_timeline(spark, source).where(F.col("event") == "heart_rate").first()
    vitals = spark.read.parquet(table_path(source, "vitalsign"))
    late = vitals.where((F.col("stay_id") == stay.stay_id) & (F.col("charttime") == stay.charttime)).limit(1)
    late.write.mode("append").parquet(table_path(source, "vitalsign"))

    grown = jobs.current_timeline(spark, source)
    assert len(builds) == 2
    assert grown.count() > first
    fresh = jobs._timeline(jobs._tables(spark, source))
    assert _rows(grown) == _rows(fresh)


def test_refresh_of_the_saved_table(spark, tmp_path, monkeypatch):
    source = str(tmp_path / "tables")
    _copy_inputs(spark, source)
    monkeypatch.setattr(jobs, "BUCKET_ROWS", 100)
    path = jobs.save_timeline(spark, source)
    before = {f for f in spark.read.parquet(path).inputFiles()}
    assert len(before) > 5
    stay = jobs.read_saved_timeline(spark, path).where(F.col("event") == "heart_rate").first()
    vitals = table_path(source, "vitalsign")
    late = spark.read.parquet(vitals).where((F.col("stay_id") == stay.stay_id) & (F.col("charttime") == stay.charttime)).limit(1)
    late = spark.createDataFrame(late.collect(), late.schema)
    late.write.mode("append").parquet(vitals)

    refreshed = _rows(jobs.refresh_saved_timeline(spark, source, {"vitalsign": late}))
    assert refreshed == _rows(jobs._timeline(jobs._tables(spark, source)))
    # One stay changed, so the files of all other buckets are the ones written first.
    after = {f for f in spark.read.parquet(path).inputFiles()}
    assert 0 < len(before - after) < len(before) / 2
    monkeypatch.setattr(jobs, "save_timeline", None)
    assert _rows(jobs.current_timeline(spark, source)) == refreshed


def test_failed_build_is_not_taken_as_current(spark, tmp_path):
    source = str(tmp_path / "tables")
    _copy_inputs(spark, source)
    path = jobs.save_timeline(spark, source)
    from staytrace.sources.versions import read_stamp, write_stamp

    assert read_stamp(spark, path) is not None
    write_stamp(spark, path, None)  # as left by a build that stopped half-way
    assert read_stamp(spark, path) is None
    assert jobs.read_saved_timeline(spark, path).count() > 0
