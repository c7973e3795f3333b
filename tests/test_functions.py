import datetime as dt

from pyspark.sql import functions as F

from staytrace.functions import add_hours, contains_ci, minutes_between, recorded_or_computed_mbp, startswith_ci, subtract_hours


def test_minutes_between_counts_minute_boundaries(spark):
    rows = [
        (dt.datetime(2150, 1, 1, 10, 0, 59), dt.datetime(2150, 1, 1, 10, 1, 0), 1),
        (dt.datetime(2150, 1, 1, 10, 0, 0), dt.datetime(2150, 1, 1, 10, 0, 59), 0),
        (dt.datetime(2150, 1, 1, 0, 0, 30), dt.datetime(2150, 1, 4, 0, 0, 30), 4320),
        (dt.datetime(1960, 1, 1, 0, 0, 30), dt.datetime(1960, 1, 1, 0, 1, 0), 1),
        (dt.datetime(2150, 1, 1, 10, 1, 0), dt.datetime(2150, 1, 1, 10, 0, 59), -1),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want long")
    got = df.select(minutes_between("a", "b").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_minutes_between_ignores_session_time_zone(spark):
    # A wall-clock span across a daylight-saving change in New York.
    df = spark.createDataFrame([(dt.datetime(2021, 3, 14, 1, 30), dt.datetime(2021, 3, 14, 3, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(minutes_between("a", "b")).first()[0] == 91
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_hour_arithmetic_keeps_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2150, 1, 1, 0, 0, 30),)], "t timestamp_ntz")
    r = df.select(add_hours("t", 72).alias("a"), subtract_hours("t", 48).alias("s")).first()
    assert r.a == dt.datetime(2150, 1, 4, 0, 0, 30)
    assert r.s == dt.datetime(2149, 12, 30, 0, 0, 30)


def test_mean_pressure_rounds_computed_value_only(spark):
    df = spark.createDataFrame(
        [(None, 120.0, 80.0), (70.25, 120.0, 80.0), (None, 121.0, None), (float("nan"), None, None), (None, 100.0, 65.0)],
        "mbp double, sbp double, dbp double")
    got = [r[0] for r in df.select(recorded_or_computed_mbp()).collect()]
    assert got[0] == 93.3 and got[1] == 70.25 and got[2] is None
    assert got[3] != got[3]
    assert got[4] == 76.7


def test_case_insensitive_matching(spark):
    df = spark.createDataFrame([("Enoxaparin Sodium",), ("Porcine heparin",), ("HEPARIN",), (None,)], "m string")
    got = df.select(contains_ci(F.col("m"), "heparin").alias("c"), startswith_ci("m", "HEPARIN").alias("p")).collect()
    assert [r.c for r in got] == [False, True, True, None]
    assert [r.p for r in got] == [False, False, True, None]
