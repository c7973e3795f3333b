"""As-of values, hourly series, vasopressor periods, event orders and charting episodes against brute force."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from staytrace.operators.asof import latest_before
from staytrace.plans.sequences import frequent_sequences
from staytrace.plans.series import hourly_grid
from staytrace.plans.vasopressors import DOSE, vasopressor_periods
from staytrace.sources.tables import SCHEMAS, TIMELINE_SCHEMA
from staytrace.streaming.episodes import TIMES_SCHEMA, charting_episodes, stream_charting_episodes
from tests.conftest import frame, ts

START = ts("2150-01-01 00:00:30")


def minute(n: float) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


def test_latest_before_equals_brute_force(spark):
    draw = random.Random(1)
    # One anchor holds most records; times collide, and some lie after the anchor or too far back.
    records = [(draw.choice([1, 1, 1, 1, 2, 3]), minute(draw.randrange(-3000, 400)), draw.choice("ab"), float(draw.randrange(9))) for _ in range(800)]
    records += [(1, minute(-5), "a", 1.0), (1, minute(-5), "a", 7.0), (9, minute(0), "a", 1.0)]
    anchors = [(1, minute(0)), (2, minute(61)), (3, minute(-1)), (4, minute(0))]
    got = latest_before(spark.createDataFrame(anchors, "k long, at timestamp_ntz"), spark.createDataFrame(records, "k long, t timestamp_ntz, kind string, v double"),
                        "k", "t", "v", "at", 24, by=["kind"])
    want = {}
    for k, at in anchors:
        for kind in "ab":
            if found := [(t, v) for key, t, e, v in records if key == k and e == kind and at - dt.timedelta(hours=24) <= t <= at]:
                want[k, kind] = max(found)[1]
    assert {(r.k, r.kind): r.v for r in got.collect()} == want


def test_hourly_grid(spark):
    rows = [(1, START, minute(m), "ph", v, m, i) for i, (m, v) in enumerate([(65, 7.1), (65, float("nan")), (70, 7.2), (130, 7.3), (130, 7.0), (4320, 7.5)])]
    cohort = spark.createDataFrame([(1, 1, START), (2, 2, START)], "stay_id long, hadm_id long, intime timestamp_ntz")
    grid = hourly_grid(cohort, spark.createDataFrame(rows, TIMELINE_SCHEMA)).collect()
    assert len(grid) == 2 * 14 * 73 and sum(r.readings for r in grid) == 6
    ph = {r.hour: tuple(r)[3:] for r in grid if r.stay_id == 1 and r.event == "ph"}
    assert ph[0] == (0, None, None, None)
    assert ph[1] == (3, 7.2, 7.2, 0)
    assert ph[2] == (2, 7.3, 7.3, 0)
    assert ph[71] == (0, None, 7.3, 69)
    assert ph[72] == (1, 7.5, 7.5, 0)
    assert all(tuple(r)[3:] == (0, None, None, None) for r in grid if r.stay_id == 2)


def test_hourly_grid_ranks_nan_above_numbers_of_the_same_time(spark):
    rows = [(1, START, minute(5), "ph", v, 5, 1) for v in (7.0, float("nan"))]
    cohort = spark.createDataFrame([(1, 1, START)], "stay_id long, hadm_id long, intime timestamp_ntz")
    first = hourly_grid(cohort, spark.createDataFrame(rows, TIMELINE_SCHEMA)).where("event = 'ph' AND hour = 0").first()
    assert first.last_value != first.last_value and first.readings == 2


def _periods(spark, segments):
    cohort = spark.createDataFrame([(s, s, START) for s in {s for s, *_ in segments}], "stay_id long, hadm_id long, intime timestamp_ntz")
    rows = [{"stay_id": s, "starttime": a, "endtime": b, DOSE: d} for s, a, b, d in segments]
    found = vasopressor_periods(cohort, frame(spark, "norepinephrine_equivalent_dose", rows)).collect()
    return sorted((r.stay_id, r.period_start, r.period_end, round(r.hours, 9), round(r.mean_dose, 9), r.max_dose) for r in found)


def test_vasopressor_periods_equal_a_count_by_minute(spark):
    draw = random.Random(2)
    segments = []
    for _ in range(120):
        a = draw.randrange(-200, 4500)
        segments.append((draw.choice([1, 1, 1, 2]), minute(a), minute(a + draw.randrange(0, 90)), draw.choice([0.1, 0.2, 0.5, 0.0, -1.0])))
    segments += [(1, minute(5), None, 9.0), (1, minute(5), minute(9), float("nan")), (1, minute(5), minute(9), None), (3, minute(-9), minute(0), 1.0)]
    dose = defaultdict(float)
    for stay, a, b, d in segments:
        if b and d and d > 0:
            for m in range(max(0, round((a - START).total_seconds() / 60)), min(4320, round((b - START).total_seconds() / 60))):
                dose[stay, m] = max(dose[stay, m], d)
    want = []
    for stay in (1, 2):
        for _, run in itertools.groupby(enumerate(sorted(m for s, m in dose if s == stay)), lambda p: p[1] - p[0]):
            minutes = [m for _, m in run]
            given = [dose[stay, m] for m in minutes]
            want.append((stay, minute(minutes[0]), minute(minutes[-1] + 1), round(len(given) / 60, 9), round(sum(given) / len(given), 9), max(given)))
    assert _periods(spark, segments) == sorted(want)


def test_vasopressor_periods_do_not_depend_on_how_segments_are_written(spark):
    whole = [(1, minute(10.5), minute(200.25), 0.3)]
    split = [(1, minute(10.5), minute(77), 0.3), (1, minute(77), minute(200.25), 0.3), *whole]
    assert _periods(spark, whole) == _periods(spark, split) and len(_periods(spark, whole)) == 1


def test_frequent_sequences_equal_brute_force(spark):
    draw = random.Random(4)
    stays = {s: {e: draw.randrange(6) for e in "abcde" if draw.random() < 0.8} for s in range(40)}
    stays = {s: own for s, own in stays.items() if own}
    timed = [(s, e, minute(t)) for s, own in stays.items() for e, t in own.items()]
    want = {}
    for n in range(1, 6):
        for names in itertools.permutations("abcde", n):
            spans = [own[names[-1]] - own[names[0]] for own in stays.values()
                     if all(e in own for e in names) and all(own[a] < own[b] for a, b in itertools.pairwise(names))]
            if 10 * len(spans) >= len(stays):
                want[">".join(names)] = (n, len(spans), pytest.approx(sum(spans) / len(spans)))
    got = frequent_sequences(spark.createDataFrame(timed, "stay_id long, event string, worst_time timestamp_ntz"))
    assert {r.sequence: (r.length, r.support, r.mean_minutes) for r in got.collect()} == want


def test_frequent_sequences_of_nothing(spark):
    none = spark.createDataFrame([], "stay_id long, event string, worst_time timestamp_ntz")
    assert frequent_sequences(none).collect() == []


def _episodes(df):
    return sorted((r.stay_id, r.episode_start, r.episode_end, r.chart_times, r.pause_minutes or -1) for r in df.collect())


def test_late_chart_times_join_episodes(spark, tmp_path):
    first = [(1, minute(m)) for m in (0, 0, 30, 150, 1400, 1450, 1600)]
    late = [(1, minute(90)), (1, minute(1500)), (2, minute(0)), (1, minute(30))]
    folder = str(tmp_path / "in")
    names = SCHEMAS["vitalsign"].fieldNames()

    def arrive(rows):
        full = [tuple({"stay_id": s, "subject_id": s, "charttime": t}.get(n) for n in names) for s, t in rows]
        spark.createDataFrame(full, T.StructType(SCHEMAS["vitalsign"].fields)).write.mode("append").parquet(f"{folder}/vitalsign.parquet")
        return _episodes(stream_charting_episodes(spark, folder, str(tmp_path / "times"), str(tmp_path / "checkpoint"), max_bytes=1))

    def whole(rows):
        return _episodes(charting_episodes(spark.createDataFrame(rows, TIMES_SCHEMA)))

    # A pause of exactly two hours parts two episodes, also across midnight.
    assert arrive(first) == whole(first) == [
        (1, minute(0), minute(30), 2, -1), (1, minute(150), minute(150), 1, 120),
        (1, minute(1400), minute(1450), 2, 1250), (1, minute(1600), minute(1600), 1, 150)]
    assert arrive(late) == whole(first + late) == [
        (1, minute(0), minute(150), 4, -1), (1, minute(1400), minute(1600), 4, 1250), (2, minute(0), minute(0), 1, -1)]
