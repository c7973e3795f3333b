"""Matching and course groups: the rules they keep, on small random rows."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from staytrace.operators import matching
from staytrace.plans import comparison
from staytrace.plans.courses import group_courses, hourly_courses
from staytrace.plans.events import EVENTS
from staytrace.sources.tables import TIMELINE_SCHEMA
from tests.conftest import ts


def _check(rows, pairs, caliper):
    """No row is used twice, partners are near, and no two rows both prefer each other."""
    score = {k: s for k, _, s in rows}
    group = {k: g for k, g, _ in rows}
    partner = {**{a: b for a, b in pairs}, **{b: a for a, b in pairs}}
    assert len(partner) == 2 * len(pairs) and all(group[a] and not group[b] for a, b in pairs)
    gap = {k: abs(score[k] - score[partner[k]]) if k in partner else math.inf for k in score}
    assert all(gap[k] <= caliper for k in partner)
    for a, b in itertools.product([k for k in score if group[k]], [k for k in score if not group[k]]):
        distance = abs(score[a] - score[b])
        assert distance > caliper or distance >= gap[a] or distance >= gap[b]


def test_change_after_dose(spark):
    draw = random.Random(5)

    def at(hour):
        return ts("2150-01-01") + dt.timedelta(hours=hour)
    doses = [(s, at(s), "heparin" if s % 2 else "enoxaparin") for s in range(12)]
    values = [1.0, 1.5, 2.0, 4.5, math.nan]
    rows = [(draw.randrange(13), at(draw.choice([-3, 0, 1, 2, 5, 11, 12, 24, 30, 35, 36])), draw.choice(["inr", "ptt", "lactate"]), draw.choice(values))
            for _ in range(150)]
    want = {}
    for stay, dose, drug in doses:
        for event in ("inr", "ptt"):
            own = [(t, v) for s, t, e, v in rows if (s, e) == (stay, event) and not math.isnan(v)]
            before = max((r for r in own if dose - dt.timedelta(hours=24) <= r[0] <= dose), default=(None, None))[1]
            after = max((v for t, v in own if dose < t <= dose + dt.timedelta(hours=24)), default=None)
            if before is not None or after is not None:
                want[stay, event] = (drug, before, after, None if None in (before, after) else after - before)
    assert any(None in w for w in want.values()) and any(None not in w for w in want.values())
    got = comparison.change_after_dose(
        spark.createDataFrame(doses, "stay_id long, first_dose_time timestamp_ntz, drug string"),
        spark.createDataFrame(rows, "stay_id long, charttime timestamp_ntz, event string, event_value double")).collect()
    assert len(got) == len(want) and {(r.stay_id, r.event): tuple(r)[1:2] + tuple(r)[3:] for r in got} == want


@pytest.mark.parametrize("seed, span, caliper", [(1, 40, 3), (2, 1000, 25), (3, 1, 5), (4, 300, 0)])
def test_match_nearest(spark, monkeypatch, seed, span, caliper):
    monkeypatch.setattr(matching, "PAIRS_PER_ROW", 7)
    draw = random.Random(seed)
    # A third of the rows, mostly of one group, share one score.
    rows = [(k, draw.random() < 0.4, draw.randrange(-span, span)) for k in range(200)] + [(1000 + k, draw.random() < 0.9, 5) for k in range(100)]
    df = spark.createDataFrame(rows, "id long, first boolean, score long")
    pairs = [tuple(r) for r in matching.match_nearest(df, "id", "first", "score", caliper).collect()]
    assert pairs
    _check(rows, pairs, caliper)


def test_one_group_matches_nothing(spark):
    df = spark.createDataFrame([(k, True, 0) for k in range(5)], "id long, first boolean, score long")
    assert matching.match_nearest(df, "id", "first", "score", 9).collect() == []


def _made_up_groups(spark, drugs):
    draw = random.Random(7)
    groups = [(k, drugs[k % 3 == 0], bool(k % 7 == 0)) for k in range(300)]
    values = [(k, e, draw.gauss(1 if k % 3 else 2, 1)) for k in range(300) for e in EVENTS[:3] if draw.random() < 0.7]
    return (spark.createDataFrame(groups, "stay_id long, drug string, died_in_hospital boolean"),
            spark.createDataFrame(values, "stay_id long, event string, event_value double"))


def test_matched_comparison(spark):
    groups, values = _made_up_groups(spark, comparison.DRUGS)
    matched = comparison.matched_pairs(comparison.propensity(groups, values).persist())
    rows = matched.collect()
    assert len(rows) == 300 and all(math.isfinite(r.score) for r in rows)
    share = sum(r.drug == "enoxaparin" for r in rows) / 300
    assert sum(1 / (1 + math.exp(-r.score)) for r in rows) / 300 == pytest.approx(share, abs=0.02)
    deviation = matched.agg(F.stddev_samp("score")).first()[0]
    pairs = [(r.stay_id, r.partner_stay_id) for r in rows if r.drug == "enoxaparin" and r.partner_stay_id is not None]
    _check([(r.stay_id, r.drug == "enoxaparin", r.score) for r in rows], pairs, 0.2 * deviation)
    report = {r.event: r for r in comparison.balance_after_matching(matched, values).collect()}
    assert all(abs(report[e].after) < abs(report[e].before) for e in EVENTS[:3]) and report[EVENTS[5]].before is None
    assert {r.drug: r.stays for r in comparison.deaths_among_matched(matched).collect()} == {d: len(pairs) for d in comparison.DRUGS}


def test_comparison_without_a_second_drug(spark):
    groups, values = _made_up_groups(spark, ("heparin", "heparin"))
    rows = comparison.matched_pairs(comparison.propensity(groups, values)).collect()
    assert len(rows) == 300 and {(r.score, r.partner_stay_id) for r in rows} == {(None, None)}


def test_course_of_a_stay(spark):
    start = ts("2150-01-01 00:00:00")
    rows = [(1, start, start, "sofa", v, m, i) for i, (m, v) in enumerate([(150, 4.0), (300, 2.0)])] + [(2, start, start, "ph", 7.0, 1, 1)]
    cohort = spark.createDataFrame([(1, 1, start), (2, 2, start)], "stay_id long, hadm_id long, intime timestamp_ntz")
    (found,) = hourly_courses(cohort, spark.createDataFrame(rows, TIMELINE_SCHEMA), "sofa").collect()
    assert (found.stay_id, found.course) == (1, [4.0] * 5 + [2.0] * 68)


@pytest.mark.parametrize("kinds", [0, 1, 3, 4, 60])
def test_course_groups(spark, kinds):
    draw = random.Random(kinds)
    shapes = [[float(draw.randrange(12)) + h * draw.choice([0, 1, -1]) for h in range(6)] for _ in range(kinds)]
    courses = {k: shapes[k % kinds] for k in range(90)} if kinds else {}
    grouped, means = group_courses(spark.createDataFrame(list(courses.items()), "stay_id long, course array<double>"))
    rows, means = {r.stay_id: r for r in grouped.collect()}, {r.group_no: r for r in means.collect()}
    assert set(rows) == set(courses) and set(means) == set(range(1, min(kinds, 4) + 1))
    assert len({(tuple(courses[k]), r.group_no) for k, r in rows.items()}) == kinds
    levels = []
    for number, group in sorted(means.items()):
        own = [courses[k] for k, r in rows.items() if r.group_no == number]
        assert len(own) == group.stays and group.mean_course == pytest.approx([sum(v) / len(own) for v in zip(*own)])
        levels.append(sum(group.mean_course))
    assert levels == sorted(levels)
    for k, r in rows.items():
        assert r.distance == pytest.approx(math.dist(courses[k], means[r.group_no].mean_course), abs=1e-9)
        assert r.distance <= min(math.dist(courses[k], m.mean_course) for m in means.values()) + 1e-6
