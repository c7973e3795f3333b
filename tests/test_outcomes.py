"""Outcomes, survival, held-out evaluation and its ranks, on small hand-built rows."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from staytrace.plans import outcomes
from staytrace.plans.events import EVENTS
from tests.conftest import frame, ts

DAY1, DAY2, DAY3, DAY4 = (ts(f"2150-01-0{d} 10:00:59") for d in (1, 2, 3, 4))

# (outtime, deathtime) of a stay that enters on day 2, and its two labels.
CASES = {
    "survived": (DAY3, None, False, False),
    "died before entry": (DAY3, DAY1, False, False),
    "died on entry": (DAY3, DAY2, True, True),
    "died on exit": (DAY3, DAY3, True, True),
    "died on a ward": (DAY3, DAY4, False, True),
    "no exit, survived": (None, None, False, False),
    "no exit, died": (None, DAY3, None, True),
    "no exit, died before": (None, DAY1, False, False),
}


def test_outcome_labels(spark):
    stays = [{"stay_id": i, "hadm_id": i, "subject_id": i, "intime": DAY2, "outtime": out} for i, (out, *_) in enumerate(CASES.values())]
    admissions = [{"hadm_id": i, "subject_id": i, "admittime": DAY1, "deathtime": death} for i, (_, death, *_) in enumerate(CASES.values())]
    stays.append({"stay_id": 99, "hadm_id": 99, "subject_id": 99, "intime": DAY2, "outtime": DAY3})
    icu = frame(spark, "icustays", stays)
    rows = outcomes.outcome_labels(icu.select("stay_id", "hadm_id", "intime"), icu, frame(spark, "admissions", admissions)).collect()
    got = {r.stay_id: (r.died_in_icu, r.died_in_hospital) for r in rows}
    assert got == {**{i: case[2:] for i, case in enumerate(CASES.values())}, 99: (None, None)}
    assert {r.stay_id: r.minutes_to_death for r in rows if r.minutes_to_death is not None} == {2: 0, 3: 1440, 4: 2880, 6: 1440}


def test_survival_curve_by_hand(spark):
    rows = [("a", 1, True), ("a", 1, True), ("a", 2, False), ("a", 3, True), ("a", 3, False), ("b", 0, True)]
    got = outcomes.survival_curves(spark.createDataFrame(rows, "drug string, day long, died boolean"), "drug").orderBy("drug", "day").collect()
    assert [tuple(r)[:5] for r in got] == [("a", 1, 5, 2, 0), ("a", 2, 3, 0, 1), ("a", 3, 2, 1, 1), ("b", 0, 1, 1, 0)]
    assert [r.survival for r in got] == pytest.approx([0.6, 0.6, 0.3, 0.0])


@pytest.fixture(scope="module")
def evaluated(spark):
    """Made-up stays in which a high lactate goes with death, and the last fold has none."""
    draw = random.Random(5)
    rows = []
    for i in range(200):
        died = draw.random() < 0.3 and i % 5 != 4
        rows.append((i, i % 5, died, draw.gauss(6 if died else 2, 1), None if i % 3 else draw.gauss(5, 1)))
    df = spark.createDataFrame(rows, "stay_id long, fold long, died boolean, high_lactate double, high_sofa double")
    return df.withColumns({f"n_{e}": F.lit(1.0) for e in EVENTS[:2]})
