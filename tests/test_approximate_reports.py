"""Approximate reports against brute force on the small tables with odd rows.

Each approximate value must stay within the bound its report promises:
quantiles are actual values whose rank is within 1% of the exact rank, and
distinct-stay counts are within 5% of the exact count.
"""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staytrace.plans import jobs, reports, timeline
from staytrace.plans.events import SOURCES
from staytrace.sources.tables import Tables
from tests.conftest import data_dir

SOURCE = data_dir("odd")


@pytest.fixture(scope="module")
def saved(spark):
    return jobs.current_timeline(spark, SOURCE)


def _rank_ok(values, q, got):
    """``got`` is one of ``values`` and some position holding it lies within
    0.01 * n of the exact rank ceil(q * n) (1-based, ascending)."""
    ordered = sorted(values)
    n = len(ordered)
    want = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return bool(ranks) and min(abs(r - want) for r in ranks) <= 0.01 * n


def test_value_quantiles_within_rank_bound(saved):
    values = defaultdict(list)
    for r in saved.where(~F.isnan("event_value")).select("event", "event_value").collect():
        values[r.event].append(r.event_value)
    rows = reports.approx_event_value_quantiles(saved).collect()
    assert {r.event for r in rows} == set(values)
    for r in rows:
        assert r.n == len(values[r.event])
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(values[r.event], q, got), (r.event, q, got)


def test_gap_quantiles_within_rank_bound(saved):
    gaps = timeline.event_gaps(saved)
    values = defaultdict(list)
    for r in gaps.select("event", "datetime_diff").collect():
        values[r.event].append(r.datetime_diff)
    rows = reports.approx_gap_quantiles(gaps).collect()
    assert {r.event for r in rows} == set(values)
    for r in rows:
        assert r.pairs == len(values[r.event])
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values[r.event], q, got), (r.event, q, got)


def test_distinct_stays_within_five_percent(spark):
    t = Tables(spark, SOURCE)
    stays = {r.stay_id: r.hadm_id for r in t["icustays"].select("stay_id", "hadm_id").collect()}
    by_admission = defaultdict(set)
    for stay, hadm in stays.items():
        if hadm is not None:
            by_admission[hadm].add(stay)
    exact = defaultdict(set)
    for spec in SOURCES:
        for r in reports.wide_rows(t[spec.table], spec).collect():
            for event in spec.events():
                if r[event] is None:
                    continue
                key = r[spec.key]
                exact[event] |= by_admission.get(key, set()) if spec.key == "hadm_id" else (
                    {key} if key in stays else set())
    got = {r.event: r.stays for r in reports.approx_distinct_stays_per_event(t).collect()}
    want = {e: len(s) for e, s in exact.items() if s}
    assert set(got) == set(want)
    for event, n in want.items():
        assert abs(got[event] - n) <= 0.05 * n, (event, got[event], n)
