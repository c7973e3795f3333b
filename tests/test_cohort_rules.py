"""Hand-built cohort cases: one stay per admission, records timed from ICU entry."""

import datetime as dt

import pytest

from staytrace.plans import cohort as C
from tests.conftest import tables

H = dt.timedelta(hours=1)
S = dt.timedelta(seconds=1)
BASE = ("Enoxaparin Sodium", 1 * H)

# case: (records, written, commented); a record is (medication, offset, extras) where extras may set
# event_txt, route (default "SC") or order=False for a missing pharmacy row.
CASES = {
    1: ([("Enoxaparin Sodium", 0 * H, {})], True, True),
    2: ([("Enoxaparin Sodium", 24 * H, {})], True, True),
    3: ([("Enoxaparin Sodium", 24 * H + S, {})], False, False),
    4: ([("Porcine heparin", 1 * H, {})], True, True),
    5: ([("Heparin", 1 * H, {"route": "IV"})], False, False),
    6: ([("Heparin", 1 * H, {"route": "sc"})], False, False),
    7: ([("Enoxaparin Sodium", 1 * H, {"event_txt": "Not Given"})], False, False),
    8: ([("Enoxaparin Sodium", 1 * H, {"order": False})], False, False),
    9: ([("Enoxaparin Sodium", 1 * H, {"route": None})], True, True),
    10: ([(*BASE, {}), (*BASE, {})], True, True),
    11: ([(*BASE, {}), ("Warfarin", 200 * H, {"event_txt": "Not Given"})], False, True),
    12: ([(*BASE, {}), ("Coumadin (Warfarin Sodium)", 200 * H, {})], True, True),
    13: ([(*BASE, {}), ("Coumadin", -48 * H, {})], False, False),
    14: ([(*BASE, {}), ("Coumadin", -48 * H - S, {})], True, True),
    15: ([(*BASE, {}), ("Heparin", -1 * H, {"route": "IV"})], True, False),
    16: ([(*BASE, {}), ("Heparin", -1 * H, {})], False, True),
    17: ([(*BASE, {}), ("Heparin", -1 * H, {"order": False})], True, True),
    18: ([(*BASE, {}), ("Porcine heparin", -1 * H, {})], True, True),
    19: ([("Heparin", 0 * H, {})], False, True),
}
INR_CASES = {20: (1.5, False, True), 21: (2.0, True, False)}


def _build(spark):
    stays, emar, pharmacy, coag = [], [], [], []
    pid = 0
    for case in list(CASES) + list(INR_CASES):
        intime = dt.datetime(2150, 1, 1, 10) + dt.timedelta(days=20 * case)
        stays.append({"stay_id": case, "subject_id": case, "hadm_id": 100 + case, "intime": intime})
        records = CASES[case][0] if case in CASES else [(*BASE, {})]
        for med, offset, extra in records:
            pid += 1
            emar.append({"emar_id": f"{case}-{pid}", "subject_id": case, "hadm_id": 100 + case, "pharmacy_id": pid,
                         "medication": med, "event_txt": extra.get("event_txt", "Administered"),
                         "scheduletime": intime + offset, "charttime": intime + offset, "storetime": intime + offset})
            if extra.get("order", True):
                pharmacy.append({"pharmacy_id": pid, "subject_id": case, "hadm_id": 100 + case, "medication": med,
                                 "route": extra.get("route", "SC")})
        if case in INR_CASES:
            coag.append({"subject_id": case, "hadm_id": 100 + case, "charttime": intime + 2 * H, "specimen_id": case,
                         "inr": INR_CASES[case][0]})
    return tables(spark, icustays=stays, emar=emar, pharmacy=pharmacy, coagulation=coag)


@pytest.fixture(scope="module")
def case_tables(spark):
    return _build(spark)


@pytest.mark.parametrize("rules, column", [(C.AS_WRITTEN, 1), (C.AS_COMMENTED, 2)])
def test_cohort_cases(case_tables, rules, column):
    rows = C.build_cohort(case_tables, rules).collect()
    got = sorted(r.stay_id for r in rows)
    want = sorted(c for c, spec in CASES.items() if spec[column]) + [20, 21]
    assert got == want
    assert len(rows) == len(set(got))


@pytest.mark.parametrize("rules, column", [(C.AS_WRITTEN, 1), (C.AS_COMMENTED, 2)])
def test_inr_rule_cases(case_tables, rules, column):
    got = {r.stay_id for r in C.build_cohort(case_tables, rules, use_inr=True).collect()}
    for case, spec in INR_CASES.items():
        assert (case in got) == spec[column], case


def test_exclusion_lists_ignore_inclusion(case_tables):
    t = case_tables
    warf = {r.stay_id for r in C.exclude_warfarin(t["icustays"], t["emar"]).collect()}
    hep = {r.stay_id for r in C.exclude_prior_heparin(t["icustays"], t["emar"], t["pharmacy"]).collect()}
    assert warf == {11, 13}
    assert hep == {16, 19}


def test_attrition_counts(case_tables):
    rows = {(r.rules, r.step): r.stays for r in C.cohort_attrition(case_tables).collect()}
    assert rows[("as_written", "stays")] == 21
    not_included = {3, 5, 6, 7, 8}
    assert rows[("as_written", "included")] == len(CASES) - len(not_included) + len(INR_CASES)
    assert rows[("as_written", "cohort")] == sum(1 for spec in CASES.values() if spec[1]) + 2
    assert rows[("as_commented", "cohort")] == sum(1 for spec in CASES.values() if spec[2]) + 2
    assert rows[("as_written", "inr_excluded")] == 1
    assert rows[("as_commented", "inr_excluded")] == 1
