"""Cohort membership over time, missed doses and first doses, on made-up medication records."""

import pytest

from staytrace.plans import cohort as C
from tests.conftest import tables, ts

ENTRY = ts("2150-01-02 00:00:00")


def _tables(spark, records, outtime=ts("2150-01-04 00:00:00")):
    """One stay per list of ``(medication, scheduletime, storetime, event_txt, route)`` records."""
    emar, pharmacy, stays = [], [], []
    for stay, own in records.items():
        stays.append({"stay_id": stay, "subject_id": stay, "hadm_id": stay, "intime": ENTRY, "outtime": outtime})
        for medication, scheduled, stored, status, route in own:
            order = len(emar) + 1
            emar.append({"emar_id": str(order), "subject_id": stay, "hadm_id": stay, "pharmacy_id": order, "medication": medication,
                         "scheduletime": ts(scheduled), "storetime": ts(stored), "event_txt": status})
            pharmacy.append({"pharmacy_id": order, "subject_id": stay, "hadm_id": stay, "medication": medication, "route": route})
    return tables(spark, icustays=stays, emar=emar, pharmacy=pharmacy)


def _dose(stored, medication="Enoxaparin", scheduled="2150-01-02 06:00:00", status="Administered", route="SC"):
    return medication, scheduled, stored, status, route


HISTORY = {
    1: ([_dose("2150-01-05"), _dose("2150-01-03")], ("2150-01-03", None, None)),
    2: ([_dose("2150-01-03"), _dose("2150-01-04", "Warfarin", status=None)], ("2150-01-03", "2150-01-04", "warfarin")),
    3: ([_dose("2150-01-03"), _dose("2150-01-04", "Heparin", "2150-01-01 06:00:00")], ("2150-01-03", "2150-01-04", "heparin")),
    4: ([_dose("2150-01-03"), _dose("2150-01-04", "Heparin", "2150-01-01 06:00:00"), _dose("2150-01-04", "warfarin")],
        ("2150-01-03", "2150-01-04", "both")),
    5: ([_dose("2150-01-03"), _dose("2150-01-03", "Warfarin")], None),
    6: ([_dose("2150-01-03"), _dose("2150-01-02", "Warfarin")], None),
    7: ([_dose("2150-01-03", status="Held")], None),
}


def test_membership_history(spark):
    t = _tables(spark, {stay: records for stay, (records, _) in HISTORY.items()})
    got = {r.stay_id: tuple(r)[1:] for r in C.membership_history(t).collect()}
    assert got == {stay: (ts(w[0]), w[1] and ts(w[1]), w[2]) for stay, (_, w) in HISTORY.items() if w}
    assert {s for s, row in got.items() if row[1] is None} == {r.stay_id for r in C.build_cohort(t).collect()}


def test_missed_doses(spark):
    def at(time, status, medication="Enoxaparin", route="SC"):
        return _dose("2150-01-09", medication, f"2150-01-{time}:00", status, route)

    given = "Administered"
    records = {
        1: [at("02 06:00", given), at("02 06:00", "Held"), at("02 18:00", "Held"), at("02 20:00", None), at("03 06:01", given),
            at("03 08:00", given, "Heparin", "IV"), at("04 00:00", given), at("04 00:01", given), at("01 23:59", "Held")],
        2: [at("02 06:00", given)],
        # Only the first record, which a stay needs to belong, counts for it.
        3: [at("02 00:00", given), at("02 07:00", "Held", "Aspirin")],
    }
    t = _tables(spark, records)
    assert {tuple(r) for r in C.missed_doses(t).collect()} == {(1, 5, 2, 1441), (2, 1, 0, None), (3, 1, 0, None)}
    open_ended = {r.stay_id: r.scheduled for r in C.missed_doses(_tables(spark, records, outtime=None)).collect()}
    assert open_ended[1] == 6


def test_first_dose_and_inclusion(spark):
    t = _tables(spark, {
        1: [_dose("2150-01-09", "Heparin", "2150-01-02 05:00:30"), _dose("2150-01-09", "ENOXAPARIN 40", "2150-01-02 05:00:30"), _dose("2150-01-09")],
        2: [_dose("2150-01-09", "Porcine heparin", "2150-01-03 00:00:00")],
        3: [_dose("2150-01-09", "Heparin", route="IV")],
    })
    assert {r.stay_id for r in C.include_prophylaxis(t["icustays"], t["emar"], t["pharmacy"]).collect()} == {1, 2}
    assert {tuple(r)[:1] + tuple(r)[2:] for r in C.first_prophylaxis_dose(t).collect()} == {(1, 300, "enoxaparin", 3), (2, 1440, "heparin", 1)}


@pytest.mark.parametrize("rules, removed", [(C.AS_WRITTEN, {1: 1.5, 3: 1.9}), (C.AS_COMMENTED, {2: None, 3: 1.9})])
def test_inr_exclusion(spark, rules, removed):
    stays = [{"stay_id": s, "subject_id": s, "hadm_id": s, "intime": ENTRY} for s in (1, 2, 3, 4)]
    tests = [(1, 2, 1.5), (1, 2, 1.8), (2, 2, 2.0), (3, 2, 1.9), (3, 3, 3.0), (4, 1, 1.0), (4, 4, float("nan")), (4, 5, 1.0)]
    t = tables(spark, icustays=stays, coagulation=[
        {"subject_id": s, "hadm_id": s, "charttime": ts(f"2150-01-0{day} 00:00:01"), "specimen_id": i, "inr": v} for i, (s, day, v) in enumerate(tests)])
    assert {r.stay_id: r.min_inr for r in C.exclude_by_inr(t["icustays"], t["coagulation"], rules).collect()} == removed
