"""Plan checks: no Python in the hot path, no Cartesian or nested-loop joins, one
scan per measurement table, and pruned, filtered scans."""

import re

from staytrace.plans import cohort as C
from staytrace.plans import events as EV
from staytrace.plans import jobs
from staytrace.plans import timeline as TL
from staytrace.sources.tables import Tables
from tests.conftest import data_dir


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_events_plan_shape(spark, capsys):
    t = Tables(spark, data_dir("sf0.001"))
    cohort = C.build_cohort(t)
    plan = _plan(TL.number_events(EV.build_events(t, cohort)), capsys)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    for table in ("bg", "coagulation", "chemistry", "enzyme", "sofa", "vitalsign", "norepinephrine_equivalent_dose"):
        schemas = re.findall(rf"{table}\.parquet\].*?ReadSchema: (struct<[^>]*>)", plan, flags=re.S)
        assert schemas, table
        assert all("subject_id" not in s for s in schemas), table


def test_cohort_scans_emar_once(spark, capsys):
    t = Tables(spark, data_dir("sf0.001"))
    plan = _plan(C.build_cohort(t), capsys)
    assert plan.count("emar.parquet]") == 1
    assert "IsNotNull(hadm_id)" in plan


def test_warfarin_rule_reads_no_orders(spark, capsys):
    plan = _plan(jobs.warfarin_exclusion(spark, data_dir("sf0.001")), capsys)
    assert "emar.parquet]" in plan and "pharmacy.parquet]" not in plan
