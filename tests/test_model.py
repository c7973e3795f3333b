"""The outcome model: balanced class weights, valid probabilities, some signal."""


from staytrace.plans import jobs
from tests.conftest import data_dir


def test_outcome_model(spark):
    rows = jobs.cohort_outcome_model(spark, data_dir("sf0.1")).collect()
    assert len({r.stay_id for r in rows}) == len(rows)
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    train = [r for r in rows if r.split == "train"]
    pos = [r for r in train if r.label == 1.0]
    neg = [r for r in train if r.label == 0.0]
    assert pos and neg
    assert abs(sum(r.weight for r in pos) - sum(r.weight for r in neg)) < 1e-6
    mean = lambda rs: sum(r.probability for r in rs) / len(rs)
    assert mean(pos) > mean(neg)
    test = [r for r in rows if r.split == "test"]
    assert test
