"""number_within and pair_with_previous against a brute-force numbering."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staytrace.operators import numbering
from staytrace.operators.numbering import number_within, pair_with_previous


def _data(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(6):
        for _ in range(rnd.randint(1, 40)):
            b = rnd.randint(0, 5)
            rows.append((g, b, float(rnd.choice([0.5, 1.5, 2.5])), rnd.choice(["x", "y"])))
    rows += [(99, 3, 1.0, "x")] * 500          # one hot group made of copies
    rows += [(98, 1, -0.0, "x"), (98, 1, 0.0, "x"), (98, 2, float("nan"), "y")]
    return spark.createDataFrame(rows, "g long, b long, v double, s string")


@pytest.mark.parametrize("at_once", [10_000, 7])
def test_numbers_match_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(numbering, "COPIES_AT_ONCE", at_once)
    df = _data(spark)
    got = number_within(df, ["g"], ["b", "v", "s"], bucket="b").collect()
    brute = df.withColumn("rownum", F.row_number().over(Window.partitionBy("g").orderBy("b", "v", "s"))).collect()
    assert sorted((r.g, r.rownum, r.b, r.s) for r in got) == sorted((r.g, r.rownum, r.b, r.s) for r in brute)
    per_group = {}
    for r in got:
        per_group.setdefault(r.g, []).append(r.rownum)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_group.values())
    assert len(got) == df.count()


def test_negative_zero_kept(spark):
    got = number_within(_data(spark).where("g = 98"), ["g"], ["b", "v"], bucket="b").collect()
    values = sorted(str(r.v) for r in got)
    assert values == ["-0.0", "0.0", "nan"]


def test_pairing_uses_sequence_numbers(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 4, "c"), (2, 1, "d")], "g long, n long, x string")
    got = sorted((r.g, r.n, r.prev_n, r.x, r.prev_x) for r in pair_with_previous(df, ["g"], "n").collect())
    assert got == [(1, 2, 1, "b", "a")]
