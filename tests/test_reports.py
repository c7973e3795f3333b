"""The published frequency report: shares, total and order from its counts."""

from staytrace.operators.aggregates import share_of_total, sort_by_count

# Event counts of the published report and its percentages, in its row order.
PUBLISHED = [
    ("sofa", 609716, 67.27), ("creatinine", 61010, 6.73), ("baseexcess", 36538, 4.03), ("ph", 36538, 4.03),
    ("ptt", 30797, 3.4), ("pt", 30280, 3.34), ("inr", 30279, 3.34), ("lactate", 24813, 2.74),
    ("ast", 18908, 2.09), ("alt", 18627, 2.06), ("albumin", 8830, 0.97),
]


def test_published_report(spark):
    counts = spark.createDataFrame([(e, n) for e, n, _ in reversed(PUBLISHED)], "event string, number_of_cases long")
    rows = sort_by_count(share_of_total(counts)).collect()
    assert [(r.event, r.number_of_cases, r.total_count, r.percent) for r in rows] == [
        (e, n, 906336, p) for e, n, p in PUBLISHED]


def test_empty_report_has_no_rows(spark):
    counts = spark.createDataFrame([], "event string, number_of_cases long")
    assert share_of_total(counts).collect() == []
