"""Aggregation helpers: first sightings, shares of a total, count ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_time_per_value(df: DataFrame, keys: Sequence[str], value: str, time: str) -> DataFrame:
    """Earliest ``time`` at which each distinct ``value`` appears for each key.

    Values 0.1, 0.2, 0.1 give two rows: this is a first sighting per value,
    not a change log.
    """
    return df.groupBy(*keys, value).agg(F.min(time).alias(time))


def share_of_total(counts: DataFrame, count: str = "number_of_cases", total: str = "total_count",
                   percent: str = "percent", digits: int = 2) -> DataFrame:
    """Add the grand total of ``count`` and each row's percentage of it.

    ``counts`` is an already aggregated report (one row per category), so the
    total is taken over that small frame.  Percentages round half away from
    zero; a zero total gives NULL instead of an error.
    """
    whole = Window.partitionBy()
    with_total = counts.withColumn(total, F.sum(count).over(whole).cast("long"))
    share = F.try_divide(F.col(count) * F.lit(100.0), F.col(total).cast("double"))
    return with_total.withColumn(percent, F.round(share, digits))


def sort_by_count(df: DataFrame, count: str = "number_of_cases", label: str = "event") -> DataFrame:
    """Descending count, ties by ascending label."""
    return df.orderBy(F.col(count).desc(), F.col(label).asc())
