"""Wide-to-long reshaping, stacking and lookups of event frames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_present(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                    name: str = "event", value: str = "event_value") -> DataFrame:
    """One row per input row and measure whose value is not NULL.

    The measure's column name becomes ``name``.  Only NULL is dropped: NaN,
    zero and negative values stay.  All measures must share one type.
    """
    long = df.unpivot(list(ids), list(measures), name, value)
    return long.where(F.col(value).isNotNull())


def union_events(frames: Iterable[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name; duplicates are kept."""
    return reduce(DataFrame.unionByName, list(frames))


def join_present(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` in which rows without a key spread over all tasks.

    A plain left join sends every NULL key to one task.  Here a second join column
    holds a hash of the row where the key is NULL, and 0 elsewhere.
    """
    spread = "_spread"
    # A computed 0: the optimizer would drop a constant from the join keys.
    zero = F.pmod(F.xxhash64(key), F.lit(1))
    left = df.withColumn(spread, F.when(F.col(key).isNull(), F.xxhash64(*df.columns)).otherwise(zero))
    return left.join(lookup.withColumn(spread, zero), [key, spread], "left").drop(spread)
