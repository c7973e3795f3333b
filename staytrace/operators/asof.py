"""As-of joins: for each anchor, what was last known at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.operators.intervals import join_anchored


def latest_before(anchors: DataFrame, records: DataFrame, key: str, time: str, value: str,
                  anchor_time: str, hours: int, by: Sequence[str] = ()) -> DataFrame:
    """The latest ``value`` timed in ``[anchor_time - hours, anchor_time]``, per anchor and ``by``.

    Of values that share the latest time the largest counts, so repeated records change
    nothing.  Anchors without a record in the window have no row.  Records meet their anchor by
    key and hour, and each task keeps only the latest value it has seen, so a key with very many
    records spreads over as many join keys as the window has hours.
    """
    pairs = join_anchored(anchors, records.select(key, time, value, *by), key, time, after_hours=0,
                          before_hours=hours, anchor_time=anchor_time, bucket_hours=1)
    latest = F.max(F.struct(time, value)).getField(value)
    return pairs.groupBy(*anchors.columns, *by).agg(latest.alias(value))
