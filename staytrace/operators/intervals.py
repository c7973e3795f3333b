"""Joins of anchored episodes to timed records.

An *anchor* is a row with a key and a start time (a stay and its ``intime``);
a *record* is a row with the same key and its own time.  The joins keep the
pairs whose record time lies in a closed window around the anchor time.

The equality on the key is always part of the join condition, so Spark plans
a hash or sort-merge join, never a nested loop.  Both sides also carry a time
bucket (four hours by default): the anchor lists every bucket its window
touches and the record its own bucket.  Joining on ``(key, bucket)`` splits a
key with a very long history into many small join keys, so one hot stay or
admission no longer lands in a single task, and records far outside every
window find no partner at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staytrace.functions.time import add_hours, minute_index, subtract_hours

_BUCKET = "_time_bucket"


def _bucket(ts: Column, bucket_hours: int) -> Column:
    return F.floor(minute_index(ts) / F.lit(60 * bucket_hours)).cast("long")


def join_anchored(
    anchors: DataFrame,
    records: DataFrame,
    key: str | Sequence[str],
    time: str,
    after_hours: int,
    before_hours: int = 0,
    anchor_time: str = "intime",
    bucket_hours: int = 4,
) -> DataFrame:
    """Pairs of anchor and record with equal key and
    ``anchor_time - before_hours <= time <= anchor_time + after_hours``.

    Records with a NULL key or time never match.  The two inputs must not share column names
    other than the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    lo = subtract_hours(F.col(anchor_time), before_hours) if before_hours else F.col(anchor_time)
    hi = add_hours(F.col(anchor_time), after_hours)
    a = anchors.withColumn(_BUCKET, F.explode(F.sequence(_bucket(lo, bucket_hours), _bucket(hi, bucket_hours))))
    r = records.withColumn(_BUCKET, _bucket(F.col(time), bucket_hours))
    cond = [a[k] == r[k] for k in keys] + [a[_BUCKET] == r[_BUCKET], r[time].between(lo, hi)]
    return a.join(r, cond).select(*[a[c] for c in anchors.columns],
                         *[r[c] for c in records.columns if c not in keys])


def join_after_anchor(anchors: DataFrame, records: DataFrame, key: str, time: str, hours: int,
                      anchor_time: str = "intime") -> DataFrame:
    """Records timed in ``[anchor, anchor + hours]``."""
    return join_anchored(anchors, records, key, time, after_hours=hours, anchor_time=anchor_time)
