"""General operators over anchored event data, independent of the clinical study."""

from staytrace.operators.aggregates import first_time_per_value, share_of_total, sort_by_count
from staytrace.operators.intervals import join_after_anchor, join_anchored
from staytrace.operators.numbering import number_within, pair_with_previous
from staytrace.operators.reshape import join_present, union_events, unpivot_present

__all__ = [
    "first_time_per_value",
    "join_after_anchor",
    "join_anchored",
    "join_present",
    "number_within",
    "pair_with_previous",
    "share_of_total",
    "sort_by_count",
    "union_events",
    "unpivot_present",
]
