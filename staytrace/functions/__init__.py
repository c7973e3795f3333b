"""Column expressions shared by the operators and plans."""

from staytrace.functions.measures import mean_pressure, recorded_or_computed_mbp
from staytrace.functions.text import contains_ci, startswith_ci
from staytrace.functions.time import add_hours, day_index, minute_index, minutes_between, subtract_hours

__all__ = [
    "add_hours",
    "contains_ci",
    "day_index",
    "mean_pressure",
    "minute_index",
    "minutes_between",
    "recorded_or_computed_mbp",
    "startswith_ci",
    "subtract_hours",
]
