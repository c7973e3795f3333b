"""Derived clinical measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_pressure(sbp: Column | str, dbp: Column | str) -> Column:
    """Mean arterial pressure from systolic and diastolic, ``(sbp + 2*dbp) / 3``.

    NULL unless both inputs are present.
    """
    s = F.col(sbp) if isinstance(sbp, str) else sbp
    d = F.col(dbp) if isinstance(dbp, str) else dbp
    return F.when(s.isNotNull() & d.isNotNull(), (s + 2 * d) / 3)


def recorded_or_computed_mbp(mbp: str = "mbp", sbp: str = "sbp", dbp: str = "dbp") -> Column:
    """The recorded mean pressure unchanged, else the computed one rounded to one decimal.

    ``F.round`` rounds half away from zero.  A recorded NaN counts as recorded.
    """
    return F.coalesce(F.col(mbp), F.round(mean_pressure(sbp, dbp), 1))
