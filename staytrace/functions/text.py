"""Case-insensitive text matching, the equivalent of ``UPPER(x) LIKE ...``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ci(col: Column | str, term: str) -> Column:
    """``UPPER(col) LIKE '%TERM%'``; NULL when ``col`` is NULL."""
    return F.upper(_col(col)).contains(term.upper())


def startswith_ci(col: Column | str, term: str) -> Column:
    """``UPPER(col) LIKE 'TERM%'``; NULL when ``col`` is NULL."""
    return F.upper(_col(col)).startswith(term.upper())
