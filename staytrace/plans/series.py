"""Regular hourly series of every event kind, with the last known value carried forward.

The timeline is irregular; models of sequences want one value per stay, kind and hour.  Readings
are first reduced to one cell per stay, kind and hour, so at most 73 cells of a kind meet in
one row of a 72-hour grid, however often a stay was charted.  Each cell then stretches to the
hours up to the next one, which fills the gaps without a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.plans.events import EVENTS


def hourly_cells(timeline: DataFrame) -> DataFrame:
    """Per stay, kind and hour with readings: their number and the latest value.

    Exactly 72 hours after entry is hour 72.  Of readings at the latest time the largest value
    counts; NaN is larger than any number.
    """
    hour = F.floor(F.col("data_diff_adm_event") / 60).cast("long")
    return timeline.groupBy("stay_id", "event", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(F.struct("charttime", "event_value")).getField("event_value").alias("last_value"))


def hourly_grid(cohort: DataFrame, timeline: DataFrame, events: Sequence[str] = EVENTS, hours: int = 72) -> DataFrame:
    """One row per cohort stay, kind and hour from 0 to ``hours``.

    Columns ``stay_id, event, hour, readings, last_value, filled_value, hours_since``.  The
    filled value is that of the latest hour with readings up to this one, ``hours_since`` hours
    back; both are NULL before the first reading.  Stays without events have rows too.
    """
    cells = hourly_cells(timeline).groupBy("stay_id", "event").agg(
        F.sort_array(F.collect_list(F.struct("hour", "readings", "last_value"))).alias("cells"))
    kinds = cohort.select("stay_id", F.explode(F.array(*map(F.lit, events))).alias("event"))
    # A cell without readings stands for the hours before the first reading.
    start = F.array(F.struct(F.lit(0).cast("long").alias("hour"), F.lit(None).cast("long").alias("readings"),
                             F.lit(None).cast("double").alias("last_value")))
    found = F.coalesce("cells", F.array().cast(cells.schema["cells"].dataType))
    padded = F.when(F.coalesce(F.get(found, F.lit(0)).getField("hour"), F.lit(-1)) == 0, found).otherwise(
        F.concat(start, found))
    rows = (kinds.join(cells, ["stay_id", "event"], "left").withColumn("cells", padded)
            .select("stay_id", "event", "cells", F.posexplode("cells").alias("at", "cell")))
    until = F.coalesce(F.get("cells", F.col("at") + 1).getField("hour") - 1, F.lit(hours).cast("long"))
    grid = rows.select("stay_id", "event", "cell", F.explode(F.sequence("cell.hour", until)).alias("hour"))
    own = F.col("hour") == F.col("cell.hour")
    return grid.select(
        "stay_id", "event", "hour",
        F.coalesce(F.when(own, F.col("cell.readings")), F.lit(0)).alias("readings"),
        F.when(own, F.col("cell.last_value")).alias("last_value"),
        F.col("cell.last_value").alias("filled_value"),
        F.when(F.col("cell.readings").isNotNull(), F.col("hour") - F.col("cell.hour")).alias("hours_since"))


# What :func:`hourly_grid` returns, as DuckDB SQL over views ``cohort`` and ``timeline``.
HOURLY_GRID_SQL = """
WITH grid AS (
  SELECT stay_id, event, hour FROM cohort, range(73) h(hour),
         (SELECT unnest(['ph', 'baseexcess', 'lactate', 'inr', 'pt', 'ptt', 'albumin', 'creatinine', 'sofa', 'alt',
                         'ast', 'heart_rate', 'mbp', 'norepinephrine_equivalent_dose']) AS event)),
r AS (
  SELECT stay_id, event, data_diff_adm_event // 60 AS hour, event_value,
         row_number() OVER (PARTITION BY stay_id, event, data_diff_adm_event // 60 ORDER BY charttime DESC, event_value DESC) AS k,
         count(*) OVER (PARTITION BY stay_id, event, data_diff_adm_event // 60) AS n
  FROM timeline),
g AS (
  SELECT grid.*, coalesce(n, 0) AS readings, event_value AS last_value, CASE WHEN n > 0 THEN grid.hour END AS own
  FROM grid LEFT JOIN r ON r.k = 1 AND r.stay_id = grid.stay_id AND r.event = grid.event AND r.hour = grid.hour)
SELECT stay_id, event, hour, readings, last_value,
       last_value(last_value IGNORE NULLS) OVER w AS filled_value, hour - max(own) OVER w AS hours_since
FROM g WINDOW w AS (PARTITION BY stay_id, event ORDER BY hour ROWS UNBOUNDED PRECEDING)
"""
