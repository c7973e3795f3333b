"""The whole study on catalog tables: sources read by name, results saved by name.

A database of the session's catalog holds the source tables; the timeline, the gaps and the
frequency report are saved beside them, each replacing what was there, schema included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.plans.events import SOURCES
from staytrace.plans.quality import require_unique_stays
from staytrace.plans.reports import event_frequency
from staytrace.plans.timeline import TIMELINE_ORDER, build_timeline_staged, event_gaps
from staytrace.sources.tables import TIMELINE_TABLES, Tables

RESULTS = ("cohort_first_72h", "event_gaps_72h", "event_frequency_report")
#: The time column that tells which span a table covers; tables not named here have none.
TIME_COLUMNS = {"icustays": "intime", "emar": "scheduletime", **{s.table: s.time for s in SOURCES},
                "cohort_first_72h": "charttime", "event_gaps_72h": "charttime"}


def save_named(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` as catalog table ``name``, replacing contents and schema, and read it back by name."""
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def table_summary(table: DataFrame, name: str, kind: str) -> DataFrame:
    """One row: the table's rows, and the first and last value of its time column, if it has one."""
    time = F.col(TIME_COLUMNS[name]) if name in TIME_COLUMNS else F.lit(None)
    time = time.cast("timestamp_ntz")
    return table.agg(F.count(F.lit(1)).alias("row_count"), F.min(time).alias("first_time"), F.max(time).alias("last_time")).select(
        F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "row_count", "first_time", "last_time")


def run_study(spark: SparkSession, database: str) -> DataFrame:
    """Run the study on the tables of catalog database ``database``; returns a log of one row per table.

    Gaps and frequencies come from the saved timeline, read back by name.
    """
    sources = Tables.named(spark, database)
    require_unique_stays(sources["icustays"])
    timeline = save_named(build_timeline_staged(sources).sortWithinPartitions(*TIMELINE_ORDER), f"{database}.{RESULTS[0]}")
    results = [timeline, save_named(event_gaps(timeline), f"{database}.{RESULTS[1]}"),
               save_named(event_frequency(timeline), f"{database}.{RESULTS[2]}")]
    log = [table_summary(sources[name], name, "source") for name in TIMELINE_TABLES]
    log += [table_summary(table, name, "result") for name, table in zip(RESULTS, results)]
    return reduce(DataFrame.unionByName, log)
