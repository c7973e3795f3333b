"""Running event-kind counts over a stream of timeline rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.operators.aggregates import share_of_total, sort_by_count
from staytrace.plans.reports import FREQUENCY_COLUMNS
from staytrace.sources.tables import TIMELINE_SCHEMA


def stream_event_frequency(spark: SparkSession, timeline_path: str, target: str, checkpoint: str) -> DataFrame:
    """Count timeline rows per event kind as they stream in from ``timeline_path``.

    The counts are a streaming aggregate in complete mode (at most one row per
    kind); after each micro-batch the report with totals and percentages
    replaces ``target``.  The aggregate state restarts from ``checkpoint``.
    """

    def publish(counts: DataFrame, batch_id: int) -> None:
        report = share_of_total(counts.select("event", F.col("number_of_cases").cast("long")))
        report.select(*FREQUENCY_COLUMNS).coalesce(1).write.mode("overwrite").parquet(target)

    rows = (spark.readStream.schema(TIMELINE_SCHEMA).option("maxFilesPerTrigger", 1000).parquet(timeline_path)
            .where(F.col("event").isNotNull()))
    counts = rows.groupBy("event").agg(F.count(F.lit(1)).alias("number_of_cases"))
    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return sort_by_count(spark.read.parquet(target))
