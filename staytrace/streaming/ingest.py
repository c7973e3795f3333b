"""Streaming ingestion of medication records into a table keyed by record id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.sources.merge import latest_per_key, merge_into, read_merged
from staytrace.sources.tables import SCHEMAS
from staytrace.sources.versions import read_stamp, write_stamp
from staytrace.streaming.landing import BATCH, land_new_rows, landed
from staytrace.streaming.sources import BATCH_BYTES

EMAR_BUCKETS = 32


def ingest_emar(spark: SparkSession, root: str, target: str, checkpoint: str, buckets: int = EMAR_BUCKETS,
                max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream ``emar`` into ``target``, one row per ``emar_id``.

    A record delivered more than once, or corrected later, keeps the version
    with the latest ``storetime``.  Micro-batches only land their rows beside the
    table; once all available input has landed, what is new is merged by key in one
    go, so a run rewrites a bucket once however many batches it took.  The merge is
    idempotent and the last merged batch is recorded after it, so a run that
    fails anywhere is made good by the next.  Returns the table.
    """
    landing = target.rstrip("/") + "._landed"
    land_new_rows(spark, root, "emar", landing, checkpoint, max_bytes=max_bytes)
    new = landed(spark, landing, SCHEMAS["emar"], after=int(read_stamp(spark, landing) or -1))
    last = new.agg(F.max(BATCH)).first()[0]
    if last is not None:
        merge_into(new.drop(BATCH), target, ["emar_id"], buckets, combine=latest_per_key(["emar_id"], "storetime"))
        write_stamp(spark, landing, str(last))
    return read_merged(spark, target, SCHEMAS["emar"])


# Reference SQL (DuckDB): one row per record id, the latest stored version.
EMAR_STREAM_INGEST_SQL = """
SELECT emar_id, subject_id, hadm_id, emar_seq, pharmacy_id, charttime, medication, event_txt, scheduletime, storetime
FROM (SELECT *, row_number() OVER (PARTITION BY emar_id ORDER BY storetime DESC) AS version FROM emar)
WHERE version = 1
"""
