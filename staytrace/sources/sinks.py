"""Writing results: replaced tables and comma-separated reports."""

from __future__ import annotations

import posixpath
import uuid

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def replace_table(df: DataFrame, path: str, sort_by: Sequence[str] | None = None) -> None:
    """Save ``df`` as a Parquet table at ``path``, replacing contents and schema.

    With ``sort_by`` each file is sorted on those keys (no extra shuffle), so
    row-group statistics let readers skip data; readers that need a global
    order sort on read.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table saved by :func:`replace_table`."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_csv_report(df: DataFrame, path: str, order: Sequence = ()) -> None:
    """Write a small report as one comma-separated file with a header, no index.

    Reports are aggregates with a handful of rows, so one output file is
    cheap; the rows are sorted inside that single partition.
    """
    out = df.coalesce(1)
    if order:
        out = out.sortWithinPartitions(*order)
    (out.write.mode("overwrite").option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))


def write_csv_table(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a large table as comma-separated files with headers, in global order.

    The range shuffle on ``order`` makes file ``part-00000`` hold the first
    rows, ``part-00001`` the next, and so on; within a file rows are sorted.
    Times are written as zone-less wall-clock values.
    """
    (df.orderBy(*order).write.mode("overwrite").option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read comma-separated files written by this module back with ``schema``."""
    return (spark.read.schema(schema).option("header", True)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))



def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the session's shared checkpoint folder and read it back.

    One job computes and writes the rows (an RDD checkpoint would compute them
    twice); the read-back plan has no lineage and carries the written size, so
    later joins can broadcast it only when it is actually small.
    """
    from staytrace.sources.workspace import checkpoint_root

    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)
