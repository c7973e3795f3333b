"""Keyed merges into a bucket-partitioned Parquet table.

Rows are spread over ``buckets`` partitions by a hash of their key.  A merge
reads only the buckets its changes touch, computes their new contents, writes
those to the checkpoint folder (cutting the lineage back to the target) and
overwrites just those partitions with dynamic partition overwrite.  Merges are
idempotent, so a micro-batch replayed after a failure leaves the same table.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staytrace.sources.versions import read_stamp, write_stamp
from staytrace.sources.workspace import checkpoint_root

BUCKET = "_bucket"


def bucket_of(key: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` with ``schema``'s columns, or an empty frame when absent."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).dropna(
        "all", subset=[f.name for f in schema.fields if f.name != BUCKET])


def _stage(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), "merges", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


def latest_per_key(key: Sequence[str], order: str) -> Callable[[DataFrame], DataFrame]:
    """Combine rule: per key keep the row with the greatest ``order`` (ties open)."""

    def combine(df: DataFrame) -> DataFrame:
        cols = [c for c in df.columns if c not in key]
        best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
        return df.groupBy(*key).agg(best.alias("_row")).select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols])

    return combine


def merge_into(updates: DataFrame, path: str, key: Sequence[str], buckets: int,
               combine: Callable[[DataFrame], DataFrame] | None = None,
               replace: DataFrame | None = None) -> None:
    """Merge ``updates`` into the table at ``path``.

    Without ``combine``: existing rows whose key appears in ``updates`` or in
    ``replace`` are dropped and ``updates`` inserted (``replace`` lists keys
    whose rows are all replaced, or deleted when ``updates`` has none).  With
    ``combine``: existing and new rows of the touched buckets are unioned, and
    ``combine`` reduces them to one row per key.  A table that was saved with another number of buckets keeps it.
    """
    spark = updates.sparkSession
    key = list(key)
    buckets = int(read_stamp(spark, _layout(path)) or buckets)
    cols = updates.columns
    # The updates give both the keys to drop and the rows to insert; staging
    # them computes their plan (often a whole recomputation) only once.
    upd = _stage(updates.withColumn(BUCKET, bucket_of(key, buckets)))
    keys = upd.select(*key, BUCKET)
    if replace is not None:
        keys = keys.unionByName(replace.select(*key).withColumn(BUCKET, bucket_of(key, buckets)))
    keys = _stage(keys.distinct())
    touched = keys.select(BUCKET).distinct()
    schema = T.StructType([updates.schema[c] for c in cols] + [T.StructField(BUCKET, T.IntegerType())])
    existing = read_or_empty(spark, path, schema).join(touched, BUCKET, "left_semi")
    if combine is None:
        kept = existing.join(keys, [*key, BUCKET], "left_anti")
        merged = kept.unionByName(upd.select(*cols, BUCKET))
    else:
        merged = combine(existing.unionByName(upd.select(*cols, BUCKET)).drop(BUCKET))
        merged = merged.select(*cols).withColumn(BUCKET, bucket_of(key, buckets))
    merged = _stage(merged)
    # Dynamic overwrite leaves partitions without new rows as they were, so a bucket that lost
    # all its rows gets a row of nulls, which readers skip.
    emptied = touched.join(merged.select(BUCKET).distinct(), BUCKET, "left_anti")
    merged = merged.unionByName(emptied, allowMissingColumns=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def _layout(path: str) -> str:
    return path.rstrip("/") + "._buckets"


def save_bucketed(df: DataFrame, path: str, key: Sequence[str], buckets: int, sort_by: Sequence[str] = ()) -> None:
    """Save ``df`` at ``path`` as a fresh bucket-partitioned table for :func:`merge_into`.

    The number of buckets is recorded beside the table, so it can follow the table's size.
    Each bucket is written by as many tasks as its size asks for, and each file is sorted on
    ``sort_by``.
    """
    spark = df.sparkSession
    dealt = df.withColumn(BUCKET, bucket_of(list(key), buckets)).hint("rebalance", BUCKET)
    write_stamp(spark, _layout(path), None)
    dealt.sortWithinPartitions(BUCKET, *sort_by).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
    write_stamp(spark, _layout(path), str(buckets))


def read_merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The merged table without its bucket column."""
    return read_or_empty(spark, path, schema)
