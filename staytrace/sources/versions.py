"""Knowing when a saved table is current with its inputs.

A derived table (the saved timeline, for instance) is worth rebuilding only
when an input changed.  An input's version is the listing of its files: path,
size and modification time, read with the ``binaryFile`` source without
reading any content.  The listing is reduced on the executors to one
order-independent hash and a file count, so a table of millions of files
never passes through the driver.

Next to each saved table a one-row *stamp* records the version of the inputs
it was built from.  The stamp is cleared before a rebuild starts and written
only after the table is complete, so a failed build is never taken for a
current one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STAMP_SCHEMA = T.StructType([T.StructField("stamp", T.StringType(), True)])


def inputs_version(spark: SparkSession, paths: Sequence[str], salt: str = "") -> str:
    """A version string of the files under ``paths``; it changes when any file
    is added, removed, resized or rewritten.  ``salt`` names what else the
    derived table depends on (rules, window length, format)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
             .select("path", "length", "modificationTime"))
    row = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
                    F.count(F.lit(1)).alias("n")).first()
    return f"{salt}|{row['n']}|{row['h']}"


def stamp_path(table_path: str) -> str:
    return table_path.rstrip("/") + "._stamp"


def read_stamp(spark: SparkSession, table_path: str) -> str | None:
    """The inputs version recorded for the table at ``table_path``, if any."""
    try:
        row = spark.read.schema(_STAMP_SCHEMA).json(stamp_path(table_path)).first()
    except AnalysisException:
        return None
    return None if row is None else row["stamp"]


def write_stamp(spark: SparkSession, table_path: str, stamp: str | None) -> None:
    """Record ``stamp`` for the table (``None`` marks it as being rebuilt)."""
    (spark.range(1, numPartitions=1).select(F.lit(stamp).cast("string").alias("stamp"))
     .write.mode("overwrite").json(stamp_path(table_path)))
