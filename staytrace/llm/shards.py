"""Shards of bounded size by extendible hashing.

A directory lists, for every value of the first bits of a key's hash, the shard of that
value.  Only a shard over the byte limit splits on another bit, so shards stay close to the
limit however sizes vary, and when rows are added only the shards that overflow split.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.sources.sinks import materialize

SHARD_BYTES = 8 << 20
SPARE_BITS = 6


def _first_bits(value: Column, length: int, bits: Column | int) -> Column:
    """The first ``bits`` of a ``length``-bit value, as a number."""
    drop = F.lit(length) - bits
    return F.when(drop >= 64, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", value, drop.cast("int")))


def _directory(cells: DataFrame, low: int, depth: int, shard_bytes: int) -> DataFrame:
    """Each cell's shard: the shortest prefix of ``low`` bits or more within the limit.

    A cell too large itself stays open, unless all its rows have one hash.
    """
    levels = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(low), F.lit(depth))).alias("bits")).withColumn(
        "prefix", _first_bits(F.col("cell"), depth, F.col("bits")))
    fitting = levels.groupBy("bits", "prefix").agg(F.sum("n_bytes").alias("shard_bytes")).where(
        F.col("shard_bytes") <= shard_bytes)
    shards = levels.join(fitting, ["bits", "prefix"]).groupBy("cell").agg(
        F.min(F.struct("bits", "prefix", "shard_bytes")).alias("shard"))
    whole = F.struct(F.lit(depth).alias("bits"), F.col("cell").alias("prefix"), F.col("n_bytes").alias("shard_bytes"))
    return cells.join(shards, "cell", "left").select(
        "cell", F.coalesce("shard", F.when(F.col("least") == F.col("most"), whole)).alias("shard"))


def assign_shards(rows: DataFrame, key_column: str = "doc_id", text_column: str = "text",
                  shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Give every row a shard whose texts hold at most ``shard_bytes`` UTF-8 bytes in all.

    Returns ``<key_column>, n_bytes, shard, shard_bytes, over_limit``, one row per input row.
    ``shard`` is the hash prefix that the shard's keys share, written in bits.  A shard is
    over the limit only if its rows share one key (nulls count as one) and outweigh it
    together; no hash bit can part them.  A null text has no bytes; other columns are ignored.

    The directory's first size follows from the table's bytes; only cells still too large
    are counted again with more bits.
    """
    rows = rows.select(F.col(key_column), F.coalesce(F.octet_length(F.col(text_column)), F.lit(0)).cast("long").alias("n_bytes"),
                       F.xxhash64(F.col(key_column)).alias("_hash"))
    sizes = materialize(rows.groupBy("_hash").agg(F.sum("n_bytes").alias("n_bytes")))
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    low, depth = 0, min(64, math.ceil(math.log2(max(1, total / shard_bytes))) + SPARE_BITS)
    placed = []
    while True:
        cell = _first_bits(F.col("_hash"), 64, F.lit(depth)).alias("cell")
        cells = sizes.groupBy(cell).agg(F.sum("n_bytes").alias("n_bytes"), F.min("_hash").alias("least"), F.max("_hash").alias("most"))
        directory = materialize(_directory(cells, low, depth, shard_bytes))
        placed.append(rows.withColumn("cell", cell).join(directory.where("shard is not null"), "cell"))
        still_open = directory.where("shard is null").select("cell")
        if still_open.isEmpty():
            break
        sizes = materialize(sizes.withColumn("cell", cell).join(still_open, "cell", "left_semi").drop("cell"))
        low, depth = depth + 1, min(64, depth + SPARE_BITS)
    return reduce(DataFrame.union, placed).select(
        key_column, "n_bytes", F.expr("right(lpad(conv(shard.prefix, 10, 2), 64, '0'), shard.bits)").alias("shard"),
        "shard.shard_bytes", (F.col("shard.shard_bytes") > shard_bytes).alias("over_limit"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document of ``folder``."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
