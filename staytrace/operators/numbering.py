"""Numbering rows within groups, and pairing each row with its predecessor.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends a whole group
to one task.  When one group (say one very long stay) holds a large share of
all rows, that task becomes the job.  :func:`number_within` avoids it:

1. Rows equal in every column are interchangeable, so copies are counted
   first with a hash aggregate (map-side partial counts, so even a huge block
   of copies is combined before any shuffle).
2. A *bucket* column, non-decreasing in the sort order within a group (the
   minute offset of an event, for instance), splits each group.  Rows are
   numbered inside ``(group, bucket)`` by a running sum of copy counts.
3. Per-bucket totals, one row per ``(group, bucket)``, are prefix-summed
   along the group.  For anchored windows the number of buckets of a group is
   bounded by the window length, not by the data.
4. Each distinct row then expands into its consecutive numbers, some at a time.

The result is deterministic: distinct rows are ordered by all their columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Consecutive rows of a group that are paired in one window.
PAIRED_ROWS = 4096
#: Copies of one row that are numbered at a time.
COPIES_AT_ONCE = 10_000


def _negative_zero_flags(df: DataFrame) -> dict[str, str]:
    """Flag columns marking -0.0 in each floating column.

    Grouping normalizes -0.0 to 0.0; the flag keeps the sign through the
    aggregate so values come out exactly as stored.
    """
    return {f.name: f"_neg0_{f.name}" for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))}


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[str], bucket: str,
                  out: str = "rownum") -> DataFrame:
    """Add ``out`` = 1..n within each ``group``, ascending by ``order``.

    ``bucket`` must be a column of ``df`` whose value never decreases along
    ``order`` within a group.  Rows tied on ``order`` are numbered in the
    order of their remaining columns; exact copies get consecutive numbers.
    """
    group = list(group)
    cols = df.columns
    # Rows with a NULL group or bucket can never meet their bucket offsets in
    # the join below.  Dropping them here, for both branches alike, makes the
    # two branches' plans equal up to the copy-counting shuffle, so Spark
    # scans and shuffles the input once and reuses that exchange.
    df = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*group, bucket]]))
    tiebreak = [c for c in cols if c not in group and c not in order and c != bucket]
    signs = _negative_zero_flags(df)
    flagged = df.withColumns({flag: (F.col(c) == 0) & F.col(c).cast("string").startswith("-")
                              for c, flag in signs.items()})
    copies = (flagged.groupBy(*cols, *signs.values()).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumns({c: F.when(F.col(flag), F.lit(-0.0)).otherwise(F.col(c)) for c, flag in signs.items()})
              .drop(*signs.values()))

    inside = Window.partitionBy(*group, bucket).orderBy(*order, *tiebreak).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = copies.withColumn("_upto", F.sum("_copies").over(inside))

    along = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (copies.groupBy(*group, bucket).agg(F.sum("_copies").alias("_bucket_rows"))
               .withColumn("_before", F.coalesce(F.sum("_bucket_rows").over(along), F.lit(0)))
               .drop("_bucket_rows"))

    first = F.col("_before") + F.col("_upto") - F.col("_copies") + 1
    numbered = ranked.join(offsets, [*group, bucket])
    step = F.lit(COPIES_AT_ONCE).cast("long")
    return (numbered.withColumn("_last", F.col("_before") + F.col("_upto"))
            .withColumn("_from", F.explode(F.sequence(first, F.col("_last"), step)))
            .withColumn(out, F.explode(F.sequence("_from", F.least(F.col("_from") + step - 1, "_last"))))
            .select(*cols, out))


def pair_with_previous(df: DataFrame, group: Sequence[str], seq: str, prefix: str = "prev_") -> DataFrame:
    """Each row next to the row of the same group whose ``seq`` is one lower.

    The earlier row's columns get ``prefix``.  First rows (and rows whose
    predecessor was filtered away) have no partner and drop out.  ``seq`` must
    not repeat within a group.

    A group is cut into blocks of ``PAIRED_ROWS`` numbers, so a large one spreads over all
    tasks, and the last row of each block also goes to the next.  The rows are shuffled once.
    """
    block = F.floor(F.col(seq) / PAIRED_ROWS)
    is_last = F.col(seq) % PAIRED_ROWS == PAIRED_ROWS - 1
    dealt = df.withColumn("_block", F.explode(F.when(is_last, F.array(block, block + 1)).otherwise(F.array(block))))
    along = Window.partitionBy(*group, "_block").orderBy(seq)
    paired = dealt.withColumn("_prev", F.lag(F.struct(*df.columns)).over(along))
    return (paired.where((F.col("_block") == block) & (F.col(f"_prev.{seq}") == F.col(seq) - 1))
            .select(*df.columns, *[F.col(f"_prev.{c}").alias(prefix + c) for c in df.columns]))
