"""One-to-one matching of two groups of rows by the distance of a score."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.operators.numbering import number_within

#: Copies of one pair of scores that one row of the work list stands for at most.
PAIRS_PER_ROW = 100_000


def match_levels(levels: Iterable[tuple[int, int, int]], caliper: float) -> list[tuple[int, int, int, int, int]]:
    """Match counted rows of two groups, the closest first.

    ``levels`` lists a score and how many unmatched rows of the first and of the second group
    have it.  Returns ``first score, rows of it used before, second score, rows of it used before,
    pairs``.  The closest two rows of different groups always stand next to each other, so only
    neighbours need to be compared.
    """
    matches, open_ = [], []
    for score, one, two in sorted(levels):
        both = min(one, two)
        if both:
            matches.append((score, 0, score, 0, both))
        if one != two:
            open_.append([score, one > two, abs(one - two), both])
    before, after = list(range(-1, len(open_) - 1)), list(range(1, len(open_) + 1))
    queue: list[tuple[int, int, int]] = []

    def offer(i: int, j: int) -> None:
        if i >= 0 and j < len(open_) and open_[i][1] != open_[j][1]:
            distance = open_[j][0] - open_[i][0]
            if distance <= caliper:
                heapq.heappush(queue, (distance, i, j))

    for i in range(len(open_) - 1):
        offer(i, i + 1)
    while queue:
        _, i, j = heapq.heappop(queue)
        pairs = min(open_[i][2], open_[j][2])
        if not pairs or after[i] != j:
            continue
        one, two = (i, j) if open_[i][1] else (j, i)
        matches.append((open_[one][0], open_[one][3], open_[two][0], open_[two][3], pairs))
        for k in (i, j):
            open_[k][2] -= pairs
            open_[k][3] += pairs
            if not open_[k][2]:
                if before[k] >= 0:
                    after[before[k]] = after[k]
                if after[k] < len(open_):
                    before[after[k]] = before[k]
        left = i if open_[i][2] else before[i]
        offer(left, after[left] if left >= 0 else len(open_))
    return matches


def match_nearest(df: DataFrame, key: str, first: str, score: str, caliper: float) -> DataFrame:
    """Pairs of keys, one of each group, matched one to one by whole-numbered ``score``.

    ``first`` is a boolean that tells the groups apart.  The closest two unmatched rows are matched
    until none are within ``caliper``, so no two rows are both closer to each other than to their
    partners.  Columns ``one`` (where ``first`` is true) and ``two``.

    The driver decides on counts per score alone, so what it holds is bounded by the range of
    the score, however many rows there are.  Rows of one score are interchangeable: they are
    numbered, and the numbers are joined.
    """
    levels = df.groupBy(score).agg(F.count_if(first), F.count_if(~F.col(first))).collect()
    rows = [(a, skip_a + k, b, skip_b + k, min(PAIRS_PER_ROW, n - k))
            for a, skip_a, b, skip_b, n in match_levels(map(tuple, levels), caliper) for k in range(0, n, PAIRS_PER_ROW)]
    matches = df.sparkSession.createDataFrame(rows, "score_1 long, skip_1 long, score_2 long, skip_2 long, n long")
    pairs = matches.withColumn("k", F.explode(F.sequence(F.lit(1), "n"))).select(
        "score_1", (F.col("skip_1") + F.col("k")).alias("number_1"), "score_2", (F.col("skip_2") + F.col("k")).alias("number_2"))
    # A hash in front spreads the rows of a very common score over many buckets.
    spread = df.select(key, first, score, F.pmod(F.xxhash64(key), F.lit(1024)).alias("_spread"))
    numbered = number_within(spread, [first, score], ["_spread", key], "_spread", out="_number")

    def side(which: str, name: str, is_first: bool) -> DataFrame:
        return numbered.where(F.col(first) == is_first).select(
            F.col(key).alias(name), F.col(score).alias(f"score_{which}"), F.col("_number").alias(f"number_{which}"))

    return (pairs.join(side("1", "one", True), ["score_1", "number_1"]).join(side("2", "two", False), ["score_2", "number_2"])
            .select("one", "two"))
