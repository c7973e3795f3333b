"""Stretches of a text in which the same words come round again and again.

A run with period q is a stretch whose words equal those q places on, at least three times
round.  Two positions of it, q apart, begin suffixes that agree for a long way.  So suffixes are
joined into classes by decreasing length of agreement; whenever two classes meet, positions that
become neighbours and lie closer together than they agree are the start of a run.  Each run is
found once, with its smallest period.
"""

from __future__ import annotations

from array import array
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.llm.words import _SPACE, Words, blocks, mix, utf8, windows

MIN_WORDS = 24
MIN_ROUNDS = 3


def suffix_agreements(ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of neighbouring suffixes that agree in ``least`` words or more, and in how many.

    Suffixes are ordered by prefix doubling.  The ranks of every doubling are kept: read from the
    longest down, they give the exact agreement of all pairs at once.
    """
    n, step = len(ids), 1
    ranks = [np.unique(ids, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max() < n - 1:
        # A suffix that ends early sorts before those that go on.
        next_rank = np.zeros(n, np.int64)
        next_rank[:n - step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * np.int64(n + 1) + next_rank, return_inverse=True)[1].astype(np.int32))
        step *= 2
    order = np.argsort(ranks[-1])
    first, second = order[:-1], order[1:]
    agree = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b, size = first + agree, second + agree, 1 << level
        inside = np.maximum(a, b) + size <= n
        same = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        agree[same] += size
    long = agree >= least
    return first[long], second[long], agree[long]


class Positions:
    """An ordered set of positions, kept in chunks so that adding one stays cheap."""

    CHUNK = 2000

    def __init__(self, position: int):
        self.heads, self.chunks, self.size = [position], [[position]], 1

    def __iter__(self) -> Iterator[int]:
        return (p for chunk in self.chunks for p in chunk)

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Add a position and return its neighbours."""
        k = max(0, bisect(self.heads, position) - 1)
        chunk = self.chunks[k]
        at = bisect(chunk, position)
        before = chunk[at - 1] if at else None
        after = chunk[at] if at < len(chunk) else self.heads[k + 1] if k + 1 < len(self.heads) else None
        chunk.insert(at, position)
        self.heads[k] = chunk[0]
        self.size += 1
        if len(chunk) > self.CHUNK:
            half = len(chunk) // 2
            self.chunks[k:k + 1] = [chunk[:half], chunk[half:]]
            self.heads.insert(k + 1, chunk[half])
        return before, after


def _meet(larger: Positions, smaller: Positions) -> Iterator[tuple[int, int]]:
    """Put one set into the other, and tell which positions of the two became neighbours."""
    own, inserted = list(smaller), None
    for k in range(len(own) - 1, -1, -1):
        position = own[k]
        before, after = larger.add(position)
        if after is not None and after != inserted:
            yield position, after
        if before is not None and (k == 0 or before > own[k - 1]):
            yield before, position
        inserted = position


def find_runs(ids: np.ndarray, min_words: int = MIN_WORDS, min_rounds: int = MIN_ROUNDS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in a sequence of word ids, by start, then period.

    A run is as long as its smallest period holds, has at least ``min_words`` words and comes
    round at least ``min_rounds`` times.
    """
    # A run agrees with itself one period on for all but its last round.
    first, second, agree = suffix_agreements(ids, min_words - min_words // min_rounds)
    order = np.argsort(-agree, kind="stable")
    parent = array("q", range(len(ids)))
    sets: dict[int, Positions] = {}
    runs = []

    def root(position: int) -> int:
        top = position
        while parent[top] != top:
            top = parent[top]
        while position != top:
            parent[position], position = top, parent[position]
        return top

    parts = (order[k:k + 10_000] for k in range(0, len(order), 10_000))
    for a, b, length in (pair for k in parts for pair in zip(first[k].tolist(), second[k].tolist(), agree[k].tolist())):
        a, b = root(a), root(b)
        one, other = (sets.pop(x, None) or Positions(x) for x in (a, b))
        if one.size < other.size:
            a, b, one, other = b, a, other, one
        parent[b], sets[a] = a, one
        for i, j in _meet(one, other):
            period = j - i
            if (min_rounds - 1) * period <= length and length + period >= min_words and (i == 0 or ids[i - 1] != ids[j - 1]):
                runs.append((i, length + period, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def word_ids(words: Words) -> np.ndarray:
    """A number for each word, the same for equal words and for no others."""
    letters = words.padded[~_SPACE[words.padded]]
    ends = np.append(0, np.cumsum(words.ends - words.starts))
    return pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)]
                                 ).dictionary_encode().indices.to_numpy()


def _repeating_texts(ids: np.ndarray, words: Words, size: int) -> np.ndarray:
    """Texts in which some ``size`` words in a row occur twice; no other can hold a run."""
    owner = words.text_of_word()
    grams = windows(mix(ids), size)
    inside = owner[:len(grams)] == owner[size - 1:]
    keys = grams[inside] ^ mix(owner[:len(grams)][inside] + 1)
    order = np.argsort(keys)
    again = keys[order][1:] == keys[order][:-1]
    return np.unique(owner[:len(grams)][inside][order[1:][again]])


def _collapse(words: Words, kept: np.ndarray) -> pa.Array:
    """Per text, its kept words joined by single spaces."""
    starts, ends = words.starts[kept], words.ends[kept]
    counts = np.add.reduceat(np.append(kept, False), words.first[:-1]) * (np.diff(words.first) > 0)
    last = np.cumsum(counts)[counts > 0] - 1
    stops = ends + 1
    stops[last] -= 1
    change = np.zeros(len(words.padded) + 1, np.int8)
    change[starts] += 1
    np.add.at(change, stops, -1)
    taken = np.where(_SPACE[words.padded], np.uint8(0x20), words.padded)[np.cumsum(change[:-1], dtype=np.int8).view(bool)]
    sizes = np.zeros(len(counts), np.int64)
    sizes[counts > 0] = np.add.reduceat(stops - starts, np.append(0, last[:-1] + 1)) if len(last) else 0
    offsets = np.append(0, np.cumsum(sizes))
    return pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS,
                  min_rounds: int = MIN_ROUNDS) -> DataFrame:
    """Per row ``doc_id, n_words, runs, collapsed``.

    ``runs`` lists ``start, length, period`` in words, and ``collapsed`` is the text with each run
    cut to its first round and single spaces between words.  Null and empty texts have no words.
    Repeated ids keep their rows; other columns are ignored.  Texts are searched whole, in blocks
    of many short ones or one long one.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in blocks(offsets):
                words = Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                ids = word_ids(words)
                found: list[list] = [[] for _ in range(b - a)]
                dropped = np.zeros(len(ids) + 1, np.int32)
                for text in _repeating_texts(ids, words, min_words - min_words // min_rounds).tolist():
                    at = words.first[text]
                    for start, length, period in find_runs(ids[at:words.first[text + 1]], min_words, min_rounds):
                        found[text].append({"start": start, "length": length, "period": period})
                        dropped[at + start + period] += 1
                        dropped[at + start + length] -= 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.diff(words.first)), pa.array(found, pa.list_(run_type)),
                     _collapse(words, np.cumsum(dropped[:-1]) == 0).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one that comes round most often, and digests of all
    runs and of the collapsed text."""
    found = repeated_runs(docs)
    # Quotients of numbers this small differ as doubles whenever they differ at all.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("rounds"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"), F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
