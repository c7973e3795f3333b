"""Benchmark items in training texts, found as exact or edited copies.

A text that holds a few of an item's rarer word pairs close together is aligned with it
word by word (Smith-Waterman), which scores edits and rewordings.  The pairs are chosen
so that no copy of the least score can miss them all: an alignment of score ``s`` has at
most ``matches - s`` edits, so its unbroken runs hold ``s - 1`` of the item's pairs or more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.llm.words import Words, blocks, utf8, windows

SEED_WORDS = 2
LEAST_WORDS = 3
LEAST_SCORE = 0.5
#: So many of an item's kept pairs must lie close together in a text before it is aligned.
LEAST_HITS = 3
ITEMS_PER_SCAN = 20_000
_OUT = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())])


def _best_by_end(item: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each end in the passage, the best local alignment's score and where it begins.

    A matching word scores 1; a changed, added or missing word costs 1.
    """
    steps = np.arange(len(passage) + 1)
    row, origin = np.zeros(len(passage) + 1, np.int64), steps.copy()
    best, begin = row.copy(), steps.copy()
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, 1, -1)
        take = diagonal >= row[1:] - 1
        fresh = np.append(0, np.where(take, diagonal, row[1:] - 1))
        start = np.append(0, np.where(take, origin[:-1], origin[1:]))
        start[fresh <= 0] = steps[fresh <= 0]
        fresh = np.maximum(fresh, 0)
        reach = fresh + steps
        highest = np.maximum.accumulate(reach)
        source = np.maximum.accumulate(np.where(reach == highest, steps, 0))
        row, origin = highest - steps, start[source]
        better = row > best
        best[better], begin[better] = row[better], origin[better]
    return best, begin


def align(item: np.ndarray, passage: np.ndarray, least: float) -> list[tuple[int, int, int]]:
    """Separate copies of the item, best first: score, first and last passage word of each."""
    found, left = [], [(0, len(passage))]
    while left:
        first, last = left.pop()
        best, begin = _best_by_end(item, passage[first:last])
        taken = np.zeros(last - first + 2, bool)
        taken[[0, -1]] = True
        ends = np.flatnonzero(best >= least)
        for end in ends[np.argsort(-best[ends], kind="stable")].tolist():
            start = int(begin[end])
            if not taken[start + 1:end + 1].any():
                taken[start + 1:end + 1] = True
                found.append((int(best[end]), first + start, first + end - 1))
        if len(ends):
            # What lies between the copies may hold another that overlapped one of them.
            edges = np.flatnonzero(taken)
            wide = np.flatnonzero(np.diff(edges) - 1 >= least)
            left += [(first + int(edges[i]), first + int(edges[i + 1]) - 1) for i in wide]
    return found


@dataclass
class Items:
    """Benchmark items as word hashes, with their seeds (word pairs) sorted for look-up."""
    ids: list[int]
    words: list[np.ndarray]
    least: np.ndarray
    seeds: np.ndarray
    item: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: pa.Array, least_score: float) -> Items:
        found = Words(*utf8(texts), lower=True)
        hashes = found.hashes()
        words = [hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
        seeds = [windows(w, SEED_WORDS) if len(w) >= LEAST_WORDS else w[:0] for w in words]
        item = np.repeat(np.arange(len(words)), [len(s) for s in seeds])
        flat = np.concatenate([*seeds, np.empty(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        return cls(ids, words, least_score * np.array([len(w) for w in words]), flat[order], item[order])

    def shared(self) -> np.ndarray:
        """How many of its pairs any copy of an item has at least."""
        return np.maximum(np.ceil(self.least).astype(np.int64) - 1, 1)

    def hits_needed(self) -> np.ndarray:
        return np.minimum(self.shared(), LEAST_HITS)

    def rarest(self, texts_with: dict[int, int]) -> Items:
        """Keep each item's rarest pairs, as many as make every copy hold ``hits_needed`` of them."""
        counts = np.array([texts_with.get(s, 0) for s in self.seeds.view(np.int64).tolist()], np.int64)
        pairs = np.bincount(self.item, minlength=len(self.words))
        order = np.lexsort((counts, self.item))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        keep = np.sort(order[rank < (pairs - self.shared() + self.hits_needed())[self.item[order]]])
        return Items(self.ids, self.words, self.least, self.seeds[keep], self.item[keep])

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the word pairs that are seeds."""
        pairs = windows(hashes, SEED_WORDS)
        if not len(self.seeds) or not len(pairs):
            return np.empty(0, np.int64)
        marks = np.zeros(1 << 20, bool)
        marks[self.seeds >> np.uint64(44)] = True
        maybe = np.flatnonzero(marks[pairs >> np.uint64(44)])
        return maybe[np.isin(pairs[maybe], self.seeds)]

    def passages(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, first word and end of every passage that may hold a copy."""
        hits = self.hits(hashes)
        pairs = windows(hashes, SEED_WORDS)[hits]
        low, high = np.searchsorted(self.seeds, pairs), np.searchsorted(self.seeds, pairs, "right")
        at = np.repeat(np.arange(len(hits)), high - low)
        item = self.item[np.arange(len(at)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[at]]
        # A pair that an item holds twice is one hit.
        item, place = np.unique(np.stack([item, hits[at]]), axis=1)
        text = np.searchsorted(words.first, place, "right") - 1
        order = np.lexsort((place, text, item))
        item, place, text = item[order], place[order], text[order]
        sizes = np.array([len(w) for w in self.words])
        # Words that a copy of the least score covers at most: the item's, and those added.
        span = np.floor(2 * sizes - self.least).astype(np.int64)[item]
        ahead = np.arange(len(item)) + self.hits_needed()[item] - 1
        inside = np.flatnonzero(ahead < len(item))
        ahead = ahead[inside]
        near = (item[ahead] == item[inside]) & (text[ahead] == text[inside]) & (place[ahead] - place[inside] <= span[inside] - SEED_WORDS)
        a, b = inside[near], ahead[near]
        first = np.maximum(words.first[text[a]], place[b] + SEED_WORDS - span[a])
        end = np.minimum(words.first[text[a] + 1], place[a] + span[a])
        new = np.append(True, (np.diff(item[a]) != 0) | (np.diff(text[a]) != 0) | (first[1:] > end[:-1]))[:len(a)]
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(a)) - 1 if len(starts) else starts
        yield from zip(text[a][starts].tolist(), item[a][starts].tolist(), first[starts].tolist(), end[ends].tolist())


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words]]:
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        for a, b in blocks(offsets):
            yield batch.column(0).slice(a, b - a), Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], lower=True)


def _seed_counts(items: Items):
    """In how many texts each seed occurs, summed within a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = np.unique(items.seeds), np.zeros(len(np.unique(items.seeds)), np.int64)
        for _, words in _texts(batches):
            hashes = words.hashes()
            hits = items.hits(hashes)
            text = np.searchsorted(words.first, hits, "right") - 1
            pairs = np.unique(np.stack([text, np.searchsorted(known, windows(hashes, SEED_WORDS)[hits])]), axis=1) if len(hits) else np.empty((2, 0), int)
            totals += np.bincount(pairs[1], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(totals)], ["seed", "texts"])
    return run


def _matches(items: Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in _texts(batches):
            hashes, rows = words.hashes(), []
            for text, item, first, end in items.passages(words, hashes):
                offset = first - int(words.first[text])
                for score, start, last in align(items.words[item], hashes[first:end], items.least[item]):
                    rows.append((ids[text].as_py(), items.ids[item], score / len(items.words[item]), offset + start, offset + last))
            columns = zip(*rows) if rows else [()] * len(_OUT)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _OUT)], schema=_OUT)
    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 least_score: float = LEAST_SCORE, items_per_scan: int = ITEMS_PER_SCAN) -> DataFrame:
    """Passages of documents that repeat a benchmark item, word for word or edited.

    ``benchmark`` has ``item_id, text``.  Returns ``doc_id, item_id, score, first_word, last_word``:
    the alignment's score as a share of the item's words, and the words it covers, counted
    from 0.  Case of A to Z is ignored.  Null texts, and items under three words, match nothing; an
    item repeated in a text gives one row for each place.  Other columns are ignored.

    Items go through the corpus in blocks of ``items_per_scan``; documents are never shuffled,
    and only counts of the items' own seeds reach the driver.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    scans = -(-items.count() // items_per_scan)
    result = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, first_word long, last_word long")
    for scan in range(scans):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == scan).toArrow()
        if not table.num_rows:
            continue
        block = Items.of(table.column("item_id").to_pylist(), table.column("text").combine_chunks(), least_score)
        counts = docs.mapInArrow(_seed_counts(block), "seed long, texts long").groupBy("seed").agg(F.sum("texts").alias("texts"))
        found = docs.mapInArrow(_matches(block.rarest({r.seed: r.texts for r in counts.toLocalIterator()})),
                                "doc_id long, item_id long, score double, first_word long, last_word long")
        result = result.union(found)
    return result


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in the documents of ``folder``."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
