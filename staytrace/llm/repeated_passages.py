"""Exact removal of repeated passages, by a depth-limited radix sort of text positions.

Only whether two suffixes agree in their first bytes matters, so they are ordered through
that depth and no further, most significant digit first:

1. The first digit of a window is its lowest 30-byte hash, which equal windows share at the
   same place.  All windows with the same lowest position move as one entry, and entries
   alone with their digit hold no repeats and drop out.
2. Entries of very frequent digits get a second one, the bytes beside the first.
3. Within a digit, entries stream by in document order and their windows compare in full
   depth.  A window seen before is a repeat, and every byte under it goes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staytrace.llm.words import _BYTE, blocks, mix, powers, utf8
from staytrace.sources.sinks import materialize

PASSAGE_BYTES = 100
DIGIT_BYTES = 30
FREQUENT = 10_000
PIECE_BYTES = 1 << 19
#: Digits travel in 48 bits.  Two that share them by chance only meet to find that they differ.
_DIGIT_BITS = np.uint64((1 << 48) - 1)


def _sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return mix((sums[starts + length] - sums[starts]) * powers(len(sums))[1][starts])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if width > have else values


def _pieces(offsets: np.ndarray, depth: int) -> Iterator[tuple[int, int, int, int]]:
    """Rows and byte range of each block; a longer text comes in pieces that share no window."""
    for a, b in blocks(offsets, PIECE_BYTES):
        step = int(offsets[b] - offsets[a]) if b - a > 1 else PIECE_BYTES
        for begin in range(int(offsets[a]), int(offsets[b]) - depth + 1, max(step, 1)):
            yield a, b, begin, min(begin + step + depth - 1, int(offsets[b]))


def _entries(depth: int):
    """Per text, its entries: a digit and where it is.

    A spot is one number: the digit's position, how far before it the first window starts,
    and how many more windows follow, the last two in 12 bits each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for a, b, begin, end in _pieces(offsets, depth):
                own, bounds = data[begin:end], np.clip(offsets[a:b + 1], begin, end) - begin
                grams = _hashes(_sums(own), np.arange(len(own) - DIGIT_BYTES + 1), DIGIT_BYTES)
                bits = np.uint64(max(1, int(len(own)).bit_length()))
                low = _lowest((grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64), depth - DIGIT_BYTES + 1)
                place = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                starts = np.arange(len(place))
                text = np.searchsorted(bounds, starts, "right") - 1
                fits = starts + depth <= bounds[text + 1]
                starts, text, place = starts[fits], text[fits], place[fits]
                if not len(starts):
                    continue
                new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
                last = np.append(new[1:], len(starts)) - 1
                rows, at = text[new], bounds[text[new]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a).take(pa.array(rows)), batch.column("sum").slice(a, b - a).take(pa.array(rows)),
                     pa.array((grams[place[new]] & _DIGIT_BITS).view(np.int64)),
                     pa.array(((place[new] - at + begin - offsets[a]) << 24) + ((place[new] - starts[new]) << 12) + starts[last] - starts[new])],
                    ["id", "sum", "digit", "spot"])
    return run


def _contexts(depth: int):
    """The bytes of each entry's windows, keyed by digit; frequent digits by a second one too."""
    reach = (depth - DIGIT_BYTES) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            rows = []
            for id_, sum_, text, entries in zip(*(batch.column(c).to_pylist() for c in ("id", "sum", "text", "entries"))):
                raw = text.encode()
                for e in entries:
                    digit, place = e["digit"], e["spot"] >> 24
                    low = place - (e["spot"] >> 12 & 4095)
                    high = low + (e["spot"] & 4095)
                    parts = [(digit, low, high)]
                    if e["n"] > FREQUENT:
                        middle = place - reach
                        parts = [(digit ^ _digit(raw[place + DIGIT_BYTES:place + DIGIT_BYTES + reach]), max(low, middle), high),
                                 (digit ^ _digit(raw[middle - 1:place]) ^ 1, low, min(high, middle - 1))]
                    rows.extend((key, id_, sum_, place, a, raw[a:b + depth]) for key, a, b in parts if a <= b)
                if len(rows) > 50_000:
                    yield _batch(rows, _CONTEXT)
                    rows = []
            yield _batch(rows, _CONTEXT)
    return run


def _digit(raw: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "little", signed=True)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_CONTEXT = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("sum", pa.int32()), ("place", pa.int32()),
                      ("start", pa.int32()), ("raw", pa.binary())])


def _repeats(depth: int):
    """Byte ranges under windows that came before in the sorted stream of entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, seen, last = None, np.empty(0, np.uint64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, id_, sum_, place, start = (batch.column(i).to_numpy() for i in range(5))
            identity = np.stack([c.astype(np.int64) for c in (key, id_, sum_, place, start)], axis=1)
            again = np.append(last is not None and (identity[0] == last).all(), (identity[1:] == identity[:-1]).all(axis=1))
            last = identity[-1]
            _, offsets, raw = batch.column(5).buffers()
            offsets = np.frombuffer(offsets, np.int32)[batch.column(5).offset:batch.column(5).offset + batch.num_rows + 1].astype(np.int64)
            data, offsets = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
            for a, b in blocks(offsets, PIECE_BYTES):
                own, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                counts = np.where(again[a:b], 0, np.diff(bounds) - depth + 1)
                rows = np.repeat(np.arange(b - a), counts)
                step = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
                if not len(rows):
                    continue
                # Windows compare only at the same distance from the digit and under the same key.
                offset = (place[a:b] - start[a:b])[rows] - step
                windows = _hashes(_sums(own), bounds[rows] + step, depth) ^ mix(
                    key[a:b][rows].view(np.uint64) + (offset + depth).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                _, first = np.unique(windows, return_index=True)
                repeat = np.ones(len(windows), bool)
                repeat[first] = False
                if open_key == key[a]:
                    head = key[a:b][rows] == open_key
                    repeat[head] |= np.isin(windows[head], seen)
                tail = windows[(key[a:b][rows] == key[b - 1]) & ~repeat]
                seen = np.concatenate([seen, tail]) if open_key == key[b - 1] else tail
                open_key = key[b - 1]
                gone = np.flatnonzero(repeat)
                if len(gone):
                    new = np.flatnonzero(np.append(True, (np.diff(gone) != 1) | (np.diff(rows[gone]) != 0)))
                    end = gone[np.append(new[1:], len(gone)) - 1]
                    new = gone[new]
                    at = start[a:b]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(id_[a:b][rows[new]]), pa.array(sum_[a:b][rows[new]]), pa.array((at[rows[new]] + step[new]).astype(np.int32)),
                         pa.array((at[rows[end]] + step[end] + depth).astype(np.int32))], ["id", "sum", "begin", "end"])
    return run


def _cut(batches: Iterator[pa.RecordBatch], whole_characters: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
        rows = []
        for text, copy, ranges in zip(*(c.to_pylist() for c in batch.columns[:3])):
            raw = (text or "").encode()
            spans: list[list[int]] = []
            for r in [{"begin": 0, "end": len(raw)}] if copy else sorted(ranges or [], key=lambda r: r["begin"]):
                if spans and r["begin"] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], r["end"])
                else:
                    spans.append([r["begin"], r["end"]])
            edges = [0, *(x for span in spans for x in span), len(raw)]
            parts = [raw[a:b] for a, b in zip(edges[::2], edges[1::2])]
            if whole_characters:
                parts = [part.decode(errors="ignore").encode() for part in parts]
            rows.append((len(raw), spans, b"".join(parts)))
        cut = _batch(rows, _KEPT)
        yield pa.RecordBatch.from_arrays([*batch.columns[3:], *cut.columns], [*batch.schema.names[3:], *cut.schema.names])


_KEPT = pa.schema([("n_bytes", pa.int64()), ("spans", pa.list_(pa.list_(pa.int32()))), ("kept", pa.binary())])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", depth: int = PASSAGE_BYTES,
                   carry: Sequence[str] = (), whole_characters: bool = False) -> DataFrame:
    """Cut every byte under a ``depth``-byte string that also starts earlier in the corpus.

    Earlier means a smaller id, or a smaller position in the same text; strings are judged
    on the input.  Returns ``doc_id, n_bytes, spans, kept``, one row per input row: the removed
    ranges, merged where they touch, and the remaining bytes, which may begin or end inside
    a character; with ``whole_characters``, what is left of a character at a cut goes from
    ``kept`` too.  Null texts are empty.  Rows that repeat id and text are one document, a
    missing id counts as smallest, and ids repeated with other texts go by a hash of the text.
    The columns named in ``carry`` follow ``doc_id``; others are ignored.  ``depth`` must be 60
    to 4000.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), *carry, F.col(text_column).cast("string").alias("text")).withColumns({
        "id": F.coalesce("doc_id", F.lit(-(1 << 63))), "sum": F.hash("text")})
    named = docs.where(F.octet_length("text") >= depth).select("id", "sum", F.md5(F.encode("text", "UTF-8")).alias("whole"))
    copies = materialize(named.join(named.groupBy("whole").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "whole")
                         .where("id > first").select("id", "sum", F.lit(True).alias("copy")).distinct())
    digits = Window.partitionBy("digit")
    # An exact copy goes whole, and all that it repeats the first of its kind repeats too.
    entries = (docs.join(copies, ["id", "sum"], "left_anti").mapInArrow(_entries(depth), "id long, sum int, digit long, spot long")
        .withColumn("n", F.count("*").over(digits)).where("n > 1")
        .groupBy("id", "sum").agg(F.collect_list(F.struct("digit", "spot", "n")).alias("entries")))
    # All joins take all columns of the documents, so Spark shuffles the texts once for them.
    contexts = docs.join(entries, ["id", "sum"]).mapInArrow(_contexts(depth), "key long, id long, sum int, place int, start int, raw binary")
    ranges = (contexts.repartition("key").sortWithinPartitions("key", "id", "sum", "place", "start")
              .mapInArrow(_repeats(depth), "id long, sum int, begin int, end int"))
    ranges = ranges.groupBy("id", "sum").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    marks = ranges.join(copies, ["id", "sum"], "full")
    cut = docs.join(marks, ["id", "sum"], "left").select("text", F.coalesce("copy", F.lit(False)), "ranges", "doc_id", *carry)
    schema = T.StructType([*cut.schema.fields[3:], *T.StructType.fromDDL("n_bytes long, spans array<array<int>>, kept binary").fields])
    return cut.mapInArrow(partial(_cut, whole_characters=whole_characters), schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document of ``folder``."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
