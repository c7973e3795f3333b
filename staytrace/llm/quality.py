"""Document quality by weak supervision.

Simple rules each vote for or against a text, or abstain.  Several overlapping rules watch for
each kind of fault.  From the vote patterns of all texts long and varied enough to judge,
expectation-maximisation estimates how often each rule is right, and a text is kept by the
probability that it has none of the faults.  Junk fails several rules of a kind; one failed rule
against clear votes for a text does not remove it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.llm.words import Words, blocks, mix, utf8, windows
from staytrace.sources.sinks import materialize

#: Per rule, when it votes against a text and when for it; otherwise it abstains.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.03 * n_words"),
    "symbol_words": ("n_symbol_words > 0.1 * n_words", "n_symbol_words <= 0.03 * n_words"),
    "marks": ("n_marks > 0.08 * word_chars", "n_marks <= 0.06 * word_chars"),
    "repeats": ("n_repeat_words > 0.3 * n_words and n_dup_lines = 0", "n_repeat_words <= 0.15 * n_words"),
    "stutters": ("n_stutters > 0.1 * n_words", "n_stutters <= 0.02 * n_words"),
    "runs": ("n_runs > 0.1 * n_words", "n_runs <= 0.02 * n_words"),
    "duplicate_lines": ("n_dup_lines > 0.5 * n_lines", "n_dup_lines <= 0.2 * n_lines"),
    "capitals": ("n_capitals > 0.4 * word_chars", "n_capitals <= 0.15 * word_chars"),
    "word_length": ("word_chars < 2 * n_words or word_chars > 14 * n_words", "word_chars between 3 * n_words and 10 * n_words"),
}
#: The rules that watch for the same kind of fault.  A vote says nothing about other kinds.
FAULTS = (("symbols", "symbol_words", "marks"), ("repeats", "stutters", "runs", "duplicate_lines"), ("capitals", "word_length"))
#: How often a rule that doesn't abstain is expected to vote against a good and a bad text, and
#: the share of good texts.  They weigh as much as ``PRIOR_TEXTS`` texts of each class; beyond
#: that the votes decide, but a fault trips each of its rules at least ``AGAINST_BAD`` of the
#: time, or else a corpus without the fault would make a second class of its sound texts.
AGAINST_GOOD, AGAINST_BAD, SHARE_GOOD, PRIOR_TEXTS = 0.05, 0.5, 0.9, 10
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_symbol_words", "n_marks",
           "n_stutters", "n_runs"]


def _is(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


_SYMBOL, _CAPITAL, _WHITE = _is("#*$%&|<>"), _is(string.ascii_uppercase), _is(" \t\n\v\f\r")
_MARK = _is(string.punctuation)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it occurred before."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return counts[inverse] > 1, later


def _count(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    words, rows = Words(data, offsets), len(offsets) - 1
    owner = words.text_of_word()

    def per_text(mask: np.ndarray) -> np.ndarray:
        found, full = np.zeros(rows, np.int64), offsets[1:] > offsets[:-1]
        if full.any():
            found[full] = np.add.reduceat(mask, offsets[:-1][full], dtype=np.int64)
        return found
    n_words = np.diff(words.first)
    characters = per_text(((data & 0xC0) != 0x80) & ~_WHITE[data])

    salt = mix(np.arange(rows, dtype=np.uint64))
    hashes = words.hashes()
    triples = windows(hashes, 3)
    within = np.flatnonzero(owner[:len(triples)] == owner[2:]) if len(triples) else np.empty(0, np.int64)
    twice = within[_repeated(triples[within] ^ salt[owner[within]])[0]]
    covered = np.zeros(len(owner), bool)
    for i in range(3):
        covered[twice + i] = True

    breaks = np.append(np.flatnonzero(words.padded == 0x0A), np.append(words.text_start - 1, len(words.padded) - 1))
    breaks = np.unique(breaks)
    starts, ends = breaks[:-1] + 1, breaks[1:]
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    line_owner = np.searchsorted(words.text_start, starts, "right") - 1
    again = _repeated(words.hashes(starts, ends) ^ salt[line_owner])[1]

    symbols = np.flatnonzero(_SYMBOL[words.padded])
    with_symbol = np.searchsorted(symbols, words.ends) > np.searchsorted(symbols, words.starts)
    # A stutter repeats the word before it; a run goes on with a stutter.
    stutter = np.append(False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))[:len(owner)]
    run = stutter & np.append(False, stutter[:-1])[:len(owner)]

    return [n_words, characters, per_text(_SYMBOL[data]), np.bincount(line_owner[again], minlength=rows),
            np.bincount(owner[covered], minlength=rows), np.bincount(line_owner, minlength=rows),
            per_text(_CAPITAL[data]), np.bincount(owner[with_symbol], minlength=rows), per_text(_MARK[data]),
            np.bincount(owner[stutter], minlength=rows), np.bincount(owner[run], minlength=rows)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        for a, b in blocks(offsets):
            counts = _count(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *(pa.array(c.astype(np.int64)) for c in counts)],
                                             ["doc_id", *_COUNTS])


def estimate_votes(patterns: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Log-odds that a text lacks a fault, by rule and vote; the last row starts with those of any text.

    ``patterns`` holds votes 0 (against), 1 (abstains) and 2 (for); ``counts`` says how many
    texts voted so.  An abstention says nothing.
    """
    against, voted = (patterns == 0).astype(float), (patterns != 1).astype(float)
    rates, share = [np.full(patterns.shape[1], r) for r in (AGAINST_GOOD, AGAINST_BAD)], SHARE_GOOD
    odds = np.zeros((patterns.shape[1] + 1, 3))
    for _ in range(steps):
        odds[:-1, 0], odds[:-1, 2] = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        odds[-1, 0] = np.log(share / (1 - share))
        good = 1 / (1 + np.exp(-(odds[-1, 0] + against @ odds[:-1, 0] + (voted - against) @ odds[:-1, 2])))
        rates = [(weight @ against + expected * PRIOR_TEXTS) / (weight @ voted + PRIOR_TEXTS)
                 for weight, expected in ((good * counts, AGAINST_GOOD), ((1 - good) * counts, AGAINST_BAD))]
        rates[1] = np.maximum(rates[1], AGAINST_BAD)
        share = (good @ counts + SHARE_GOOD * PRIOR_TEXTS) / (counts.sum() + PRIOR_TEXTS)
    return odds


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Measure every text, and keep those that are more likely good than not.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, quality``, one row per input row.  A text fails outright with fewer than
    ``least_words`` words, or with more than ``most_repeated`` % of its words in repeated
    three-word windows; null and empty texts therefore fail.  ``quality`` is the probability
    that the text is good.  Other columns are ignored.

    Only the counts of vote patterns, at most three to the number of rules, reach the driver.
    """
    measured = materialize(docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        _measure, "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS)))
    base = F.expr(f"n_words < {least_words} or 100 * n_repeat_words > {most_repeated} * n_words")
    votes = {name: F.expr(f"case when {against} then 0 when {in_favour} then 2 else 1 end") for name, (against, in_favour) in RULES.items()}
    judged = measured.withColumn("base_failed", base).withColumns(votes)
    patterns = judged.where("n_words > 0 and not base_failed").groupBy(*RULES).count().collect()
    table = np.array([[r[name] for name in RULES] for r in patterns], int).reshape(-1, len(RULES))
    counts, names = np.array([r["count"] for r in patterns], float), list(RULES)
    sound = F.lit(1.0)
    for rules in FAULTS:
        odds = estimate_votes(table[:, [names.index(name) for name in rules]], counts)
        terms = [F.element_at(F.array(*map(F.lit, row.tolist())), F.col(name) + 1) for name, row in zip(rules, odds)]
        sound = sound / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(float(odds[-1, 0])))))
    quality = F.when(F.col("n_words") > 0, sound).otherwise(0.0)
    return (judged.withColumn("quality", quality)
            .select("doc_id", *_COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document of ``folder``."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
