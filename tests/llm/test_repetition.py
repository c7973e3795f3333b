"""Runs of repeated words against a search of all periods at every place."""

import random

import numpy as np
import pytest

from staytrace.llm import repetition
from staytrace.llm.repetition import find_runs, repeated_runs, repetition_report

SCHEMA = "doc_id long, text string, runs string, most int"


def brute_force(words, min_words=24, min_rounds=3):
    found = {}
    for period in range(1, len(words) // min_rounds + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(min_words, min_rounds * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _texts():
    draw = random.Random(1)
    texts = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a"] * 500, ["a", "b"] * 40 + ["a"] * 30 + ["b", "a"] * 12]
    word = "a"
    while len(word) < 900:  # a text without three equal stretches in a row
        word += word.translate(str.maketrans("ab", "ba"))
    texts.append(list(word))
    for _ in range(150):
        text = []
        while len(text) < 300:
            piece = draw.choices("abcd"[:draw.randrange(1, 5)], k=draw.randrange(1, 14))
            text += piece * draw.choice([1, 1, 2, 3, 5, 9]) + piece[:draw.randrange(len(piece) + 1)]
        texts.append(text)
    return texts


@pytest.mark.parametrize("least", [(24, 3), (6, 2), (9, 3)])
def test_runs_equal_brute_force(least, monkeypatch):
    monkeypatch.setattr(repetition.Positions, "CHUNK", 5)
    for text in _texts():
        if text:
            assert find_runs(np.unique(text, return_inverse=True)[1], *least) == brute_force(text, *least)


def test_documents(spark):
    draw = random.Random(2)
    texts = [" \n".join(t) + draw.choice(["", " ", "\t\r"]) for t in _texts()] + [None, "", " \x0b ", "é ü"]
    rows = {r.doc_id: r for r in repeated_runs(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split() if text != "é ü" else [text]
        runs = brute_force(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (rows[i].n_words, [tuple(r) for r in rows[i].runs]) == (len(words), runs)
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_report(spark):
    texts = ["x y " * 20 + "z " + "u v w " * 12 + "u v w", "plain words", None]
    first, second, third = repetition_report(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (0, 2, 0, 40, 2, 20000)
    assert tuple(second)[1:6] == (0, None, None, None, None) and second.runs_sha256 == third.collapsed_sha256
    assert repetition_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_text_of_one_word_with_an_interruption():
    ids = np.zeros(60_001, np.int64)
    ids[30_000] = 1
    assert find_runs(ids) == [(0, 30_000, 1), (30_001, 30_000, 1)]
