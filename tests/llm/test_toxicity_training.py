"""The toxicity classifier learns from training labels only, and scores texts it never saw."""

import random

import numpy as np
from pyspark.sql import functions as F

from staytrace.llm import toxicity
from tests.conftest import data_dir


def _scores(docs, labels, **limits):
    return {r.doc_id: r.score for r in toxicity.score_texts(docs, toxicity.train(docs, labels, **limits)).collect()}


def test_held_out_labels_change_no_score(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    turned = labels.withColumn("toxic", F.when(toxicity.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    first, second = _scores(docs, labels), _scores(docs, turned)
    assert first == second and len(first) == docs.count()
    truth = {r.doc_id: r.toxic for r in labels.where(toxicity.held_out()).collect()}
    right = [(first[i] >= toxicity.THRESHOLD) == (t == 1) for i, t in truth.items()]
    assert np.mean(right) > 0.9


def test_odd_tables(spark):
    draw = random.Random(1)
    # Made-up texts in which one invented word marks the toxic ones.
    rows = [(i, " ".join(draw.choices(["tree", "house", "river"], k=9) + ["grobnik"] * (i % 2)), "x") for i in range(200)]
    rows += [(7, "tree", "y"), (None, "tree", "z"), (900, None, "z"), (901, "", "z"), (902, "grobnik " * 30_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(200)] + [(3, None, 0), (900, 1, 0), (902, 0, 0)], "doc_id long, toxic int, text int")
    scored = toxicity.score_texts(docs, toxicity.train(docs, labels))
    found = {r.doc_id: r.score for r in scored.collect()}
    assert scored.count() == len(rows) and found[902] >= toxicity.THRESHOLD > max(found[900], found[901])
    assert max(_scores(docs, labels.limit(0)).values()) < toxicity.THRESHOLD
    assert toxicity.score_texts(docs.limit(0), toxicity.train(docs.limit(0), labels)).collect() == []
