"""An outcome model fitted on cohort timelines, with class rebalancing.

Features per cohort stay come from its first 72 hours only: the number of
events of each kind and the first value of each kind.  The label is a
prolonged ICU stay (length of stay above ``long_stay_days``), known only
after those 72 hours.  Classes are rebalanced with per-row weights (each class
gets the same total weight), and the model is a Spark ML logistic regression,
so fitting is distributed like any other aggregate.  Stays are split into
training and held-out rows by a hash of ``stay_id``, which is stable across
runs and partitionings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.plans.events import EVENTS
from staytrace.sources.sinks import materialize

MODEL_COLUMNS = ("stay_id", "label", "split", "weight", "probability", "prediction")


def stay_features(timeline: DataFrame) -> DataFrame:
    """One row per stay: ``n_<kind>`` event counts and ``first_<kind>`` first values."""
    ev = F.col("event")
    aggs = []
    for e in EVENTS:
        aggs.append(F.sum(F.when(ev == e, 1).otherwise(0)).cast("double").alias(f"n_{e}"))
        aggs.append(F.min(F.when(ev == e, F.struct("charttime", "event_value"))).getField("event_value").alias(f"first_{e}"))
    return timeline.groupBy("stay_id").agg(*aggs)


def labelled(features: DataFrame, stays: DataFrame, long_stay_days: float = 7.0, holdout_share: int = 5) -> DataFrame:
    """Attach the label, the train/test split and balanced class weights."""
    rows = features.join(stays.select("stay_id", "los"), "stay_id").where(F.col("los").isNotNull())
    rows = rows.withColumn("label", (F.col("los") > F.lit(long_stay_days)).cast("double"))
    rows = rows.withColumn("split", F.when(F.pmod(F.xxhash64("stay_id"), F.lit(holdout_share)) == 0, "test")
                           .otherwise("train"))
    counts = rows.where(F.col("split") == "train").groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"), F.count(F.lit(1)).alias("_classes"))
    weights = counts.join(total.hint("broadcast"), how="left").select(
        "label", (F.col("_total") / (F.col("_classes") * F.col("_n"))).alias("weight"))
    return rows.join(weights.hint("broadcast"), "label", "left").fillna({"weight": 1.0})


def fit_outcome_model(rows: DataFrame):
    """Fit imputation, scaling and a class-weighted logistic regression on the training rows."""
    value_cols = [f"first_{e}" for e in EVENTS]
    count_cols = [f"n_{e}" for e in EVENTS]
    clean = rows.select("*", *[F.when(F.isnan(c), None).otherwise(F.col(c)).alias(f"{c}_v") for c in value_cols])
    imputer = Imputer(inputCols=[f"{c}_v" for c in value_cols], outputCols=[f"{c}_i" for c in value_cols],
                      strategy="median")
    assembler = VectorAssembler(inputCols=count_cols + [f"{c}_i" for c in value_cols], outputCol="raw",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.05,
                            maxIter=50)
    pipeline = Pipeline(stages=[imputer, assembler, scaler, lr])
    model = pipeline.fit(clean.where(F.col("split") == "train"))
    return model, clean


def outcome_predictions(timeline: DataFrame, stays: DataFrame, long_stay_days: float = 7.0) -> DataFrame:
    """Per cohort stay: label, split, class weight, predicted probability and class."""
    # One row per stay, scanned by every fitting pass: written once, read many times.
    rows = materialize(labelled(stay_features(timeline), stays, long_stay_days))
    model, clean = fit_outcome_model(rows)
    scored = model.transform(clean)
    return scored.select("stay_id", "label", "split", "weight",
                         vector_to_array("probability")[1].alias("probability"), "prediction")
