"""Groups of stays whose hourly series took a similar course."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.plans.series import hourly_grid
from staytrace.sources.sinks import materialize

GROUPS = 4


def hourly_courses(cohort: DataFrame, timeline: DataFrame, event: str) -> DataFrame:
    """``stay_id, course``: the hourly values of one event kind, with the first one standing for the
    hours before it.  Stays without such an event are left out."""
    hours = hourly_grid(cohort, timeline.where(F.col("event") == event), [event])
    series = hours.groupBy("stay_id").agg(F.sort_array(F.collect_list(F.struct("hour", "filled_value"))).alias("hours"))
    values = F.col("hours.filled_value")
    first = F.get(F.filter(values, lambda v: v.isNotNull()), F.lit(0))
    return series.withColumn("first", first).where(F.col("first").isNotNull()).select(
        "stay_id", F.transform(values, lambda v: F.coalesce(v, "first")).alias("course"))


def group_courses(courses: DataFrame, groups: int = GROUPS) -> tuple[DataFrame, DataFrame]:
    """Put every course into the group whose mean course is nearest.

    Returns ``stay_id, group_no, distance`` and, per group, ``group_no, stays, mean_course``.
    Groups are numbered from 1 by the average of their mean course.  Clustering runs on distinct
    courses weighted by their stays, so equal courses always share a group and a very common
    course is one row; with no more distinct courses than groups, each is a group of its own.
    """
    distinct = materialize(courses.groupBy("course").agg(F.count(F.lit(1)).cast("double").alias("stays")))
    vectors = distinct.withColumn("features", array_to_vector("course"))
    few = distinct.limit(groups + 1).collect()
    if len(few) <= groups:
        order = distinct.sparkSession.createDataFrame([(r.course, k) for k, r in enumerate(few)], "course array<double>, cluster int")
        assigned = distinct.join(F.broadcast(order), "course")
    else:
        for seed in range(1, 21):
            model = KMeans(k=groups, weightCol="stays", maxIter=300, tol=1e-9, seed=seed).fit(vectors)
            assigned = materialize(model.transform(vectors).select("course", "stays", F.col("prediction").alias("cluster")))
            if assigned.select("cluster").distinct().count() == groups:
                break
    hourly = assigned.select("cluster", "stays", F.posexplode("course").alias("hour", "value"))
    means = (hourly.groupBy("cluster", "hour").agg((F.sum(F.col("value") * F.col("stays")) / F.sum("stays")).alias("mean"), F.sum("stays").alias("stays"))
             .groupBy("cluster").agg(F.max("stays").cast("long").alias("stays"), F.avg("mean").alias("level"),
                                     F.sort_array(F.collect_list(F.struct("hour", "mean"))).getField("mean").alias("mean_course")))
    ranked = sorted(means.collect(), key=lambda r: r.level)
    means = courses.sparkSession.createDataFrame(
        [(r.cluster, k, r.stays, r.mean_course) for k, r in enumerate(ranked, 1)],
        "cluster int, group_no long, stays long, mean_course array<double>")
    squares = F.zip_with("course", "mean_course", lambda a, b: (a - b) * (a - b))
    placed = assigned.drop("stays").join(F.broadcast(means.drop("stays")), "cluster").select(
        "course", "group_no", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, v: total + v)).alias("distance"))
    return courses.join(placed, "course").select("stay_id", "group_no", "distance"), means.drop("cluster")
