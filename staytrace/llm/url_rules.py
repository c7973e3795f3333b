"""Allow and block rules on URL hosts and path prefixes, by a sort-merge range join.

A host is written backwards (``org.example.www``) and closed by a zero byte, so a rule's host
and path form one key and every URL that the rule fits starts with it: the rule covers an
interval of keys.
Intervals of prefixes are nested or apart.  Sorted together, a rule's start makes it the
active rule, its end makes the rule around it active again, and the rule for a URL key is
the last one made active before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rules as (host, path prefix, verdict).
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
SLICES_PER_PARTITION = 4
_CLOSE = "\0"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _ordered(key: Column, end: bool = False) -> Column:
    """A key as bytes; byte 255 never occurs in UTF-8, so it ends a prefix's interval."""
    raw = F.encode(key, "UTF-8")
    return F.concat(raw, F.unhex(F.lit("FF"))) if end else raw


def _reversed(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def _events(rules: DataFrame) -> DataFrame:
    """The start and end of each rule's interval, with the rule active from there on."""
    rules = (rules.where("host is not null and path is not null")
             .select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(F.concat(_reversed(F.split("host", r"\.")), F.lit(_CLOSE), "path").alias("key"),
                     F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                              F.concat("host", "path").alias("rule"), "verdict").alias("own")))
    shorter = rules.select("key", F.explode(F.expr(
        "transform(sequence(1, greatest(1, length(key) - 1)), n -> substring(key, 1, n))")).alias("prefix"))
    around = (shorter.where("prefix <> key").join(rules.select(F.col("key").alias("prefix"), F.col("own").alias("outer")), "prefix")
              .groupBy("key").agg(F.max_by("outer", F.length("prefix")).alias("outer")))
    nested = rules.join(around, "key", "left")
    return nested.select(F.explode(F.array(
        F.struct(_ordered(F.col("key")).alias("key"), F.lit(1).alias("kind"), F.struct("own").alias("active")),
        F.struct(_ordered(F.col("key"), end=True).alias("key"), F.lit(0).alias("kind"),
                 F.struct(F.col("outer").alias("own")).alias("active")),
    )).alias("e")).select("e.*")


def judge_urls(urls: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all subdomains where
    the URL's path starts with the rule's.  The longest host and path together win, then
    the longer host; of rules that differ only in verdict, the alphabetically last one
    counts, and a rule without host or path is ignored.

    Returns ``<id_column>, host, path, rule, verdict``, one row per input row, repeats
    included.  The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; a null URL or one without ``://`` has an empty host and path.  Where no
    rule fits, ``rule`` is null and ``default`` is the verdict.  Other columns are ignored.

    URLs are dealt to slices by hash, so a host with most of the rows is spread evenly; every
    slice gets the rules' intervals, as each executor would by a broadcast, but from disk.
    """
    slices = SLICES_PER_PARTITION * int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = F.locate("://", F.col("_url"))
    rest = F.when(at > 0, F.expr("substring(_url, locate('://', _url) + 3)")).otherwise("")
    pages = (urls.select(F.col(id_column).alias("_id"), F.coalesce(F.col(url_column), F.lit("")).alias("_url"))
             .withColumn("_rest", rest)
             .select("_id", F.translate(F.regexp_extract("_rest", r"(?s)^[^/?#]*", 0), _UPPER, _LOWER).alias("host"),
                     F.regexp_extract("_rest", r"(?s)^[^/?#]*([^?#]*)", 1).alias("path"))
             .groupBy("_id", "host", "path").agg(F.count("*").alias("copies")))
    labels = F.split("host", r"\.")
    keys = pages.withColumn("slice", F.pmod(F.xxhash64("_id", "host", "path"), F.lit(slices))).withColumn(
        "_key", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(
            F.array_join(F.slice(F.reverse(labels), 1, n), "."), F.lit(_CLOSE), "path"))))
    points = keys.select("slice", _ordered(F.col("_key")).alias("key"), F.lit(2).alias("kind"),
                         F.lit(None).cast("struct<own:struct<length:int,host_length:int,rule:string,verdict:string>>").alias("active"),
                         F.struct("_id", "host", "path", "copies").alias("page"))
    starts = _events(rules).select(F.explode(F.expr(f"sequence(0L, {slices - 1}L)")).alias("slice"),
                                   "key", "kind", "active")
    sweep = Window.partitionBy("slice").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (points.unionByName(starts, allowMissingColumns=True)
            .withColumn("active", F.last("active", ignorenulls=True).over(sweep)).where("kind = 2")
            .groupBy("slice", "page").agg(F.max("active.own").alias("best"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("page.copies"))))
            .select(F.col("page._id").alias(id_column), "page.host", "page.path", "best.rule",
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page of ``folder`` with the crawl rule that decides on it."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rule_table(spark, CRAWL_RULES))
