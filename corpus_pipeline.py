"""From crawled documents to token ids: five stages, each over all that the last one kept.

Toxic documents and near copies go, repeated passages are cut out of the rest, documents
with benchmark items go, and what remains is encoded.  Each stage is written as Parquet
to the session's shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.llm import decontamination, near_duplicates, pieces, repeated_passages, toxicity
from staytrace.sources.sinks import materialize


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id isn't rejected; a document without an id stays."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    network = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, toxicity.score_texts(docs, network).where(F.col("score") >= toxicity.THRESHOLD))


def keep_one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each near-duplicate class, the document with the smallest id stays."""
    return _without(docs, near_duplicates.similar_documents(docs).where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document stays, with what is left of its text; half a character at a cut goes too."""
    # Other columns travel as one, so that their names can't clash with any used on the way.
    packed = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    cut = repeated_passages.remove_repeats(packed, carry=["row"], whole_characters=True)
    text = F.col("kept").cast("string")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select([changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, decontamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pieces.encode_texts(docs, pieces.model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_copy),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the encoded documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
