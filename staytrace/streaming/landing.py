"""Landing a stream: each micro-batch adds files of its own and rewrites none before it.

The rows of a micro-batch go to a partition named by its id.  A batch replayed after a failure
overwrites that partition, so restarts neither lose nor repeat rows, and a batch costs as much
as its own rows however large the table has grown.  The ids come from the stream's checkpoint:
landed files and checkpoint belong together, and starting over means a new place for both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staytrace.streaming.sources import BATCH_BYTES, read_stream

BATCH = "_batch"


def land(rows: DataFrame, batch_id: int, path: str) -> None:
    """Save the rows of one micro-batch; landing it again replaces its own files only."""
    (rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def landed(spark: SparkSession, path: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """Rows landed by batches later than ``after``, with their ``BATCH``; older files aren't read."""
    schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(schema).parquet(path).where(F.col(BATCH) > after)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def land_new_rows(spark: SparkSession, root: str, name: str, path: str, checkpoint: str,
                  shape: Callable[[DataFrame], DataFrame] = lambda batch: batch, max_bytes: int = BATCH_BYTES) -> None:
    """Land what ``shape`` makes of all rows of table ``name`` that are new since the checkpoint."""
    query = (read_stream(spark, root, name, max_bytes).writeStream
             .foreachBatch(lambda batch, batch_id: land(shape(batch), batch_id, path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
