"""Where jobs put saved tables, reports and checkpoints.

Jobs never invent machine-local folders.  The output root is the session
setting ``spark.staytrace.outputDir`` when present, else a folder under the
session's warehouse directory.  Each input dataset gets its own sub-folder, so
jobs run over different datasets never overwrite each other's tables.
Checkpoints go to the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import posixpath

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.staytrace.outputDir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _base_output(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return posixpath.join(warehouse.rstrip("/"), "staytrace")


def dataset_slug(source: str) -> str:
    """Short, stable folder name for one input dataset."""
    canonical = os.path.abspath(source) if "://" not in source else source
    digest = hashlib.sha1(canonical.encode("utf-8")).hexdigest()[:10]
    name = posixpath.basename(canonical.rstrip("/")) or "data"
    return f"{name}-{digest}"


def output_root(spark: SparkSession, source: str) -> str:
    """Folder holding the saved outputs of jobs over dataset ``source``."""
    return posixpath.join(_base_output(spark), dataset_slug(source))


def output_path(spark: SparkSession, source: str, name: str) -> str:
    """Location of the saved output ``name`` for dataset ``source``."""
    return posixpath.join(output_root(spark, source), name)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if missing.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the context).
    Only when neither is set does it choose a folder under the output base.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    chosen = configured or posixpath.join(_base_output(spark), "_checkpoints")
    sc.setCheckpointDir(chosen)
    return sc.getCheckpointDir() or chosen


def stream_checkpoint(spark: SparkSession, source: str, name: str) -> str:
    """Checkpoint location of the streaming query ``name`` over ``source``.

    It lies beside the query's target table and is the same in every session, so a
    restarted stream goes on where it stopped.
    """
    return posixpath.join(output_root(spark, source), "_stream_checkpoints", name)
