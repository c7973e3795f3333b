"""Shared fixtures: one local Spark session and helpers to build small tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from staytrace.sources.tables import SCHEMAS, Tables

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("staytrace-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``table``'s declared schema; missing columns are NULL."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """A table set of all input tables, empty unless rows are given."""
    return Tables.of({name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS})


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
