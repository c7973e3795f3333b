"""Declared schemas of the intensive-care input tables and a lazy table set.

Tables are read with a declared schema, never an inferred one, so a file with
an unexpected layout fails at read time instead of changing results, and
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "icustays": _schema(
        ("stay_id", _L), ("subject_id", _L), ("hadm_id", _L), ("first_careunit", _S),
        ("last_careunit", _S), ("intime", _TS), ("outtime", _TS), ("los", _D),
    ),
    "pharmacy": _schema(
        ("pharmacy_id", _L), ("subject_id", _L), ("hadm_id", _L), ("medication", _S), ("route", _S),
        ("frequency", _S), ("starttime", _TS), ("stoptime", _TS), ("status", _S),
    ),
    "emar": _schema(
        ("emar_id", _S), ("subject_id", _L), ("hadm_id", _L), ("emar_seq", _L), ("pharmacy_id", _L),
        ("charttime", _TS), ("medication", _S), ("event_txt", _S), ("scheduletime", _TS), ("storetime", _TS),
    ),
    "bg": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("charttime", _TS), ("specimen", _S), ("po2", _D),
        ("pco2", _D), ("ph", _D), ("baseexcess", _D), ("lactate", _D),
    ),
    "coagulation": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("charttime", _TS), ("specimen_id", _L), ("fibrinogen", _D),
        ("inr", _D), ("pt", _D), ("ptt", _D),
    ),
    "chemistry": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("charttime", _TS), ("specimen_id", _L), ("albumin", _D),
        ("bun", _D), ("creatinine", _D), ("glucose", _D), ("sodium", _D), ("potassium", _D),
    ),
    "enzyme": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("charttime", _TS), ("specimen_id", _L), ("alt", _D),
        ("alp", _D), ("ast", _D), ("bilirubin_total", _D),
    ),
    "sofa": _schema(
        ("stay_id", _L), ("hr", _L), ("starttime", _TS), ("endtime", _TS), ("respiration", _I),
        ("coagulation", _I), ("liver", _I), ("cardiovascular", _I), ("cns", _I), ("renal", _I),
        ("sofa_24hours", _I),
    ),
    "vitalsign": _schema(
        ("subject_id", _L), ("stay_id", _L), ("charttime", _TS), ("heart_rate", _D), ("sbp", _D),
        ("dbp", _D), ("mbp", _D), ("resp_rate", _D), ("temperature", _D), ("spo2", _D),
    ),
    "norepinephrine_equivalent_dose": _schema(
        ("stay_id", _L), ("starttime", _TS), ("endtime", _TS), ("norepinephrine_equivalent_dose", _D),
    ),
    "admissions": _schema(
        ("hadm_id", _L), ("subject_id", _L), ("admittime", _TS), ("dischtime", _TS), ("deathtime", _TS),
    ),
}

# The ten tables the timeline is built from; admissions only give outcomes.
TIMELINE_TABLES = tuple(name for name in SCHEMAS if name != "admissions")

TIMELINE_SCHEMA = _schema(
    ("stay_id", _L), ("intime", _TS), ("charttime", _TS), ("event", _S), ("event_value", _D),
    ("data_diff_adm_event", _L), ("rownum", _L),
)

MEASUREMENT_TABLES = ("bg", "coagulation", "chemistry", "sofa", "enzyme", "vitalsign", "norepinephrine_equivalent_dose")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under folder ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def scan_named(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read table ``name`` of catalog database ``database``, with the declared columns and types."""
    return spark.table(f"{database}.{name}").select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])


class Tables(Mapping[str, DataFrame]):
    """The input tables of one dataset, read lazily by name.

    ``Tables(spark, root)`` reads ``<root>/<name>.parquet``; ``Tables.named(spark, database)``
    reads the tables of a catalog database; ``Tables.of(frames)``
    wraps DataFrames built in memory.  Entries in ``overrides`` replace the
    files, which is how a job runs on a changed or restricted input.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 overrides: Mapping[str, DataFrame] | None = None, database: str | None = None) -> None:
        self.spark = spark
        self.root = root
        self.database = database
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    @classmethod
    def of(cls, frames: Mapping[str, DataFrame]) -> "Tables":
        first = next(iter(frames.values()))
        return cls(first.sparkSession, None, frames)

    @classmethod
    def named(cls, spark: SparkSession, database: str) -> "Tables":
        return cls(spark, database=database)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged, self.database)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS or not (self.root or self.database):
                raise KeyError(name)
            self._frames[name] = (scan_named(self.spark, self.database, name) if self.database
                                  else scan_table(self.spark, self.root, name))
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS if self.root or self.database else self._frames)

    def __len__(self) -> int:
        return len(list(iter(self)))
