"""The fourteen measurement kinds of the timeline, as declarative specs.

Each :class:`MeasurementSource` names a table, the key that ties its rows to a
stay (``hadm_id`` for laboratory panels, which belong to an admission, or
``stay_id``), its time column and the named value expressions it yields.  One
shared extractor turns any spec into timeline events, so every source is
scanned and joined once however many events it yields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staytrace.functions.measures import recorded_or_computed_mbp
from staytrace.operators.aggregates import first_time_per_value
from staytrace.operators.intervals import join_after_anchor
from staytrace.operators.reshape import union_events, unpivot_present

EVENT_COLUMNS = ("stay_id", "intime", "charttime", "event", "event_value")


@dataclass(frozen=True)
class Measure:
    """One event kind: its label and the value expression over a source row."""

    event: str
    value: Callable[[], Column]


@dataclass(frozen=True)
class MeasurementSource:
    """A wide measurement table and the events it yields."""

    table: str
    key: str
    time: str
    measures: tuple[Measure, ...]
    first_per_value: bool = False

    def events(self) -> tuple[str, ...]:
        return tuple(m.event for m in self.measures)


def _as_double(name: str) -> Callable[[], Column]:
    return lambda: F.col(name).cast("double")


# The sources in timeline order; labels are the lower-case event names.
SOURCES: tuple[MeasurementSource, ...] = (
    MeasurementSource("bg", "hadm_id", "charttime", (
        Measure("ph", _as_double("ph")),
        Measure("baseexcess", _as_double("baseexcess")),
        Measure("lactate", _as_double("lactate")),
    )),
    MeasurementSource("coagulation", "hadm_id", "charttime", (
        Measure("inr", _as_double("inr")),
        Measure("pt", _as_double("pt")),
        Measure("ptt", _as_double("ptt")),
    )),
    MeasurementSource("chemistry", "hadm_id", "charttime", (
        Measure("albumin", _as_double("albumin")),
        Measure("creatinine", _as_double("creatinine")),
    )),
    MeasurementSource("sofa", "stay_id", "endtime", (
        Measure("sofa", _as_double("sofa_24hours")),
    )),
    MeasurementSource("enzyme", "hadm_id", "charttime", (
        Measure("alt", _as_double("alt")),
        Measure("ast", _as_double("ast")),
    )),
    MeasurementSource("vitalsign", "stay_id", "charttime", (
        Measure("heart_rate", _as_double("heart_rate")),
        Measure("mbp", lambda: recorded_or_computed_mbp("mbp", "sbp", "dbp")),
    )),
    MeasurementSource("norepinephrine_equivalent_dose", "stay_id", "starttime", (
        Measure("norepinephrine_equivalent_dose", _as_double("norepinephrine_equivalent_dose")),
    ), first_per_value=True),
)

EVENTS: tuple[str, ...] = tuple(e for s in SOURCES for e in s.events())

# Laboratory results, which join to stays through their admission.
LAB_EVENTS: tuple[str, ...] = tuple(e for s in SOURCES if s.key == "hadm_id" for e in s.events())

# The event kinds of the published frequency report: the laboratory results and
# the organ-failure score (vital signs and vasopressor doses are left out).
REPORT_EVENTS: tuple[str, ...] = (
    "ph", "baseexcess", "lactate", "inr", "pt", "ptt", "albumin", "creatinine", "sofa", "alt", "ast",
)


def source_for(event: str) -> MeasurementSource:
    """The spec that yields ``event``."""
    for s in SOURCES:
        if event in s.events():
            return s
    raise KeyError(event)


def wide_rows(source: DataFrame, spec: MeasurementSource, events: Sequence[str] | None = None) -> DataFrame:
    """Key, ``charttime`` and one column per selected measure, for rows with any
    measure present.  Filtering here keeps empty rows out of the join."""
    measures = [m for m in spec.measures if events is None or m.event in events]
    wide = source.select(F.col(spec.key), F.col(spec.time).alias("charttime"),
                         *[m.value().alias(m.event) for m in measures])
    present = reduce(lambda a, b: a | b, [F.col(m.event).isNotNull() for m in measures])
    return wide.where(F.col(spec.key).isNotNull() & present)


def extract(cohort: DataFrame, source: DataFrame, spec: MeasurementSource, hours: int = 72,
            events: Sequence[str] | None = None) -> DataFrame:
    """Events of ``spec`` timed in ``[intime, intime + hours]`` of each cohort stay.

    Columns ``stay_id, intime, charttime, event, event_value``.  NULL values
    give no event.  A laboratory row belongs to every cohort stay of its
    admission whose window covers it.  For first-per-value sources each
    distinct value appears once, at its earliest time inside the window.
    """
    selected = [e for e in spec.events() if events is None or e in events]
    wide = wide_rows(source, spec, selected)
    anchor_cols = ["stay_id", "intime"] if spec.key == "stay_id" else ["stay_id", spec.key, "intime"]
    joined = join_after_anchor(cohort.select(*anchor_cols), wide, spec.key, "charttime", hours)
    long = unpivot_present(joined, ["stay_id", "intime", "charttime"], selected)
    if spec.first_per_value:
        long = first_time_per_value(long, ["stay_id", "intime", "event"], "event_value", "charttime")
    return long.select(*EVENT_COLUMNS)


def build_events(tables, cohort: DataFrame, hours: int = 72, events: Iterable[str] | None = None) -> DataFrame:
    """All selected events of all sources for the cohort, stacked.

    Sources sharing a key are stacked *wide* first (each keeps its own
    measure columns, NULL elsewhere) and joined to the cohort once, then
    unpivoted once.  So the plan has one join per key kind, not one per
    source, and each source table is scanned once.  First-per-value sources
    are reduced after their own join.
    """
    wanted = None if events is None else set(events)
    frames = []
    for key in ("hadm_id", "stay_id"):
        specs = [s for s in SOURCES if s.key == key and not s.first_per_value]
        chosen = {s.table: [e for e in s.events() if wanted is None or e in wanted] for s in specs}
        parts = [wide_rows(tables[s.table], s, chosen[s.table]) for s in specs if chosen[s.table]]
        if not parts:
            continue
        measures = [e for s in specs for e in chosen[s.table]]
        wide = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        anchor_cols = ["stay_id", "intime"] if key == "stay_id" else ["stay_id", key, "intime"]
        joined = join_after_anchor(cohort.select(*anchor_cols), wide, key, "charttime", hours)
        frames.append(unpivot_present(joined, ["stay_id", "intime", "charttime"], measures).select(*EVENT_COLUMNS))
    for spec in SOURCES:
        if spec.first_per_value and any(wanted is None or e in wanted for e in spec.events()):
            frames.append(extract(cohort, tables[spec.table], spec, hours,
                                  [e for e in spec.events() if wanted is None or e in wanted]))
    if not frames:
        raise ValueError(f"no known event among {sorted(wanted or [])}")
    return union_events(frames)
