"""Jobs that only choose a window, a kind or a place: each against the timeline that holds its rows."""

import pytest

from staytrace.plans import jobs
from staytrace.plans.events import EVENTS
from tests.conftest import data_dir

SOURCE = data_dir("odd")


def _rows(df):
    return sorted((r.stay_id, r.charttime, r.event, repr(r.event_value)) for r in df.collect())


@pytest.fixture(scope="module")
def timeline(spark):
    return jobs.current_timeline(spark, SOURCE).persist()


@pytest.mark.parametrize("event", EVENTS)
def test_events_of_one_kind(spark, timeline, event):
    name = "norepinephrine_dose" if event.startswith("norepi") else event
    own = _rows(getattr(jobs, f"{name}_events_72h")(spark, SOURCE))
    assert own and own == _rows(timeline.where(timeline.event == event))


def test_first_24_hours(spark, timeline):
    def others(df):
        # A dose is listed at its first sighting, which the shorter window can't change.
        return [(r.stay_id, r.charttime, r.event, repr(r.event_value), r.rownum) for r in df.collect()]

    day = timeline.where("charttime <= intime + INTERVAL '24' HOUR")
    assert sorted(others(jobs.timeline_window_24h(spark, SOURCE))) == sorted(others(day))
