"""Filters, dedups, profiles, fingerprints and coverage against DuckDB statements on the odd tables."""

import pytest

from shopfloor import runs
from shopfloor.plans import intervals, production
from shopfloor.plans.quality import QUALITY_SQL
from tests.compare import assert_same

CASES = dict(QUALITY_SQL)
CASES.update({
    "unknown_operator_readings": production.UNKNOWN_OPERATOR_READINGS_SQL,
    "operator_productivity": production.OPERATOR_PRODUCTIVITY_SQL,
    "events_without_readings": intervals.EVENTS_WITHOUT_READINGS_SQL,
    "event_reading_coverage": intervals.EVENT_READING_COVERAGE_SQL,
})


@pytest.mark.parametrize("name", list(CASES))
def test_matches_duckdb_on_odd(spark, odd, name):
    assert_same(getattr(runs, name)(spark, odd), CASES[name], odd)
