"""Core cleaners and the fact table against independent DuckDB statements, on clean and odd data."""

import pytest

from shopfloor import runs
from shopfloor.plans import cleaning, fact
from tests.compare import assert_same

CASES = [
    ("clean_readings", cleaning.CLEAN_READINGS_SQL),
    ("clean_maintenance_events", cleaning.CLEAN_MAINTENANCE_EVENTS_SQL),
    ("clean_operator_roster", cleaning.CLEAN_OPERATOR_ROSTER_SQL),
    ("reading_event_matches", fact.READING_EVENT_MATCHES_SQL),
    ("latest_containing_event", fact.LATEST_CONTAINING_EVENT_SQL),
    ("fact_table", fact.FACT_TABLE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    n = assert_same(getattr(runs, name)(spark, folder), sql, folder)
    assert n > 0
