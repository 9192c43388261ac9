"""Fact-table behaviour on small made-up rows: interval ends, ties, nesting, flags, lookups, plans."""

import datetime as dt

from shopfloor.operators.intervals import interval_matches
from shopfloor.plans.cleaning import clean_maintenance_events, clean_operator_roster, clean_readings
from shopfloor.plans.fact import (
    build_fact_table,
    latest_containing_event,
    maintenance_window_flags,
    reading_event_matches,
)
from shopfloor.plans.maintenance import maintenance_kpi_report
from shopfloor.schemas import READING_KEY
from tests import rows as R


def _fact(spark, readings, events, roster=None):
    roster = roster or [{"operator_id": "OP-1", "name": " Ann ", "team": "Onyx", "hire_date": "2020-01-01"}]
    return build_fact_table(clean_readings(R.readings(spark, *readings)),
                            clean_maintenance_events(R.events(spark, *events)),
                            clean_operator_roster(R.roster(spark, *roster)))


def test_breakdown_window_and_operator(spark):
    fact = _fact(spark, [R.reading("2026-03-02 08:30:00", order="A"), R.reading("2026-03-02 12:00:00", order="B")],
                 [R.event("E1", "2026-03-02 08:00:00", "2026-03-02 09:00:00", reason="Unplanned Breakdown")])
    rows = {r.order_id: r for r in fact.collect()}
    assert len(fact.columns) == 43
    assert (rows["A"].maintenance_event_id, rows["A"].in_maintenance_window, rows["A"].is_unplanned_breakdown) == ("E1", 1, 1)
    assert (rows["B"].maintenance_event_id, rows["B"].in_maintenance_window, rows["B"].is_unplanned_breakdown) == (None, 0, 0)
    assert rows["A"].operator_name == "Ann" and rows["B"].operator_name == "Ann"


def test_interval_ends_inclusive_and_zero_length(spark):
    fact = _fact(spark, [R.reading("2026-03-02 08:00:00", order="start"), R.reading("2026-03-02 09:00:00", order="end"),
                         R.reading("2026-03-02 10:00:00", order="zero")],
                 [R.event("E1", "2026-03-02 08:00:00", "2026-03-02 09:00:00"),
                  R.event("E0", "2026-03-02 10:00:00", "2026-03-02 10:00:00")])
    got = {r.order_id: r.maintenance_event_id for r in fact.collect()}
    assert got == {"start": "E1", "end": "E1", "zero": "E0"}


def test_same_start_tie_goes_to_greater_id(spark):
    fact = _fact(spark, [R.reading("2026-03-02 08:30:00")],
                 [R.event("E1", "2026-03-02 08:00:00", "2026-03-02 09:00:00"),
                  R.event("E2", "2026-03-02 08:00:00", "2026-03-02 08:45:00")])
    assert [r.maintenance_event_id for r in fact.collect()] == ["E2"]


def test_nested_event_that_ended_does_not_hide_outer(spark):
    fact = _fact(spark, [R.reading("2026-03-02 20:40:00")],
                 [R.event("OUTER", "2026-03-02 18:41:00", "2026-03-02 21:41:00"),
                  R.event("INNER", "2026-03-02 19:56:00", "2026-03-02 20:11:00")])
    assert [r.maintenance_event_id for r in fact.collect()] == ["OUTER"]


def test_later_planned_event_hides_breakdown_flag(spark):
    fact = _fact(spark, [R.reading("2026-03-02 08:30:00")],
                 [R.event("BD", "2026-03-02 08:00:00", "2026-03-02 10:00:00", reason="Unplanned Breakdown"),
                  R.event("PM", "2026-03-02 08:15:00", "2026-03-02 09:00:00", reason="Planned Maintenance")])
    r = fact.collect()[0]
    assert (r.maintenance_event_id, r.is_unplanned_breakdown) == ("PM", 0)


def test_null_parts_of_key_stay_distinct(spark):
    fact = _fact(spark, [R.reading("2026-03-02 08:30:00", order=None, product="X"),
                         R.reading("2026-03-02 08:30:00", order="X", product=None)], [])
    assert fact.count() == 2


def test_unknown_operator_keeps_reading(spark):
    fact = _fact(spark, [R.reading("2026-03-02 08:30:00", operator_id="op-1")], [])
    r = fact.collect()[0]
    assert r.operator_id == "op-1" and r.operator_name is None


def test_kpi_drops_null_cost_and_counts_repeats(spark):
    raw = R.events(spark,
                   R.event("E1", "2026-03-02 08:00:00", "2026-03-02 09:00:00", reason="Unplanned Breakdown"),
                   R.event("E1", "2026-03-02 08:00:00", "2026-03-02 09:00:00", reason="Unplanned Breakdown"),
                   R.event("E2", "2026-03-02 08:00:00", "2026-03-02 09:00:00", reason="unplanned breakdown"),
                   R.event("E3", "2026-03-02 08:00:00", "2026-03-02 09:00:00", cost_eur=None))
    k = maintenance_kpi_report(raw).collect()[0]
    assert (k.total_maintenance_events, k.unplanned_breakdowns, k.total_downtime_minutes) == (3, 2, 90)
    empty = maintenance_kpi_report(raw.where("false")).collect()[0]
    assert empty.total_maintenance_events == 0 and empty.total_maintenance_cost is None


def test_binned_join_equals_plain_join_and_plan_has_no_nested_loop(spark, sf001):
    from shopfloor.sources.tables import cleaned_events, cleaned_readings
    r = cleaned_readings(spark, sf001).select(*READING_KEY)
    e = cleaned_events(spark, sf001).select("factory_id", "line_id", "event_id", "start_ts", "end_ts")
    args = (r, e, ["factory_id", "line_id"], "timestamp_ts", "start_ts", "end_ts")
    binned = interval_matches(*args, bin_minutes=60)
    plain = interval_matches(*args, bin_minutes=None)
    salted = interval_matches(*args, bin_minutes=15, salt=4, point_key=READING_KEY)
    assert binned.exceptAll(plain).count() == 0 and plain.exceptAll(binned).count() == 0
    assert salted.exceptAll(plain).count() == 0 and salted.count() == plain.count()
    plan = reading_event_matches(cleaned_readings(spark, sf001), cleaned_events(spark, sf001))._jdf \
        .queryExecution().executedPlan().toString()
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_fact_unchanged_by_repartitioning(spark, sf001):
    from shopfloor.sources.tables import cleaned_events, cleaned_readings, cleaned_roster
    a = build_fact_table(cleaned_readings(spark, sf001), cleaned_events(spark, sf001), cleaned_roster(spark, sf001))
    b = build_fact_table(cleaned_readings(spark, sf001).repartition(13), cleaned_events(spark, sf001).repartition(3),
                         cleaned_roster(spark, sf001), salt=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == cleaned_readings(spark, sf001).count()


def test_reading_time_parsed_as_utc(spark):
    fact = _fact(spark, [R.reading("2026-03-02 08:30:00")], [])
    assert fact.collect()[0].timestamp == dt.datetime(2026, 3, 2, 8, 30)


def test_long_event_on_small_rows(spark):
    fact = _fact(spark, [R.reading("2026-03-05 12:00:00", order="A"), R.reading("2026-03-02 08:30:00", order="B")],
                 [R.event("LONG", "2026-03-01 00:00:00", "2026-03-20 00:00:00"),
                  R.event("E1", "2026-03-02 08:00:00", "2026-03-02 09:00:00")])
    got = {r.order_id: r.maintenance_event_id for r in fact.collect()}
    assert got == {"A": "LONG", "B": "E1"}


def test_events_that_never_end(spark):
    """An event up to the year 9999 costs no more than the hours with readings, in every report that uses it."""
    from shopfloor.plans import intervals
    readings = clean_readings(R.readings(spark, R.reading("2026-03-05 12:00:00", order="A"),
                                         R.reading("1970-01-01 00:00:00", order="B"),
                                         R.reading("2026-03-02 08:30:00", order="C")))
    events = clean_maintenance_events(R.events(
        spark, R.event("OPEN", "2026-03-03 00:00:00", "9999-12-31 23:59:00", reason="Unplanned Breakdown"),
        R.event("LATE", "2030-01-01 00:00:00", "9999-12-31 23:59:00"),
        R.event("E1", "2026-03-02 08:00:00", "2026-03-02 09:00:00")))
    want = {"A": "OPEN", "B": None, "C": "E1"}
    for report in (reading_event_matches, latest_containing_event):
        assert {r.order_id: r.event_id for r in report(readings, events).collect()} == want
    flags = maintenance_window_flags(readings, events).collect()
    assert {r.order_id: (r.in_maintenance_window, r.is_unplanned_breakdown) for r in flags} == {
        "A": (1, 1), "B": (0, 0), "C": (1, 0)}
    assert [r.event_id for r in intervals.events_without_readings(readings, events).collect()] == ["LATE"]
    covered = intervals.event_reading_coverage(readings, events).collect()
    assert {r.event_id: (r.readings_inside, r.readings_chosen) for r in covered} == {
        "OPEN": (1, 1), "LATE": (0, 0), "E1": (1, 1)}
    pairs = intervals.overlapping_event_pairs(events).collect()
    assert [(p.event_id_a, p.event_id_b) for p in pairs] == [("LATE", "OPEN")]
