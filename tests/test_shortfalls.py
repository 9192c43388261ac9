"""Shortfall reports on small made-up rows, with results worked out by hand."""

import pytest

from shopfloor.plans import shortfalls
from shopfloor.plans.cleaning import clean_maintenance_events, clean_operator_roster, clean_readings
from tests import rows as R


def test_downtime_pareto(spark):
    readings = clean_readings(R.readings(
        spark, R.reading("2026-03-02 23:50:00", downtime_reason=" Changeover "),
        R.reading("2026-03-02 23:55:00", downtime_reason="Jam"),            # 5 minutes, over midnight
        R.reading("2026-03-02 23:55:00", order="B", downtime_reason="none"),
        R.reading("2026-03-03 00:00:00", downtime_reason="Jam"),            # next one comes a day later: 10 minutes
        R.reading("2026-03-04 12:00:00", downtime_reason=""),
        R.reading("2026-03-04 12:05:00", downtime_reason="Power")))         # the last one lasts 0
    rows = shortfalls.line_downtime_pareto(readings).orderBy("downtime_rank").collect()
    assert [(r.downtime_reason, r.downtime_min, r.downtime_rank) for r in rows] == [("jam", 15.0, 1), ("changeover", 5.0, 2)]
    assert [r.cumulative_share for r in rows] == pytest.approx([0.75, 1.0])


def test_shift_coverage(spark):
    readings = clean_readings(R.readings(
        spark, R.reading("2026-03-02 23:00:00", shift="Shift-3", operator_id="A"),
        R.reading("2026-03-03 05:59:00", shift="shift-3 ", operator_id="B"),
        R.reading("2026-03-03 06:00:00", shift=None, operator_id=None)))
    roster = clean_operator_roster(R.roster(
        spark, *({"operator_id": i, "factory_id": "F1", "primary_shift": s} for i, s in (
            ("A", "Shift-3"), ("B", "SHIFT-3"), ("C", " Shift-3"), ("D", "Shift-1"), ("E", "Shift-3"))),
        {"operator_id": "X", "factory_id": "F2", "primary_shift": "Shift-1"}))
    rows = {(r.day.day, r.shift): tuple(r)[3:] for r in shortfalls.operator_shift_coverage(readings, roster).collect()}
    assert rows == {(2, "shift-3"): (2, 4, 0.5), (2, "shift-1"): (0, 1, 0.0), (3, None): (0, 0, None),
                    (3, "shift-3"): (0, 4, 0.0), (3, "shift-1"): (0, 1, 0.0)}


def test_due_compliance(spark):
    def event(name, day, due, **more):
        return R.event(name, f"2026-03-{day:02} 08:00:00", f"2026-03-{day:02} 09:00:00", next_due_date=due, **more)

    events = clean_maintenance_events(R.events(
        spark, event("A", 1, "2026-03-05"), event("B", 5, "2026-03-06"), event("C", 9, None),
        event("D", 10, "2026-03-11", reason="Unplanned Breakdown"), event("E", 11, None, reason="Planned Maintenance "),
        event("F", 12, None, line_id="L2", reason="Breakdown - drive")))
    rows = shortfalls.maintenance_due_compliance(events).collect()
    assert [tuple(r)[1:5] + (r.max_days_late,) for r in rows] == [("L1", 4, 3, 1, 3)]
    assert rows[0].compliance == pytest.approx(2 / 3)


def test_reports_clean_the_readings_only_once(spark, tmp_path):
    path = str(tmp_path / "readings")
    R.readings(spark, R.reading("2026-03-02 23:50:00", downtime_reason="Jam"), R.reading("2026-03-02 23:55:00")).write.parquet(path)
    readings = clean_readings(spark.read.parquet(path))
    roster = clean_operator_roster(R.roster(spark))
    assert any(path in name for name in readings.inputFiles())
    for report in (shortfalls.line_downtime_pareto(readings), shortfalls.operator_shift_coverage(readings, roster)):
        assert report.count() == 1
        assert not any(path in name for name in report.inputFiles())
