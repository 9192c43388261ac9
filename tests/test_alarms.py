"""The alarm backtest and the order cost sheet on small made-up rows, with results worked out by hand."""

import pytest

from shopfloor.plans.alarms import vibration_alert_backtest
from shopfloor.plans.cleaning import clean_maintenance_events, clean_operator_roster, clean_readings
from shopfloor.plans.costs import order_cost_sheet
from tests import rows as R


def test_alarms_are_judged_per_limit(spark):
    def at(minute, vibration, **more):
        return R.reading(f"2026-03-02 08:{minute:02}:00", vibration_mm_s=vibration, **more)

    readings = clean_readings(R.readings(
        spark, at(0, 5.0),                       # 60 minutes before the first breakdown, 70 before the second
        at(20, 3.5), at(20, 3.5, order="B"),     # both breakdowns follow within the hour
        at(30, 9.0), at(40, float("nan")), at(41, None), at(42, 3.0),   # in maintenance, no value, not above the limit
        at(50, 9.0, line_id="L2")))              # a false alarm
    events = clean_maintenance_events(R.events(
        spark, R.event("E0", "2026-03-02 08:30:00", "2026-03-02 08:30:00"),
        R.event("E1", "2026-03-02 09:00:00", "2026-03-02 10:00:00", reason="Unplanned Breakdown"),
        R.event("E2", "2026-03-02 09:10:00", "2026-03-02 09:20:00", reason="Breakdown - drive"),
        R.event("E3", "2026-03-02 12:00:00", "2026-03-02 12:20:00", reason="Breakdown - drive")))
    got = [tuple(r) for r in vibration_alert_backtest(readings, events, [3.0, 4.0, 9.0]).orderBy("limit_mm_s").collect()]
    assert got == [(3.0, 4, 3, 0.75, 3, 2, 55.0), (4.0, 2, 1, 0.5, 3, 1, 60.0), (9.0, 0, 0, None, 3, 0, None)]


def test_orders_share_time_and_maintenance(spark):
    readings = clean_readings(R.readings(
        spark, R.reading("2026-03-02 08:00:00", order="A", produced_qty=10, scrap_qty=4),
        R.reading("2026-03-02 08:00:00", order="B", operator_id="OP-2", energy_kwh=float("nan"), produced_qty=0),
        R.reading("2026-03-02 08:06:00", order="A", operator_id=None, produced_qty=0, energy_kwh=-2.0),
        R.reading("2026-03-02 09:00:00", order=None)))   # a gap: the time before lasts ten minutes, this one none
    events = clean_maintenance_events(R.events(
        spark, R.event("E1", "2026-03-02 08:00:00", "2026-03-02 08:01:00", cost_eur=100.0),
        R.event("E2", "2026-03-02 11:00:00", "2026-03-02 11:01:00", cost_eur=7.0)))
    roster = clean_operator_roster(R.roster(spark, {"operator_id": "OP-1", "hourly_rate_eur": 40.0}, {"operator_id": "OP-2"}))
    got = {r.order_id: tuple(r)[1:] for r in order_cost_sheet(readings, events, roster).collect()}
    assert got["A"] == pytest.approx((0.05 + 1 / 6, 1 / 6, 2.0, 50.0, -1.0, 6, 52 / 6))
    assert got["B"] == pytest.approx((0.05, 0.05, 0.0, 50.0, 0.0, 0, None))
    assert got[None] == pytest.approx((0.0, 0.0, 0.0, 7.0, 1.0, 9, 7 / 9))
