"""Report queries against independent DuckDB statements on the sf0.01 and odd tables."""

import pytest

from shopfloor import runs
from shopfloor.plans import alarms, breakdowns, costs, intervals, maintenance, production, roster, telemetry
from tests.compare import assert_same

CASES = {
    "maintenance_kpi_report": maintenance.MAINTENANCE_KPI_REPORT_SQL,
    "kpi_by_line": maintenance.KPI_BY_LINE_SQL,
    "kpi_by_type_and_reason": maintenance.KPI_BY_TYPE_AND_REASON_SQL,
    "daily_maintenance_kpis": maintenance.DAILY_MAINTENANCE_KPIS_SQL,
    "technician_workload": maintenance.TECHNICIAN_WORKLOAD_SQL,
    "top_costly_events": maintenance.TOP_COSTLY_EVENTS_SQL,
    "downtime_mismatch_events": maintenance.DOWNTIME_MISMATCH_EVENTS_SQL,
    "mtbf_mttr_by_line": maintenance.MTBF_MTTR_BY_LINE_SQL,
    "parts_usage_counts": maintenance.PARTS_USAGE_COUNTS_SQL,
    "event_id_conflicts": maintenance.EVENT_ID_CONFLICTS_SQL,
    "hourly_line_telemetry": telemetry.HOURLY_LINE_TELEMETRY_SQL,
    "telemetry_rolling_mean": telemetry.TELEMETRY_ROLLING_MEAN_SQL,
    "vibration_outliers": telemetry.VIBRATION_OUTLIERS_SQL,
    "reading_gaps": telemetry.READING_GAPS_SQL,
    "machine_state_runs": telemetry.MACHINE_STATE_RUNS_SQL,
    "production_by_order": production.PRODUCTION_BY_ORDER_SQL,
    "scrap_rate_by_product": production.SCRAP_RATE_BY_PRODUCT_SQL,
    "top_defect_types_per_line": production.TOP_DEFECT_TYPES_PER_LINE_SQL,
    "energy_per_good_unit_daily": production.ENERGY_PER_GOOD_UNIT_DAILY_SQL,
    "oee_by_line_shift": production.OEE_BY_LINE_SHIFT_SQL,
    "breakdown_exposure_by_operator": production.BREAKDOWN_EXPOSURE_BY_OPERATOR_SQL,
    "overdue_maintenance_readings": production.OVERDUE_MAINTENANCE_READINGS_SQL,
    "operator_productivity": production.OPERATOR_PRODUCTIVITY_SQL,
    "unknown_operator_readings": production.UNKNOWN_OPERATOR_READINGS_SQL,
    "overlapping_event_pairs": intervals.OVERLAPPING_EVENT_PAIRS_SQL,
    "event_overlap_clusters": intervals.EVENT_OVERLAP_CLUSTERS_SQL,
    "line_maintenance_minutes_daily": intervals.LINE_MAINTENANCE_MINUTES_DAILY_SQL,
    "maintenance_cost_by_order": intervals.MAINTENANCE_COST_BY_ORDER_SQL,
    "breakdown_recurrence_by_outcome": breakdowns.BREAKDOWN_RECURRENCE_BY_OUTCOME_SQL,
    "breakdown_feature_table": breakdowns.BREAKDOWN_FEATURE_TABLE_SQL,
    "order_cost_sheet": costs.ORDER_COST_SHEET_SQL,
    "vibration_alert_backtest": alarms.VIBRATION_ALERT_BACKTEST_SQL,
    "roster_profile": roster.ROSTER_PROFILE_SQL,
    "certification_counts": roster.CERTIFICATION_COUNTS_SQL,
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_duckdb(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(runs, name)(spark, folder), CASES[name], folder)
