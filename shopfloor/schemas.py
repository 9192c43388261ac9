"""Declared schemas of the three source exports and of the fact table.

Columns bind by position, every field is nullable, and times and dates stay text until the cleaners
parse them.
"""


READINGS_DDL = (
    "timestamp STRING, factory_id STRING, line_id STRING, shift STRING, product_id STRING, "
    "order_id STRING, planned_qty INT, produced_qty INT, scrap_qty INT, defects_count INT, "
    "defect_type STRING, cycle_time_s DOUBLE, oee DOUBLE, availability DOUBLE, performance DOUBLE, "
    "quality DOUBLE, machine_state STRING, downtime_reason STRING, maintenance_type STRING, "
    "maintenance_due_date STRING, vibration_mm_s DOUBLE, temperature_c DOUBLE, pressure_bar DOUBLE, "
    "energy_kwh DOUBLE, operator_id STRING, workorder_status STRING"
)

EVENTS_DDL = (
    "event_id STRING, factory_id STRING, line_id STRING, maintenance_type STRING, reason STRING, "
    "start_time STRING, end_time STRING, downtime_min INT, technician_id STRING, parts_used STRING, "
    "cost_eur DOUBLE, outcome STRING, next_due_date STRING"
)

ROSTER_DDL = (
    "operator_id STRING, name STRING, factory_id STRING, primary_line STRING, primary_shift STRING, "
    "skill_level STRING, certifications STRING, team STRING, hire_date STRING, "
    "overtime_eligible BOOLEAN, hourly_rate_eur DOUBLE, reliability_score DOUBLE"
)

FACT_DDL = (
    "timestamp TIMESTAMP, factory_id STRING, line_id STRING, shift STRING, order_id STRING, "
    "product_id STRING, operator_id STRING, planned_qty INT, produced_qty INT, scrap_qty INT, "
    "defects_count INT, cycle_time_s DOUBLE, oee DOUBLE, availability DOUBLE, performance DOUBLE, "
    "quality DOUBLE, machine_state STRING, downtime_reason STRING, maintenance_type_signal STRING, "
    "maintenance_due_date DATE, vibration_mm_s DOUBLE, temperature_c DOUBLE, pressure_bar DOUBLE, "
    "energy_kwh DOUBLE, workorder_status STRING, operator_name STRING, operator_team STRING, "
    "operator_skill_level STRING, operator_reliability_score DOUBLE, operator_hourly_rate_eur DOUBLE, "
    "operator_factory_id STRING, operator_primary_line STRING, operator_primary_shift STRING, "
    "maintenance_event_id STRING, maintenance_type_event STRING, maintenance_reason STRING, "
    "maintenance_outcome STRING, maintenance_downtime_min INT, maintenance_cost_eur DOUBLE, "
    "maintenance_start_time TIMESTAMP, maintenance_end_time TIMESTAMP, in_maintenance_window INT, "
    "is_unplanned_breakdown INT"
)



def column_names(ddl: str) -> list[str]:
    """Column names of a DDL string, in order."""
    return [part.strip().split(" ")[0] for part in ddl.split(",")]


READINGS_COLUMNS = column_names(READINGS_DDL)
EVENTS_COLUMNS = column_names(EVENTS_DDL)
ROSTER_COLUMNS = column_names(ROSTER_DDL)
FACT_COLUMNS = column_names(FACT_DDL)

READING_KEY = ["timestamp_ts", "factory_id", "line_id", "order_id", "product_id"]
FACT_KEY = ["timestamp", "factory_id", "line_id", "order_id", "product_id"]
