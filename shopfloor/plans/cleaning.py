"""The three source cleaners, each a :class:`~shopfloor.operators.rules.RuleSet` applied to raw rows.

Readings: parse the reading time and due date, normalise five labels, default null quantities and
energy to zero, require plant, line and a parseable time, reject negative quantities (negative energy is
kept), then keep one row per (time, plant, line, order, product).

Maintenance events: parse both interval bounds and the next due date, normalise type, reason and outcome,
default null downtime and cost to zero, require id, plant, line and both bounds, reject intervals ending
before they start and negative measures, then keep one row per event id.

Roster: parse the hire date, trim names, normalise team and skill level, default null rate and
reliability to zero, require the operator id, then keep the latest-hired row per operator.

Among rows sharing a key the winner is the row greatest in the remaining columns, in table order,
descending, nulls last: a total order, so the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.intervals import BIN, BIN_MINUTES, point_bin
from shopfloor.operators.rules import Check, Derived, RuleSet, apply_rules, rejected_rows
from shopfloor.schemas import EVENTS_COLUMNS, READINGS_COLUMNS, ROSTER_COLUMNS

READINGS_RULES = RuleSet(
    source="readings",
    columns=tuple(READINGS_COLUMNS),
    derived=(
        Derived("timestamp_ts", "timestamp", "timestamp"),
        Derived("maintenance_due_date_dt", "date", "maintenance_due_date"),
        Derived("shift_norm", "label", "shift"),
        Derived("machine_state_norm", "label", "machine_state"),
        Derived("downtime_reason_norm", "label", "downtime_reason"),
        Derived("maintenance_type_norm", "label", "maintenance_type"),
        Derived("workorder_status_norm", "label", "workorder_status"),
    ),
    zero_defaults=(("planned_qty", 0), ("produced_qty", 0), ("scrap_qty", 0), ("defects_count", 0),
                   ("energy_kwh", 0.0)),
    checks=(
        Check("null_factory_id", "not_null", ("factory_id",)),
        Check("null_line_id", "not_null", ("line_id",)),
        Check("bad_timestamp", "not_null", ("timestamp_ts",)),
        Check("negative_quantity", "non_negative", ("planned_qty", "produced_qty", "scrap_qty", "defects_count")),
    ),
    key=("timestamp_ts", "factory_id", "line_id", "order_id", "product_id"),
)

EVENTS_RULES = RuleSet(
    source="maintenance_events",
    columns=tuple(EVENTS_COLUMNS),
    derived=(
        Derived("start_ts", "timestamp", "start_time"),
        Derived("end_ts", "timestamp", "end_time"),
        Derived("next_due_date_dt", "date", "next_due_date"),
        Derived("maintenance_type_norm", "label", "maintenance_type"),
        Derived("reason_norm", "label", "reason"),
        Derived("outcome_norm", "label", "outcome"),
    ),
    zero_defaults=(("downtime_min", 0), ("cost_eur", 0.0)),
    checks=(
        Check("null_event_id", "not_null", ("event_id",)),
        Check("null_factory_id", "not_null", ("factory_id",)),
        Check("null_line_id", "not_null", ("line_id",)),
        Check("bad_start", "not_null", ("start_ts",)),
        Check("bad_end", "not_null", ("end_ts",)),
        Check("end_before_start", "not_before", ("end_ts", "start_ts")),
        Check("negative_downtime", "non_negative", ("downtime_min",)),
        Check("negative_cost", "non_negative", ("cost_eur",)),
    ),
    key=("event_id",),
)

ROSTER_RULES = RuleSet(
    source="operator_roster",
    columns=tuple(ROSTER_COLUMNS),
    derived=(
        Derived("hire_date_dt", "date", "hire_date"),
        Derived("name_norm", "trim", "name"),
        Derived("team_norm", "label", "team"),
        Derived("skill_level_norm", "label", "skill_level"),
    ),
    zero_defaults=(("hourly_rate_eur", 0.0), ("reliability_score", 0.0)),
    checks=(Check("null_operator_id", "not_null", ("operator_id",)),),
    key=("operator_id",),
    latest="hire_date_dt",
)

RULES = {r.source: r for r in (READINGS_RULES, EVENTS_RULES, ROSTER_RULES)}


def clean_readings(raw: DataFrame) -> DataFrame:
    """Cleaned readings: the 26 raw columns (defaults applied) plus seven parsed or normalised ones."""
    return clean_readings_by_hour(raw).drop(BIN)


def clean_readings_by_hour(raw: DataFrame) -> DataFrame:
    """The cleaned readings with their hour (:data:`~shopfloor.operators.intervals.BIN`), brought together by line and hour.
    Joins with maintenance intervals work on the same columns, so they do not shuffle or sort the readings again."""
    hour = point_bin(F.col("timestamp_ts"), BIN_MINUTES)
    return apply_rules(raw, READINGS_RULES, together={"factory_id": F.col("factory_id"), "line_id": F.col("line_id"), BIN: hour})


def clean_maintenance_events(raw: DataFrame) -> DataFrame:
    """Cleaned maintenance events: the 13 raw columns plus six parsed or normalised ones."""
    return apply_rules(raw, EVENTS_RULES)


def clean_operator_roster(raw: DataFrame) -> DataFrame:
    """Cleaned roster: the 12 raw columns plus four; one row per operator, the latest hired."""
    return apply_rules(raw, ROSTER_RULES)


def quarantine(readings: DataFrame, events: DataFrame, roster: DataFrame) -> DataFrame:
    """Every raw row the three cleaners drop, with the first rule it fails and the raw row as JSON."""
    return (rejected_rows(readings, READINGS_RULES)
            .unionByName(rejected_rows(events, EVENTS_RULES))
            .unionByName(rejected_rows(roster, ROSTER_RULES)))


# Independent SQL statements (DuckDB) for the cleaners, used by the tests as an independent statement of the rules.
# Each *_CTE fragment defines one cleaned relation; the *_SQL constants select from it.

def _duck_ts(c: str) -> str:
    iso = r"\s*(\d{4}-\d{2}-\d{2})([ T](\d{2}:\d{2}:\d{2}(\.\d{1,9})?))?\s*"
    return (f"CASE WHEN regexp_full_match({c}, '{iso}') THEN "
            f"try_cast(regexp_extract({c}, '{iso}', 1) || ' ' || "
            f"coalesce(nullif(regexp_extract({c}, '{iso}', 3), ''), '00:00:00') AS TIMESTAMP) END")


def _duck_date(c: str) -> str:
    iso = r"\s*(\d{4}-\d{1,2}-\d{1,2})([ T](\d{2}:\d{2}:\d{2}(\.\d{1,9})?))?\s*"
    return (f"CASE WHEN regexp_full_match({c}, '{iso}') AND try_cast("
            f"coalesce(nullif(regexp_extract({c}, '{iso}', 3), ''), '00:00:00') AS TIME) IS NOT NULL "
            f"THEN try_cast(regexp_extract({c}, '{iso}', 1) AS DATE) END")


def _duck_norm(c: str) -> str:
    return f"lower(trim({c}, ' '))"


def _desc(cols) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


_R = READINGS_COLUMNS
_R_DEFAULTED = {"planned_qty": "0", "produced_qty": "0", "scrap_qty": "0", "defects_count": "0",
                "energy_kwh": "0.0"}
CLEAN_READINGS_CTE = f"""
r_staged AS (
  SELECT {", ".join(f"CAST(coalesce({c}, {_R_DEFAULTED[c]}) AS {'DOUBLE' if c == 'energy_kwh' else 'INTEGER'}) AS {c}"
                    if c in _R_DEFAULTED else c for c in _R)},
    {_duck_ts('timestamp')} AS timestamp_ts,
    {_duck_date('maintenance_due_date')} AS maintenance_due_date_dt,
    {_duck_norm('shift')} AS shift_norm,
    {_duck_norm('machine_state')} AS machine_state_norm,
    {_duck_norm('downtime_reason')} AS downtime_reason_norm,
    {_duck_norm('maintenance_type')} AS maintenance_type_norm,
    {_duck_norm('workorder_status')} AS workorder_status_norm,
    {", ".join(f"{c} AS __raw_{c}" for c in _R_DEFAULTED)}
  FROM readings
),
r_passing AS (
  SELECT * FROM r_staged
  WHERE factory_id IS NOT NULL AND line_id IS NOT NULL AND timestamp_ts IS NOT NULL
    AND planned_qty >= 0 AND produced_qty >= 0 AND scrap_qty >= 0 AND defects_count >= 0
),
clean_readings AS (
  SELECT * EXCLUDE (__rn, {", ".join(f"__raw_{c}" for c in _R_DEFAULTED)}) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY timestamp_ts, factory_id, line_id, order_id, product_id
      ORDER BY {_desc([c for c in _R if c not in ('factory_id', 'line_id', 'order_id', 'product_id')]
                      + [f"__raw_{c}" for c in _R_DEFAULTED])}) AS __rn
    FROM r_passing) WHERE __rn = 1
)"""

_E = EVENTS_COLUMNS
CLEAN_EVENTS_CTE = f"""
e_staged AS (
  SELECT {", ".join("CAST(coalesce(downtime_min, 0) AS INTEGER) AS downtime_min" if c == "downtime_min"
                    else "CAST(coalesce(cost_eur, 0.0) AS DOUBLE) AS cost_eur" if c == "cost_eur" else c
                    for c in _E)},
    {_duck_ts('start_time')} AS start_ts,
    {_duck_ts('end_time')} AS end_ts,
    {_duck_date('next_due_date')} AS next_due_date_dt,
    {_duck_norm('maintenance_type')} AS maintenance_type_norm,
    {_duck_norm('reason')} AS reason_norm,
    {_duck_norm('outcome')} AS outcome_norm,
    downtime_min AS __raw_downtime_min, cost_eur AS __raw_cost_eur
  FROM maintenance_events
),
clean_maintenance_events AS (
  SELECT * EXCLUDE (__rn, __raw_downtime_min, __raw_cost_eur) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
      ORDER BY {_desc([c for c in _E if c != 'event_id'] + ['__raw_downtime_min', '__raw_cost_eur'])}) AS __rn
    FROM e_staged
    WHERE event_id IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
      AND start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts >= start_ts
      AND downtime_min >= 0 AND cost_eur >= 0) WHERE __rn = 1
)"""

_O = ROSTER_COLUMNS
CLEAN_ROSTER_CTE = f"""
o_staged AS (
  SELECT {", ".join(f"CAST(coalesce({c}, 0.0) AS DOUBLE) AS {c}" if c in ('hourly_rate_eur', 'reliability_score')
                    else c for c in _O)},
    {_duck_date('hire_date')} AS hire_date_dt,
    trim(name, ' ') AS name_norm,
    {_duck_norm('team')} AS team_norm,
    {_duck_norm('skill_level')} AS skill_level_norm,
    hourly_rate_eur AS __raw_hourly_rate_eur, reliability_score AS __raw_reliability_score
  FROM operator_roster
),
clean_operator_roster AS (
  SELECT * EXCLUDE (__rn, __raw_hourly_rate_eur, __raw_reliability_score) FROM (
    SELECT *, row_number() OVER (PARTITION BY operator_id
      ORDER BY {_desc(['hire_date_dt'] + [c for c in _O if c != 'operator_id']
                      + ['__raw_hourly_rate_eur', '__raw_reliability_score'])}) AS __rn
    FROM o_staged WHERE operator_id IS NOT NULL) WHERE __rn = 1
)"""

CLEAN_READINGS_SQL = f"WITH {CLEAN_READINGS_CTE}\nSELECT * FROM clean_readings"
CLEAN_MAINTENANCE_EVENTS_SQL = f"WITH {CLEAN_EVENTS_CTE}\nSELECT * FROM clean_maintenance_events"
CLEAN_OPERATOR_ROSTER_SQL = f"WITH {CLEAN_ROSTER_CTE}\nSELECT * FROM clean_operator_roster"
