"""The maintenance-enriched fact table: one row per cleaned reading.

Each reading gets its operator's roster attributes (left lookup on ``operator_id``) and the
latest-starting cleaned maintenance event on its plant and line whose closed interval holds the reading
time, ties to the greater ``event_id``. Two flags follow from the chosen event: ``in_maintenance_window``
(an event matched) and ``is_unplanned_breakdown`` (its normalised reason mentions ``unplanned`` or
``breakdown``). Other containing events and the reading's own downtime reason do not count.

An event's whole cost and downtime repeat on every reading it covers, so those two columns must not be
summed over readings; events covering no reading do not appear at all.

Plan shape: the readings are shuffled and sorted once, by plant, line and hour, for both their dedup and the interval join
(see :func:`~shopfloor.plans.cleaning.clean_readings_by_hour`); each reading picks its event from an array of that hour's events; the operator
lookup is a broadcast of the small dimension or, beyond the broadcast threshold, a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.time import parse_utc_timestamp
from shopfloor.operators.intervals import BIN, interval_matches, latest_containing, occupied_bins
from shopfloor.schemas import READING_KEY

BREAKDOWN_PATTERN = "unplanned|breakdown"

OPERATOR_ATTRIBUTES = [
    "operator_name", "operator_team", "operator_skill_level", "operator_reliability_score",
    "operator_hourly_rate_eur", "operator_factory_id", "operator_primary_line", "operator_primary_shift",
]

LINE = ["factory_id", "line_id"]

# Event columns carried into the join, renamed so they cannot collide with reading columns.
_EVENT_COLUMNS = {
    "event_id": "__e_event_id",
    "start_ts": "__e_start_ts",
    "end_ts": "__e_end_ts",
    "maintenance_type_norm": "__e_type",
    "reason_norm": "__e_reason",
    "outcome_norm": "__e_outcome",
    "downtime_min": "__e_downtime_min",
    "cost_eur": "__e_cost_eur",
}


def is_breakdown(reason_norm: Column) -> Column:
    """1 when a normalised reason mentions an unplanned stop or a breakdown, else 0 (null gives 0)."""
    return F.when(reason_norm.rlike(BREAKDOWN_PATTERN), F.lit(1)).otherwise(F.lit(0))


def operator_dimension(roster_clean: DataFrame) -> DataFrame:
    """Nine-column operator dimension with ``operator_``-prefixed attribute names."""
    return roster_clean.select(
        "operator_id",
        F.col("name_norm").alias("operator_name"),
        F.col("team_norm").alias("operator_team"),
        F.col("skill_level_norm").alias("operator_skill_level"),
        F.col("reliability_score").alias("operator_reliability_score"),
        F.col("hourly_rate_eur").alias("operator_hourly_rate_eur"),
        F.col("factory_id").alias("operator_factory_id"),
        F.col("primary_line").alias("operator_primary_line"),
        F.col("primary_shift").alias("operator_primary_shift"),
    )


def attach_operators(readings: DataFrame, roster_clean: DataFrame) -> DataFrame:
    """Left lookup of the eight operator attributes by exact ``operator_id``."""
    return readings.join(operator_dimension(roster_clean), "operator_id", "left").select(
        *readings.columns, *OPERATOR_ATTRIBUTES)


def _event_side(events_clean: DataFrame, columns: dict[str, str]) -> DataFrame:
    return events_clean.select(*LINE, *[F.col(src).alias(dst) for src, dst in columns.items()])


def reading_hours(readings: DataFrame) -> DataFrame:
    """The lines and hours with any raw reading: three columns of the scan, so far cheaper to find than from
    the cleaned readings."""
    return occupied_bins(readings, LINE, parse_utc_timestamp(F.col("timestamp")))


def reading_keys(readings_clean: DataFrame, *others: str) -> DataFrame:
    """The natural keys and ``others``, with the hour if the readings were brought together by it."""
    return readings_clean.select(*READING_KEY, *others, *(c for c in readings_clean.columns if c == BIN))


def reading_event_matches(readings_clean: DataFrame, events_clean: DataFrame, salt: int = 1,
                          hours: DataFrame | None = None) -> DataFrame:
    """Every (reading, containing event) pair on the same line; unmatched readings once with nulls.
    ``hours``, here and below: the result of :func:`reading_hours`, if the raw readings are at hand."""
    cols = {"event_id": "__e_event_id", "start_ts": "__e_start_ts", "end_ts": "__e_end_ts"}
    m = interval_matches(
        reading_keys(readings_clean), _event_side(events_clean, cols), LINE, "timestamp_ts",
        "__e_start_ts", "__e_end_ts", how="left", salt=salt, point_key=READING_KEY, bins=hours)
    return m.select(*READING_KEY, *[F.col(dst).alias(src) for src, dst in cols.items()])


def attach_latest_event(readings_clean: DataFrame, events_clean: DataFrame, salt: int = 1,
                        event_columns: dict[str, str] | None = None, hours: DataFrame | None = None,
                        store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Readings with the columns of their latest-starting containing event (``__e_*``), or nulls.
    ``store``, here and below: see :func:`~shopfloor.operators.intervals.latest_containing`."""
    cols = event_columns or _EVENT_COLUMNS
    return latest_containing(
        readings_clean, _event_side(events_clean, cols), LINE, READING_KEY, "timestamp_ts",
        "__e_start_ts", "__e_end_ts", "__e_event_id", salt=salt, bins=hours, store=store)


def latest_containing_event(readings_clean: DataFrame, events_clean: DataFrame, salt: int = 1,
                            hours: DataFrame | None = None) -> DataFrame:
    """Per reading: natural key plus the chosen event's id, start and end (null when none)."""
    cols = {"event_id": "__e_event_id", "start_ts": "__e_start_ts", "end_ts": "__e_end_ts"}
    top = attach_latest_event(reading_keys(readings_clean), events_clean, salt, cols, hours)
    return top.select(*READING_KEY, *[F.col(dst).alias(src) for src, dst in cols.items()])


def maintenance_window_flags(readings_clean: DataFrame, events_clean: DataFrame, salt: int = 1,
                             hours: DataFrame | None = None) -> DataFrame:
    """Per reading: natural key, ``in_maintenance_window`` and ``is_unplanned_breakdown`` (never null)."""
    cols = {"event_id": "__e_event_id", "start_ts": "__e_start_ts", "end_ts": "__e_end_ts",
            "reason_norm": "__e_reason"}
    top = attach_latest_event(reading_keys(readings_clean), events_clean, salt, cols, hours)
    return top.select(
        *READING_KEY,
        F.col("__e_event_id").isNotNull().cast("int").alias("in_maintenance_window"),
        is_breakdown(F.col("__e_reason")).alias("is_unplanned_breakdown"),
    )


def build_fact_table(readings_clean: DataFrame, events_clean: DataFrame, roster_clean: DataFrame,
                     salt: int = 1, hours: DataFrame | None = None,
                     store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The 43-column fact table from the three cleaned inputs. ``salt`` splits hot (line, hour) bins."""
    with_event = attach_latest_event(readings_clean, events_clean, salt, hours=hours, store=store)
    return _fact_columns(with_event.join(operator_dimension(roster_clean), "operator_id", "left"))


def build_fact_table_as_of(readings_clean: DataFrame, events_clean: DataFrame, history: DataFrame,
                           hours: DataFrame | None = None) -> DataFrame:
    """The fact table with every operator as of the reading's time.

    ``history`` has the columns of :func:`operator_dimension`, ``valid_from`` and ``valid_to`` (see
    :mod:`shopfloor.jobs.history_job`). An operator's periods do not overlap, so a reading keeps its one row.
    """
    with_event = attach_latest_event(readings_clean, events_clean, hours=hours)
    periods = history.withColumnRenamed("operator_id", "__operator_id")
    at = F.col("timestamp_ts")
    valid = (F.col("operator_id") == F.col("__operator_id")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (
        F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return _fact_columns(with_event.join(periods, valid, "left"))


def _fact_columns(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        F.col("timestamp_ts").alias("timestamp"),
        "factory_id",
        "line_id",
        F.col("shift_norm").alias("shift"),
        "order_id",
        "product_id",
        "operator_id",
        "planned_qty",
        "produced_qty",
        "scrap_qty",
        "defects_count",
        "cycle_time_s",
        "oee",
        "availability",
        "performance",
        "quality",
        F.col("machine_state_norm").alias("machine_state"),
        F.col("downtime_reason_norm").alias("downtime_reason"),
        F.col("maintenance_type_norm").alias("maintenance_type_signal"),
        F.col("maintenance_due_date_dt").alias("maintenance_due_date"),
        "vibration_mm_s",
        "temperature_c",
        "pressure_bar",
        "energy_kwh",
        F.col("workorder_status_norm").alias("workorder_status"),
        *OPERATOR_ATTRIBUTES,
        F.col("__e_event_id").alias("maintenance_event_id"),
        F.col("__e_type").alias("maintenance_type_event"),
        F.col("__e_reason").alias("maintenance_reason"),
        F.col("__e_outcome").alias("maintenance_outcome"),
        F.col("__e_downtime_min").alias("maintenance_downtime_min"),
        F.col("__e_cost_eur").alias("maintenance_cost_eur"),
        F.col("__e_start_ts").alias("maintenance_start_time"),
        F.col("__e_end_ts").alias("maintenance_end_time"),
        F.col("__e_event_id").isNotNull().cast("int").alias("in_maintenance_window"),
        is_breakdown(F.col("__e_reason")).alias("is_unplanned_breakdown"),
    )


# Independent SQL statements (DuckDB) for the fact table and its parts, used by the tests.

def _clean_ctes() -> str:
    from shopfloor.plans.cleaning import CLEAN_EVENTS_CTE, CLEAN_READINGS_CTE, CLEAN_ROSTER_CTE
    return f"{CLEAN_READINGS_CTE},{CLEAN_EVENTS_CTE},{CLEAN_ROSTER_CTE}"


MATCHES_CTE = """
matches AS (
  SELECT r.timestamp_ts, r.factory_id, r.line_id, r.order_id, r.product_id,
         e.event_id, e.start_ts, e.end_ts
  FROM clean_readings r LEFT JOIN clean_maintenance_events e
    ON r.factory_id = e.factory_id AND r.line_id = e.line_id
   AND e.start_ts <= r.timestamp_ts AND r.timestamp_ts <= e.end_ts
),
chosen AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp_ts, factory_id, line_id, order_id, product_id
                                 ORDER BY start_ts DESC NULLS LAST, event_id DESC NULLS LAST) AS __rn
    FROM matches) WHERE __rn = 1
)"""

FACT_TABLE_SQL = f"""WITH {_clean_ctes()},{MATCHES_CTE}
SELECT r.timestamp_ts AS timestamp, r.factory_id, r.line_id, r.shift_norm AS shift, r.order_id, r.product_id,
  r.operator_id, r.planned_qty, r.produced_qty, r.scrap_qty, r.defects_count, r.cycle_time_s, r.oee,
  r.availability, r.performance, r.quality, r.machine_state_norm AS machine_state,
  r.downtime_reason_norm AS downtime_reason, r.maintenance_type_norm AS maintenance_type_signal,
  r.maintenance_due_date_dt AS maintenance_due_date, r.vibration_mm_s, r.temperature_c, r.pressure_bar,
  r.energy_kwh, r.workorder_status_norm AS workorder_status,
  o.name_norm AS operator_name, o.team_norm AS operator_team, o.skill_level_norm AS operator_skill_level,
  o.reliability_score AS operator_reliability_score, o.hourly_rate_eur AS operator_hourly_rate_eur,
  o.factory_id AS operator_factory_id, o.primary_line AS operator_primary_line,
  o.primary_shift AS operator_primary_shift,
  e.event_id AS maintenance_event_id, e.maintenance_type_norm AS maintenance_type_event,
  e.reason_norm AS maintenance_reason, e.outcome_norm AS maintenance_outcome,
  e.downtime_min AS maintenance_downtime_min, e.cost_eur AS maintenance_cost_eur,
  e.start_ts AS maintenance_start_time, e.end_ts AS maintenance_end_time,
  CAST(e.event_id IS NOT NULL AS INTEGER) AS in_maintenance_window,
  CAST(coalesce(regexp_matches(e.reason_norm, 'unplanned|breakdown'), false) AS INTEGER) AS is_unplanned_breakdown
FROM clean_readings r
JOIN chosen c ON r.timestamp_ts = c.timestamp_ts AND r.factory_id = c.factory_id AND r.line_id = c.line_id
  AND r.order_id IS NOT DISTINCT FROM c.order_id AND r.product_id IS NOT DISTINCT FROM c.product_id
LEFT JOIN clean_maintenance_events e ON e.event_id = c.event_id
LEFT JOIN clean_operator_roster o ON o.operator_id = r.operator_id"""

READING_EVENT_MATCHES_SQL = f"WITH {_clean_ctes()},{MATCHES_CTE}\nSELECT * FROM matches"
LATEST_CONTAINING_EVENT_SQL = f"WITH {_clean_ctes()},{MATCHES_CTE}\nSELECT * FROM chosen"


def stage_row_counts(readings_clean: DataFrame, events_clean: DataFrame, roster_clean: DataFrame,
                     fact: DataFrame) -> DataFrame:
    """One row with the row counts of the three cleaned inputs and of the fact table. The four counts are
    stacked as tagged rows and folded into columns by one aggregate, so no cross join is needed."""
    parts = None
    for tag, df in (("readings_clean", readings_clean), ("events_clean", events_clean),
                    ("operators_clean", roster_clean), ("fact_rows", fact)):
        part = df.groupBy().agg(F.count(F.lit(1)).alias("n")).select(F.lit(tag).alias("k"), "n")
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy().agg(*[
        F.max(F.when(F.col("k") == tag, F.col("n"))).alias(tag)
        for tag in ("readings_clean", "events_clean", "operators_clean", "fact_rows")])

