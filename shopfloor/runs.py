"""Ready-to-run jobs over a folder holding the plant's tables as Parquet.

Each function takes a Spark session and the folder (``<folder>/readings.parquet``,
``<folder>/maintenance_events.parquet``, ``<folder>/operator_roster.parquet``) and returns a lazy
DataFrame; nothing runs until the caller writes or collects it. Only the learned views, the order cost sheet, the
coverage of events and the downtime and shift reports first store what they use several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans import (
    alarms,
    breakdowns,
    cleaning,
    costs,
    effects,
    fact,
    intervals,
    maintenance,
    models,
    production,
    quality,
    roster,
    shortfalls,
    telemetry,
)
from shopfloor.sources.tables import (
    cleaned_events,
    cleaned_readings,
    cleaned_readings_by_hour,
    cleaned_roster,
    raw_events,
    raw_readings,
    raw_roster,
)


# Cleaning -------------------------------------------------------------------------------------------

def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_readings(spark, folder)


def clean_maintenance_events(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_events(spark, folder)


def clean_operator_roster(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_roster(spark, folder)


def rejected_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quarantine(raw_readings(spark, folder), raw_events(spark, folder), raw_roster(spark, folder))


# Fact -----------------------------------------------------------------------------------------------

def fact_table(spark: SparkSession, folder: str) -> DataFrame:
    return fact.build_fact_table(cleaned_readings_by_hour(spark, folder), cleaned_events(spark, folder),
                                 cleaned_roster(spark, folder), hours=_hours(spark, folder))


def _hours(spark: SparkSession, folder: str) -> DataFrame:
    return fact.reading_hours(raw_readings(spark, folder))


def operator_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return fact.operator_dimension(cleaned_roster(spark, folder))


def operator_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return fact.attach_operators(cleaned_readings(spark, folder), cleaned_roster(spark, folder))


def reading_event_matches(spark: SparkSession, folder: str) -> DataFrame:
    return fact.reading_event_matches(cleaned_readings_by_hour(spark, folder), cleaned_events(spark, folder),
                                      hours=_hours(spark, folder))


def latest_containing_event(spark: SparkSession, folder: str) -> DataFrame:
    return fact.latest_containing_event(cleaned_readings_by_hour(spark, folder), cleaned_events(spark, folder),
                                        hours=_hours(spark, folder))


def maintenance_window_flags(spark: SparkSession, folder: str) -> DataFrame:
    return fact.maintenance_window_flags(cleaned_readings_by_hour(spark, folder), cleaned_events(spark, folder),
                                         hours=_hours(spark, folder))


# Shortfalls -----------------------------------------------------------------------------------------

def line_downtime_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return shortfalls.line_downtime_pareto(cleaned_readings(spark, folder))


def operator_shift_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return shortfalls.operator_shift_coverage(cleaned_readings(spark, folder), cleaned_roster(spark, folder))


def maintenance_due_compliance(spark: SparkSession, folder: str) -> DataFrame:
    return shortfalls.maintenance_due_compliance(cleaned_events(spark, folder))


def maintenance_effect_report(spark: SparkSession, folder: str) -> DataFrame:
    return effects.maintenance_effect_report(cleaned_readings(spark, folder), cleaned_events(spark, folder),
                                             hours=_hours(spark, folder))


def order_cost_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return costs.order_cost_sheet(cleaned_readings(spark, folder), cleaned_events(spark, folder),
                                  cleaned_roster(spark, folder), hours=_hours(spark, folder))


def vibration_alert_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return alarms.vibration_alert_backtest(cleaned_readings(spark, folder), cleaned_events(spark, folder),
                                           hours=_hours(spark, folder))


# Maintenance reports --------------------------------------------------------------------------------

def maintenance_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.maintenance_kpi_report(raw_events(spark, folder))


def kpi_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.kpi_by_line(cleaned_events(spark, folder))


def kpi_by_type_and_reason(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.kpi_by_type_and_reason(cleaned_events(spark, folder))


def daily_maintenance_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.daily_maintenance_kpis(cleaned_events(spark, folder))


def technician_workload(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.technician_workload(cleaned_events(spark, folder))


def downtime_mismatch_events(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.downtime_mismatch_events(cleaned_events(spark, folder))


def top_costly_events(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.top_costly_events(cleaned_events(spark, folder))


def mtbf_mttr_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.mtbf_mttr_by_line(cleaned_events(spark, folder))


def parts_usage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.parts_usage_counts(cleaned_events(spark, folder))


def event_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.event_id_conflicts(raw_events(spark, folder))


def maintenance_cost_by_order(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.maintenance_cost_by_order(cleaned_readings_by_hour(spark, folder), cleaned_events(spark, folder),
                                               hours=_hours(spark, folder))


def breakdown_recurrence_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.breakdown_recurrence_by_outcome(cleaned_events(spark, folder))


def breakdown_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.breakdown_feature_table(cleaned_readings(spark, folder), cleaned_events(spark, folder))


# Data quality ---------------------------------------------------------------------------------------

def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"readings": raw_readings(spark, folder), "maintenance_events": raw_events(spark, folder),
            "operator_roster": raw_roster(spark, folder)}


def data_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_counts(_raw(spark, folder))


def null_measure_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_measure_defaults(raw_readings(spark, folder))


def required_field_filter(spark: SparkSession, folder: str) -> DataFrame:
    return quality.required_field_filter(raw_readings(spark, folder))


def non_negative_filter(spark: SparkSession, folder: str) -> DataFrame:
    return quality.non_negative_filter(raw_readings(spark, folder))


def valid_interval_filter(spark: SparkSession, folder: str) -> DataFrame:
    return quality.valid_interval_filter(raw_events(spark, folder))


def label_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_value_profile(_raw(spark, folder))


def unparseable_time_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unparseable_time_values(_raw(spark, folder))


def reading_key_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reading_key_dedup(raw_readings(spark, folder))


def latest_operator_record(spark: SparkSession, folder: str) -> DataFrame:
    return quality.latest_operator_record(raw_roster(spark, folder))


def reading_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reading_fingerprints(cleaned_readings(spark, folder))


def fingerprint_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fingerprint_collisions(cleaned_readings(spark, folder))


# Production reports ---------------------------------------------------------------------------------

def fact_sorted_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """In order of work orders, nulls first. The rest of the key lets Spark split an order over several tasks."""
    return fact_table(spark, folder).orderBy(F.col("order_id").asc_nulls_first(), "timestamp", "factory_id", "line_id",
                                             "product_id")


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    r, e, o = cleaned_readings_by_hour(spark, folder), cleaned_events(spark, folder), cleaned_roster(spark, folder)
    return fact.stage_row_counts(r, e, o, fact.build_fact_table(r, e, o, hours=_hours(spark, folder)))


def oee_by_line_shift(spark: SparkSession, folder: str) -> DataFrame:
    return production.oee_by_line_shift(cleaned_readings(spark, folder))


def operator_productivity(spark: SparkSession, folder: str) -> DataFrame:
    return production.operator_productivity(cleaned_readings(spark, folder), cleaned_roster(spark, folder))


def breakdown_exposure_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    return production.breakdown_exposure_by_operator(cleaned_readings_by_hour(spark, folder), cleaned_events(spark, folder),
                                                     hours=_hours(spark, folder))


def overdue_maintenance_readings(spark: SparkSession, folder: str) -> DataFrame:
    return production.overdue_maintenance_readings(cleaned_readings(spark, folder))


def production_by_order(spark: SparkSession, folder: str) -> DataFrame:
    return production.production_by_order(cleaned_readings(spark, folder))


def scrap_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return production.scrap_rate_by_product(cleaned_readings(spark, folder))


def top_defect_types_per_line(spark: SparkSession, folder: str) -> DataFrame:
    return production.top_defect_types_per_line(cleaned_readings(spark, folder))


def unknown_operator_readings(spark: SparkSession, folder: str) -> DataFrame:
    return production.unknown_operator_readings(cleaned_readings(spark, folder), cleaned_roster(spark, folder))


def energy_per_good_unit_daily(spark: SparkSession, folder: str) -> DataFrame:
    return production.energy_per_good_unit_daily(cleaned_readings(spark, folder))


# Telemetry ------------------------------------------------------------------------------------------

def hourly_line_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.hourly_line_telemetry(cleaned_readings(spark, folder))


def telemetry_rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.telemetry_rolling_mean(cleaned_readings(spark, folder))


def vibration_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.vibration_outliers(cleaned_readings(spark, folder))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.reading_gaps(cleaned_readings(spark, folder))


def machine_state_runs(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.machine_state_runs(cleaned_readings(spark, folder))


def approx_distinct_orders_per_line(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.approx_distinct_orders_per_line(cleaned_readings(spark, folder))


def approx_vibration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.approx_vibration_quantiles(cleaned_readings(spark, folder))


# Maintenance intervals ------------------------------------------------------------------------------

def overlapping_event_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.overlapping_event_pairs(cleaned_events(spark, folder))


def event_overlap_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.event_overlap_clusters(cleaned_events(spark, folder))


def line_maintenance_minutes_daily(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.line_maintenance_minutes_daily(cleaned_events(spark, folder))


def events_without_readings(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.events_without_readings(cleaned_readings_by_hour(spark, folder), cleaned_events(spark, folder),
                                             hours=_hours(spark, folder))


def event_reading_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.event_reading_coverage(cleaned_readings_by_hour(spark, folder), cleaned_events(spark, folder),
                                             hours=_hours(spark, folder))


# Roster ---------------------------------------------------------------------------------------------

def roster_profile(spark: SparkSession, folder: str) -> DataFrame:
    return roster.roster_profile(cleaned_roster(spark, folder))


def certification_counts(spark: SparkSession, folder: str) -> DataFrame:
    return roster.certification_counts(cleaned_roster(spark, folder))


# Models ---------------------------------------------------------------------------------------------

def breakdown_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.breakdown_risk_model(cleaned_readings_by_hour(spark, folder), cleaned_events(spark, folder),
                                       hours=_hours(spark, folder))


def telemetry_state_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.telemetry_state_clusters(cleaned_readings(spark, folder))
