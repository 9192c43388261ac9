"""Loading the plant's tables from a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopfloor.plans.cleaning import (
    clean_maintenance_events,
    clean_operator_roster,
    clean_readings,
    clean_readings_by_hour,
)

READINGS = "readings"
MAINTENANCE_EVENTS = "maintenance_events"
OPERATOR_ROSTER = "operator_roster"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, READINGS)


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MAINTENANCE_EVENTS)


def raw_roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OPERATOR_ROSTER)


def cleaned_readings(spark: SparkSession, folder: str) -> DataFrame:
    return clean_readings(raw_readings(spark, folder))


def cleaned_readings_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return clean_readings_by_hour(raw_readings(spark, folder))


def cleaned_events(spark: SparkSession, folder: str) -> DataFrame:
    return clean_maintenance_events(raw_events(spark, folder))


def cleaned_roster(spark: SparkSession, folder: str) -> DataFrame:
    return clean_operator_roster(raw_roster(spark, folder))
