"""The stored line scorecard: built once, then refreshed day by day.

The scorecard has one row per line and day, so it stays small next to the readings. Each build or refresh writes it
as a new version; readers see the last complete one, also while a refresh is running or after it was stopped.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.time import parse_utc_timestamp, utc_date
from shopfloor.plans.cleaning import clean_maintenance_events, clean_readings
from shopfloor.plans.scorecard import SCORECARD_DDL, line_scorecard
from shopfloor.streaming.versions import next_version, read_latest, write_version


def read_scorecard(spark: SparkSession, store: str) -> DataFrame:
    stored = read_latest(spark, store, SCORECARD_DDL)
    return spark.createDataFrame([], SCORECARD_DDL) if stored is None else stored


def build_scorecard(spark: SparkSession, store: str, readings: DataFrame, events: DataFrame) -> None:
    """Write the scorecard of all days of the raw tables to ``store``."""
    scorecard = line_scorecard(clean_readings(readings), clean_maintenance_events(events))
    write_version(spark, scorecard, store, next_version(spark, store))


def refresh_scorecard(spark: SparkSession, store: str, readings: DataFrame, events: DataFrame,
                      days: Sequence[datetime.date]) -> None:
    """Work out ``days`` (UTC) anew from the raw tables and keep all others.

    Only the readings of those days are cleaned. Events are all cleaned first, since a corrected event may have
    moved to another day.
    """
    chosen = [F.lit(day) for day in days]
    new = line_scorecard(
        clean_readings(readings.where(utc_date(parse_utc_timestamp("timestamp")).isin(chosen))),
        clean_maintenance_events(events).where(utc_date("start_ts").isin(chosen)))
    kept = read_scorecard(spark, store).where(~F.col("day").isin(chosen))
    write_version(spark, kept.unionByName(new), store, next_version(spark, store))
