"""Breakdowns over time: how soon they come back after a repair, and what was known in the hour before one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.time import MICROS_PER_HOUR
from shopfloor.operators.sequences import running_max, time_bucket
from shopfloor.plans.cleaning import CLEAN_EVENTS_CTE, CLEAN_READINGS_CTE
from shopfloor.plans.fact import BREAKDOWN_PATTERN, LINE
from shopfloor.plans.production import finite

HISTORY_HOURS = 7 * 24


def breakdown_recurrence_by_outcome(events_clean: DataFrame) -> DataFrame:
    """Hours from the end of a breakdown to the next one on its line, per repair outcome.

    Starts and ends of breakdowns are lined up backwards in time; the latest start seen so far, going back, is the
    next breakdown. Of equal times the end comes first, since a recurrence must start later than the repair ended.
    """
    broken = events_clean.where(F.col("reason_norm").rlike(BREAKDOWN_PATTERN))
    starts = broken.select(*LINE, F.unix_micros("start_ts").alias("at"), F.lit(True).alias("is_start"))
    ends = broken.select(*LINE, F.unix_micros("end_ts").alias("at"), F.lit(False).alias("is_start"),
                         F.col("outcome_norm").alias("outcome"))
    marks = ends.unionByName(starts, allowMissingColumns=True).withColumn("back", -F.col("at"))
    ahead = running_max(marks, LINE, ["back", "is_start"], F.when(F.col("is_start"), F.col("back")), "next",
                        time_bucket(F.timestamp_micros("back")), inclusive=False).where("not is_start")
    hours = (-F.col("next") - F.col("at")) / F.lit(float(MICROS_PER_HOUR))
    return ahead.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("breakdowns"), F.count("next").alias("recurred"),
        F.avg(hours).alias("mean_hours"), F.median(hours).alias("median_hours"))


def _hour_from(micros: Column) -> Column:
    """The first full hour at or after a time, both in epoch microseconds."""
    return micros + F.pmod(-micros, F.lit(MICROS_PER_HOUR))


def breakdown_feature_table(readings_clean: DataFrame, events_clean: DataFrame) -> DataFrame:
    """Per line and full hour: telemetry of the hour before, maintenance history, and whether a breakdown follows.

    Readings and events are first reduced to one row per line and hour. Only those few rows are lined up in time, so
    a busy line costs no more than a quiet one.
    """
    sensors = readings_clean.groupBy(
        *LINE, _hour_from(F.unix_micros("timestamp_ts") + 1).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(finite("vibration_mm_s")).alias("vibration_avg"),
        F.max(finite("vibration_mm_s")).alias("vibration_max"), F.avg(finite("temperature_c")).alias("temperature_avg"),
        F.avg(finite("pressure_bar")).alias("pressure_avg"))
    ended = events_clean.groupBy(*LINE, _hour_from(F.unix_micros("end_ts")).alias("hour")).agg(
        F.max(F.unix_micros("end_ts")).alias("ended"))
    broken = events_clean.where(F.col("reason_norm").rlike(BREAKDOWN_PATTERN)).groupBy(
        *LINE, _hour_from(F.unix_micros("start_ts")).alias("hour")).agg(F.count(F.lit(1)).alias("breakdowns"))
    hours = sensors.unionByName(ended, allowMissingColumns=True).unionByName(broken, allowMissingColumns=True)
    line = Window.partitionBy(*LINE).orderBy("hour")
    history = line.rangeBetween(-(HISTORY_HOURS - 1) * MICROS_PER_HOUR, 0)
    known = hours.withColumn("last_end", F.max("ended").over(line.rangeBetween(Window.unboundedPreceding, 0))).withColumn(
        "recent", F.sum("breakdowns").over(history)).withColumn(
        "ahead", F.sum("breakdowns").over(line.rangeBetween(MICROS_PER_HOUR, MICROS_PER_HOUR)))
    return known.where("readings is not null").select(
        *LINE, F.timestamp_micros("hour").alias("as_of"), "readings", "vibration_avg", "vibration_max",
        "temperature_avg", "pressure_avg",
        ((F.col("hour") - F.col("last_end")) / F.lit(float(MICROS_PER_HOUR))).alias("hours_since_maintenance"),
        F.coalesce("recent", F.lit(0)).cast("long").alias("breakdowns_7d"),
        F.when(F.col("ahead") > 0, 1).otherwise(0).alias("label"))


# Independent SQL statements (DuckDB), used by the tests.

BREAKDOWN_RECURRENCE_BY_OUTCOME_SQL = f"""WITH {CLEAN_EVENTS_CTE},
b AS (SELECT * FROM clean_maintenance_events WHERE regexp_matches(reason_norm, 'unplanned|breakdown')),
n AS (SELECT outcome_norm, (SELECT min(epoch_us(x.start_ts)) FROM b x WHERE x.factory_id = b.factory_id
        AND x.line_id = b.line_id AND x.start_ts > b.end_ts) - epoch_us(end_ts) AS micros FROM b)
SELECT outcome_norm AS outcome, count(*) AS breakdowns, count(micros) AS recurred,
       avg(micros / 3600000000.0) AS mean_hours, median(micros / 3600000000.0) AS median_hours
FROM n GROUP BY ALL"""

BREAKDOWN_FEATURE_TABLE_SQL = f"""WITH {CLEAN_READINGS_CTE},{CLEAN_EVENTS_CTE},
h AS (SELECT factory_id, line_id, date_trunc('hour', timestamp_ts) + INTERVAL 1 HOUR AS as_of, count(*) AS readings,
        avg(vibration_mm_s) FILTER (NOT isnan(vibration_mm_s)) AS vibration_avg,
        max(vibration_mm_s) FILTER (NOT isnan(vibration_mm_s)) AS vibration_max,
        avg(temperature_c) FILTER (NOT isnan(temperature_c)) AS temperature_avg,
        avg(pressure_bar) FILTER (NOT isnan(pressure_bar)) AS pressure_avg FROM clean_readings GROUP BY ALL),
e AS (SELECT *, coalesce(regexp_matches(reason_norm, 'unplanned|breakdown'), false) AS broken
      FROM clean_maintenance_events)
SELECT h.*, (epoch_us(as_of) - (SELECT max(epoch_us(end_ts)) FROM e WHERE e.factory_id = h.factory_id
         AND e.line_id = h.line_id AND end_ts <= as_of)) / 3600000000.0 AS hours_since_maintenance,
  (SELECT count(*) FROM e WHERE e.factory_id = h.factory_id AND e.line_id = h.line_id AND broken
     AND start_ts > as_of - INTERVAL 7 DAY AND start_ts <= as_of) AS breakdowns_7d,
  CAST((SELECT count(*) FROM e WHERE e.factory_id = h.factory_id AND e.line_id = h.line_id AND broken
     AND start_ts > as_of AND start_ts <= as_of + INTERVAL 1 HOUR) > 0 AS INTEGER) AS label
FROM h"""
