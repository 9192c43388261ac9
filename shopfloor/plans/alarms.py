"""How well a vibration alarm would have announced breakdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.intervals import interval_matches
from shopfloor.operators.sequences import running_max, time_bucket
from shopfloor.plans.cleaning import CLEAN_EVENTS_CTE, CLEAN_READINGS_CTE
from shopfloor.plans.fact import BREAKDOWN_PATTERN, LINE
from shopfloor.plans.production import finite

LIMITS_MM_S = tuple(3.0 + 0.5 * step for step in range(11))
WARNING_MINUTES = 60


def vibration_alert_backtest(readings_clean: DataFrame, events_clean: DataFrame, limits: Sequence[float] = LIMITS_MM_S,
                             hours: DataFrame | None = None) -> DataFrame:
    """Per vibration limit: alarms, how many were right, and how many breakdowns they announced how early.

    An alarm is a reading above the limit outside maintenance. It is right if a breakdown of its line starts within the
    next hour. All limits are judged in one pass: a reading carries the number of limits that it exceeds, and only the
    counts per breakdown are spread over the limits. ``hours``: see :func:`shopfloor.plans.fact.reading_hours`.
    """
    limits = sorted(set(map(float, limits)))
    all_limits = F.array(*map(F.lit, limits))
    exceeded = F.size(F.filter(all_limits, lambda limit: finite("vibration_mm_s") > limit))
    high = readings_clean.select(*LINE, "timestamp_ts", exceeded.alias("exceeded")).where("exceeded > 0")
    spans = events_clean.select(*LINE, "event_id", "start_ts", "end_ts")
    alarms = interval_matches(high, spans, LINE, "timestamp_ts", "start_ts", "end_ts", bins=hours).where(
        "event_id is null").select(*high.columns)

    broken = events_clean.where(F.col("reason_norm").rlike(BREAKDOWN_PATTERN)).select(*LINE, "event_id", "start_ts")
    order = ["start_ts", "event_id"]
    ahead = running_max(broken, LINE, order, F.struct(*order), "before", time_bucket(F.col("start_ts")), inclusive=False)
    warned = ahead.select(
        *LINE, "event_id", "start_ts", F.col("before.start_ts").alias("previous_start"),
        (F.col("start_ts") - F.make_dt_interval(mins=F.lit(WARNING_MINUTES))).alias("since"),
        (F.col("start_ts") - F.make_dt_interval(secs=F.lit(0.000001))).alias("until"))
    pairs = interval_matches(alarms, warned, LINE, "timestamp_ts", "since", "until", bins=hours)
    # An alarm may announce several breakdowns; it is counted with the first of them.
    counted = F.col("event_id").isNull() | F.col("previous_start").isNull() | (
        F.col("previous_start") <= F.col("timestamp_ts"))
    marks = pairs.groupBy("exceeded", "event_id", "start_ts").agg(
        F.count_if(counted).alias("alarms"), F.min("timestamp_ts").alias("first_alarm"))
    each = marks.withColumn("limit_mm_s", F.explode(F.slice(all_limits, F.lit(1), F.col("exceeded")))).groupBy(
        "limit_mm_s", "event_id", "start_ts").agg(F.sum("alarms").alias("alarms"), F.min("first_alarm").alias("first_alarm"))
    early = (F.unix_micros("start_ts") - F.unix_micros("first_alarm")) / 60_000_000
    found = each.select("limit_mm_s", "alarms", F.when(F.col("event_id").isNotNull(), F.col("alarms")).alias("true_alarms"),
                        early.alias("warning_min"))
    breakdowns = broken.groupBy().agg(F.count(F.lit(1)).alias("breakdowns")).select(
        F.explode(all_limits).alias("limit_mm_s"), "breakdowns")
    total = found.unionByName(breakdowns, allowMissingColumns=True).groupBy("limit_mm_s").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("alarms", "true_alarms", "breakdowns")),
        F.count("warning_min").alias("warned"), F.avg("warning_min").alias("mean_warning_min"))
    precision = F.when(F.col("alarms") > 0, F.col("true_alarms") / F.col("alarms"))
    return total.select("limit_mm_s", "alarms", "true_alarms", precision.alias("precision"), "breakdowns", "warned",
                        "mean_warning_min")


# An independent SQL statement (DuckDB), used by the tests.
VIBRATION_ALERT_BACKTEST_SQL = f"""WITH {CLEAN_READINGS_CTE},{CLEAN_EVENTS_CTE},
limits AS (SELECT 3 + s / 2.0::DOUBLE AS limit_mm_s FROM range(11) t(s)),
breakdowns AS (SELECT * FROM clean_maintenance_events WHERE regexp_matches(reason_norm, 'unplanned|breakdown')),
high AS (
  SELECT row_number() OVER () AS id, factory_id, line_id, timestamp_ts, vibration_mm_s FROM clean_readings r
  WHERE vibration_mm_s > 3 AND NOT isnan(vibration_mm_s) AND NOT EXISTS (
    SELECT 1 FROM clean_maintenance_events e WHERE e.factory_id = r.factory_id AND e.line_id = r.line_id
      AND r.timestamp_ts BETWEEN e.start_ts AND e.end_ts)),
pairs AS (
  SELECT h.*, b.event_id, b.start_ts FROM high h LEFT JOIN breakdowns b ON b.factory_id = h.factory_id
    AND b.line_id = h.line_id AND b.start_ts > h.timestamp_ts AND b.start_ts <= h.timestamp_ts + INTERVAL 1 HOUR),
warned AS (
  SELECT limit_mm_s, event_id, (epoch_us(any_value(start_ts)) - epoch_us(min(timestamp_ts))) / 60000000.0 AS early
  FROM limits JOIN pairs ON vibration_mm_s > limit_mm_s WHERE event_id IS NOT NULL GROUP BY ALL),
alarms AS (
  SELECT limit_mm_s, count(DISTINCT id) AS alarms, count(DISTINCT CASE WHEN event_id IS NOT NULL THEN id END) AS true_alarms
  FROM limits LEFT JOIN pairs ON vibration_mm_s > limit_mm_s GROUP BY ALL)
SELECT limit_mm_s, alarms, true_alarms, CASE WHEN alarms > 0 THEN true_alarms / alarms END AS precision,
  (SELECT count(*) FROM breakdowns) AS breakdowns,
  (SELECT count(*) FROM warned w WHERE w.limit_mm_s = a.limit_mm_s) AS warned,
  (SELECT avg(early) FROM warned w WHERE w.limit_mm_s = a.limit_mm_s) AS mean_warning_min FROM alarms a"""
