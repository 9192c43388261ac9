"""Maintenance KPIs of any period, from stored daily results.

Each day keeps what can be merged with other days: exact sums and counts, a KLL sketch of the downtimes and a HyperLogLog
sketch of the technicians. A period is answered by merging its days, without the raw events.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.time import parse_utc_timestamp, utc_date
from shopfloor.plans.maintenance import UNPLANNED_BREAKDOWN, counted_events
from shopfloor.streaming.versions import next_version, read_latest, write_version

DAILY_DDL = ("day DATE, cost DOUBLE, downtime BIGINT, events BIGINT, breakdowns BIGINT, downtime_sketch BINARY, "
             "technician_sketch BINARY")
#: Size of the KLL sketch: ranks are off by less than 1 %.
KLL_K = 400
#: HyperLogLog with 2^14 registers: a standard error of 0.8 %.
HLL_LOG_REGISTERS = 14


def daily_results(raw_events: DataFrame) -> DataFrame:
    """One row per UTC day on which an event starts. Events without a valid start belong to no day."""
    days = counted_events(raw_events).withColumn("day", utc_date(parse_utc_timestamp("start_time")))
    return days.where("day is not null").groupBy("day").agg(
        F.sum("cost_eur").alias("cost"), F.sum("downtime_min").alias("downtime"), F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("reason") == UNPLANNED_BREAKDOWN, 1)).alias("breakdowns"),
        F.kll_sketch_agg_bigint(F.col("downtime_min").cast("bigint"), KLL_K).alias("downtime_sketch"),
        F.hll_sketch_agg("technician_id", HLL_LOG_REGISTERS).alias("technician_sketch"))


def read_daily_results(spark: SparkSession, store: str) -> DataFrame:
    stored = read_latest(spark, store, DAILY_DDL)
    return spark.createDataFrame([], DAILY_DDL) if stored is None else stored


def store_daily_results(spark: SparkSession, store: str, raw_events: DataFrame,
                        days: Sequence[datetime.date] | None = None) -> None:
    """Write the results of all days, or work out only ``days`` anew and keep the others."""
    rows = daily_results(raw_events)
    if days is not None:
        chosen = F.col("day").isin(list(days))
        rows = read_daily_results(spark, store).where(~chosen).unionByName(rows.where(chosen))
    write_version(spark, rows, store, next_version(spark, store))


def period_kpis(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """The KPIs of each of the ``periods`` (``first_day``, ``last_day``, both included), one row for each.

    A period without events has count 0 and no other KPI but 0 technicians. The median is a downtime that occurred, within
    1 % of the middle rank; the number of technicians is an estimate.
    """
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    periods = periods.select("first_day", "last_day").distinct()
    # Only days that can have results are listed, so a period may reach far into the future.
    since, until = F.greatest("first_day", F.lit(first)), F.least("last_day", F.lit(last))
    listed = periods.where(since <= until).withColumn("day", F.explode(F.sequence(since, until)))
    merged = listed.join(daily, "day").groupBy("first_day", "last_day").agg(
        F.sum("cost").alias("total_maintenance_cost"), F.sum("downtime").alias("total_downtime_minutes"),
        F.sum("events").alias("total_maintenance_events"), F.sum("breakdowns").alias("unplanned_breakdowns"),
        F.kll_merge_agg_bigint("downtime_sketch", KLL_K).alias("downtimes"),
        F.hll_union_agg("technician_sketch").alias("people"))
    keys = ["first_day", "last_day"]
    return periods.join(merged, keys, "left").select(
        *keys, "total_maintenance_cost", "total_downtime_minutes",
        F.coalesce("total_maintenance_events", F.lit(0)).alias("total_maintenance_events"), "unplanned_breakdowns",
        (F.col("total_downtime_minutes") / F.col("total_maintenance_events")).alias("avg_downtime_per_event"),
        F.kll_sketch_get_quantile_bigint("downtimes", F.lit(0.5)).cast("int").alias("median_downtime_min"),
        F.coalesce(F.hll_sketch_estimate("people"), F.lit(0)).alias("technicians"))


def answer(spark: SparkSession, store: str, periods: DataFrame) -> DataFrame:
    """The KPIs of ``periods`` from the stored daily results alone."""
    return period_kpis(read_daily_results(spark, store), periods)
