"""Telemetry reports over cleaned readings: hourly summaries, trailing means, outliers, gaps and runs.

Line-ordered computations (gaps, state runs, trailing means) work per line and time bucket, so a busy line is
spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.time import hour_start, minutes_between
from shopfloor.operators.sequences import time_bucket, trailing_means
from shopfloor.plans.production import finite
from shopfloor.schemas import READING_KEY

LINE = ["factory_id", "line_id"]


def hourly_line_telemetry(readings_clean: DataFrame) -> DataFrame:
    return (readings_clean.withColumn("hour_start", hour_start("timestamp_ts"))
            .groupBy(*LINE, "hour_start")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(finite("vibration_mm_s")).alias("avg_vibration"),
                 F.max(finite("vibration_mm_s")).alias("max_vibration"),
                 F.avg(finite("temperature_c")).alias("avg_temperature"),
                 F.avg(finite("pressure_bar")).alias("avg_pressure"),
                 F.sum(finite("energy_kwh")).alias("energy_kwh")))


def telemetry_rolling_mean(readings_clean: DataFrame, minutes: int = 15) -> DataFrame:
    """Per reading, mean vibration (null and NaN left out) and reading count over the trailing
    ``minutes`` on its line, the reading's own time included."""
    base = readings_clean.select(*READING_KEY, "vibration_mm_s")
    out = trailing_means(base, LINE, "timestamp_ts", minutes * 60_000_000, {"vib_mean_15m": finite("vibration_mm_s")},
                         count="readings_15m")
    return out.select(*READING_KEY, "vibration_mm_s", "vib_mean_15m", "readings_15m")


def vibration_outliers(readings_clean: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Readings more than ``sigmas`` sample standard deviations from their line's mean vibration.
    Line statistics are one aggregated row per line, joined back to the readings."""
    valid = readings_clean.where(F.col("vibration_mm_s").isNotNull() & ~F.isnan("vibration_mm_s"))
    stats = valid.groupBy(*LINE).agg(F.avg("vibration_mm_s").alias("__mean"),
                                     F.stddev_samp("vibration_mm_s").alias("__sd"))
    joined = valid.select(*READING_KEY, "vibration_mm_s").join(stats, LINE)
    z = (F.col("vibration_mm_s") - F.col("__mean")) / F.col("__sd")
    return (joined.where(F.col("__sd").isNotNull() & (F.col("__sd") > 0)
                         & (F.abs(F.col("vibration_mm_s") - F.col("__mean")) > sigmas * F.col("__sd")))
            .select(*READING_KEY, "vibration_mm_s", z.alias("z")))


def reading_gaps(readings_clean: DataFrame, minutes: float = 10.0) -> DataFrame:
    """Consecutive distinct reading times on a line more than ``minutes`` apart.

    One pass over each line and day finds the gaps inside it. Of the other readings only the first and last of
    a day can border on a gap, so a line is lined up from those alone."""
    within = Window.partitionBy(*LINE, "day").orderBy("timestamp_ts")
    # Of equal times, the first of the day comes first: it is the one that looks back to the day before.
    along = Window.partitionBy(*LINE).orderBy("timestamp_ts", F.col("before").asc_nulls_first())
    rows = readings_clean.select(*LINE, "timestamp_ts", time_bucket(F.col("timestamp_ts")).alias("day"))
    near = rows.select("*", F.lag("timestamp_ts").over(within).alias("before"),
                       F.lead("timestamp_ts").over(within).alias("after"))
    kept = near.where(F.col("before").isNull() | F.col("after").isNull()
                      | (minutes_between("before", "timestamp_ts") > minutes))
    gap = minutes_between("gap_start", "gap_end")
    return (kept.select(*LINE, F.coalesce("before", F.lag("timestamp_ts").over(along)).alias("gap_start"),
                        F.col("timestamp_ts").alias("gap_end"))
            .where(gap > minutes).withColumn("gap_min", gap))


def machine_state_runs(readings_clean: DataFrame) -> DataFrame:
    """Maximal runs of consecutive reading times with the same machine state on a line. Each time takes
    the smallest normalised state among its readings, a null state counting as the text ``null``.

    Runs are found inside each line and day. Only the first and last run of a day can go on in another day, so
    only those are lined up over the whole line."""
    within = Window.partitionBy(*LINE, "day").orderBy("timestamp_ts")
    along = Window.partitionBy(*LINE, "part").orderBy("run_start")
    states = (readings_clean
              .groupBy(*LINE, "timestamp_ts")
              .agg(F.min(F.coalesce(F.col("machine_state_norm"), F.lit("null"))).alias("state"))
              .withColumn("day", time_bucket(F.col("timestamp_ts"))))
    marked = states.select("*", F.lag("state").over(within).alias("before"), F.lead("state").over(within).alias("after"))
    starts = ~F.col("before").eqNullSafe(F.col("state"))
    daily = (marked.withColumn("run", F.sum(starts.cast("int")).over(within))
             .groupBy(*LINE, "day", "run")
             .agg(F.min("state").alias("machine_state"), F.min("timestamp_ts").alias("run_start"),
                  F.max("timestamp_ts").alias("run_end"), F.count(F.lit(1)).alias("instants"),
                  F.max(F.col("before").isNull() | F.col("after").isNull()).alias("at_edge"))
             .withColumn("part", F.when(~F.col("at_edge"), F.col("day"))))
    goes_on = ((F.lag("machine_state").over(along) == F.col("machine_state"))
               & (F.lag("day").over(along) != F.col("day")))
    return (daily.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("chain", F.sum("starts").over(along))
            .groupBy(*LINE, "part", "chain")
            .agg(F.min("machine_state").alias("machine_state"), F.min("run_start").alias("run_start"),
                 F.max("run_end").alias("run_end"), F.sum("instants").alias("instants"))
            .select(*LINE, "machine_state", "run_start", "run_end", "instants"))


def approx_distinct_orders_per_line(readings_clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null work orders per line (relative error ``rsd``)."""
    return readings_clean.groupBy(*LINE).agg(
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("orders_est"))


def approx_vibration_quantiles(readings_clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of vibration per line (null and NaN left out).
    Each result is a value of the data whose rank is within ``1 / accuracy`` of the exact rank."""
    valid = readings_clean.where(F.col("vibration_mm_s").isNotNull() & ~F.isnan("vibration_mm_s"))
    q = F.percentile_approx("vibration_mm_s", [0.5, 0.95, 0.99], accuracy)
    return valid.groupBy(*LINE).agg(q.alias("__q")).select(
        *LINE, F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"), F.col("__q")[2].alias("p99"))


# Independent SQL statements (DuckDB) for the telemetry reports, used by the tests.

def _readings_sql(body: str) -> str:
    from shopfloor.plans.cleaning import CLEAN_READINGS_CTE
    return f"WITH {CLEAN_READINGS_CTE}{body}"


def _fin(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


HOURLY_LINE_TELEMETRY_SQL = _readings_sql(f"""
SELECT factory_id, line_id, date_trunc('hour', timestamp_ts) AS hour_start, COUNT(*) AS readings,
       AVG({_fin('vibration_mm_s')}) AS avg_vibration, MAX({_fin('vibration_mm_s')}) AS max_vibration,
       AVG({_fin('temperature_c')}) AS avg_temperature, AVG({_fin('pressure_bar')}) AS avg_pressure,
       SUM({_fin('energy_kwh')}) AS energy_kwh
FROM clean_readings GROUP BY ALL""")

TELEMETRY_ROLLING_MEAN_SQL = _readings_sql(f"""
SELECT timestamp_ts, factory_id, line_id, order_id, product_id, vibration_mm_s,
  AVG({_fin('vibration_mm_s')}) OVER w AS vib_mean_15m, COUNT(*) OVER w AS readings_15m
FROM clean_readings
WINDOW w AS (PARTITION BY factory_id, line_id ORDER BY timestamp_ts
             RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND CURRENT ROW)""")

VIBRATION_OUTLIERS_SQL = _readings_sql("""
, v AS (SELECT * FROM clean_readings WHERE vibration_mm_s IS NOT NULL AND NOT isnan(vibration_mm_s)),
s AS (SELECT factory_id, line_id, AVG(vibration_mm_s) AS m, stddev_samp(vibration_mm_s) AS sd FROM v GROUP BY ALL)
SELECT timestamp_ts, factory_id, line_id, order_id, product_id, vibration_mm_s, (vibration_mm_s - m) / sd AS z
FROM v JOIN s USING (factory_id, line_id) WHERE sd > 0 AND abs(vibration_mm_s - m) > 3 * sd""")

READING_GAPS_SQL = _readings_sql("""
, t AS (SELECT DISTINCT factory_id, line_id, timestamp_ts FROM clean_readings),
p AS (SELECT *, lag(timestamp_ts) OVER (PARTITION BY factory_id, line_id ORDER BY timestamp_ts) AS prev FROM t)
SELECT factory_id, line_id, prev AS gap_start, timestamp_ts AS gap_end,
       (epoch_us(timestamp_ts) - epoch_us(prev)) / 60000000.0 AS gap_min
FROM p WHERE prev IS NOT NULL AND (epoch_us(timestamp_ts) - epoch_us(prev)) / 60000000.0 > 10""")

MACHINE_STATE_RUNS_SQL = _readings_sql("""
, s AS (SELECT factory_id, line_id, timestamp_ts, MIN(coalesce(machine_state_norm, 'null')) AS state
        FROM clean_readings GROUP BY ALL),
g AS (SELECT *, row_number() OVER (PARTITION BY factory_id, line_id ORDER BY timestamp_ts)
              - row_number() OVER (PARTITION BY factory_id, line_id, state ORDER BY timestamp_ts) AS grp FROM s)
SELECT factory_id, line_id, state AS machine_state, MIN(timestamp_ts) AS run_start, MAX(timestamp_ts) AS run_end,
       COUNT(*) AS instants
FROM g GROUP BY factory_id, line_id, state, grp""")
