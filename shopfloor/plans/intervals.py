"""Reports on how maintenance intervals relate to each other and to the readings.

Overlap pairs use the time-bin join of :mod:`shopfloor.operators.intervals` (each pair is reported from
the one bin holding the later start, so it appears once). Overlap clusters use bucketed running maxima
(a new cluster starts where an interval begins after every earlier one on its line has ended). Daily
coverage splits intervals at UTC midnight and merges them per line and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.time import MICROS_PER_DAY, minutes_between, utc_date
from shopfloor.operators.intervals import BIN, interval_matches, occupied_bins, over_bins, point_bin
from shopfloor.operators.sequences import running_max, time_bucket
from shopfloor.plans.fact import BREAKDOWN_PATTERN, LINE, latest_containing_event, reading_keys
from shopfloor.sources.staging import staged


def overlapping_event_pairs(events_clean: DataFrame, bin_minutes: int = 60) -> DataFrame:
    ev = events_clean.select(*LINE, "event_id", "start_ts", "end_ts")
    # Two events that overlap share the bin in which the later one starts.
    ev = over_bins(ev, occupied_bins(ev, LINE, "start_ts", bin_minutes), LINE, "start_ts", "end_ts", bin_minutes)

    def side(tag: str) -> DataFrame:
        return ev.select(*LINE, BIN, *[F.col(c).alias(f"{c}_{tag}") for c in ("event_id", "start_ts", "end_ts")])

    a, b = side("a"), side("b")
    later_start = F.greatest(F.col("start_ts_a"), F.col("start_ts_b"))
    earlier_end = F.least(F.col("end_ts_a"), F.col("end_ts_b"))
    pairs = (a.join(b, [*LINE, BIN])
             .where((F.col("event_id_a") < F.col("event_id_b")) & (later_start <= earlier_end)
                    & (F.col(BIN) == point_bin(later_start, bin_minutes))))
    return pairs.select(*LINE, "event_id_a", "event_id_b",
                        minutes_between(later_start, earlier_end).alias("overlap_min"))


def event_overlap_clusters(events_clean: DataFrame) -> DataFrame:
    ev = events_clean.select(*LINE, "event_id", "start_ts", "end_ts")
    order = ["start_ts", "event_id"]
    bucket = time_bucket(F.col("start_ts"))
    with_reach = running_max(ev, LINE, order, F.col("end_ts"), "__reach", bucket, inclusive=False)
    first = with_reach.withColumn(
        "__first", F.when(F.col("__reach").isNull() | (F.col("start_ts") > F.col("__reach")),
                          F.struct("start_ts", "event_id")))
    keyed = running_max(first, LINE, order, F.col("__first"), "__cluster", bucket)
    clusters = keyed.groupBy(*LINE, "__cluster").agg(
        F.min("event_id").alias("cluster_id"), F.min("start_ts").alias("cluster_start"),
        F.max("end_ts").alias("cluster_end"), F.count(F.lit(1)).alias("cluster_events"))
    return keyed.join(clusters, [*LINE, "__cluster"]).select(
        "event_id", *LINE, "cluster_id", "cluster_start", "cluster_end", "cluster_events")


def _merged_minutes(pieces: DataFrame) -> DataFrame:
    """Union length in minutes of the pieces of each (line, day); pieces of one day only."""
    w = (Window.partitionBy(*LINE, "day").orderBy("p_start", "p_end")
         .rowsBetween(Window.unboundedPreceding, -1))
    reach = pieces.withColumn("__reach", F.max("p_end").over(w))
    # Part of each piece not already covered by earlier pieces of the same day.
    new_start = F.greatest(F.col("p_start"), F.coalesce(F.col("__reach"), F.col("p_start")))
    extra = F.when(F.col("p_end") > new_start, minutes_between(new_start, F.col("p_end"))).otherwise(F.lit(0.0))
    return reach.groupBy(*LINE, "day").agg(F.sum(extra).alias("minutes"))


def line_maintenance_minutes_daily(events_clean: DataFrame) -> DataFrame:
    ev = events_clean.select(*LINE, "start_ts", "end_ts",
                             F.col("reason_norm").rlike(BREAKDOWN_PATTERN).alias("__bd"))
    pieces = (ev.withColumn("day", F.explode(F.sequence(utc_date("start_ts"), utc_date("end_ts"))))
              .withColumn("__day_start", F.timestamp_micros(
                  F.unix_date("day").cast("long") * F.lit(MICROS_PER_DAY)))
              .withColumn("p_start", F.greatest("start_ts", "__day_start"))
              .withColumn("p_end", F.least(F.col("end_ts"), F.timestamp_micros(
                  (F.unix_date("day").cast("long") + 1) * F.lit(MICROS_PER_DAY)))))
    total = _merged_minutes(pieces).withColumnRenamed("minutes", "maintenance_min")
    breakdown = _merged_minutes(pieces.where("__bd")).withColumnRenamed("minutes", "breakdown_min")
    return (total.join(breakdown, [*LINE, "day"], "left")
            .select(*LINE, "day", "maintenance_min",
                    F.coalesce(F.col("breakdown_min"), F.lit(0.0)).alias("breakdown_min"))
            .where(F.col("maintenance_min") > 0))


def _inside_counts(readings_clean: DataFrame, events_clean: DataFrame, hours: DataFrame | None) -> DataFrame:
    iv = events_clean.select(*LINE, F.col("event_id").alias("__e_id"), F.col("start_ts").alias("__e_s"),
                             F.col("end_ts").alias("__e_e"))
    m = interval_matches(reading_keys(readings_clean), iv, LINE, "timestamp_ts", "__e_s", "__e_e",
                         how="inner", bins=hours)
    return m.groupBy(F.col("__e_id").alias("event_id")).agg(F.count(F.lit(1)).alias("readings_inside"))


def events_without_readings(readings_clean: DataFrame, events_clean: DataFrame,
                            hours: DataFrame | None = None) -> DataFrame:
    covered = _inside_counts(readings_clean, events_clean, hours).select("event_id")
    return (events_clean.select("event_id", *LINE, "start_ts", "end_ts")
            .join(covered, "event_id", "left_anti"))


def event_reading_coverage(readings_clean: DataFrame, events_clean: DataFrame,
                           hours: DataFrame | None = None) -> DataFrame:
    readings_clean = staged(reading_keys(readings_clean))  # both counts read them
    inside = _inside_counts(readings_clean, events_clean, hours)
    chosen = (latest_containing_event(readings_clean, events_clean, hours=hours)
              .where(F.col("event_id").isNotNull())
              .groupBy("event_id").agg(F.count(F.lit(1)).alias("readings_chosen")))
    return (events_clean.select("event_id")
            .join(inside, "event_id", "left").join(chosen, "event_id", "left")
            .select("event_id", F.coalesce("readings_inside", F.lit(0)).cast("bigint").alias("readings_inside"),
                    F.coalesce("readings_chosen", F.lit(0)).cast("bigint").alias("readings_chosen")))


def maintenance_cost_by_order(readings_clean: DataFrame, events_clean: DataFrame,
                              hours: DataFrame | None = None) -> DataFrame:
    """Cost and downtime of maintenance, charged to the work orders it interrupted.

    An event is divided equally among the readings that it contains. One without any goes whole to the readings
    without an order, so the orders add up to the maintenance total. ``hours``: see
    :func:`shopfloor.plans.fact.reading_hours`.
    """
    spans = events_clean.select(*LINE, "event_id", "start_ts", "end_ts")
    inside = interval_matches(reading_keys(readings_clean), spans, LINE, "timestamp_ts", "start_ts", "end_ts",
                              how="inner", bins=hours)
    parts = inside.groupBy("event_id", "order_id").agg(F.count(F.lit(1)).alias("part"))
    wholes = parts.groupBy("event_id").agg(F.sum("part").alias("whole"))
    share = F.coalesce(F.col("part") / F.col("whole"), F.lit(1.0))
    charged = events_clean.select("event_id", F.nanvl("cost_eur", F.lit(0.0)).alias("cost"), "downtime_min").join(
        parts.join(wholes, "event_id"), "event_id", "left")
    return charged.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("cost") * share).alias("maintenance_cost_eur"),
        F.sum(F.col("downtime_min") * share).alias("maintenance_downtime_min"))


# Independent SQL statements (DuckDB) for the interval reports, used by the tests.

def _events_sql(body: str) -> str:
    from shopfloor.plans.cleaning import CLEAN_EVENTS_CTE
    return f"WITH {CLEAN_EVENTS_CTE}{body}"


OVERLAPPING_EVENT_PAIRS_SQL = _events_sql("""
SELECT a.factory_id, a.line_id, a.event_id AS event_id_a, b.event_id AS event_id_b,
       (epoch_us(least(a.end_ts, b.end_ts)) - epoch_us(greatest(a.start_ts, b.start_ts))) / 60000000.0 AS overlap_min
FROM clean_maintenance_events a JOIN clean_maintenance_events b
  ON a.factory_id = b.factory_id AND a.line_id = b.line_id AND a.event_id < b.event_id
 AND greatest(a.start_ts, b.start_ts) <= least(a.end_ts, b.end_ts)""")

EVENT_OVERLAP_CLUSTERS_SQL = _events_sql("""
, o AS (SELECT *, max(end_ts) OVER (PARTITION BY factory_id, line_id ORDER BY start_ts, event_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
        FROM clean_maintenance_events),
k AS (SELECT *, SUM(CASE WHEN reach IS NULL OR start_ts > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY factory_id, line_id ORDER BY start_ts, event_id) AS cl FROM o)
SELECT event_id, factory_id, line_id, MIN(event_id) OVER c AS cluster_id, MIN(start_ts) OVER c AS cluster_start,
       MAX(end_ts) OVER c AS cluster_end, COUNT(*) OVER c AS cluster_events
FROM k WINDOW c AS (PARTITION BY factory_id, line_id, cl)""")

LINE_MAINTENANCE_MINUTES_DAILY_SQL = _events_sql("""
, pieces AS (
  SELECT factory_id, line_id, CAST(d AS DATE) AS day,
         greatest(start_ts, d) AS p_start, least(end_ts, d + INTERVAL 1 DAY) AS p_end,
         coalesce(regexp_matches(reason_norm, 'unplanned|breakdown'), false) AS bd
  FROM clean_maintenance_events,
       LATERAL (SELECT unnest(generate_series(CAST(CAST(start_ts AS DATE) AS TIMESTAMP),
                                              CAST(CAST(end_ts AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS d)),
m AS (SELECT *, max(p_end) OVER (PARTITION BY factory_id, line_id, day ORDER BY p_start, p_end
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM pieces),
mb AS (SELECT *, max(p_end) OVER (PARTITION BY factory_id, line_id, day ORDER BY p_start, p_end
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM pieces WHERE bd),
t AS (SELECT factory_id, line_id, day, SUM(greatest(0, (epoch_us(p_end) - epoch_us(greatest(p_start,
        coalesce(reach, p_start)))) / 60000000.0)) AS maintenance_min FROM m GROUP BY ALL),
b AS (SELECT factory_id, line_id, day, SUM(greatest(0, (epoch_us(p_end) - epoch_us(greatest(p_start,
        coalesce(reach, p_start)))) / 60000000.0)) AS breakdown_min FROM mb GROUP BY ALL)
SELECT t.factory_id, t.line_id, t.day, t.maintenance_min, coalesce(b.breakdown_min, 0.0) AS breakdown_min
FROM t LEFT JOIN b USING (factory_id, line_id, day) WHERE t.maintenance_min > 0""")


def _coverage_sql() -> tuple[str, str, str]:
    from shopfloor.plans.cleaning import CLEAN_EVENTS_CTE, CLEAN_READINGS_CTE
    from shopfloor.plans.fact import MATCHES_CTE
    head = f"WITH {CLEAN_READINGS_CTE},{CLEAN_EVENTS_CTE},{MATCHES_CTE}\n"
    without = head + """SELECT event_id, factory_id, line_id, start_ts, end_ts FROM clean_maintenance_events
WHERE event_id NOT IN (SELECT event_id FROM matches WHERE event_id IS NOT NULL)"""
    coverage = head + """SELECT e.event_id,
  (SELECT COUNT(*) FROM matches m WHERE m.event_id = e.event_id) AS readings_inside,
  (SELECT COUNT(*) FROM chosen c WHERE c.event_id = e.event_id) AS readings_chosen
FROM clean_maintenance_events e"""
    cost = head + """, shares AS (
  SELECT e.event_id, m.order_id, CASE WHEN isnan(e.cost_eur) THEN 0 ELSE e.cost_eur END AS cost, e.downtime_min,
         count(*) OVER (PARTITION BY e.event_id) AS n
  FROM clean_maintenance_events e LEFT JOIN matches m ON m.event_id = e.event_id)
SELECT order_id, count(DISTINCT event_id) AS events, sum(cost / n) AS maintenance_cost_eur,
       sum(downtime_min / n) AS maintenance_downtime_min FROM shares GROUP BY order_id"""
    return without, coverage, cost


EVENTS_WITHOUT_READINGS_SQL, EVENT_READING_COVERAGE_SQL, MAINTENANCE_COST_BY_ORDER_SQL = _coverage_sql()
