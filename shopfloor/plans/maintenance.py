"""Maintenance reports over the maintenance log.

``maintenance_kpi_report`` works on raw events, as the plant's own KPI statement does: only rows with a
non-negative downtime and cost count, repeats included, and a breakdown is the exact reason text
``Unplanned Breakdown``. The other reports work on cleaned events, where the reason is normalised and a
breakdown is any reason mentioning ``unplanned`` or ``breakdown``.

All reports are grouped aggregates (partial aggregation before the shuffle) or ranked windows over the
small events table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.time import MICROS_PER_MINUTE, minutes_between, utc_date
from shopfloor.plans.fact import BREAKDOWN_PATTERN

UNPLANNED_BREAKDOWN = "Unplanned Breakdown"


def _breakdown_flag():
    return F.col("reason_norm").rlike(BREAKDOWN_PATTERN)


def counted_events(raw_events: DataFrame) -> DataFrame:
    """The raw events that the plant's KPIs count."""
    return raw_events.where((F.col("downtime_min") >= 0) & (F.col("cost_eur") >= 0))


def maintenance_kpi_report(raw_events: DataFrame) -> DataFrame:
    """One row: total cost, total downtime, event count, exact-text breakdowns and mean downtime."""
    return counted_events(raw_events).agg(
        F.sum("cost_eur").cast("double").alias("total_maintenance_cost"),
        F.sum("downtime_min").cast("bigint").alias("total_downtime_minutes"),
        F.count(F.lit(1)).alias("total_maintenance_events"),
        F.sum(F.when(F.col("reason") == UNPLANNED_BREAKDOWN, 1).otherwise(0)).cast("bigint")
        .alias("unplanned_breakdowns"),
        F.avg("downtime_min").alias("avg_downtime_per_event"),
    )


def _totals():
    return [
        F.count(F.lit(1)).alias("events"),
        F.sum("downtime_min").cast("bigint").alias("downtime_min_total"),
        F.sum("cost_eur").cast("double").alias("cost_eur_total"),
    ]


def kpi_by_line(events_clean: DataFrame) -> DataFrame:
    """Per (plant, line): events, downtime, cost, breakdowns and mean downtime."""
    return events_clean.groupBy("factory_id", "line_id").agg(
        *_totals(),
        F.count(F.when(_breakdown_flag(), 1)).alias("unplanned_events"),
        F.avg("downtime_min").alias("avg_downtime_min"),
    )


def kpi_by_type_and_reason(events_clean: DataFrame) -> DataFrame:
    """Per normalised (type, reason), null its own group: events, downtime and cost."""
    return events_clean.groupBy("maintenance_type_norm", "reason_norm").agg(*_totals())


def daily_maintenance_kpis(events_clean: DataFrame) -> DataFrame:
    """Per plant and UTC start date: events, downtime, cost and breakdowns."""
    return (events_clean.withColumn("event_date", utc_date("start_ts"))
            .groupBy("factory_id", "event_date")
            .agg(*_totals(), F.count(F.when(_breakdown_flag(), 1)).alias("unplanned_events")))


def technician_workload(events_clean: DataFrame) -> DataFrame:
    """Per technician (null one group): events, downtime, cost and distinct lines served."""
    return events_clean.groupBy("technician_id").agg(
        *_totals(), F.count_distinct("factory_id", "line_id").alias("lines"))


def downtime_mismatch_events(events_clean: DataFrame) -> DataFrame:
    """Events whose reported downtime differs from the whole minutes of their interval."""
    interval_min = F.floor(
        (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(MICROS_PER_MINUTE)).cast("bigint")
    return (events_clean
            .select("event_id", "factory_id", "line_id", "downtime_min", interval_min.alias("interval_min"))
            .where(F.col("downtime_min") != F.col("interval_min"))
            .withColumn("difference_min", (F.col("downtime_min") - F.col("interval_min")).cast("bigint")))


def top_costly_events(events_clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most expensive events per plant, ties to the greater event id; ranks 1..n, no gaps."""
    w = Window.partitionBy("factory_id").orderBy(F.col("cost_eur").desc_nulls_last(),
                                                 F.col("event_id").desc_nulls_last())
    return (events_clean.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("factory_id", "rank", "event_id", "line_id", "cost_eur", "start_ts"))


def mtbf_mttr_by_line(events_clean: DataFrame) -> DataFrame:
    """Per line with breakdowns: count, mean repair minutes, mean hours between distinct breakdown starts."""
    bd = events_clean.where(_breakdown_flag())
    repair = bd.groupBy("factory_id", "line_id").agg(
        F.count(F.lit(1)).alias("breakdowns"),
        F.avg(minutes_between("start_ts", "end_ts")).alias("mttr_min"))
    starts = bd.select("factory_id", "line_id", "start_ts").distinct()
    w = Window.partitionBy("factory_id", "line_id").orderBy("start_ts")
    gaps = (starts.withColumn("__prev", F.lag("start_ts").over(w))
            .where(F.col("__prev").isNotNull())
            .groupBy("factory_id", "line_id")
            .agg(F.avg(minutes_between("__prev", "start_ts") / 60.0).alias("mtbf_hours")))
    return repair.join(gaps, ["factory_id", "line_id"], "left").select(
        "factory_id", "line_id", "breakdowns", "mttr_min", "mtbf_hours")


def parts_usage_counts(events_clean: DataFrame) -> DataFrame:
    """Per spare part code listed in ``parts_used``: distinct events and distinct lines using it."""
    parts = (events_clean
             .select("event_id", "factory_id", "line_id",
                     F.explode(F.split(F.col("parts_used"), ",")).alias("part"))
             .select("event_id", "factory_id", "line_id", F.trim("part").alias("part_code"))
             .where(F.col("part_code") != ""))
    return parts.groupBy("part_code").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("factory_id", "line_id").alias("lines"))


def event_id_conflicts(raw_events: DataFrame) -> DataFrame:
    """Event ids whose raw rows differ in content: raw row count and distinct versions per id."""
    per_content = (raw_events.where(F.col("event_id").isNotNull())
                   .groupBy(*raw_events.columns).agg(F.count(F.lit(1)).alias("__n")))
    return (per_content.groupBy("event_id")
            .agg(F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2))


# Independent SQL statements (DuckDB) for the maintenance reports, used by the tests.

def _events_sql(body: str) -> str:
    from shopfloor.plans.cleaning import CLEAN_EVENTS_CTE
    return f"WITH {CLEAN_EVENTS_CTE}\n{body}"


_BD = "coalesce(regexp_matches(reason_norm, 'unplanned|breakdown'), false)"

MAINTENANCE_KPI_REPORT_SQL = """
SELECT SUM(cost_eur) AS total_maintenance_cost, CAST(SUM(downtime_min) AS BIGINT) AS total_downtime_minutes,
       COUNT(*) AS total_maintenance_events,
       CAST(SUM(CASE WHEN reason = 'Unplanned Breakdown' THEN 1 ELSE 0 END) AS BIGINT) AS unplanned_breakdowns,
       AVG(downtime_min) AS avg_downtime_per_event
FROM maintenance_events WHERE downtime_min >= 0 AND cost_eur >= 0"""

KPI_BY_LINE_SQL = _events_sql(f"""
SELECT factory_id, line_id, COUNT(*) AS events, CAST(SUM(downtime_min) AS BIGINT) AS downtime_min_total,
       SUM(cost_eur) AS cost_eur_total, CAST(SUM(CASE WHEN {_BD} THEN 1 ELSE 0 END) AS BIGINT) AS unplanned_events,
       AVG(downtime_min) AS avg_downtime_min
FROM clean_maintenance_events GROUP BY ALL""")

KPI_BY_TYPE_AND_REASON_SQL = _events_sql("""
SELECT maintenance_type_norm, reason_norm, COUNT(*) AS events,
       CAST(SUM(downtime_min) AS BIGINT) AS downtime_min_total, SUM(cost_eur) AS cost_eur_total
FROM clean_maintenance_events GROUP BY ALL""")

DAILY_MAINTENANCE_KPIS_SQL = _events_sql(f"""
SELECT factory_id, CAST(start_ts AS DATE) AS event_date, COUNT(*) AS events,
       CAST(SUM(downtime_min) AS BIGINT) AS downtime_min_total, SUM(cost_eur) AS cost_eur_total,
       CAST(SUM(CASE WHEN {_BD} THEN 1 ELSE 0 END) AS BIGINT) AS unplanned_events
FROM clean_maintenance_events GROUP BY ALL""")

TECHNICIAN_WORKLOAD_SQL = _events_sql("""
SELECT technician_id, COUNT(*) AS events, CAST(SUM(downtime_min) AS BIGINT) AS downtime_min_total,
       SUM(cost_eur) AS cost_eur_total, COUNT(DISTINCT (factory_id, line_id)) AS lines
FROM clean_maintenance_events GROUP BY ALL""")

TOP_COSTLY_EVENTS_SQL = _events_sql("""
SELECT factory_id, CAST(rank AS INTEGER) AS rank, event_id, line_id, cost_eur, start_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY factory_id ORDER BY cost_eur DESC, event_id DESC) AS rank
  FROM clean_maintenance_events) WHERE rank <= 5""")

DOWNTIME_MISMATCH_EVENTS_SQL = _events_sql("""
SELECT event_id, factory_id, line_id, downtime_min, interval_min, downtime_min - interval_min AS difference_min
FROM (SELECT *, CAST(floor((epoch_us(end_ts) - epoch_us(start_ts)) / 60000000) AS BIGINT) AS interval_min
      FROM clean_maintenance_events) WHERE downtime_min <> interval_min""")

def _mtbf_sql() -> str:
    from shopfloor.plans.cleaning import CLEAN_EVENTS_CTE
    return f"""WITH {CLEAN_EVENTS_CTE},
bd AS (SELECT * FROM clean_maintenance_events WHERE {_BD}),
starts AS (SELECT DISTINCT factory_id, line_id, start_ts FROM bd),
gaps AS (SELECT factory_id, line_id,
           AVG((epoch_us(start_ts) - epoch_us(prev)) / 3600000000.0) AS mtbf_hours FROM (
           SELECT *, lag(start_ts) OVER (PARTITION BY factory_id, line_id ORDER BY start_ts) AS prev FROM starts)
         WHERE prev IS NOT NULL GROUP BY ALL)
SELECT b.factory_id, b.line_id, COUNT(*) AS breakdowns,
       AVG((epoch_us(end_ts) - epoch_us(start_ts)) / 60000000.0) AS mttr_min, ANY_VALUE(g.mtbf_hours) AS mtbf_hours
FROM bd b LEFT JOIN gaps g USING (factory_id, line_id) GROUP BY b.factory_id, b.line_id"""


MTBF_MTTR_BY_LINE_SQL = _mtbf_sql()

PARTS_USAGE_COUNTS_SQL = _events_sql("""
SELECT part_code, COUNT(DISTINCT event_id) AS events, COUNT(DISTINCT (factory_id, line_id)) AS lines FROM (
  SELECT event_id, factory_id, line_id, trim(unnest(string_split(parts_used, ',')), ' ') AS part_code
  FROM clean_maintenance_events WHERE parts_used IS NOT NULL) WHERE part_code <> '' GROUP BY ALL""")

EVENT_ID_CONFLICTS_SQL = """
SELECT event_id, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS versions FROM (
  SELECT *, COUNT(*) AS n FROM maintenance_events WHERE event_id IS NOT NULL GROUP BY ALL)
GROUP BY event_id HAVING COUNT(*) >= 2"""
