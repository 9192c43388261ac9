"""The daily scorecard of every production line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.time import utc_date
from shopfloor.plans.cleaning import CLEAN_EVENTS_CTE, CLEAN_READINGS_CTE
from shopfloor.plans.fact import BREAKDOWN_PATTERN, LINE
from shopfloor.plans.production import finite

SCORECARD_DDL = (
    "factory_id STRING, line_id STRING, day DATE, readings BIGINT, planned BIGINT, produced BIGINT, scrap BIGINT, "
    "defects BIGINT, avg_oee DOUBLE, energy_kwh DOUBLE, events BIGINT, breakdowns BIGINT, "
    "maintenance_downtime_min BIGINT, maintenance_cost_eur DOUBLE"
)
#: Columns that are 0, not null, on a day without readings or without events.
_TOTALS = ("readings", "planned", "produced", "scrap", "defects", "energy_kwh", "events", "breakdowns",
           "maintenance_downtime_min", "maintenance_cost_eur")


def line_scorecard(readings_clean: DataFrame, events_clean: DataFrame) -> DataFrame:
    """One row per line and UTC day with a reading or the start of an event; an event counts whole on that day."""
    made = readings_clean.groupBy(*LINE, utc_date("timestamp_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("planned_qty").alias("planned"),
        F.sum("produced_qty").alias("produced"), F.sum("scrap_qty").alias("scrap"),
        F.sum("defects_count").alias("defects"), F.avg(finite("oee")).alias("avg_oee"),
        F.sum(finite("energy_kwh")).alias("energy_kwh"))
    kept_up = events_clean.groupBy(*LINE, utc_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("reason_norm").rlike(BREAKDOWN_PATTERN)).alias("breakdowns"),
        F.sum("downtime_min").alias("maintenance_downtime_min"), F.sum(finite("cost_eur")).alias("maintenance_cost_eur"))
    both = made.join(kept_up, [*LINE, "day"], "full")
    names = [part.split()[0] for part in SCORECARD_DDL.split(", ")]
    return both.select(*(F.coalesce(name, F.lit(0)).alias(name) if name in _TOTALS else name for name in names))


# Independent SQL statement (DuckDB), used by the tests.

LINE_SCORECARD_SQL = f"""WITH {CLEAN_READINGS_CTE},{CLEAN_EVENTS_CTE},
rows AS (
  SELECT factory_id, line_id, CAST(timestamp_ts AS DATE) AS day, 1 AS r, planned_qty AS p, produced_qty AS q,
         scrap_qty AS s, defects_count AS d, CASE WHEN NOT isnan(oee) THEN oee END AS oee,
         CASE WHEN NOT isnan(energy_kwh) THEN energy_kwh END AS kwh, 0 AS e, 0 AS b, 0 AS m, 0.0 AS c
  FROM clean_readings
  UNION ALL
  SELECT factory_id, line_id, CAST(start_ts AS DATE), 0, 0, 0, 0, 0, NULL, 0, 1,
         CAST(coalesce(regexp_matches(reason_norm, 'unplanned|breakdown'), false) AS INTEGER), downtime_min,
         CASE WHEN NOT isnan(cost_eur) THEN cost_eur END
  FROM clean_maintenance_events)
SELECT factory_id, line_id, day, sum(r) AS readings, sum(p) AS planned, sum(q) AS produced, sum(s) AS scrap,
       sum(d) AS defects, avg(oee) AS avg_oee, coalesce(sum(kwh), 0) AS energy_kwh, sum(e) AS events,
       sum(b) AS breakdowns, sum(m) AS maintenance_downtime_min, coalesce(sum(c), 0) AS maintenance_cost_eur
FROM rows GROUP BY ALL"""
