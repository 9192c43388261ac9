"""Production reports over cleaned readings.

Means, sums, minima and maxima leave out null and NaN values; a group with none left reports null.
Everything is a grouped aggregate with partial aggregation before the shuffle, except the top-k defect
ranking, which ranks the already aggregated (line, defect type) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.time import utc_date
from shopfloor.plans.fact import attach_latest_event, is_breakdown, operator_dimension, reading_keys


def finite(c: str | Column) -> Column:
    """The value, or null when it is NaN (null stays null)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def oee_by_line_shift(readings_clean: DataFrame) -> DataFrame:
    return readings_clean.groupBy("factory_id", "line_id", F.col("shift_norm").alias("shift")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(finite("oee")).alias("avg_oee"),
        F.sum("produced_qty").cast("bigint").alias("produced"),
        F.sum("scrap_qty").cast("bigint").alias("scrap"),
    )


def production_by_order(readings_clean: DataFrame) -> DataFrame:
    agg = readings_clean.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("planned_qty").cast("bigint").alias("planned"),
        F.sum("produced_qty").cast("bigint").alias("produced"),
        F.sum("scrap_qty").cast("bigint").alias("scrap"),
        F.min("timestamp_ts").alias("first_ts"),
        F.max("timestamp_ts").alias("last_ts"),
    )
    attainment = F.when(F.col("planned") != 0, F.col("produced") / F.col("planned"))
    return agg.select("order_id", "readings", "planned", "produced", "scrap",
                      attainment.alias("attainment"), "first_ts", "last_ts")


def scrap_rate_by_product(readings_clean: DataFrame) -> DataFrame:
    agg = readings_clean.groupBy("product_id").agg(
        F.sum("produced_qty").cast("bigint").alias("produced"),
        F.sum("scrap_qty").cast("bigint").alias("scrap"))
    return agg.withColumn("scrap_rate", F.when(F.col("produced") != 0, F.col("scrap") / F.col("produced")))


def top_defect_types_per_line(readings_clean: DataFrame, n: int = 3) -> DataFrame:
    per_type = (readings_clean
                .where(F.col("defect_type").isNotNull() & (F.col("defect_type") != ""))
                .groupBy("factory_id", "line_id", "defect_type")
                .agg(F.sum("defects_count").cast("bigint").alias("defects")))
    w = Window.partitionBy("factory_id", "line_id").orderBy(F.col("defects").desc(), F.col("defect_type").asc())
    return (per_type.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("factory_id", "line_id", "rank", "defect_type", "defects"))


def operator_productivity(readings_clean: DataFrame, roster_clean: DataFrame) -> DataFrame:
    """Output per operator id on the readings, with roster attributes where the roster has the id. Only one row
    per id meets the roster."""
    per_id = readings_clean.where(F.col("operator_id").isNotNull()).groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("produced_qty").cast("bigint").alias("produced"),
        F.sum("scrap_qty").cast("bigint").alias("scrap"),
        F.avg(finite("oee")).alias("avg_oee"),
    )
    return per_id.join(operator_dimension(roster_clean), "operator_id", "left").select(
        "operator_id", "operator_name", "operator_team", "operator_skill_level", "readings", "produced", "scrap", "avg_oee")


def unknown_operator_readings(readings_clean: DataFrame, roster_clean: DataFrame) -> DataFrame:
    """Operator ids on readings that the roster lacks; aggregated before the anti-join so only one row
    per id meets the roster."""
    per_id = (readings_clean.where(F.col("operator_id").isNotNull())
              .groupBy("operator_id")
              .agg(F.count(F.lit(1)).alias("readings"), F.min("timestamp_ts").alias("first_ts"),
                   F.max("timestamp_ts").alias("last_ts")))
    return per_id.join(roster_clean.select("operator_id"), "operator_id", "left_anti")


def energy_per_good_unit_daily(readings_clean: DataFrame) -> DataFrame:
    agg = (readings_clean.withColumn("day", utc_date("timestamp_ts"))
           .groupBy("factory_id", "line_id", "day")
           .agg(F.sum(finite("energy_kwh")).alias("energy_kwh"),
                F.sum(F.col("produced_qty") - F.col("scrap_qty")).cast("bigint").alias("good_units")))
    return agg.withColumn("kwh_per_good_unit",
                          F.when(F.col("good_units") > 0, F.col("energy_kwh") / F.col("good_units")))


def breakdown_exposure_by_operator(readings_clean: DataFrame, events_clean: DataFrame,
                                   hours: DataFrame | None = None) -> DataFrame:
    """Readings per operator, and those inside maintenance and inside a breakdown. ``hours``: see
    :func:`shopfloor.plans.fact.reading_event_matches`."""
    placed = attach_latest_event(reading_keys(readings_clean, "operator_id"), events_clean, hours=hours)
    return placed.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("__e_event_id").alias("in_window"),
        F.sum(is_breakdown(F.col("__e_reason"))).cast("bigint").alias("in_breakdown"))


def overdue_maintenance_readings(readings_clean: DataFrame) -> DataFrame:
    overdue = readings_clean.where(F.col("maintenance_due_date_dt") < utc_date("timestamp_ts"))
    return overdue.groupBy("factory_id", "line_id").agg(
        F.count(F.lit(1)).alias("readings_overdue"), F.min("timestamp_ts").alias("first_overdue"))


# Independent SQL statements (DuckDB) for the production reports, used by the tests.

def _readings_sql(body: str) -> str:
    from shopfloor.plans.cleaning import CLEAN_READINGS_CTE
    return f"WITH {CLEAN_READINGS_CTE}\n{body}"


def _fact_sql(body: str) -> str:
    from shopfloor.plans.fact import FACT_TABLE_SQL
    return f"WITH fact AS ({FACT_TABLE_SQL})\n{body}"


PRODUCTION_BY_ORDER_SQL = _readings_sql("""
SELECT order_id, COUNT(*) AS readings, CAST(SUM(planned_qty) AS BIGINT) AS planned,
       CAST(SUM(produced_qty) AS BIGINT) AS produced, CAST(SUM(scrap_qty) AS BIGINT) AS scrap,
       CASE WHEN SUM(planned_qty) <> 0 THEN SUM(produced_qty) / SUM(planned_qty) END AS attainment,
       MIN(timestamp_ts) AS first_ts, MAX(timestamp_ts) AS last_ts
FROM clean_readings GROUP BY ALL""")

SCRAP_RATE_BY_PRODUCT_SQL = _readings_sql("""
SELECT product_id, CAST(SUM(produced_qty) AS BIGINT) AS produced, CAST(SUM(scrap_qty) AS BIGINT) AS scrap,
       CASE WHEN SUM(produced_qty) <> 0 THEN SUM(scrap_qty) / SUM(produced_qty) END AS scrap_rate
FROM clean_readings GROUP BY ALL""")

TOP_DEFECT_TYPES_PER_LINE_SQL = _readings_sql("""
SELECT factory_id, line_id, CAST(rank AS INTEGER) AS rank, defect_type, defects FROM (
  SELECT *, row_number() OVER (PARTITION BY factory_id, line_id ORDER BY defects DESC, defect_type ASC) AS rank
  FROM (SELECT factory_id, line_id, defect_type, CAST(SUM(defects_count) AS BIGINT) AS defects
        FROM clean_readings WHERE defect_type IS NOT NULL AND defect_type <> '' GROUP BY ALL))
WHERE rank <= 3""")

ENERGY_PER_GOOD_UNIT_DAILY_SQL = _readings_sql("""
SELECT factory_id, line_id, CAST(timestamp_ts AS DATE) AS day,
       SUM(CASE WHEN isnan(energy_kwh) THEN NULL ELSE energy_kwh END) AS energy_kwh,
       CAST(SUM(produced_qty - scrap_qty) AS BIGINT) AS good_units,
       CASE WHEN SUM(produced_qty - scrap_qty) > 0
            THEN SUM(CASE WHEN isnan(energy_kwh) THEN NULL ELSE energy_kwh END) / SUM(produced_qty - scrap_qty)
       END AS kwh_per_good_unit
FROM clean_readings GROUP BY ALL""")

OEE_BY_LINE_SHIFT_SQL = _fact_sql("""
SELECT factory_id, line_id, shift, COUNT(*) AS readings, AVG(CASE WHEN isnan(oee) THEN NULL ELSE oee END) AS avg_oee,
       CAST(SUM(produced_qty) AS BIGINT) AS produced, CAST(SUM(scrap_qty) AS BIGINT) AS scrap
FROM fact GROUP BY ALL""")

BREAKDOWN_EXPOSURE_BY_OPERATOR_SQL = _fact_sql("""
SELECT operator_id, COUNT(*) AS readings, CAST(SUM(in_maintenance_window) AS BIGINT) AS in_window,
       CAST(SUM(is_unplanned_breakdown) AS BIGINT) AS in_breakdown
FROM fact GROUP BY ALL""")

OVERDUE_MAINTENANCE_READINGS_SQL = _fact_sql("""
SELECT factory_id, line_id, COUNT(*) AS readings_overdue, MIN(timestamp) AS first_overdue
FROM fact WHERE maintenance_due_date IS NOT NULL AND maintenance_due_date < CAST(timestamp AS DATE) GROUP BY ALL""")

UNKNOWN_OPERATOR_READINGS_SQL = """WITH {r}, {o}
SELECT operator_id, COUNT(*) AS readings, MIN(timestamp_ts) AS first_ts, MAX(timestamp_ts) AS last_ts
FROM clean_readings WHERE operator_id IS NOT NULL
  AND operator_id NOT IN (SELECT operator_id FROM clean_operator_roster) GROUP BY ALL"""

OPERATOR_PRODUCTIVITY_SQL = _fact_sql("""
SELECT operator_id, MAX(operator_name) AS operator_name, MAX(operator_team) AS operator_team,
       MAX(operator_skill_level) AS operator_skill_level, COUNT(*) AS readings,
       CAST(SUM(produced_qty) AS BIGINT) AS produced, CAST(SUM(scrap_qty) AS BIGINT) AS scrap,
       AVG(CASE WHEN isnan(oee) THEN NULL ELSE oee END) AS avg_oee
FROM fact WHERE operator_id IS NOT NULL GROUP BY operator_id""")


def _fill_unknown() -> str:
    from shopfloor.plans.cleaning import CLEAN_READINGS_CTE, CLEAN_ROSTER_CTE
    return UNKNOWN_OPERATOR_READINGS_SQL.format(r=CLEAN_READINGS_CTE, o=CLEAN_ROSTER_CTE)


UNKNOWN_OPERATOR_READINGS_SQL = _fill_unknown()
