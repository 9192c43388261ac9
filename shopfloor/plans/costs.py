"""What each work order cost: labour, maintenance and energy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.plans.cleaning import CLEAN_EVENTS_CTE, CLEAN_READINGS_CTE, CLEAN_ROSTER_CTE
from shopfloor.plans.fact import LINE, MATCHES_CTE
from shopfloor.plans.intervals import maintenance_cost_by_order
from shopfloor.plans.production import finite
from shopfloor.plans.shortfalls import with_lengths
from shopfloor.schemas import READING_KEY
from shopfloor.sources.staging import staged

MICROS_PER_HOUR = 3_600_000_000.0


def order_cost_sheet(readings_clean: DataFrame, events_clean: DataFrame, roster_clean: DataFrame,
                     hours: DataFrame | None = None) -> DataFrame:
    """Labour, share of maintenance, energy and cost per good unit of every work order; no order is one group.

    The readings of a line at one time share the time until the next ones equally, so labour hours add up to the time
    that the lines ran. Time of an operator without a known rate costs nothing and shows in ``unpriced_hours``.
    ``hours``: see :func:`shopfloor.plans.fact.reading_hours`.
    """
    # Read four times below; without the stored copy, each time would clean and shuffle all readings again.
    readings_clean = staged(readings_clean.select(*READING_KEY, "operator_id", "energy_kwh", "produced_qty", "scrap_qty"))
    at = F.unix_micros("timestamp_ts").alias("at")
    times = with_lengths(readings_clean.groupBy(*LINE, at).agg(F.count(F.lit(1)).alias("sharing")))
    work = readings_clean.select(
        *LINE, at, "order_id", "operator_id", finite("energy_kwh").alias("energy_kwh"),
        (F.col("produced_qty").cast("long") - F.col("scrap_qty")).alias("good_units")).join(times, [*LINE, "at"])
    # One row per order and operator before rates are looked up, so a hot operator costs no more than another.
    work = work.groupBy("order_id", "operator_id").agg(
        F.sum(F.col("length") / F.col("sharing") / MICROS_PER_HOUR).alias("labour_hours"),
        F.sum("energy_kwh").alias("energy_kwh"), F.sum("good_units").alias("good_units"))
    rate = finite("hourly_rate_eur")
    rates = roster_clean.select("operator_id", F.when(rate != 0, rate).alias("rate"))
    priced = work.join(rates, "operator_id", "left").select(
        "order_id", "labour_hours", F.when(F.col("rate").isNull(), F.col("labour_hours")).alias("unpriced_hours"),
        (F.col("labour_hours") * F.col("rate")).alias("labour_eur"), "energy_kwh", "good_units")
    maintenance = maintenance_cost_by_order(readings_clean, events_clean, hours).select("order_id", "maintenance_cost_eur")

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    sheet = priced.unionByName(maintenance, allowMissingColumns=True).groupBy("order_id").agg(*map(total, (
        "labour_hours", "unpriced_hours", "labour_eur", "maintenance_cost_eur", "energy_kwh", "good_units")))
    cost = F.col("labour_eur") + F.col("maintenance_cost_eur")
    return sheet.withColumn("cost_per_good_unit", F.when(F.col("good_units") > 0, cost / F.col("good_units")))


# An independent SQL statement (DuckDB), used by the tests.
ORDER_COST_SHEET_SQL = f"""WITH {CLEAN_READINGS_CTE},{CLEAN_EVENTS_CTE},{CLEAN_ROSTER_CTE},{MATCHES_CTE},
instants AS (
  SELECT factory_id, line_id, timestamp_ts, count(*) AS n, least(600000000, coalesce(epoch_us(lead(timestamp_ts) OVER (
    PARTITION BY factory_id, line_id ORDER BY timestamp_ts)) - epoch_us(timestamp_ts), 0)) / 3600000000.0 AS h
  FROM clean_readings GROUP BY factory_id, line_id, timestamp_ts),
labour AS (
  SELECT r.order_id, h / n AS h, CASE WHEN isnan(o.hourly_rate_eur) OR o.hourly_rate_eur = 0 THEN NULL
           ELSE o.hourly_rate_eur END AS rate,
         CASE WHEN isnan(r.energy_kwh) THEN NULL ELSE r.energy_kwh END AS kwh, r.produced_qty - r.scrap_qty AS good
  FROM clean_readings r JOIN instants USING (factory_id, line_id, timestamp_ts)
  LEFT JOIN clean_operator_roster o ON o.operator_id = r.operator_id),
shares AS (
  SELECT m.order_id, (CASE WHEN isnan(e.cost_eur) THEN 0 ELSE e.cost_eur END) / count(*) OVER (PARTITION BY e.event_id) AS cost
  FROM clean_maintenance_events e LEFT JOIN matches m ON m.event_id = e.event_id),
parts AS (
  SELECT order_id, h, CASE WHEN rate IS NULL THEN h END AS unpriced, h * rate AS eur, NULL AS cost, kwh, good FROM labour
  UNION ALL SELECT order_id, NULL, NULL, NULL, cost, NULL, NULL FROM shares),
sums AS (
  SELECT order_id, coalesce(sum(h), 0) AS labour_hours, coalesce(sum(unpriced), 0) AS unpriced_hours,
         coalesce(sum(eur), 0) AS labour_eur, coalesce(sum(cost), 0) AS maintenance_cost_eur,
         coalesce(sum(kwh), 0) AS energy_kwh, CAST(coalesce(sum(good), 0) AS BIGINT) AS good_units
  FROM parts GROUP BY order_id)
SELECT *, CASE WHEN good_units > 0 THEN (labour_eur + maintenance_cost_eur) / good_units END AS cost_per_good_unit FROM sums"""
