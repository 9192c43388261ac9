"""Reports on where the plant falls short: main causes of downtime, thinly staffed shifts, late maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.text import normalize_label
from shopfloor.functions.time import utc_date
from shopfloor.operators.sequences import running_max, time_bucket
from shopfloor.plans.fact import LINE
from shopfloor.sources.staging import staged

MINUTE = 60_000_000
#: Silence beyond this is a gap in the readings, not downtime.
LONGEST_MINUTES = 10
DAY_STARTS_AT_HOUR = 6


def with_lengths(times: DataFrame) -> DataFrame:
    """Add ``length`` in microseconds to the distinct reading times ``at`` of each line.

    A reading time lasts until the line's next one. Neighbours are found within a day; only the first time of
    each day is compared across days, so a busy line is not sorted in one task.
    """
    times = times.withColumn("day", F.floor(F.col("at") / (1440 * MINUTE)))
    days = times.groupBy(*LINE, "day").agg(F.min("at").alias("first")).withColumn(
        "next_day", F.lead("first").over(Window.partitionBy(*LINE).orderBy("day"))).drop("first")
    after = F.coalesce(F.lead("at").over(Window.partitionBy(*LINE, "day").orderBy("at")), "next_day", "at")
    return times.join(days, [*LINE, "day"]).withColumn(
        "length", F.least(after - F.col("at"), F.lit(LONGEST_MINUTES * MINUTE))).drop("day", "next_day")


def line_downtime_pareto(readings_clean: DataFrame) -> DataFrame:
    """Minutes lost per line and downtime reason, ranked, with the cumulative share of the line's minutes."""
    reason = F.col("downtime_reason_norm")
    # Staged, since the lengths need the times twice and the readings would be cleaned for each.
    times = staged(readings_clean.groupBy(*LINE, F.unix_micros("timestamp_ts").alias("at")).agg(
        F.min(F.when(~reason.isin("", "none"), reason)).alias("downtime_reason")))
    lost = with_lengths(times).withColumnRenamed("length", "lost").where("downtime_reason is not null")
    total = lost.groupBy(*LINE, "downtime_reason").agg(F.sum("lost").alias("lost")).where("lost > 0")
    line = Window.partitionBy(*LINE)
    ranked = line.orderBy(F.desc("lost"), "downtime_reason")
    return total.select(
        *LINE, "downtime_reason", (F.col("lost") / MINUTE).alias("downtime_min"),
        F.row_number().over(ranked).alias("downtime_rank"),
        (F.sum("lost").over(ranked.rowsBetween(Window.unboundedPreceding, 0)) / F.sum("lost").over(line)).alias(
            "cumulative_share"))


def operator_shift_coverage(readings_clean: DataFrame, roster_clean: DataFrame) -> DataFrame:
    """Operators on duty against the roster's headcount, per plant, day and shift.

    The day begins with the first shift at 06:00 UTC. A shift without readings shows on every day on which its
    plant has any.
    """
    shifted = F.timestamp_micros(F.unix_micros("timestamp_ts") - DAY_STARTS_AT_HOUR * 60 * MINUTE)
    # Staged, since it is read twice and the readings would be cleaned or sorted for each.
    duty = staged(readings_clean.groupBy("factory_id", utc_date(shifted).alias("day"), F.col("shift_norm").alias("shift")).agg(
        F.countDistinct("operator_id").alias("operators_on_duty")))
    heads = roster_clean.groupBy("factory_id", normalize_label(F.col("primary_shift")).alias("shift")).agg(
        F.count(F.lit(1)).alias("roster_headcount"))
    planned = duty.select("factory_id", "day").distinct().join(heads, "factory_id")
    both = duty.unionByName(planned, allowMissingColumns=True).groupBy("factory_id", "day", "shift").agg(
        F.coalesce(F.max("operators_on_duty"), F.lit(0)).alias("operators_on_duty"),
        F.coalesce(F.max("roster_headcount"), F.lit(0)).alias("roster_headcount"))
    return both.withColumn("coverage", F.when(
        F.col("roster_headcount") > 0, F.col("operators_on_duty") / F.col("roster_headcount")))


def maintenance_due_compliance(events_clean: DataFrame) -> DataFrame:
    """Planned maintenance per line, and how much of it began by the due date its previous event had set."""
    order = ["start_ts", "event_id"]
    before = running_max(events_clean, LINE, order, F.struct(*order, "next_due_date_dt"), "before",
                         time_bucket(F.col("start_ts")), inclusive=False)
    planned = before.withColumn("due", F.col("before.next_due_date_dt")).where(
        F.col("reason_norm").contains("planned") & ~F.col("reason_norm").rlike("unplanned|breakdown"))
    days = F.datediff(utc_date("start_ts"), "due")
    return planned.groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("planned_events"), F.count("due").alias("promised_events"),
        F.count(F.when(days > 0, 1)).alias("late_events"), F.avg(F.when(days > 0, 0.0).when(days <= 0, 1.0)).alias(
            "compliance"), F.max(F.when(days > 0, days)).alias("max_days_late"))
