"""Whether maintenance helps: how a line ran in the hours before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.intervals import interval_matches
from shopfloor.plans.fact import LINE
from shopfloor.plans.production import finite

HOURS_AROUND = 4


def maintenance_effect_report(readings_clean: DataFrame, events_clean: DataFrame, hours: DataFrame | None = None,
                              around: int = HOURS_AROUND) -> DataFrame:
    """OEE, vibration and scrap rate in the ``around`` hours before and after maintenance, per maintenance type.

    Only events with readings on both sides count. The event's own time belongs to neither side. A reading counts once for
    each event that it precedes or follows. ``hours``: see :func:`shopfloor.plans.fact.reading_hours`.
    """
    span, instant = F.make_dt_interval(hours=F.lit(around)), F.make_dt_interval(secs=F.lit(0.000001))
    sides = events_clean.select(*LINE, "event_id", F.col("maintenance_type_norm").alias("type"), F.inline(F.array(
        F.struct(F.lit("before").alias("side"), (F.col("start_ts") - span).alias("since"),
                 (F.col("start_ts") - instant).alias("until")),
        F.struct(F.lit("after").alias("side"), (F.col("end_ts") + instant).alias("since"),
                 (F.col("end_ts") + span).alias("until")))))
    measures = {name: finite(name).alias(name) for name in ("oee", "vibration_mm_s")}
    points = readings_clean.select(*LINE, "timestamp_ts", "produced_qty", "scrap_qty", *measures.values())
    near = interval_matches(points, sides, LINE, "timestamp_ts", "since", "until", how="inner", bins=hours)
    each = near.groupBy("event_id", "type").pivot("side", ["before", "after"]).agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(name).alias(name) for name in ("produced_qty", "scrap_qty", *measures)),
        *(F.count(name).alias(f"n_{name}") for name in measures))
    both = each.where("before_n > 0 and after_n > 0").groupBy(F.col("type").alias("maintenance_type"))

    def ratio(side: str, part: str, whole: str):
        total = F.sum(f"{side}_{whole}")
        return F.when(total != 0, F.sum(f"{side}_{part}") / total)

    return both.agg(
        F.count(F.lit(1)).alias("events"),
        *(ratio(side, name, f"n_{name}").alias(f"{short}_{side}")
          for name, short in (("oee", "oee"), ("vibration_mm_s", "vibration")) for side in ("before", "after")),
        *(ratio(side, "scrap_qty", "produced_qty").alias(f"scrap_rate_{side}") for side in ("before", "after")))
