"""A copy of the fact table for lookups, and the trace of what a breakdown may have spoiled.

The copy is sorted by line and time, so a lookup by these skips nearly all files and row groups by their smallest and
greatest values. The rows of an order lie anywhere, so every row group also has a Bloom filter on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans.fact import BREAKDOWN_PATTERN
from shopfloor.schemas import FACT_COLUMNS, FACT_DDL

#: Small row groups let a lookup skip more. A filter for this many different orders takes about 12 KB of one.
ROW_GROUP_BYTES = 8 << 20
ORDERS_IN_A_GROUP = 10_000
MINUTES_BEFORE = 60
#: Suspect orders are looked up by value while there are so few; more are joined.
MOST_VALUES = 1000


def write_lookup_copy(fact: DataFrame, path: str) -> None:
    """Write the fact table so that lookups by line and time or by order read little of it."""
    place = ["factory_id", "line_id", "timestamp"]
    (fact.repartitionByRange(*place, "order_id").sortWithinPartitions(*place)
     .write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.bloom.filter.enabled#order_id", "true")
     .option("parquet.bloom.filter.expected.ndv#order_id", ORDERS_IN_A_GROUP).parquet(path))


def read_lookup_copy(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_DDL).parquet(path).select(*FACT_COLUMNS)


def orders_in_doubt(fact: DataFrame, factory_id: str, line_id: str, start, minutes: int = MINUTES_BEFORE) -> DataFrame:
    """The orders on a line from ``minutes`` before ``start`` up to it, both included. The filter reaches the scan."""
    begin = F.lit(start) - F.make_dt_interval(mins=F.lit(minutes))
    return fact.where((F.col("factory_id") == factory_id) & (F.col("line_id") == line_id) & F.col("timestamp").between(
        begin, F.lit(start)) & F.col("order_id").isNotNull()).select("order_id").distinct()


def recall_trace(fact: DataFrame, events_clean: DataFrame, event_id: str) -> DataFrame:
    """Every fact row of the orders on the line in the hour before a breakdown, whatever their line and day.

    No rows if ``event_id`` is no breakdown or no order was on the line.
    """
    event = events_clean.where((F.col("event_id") == event_id) & F.col("reason_norm").rlike(BREAKDOWN_PATTERN)).first()
    if event is None:
        return fact.where(F.lit(False))
    orders = orders_in_doubt(fact, event.factory_id, event.line_id, event.start_ts)
    few = [row.order_id for row in orders.limit(MOST_VALUES + 1).collect()]
    if len(few) <= MOST_VALUES:
        return fact.where(F.col("order_id").isin(few))
    return fact.join(orders, "order_id", "left_semi").select(*fact.columns)


def costliest_breakdown(events_clean: DataFrame) -> str | None:
    """The breakdown with the greatest cost, NaN lowest; of equal ones the greater id."""
    cost = F.when(~F.isnan("cost_eur"), F.col("cost_eur"))
    first = events_clean.where(F.col("reason_norm").rlike(BREAKDOWN_PATTERN)).orderBy(
        cost.desc_nulls_last(), F.desc("event_id")).first()
    return None if first is None else first.event_id
