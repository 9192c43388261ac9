"""Data-quality views: single cleaning steps, rejected-row counts, label spellings, unparseable times.

Profiles of many columns read each table once: the profiled columns are stacked into
(column name, value) rows with ``explode`` and counted in one grouped aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.fingerprint import reading_fingerprint
from shopfloor.functions.text import normalize_label, trim_spaces
from shopfloor.functions.time import parse_iso_date, parse_utc_timestamp
from shopfloor.operators.dedup import keep_greatest_per_key, keep_latest_per_key
from shopfloor.operators.rules import DUPLICATE_KEY, stage
from shopfloor.plans.cleaning import READINGS_RULES, RULES

QUANTITIES = ["planned_qty", "produced_qty", "scrap_qty", "defects_count"]


def null_measure_defaults(raw_readings: DataFrame) -> DataFrame:
    """Null quantities become 0 and null energy 0.0; NaN, negatives and other columns are untouched."""
    defaults = dict(READINGS_RULES.zero_defaults)
    return raw_readings.select(*[
        F.coalesce(F.col(c), F.lit(defaults[c]).cast(raw_readings.schema[c].dataType)).alias(c)
        if c in defaults else F.col(c) for c in raw_readings.columns])


def required_field_filter(raw_readings: DataFrame) -> DataFrame:
    """Readings with a plant, a line and a parseable timestamp; raw columns unchanged."""
    return raw_readings.where(F.col("factory_id").isNotNull() & F.col("line_id").isNotNull()
                              & parse_utc_timestamp("timestamp").isNotNull())


def non_negative_filter(raw_readings: DataFrame) -> DataFrame:
    """Readings where no quantity is negative; null, zero and NaN pass, energy is not checked."""
    cond = F.lit(True)
    for c in QUANTITIES:
        cond = cond & F.coalesce(F.col(c) >= 0, F.lit(True))
    return raw_readings.where(cond)


def valid_interval_filter(raw_events: DataFrame) -> DataFrame:
    """Events whose bounds both parse and whose end is not before the start, with the parsed bounds."""
    return (raw_events.withColumn("start_ts", parse_utc_timestamp("start_time"))
            .withColumn("end_ts", parse_utc_timestamp("end_time"))
            .where(F.col("end_ts") >= F.col("start_ts")))


def reading_key_dedup(raw_readings: DataFrame) -> DataFrame:
    """One raw reading per raw natural key, the greatest in the other columns (descending, nulls last)."""
    return keep_greatest_per_key(raw_readings, ["timestamp", "factory_id", "line_id", "order_id", "product_id"])


def latest_operator_record(raw_roster: DataFrame) -> DataFrame:
    """Per raw operator id (null ids one group) the row with the latest parsed hire date."""
    staged = raw_roster.withColumn("hire_date_dt", parse_iso_date("hire_date"))
    tie = [c for c in raw_roster.columns if c != "operator_id"]
    return keep_latest_per_key(staged, ["operator_id"], "hire_date_dt", tie)


def data_quality_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per source: input rows, kept rows and rows dropped by each rule (0 when none).

    One pass per source: rows are counted by their first failed rule or, where they pass, by their key (nulls
    equal). A key keeps one row; its others are ``duplicate_key``. Law: input = kept + sum of the reasons.
    """
    parts = []
    passing, rows = F.col("__reason").isNull(), F.col("rows")
    for source, df in raw.items():
        rules = RULES[source]
        counted = stage(df, rules).groupBy(
            "__reason", *[F.when(passing, F.col(c)).alias(c) for c in rules.key]).agg(F.count(F.lit(1)).alias("rows"))
        checks = {"input": F.sum(rows), "kept": F.count(F.when(passing, 1)),
                  DUPLICATE_KEY: F.sum(F.when(passing, rows - 1))}
        checks |= {c.reason: F.sum(F.when(F.col("__reason") == c.reason, rows)) for c in rules.checks}
        totals = counted.agg(F.array(*[
            F.struct(F.lit(check).alias("check"), F.coalesce(n, F.lit(0)).cast("bigint").alias("rows"))
            for check, n in checks.items()]).alias("counts"))
        parts.append(totals.select(F.lit(source).alias("source"), F.explode("counts").alias("c")).select("source", "c.*"))
    return reduce(DataFrame.unionByName, parts)


_LABELS = {
    "readings": (None, ["shift", "machine_state", "downtime_reason", "maintenance_type",
                                    "workorder_status"], []),
    "maintenance_events": (None, ["maintenance_type", "reason", "outcome"], []),
    "operator_roster": (None, ["team", "skill_level"], ["name"]),
}


def _stack(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    return df.select(F.explode(pairs).alias("__p")).select("__p.column_name", "__p.raw_value")


def label_value_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw spelling of each label column, the normalised value it maps to, and its row count."""
    out = None
    for source, (_, lowered, trimmed) in _LABELS.items():
        stacked = _stack(raw[source], lowered + trimmed)
        counted = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
        norm = F.when(F.col("column_name").isin(*trimmed), trim_spaces("raw_value")).otherwise(
            normalize_label("raw_value")) if trimmed else normalize_label("raw_value")
        part = counted.select(F.lit(source).alias("source"), "column_name", "raw_value",
                              norm.alias("norm_value"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


_TIME_COLUMNS = {
    "readings": (["timestamp"], ["maintenance_due_date"]),
    "maintenance_events": (["start_time", "end_time"], ["next_due_date"]),
    "operator_roster": ([], ["hire_date"]),
}


def unparseable_time_values(raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null time and date texts that fail to parse, per column, with their row counts."""
    out = None
    for source, (times, dates) in _TIME_COLUMNS.items():
        stacked = _stack(raw[source], times + dates).where(F.col("raw_value").isNotNull())
        counted = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
        parsed: Column = F.when(F.col("column_name").isin(*times), parse_utc_timestamp("raw_value").cast("string")) \
            .otherwise(parse_iso_date("raw_value").cast("string"))
        part = counted.where(parsed.isNull()).select(F.lit(source).alias("source"), "column_name",
                                                      "raw_value", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def reading_fingerprints(readings_clean: DataFrame) -> DataFrame:
    """Natural key plus the SHA-256 fingerprint of plant, line, order, product and UTC time text."""
    return readings_clean.select("timestamp_ts", "factory_id", "line_id", "order_id", "product_id",
                                 reading_fingerprint().alias("fingerprint"))


def fingerprint_collisions(readings_clean: DataFrame) -> DataFrame:
    """Fingerprints carried by two or more natural keys. Cleaned readings hold one row per key, so the
    row count per fingerprint is its key count."""
    return (reading_fingerprints(readings_clean).groupBy("fingerprint")
            .agg(F.count(F.lit(1)).alias("keys")).where(F.col("keys") >= 2))


# Independent SQL statements (DuckDB) for the data-quality views, used by the tests.

def _sql_parts():
    from shopfloor.plans.cleaning import _duck_date, _duck_norm, _duck_ts
    return _duck_ts, _duck_date, _duck_norm


def _quality_sql() -> dict[str, str]:
    from shopfloor.plans.cleaning import CLEAN_READINGS_CTE
    from shopfloor.schemas import READINGS_COLUMNS, ROSTER_COLUMNS
    ts, date, norm = _sql_parts()
    rest = [c for c in READINGS_COLUMNS if c not in ("timestamp", "factory_id", "line_id", "order_id", "product_id")]
    desc = ", ".join(f"{c} DESC NULLS LAST" for c in rest)
    roster_rest = ", ".join(f"{c} DESC NULLS LAST" for c in ROSTER_COLUMNS if c != "operator_id")
    defaults = {"planned_qty": "0", "produced_qty": "0", "scrap_qty": "0", "defects_count": "0", "energy_kwh": "0.0"}
    nmd = ", ".join(f"CAST(coalesce({c}, {defaults[c]}) AS {'DOUBLE' if c == 'energy_kwh' else 'INTEGER'}) AS {c}"
                    if c in defaults else c for c in READINGS_COLUMNS)
    qty_ok = " AND ".join(f"coalesce({c} >= 0, true)" for c in QUANTITIES)
    labels = [("readings", c, False) for c in ["shift", "machine_state", "downtime_reason", "maintenance_type",
                                                "workorder_status"]]
    labels += [("maintenance_events", c, False) for c in ["maintenance_type", "reason", "outcome"]]
    labels += [("operator_roster", c, False) for c in ["team", "skill_level"]] + [("operator_roster", "name", True)]
    profile = " UNION ALL ".join(
        f"SELECT '{s}' AS source, '{c}' AS column_name, {c} AS raw_value, "
        f"{'trim(' + c + ", ' ')" if trim_only else norm(c)} AS norm_value, COUNT(*) AS rows FROM {s} GROUP BY ALL"
        for s, c, trim_only in labels)
    times = [("readings", "timestamp", True), ("readings", "maintenance_due_date", False),
             ("maintenance_events", "start_time", True), ("maintenance_events", "end_time", True),
             ("maintenance_events", "next_due_date", False), ("operator_roster", "hire_date", False)]
    unparse = " UNION ALL ".join(
        f"SELECT '{s}' AS source, '{c}' AS column_name, {c} AS raw_value, COUNT(*) AS rows FROM {s} "
        f"WHERE {c} IS NOT NULL AND ({ts(c) if is_ts else date(c)}) IS NULL GROUP BY ALL"
        for s, c, is_ts in times)
    return {
        "null_measure_defaults": f"SELECT {nmd} FROM readings",
        "required_field_filter": f"SELECT * FROM readings WHERE factory_id IS NOT NULL AND line_id IS NOT NULL "
                                 f"AND ({ts('timestamp')}) IS NOT NULL",
        "non_negative_filter": f"SELECT * FROM readings WHERE {qty_ok}",
        "valid_interval_filter": f"SELECT * FROM (SELECT *, {ts('start_time')} AS start_ts, {ts('end_time')} AS end_ts "
                                 f"FROM maintenance_events) WHERE end_ts >= start_ts",
        "reading_key_dedup": f"SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY timestamp, "
                             f"factory_id, line_id, order_id, product_id ORDER BY {desc}) AS __rn FROM readings) "
                             f"WHERE __rn = 1",
        "latest_operator_record": f"SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY "
                                  f"operator_id ORDER BY hire_date_dt DESC NULLS LAST, {roster_rest}) AS __rn FROM "
                                  f"(SELECT *, {date('hire_date')} AS hire_date_dt FROM operator_roster)) WHERE __rn = 1",
        "reading_fingerprints": f"WITH {CLEAN_READINGS_CTE}\nSELECT timestamp_ts, factory_id, line_id, order_id, "
                                f"product_id, sha256(concat_ws('||', factory_id, line_id, order_id, product_id, "
                                f"strftime(timestamp_ts, '%Y-%m-%d %H:%M:%S'))) AS fingerprint FROM clean_readings",
        "label_value_profile": profile,
        "unparseable_time_values": unparse,
    }


QUALITY_SQL = _quality_sql()
