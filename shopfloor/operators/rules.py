"""Declarative cleaning rules.

A :class:`RuleSet` describes how to clean one source: which text columns to parse into times and dates,
which labels to normalise, which measures default to zero, which checks a row must pass (in order), and
the one-row-per-key choice. Applying it yields one projection, one filter and one ranked deduplication,
which Catalyst fuses into a single scan stage plus one shuffle.

The same description also explains every dropped row: :func:`first_failed_check` names the first check a
row fails, and :func:`rejected_rows` sets aside each dropped row with that reason, including the losers
of the one-row-per-key choice.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.text import normalize_label, trim_spaces
from shopfloor.functions.time import parse_iso_date, parse_utc_timestamp
from shopfloor.operators.dedup import descending_nulls_last, keep_first_per_key

DUPLICATE_KEY = "duplicate_key"
#: Copies of one repeated row that are written out together.
PART = 10_000
_GIVEN = "__given"

_DERIVERS = {
    "timestamp": parse_utc_timestamp,
    "date": parse_iso_date,
    "label": normalize_label,
    "trim": trim_spaces,
}


@dataclass(frozen=True)
class Derived:
    """A new column computed from a raw one: ``kind`` is timestamp, date, label or trim."""

    target: str
    kind: str
    source: str


@dataclass(frozen=True)
class Check:
    """A row-level rule. ``kind`` is ``not_null`` (one column), ``non_negative`` (all columns at least
    zero; null and NaN pass) or ``not_before`` (first column at or after the second)."""

    reason: str
    kind: str
    columns: tuple[str, ...]

    def passes(self) -> Column:
        cols = [F.col(c) for c in self.columns]
        if self.kind == "not_null":
            return cols[0].isNotNull()
        if self.kind == "non_negative":
            cond = F.lit(True)
            for c in cols:
                cond = cond & F.coalesce(c >= 0, F.lit(True))
            return cond
        if self.kind == "not_before":
            return F.coalesce(cols[0] >= cols[1], F.lit(False))
        raise ValueError(f"unknown check kind {self.kind!r}")


@dataclass(frozen=True)
class RuleSet:
    """How to clean one source table."""

    source: str
    columns: tuple[str, ...]
    derived: tuple[Derived, ...]
    zero_defaults: tuple[tuple[str, object], ...]
    checks: tuple[Check, ...]
    key: tuple[str, ...]
    latest: str | None = None

    def reasons(self) -> list[str]:
        return [c.reason for c in self.checks] + [DUPLICATE_KEY]

    def order_columns(self) -> list[str]:
        """Columns that rank rows within a key: ``latest`` first, then every raw column that is not
        part of the key, in table order (values after zero defaults)."""
        rest = [c for c in self.columns if c not in self.key]
        return ([self.latest] if self.latest else []) + rest


def derive(df: DataFrame, rules: RuleSet, only: Collection[str] | None = None) -> DataFrame:
    """Add the parsed and normalised columns, or ``only`` some, and apply zero defaults in place (one projection)."""
    defaults = dict(rules.zero_defaults)
    cols = []
    for c in df.columns:
        if c in defaults:
            cols.append(F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c))
        else:
            cols.append(F.col(c))
    cols += [_DERIVERS[d.kind](F.col(d.source)).alias(d.target) for d in rules.derived
             if only is None or d.target in only]
    return df.select(*cols)


def all_checks_pass(rules: RuleSet) -> Column:
    cond = F.lit(True)
    for check in rules.checks:
        cond = cond & check.passes()
    return cond


def first_failed_check(rules: RuleSet) -> Column:
    """Reason of the first failed check, or null when the row passes them all."""
    expr = None
    for check in rules.checks:
        expr = (F.when(~check.passes(), F.lit(check.reason)) if expr is None
                else expr.when(~check.passes(), F.lit(check.reason)))
    return expr if expr is not None else F.lit(None).cast("string")


def _tie_break(rules: RuleSet) -> list[Column]:
    """Ranking used for the one-row-per-key choice. Raw values of defaulted columns come last so that,
    of two rows equal after defaults, the same raw row always wins."""
    order = descending_nulls_last(rules.order_columns())
    order += descending_nulls_last([f"__raw_{c}" for c, _ in rules.zero_defaults])
    return order


def _given(rules: RuleSet) -> Column:
    """Which defaulted columns had a value, one bit each, the first column highest. Among rows that are equal after
    defaults, descending order is that of the raw values in :func:`_tie_break`."""
    bits = F.lit(0)
    for c, _ in rules.zero_defaults:
        bits = bits * 2 + F.col(c).isNotNull().cast("int")
    return bits


def _with_raw_defaults(df: DataFrame, rules: RuleSet) -> DataFrame:
    return df.select("*", *[F.col(c).alias(f"__raw_{c}") for c, _ in rules.zero_defaults])


def stage(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Raw rows with derived columns, defaults, kept raw values of defaulted columns and ``__reason``
    (the first failed check, or null). Cleaned rows and rejected rows can both be taken from it."""
    return derive(_with_raw_defaults(df, rules), rules).withColumn("__reason", first_failed_check(rules))


def apply_rules(df: DataFrame, rules: RuleSet, staged: DataFrame | None = None,
                together: Mapping[str, Column] | None = None) -> DataFrame:
    """Clean ``df``: derive, default, filter on every check, then keep one row per key. ``staged``
    reuses the output of :func:`stage` for the same rows. ``together`` has columns by which the rows are brought together,
    as in :func:`~shopfloor.operators.dedup.keep_first_per_key`; those that are new are added to the result."""
    if staged is not None:
        passing = staged.where(F.col("__reason").isNull()).drop("__reason")
        kept = keep_first_per_key(passing, list(rules.key), _tie_break(rules))
        return kept.drop(*[f"__raw_{c}" for c, _ in rules.zero_defaults])
    # Only what the checks and the choice need goes through the shuffle; the rest is derived from the rows that stay.
    early = {*rules.key, *rules.order_columns(), *(c for check in rules.checks for c in check.columns)}
    passing = derive(df.withColumn(_GIVEN, _given(rules)), rules, early).where(all_checks_pass(rules))
    together = together or {}
    added = [name for name in together if name not in passing.columns]
    kept = keep_first_per_key(passing.withColumns({name: together[name] for name in added}), list(rules.key),
                              [*descending_nulls_last(rules.order_columns()), F.col(_GIVEN).desc()], list(together))
    derived = [F.col(d.target) if d.target in early else _DERIVERS[d.kind](F.col(d.source)).alias(d.target)
               for d in rules.derived]
    return kept.select(*df.columns, *derived, *added)


def raw_record(columns: Sequence[str], sources: Sequence[str] | None = None) -> Column:
    """The raw row as a JSON object with every column in table order and nulls written as null.
    ``sources`` optionally names the columns holding each value."""
    sources = list(sources) if sources is not None else list(columns)
    fields = [F.col(src).alias(name) for src, name in zip(sources, columns)]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def rejected_rows(df: DataFrame, rules: RuleSet, staged: DataFrame | None = None) -> DataFrame:
    """Every raw row that :func:`apply_rules` drops, with ``source``, ``reject_reason`` and ``record``.

    Rows failing a check carry that check's reason. Rows passing every check but losing the
    one-row-per-key choice are ``duplicate_key``; they are found without ranking whole keys in one task:
    identical rows are first counted together (map-side combine), each content group is then matched to
    its key's winner, and a group gives up one copy fewer when it is the winner's.
    """
    raw_cols = list(rules.columns)
    defaulted = {c for c, _ in rules.zero_defaults}
    record = raw_record(raw_cols, [f"__raw_{c}" if c in defaulted else c for c in raw_cols])
    staged = stage(df, rules) if staged is None else staged
    failed = staged.where(F.col("__reason").isNotNull()).select(
        F.lit(rules.source).alias("source"), F.col("__reason").alias("reject_reason"),
        record.alias("record"))

    passing = staged.where(F.col("__reason").isNull()).drop("__reason")
    key = list(rules.key)
    rank_cols = list(dict.fromkeys(
        key + rules.order_columns() + [f"__raw_{c}" for c, _ in rules.zero_defaults]))
    # Identical raw rows are counted together; ranking columns are functions of the raw columns, so
    # they are derived again on the (far fewer) grouped rows instead of being grouped on.
    raw_values = [F.col(f"__raw_{c}").alias(c) if c in defaulted else F.col(c) for c in raw_cols]
    counted = passing.select(*raw_values).groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("__copies"))
    groups = derive(_with_raw_defaults(counted, rules), rules)
    others = [c for c in rank_cols if c not in key]
    winners = keep_first_per_key(passing.select(*rank_cols), key, _tie_break(rules)).select(
        *[F.col(c).alias(f"__win_{c}") for c in rank_cols])
    on = None
    for c in key:
        term = F.col(c).eqNullSafe(F.col(f"__win_{c}"))
        on = term if on is None else on & term
    won = F.lit(True)
    for c in others:
        won = won & F.col(c).eqNullSafe(F.col(f"__win_{c}"))
    lost = (F.col("__copies") - F.when(won, 1).otherwise(0))
    # A row repeated very often is written out in parts by many tasks, never as one array.
    counts = groups.join(winners, on, "left").select(record.alias("record"), lost.alias("lost")).where("lost > 0")
    parts = counts.select("record", "lost", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lost") - 1, F.lit(PART).cast("long"))).alias("at"))
    dupes = (parts.repartition("record", "at")
             .select("record", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.lit(PART), F.col("lost") - F.col("at")))))
             .select(F.lit(rules.source).alias("source"), F.lit(DUPLICATE_KEY).alias("reject_reason"),
                     "record"))
    return failed.unionByName(dupes)
