"""Deterministic one-row-per-key selection.

``dropDuplicates`` keeps an arbitrary row per key, which makes results depend on partitioning. These
operators rank rows inside each key by an explicit total order and keep the first. They are written as
``row_number() == 1``, which Spark plans as a partial ``WindowGroupLimit`` before the shuffle and a final
one after it: repeated copies of a row collapse on the map side, so a key carried by a large share of the
input does not travel to one task in full. The price is a sort of all rows on the map side. Where few rows repeat a key,
``together`` saves that sort, and later joins and groupings on those columns need no shuffle of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def descending_nulls_last(columns: Sequence[str | Column]) -> list[Column]:
    """Sort keys that rank greater values first and nulls after every value."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in columns]


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], together: Sequence[str] = ()) -> DataFrame:
    """Keep the first row of each key under ``order``; null key values group together.

    ``together`` names columns that are part of the key or follow from it. Rows are then shuffled by these alone and stay
    so. All rows with the same values meet in one task, copies included.
    """
    df = df.repartition(*together) if together else df
    w = Window.partitionBy(*together, *(k for k in keys if k not in together)).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def keep_greatest_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row greatest in ``columns`` (default: every other column in table order),
    compared column by column, descending, nulls last. Exact repeats collapse to one row."""
    if columns is None:
        columns = [c for c in df.columns if c not in set(keys)]
    return keep_first_per_key(df, keys, descending_nulls_last(columns))


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], latest: str, tie_columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep, per key, the row with the greatest ``latest`` value (nulls last); ties go to the row
    greatest in ``tie_columns`` (default: the remaining columns in table order)."""
    if tie_columns is None:
        tie_columns = [c for c in df.columns if c not in set(keys) and c != latest]
    return keep_first_per_key(df, keys, descending_nulls_last([latest, *tie_columns]))
