"""How quality filters interact: what each one removes in every order in which they could run.

Every document is reduced to the letters of the filters that it fails, and the documents to counts of such sets. Each
set then folds once along every order of the filters; the steps are weighted by the counts and added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A: too few words. B: few distinct words. C: many capitals. D: symbols of markup or code. E: copy of another text.
FILTERS = "ABCDE"
MIN_WORDS = 200
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"

#: ``fails`` holds the letters of one cell's failed filters; ``n``, ``good`` and ``toxic`` weigh it.
STEPS = """
flatten(transform({orders}, filter_order -> aggregate(
    sequence(1, length(filter_order)),
    cast(named_struct('alive', true, 'steps', array()) as struct<alive: boolean, steps: array<struct<
        filter_order: string, step: int, kept: long, removed: long, redundant: long, unique_fails: long,
        good_lost: long, toxic_lost: long>>>),
    (state, step) -> named_struct(
        'alive', state.alive and not contains(fails, substr(filter_order, step, 1)),
        'steps', concat(state.steps, array(named_struct(
            'filter_order', filter_order,
            'step', step,
            'kept', if(state.alive and not contains(fails, substr(filter_order, step, 1)), n, 0L),
            'removed', if(state.alive and contains(fails, substr(filter_order, step, 1)), n, 0L),
            'redundant', if(not state.alive and contains(fails, substr(filter_order, step, 1)), n, 0L),
            'unique_fails', if(fails = substr(filter_order, step, 1), n, 0L),
            'good_lost', if(state.alive and contains(fails, substr(filter_order, step, 1)), good, 0L),
            'toxic_lost', if(state.alive and contains(fails, substr(filter_order, step, 1)), toxic, 0L))))),
    state -> state.steps)))
"""


def failed_rules(text: str) -> str:
    """The letters of A to D that a text fails."""
    data = text.encode()
    words = data.split()
    return "".join(letter for letter, fails in (
        ("A", len(words) < MIN_WORDS),
        ("B", 100 * len(set(words)) < 50 * len(words)),
        ("C", 100 * (len(data) - len(data.translate(None, _CAPITALS))) > 3 * len(text)),
        ("D", len(data.translate(None, _SYMBOLS)) < len(data))) if fails)


def _failed(text: Column) -> Column:
    @F.pandas_udf("string")
    def failed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(failed_rules)

    return failed(text)


def fold_orders(cells: DataFrame, part: str = "part", filters: str = FILTERS) -> DataFrame:
    """Every order of ``filters`` and every step in it, with the counts of ``COUNTS`` and ``shapley``, per ``part``.

    ``cells`` counts documents: ``n`` of them, ``good`` and ``toxic`` ones among them, fail the filters whose letters
    are in ``fails``. The array of orders travels with the plan. ``shapley`` is what the step's filter removes,
    summed over all orders.
    """
    orders = "array(" + ", ".join(f"'{''.join(order)}'" for order in permutations(filters)) + ")"
    steps = cells.select(part, F.inline(F.expr(STEPS.format(orders=orders))))
    merged = steps.groupBy(part, "filter_order", "step").agg(*(F.sum(name).alias(name) for name in COUNTS))
    letter = F.substr("filter_order", "step", F.lit(1))
    return merged.withColumn("shapley", F.sum("removed").over(Window.partitionBy(part, letter)))


def failure_cells(docs: DataFrame, labels: DataFrame, part: Column, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The counts that :func:`fold_orders` takes. ``labels``: ``doc_id``, ``quality`` and ``toxic``, 1 where it holds.

    Of equal texts, the one with the smallest id passes filter E (null ids come last); where rows repeat that id, one
    of them passes. A null text counts as empty. A document is good or toxic if any of its labels says so.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = docs.select(F.col(id_col).alias("id"), part.alias("part"), F.unhex(F.sha2(text, 256)).alias("text_key"),
                         _failed(text).alias("fails"))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judged.join(marks, "id", "left").fillna(False, ["good", "toxic"])
    # Copies are counted before they meet in one task, so a text that very many documents share is a few rows there.
    copies = marked.groupBy("text_key", "fails", "part", "good", "toxic").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    rank = F.row_number().over(Window.partitionBy("text_key").orderBy(
        F.col("first").asc_nulls_last(), "part", "good", "toxic"))
    passed = copies.withColumn("one", (rank == 1).cast("long"))
    cells = passed.select("part", "good", "toxic", F.inline(F.array(
        F.struct("fails", F.col("one").alias("n")),
        F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - F.col("one")).alias("n")))))
    return cells.groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """What the five filters remove from ``docs`` in each of their 120 orders, per value of ``part_col``.

    One row per ``part`` (null: empty text), ``filter_order`` and ``step``, also where nothing is removed: documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but gone already), ``unique_fails``
    (failing no other filter), good and toxic ones lost by it, and ``shapley``, the filter's removals over all
    orders. An empty table gives no rows. For the labels and for equal texts see :func:`failure_cells`.
    """
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    return fold_orders(failure_cells(docs, labels, part, id_col, text_col))
