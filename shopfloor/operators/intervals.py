"""Point-in-interval joins.

Spark evaluates a range predicate such as ``start <= ts <= end`` only as a residual filter on an
equi-join, so joining readings to maintenance windows on the line alone compares every reading of a line
with every window of that line. These operators add a time bin to the equality keys instead: each point
falls in one bin, each interval is matched with the bins of its line that hold any point, and the exact
closed-interval test runs only on pairs that share a bin. A (point, interval) pair meets in exactly one
bin, so no deduplication is needed afterwards.

An interval costs one narrow row per occupied bin it touches, however long it is: one that never ends
still touches only hours with data. These bins are found through blocks of doubling size, again by equality
(:func:`over_bins`). The occupied bins are one small row per line and hour. A bin carrying a
large share of the points (a hot line and hour) can be split with ``salt``: points are spread over
``salt`` sub-buckets by a hash of their key and every interval row is repeated once per sub-bucket.

Spark chooses the physical join: a broadcast hash join while the interval side stays under
``spark.sql.autoBroadcastJoinThreshold`` (checked again at run time by adaptive execution), a sort-merge
join on (keys, bin, salt) beyond it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN = "__bin"
BIN_MINUTES = 60
SALT = "__salt"
_IV = "__iv_"
_HELD = "__held"


def point_bin(ts: Column, bin_minutes: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bin_minutes * 60_000_000)).cast("long")


def occupied_bins(points: DataFrame, on: Sequence[str], ts: str | Column, bin_minutes: int = BIN_MINUTES) -> DataFrame:
    """The distinct keys and time bins of ``points``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return points.select(*on, point_bin(ts, bin_minutes).alias(BIN)).distinct()


def _block_levels(bin_minutes: int) -> int:
    """Doublings of a bin until one block holds all times from year 1 to 9999."""
    return math.ceil(math.log2(10_000 * 366 * 1440 / bin_minutes)) + 1


def over_bins(intervals: DataFrame, bins: DataFrame, on: Sequence[str], start: str, end: str,
              bin_minutes: int = BIN_MINUTES) -> DataFrame:
    """Each interval once for every one of ``bins`` with its keys that it touches, as column ``__bin``.

    The bins that an interval spans are put together from a few aligned blocks of 1, 2, 4, 8... bins, at most two of
    each size. A bin lies in one block of each size and looks these up, so the join tests equality only, and a line with
    many intervals and many bins costs no more than its true matches.
    """
    levels = _block_levels(bin_minutes)
    spans = intervals.withColumn("__first", point_bin(F.col(start), bin_minutes)).withColumn(
        "__last", point_bin(F.col(end), bin_minutes)).where("__first <= __last")
    blocks = spans.withColumn("__block", F.explode(F.expr(f"""
        flatten(transform(sequence(0, {levels}), level -> transform(
            -- From both ends, a size is used where the next larger block would reach beyond the span.
            filter(array(
                struct(shiftright(__first + shiftleft(1L, level) - 1, level) AS at, 1 AS odd),
                struct(shiftright(__last + 1, level) - 1 AS at, 0 AS odd)),
                side -> side.at & 1 = side.odd
                    AND shiftright(__first + shiftleft(1L, level) - 1, level) < shiftright(__last + 1, level)),
            side -> struct(level, side.at))))"""))).drop("__first", "__last")
    enclosing = bins.select(*on, BIN, F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("__level"))
    enclosing = enclosing.select(*on, BIN, F.struct(
        F.col("__level").alias("level"), F.expr(f"shiftright({BIN}, __level)").alias("at")).alias("__block"))
    return blocks.join(enclosing, [*on, "__block"]).select(*intervals.columns, BIN)


def _prepare(points: DataFrame, intervals: DataFrame, on: Sequence[str], ts: str, start: str, end: str,
             bin_minutes: int | None, salt: int, point_key: Sequence[str] | None, bins: DataFrame | None):
    binned = bin_minutes is not None
    # Points that were brought together by their bin keep that column: Spark then knows that they need no shuffle.
    if not (BIN in points.columns and bin_minutes == BIN_MINUTES):
        points = points.withColumn(BIN, point_bin(F.col(ts), bin_minutes) if binned else F.lit(0).cast("long"))
    p = points
    if salt > 1:
        key_cols = [F.col(c) for c in (point_key or [ts, *on])]
        p = p.withColumn(SALT, F.pmod(F.xxhash64(*key_cols), F.lit(salt)).cast("int"))
    if binned:
        bins = occupied_bins(points, on, ts, bin_minutes) if bins is None else bins
        iv = over_bins(intervals, bins, on, start, end, bin_minutes)
    else:
        iv = intervals.withColumn(BIN, F.lit(0).cast("long"))
    if salt > 1:
        iv = iv.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    renamed = list(on) + [BIN] + ([SALT] if salt > 1 else [])
    iv = iv.select(*[F.col(c).alias(_IV + c) if c in renamed else F.col(c) for c in iv.columns])
    return p, iv, renamed


def _same_bin(renamed: Sequence[str]) -> Column:
    return reduce(and_, (F.col(c) == F.col(_IV + c) for c in renamed))


def interval_matches(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    ts: str,
    start: str,
    end: str,
    how: str = "left",
    bin_minutes: int | None = BIN_MINUTES,
    salt: int = 1,
    point_key: Sequence[str] | None = None,
    bins: DataFrame | None = None,
) -> DataFrame:
    """Pair each point with every interval on the same ``on`` keys whose closed ``[start, end]`` holds
    ``ts``. With ``how='left'`` a point without such an interval appears once with null interval columns.

    ``intervals`` must not share column names with ``points`` apart from the ``on`` keys. Intervals with
    a null bound never match. ``bin_minutes=None`` joins on the keys alone with the range test as a
    residual filter (the plain form, kept for comparison).

    ``points`` may hold their bins of :data:`BIN_MINUTES` as column :data:`BIN`, which the result leaves out.

    ``bins`` may name the occupied bins (see :func:`occupied_bins`, same ``bin_minutes``) where they are
    cheaper to find than from ``points``; bins without points do no harm.
    """
    p, iv, renamed = _prepare(points, intervals, on, ts, start, end, bin_minutes, salt, point_key, bins)
    joined = p.join(iv, _same_bin(renamed) & (F.col(start) <= F.col(ts)) & (F.col(ts) <= F.col(end)), how)
    return joined.drop(*[_IV + c for c in renamed], BIN, SALT)


def latest_containing(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    point_key: Sequence[str],
    ts: str,
    start: str,
    end: str,
    tie: str,
    bin_minutes: int = BIN_MINUTES,
    salt: int = 1,
    bins: DataFrame | None = None,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """For each point, the containing interval with the greatest ``start`` (ties to the greatest ``tie``),
    or null interval columns when none contains it. Containment is tested before ranking, so a later
    interval that has already ended never hides an earlier one still open.

    ``point_key`` spreads the points of a bin over its ``salt`` sub-buckets. The few intervals of a bin are joined to
    its points as one array, so points are neither repeated nor sorted again to rank their intervals.
    ``bins``: see :func:`interval_matches`.

    ``store`` may write the intervals by bin and read them back, as :func:`~shopfloor.sources.staging.staged` does. Spark
    then knows their size before it plans the join, and leaves the points where they are if it can broadcast them.
    """
    p, iv, renamed = _prepare(points, intervals, on, ts, start, end, bin_minutes, salt, point_key, bins)
    found = [c for c in intervals.columns if c not in on]
    # Structs compare field by field, nulls lowest: the greatest one starts latest, then has the greatest tie.
    ranked = list(dict.fromkeys([start, tie, *found]))
    held = iv.groupBy(*[_IV + c for c in renamed]).agg(F.collect_list(F.struct(*ranked)).alias(_HELD))
    held = held if store is None else store(held)
    containing = F.filter(_HELD, lambda i: (i[start] <= F.col(ts)) & (F.col(ts) <= i[end]))
    top = p.join(held, _same_bin(renamed), "left").withColumn(_HELD, F.array_max(containing))
    return top.select(*(c for c in points.columns if c != BIN), *[F.col(_HELD)[c].alias(c) for c in found])
