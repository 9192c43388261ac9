"""The index of time blocks finds the pairs that comparing every interval with every point finds."""

import datetime as dt
import random

from shopfloor.operators.intervals import interval_matches, occupied_bins, over_bins

POINTS, SPANS = "line string, ts timestamp, p int", "line string, s timestamp, e timestamp, i int"


def _pick(pick):
    return dt.datetime(2026, 1, 1, tzinfo=dt.UTC) + dt.timedelta(minutes=pick.choice((1, 60, 1440)) * pick.randrange(90))


def test_blocks_equal_the_plain_join(spark):
    pick = random.Random(3)
    points = [(pick.choice("ab"), _pick(pick), i) for i in range(300)] + [("a", None, -1), (None, _pick(pick), -2)]
    far = dt.datetime(9999, 12, 31, 23, 59, tzinfo=dt.UTC)
    spans = [(pick.choice("ab"), *sorted((_pick(pick), _pick(pick))), i) for i in range(80)]
    spans += [("a", spans[0][1], far, 100), ("b", dt.datetime(1, 1, 2, tzinfo=dt.UTC), far, 101),
              ("a", far, spans[0][1], 102), ("a", None, far, 103), ("b", spans[0][1], None, 104)]
    p, s = spark.createDataFrame(points, POINTS), spark.createDataFrame(spans, SPANS)
    want = sorted((x[2], y[3]) for x in points for y in spans
                  if x[0] == y[0] and x[1] and y[1] and y[2] and y[1] <= x[1] <= y[2])
    for minutes in (1, 60, 1440):
        got = interval_matches(p, s, ["line"], "ts", "s", "e", how="inner", bin_minutes=minutes)
        assert sorted((r.p, r.i) for r in got.collect()) == want


def test_no_join_tests_a_range_on_the_line_alone(spark):
    p, s = spark.createDataFrame([], POINTS), spark.createDataFrame([], SPANS)
    plan = over_bins(s, occupied_bins(p, ["line"], "ts"), ["line"], "s", "e")._jdf.queryExecution().optimizedPlan()
    joins = [line for line in plan.toString().splitlines() if "Join " in line]
    assert len(joins) == 1 and "__block" in joins[0] and "<=" not in joins[0]
