"""The effect of maintenance, against a plain loop over the cleaned sample tables."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from shopfloor import runs

KEY = ("factory_id", "line_id")


def test_effects_equal_a_plain_loop(spark, odd):
    readings, span = defaultdict(list), timedelta(hours=4)
    for r in runs.clean_readings(spark, odd).collect():
        readings[tuple(r[c] for c in KEY)].append(r)
    sides, events = defaultdict(lambda: ([], [])), defaultdict(int)
    for e in runs.clean_maintenance_events(spark, odd).collect():
        own = readings[tuple(e[c] for c in KEY)]
        before = [r for r in own if e.start_ts - span <= r.timestamp_ts < e.start_ts]
        after = [r for r in own if e.end_ts < r.timestamp_ts <= e.end_ts + span]
        if before and after:
            events[e.maintenance_type_norm] += 1
            sides[e.maintenance_type_norm][0].extend(before)
            sides[e.maintenance_type_norm][1].extend(after)

    def mean(rows, name):
        values = [r[name] for r in rows if r[name] is not None and not math.isnan(r[name])]
        return sum(values) / len(values) if values else None

    def scrap(rows):
        produced = sum(r.produced_qty for r in rows)
        return sum(r.scrap_qty for r in rows) / produced if produced else None

    got = {r.maintenance_type: tuple(r)[1:] for r in runs.maintenance_effect_report(spark, odd).collect()}
    assert got.keys() == events.keys() and len(got) > 1
    for kind, (before, after) in sides.items():
        assert got[kind] == pytest.approx((events[kind], mean(before, "oee"), mean(after, "oee"), mean(
            before, "vibration_mm_s"), mean(after, "vibration_mm_s"), scrap(before), scrap(after)))
