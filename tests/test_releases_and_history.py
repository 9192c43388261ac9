"""Releases, stored periods, roster history and differences on small made-up rows."""

import datetime as dt
import os
import random
import tempfile

import pytest

from shopfloor.jobs import history_job, period_kpi_job
from shopfloor.plans.cleaning import clean_maintenance_events, clean_readings
from shopfloor.plans.fact import build_fact_table_as_of
from shopfloor.plans.maintenance import maintenance_kpi_report
from shopfloor.schemas import FACT_DDL
from shopfloor.sources.export import read_fact_partitioned, write_fact_partitioned
from tests import rows as R


def _folder(name):
    return os.path.join(tempfile.mkdtemp(prefix="shopfloor-"), name)


def _fact(spark, *rows):
    names = [part.strip().split(" ")[0] for part in FACT_DDL.split(",")]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], FACT_DDL)


def _row(hour=8, day=2, plant="F1", order="A", **values):
    return {"timestamp": dt.datetime(2026, 3, day, hour, tzinfo=dt.UTC), "factory_id": plant, "line_id": "L1",
            "order_id": order, "product_id": "P", **values}


def test_partitions_keep_empty_and_missing_plants(spark):
    path = _folder("fact")
    write_fact_partitioned(_fact(spark, _row(plant=""), _row(plant=None), _row(), _row(day=3)), path)
    write_fact_partitioned(_fact(spark, _row(order="B")), path)
    got = {(r.factory_id, r.fact_date.day, r.order_id) for r in read_fact_partitioned(spark, path).collect()}
    assert got == {("", 2, "A"), (None, 2, "A"), ("F1", 2, "B"), ("F1", 3, "A")}


def test_periods_equal_the_report_over_their_rows(spark):
    pick, rows = random.Random(4), []
    for i in range(600):
        day = dt.date(2026, 1, 1) + dt.timedelta(days=pick.randrange(40))
        rows.append(R.event(f"E{i}", f"{day} 0{pick.randrange(10)}:00:00" if pick.random() < 0.95 else "soon", None,
                            reason=pick.choice(("Unplanned Breakdown", "unplanned breakdown", None)),
                            downtime_min=pick.choice((None, -1, 0, 15, pick.randrange(500))),
                            cost_eur=pick.choice((None, 10.5, 99.0)), technician_id=f"T{pick.randrange(90)}"))
    store = _folder("daily")
    events = R.events(spark, *rows)
    early = dt.date(2026, 1, 20)
    period_kpi_job.store_daily_results(spark, store, events.where(f"start_time < '{early}'"))
    late = [early + dt.timedelta(days=i) for i in range(30)]
    period_kpi_job.store_daily_results(spark, store, events, late)
    day = dt.date(2026, 1, 1)
    periods = [(day, day), (day, dt.date(9999, 12, 31)), (dt.date(2026, 1, 9), dt.date(2026, 1, 30)),
               (dt.date(2020, 1, 1), dt.date(2020, 1, 5))]
    answers = period_kpi_job.answer(spark, store, spark.createDataFrame(periods, "first_day date, last_day date"))
    assert answers.count() == 4
    for r in answers.collect():
        inside = events.where("start_time <> 'soon'").where(
            f"cast(start_time as date) between '{r.first_day}' and '{r.last_day}'")
        want = maintenance_kpi_report(inside).first()
        assert [r[name] for name in want.asDict()] == pytest.approx(list(want), nan_ok=True)
        kept = inside.where("downtime_min >= 0 and cost_eur >= 0").collect()
        assert r.technicians == pytest.approx(len({e.technician_id for e in kept}), rel=0.05)
        times = sorted(e.downtime_min for e in kept)
        if times:
            assert sum(t <= r.median_downtime_min for t in times) >= 0.45 * len(times) <= sum(
                t >= r.median_downtime_min for t in times)


def test_readings_keep_the_operator_of_their_time(spark):
    store = _folder("history")

    def at(hour):
        return dt.datetime(2026, 3, 2, hour, tzinfo=dt.UTC)

    def roster(team, *more):
        return R.roster(spark, {"operator_id": "OP-1", "name": "Ann", "team": team},
                        {"operator_id": "OP-2", "name": "Bo", "team": None}, *more)

    assert history_job.load_export(spark, store, roster("Red"), at(6))
    assert not history_job.load_export(spark, store, roster("Red"), at(7))  # nothing new
    assert history_job.load_export(spark, store, roster("Blue", {"operator_id": "OP-3", "name": "Cy"}), at(12))
    assert not history_job.load_export(spark, store, roster("Blue", {"operator_id": "OP-3", "name": "Cy"}), at(12))
    assert history_job.load_export(spark, store, roster("Red"), at(18))
    assert not history_job.load_export(spark, store, roster("Red"), at(6))  # long known
    with pytest.raises(ValueError):
        history_job.load_export(spark, store, roster("Green"), at(13))
    history = history_job.read_history(spark, store)
    assert history.groupBy("operator_id").count().orderBy("operator_id").collect() == [("OP-1", 3), ("OP-2", 1), ("OP-3", 1)]
    hours = {"04": ("red", None), "11": ("red", None), "12": ("blue", "Cy"), "17": ("blue", "Cy"), "18": ("red", None)}
    readings = R.readings(spark, *(R.reading(f"2026-03-02 {hour}:00:00", operator_id=who, order=who)
                                   for hour in hours for who in ("OP-1", "OP-2", "OP-3", None)))
    fact = build_fact_table_as_of(clean_readings(readings), clean_maintenance_events(R.events(spark)), history).collect()
    assert len(fact) == 20
    for r in fact:
        team, name = hours[f"{r.timestamp:%H}"]
        assert {"OP-1": r.operator_team == team, "OP-2": r.operator_name == "Bo", "OP-3": r.operator_name == name,
                None: r.operator_name is None}[r.operator_id]
