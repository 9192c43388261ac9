"""Lookups, flags, counts and file formats on small made-up tables whose results are worked out by hand."""

import os
import tempfile

import pytest

from shopfloor import runs
from shopfloor.jobs import sql_job
from shopfloor.sources.export import CSV_WRITE_OPTIONS
from shopfloor.sql import statement
from tests import rows as R


@pytest.fixture(scope="module")
def plant(spark):
    """Three readings; B lies in a breakdown and in a planned stop that began later, C in the breakdown alone."""
    folder = tempfile.mkdtemp(prefix="shopfloor-plant-")
    tables = {
        "readings": R.readings(
            spark, R.reading("2026-03-02 07:00:00", order=None, product="X", vibration_mm_s=1.0),
            R.reading("2026-03-02 08:20:00", order="B", operator_id="OP-9", vibration_mm_s=2.0),
            R.reading("2026-03-03 08:40:00", order="C", operator_id=None, vibration_mm_s=9.0),
            R.reading("2026-03-02 07:00:00", order="X", product=None, vibration_mm_s=float("nan"))),
        "maintenance_events": R.events(
            spark, R.event("E1", "2026-03-02 08:00:00", "2026-03-03 09:00:00", reason="Unplanned Breakdown"),
            R.event("E2", "2026-03-02 08:10:00", "2026-03-02 08:30:00")),
        "operator_roster": R.roster(
            spark, {"operator_id": "OP-1", "name": " Ann ", "team": "Red", "hire_date": "2019-01-01"},
            {"operator_id": "OP-1", "name": "Ann Lee", "team": "Blue", "hire_date": "2021-01-01"}),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_operator_lookup_takes_the_latest_record(spark, plant):
    assert [(r.operator_id, r.operator_name, r.operator_team) for r in runs.operator_dimension(spark, plant).collect()] == [
        ("OP-1", "Ann Lee", "blue")]
    names = {(r.order_id, r.operator_name) for r in runs.operator_lookup(spark, plant).collect()}
    assert names == {(None, "Ann Lee"), ("X", "Ann Lee"), ("B", None), ("C", None)}


def test_output_by_operator_keeps_ids_that_the_roster_lacks(spark, plant):
    got = {r.operator_id: (r.operator_team, r.readings, r.produced) for r in runs.operator_productivity(spark, plant).collect()}
    assert got == {"OP-1": ("blue", 2, 18), "OP-9": (None, 1, 9)}


def test_flags_follow_the_event_that_began_last(spark, plant):
    got = {r.order_id: (r.in_maintenance_window, r.is_unplanned_breakdown)
           for r in runs.maintenance_window_flags(spark, plant).collect()}
    assert got == {None: (0, 0), "X": (0, 0), "B": (1, 0), "C": (1, 1)}


def test_sorted_fact_and_stage_counts(spark, plant):
    assert [r.order_id for r in runs.fact_sorted_by_order(spark, plant).collect()] == [None, "B", "C", "X"]
    assert tuple(runs.stage_row_counts(spark, plant).first()) == (4, 2, 1, 4)


def test_fingerprints_that_skip_nulls_collide(spark, plant):
    assert [r["keys"] for r in runs.fingerprint_collisions(spark, plant).collect()] == [2]


def test_estimates_are_exact_on_few_values(spark, plant):
    assert [r.orders_est for r in runs.approx_distinct_orders_per_line(spark, plant).collect()] == [3]
    assert [tuple(r)[2:] for r in runs.approx_vibration_quantiles(spark, plant).collect()] == [(2.0, 9.0, 9.0)]


def test_sql_job_prints_every_row(spark, plant, capsys):
    folder = tempfile.mkdtemp(prefix="shopfloor-sql-")
    events = spark.read.parquet(os.path.join(plant, "maintenance_events.parquet"))
    events.write.options(**CSV_WRITE_OPTIONS).csv(os.path.join(folder, "events"))
    with open(os.path.join(folder, "kpis.sql"), "w", encoding="utf-8") as f:
        f.write("%sql\n" + statement("maintenance_kpis") + ";\n")
    sql_job.main([os.path.join(folder, "events"), os.path.join(folder, "kpis.sql")])
    spark.sql(f"CREATE SCHEMA plant_ops LOCATION '{folder}/schema'")
    events.write.saveAsTable("plant_ops.maintenance_events")
    sql_job.main(["--table", "plant_ops.maintenance_events"])
    lines = capsys.readouterr().out.splitlines()
    assert lines[1] == "200.0\t60\t2\t1\t30.0" and lines[:2] == lines[2:]
