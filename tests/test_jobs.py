"""The scorecard, the shareable fact table and statements over catalog tables, on small made-up rows."""

import datetime
import hashlib
import hmac
import os
import tempfile

from shopfloor.jobs import scorecard_job, share_job, sql_job
from shopfloor.plans.cleaning import clean_maintenance_events, clean_operator_roster, clean_readings
from shopfloor.plans.fact import build_fact_table
from shopfloor.plans.scorecard import LINE_SCORECARD_SQL
from shopfloor.sources.tables import raw_events, raw_readings
from tests import rows as R
from tests.compare import assert_same


def test_scorecard_matches_duckdb(spark, odd):
    store = tempfile.mkdtemp(prefix="shopfloor-scorecard-")
    scorecard_job.build_scorecard(spark, store, raw_readings(spark, odd), raw_events(spark, odd))
    assert_same(scorecard_job.read_scorecard(spark, store), LINE_SCORECARD_SQL, odd)


def test_refresh_replaces_the_chosen_days_only(spark):
    store = tempfile.mkdtemp(prefix="shopfloor-scorecard-")
    old = R.readings(spark, R.reading("2026-03-02 08:00:00"), R.reading("2026-03-03 08:00:00"))
    new = R.readings(spark, R.reading("2026-03-02 08:00:00", produced_qty=50), R.reading("2026-03-03 08:00:00", produced_qty=70))
    before = R.events(spark, R.event("E1", "2026-03-04 08:00:00", "2026-03-04 09:00:00", cost_eur=float("nan")))
    after = R.events(spark, R.event("E1", "2026-03-05 08:00:00", "2026-03-05 09:00:00"))
    scorecard_job.build_scorecard(spark, store, old, before)
    scorecard_job.refresh_scorecard(spark, store, new, after, [datetime.date(2026, 3, 3), datetime.date(2026, 3, 4)])
    rows = {r.day.day: (r.readings, r.produced, r.events) for r in scorecard_job.read_scorecard(spark, store).collect()}
    assert rows == {2: (1, 9, 0), 3: (1, 70, 0)}  # the event has left the 4th; the 5th was not asked for


def test_shared_fact_hides_people(spark):
    fact = build_fact_table(
        clean_readings(R.readings(spark, *(R.reading("2026-03-02 08:00:00", order=str(i), operator_id=name)
                                           for i, name in enumerate(("OP-1", "op-1", "OP-1", None, ""))))),
        clean_maintenance_events(R.events(spark)),
        clean_operator_roster(R.roster(spark, {"operator_id": "OP-1", "name": "Ann", "team": "Blue"})))
    path = os.path.join(tempfile.mkdtemp(prefix="shopfloor-shared-"), "fact")
    share_job.export_pseudonymised_fact(fact, path, "made-up secret")
    shared = spark.read.parquet(path)
    assert set(fact.columns) - set(shared.columns) == {"operator_id", *share_job.PERSONAL}
    keys = {r.order_id: r.operator_key for r in shared.collect()}
    assert keys["0"] == keys["2"] == hmac.new(b"made-up secret", b"OP-1", hashlib.sha256).hexdigest()
    assert keys["3"] is None and len({keys["0"], keys["1"], keys["4"]}) == 3
    content = b"".join(open(os.path.join(path, name), "rb").read() for name in os.listdir(path))
    assert b"OP-1" not in content and b"Ann" not in content and b"made-up" not in content
    assert "made-up" not in share_job.pseudonymised_fact(fact, "made-up secret")._jdf.queryExecution().toString()


def test_statement_over_a_catalog_table(spark, capsys):
    folder = tempfile.mkdtemp(prefix="shopfloor-catalog-")
    spark.sql(f"CREATE SCHEMA analytics_test LOCATION '{folder}'")
    R.events(spark, R.event("E1", "a", "b"), R.event("E2", "a", "b" * 50)).write.saveAsTable("analytics_test.log")
    path = os.path.join(folder, "statement.sql")
    with open(path, "w", encoding="utf-8") as f:
        f.write("%sql\nSELECT event_id, end_time FROM log ORDER BY event_id;\n")
    sql_job.main(["--table", "analytics_test.log", path])
    assert capsys.readouterr().out.splitlines() == ["event_id\tend_time", "E1\tb", "E2\t" + "b" * 50]
    spark.sql("DROP SCHEMA analytics_test CASCADE")
