"""Cleaner behaviour on small made-up rows: dirty times, labels, defaults, rejections, ties."""

import datetime as dt

from shopfloor.functions.time import parse_iso_date, parse_utc_timestamp
from shopfloor.plans.cleaning import READINGS_RULES, clean_maintenance_events, clean_operator_roster, clean_readings, quarantine
from tests import rows as R


def test_time_parsing_accepts_iso_forms_only(spark):
    texts = ["2026-03-02 10:00:00", " 2026-03-02 10:00:00 ", "2026-03-02T10:00:00", "2026-03-02",
             "2026-03-02 10:00:00.250", "2026-02-30 10:00:00", "2026-03-02 24:00:00", "12/03/2026 07:15",
             "not recorded", "", "2026-03-1x 10:00:00", "2026", "2026-4-1", "2026-4-31", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.ts, r.d) for r in df.select(parse_utc_timestamp("t").alias("ts"), parse_iso_date("t").alias("d")).collect()]
    ten = dt.datetime(2026, 3, 2, 10, 0)
    assert [g[0] for g in got] == [ten, ten, ten, dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2, 10, 0, 0, 250000),
                                   *[None] * 10]
    # A date may have a month and day of one digit; a time may not.
    assert [g[1] for g in got] == [dt.date(2026, 3, 2)] * 5 + [None] * 7 + [dt.date(2026, 4, 1), None, None]


def test_reading_rules(spark):
    padded = R.reading("2026-03-02 08:00:00", shift="  Shift-1 ", machine_state="RUNNING", planned_qty=None,
                       scrap_qty=None, defects_count=None, energy_kwh=None, maintenance_due_date="2026-03-09")
    raw = R.readings(
        spark,
        padded,
        dict(padded),                                                      # exact repeat
        R.reading("2026-03-02 08:01:00", produced_qty=-1),                 # negative quantity
        R.reading("2026-03-02 08:02:00", factory_id=None),                 # no plant
        R.reading("not recorded"),                                         # malformed time
        R.reading("2026-03-02 08:03:00", maintenance_due_date="n/a"),      # malformed due date: kept
        R.reading("2026-03-02 08:04:00", workorder_status="   "),          # blank label stays empty text
        R.reading("2026-03-02 08:05:00", energy_kwh=-2.0, operator_id="OP-UNKNOWN"),  # kept
    )
    out = {r.timestamp_ts.minute: r for r in clean_readings(raw).collect()}
    assert sorted(out) == [0, 3, 4, 5]
    first = out[0]
    assert (first.planned_qty, first.scrap_qty, first.defects_count, first.energy_kwh) == (0, 0, 0, 0.0)
    assert first.shift_norm == "shift-1" and first.machine_state_norm == "running"
    assert first.maintenance_due_date_dt == dt.date(2026, 3, 9)
    assert out[3].maintenance_due_date_dt is None
    assert out[4].workorder_status_norm == ""
    assert out[5].energy_kwh == -2.0


def test_repeated_key_keeps_greatest_row(spark):
    raw = R.readings(spark, R.reading("2026-03-02 08:00:00", produced_qty=5),
                     R.reading("2026-03-02T08:00:00", produced_qty=7),
                     R.reading("2026-03-02 08:00:00", produced_qty=9))
    kept = clean_readings(raw).collect()
    # Raw text "2026-03-02T08:00:00" sorts above "2026-03-02 08:00:00", so it wins before produced_qty.
    assert len(kept) == 1 and kept[0].produced_qty == 7


def test_null_keys_compare_equal(spark):
    raw = R.readings(spark, R.reading("2026-03-02 08:00:00", order=None, produced_qty=1),
                     R.reading("2026-03-02 08:00:00", order=None, produced_qty=2))
    assert [r.produced_qty for r in clean_readings(raw).collect()] == [2]


def test_event_rules(spark):
    raw = R.events(
        spark,
        R.event("E1", "2026-03-02 08:00:00", "2026-03-02 09:00:00", cost_eur=None),
        R.event("E2", "2026-03-02 09:00:00", "2026-03-02 08:00:00"),            # ends before it starts
        R.event("E3", "2026-03-02 08:00:00", "2026-03-02 08:00:00"),            # zero length: kept
        R.event("E4", "tbd", "2026-03-02 08:00:00"),
        R.event(None, "2026-03-02 08:00:00", "2026-03-02 09:00:00"),
        R.event("E5", "2026-03-02 08:00:00", "2026-03-02 09:00:00", downtime_min=-5),
        R.event("E6", "2026-03-02 08:00:00", "2026-03-02 09:00:00", outcome="Deferred"),
        R.event("E6", "2026-03-02 08:00:00", "2026-03-02 10:00:00", outcome="Restored"),  # later end wins
    )
    out = {r.event_id: r for r in clean_maintenance_events(raw).collect()}
    assert sorted(out) == ["E1", "E3", "E6"]
    assert out["E1"].cost_eur == 0.0
    assert out["E6"].end_ts == dt.datetime(2026, 3, 2, 10, 0)


def test_roster_keeps_latest_dated_operator(spark):
    raw = R.roster(spark,
                   {"operator_id": "OP-1", "name": " Zoë Ørsted ", "team": " Onyx", "hire_date": None},
                   {"operator_id": "OP-1", "name": "Ann", "team": "Amber", "hire_date": "2020-01-01"},
                   {"operator_id": None, "name": "Nobody"})
    out = clean_operator_roster(raw).collect()
    assert len(out) == 1 and out[0].name_norm == "Ann" and out[0].team_norm == "amber"
    assert out[0].hourly_rate_eur == 0.0 and out[0].reliability_score == 0.0


def test_quarantine_balances_input(spark):
    raw_r = R.readings(spark, R.reading("2026-03-02 08:00:00"), R.reading("2026-03-02 08:00:00"),
                       R.reading("bad"), R.reading("2026-03-02 08:01:00", line_id=None))
    raw_e = R.events(spark, R.event("E1", "2026-03-02 08:00:00", "2026-03-02 09:00:00"))
    raw_o = R.roster(spark, {"operator_id": None})
    q = quarantine(raw_r, raw_e, raw_o).collect()
    reasons = sorted((r.source, r.reject_reason) for r in q)
    assert reasons == [("operator_roster", "null_operator_id"), ("readings", "bad_timestamp"),
                       ("readings", "duplicate_key"), ("readings", "null_line_id")]
    assert clean_readings(raw_r).count() + sum(1 for r in q if r.source == "readings") == raw_r.count()


def test_quarantined_records_are_the_raw_rows(spark, monkeypatch):
    """Nulls stay null in the record, and a row repeated often loses all copies but one."""
    import json
    from collections import Counter

    from shopfloor.operators import rules
    monkeypatch.setattr(rules, "PART", 7)
    rows = [R.reading("2026-03-02 08:00:00", planned_qty=None, energy_kwh=None)] * 40
    rows += [R.reading("2026-03-02 08:00:00", produced_qty=1, scrap_qty=None), R.reading("never", planned_qty=None)]
    raw = R.readings(spark, *rows)
    kept = clean_readings(raw).collect()
    got = [json.loads(r.record) for r in rules.rejected_rows(raw, READINGS_RULES).collect()]
    plain = Counter(json.dumps(r.asDict()) for r in raw.collect())
    lost = plain - Counter(map(json.dumps, got))
    assert len(kept) == 1 and len(got) == 41 and sum(lost.values()) == 1
    winner = json.loads(next(iter(lost)))
    assert winner["scrap_qty"] is None and winner["produced_qty"] == kept[0].produced_qty == 1
