"""Builders for small made-up source rows (every column defaults to null)."""

from shopfloor.schemas import EVENTS_COLUMNS, EVENTS_DDL, READINGS_COLUMNS, READINGS_DDL, ROSTER_COLUMNS, ROSTER_DDL


def _df(spark, columns, ddl, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ddl)


def readings(spark, *rows):
    return _df(spark, READINGS_COLUMNS, READINGS_DDL, rows)


def events(spark, *rows):
    return _df(spark, EVENTS_COLUMNS, EVENTS_DDL, rows)


def roster(spark, *rows):
    return _df(spark, ROSTER_COLUMNS, ROSTER_DDL, rows)


def reading(ts, order="WO-1", product="P-1", **kw):
    base = {"timestamp": ts, "factory_id": "F1", "line_id": "L1", "order_id": order, "product_id": product,
            "planned_qty": 10, "produced_qty": 9, "scrap_qty": 0, "defects_count": 0, "energy_kwh": 1.0,
            "operator_id": "OP-1"}
    base.update(kw)
    return base


def event(event_id, start, end, reason="Planned Maintenance", **kw):
    base = {"event_id": event_id, "factory_id": "F1", "line_id": "L1", "reason": reason, "start_time": start,
            "end_time": end, "downtime_min": 30, "cost_eur": 100.0, "maintenance_type": "Preventive",
            "outcome": "Restored"}
    base.update(kw)
    return base
