"""Batch entry points: the fact job, the SQL-file KPI job, catalog KPIs and incremental updates."""
