"""Structured Streaming versions of the fact build, KPI report, hourly telemetry, breakdown alerts and
event deduplication."""
