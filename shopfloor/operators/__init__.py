"""Reusable DataFrame operators: rule-based cleaning, deterministic deduplication, interval joins."""
