"""Column expressions: time parsing, label normalisation, fingerprints."""

from shopfloor.functions.text import normalize_label, trim_spaces
from shopfloor.functions.time import (
    hour_start,
    minutes_between,
    parse_iso_date,
    parse_utc_timestamp,
    utc_date,
    utc_datetime_text,
)
from shopfloor.functions.fingerprint import row_fingerprint

__all__ = [
    "hour_start",
    "minutes_between",
    "normalize_label",
    "parse_iso_date",
    "parse_utc_timestamp",
    "row_fingerprint",
    "trim_spaces",
    "utc_date",
    "utc_datetime_text",
]
