"""Time parsing and time bucketing that do not depend on the session time zone.

Source systems export times as text. Only ISO forms are accepted: ``yyyy-MM-dd``, optionally followed by
``HH:mm:ss`` (with a space or ``T`` between, and optional fractional seconds), with white space around it.
Where a date is wanted, month and day may have one digit (``2026-4-1``).
Anything else, and any out-of-range field (month 13, 30 February, hour 24), parses to null instead of
failing the job, which matters because ANSI mode makes Spark's plain ``to_timestamp`` throw.

Text is read as UTC. Bucketing (day, hour) is done on epoch microseconds, so results are the same
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally followed by a time of day (space or 'T' between, optional fraction); checked
# after surrounding white space is removed.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$"
#: The same where only the date is wanted; groups: date, time of day.
ISO_DATE_PATTERN = r"^(\d{4}-\d{1,2}-\d{1,2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?))?$"
WHITE_SPACE = " \t\n\r\f\u000b"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(c: Column | str) -> Column:
    """ISO text to a timestamp read as UTC; malformed, empty or out-of-range text gives null.

    One regular-expression test validates the shape; Spark's own cast then checks the field ranges.
    A bare date reads as midnight.
    """
    text = F.trim(_col(c), F.lit(WHITE_SPACE))
    iso = F.when(text.rlike(ISO_TIME_PATTERN), text)
    full = F.when(F.length(iso) == 10, F.concat(iso, F.lit(" 00:00:00"))).otherwise(iso)
    return F.concat(full, F.lit("Z")).try_cast("timestamp")


def parse_iso_date(c: Column | str) -> Column:
    """ISO text to a date, else null. Month and day may have one digit; a time of day must be a real one."""
    text = F.trim(_col(c), F.lit(WHITE_SPACE))
    clock = F.concat(F.lit("2000-01-01 "), F.regexp_extract(text, ISO_DATE_PATTERN, 2), F.lit("Z"))
    clock_ok = ~text.contains(":") | clock.try_cast("timestamp").isNotNull()
    return F.when(clock_ok, F.regexp_extract(text, ISO_DATE_PATTERN, 1).try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Exact minutes from ``start`` to ``end`` as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_MINUTE))


def utc_datetime_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp in UTC (fractions dropped)."""
    micros = F.unix_micros(_col(ts))
    secs = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / 1_000_000).cast("long")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        utc_date(ts).cast("string"),
        F.lit(" "),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(secs, F.lit(60))),
    )
