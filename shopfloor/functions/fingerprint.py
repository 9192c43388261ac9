"""Row fingerprints: a fixed-length hash of the fields that identify a reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions.time import utc_datetime_text


def row_fingerprint(*parts: Column | str, separator: str = "||") -> Column:
    """Lower-case hex SHA-256 of the parts joined by ``separator``.

    Null parts are skipped together with their separator, so ``(null, 'X')`` and ``('X', null)`` hash
    alike; see the collision report before using the fingerprint as a grain. Timestamp parts are written
    as UTC ``yyyy-MM-dd HH:mm:ss``.
    """
    cols = []
    for p in parts:
        c = F.col(p) if isinstance(p, str) else p
        cols.append(c)
    return F.sha2(F.concat_ws(separator, *cols), 256)


def reading_fingerprint(
    factory_id: str = "factory_id",
    line_id: str = "line_id",
    order_id: str = "order_id",
    product_id: str = "product_id",
    ts: str = "timestamp_ts",
) -> Column:
    """Fingerprint of a reading: plant, line, order, product and UTC time text."""
    return row_fingerprint(factory_id, line_id, order_id, product_id, utc_datetime_text(ts))
