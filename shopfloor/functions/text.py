"""Label normalisation.

Spark's ``trim`` removes only the ASCII space character, so tabs and no-break spaces survive it. That is
the intended behaviour: a label padded with a tab is a different spelling, visible in the label profile.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip ASCII spaces from both ends, keeping case; null stays null, empty stays empty."""
    return F.trim(_col(c))


def normalize_label(c: Column | str) -> Column:
    """Trim ASCII spaces, then lower-case, so ``'  Running '`` and ``'RUNNING'`` group together."""
    return F.lower(F.trim(_col(c)))
