"""A fact table to share with analysts: no names, pay or personal scores, and operators only under a pseudonym."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSONAL = ("operator_name", "operator_hourly_rate_eur", "operator_reliability_score")


def pseudonym(ids: Column, secret: str) -> Column:
    """A keyed hash (HMAC-SHA256, hex) of each id; null stays null.

    Equal ids get equal keys under the same secret. Without the secret, hashing every possible id leads nowhere.
    A built-in expression would show the secret in query plans and event logs, so a function carries it instead.
    """
    if not secret:
        raise ValueError("a secret is needed, or anyone could compute the pseudonyms")
    key = secret.encode()

    @F.pandas_udf("string")
    def operator_key(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            known = {i: hmac.new(key, i.encode(), hashlib.sha256).hexdigest() for i in batch.dropna().unique()}
            yield batch.map(known).astype(object).where(batch.notna(), None)

    return operator_key(ids)


def pseudonymised_fact(fact: DataFrame, secret: str) -> DataFrame:
    """``fact`` without personal columns, and with ``operator_key`` in the place of ``operator_id``."""
    return fact.select(*(pseudonym(F.col(name), secret).alias("operator_key") if name == "operator_id" else name
                         for name in fact.columns if name not in PERSONAL))


def export_pseudonymised_fact(fact: DataFrame, path: str, secret: str) -> None:
    """Write the shareable fact table as Parquet to ``path``, replacing earlier content."""
    pseudonymised_fact(fact, secret).write.mode("overwrite").parquet(path)
