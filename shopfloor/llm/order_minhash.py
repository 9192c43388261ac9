"""Document fingerprints that notice moved text: order MinHash.

A plain MinHash compares sets, so it cannot tell a text from its shuffled paragraphs. Here each part of the
fingerprint stands for the smallest two of many k-mers *in the order in which the text has them*. A k-mer is numbered
by its occurrence, so repeated passages count too. The share of equal parts falls with the edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters in a k-mer: a power of two.
K = 8
#: Parts of a fingerprint: a power of two.
PARTS = 64

#: Odd multipliers that spread their input over all 64 bits.
_SPREAD, _STEP, _PAIR = 0x9E3779B97F4A7C15, np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0x00000000FFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_SPREAD)
    return x ^ (x >> np.uint64(29))


def _sorted_with_places(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The upper halves of ``hashes``, ascending, and the place of each; equal ones in the order of their places."""
    both = np.sort((hashes & _HIGH) | places)
    return both & _HIGH, both & _LOW


def signature(text: str, k: int = K, parts: int = PARTS) -> np.ndarray:
    """``parts`` numbers from 1 to 65535, or 0 where the text has no k-mer for a part.

    The upper bits of a k-mer's hash choose the part that it competes for; the rest rank it there. Texts shorter than
    ``k`` have shorter k-mers.
    """
    kmers = (np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint64(1)) * _PAIR
    width, factor = 1, _SPREAD
    while width < k and len(kmers) > width:  # a polynomial over the characters, its length doubled in every step
        kmers = kmers[:-width] * np.uint64(factor) + kmers[width:]
        width, factor = 2 * width, factor * factor % 2**64
    index = np.arange(len(kmers), dtype=np.uint64)
    kmers, places = _sorted_with_places(kmers, index)
    starts = np.append(True, kmers[1:] != kmers[:-1])[:len(kmers)]
    occurrence = index - np.maximum.accumulate(np.where(starts, index, np.uint64(0)))
    ranks, places = _sorted_with_places(_mixed(kmers + occurrence * _STEP), places)
    ends = np.searchsorted(ranks, np.arange(parts, dtype=np.uint64) * np.uint64(2**64 // parts))
    count = np.diff(np.append(ends, len(ranks)))
    ranks, places = np.append(ranks, np.zeros(2, np.uint64)), np.append(places, np.zeros(2, np.uint64))
    first, second = ranks[ends], np.where(count > 1, ranks[ends + 1], np.uint64(0))
    swapped = (count > 1) & (places[ends + 1] < places[ends])
    first, second = np.where(swapped, second, first), np.where(swapped, first, second)
    pairs = _mixed(_mixed(first) * _PAIR + second) % np.uint64(65535) + np.uint64(1)
    return np.where(count > 0, pairs, np.uint64(0)).astype(">u2")


def alike(left: np.ndarray, right: np.ndarray) -> float:
    """Share of equal parts of two signatures, of those that either text fills. Two empty texts are alike."""
    used = np.count_nonzero(left | right)
    return np.count_nonzero((left == right) & (left > 0)) / used if used else 1.0


def fingerprint(text: Column) -> Column:
    """The signature of a whole text in bytes, two for each part. Null counts as empty; equal texts agree."""

    @F.pandas_udf("binary")
    def printed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: signature(text).tobytes())

    return printed(F.coalesce(text, F.lit("")))


def likeness(left: Column, right: Column) -> Column:
    """What :func:`alike` gives for two fingerprints, 0 to 1; null if one is null."""

    @F.pandas_udf("double")
    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if a is None or b is None else alike(np.frombuffer(a, ">u2"), np.frombuffer(b, ">u2"))
                          for a, b in zip(left, right, strict=True)], dtype="float64")

    return compared(left, right)
