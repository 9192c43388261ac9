"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over character trigrams predicts whether
a text belongs to the languages that have the bit set. The codeword that loses least against all predictions
names the language, so a few wrong bits do no harm, and two codewords that lose alike flag an ambiguous text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3
FEATURES = 1 << 15
MARGIN = 0.1
UNKNOWN = "und"
#: Up to this many languages every possible bit is used.
EXHAUSTIVE = 8
PIECE = 1 << 20

_NO_LETTERS = re.compile(r"[\W\d_]+")


def grams(text: str) -> Iterator[np.ndarray]:
    """Hashed trigrams of the lower-case letters, each run of other characters being one space."""
    plain = f" {_NO_LETTERS.sub(' ', text.lower()).strip()} "
    for start in range(0, len(plain) - GRAM + 1, PIECE):
        part = plain[start:start + PIECE + GRAM - 1]
        code = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        mixed = (code[:-2] * 0x9E3779B1 + code[1:-1]) * 0x85EBCA77 + code[2:]
        yield ((mixed * 0xC2B2AE3D) >> np.uint64(16)) % FEATURES


def gram_counts(text: str | None) -> np.ndarray:
    total = np.zeros(FEATURES, np.int64)
    for part in grams(text or ""):
        total += np.bincount(part.astype(np.int64), minlength=FEATURES)
    return total


def codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1. Few languages get every way to part them in two; more get distinct random ones,
    15 for each doubling of their number, which keeps codewords about half of the bits apart."""
    if n <= EXHAUSTIVE:
        bits = [[1 if i == 0 or word >> (i - 1) & 1 else -1 for i in range(n)] for word in range((1 << max(n - 1, 0)) - 1)]
    else:
        random, bits = np.random.default_rng(n), []
        while len(bits) < 15 * (n - 1).bit_length():
            half = np.ones(n, int)
            half[random.permutation(n)[:n // 2]] = -1
            half = list(map(int, half * half[0]))
            if half not in bits:
                bits.append(half)
    return np.array(bits, float).reshape(len(bits), n).T


class LanguageModel:
    """One linear classifier per bit, from the trigram counts of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """``counts``: a row per language. Every language weighs the same, however much text it has."""
        self.languages = languages
        self.code = codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        weights, middle, reach = [], [], []
        for bit in self.code.T:
            yes, no = share[bit > 0].mean(0), share[bit < 0].mean(0)
            weight = np.log(yes / no)
            # The mean score of each side: a text halfway between them has margin 0, a typical one +1 or -1.
            ends = share @ weight
            high, low = ends[bit > 0].min(), ends[bit < 0].max()
            weights.append(weight)
            middle.append((high + low) / 2)
            reach.append(max((high - low) / 2, 1e-6))
        self.weights = np.array(weights, np.float32).T.copy() if weights else np.zeros((FEATURES, 0), np.float32)
        self.middle, self.reach = np.array(middle), np.array(reach)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the runner-up comes close."""
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        total, n = np.zeros(len(self.middle)), 0
        for part in grams(text):
            total += self.weights.take(part.astype(np.int64), axis=0).sum(0, dtype=float)
            n += len(part)
        margins = (total / n - self.middle) / self.reach
        # A confident classifier weighs more: the loss of a bit is exponential in its margin.
        loss = np.exp(-np.clip(self.code * margins, -8, 8)).mean(1)
        chance = np.exp(-2 * (loss - loss.min()))
        chance /= chance.sum()
        best = int(loss.argmin())
        second = np.partition(chance, -2)[-2]
        return self.languages[best], float(chance[best]), bool(chance[best] - second < MARGIN)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row with a language and a text; the counts are added up by Spark.

    Only one array of counts per language reaches the driver. Rows without language or text teach nothing.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.lang, batch.text, strict=True):
                total[lang] = total.get(lang, 0) + gram_counts(text)
        for lang, counts in total.items():
            at = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "gram": at, "n": counts[at]})

    summed = labelled.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    rows = summed.groupBy("lang").agg(F.collect_list(F.struct("gram", "n")).alias("counts")).orderBy("lang").collect()
    table = np.zeros((len(rows), FEATURES))
    for i, row in enumerate(rows):
        for gram, n in row.counts:
            table[i, gram] = n
    return LanguageModel([row.lang for row in rows], table)


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` and ``ambiguous``; ``und`` for null and for texts without a letter."""

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(text) for text in texts], columns=["lang", "score", "ambiguous"])

    return predicted(text)
