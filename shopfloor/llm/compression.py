"""Quality rules that judge a text by how far zstandard compresses it.

Ordinary prose of a given length compresses within a narrow band. Boilerplate, padded tables and symbol noise
compress too well; keys, encoded files and random characters hardly compress. The ratio rises with length, so
the limits do too. They hold for the whole document and for each chunk of it.

UTF-8 spends two or three bytes on a letter of most scripts, and the repeated lead bytes compress well. So letters
of every alphabet are measured as one byte each, and the same limits hold for all of them.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a text (see ``letter_bytes``), and the lowest and highest ratio (bytes before / after, zstandard level 3) of ordinary
#: prose of that length. Between two lengths the limits follow the logarithm of the length.
BANDS = ((128, 0.90, 1.90), (256, 1.10, 1.90), (512, 1.25, 1.92), (1024, 1.40, 2.06), (2048, 1.55, 2.23),
         (4096, 1.60, 2.32), (8192, 1.65, 2.43), (16384, 1.70, 2.53), (32768, 1.75, 2.65), (131072, 1.80, 2.95),
         (1048576, 1.80, 3.40))
CHUNK_BYTES = 4096
MAX_ODD_CHUNKS = 0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"

#: Greek to extended Greek: the alphabets beyond Latin, each in blocks of 128, and Latin letters with two accents.
#: Surrogates from U+DC80 on stand for single bytes.
_LETTERS = {code: 0xDC80 | code & 0x7F for code in range(0x370, 0x2000)}
_HANGUL = re.compile("[\uac00-\ud7a3]+")
#: Thai to Khmer, kana and Chinese characters: scripts without spaces between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
#: Such characters in a word, about.
CHARS_A_WORD = 2
_BEYOND_LATIN = re.compile("[\u0370-\u1fff\uac00-\ud7a3]")

METRICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_unspaced long, ratio double, n_chunks long, n_odd_chunks long, in_band boolean")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered[i:i + 3] = b"\1\1\1"
    return sum(covered)


def letter_bytes(text: str) -> bytes:
    """The text in UTF-8, but with one byte for each letter of an alphabet beyond Latin; Korean syllables are spelt out."""
    if text.isascii() or not _BEYOND_LATIN.search(text):
        return text.encode()
    spelt = _HANGUL.sub(lambda m: unicodedata.normalize("NFD", m[0]), text)
    return spelt.translate(_LETTERS).encode("utf-8", "surrogateescape")


def chunks(data: bytes, size: int = CHUNK_BYTES) -> list[bytes]:
    """Fixed-size chunks; a remainder under half a chunk joins the last one."""
    starts = list(range(0, max(len(data) - size // 2, 1), size))
    return [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)], strict=True)]


class Bands:
    """Tests ratios against the limits for a text's length."""

    def __init__(self, bands=BANDS):
        self._size, self._low, self._high = (np.array(column, float) for column in zip(*bands, strict=True))
        self._size = np.log2(self._size)
        self._zstd = zstandard.ZstdCompressor(level=3)

    def ratio(self, data: bytes) -> float:
        return len(data) / len(self._zstd.compress(data))

    def holds(self, length: int, ratio: float) -> bool:
        at = np.log2(length)
        return bool(np.interp(at, self._size, self._low) <= ratio <= np.interp(at, self._size, self._high))

    def judge(self, data: bytes) -> tuple[float, int, int, bool]:
        """Ratio of the whole, number of chunks, how many leave their band, and the verdict."""
        if not data:
            return 0.0, 0, 0, False
        whole, parts = self.ratio(data), chunks(data)
        if len(parts) == 1:
            odd = int(not self.holds(len(data), whole))
            return whole, 1, odd, not odd
        odd = sum(not self.holds(len(part), self.ratio(part)) for part in parts)
        return whole, len(parts), odd, self.holds(len(data), whole) and odd <= MAX_ODD_CHUNKS * len(parts)


def measure(text: str | None, bands: Bands) -> tuple:
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            0 if text.isascii() else len(_UNSPACED.findall(text)), *bands.judge(letter_bytes(text)))


def text_metrics(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    bands = Bands()
    names = [field.split()[0] for field in METRICS.split(", ")]
    for texts in batches:
        yield pd.DataFrame([measure(text, bands) for text in texts], columns=names)


def judge_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``metrics`` and the flags ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or more than half of the words lie in repeated three-word windows.
    ``kept``: not ``base_failed``, and the compression ratios lie within the bands. A null text counts as
    empty and is rejected. Every row is judged alone, so repeated rows get the same verdict.
    """
    judged = docs.select(F.struct("*").alias("row"), F.pandas_udf(text_metrics, METRICS)(F.col(text_col)).alias("metrics"))
    failed = (F.col("metrics.n_words") < MIN_WORDS) | (
        100 * F.col("metrics.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("metrics.n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("metrics.in_band"))


def keep_good_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with enough words, few repeated ones and ratios within the bands; columns unchanged.

    As in :func:`judge_quality`, but two characters of a script without spaces between words count as one word.
    """
    judged = judge_quality(docs, text_col)
    words = F.col("metrics.n_words") + F.col("metrics.n_unspaced") / CHARS_A_WORD
    repetitive = 100 * F.col("metrics.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("metrics.n_words")
    return judged.where((words >= MIN_WORDS) & ~repetitive & F.col("metrics.in_band")).select("row.*")
