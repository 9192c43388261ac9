"""Pack texts into padded batches with as little padding as possible.

All rows of a batch are padded to one length. Dynamic programming over the corpus's histogram of lengths chooses
the lengths to pad to; each batch then takes as many rows of one bucket as fit its token budget.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopfloor.llm.rows import WORD, numbered
from shopfloor.llm.staging import staged
from shopfloor.llm.tokens import batches_by_bytes, load_model, part_lengths, safe_parts

MAX_LENGTH = 4096
BATCH_TOKENS = 65536
BUCKETS = 16

_WORD = re.compile(WORD)


def cut_text(text: str | None, max_length: int = MAX_LENGTH) -> list[tuple[str, int]]:
    """The text as pieces of at most ``max_length`` words, with their word counts. Joined, they are the text."""
    text = text or ""
    n = len(text.encode().split())
    if n <= max_length:
        return [(text, n)]
    starts = [0, *(m.start() for m in islice(_WORD.finditer(text), max_length, None, max_length)), len(text)]
    return [(text[a:b], min(max_length, n - i * max_length))
            for i, (a, b) in enumerate(zip(starts, starts[1:], strict=False))]


def slices(text: str, model: SentencePieceProcessor, max_length: int) -> Iterator[tuple[str, int]]:
    """A text without a safe boundary, cut evenly into pieces of at most ``max_length`` tokens."""
    n = len(model.encode(text))
    if n <= max_length or len(text) == 1:
        yield text, n
        return
    size = max(1, len(text) // (n * 5 // (max_length * 4) + 1))  # a quarter more pieces than an even text needs
    for at in range(0, len(text), size):
        yield from slices(text[at:at + size], model, max_length)


def cut_parts(parts: list[str], tokens: dict[str, int], model: SentencePieceProcessor,
              max_length: int = MAX_LENGTH) -> list[tuple[str, int]]:
    """Pieces of at most ``max_length`` tokens, with their token counts. Joined, they are the text.

    ``parts`` are what :func:`safe_parts` makes of the text, and ``tokens`` their known lengths. Cuts follow single
    spaces that no token crosses; only what is too long between two of them is encoded again and cut elsewhere.
    """
    pieces, own, n = [], [], 0
    for i, part in enumerate(parts):
        length, space = tokens[part], " " if i < len(parts) - 1 else ""  # at the end of a piece, a token of its own
        if own and n + length + len(space) > max_length:
            pieces.append(("".join(own), n + 1))
            own, n = [], 0
        if length + len(space) > max_length:
            pieces += slices(part + space, model, max_length)
        else:
            own.append(part + space)
            n += length
    return [*pieces, ("".join(own), n)] if own or not pieces else pieces


def cut_all(texts: list[str], model: SentencePieceProcessor, max_length: int) -> Iterator[list[tuple[str, int]]]:
    """The pieces of every text and their numbers of tokens. Each distinct part is encoded once, for both."""
    for batch in batches_by_bytes(texts):
        parts = [safe_parts(text) for text in batch]
        tokens = part_lengths(parts, model)
        for text, own in zip(batch, parts, strict=True):
            n = sum(map(tokens.__getitem__, own))
            yield [(text, n)] if n <= max_length else cut_parts(own, tokens, model, max_length)


def bucket_lengths(counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """The lengths to pad to, ascending, that pad least in total. ``counts[n]``: rows of length ``n``."""
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    upto = np.concatenate([[0], np.cumsum(counts[lengths])]).astype(float)
    # cost[j]: least padded size of the j shortest lengths in the buckets so far; a bucket i..j costs its rows
    # times its longest length.
    ends, cost, cuts = lengths.astype(float), np.where(np.arange(len(upto)) == 0, 0.0, np.inf), []
    for _ in range(min(buckets, len(lengths))):
        added = [(cost[:j + 1] + (upto[j + 1] - upto[:j + 1]) * ends[j]) for j in range(len(ends))]
        cut = [int(np.argmin(x)) for x in added]
        cost = np.array([0.0, *(x[i] for x, i in zip(added, cut, strict=True))])
        cuts.append(cut)
    chosen, j = [], len(lengths)
    for cut in reversed(cuts):
        if j:
            chosen.append(int(lengths[j - 1]))
            j = cut[j - 1]
    return chosen[::-1]


def pack(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", max_length: int = MAX_LENGTH,
         batch_tokens: int = BATCH_TOKENS, buckets: int = BUCKETS, model_path: str | None = None,
         carry: Sequence[str] = (), with_text: bool = True) -> DataFrame:
    """One row per piece of text: ``id``, ``carry``, ``piece``, ``text``, ``length``, ``padded_length``, ``batch``, ``slot``.

    Length is counted in tokens of the SentencePiece model at ``model_path``, or in words if there is none. Texts
    longer than ``max_length`` are cut where no token or word crosses, and nothing is lost. A text without such places
    is cut anywhere by tokens; by words it has length 1.
    A batch is named by its padded length and number; rows times padded length stay within ``batch_tokens``,
    which must be at least ``max_length``. Texts without tokens or words, null ones too, have length 0 and need no
    padding; they form batches of their own with padded length 0. Repeated rows are packed one by one. ``carry`` names
    further columns of ``docs`` to keep. Without ``with_text`` only the places are worked out, and no text is written.
    """

    @F.pandas_udf("array<struct<text: string, length: int>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(model_path) if model_path else None
        for texts in batches:
            cut = cut_all([text or "" for text in texts], model, max_length) if model else (
                cut_text(text, max_length) for text in texts)
            # A text in one piece need not travel back.
            yield pd.Series([[{"text": a if with_text and len(own) > 1 else None, "length": n} for a, n in own]
                             for own in cut], dtype=object)

    kept = ["id", *carry, "piece"]
    text = F.coalesce(F.col(text_col), F.lit("")) if with_text else F.lit(None).cast("string")
    cut = docs.select(F.col(id_col).alias("id"), *carry, text.alias("whole"),
                      F.posexplode(pieces(F.col(text_col))).alias("piece", "part"))
    cut = staged(cut.select(*kept, F.coalesce("part.text", "whole").alias("text"), "part.length").withColumn(
        "row", F.monotonically_increasing_id()))
    # At most max_length + 1 rows.
    counts = np.zeros(max_length + 1, np.int64)
    for length, n in cut.groupBy("length").count().collect():
        counts[length] = n
    padded = [0, *bucket_lengths(np.where(np.arange(max_length + 1) > 0, counts, 0), buckets)]
    bucket = sum((F.col("length") > size).cast("int") for size in padded[:-1]) if len(padded) > 1 else F.lit(0)
    sized = cut.drop("text").withColumn("padded_length", F.array(*map(F.lit, padded))[bucket])
    fit = F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1)))
    placed = numbered(sized, ["padded_length"], ["id", "piece", "length"])
    if with_text:
        placed = placed.join(cut.select("row", "text"), "row")
        kept = [*kept, "text"]
    return placed.select(*kept, "length", "padded_length", F.floor(F.col("position") / fit).alias("batch"),
                         (F.col("position") % fit).alias("slot"))
