"""Count the tokens of whole texts with a SentencePiece model, inside Arrow batches that return lengths only."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BATCH_BYTES = 1 << 22
MAX_TOKENS = 4096
#: SentencePiece writes a space as this mark and puts one before the text.
MARK = "▁"
#: A single space between two other characters.
_SAFE = re.compile(f"(?<=[^ {MARK}]) (?=[^ {MARK}])")


def load_model(path: str) -> SentencePieceProcessor:
    """The model. Its pieces must not continue past the start of a word."""
    model = SentencePieceProcessor(model_file=path)
    if any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.vocab_size())):
        raise ValueError("This model has pieces that span words: its texts cannot be split at spaces.")
    return model


def safe_parts(text: str) -> list[str]:
    """Cut a text where no token can cross: at single spaces. The model puts the dropped space back itself."""
    if "  " in text or MARK in text or text[:1] == " " or text[-1:] == " ":
        return _SAFE.split(text)
    return text.split(" ") if text else []


def batches_by_bytes(texts: list[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Consecutive texts of about ``limit`` bytes together; a longer text stands alone."""
    batch, size = [], 0
    for text in texts:
        length = len(text.encode())
        if batch and size + length > limit:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += length
    if batch:
        yield batch


def part_lengths(parts: list[list[str]], model: SentencePieceProcessor) -> dict[str, int]:
    """Tokens of each distinct part of some texts, each encoded once."""
    distinct = list({part for own in parts for part in own})
    return dict(zip(distinct, map(len, model.encode(distinct, num_threads=1)), strict=True))


def token_counts(texts: list[str], model: SentencePieceProcessor) -> list[int]:
    """Tokens of each text, as encoding it in one piece gives them."""
    parts = [safe_parts(text) for text in texts]
    length = part_lengths(parts, model)
    return [sum(map(length.__getitem__, own)) for own in parts]


def count_tokens(text: Column, model_path: str, batch_bytes: int = BATCH_BYTES) -> Column:
    """Number of tokens without begin, end or other added tokens. Null and empty texts have none."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(model_path)
        for texts in batches:
            whole = ["" if text is None else text for text in texts]
            yield pd.Series([n for batch in batches_by_bytes(whole, batch_bytes) for n in token_counts(batch, model)],
                            dtype="int64")

    return counted(text)


def token_lengths(docs: DataFrame, model_path: str, text_col: str = "text", id_col: str = "doc_id",
                  max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row; repeated rows count alike."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                          count_tokens(text, model_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
