"""Find personal data: known formats by pattern, other identifiers by the words that lead up to them.

E-mail addresses, IP addresses, card and phone numbers have formats. Customer or passport numbers have none, but
they follow the same phrases. So the known findings serve as seeds: phrases that mostly lead to known identifiers
become patterns, whatever else follows these phrases becomes known, and the corpus-wide graph of phrases and
identifiers is scored again until nothing new turns up.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.rows import row_key
from shopfloor.llm.staging import staged

KINDS = ("email", "ip", "card", "phone", "context")
#: A phrase is a pattern once it leads to this many different known identifiers, which make up this share.
MIN_KNOWN = 5
MIN_SHARE = 0.8
#: Words of a phrase: the last ones before an identifier, however far away.
CUE_WORDS = 2
MIN_DIGITS = 4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match cannot begin inside a run of digits, so the look-behind only spares useless attempts.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TOKEN = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z-]*[0-9])[A-Za-z0-9]+(?:[-./][A-Za-z0-9]+)*")
_WORD = re.compile(r"[^\W\d_]+")


def _digits(text: str) -> int:
    return len(_DIGIT.findall(text))


def luhn(digits: str) -> bool:
    """Check digit of card numbers: every second digit from the right counts double, less 9 above 9."""
    double = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (double + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back to the start of its local part: no text without @ is searched."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            yield start, end
        else:
            # The local part of a later address cannot reach back over this @.
            end = at + 1
        at = text.find("@", end)


def known_formats(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the formats, leftmost first and without overlap within a kind."""
    found = [(a, b, "email") for a, b in emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.groups()):
                found.append((*m.span(), "ip"))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= _digits(m[0]) <= 15]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


class Cues:
    """The phrases of one text."""

    def __init__(self, text: str):
        self._text = text
        self._words = [m.span() for m in _WORD.finditer(text)]

    def before(self, start: int) -> str | None:
        """The last words before ``start``, in lower case; none if there are too few."""
        last = bisect_left(self._words, (start,))
        if last < CUE_WORDS:
            return None
        return " ".join(self._text[a:min(b, start)] for a, b in self._words[last - CUE_WORDS:last]).lower()


def mentions(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str, str, bool]]:
    """Known and possible identifiers with their phrase: (start, end, value, cue, known)."""
    found = [(a, b, True) for a, b, _ in known]
    if _DIGIT.search(text):
        starts, furthest = [a for a, _, _ in known], [0]
        for _, b, _ in known:
            furthest.append(max(furthest[-1], b))
        for m in _TOKEN.finditer(text):
            a, b = m.span()
            if furthest[bisect_right(starts, b - 1)] <= a and _digits(m[0]) >= MIN_DIGITS:
                found.append((a, b, False))
    if not found:
        return []
    cues = Cues(text)
    return [(a, b, text[a:b], phrase, is_known) for a, b, is_known in found if (phrase := cues.before(a))]


FOUND = ("base array<struct<start: int, end: int, kind: string>>, "
         "mentions array<struct<start: int, end: int, value: string, cue: string, known: boolean>>")


def _scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        known = [known_formats(text or "") for text in texts]
        yield pd.DataFrame({
            "base": [[dict(zip(("start", "end", "kind"), x, strict=True)) for x in own] for own in known],
            "mentions": [[dict(zip(("start", "end", "value", "cue", "known"), x, strict=True))
                          for x in mentions(text or "", own)] for text, own in zip(texts, known, strict=True)]})


def learn_phrases(found: DataFrame, min_known: int = MIN_KNOWN,
                  min_share: float = MIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """The trusted phrases (``cue``) and all known identifiers (``value``).

    ``found`` has ``cue``, ``value`` and ``known``. An identifier becomes known if half of its phrases are
    trusted. Each phrase and identifier pair counts once, however often the corpus repeats it. Known identifiers
    only grow in number, so the search ends; the phrases returned are those of the final identifiers.
    """
    edges = staged(found.groupBy("cue", "value").agg(F.max("known").alias("known")))
    known = staged(edges.where("known").select("value").distinct())
    size = known.count()
    while True:
        seen = edges.drop("known").join(known.withColumn("hit", F.lit(1)), "value", "left")
        cues = staged(seen.groupBy("cue").agg(F.count("hit").alias("hits"), F.count(F.lit(1)).alias("n")).where(
            (F.col("hits") >= min_known) & (F.col("hits") >= min_share * F.col("n"))).select("cue"))
        trusted = edges.join(cues.withColumn("good", F.lit(1)), "cue", "left").groupBy("value").agg(
            F.count("good").alias("good"), F.count(F.lit(1)).alias("n")).where("2 * good >= n").select("value")
        known, before = staged(known.union(trusted).distinct()), size
        size = known.count()
        if size == before:
            return cues, known


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id`` with ``base`` and ``spans``: structs of ``start``, ``end`` and ``kind``.

    Offsets count code points, the end is exclusive. ``base`` holds the known formats, ``spans`` those and the
    identifiers found by their phrases (kind ``context``), by start and then kind. Null and empty texts have no
    spans; rows that repeat a document get the same ones.
    """
    scanned = docs.select(row_key(id_col, text_col).alias("key"), F.pandas_udf(_scan, FOUND)(F.col(text_col)).alias("s"))
    scanned = staged(scanned.select("key", "s.base", "s.mentions"))
    found = scanned.select("key", F.explode("mentions").alias("m")).select("key", "m.*")
    cues, known = learn_phrases(found)
    new = found.where("not known").join(cues, "cue").join(known, "value").groupBy("key").agg(F.collect_set(
        F.struct("start", "end", F.lit("context").alias("kind"))).alias("new"))
    rows = scanned.select("key", "base").join(new, "key", "left")
    return rows.select(F.col("key.id").alias("id"), "base", in_order(
        F.concat("base", F.coalesce("new", F.array().cast("array<struct<start: int, end: int, kind: string>>")))
    ).alias("spans"))


def in_order(spans: Column) -> Column:
    """Sorted by start, then by kind in the order of ``KINDS``."""
    place = F.array(*map(F.lit, KINDS))
    ranked = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s["end"].alias("end"),
        s["kind"].alias("kind")))
    return F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"], s["end"], s["kind"]))
