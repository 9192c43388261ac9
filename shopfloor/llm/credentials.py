"""Find credentials in texts and tell live-looking ones from widely copied examples.

Patterns find candidates. A sample key from a manual turns up with many owners, or in many documents of one; a
real one stays in the few documents of the owner who leaked it. So the hash of each candidate is counted over the
whole corpus by distinct owners and documents, and both counts decide. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.rows import row_key
from shopfloor.llm.staging import staged

#: A credential in the hands of more owners than this is a copied example.
MAX_OWNERS = 2
#: So is one that stands in more documents than this; copies of one text count once.
MAX_DOCUMENTS = 10
#: Kind, pattern, and the shortest match that counts. ``assign`` is measured by its value.
PATTERNS = (
    ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 8),
    ("access", r"AKIA[A-Z0-9]+", 16),
    ("hex", r"[0-9a-f]{32,}", 32),
    # Random-looking text in quotes. Many things look like this, so it counts only where few owners have it.
    ("quoted", r"""(?<=["'])[A-Za-z0-9+/_-]{24,}={0,2}(?=["'])""", 24),
)
KINDS = [kind for kind, _, _ in PATTERNS]
BASE = KINDS[:3]
_VALUE = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_MIXED = r"^(?=.*[0-9])(?=.*[A-Za-z])"
_CUT, _STAND_IN = "\x01", "\x02"


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut around every match: matches stand at the odd places."""
    return F.split(F.regexp_replace(text, pattern, f"{_CUT}$0{_CUT}"), _CUT)


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    owner_col: str = "source") -> DataFrame:
    """``key``, ``owner``, ``kind``, ``start``, ``end`` (code points) and the ``value``'s hash of every match."""
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), _CUT, _STAND_IN)  # no pattern has either character
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.col(owner_col).alias("owner"), text.alias("text"))
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.lit(least).alias("least"),
                               _pieces(F.col("text"), pattern).alias("pieces")) for kind, pattern, least in PATTERNS))
    found = rows.select("key", "owner", F.explode(F.filter(kinds, lambda x: F.size(x["pieces"]) > 1)).alias("k"))
    cut = found.select("key", "owner", "k.kind", "k.least", F.posexplode("k.pieces").alias("i", "piece")).select(
        "key", "owner", "kind", "least", "i", F.length("piece").alias("length"),
        F.when(F.col("i") % 2 == 1, F.col("piece")).alias("match")).distinct()  # rows that repeat a document: once
    along = Window.partitionBy("key", "owner", "kind").orderBy("i")
    value = F.when(F.col("kind") == "assign", F.regexp_replace("match", _VALUE, "")).otherwise(F.col("match"))
    spans = cut.withColumn("end", F.sum("length").over(along)).where("match is not null").select(
        "key", "owner", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "least", value.alias("value"))
    real = (F.length("value") >= F.col("least")) & ((F.col("kind") != "quoted") | F.col("value").rlike(_MIXED))
    return spans.where(real).select("key", "owner", "kind", "start", "end", F.sha2("value", 256).alias("value"))


def owner_frequency(found: DataFrame) -> DataFrame:
    """For every ``value``: distinct ``owners`` and ``documents``, and whether a named pattern finds it too.

    Documents with equal texts count as one. Spark reduces to distinct pairs first, so a value copied into a third
    of the corpus is never gathered in one task.
    """
    return found.groupBy("value").agg(
        F.count_distinct(F.struct("owner")).alias("owners"),  # in a struct, a null owner counts too
        F.count_distinct("key.text_hash").alias("documents"), F.max(F.col("kind") != "quoted").alias("named"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 max_owners: int = MAX_OWNERS, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Every row's ``id`` and ``secrets``: structs of ``start``, ``end``, ``kind``, ``owners``, ``documents``, ``live``.

    ``live``: at most ``max_owners`` owners have the value, in at most ``max_documents`` different texts. A quoted
    random text counts as a secret only if it is live and no named pattern finds it. Null and empty texts have no secrets; a null owner is one owner; rows
    that repeat a document get the same secrets. Spans are sorted by start, then by kind in the order given.
    """
    found = staged(find_candidates(docs, id_col, text_col, owner_col))
    frequency = staged(owner_frequency(found))
    rated = found.join(frequency, "value").withColumn(
        "live", (F.col("owners") <= max_owners) & (F.col("documents") <= max_documents)).where(
        "kind <> 'quoted' or (live and not named)")
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    secrets = rated.groupBy("key").agg(F.array_sort(F.collect_set(
        F.struct("start", place.alias("place"), "end", "kind", "owners", "documents", "live"))).alias("secrets"))
    rows = docs.select(row_key(id_col, text_col).alias("key")).join(secrets, "key", "left")
    return rows.select(F.col("key.id").alias("id"), F.coalesce("secrets", F.array()).alias("secrets"))
