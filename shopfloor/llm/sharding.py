"""Shards of equal size that keep linked documents together.

Balanced label propagation: documents start in scattered, equally full shards. In each round every group of linked
documents looks where most of it lies and calls the others there. A shard takes in as many as it has room for and as
leave it in the same round, so full shards exchange documents. This goes on until no document moves. Documents without
links come last and fill every shard to its quota.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.rows import numbered
from shopfloor.llm.staging import staged

SHARDS = 16


def admitted(wanted: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many of the ``wanted[a, b]`` moves from shard a to b can happen at once, if b has ``room[b]`` before.

    What a full shard refuses stays where it was, which can fill that shard in turn. So each refusal is followed back
    to a shard that can keep its documents; there always is one.
    """
    moves = wanted.copy()
    while True:
        excess = moves.sum(axis=0) - moves.sum(axis=1) - room
        full = int(np.argmax(excess))
        if excess[full] <= 0:
            return moves
        refused, queue = {full: None}, [full]
        for shard in queue:
            if excess[shard] < 0:
                break
            for sender in np.flatnonzero(moves[:, shard]).tolist():
                if sender not in refused:
                    refused[sender] = shard
                    queue.append(sender)
        path, at = [], shard
        while refused[at] is not None:
            path.append((at, refused[at]))
            at = refused[at]
        stay = min(excess[full], -excess[shard], *(moves[step] for step in path))
        for step in path:
            moves[step] -= stay


def _calls(placed: DataFrame, is_open: np.ndarray, turn: int) -> DataFrame:
    """For each link and shard that should empty: the open shard (``goal``) where at least as much of it lies.

    Ties are broken anew in every ``turn``, so that about as many documents are called one way as the other. All of a
    link is called to one shard: two halves never swap places, and every move gathers the link more closely.
    """
    pull = F.struct(F.col("count").alias("rows"), F.xxhash64("link", "shard", F.lit(turn)).alias("lot"),
                    F.col("shard").alias("goal"))
    cells = placed.groupBy("link", "shard").count().withColumn("pull", pull)
    opened = F.array(*map(F.lit, is_open.tolist()))[F.col("shard")]
    best = F.max(F.when(opened, F.col("pull"))).over(Window.partitionBy("link"))
    return cells.withColumn("best", best).where("best > pull").select("link", "shard", "best.goal")


def gather(placed: DataFrame, quota: np.ndarray) -> DataFrame:
    """Move the rows of ``placed`` between its shards until none can come closer to the rest of its link.

    No shard may hold more than its quota, before or after.
    """
    shards, turn, idle = len(quota), 0, 0
    loads = np.zeros(shards, np.int64)
    for row in placed.groupBy("shard").count().collect():
        loads[row.shard] = row["count"]
    is_open = np.ones(shards, bool)
    band = F.pmod(F.xxhash64("link"), F.lit(64))  # a shard takes in whole groups before it splits one
    while idle < 2:
        asked = staged(placed.join(_calls(placed, is_open, turn), ["link", "shard"], "left"))
        wanted = np.zeros((shards, shards), np.int64)
        for row in asked.where("goal is not null").groupBy("shard", "goal").count().collect():
            wanted[row.shard, row.goal] = row["count"]
        moves = admitted(wanted, quota - loads)
        loads += moves.sum(axis=0) - moves.sum(axis=1)
        # A shard that is full, and that nobody wants to leave, is no goal.
        is_open = (quota > loads) | (wanted.sum(axis=1) > 0)
        turn, idle = turn + 1, 0 if moves.any() else idle + 1
        if moves.any():
            called = numbered(asked.where("goal is not null"), ["shard", "goal"], ["link", "id"], band)
            allowed = F.array(*map(F.lit, moves.ravel().tolist()))[F.col("shard") * shards + F.col("goal")]
            moved = called.withColumn("shard", F.when(F.col("position") < allowed, F.col("goal")).otherwise(F.col("shard")))
            placed = staged(asked.where("goal is null").unionByName(moved.drop("position")).drop("goal"))
    return placed


def propagate(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` with a ``shard``; rows with the same ``link`` lie together where the quotas allow it.

    ``rows`` has ``id``, ``link`` and any further columns but ``shard``; a null link links nothing. Shards hold
    equally many rows, or one more. A group larger than a quota fills whole shards one after the other.
    """
    total = rows.count()
    quota = np.array([total // shards + (shard < total % shards) for shard in range(shards)])
    # Staged, so that Spark may split the rows of a large group over several tasks of the join.
    groups = staged(rows.where("link is not null").groupBy("link").count().where("count > 1").select("link"))
    everyone = rows.withColumn("all", F.lit(0))
    linked = numbered(everyone.join(groups, "link", "left_semi"), ["all"], ["id", "link"])
    start = F.pmod(F.col("position"), F.lit(shards)).cast("int")
    placed = gather(staged(linked.withColumn("shard", start).drop("position", "all")), quota)
    room = quota.copy()
    for row in placed.groupBy("shard").count().collect():
        room[row.shard] -= row["count"]
    loose = numbered(everyone.join(groups, "link", "left_anti"), ["all"], ["id", "link"])
    shard = sum((F.col("position") >= int(end)).cast("int") for end in np.cumsum(room))
    return placed.unionByName(loose.withColumn("shard", shard).drop("position", "all"))


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", link: Column | None = None,
                    shards: int = SHARDS) -> DataFrame:
    """Every row's ``id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``.

    ``link`` says which documents belong together; without it, those with equal texts. Slots number a shard's
    rows from 0. Null texts count as empty; they and repeated rows are linked like any equal texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              (F.xxhash64(text) if link is None else link).alias("link")))
    placed = staged(propagate(rows, shards))
    return numbered(placed, ["shard"], ["id", "link"], name="slot").drop("link")
