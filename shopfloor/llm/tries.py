"""What conversations have in common: a trie over their turns, with members, branches and reusable text per prefix.

Conversations are sorted by their turns and cut into shards of bounded size. Every shard packs its prefixes into a
double-array trie: the child of node ``s`` by turn ``t`` is node ``BASE[s] + t``, and ``CHECK`` there names ``s``.
Only prefixes on a shard's first and last path can continue in another shard; these few are merged by their hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.staging import staged

#: Turns in a shard, about: its trie takes some tens of MB.
SHARD_TURNS = 200_000
#: Conversation ids that are joined to one text before the rest of their list is read.
ID_BLOCK = 1024
#: Bytes of one turn in a path: half a SHA-256 of role and text, then the text's code points.
TURN_BYTES = 20

_FREE = -1
_NODE = ("shard_part long, shard int, key binary, parent_key binary, first boolean, last boolean, n_chars long, "
         "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
_NO_ENDS = hashlib.sha256().hexdigest()


class DoubleArray:
    """A trie over sorted, distinct sequences of turn numbers from 1; ``codes`` holds them one after the other."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.codes, self.starts, self.lengths = codes, starts, lengths
        self.base = np.zeros(2 * len(codes) + 2, np.int64)
        self.check = np.full(len(self.base), _FREE, np.int64)
        self.check[0] = 0
        self._low = 1
        self._pack()

    def _free_slots(self, n: int) -> np.ndarray:
        """The first ``n`` free slots; the arrays grow where there are fewer."""
        span = 2 * n + 64
        while True:
            if self._low + span > len(self.check):
                more = max(span, len(self.check))
                self.base = np.append(self.base, np.zeros(more, np.int64))
                self.check = np.append(self.check, np.full(more, _FREE, np.int64))
            free = np.flatnonzero(self.check[self._low:self._low + span] == _FREE)
            if len(free) >= n:
                self._low += int(free[0])
                return free[:n] - free[0] + self._low
            span *= 2

    def _fit(self, turns: np.ndarray) -> int:
        """A base at which all of one node's ``turns`` meet free slots."""
        wanted = 64
        while True:
            slots = self._free_slots(wanted)
            reach = int(slots[-1] + turns.max() - turns.min())
            if reach >= len(self.check):
                self.base = np.append(self.base, np.zeros(reach, np.int64))
                self.check = np.append(self.check, np.full(reach, _FREE, np.int64))
            bases = slots - turns.min()
            for turn in turns:
                bases = bases[self.check[bases + turn] == _FREE]
            if len(bases):
                return int(bases[0])
            wanted *= 4

    def _pack(self) -> None:
        state, rows, depth = np.zeros(len(self.starts), np.int64), np.flatnonzero(self.lengths), 0
        while len(rows):
            parent, turn = state[rows], self.codes[self.starts[rows] + depth]
            new = np.append(True, (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1]))
            parents, turns = parent[new], turn[new]
            first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
            fans = np.diff(np.append(first, len(parents)))
            for i, fan in zip(first[fans > 1], fans[fans > 1], strict=True):
                base = self._fit(turns[i:i + fan])
                self.base[parents[i]] = base
                self.check[base + turns[i:i + fan]] = parents[i]
            only = first[fans == 1]
            if len(only):
                slots = self._free_slots(len(only))
                self.base[parents[only]] = slots - turns[only]
                self.check[slots] = parents[only]
            state[rows] = self.base[parent] + turn
            depth += 1
            rows = rows[self.lengths[rows] > depth]

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per depth from 1: the sequences that are so long, the node each has reached, and its turn."""
        state, rows, depth = np.zeros(len(self.starts), np.int64), np.flatnonzero(self.lengths), 0
        while len(rows):
            turn = self.codes[self.starts[rows] + depth]
            node = self.base[state[rows]] + turn
            if not (self.check[node] == state[rows]).all():
                raise ValueError("The arrays do not hold this sequence.")
            state[rows] = node
            yield rows, node, turn
            depth += 1
            rows = rows[self.lengths[rows] > depth]


def _keys(path: bytes) -> list[bytes]:
    """A key for every prefix of ``path``, the empty one first."""
    digest, keys = hashlib.sha256(), [b""]
    for at in range(0, len(path), TURN_BYTES):
        digest.update(path[at:at + TURN_BYTES])
        keys.append(digest.digest()[:16])
    return keys


def shard_nodes(paths: list[bytes], n_convs: list[int], least: list[int], ends: list[str]) -> pd.DataFrame:
    """The nodes of one shard. ``paths`` are distinct and sorted; the other lists describe the conversations that
    are exactly so: their number, smallest id and the hash of their ids.

    Nodes on the first and last path have a ``key``; the shard may not hold all of their members and children.
    """
    turns: dict[bytes, int] = {}
    cut = [[path[at:at + TURN_BYTES] for at in range(0, len(path), TURN_BYTES)] for path in paths]
    lengths = np.array([len(own) for own in cut])
    codes = np.array([turns.setdefault(turn, len(turns) + 1) for own in cut for turn in own], np.int64)
    chars = np.array([0, *(int.from_bytes(turn[16:]) for turn in turns)])
    trie = DoubleArray(codes, np.append(0, np.cumsum(lengths))[:-1], lengths)
    size, members, ids = len(trie.check), np.array(n_convs, np.int64), np.array(least, np.int64)
    n, smallest, text = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64)
    depths, end = np.zeros(size, np.int64), np.zeros(len(paths), np.int64)
    n[0], smallest[0] = members.sum(), ids.min()
    levels, first, last = [np.zeros(1, np.int64)], [0], [0]
    for depth, (rows, node, turn) in enumerate(trie.walk(), 1):
        np.add.at(n, node, members[rows])
        np.minimum.at(smallest, node, ids[rows])
        text[node], depths[node], end[rows] = chars[turn], depth, node
        levels.append(node[np.append(True, node[1:] != node[:-1])])
        if rows[0] == 0:
            first.append(int(node[0]))
        if rows[-1] == len(paths) - 1:
            last.append(int(node[-1]))
    children, leaves, saved = np.zeros(size, np.int64), np.zeros(size, np.int64), (n - 1) * text
    for nodes in reversed(levels):
        leaves[nodes[children[nodes] == 0]] = 1
        if nodes[0]:
            for total, own in ((children, np.ones(len(nodes), np.int64)), (leaves, leaves[nodes]), (saved, saved[nodes])):
                np.add.at(total, trie.check[nodes], own)
    hashes = np.full(size, None, object)
    hashes[end] = ends
    keys = dict(zip(first, _keys(paths[0]), strict=True)) | dict(zip(last, _keys(paths[-1]), strict=True))
    nodes = np.concatenate(levels)
    parents = trie.check[nodes]
    return pd.DataFrame({
        "key": [keys.get(node) for node in nodes.tolist()],
        "parent_key": [keys.get(parent) if node else None
                       for node, parent in zip(nodes.tolist(), parents.tolist(), strict=True)],
        "first": np.isin(nodes, first), "last": np.isin(nodes, last), "n_chars": text[nodes], "depth": depths[nodes],
        "conv_id": smallest[nodes], "parent_conv_id": smallest[parents], "n_convs": n[nodes],
        "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes],
        "ends_sha256": hashes[nodes]})


def _build_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows of a partition, ``path``, ``ids``, ``n`` and ``least``, to the nodes of its shards."""
    part, shard, size = TaskContext.get().partitionId(), 0, 0
    paths, n_convs, least, ends, digest = [], [], [], [], None
    for batch in batches:
        for path, ids, n, smallest in batch.itertuples(index=False):
            if not paths or path != paths[-1]:
                if paths:
                    ends.append(digest.hexdigest())
                if size > SHARD_TURNS:
                    yield shard_nodes(paths, n_convs, least, ends).assign(shard_part=part, shard=shard)
                    shard, size, paths, n_convs, least, ends = shard + 1, 0, [], [], [], []
                paths.append(path)
                n_convs.append(n)
                least.append(smallest)
                size += 1 + len(path) // TURN_BYTES
                digest = hashlib.sha256(ids.encode())
            else:
                n_convs[-1] += n
                digest.update(b"," + ids.encode())
    if paths:
        yield shard_nodes(paths, n_convs, least, [*ends, digest.hexdigest()]).assign(shard_part=part, shard=shard)


def _paths(turns: DataFrame, id_col: str, turn_col: str, role: Column, text: Column,
           ids: DataFrame | None) -> DataFrame:
    """``conv_id`` and ``path``: its turns in order, ``TURN_BYTES`` bytes each."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"),
                        F.struct(F.col(turn_col).isNotNull().alias("numbered"), F.col(turn_col).alias("turn"),
                                 role.alias("role"), turn.alias("hex")).alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(id_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("turn"))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(
        F.unhex(F.array_join(F.transform(ordered, lambda t: t["hex"]), "")).alias("path"))


def _twice_counted(border: DataFrame) -> DataFrame:
    """What the sum over shards has too much or too little, for every prefix that goes on in the next shard."""
    shards = border.where("depth = 0").select("shard_part", "shard")
    following = Window.partitionBy().orderBy("shard_part", "shard")  # one small row a shard
    pairs = shards.select("shard_part", "shard", F.lead(F.struct("shard_part", "shard")).over(following).alias("next"))
    ending = border.where("last").join(pairs, ["shard_part", "shard"]).select(
        "next", "key", "depth", "n_chars", "n_children")
    starting = border.where("first").select(F.struct("shard_part", "shard").alias("next"), "key")
    deeper = Window.partitionBy("next").orderBy(F.col("depth").desc())
    # A path that ended as a leaf but is continued by the next shard is none.
    return ending.join(starting, ["next", "key"]).select(
        "key", F.when(F.row_number().over(deeper) > 1, -1).otherwise(0).alias("n_children"),
        F.when(F.first("n_children").over(deeper) == 0, -1).otherwise(0).alias("n_leaves"),
        F.sum("n_chars").over(deeper).alias("saved_tokens"))


def prefix_nodes(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, from the one without turns (``depth`` 0) to whole ones.

    ``conv_id`` is the smallest id that begins so, ``parent_conv_id`` that of the prefix one turn shorter (null for
    ``depth`` 0), ``n_convs`` counts the conversations, ``n_children`` the different next turns and ``n_leaves`` the
    prefixes below that nothing continues. ``saved_tokens`` is the text, in code points, that a cache of this prefix and
    all below it would save. ``ends_sha256`` hashes the ids of the conversations that end here.

    Turns are ordered by number, null first, then by role and hash; repeated rows are turns of their own. A null role
    or text counts as empty. ``ids`` may name conversations that have no turns. Rows with a null id are left out, as they
    belong to no conversation; ids are whole numbers. Without conversations there are no rows. A single conversation's
    turns, 20 bytes each, must fit in a task.
    """
    paths = _paths(turns, id_col, turn_col, F.col(role_col), F.col(text_col), ids)
    listed = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = paths.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        listed.alias("ids"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"))
    sorted_paths = staged(blocks).repartitionByRange("path").sortWithinPartitions("path", "block")
    nodes = staged(sorted_paths.select("path", "ids", "n", "least").mapInPandas(_build_shards, _NODE))
    border = nodes.where("key is not null")
    merged = staged(border.unionByName(_twice_counted(border), allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")]
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("key is null and parent_key is not null").select(*merged.columns).unionByName(
        merged.where("depth > 0")).join(parents, "parent_key")
    root = merged.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return nodes.where("key is null and parent_key is null").select(*columns).unionByName(
        below.select(*columns)).unionByName(root.select(*columns))
