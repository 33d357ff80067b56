"""The tree of shared beginnings of conversations.

Every distinct sequence of a conversation's first turns is a node; conversations
that begin alike share nodes, so training or serving them once saves the tokens
of all but one. The textless root holds all conversations.

A conversation becomes a path: 20 bytes per turn, the digest of its role and text
and the length of its text. Equal paths are counted first, so copies are one
row from then on. Paths are dealt to shards by range. A shard numbers its turns,
fills them into padded matrices and sorts these; a row opens a node wherever it
differs from the row before it in any column so far, and one pass per depth sums
up every node. Only nodes on the way to a shard's first or last path can lie in
other shards too. Their figures are partial, and are added up by node afterwards.

Turns are ordered by ``turn`` (NULL first), ties by role and digest; repeated rows
are turns of their own. NULL roles and texts count as empty. Rows without a
``conv_id`` take no part. A conversation's path must fit in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.arrow import in_batches, rows_of
from churnlens.session import cut_lineage

TURN_BYTES = 20
SHARD_TURNS = 500_000
_COLUMNS_AT_ONCE = 32
NOBODY = hashlib.sha256().hexdigest()  # digest of no conversations

_PATHS = pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])
_NODES = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
])
_NODES_SQL = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
              "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def _count_copies(batches) -> Iterator[pa.RecordBatch]:
    """One row per distinct path of rows sorted by path and id."""
    def count(path: bytes, rows: Iterator[tuple]) -> tuple:
        digest, least, n = hashlib.sha256(), None, 0
        for _, conv_id in rows:
            digest.update(f",{conv_id}".encode() if n else str(conv_id).encode())
            least = conv_id if least is None else least
            n += 1
        return path, least, n, digest.hexdigest()

    return in_batches((count(*g) for g in groupby(rows_of(batches), itemgetter(0))), _PATHS, 5000)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``path, conv_id, n_convs, ends_sha256``: every distinct conversation, with its smallest id.

    ``conversations`` may name more ``conv_id`` values, whose conversations have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.concat(F.md5(said), F.lpad(F.hex(F.length(text)), 8, "0"))
    digests = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), turn.alias("digest")).alias("said"))
    paths = digests.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        F.unhex(F.array_join("said.digest", "")).alias("path"), "conv_id")
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = named.join(paths, "conv_id", "full").select(F.coalesce("path", F.lit(b"")).alias("path"), "conv_id")
    return (
        paths.repartition("path").sortWithinPartitions("path", "conv_id")
        .mapInArrow(_count_copies, "path binary, conv_id long, n_convs long, ends_sha256 string")
    )


def _order(turns: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Rows in the order of their turns, the ends of shorter ones first."""
    order = np.arange(len(start))
    for at in reversed(range(0, max(length.max(), 1), _COLUMNS_AT_ONCE)):
        long = length[order] > at
        rows = order[long]
        place = np.arange(at, at + _COLUMNS_AT_ONCE)
        if len(rows):
            inside = place < length[rows, None]
            padded = np.where(inside, turns[np.minimum(start[rows, None] + place, len(turns) - 1)], 0)
            order = np.concatenate([order[~long], rows[np.lexsort(padded.T[::-1])]])
    return order


def _shared(a: bytes, b: bytes | None) -> int:
    """How many turns two paths begin with in common; -1 if there is no second path."""
    if b is None:
        return -1
    n = min(len(a), len(b)) // TURN_BYTES
    x, y = (np.frombuffer(p, f"V{TURN_BYTES}", n) for p in (a, b))
    return int(np.append(x != y, True).argmax())


def _names(path: bytes) -> list[bytes]:
    """A name for each beginning of a path, the root's first."""
    names = [b""]
    for at in range(0, len(path), TURN_BYTES):
        names.append(hashlib.md5(names[-1] + path[at : at + TURN_BYTES]).digest())
    return names


def _shard_nodes(paths: list[bytes], conv_ids: np.ndarray, weights: np.ndarray, ends: np.ndarray,
                 before: bytes | None, after: bytes | None) -> Iterator[pa.Table]:
    """The nodes of a shard, depth by depth from the deepest.

    ``before`` and ``after`` are the nearest paths of the neighbouring shards. A
    node that reaches into the shard before it was counted there; whether one that
    reaches into the next shard has children shows there.
    """
    length = np.array([len(p) // TURN_BYTES for p in paths])
    values, turns = np.unique(np.frombuffer(b"".join(paths), f"S{TURN_BYTES}"), return_inverse=True)
    chars = np.frombuffer(values.astype(f"S{TURN_BYTES}").tobytes(), "u1").reshape(-1, TURN_BYTES)[:, -4:]
    chars = np.ascontiguousarray(chars).view(">u4").ravel().astype("i8")
    start = np.cumsum(length) - length
    order = _order(turns + 1, start, length)
    start, length = start[order], length[order]
    conv_ids, weights, ends = conv_ids[order], weights[order], ends[order]
    first, last = paths[order[0]], paths[order[-1]]
    beginnings = {p: _names(p) for p in (first, last)}
    known, open_after = _shared(first, before), _shared(last, after)

    levels = []
    rows, node = np.arange(len(paths)), np.zeros(len(paths), "i8")
    depth = 0
    while len(rows):
        if depth:
            turn = turns[start[rows] + depth - 1]
            new = np.concatenate([[True], (turn[1:] != turn[:-1]) | (node[1:] != node[:-1])])
            parent, size = node[new], chars[turn[new]]
            node = np.cumsum(new) - 1
        else:
            new = np.arange(len(rows)) == 0
            parent, size = np.zeros(1, "i8"), np.zeros(1, "i8")
        at = np.flatnonzero(new)
        ended = length[rows[at]] == depth  # the row that ends at a node comes first in it
        levels.append((
            parent, size, np.minimum.reduceat(conv_ids[rows], at), np.add.reduceat(weights[rows], at),
            np.where(ended, ends[rows[at]], None), rows[at] == 0, rows[np.append(at[1:], len(rows)) - 1] == len(paths) - 1,
        ))
        more = length[rows] > depth
        rows, node = rows[more], node[more]
        depth += 1

    def name(depth: int) -> np.ndarray:
        """Names of the nodes at the shard's edges; the others need none."""
        on_first, on_last = levels[depth][5:]
        names = np.full(len(on_first), None, object)
        for path, at in ((last, on_last), (first, on_first)):
            names[at] = beginnings[path][depth] if at.any() else None
        return names

    children = leaves = saved = np.zeros(0, "i8")
    above = np.zeros(0, "i8")
    for depth in reversed(range(len(levels))):
        parent, size, least, n, own_ends, on_first, on_last = levels[depth]
        sums = [np.zeros(len(parent), "i8") for _ in range(3)]
        for total, part in zip(sums, (children, leaves, saved)):
            np.add.at(total, above, part)
        is_new = ~(on_first & (depth <= known))
        childless = ~np.isin(np.arange(len(parent)), above) & ~(on_last & (depth <= open_after))
        n_children, leaves, saved = sums[0], sums[1] + childless, sums[2] + (n - is_new) * size
        children, above = is_new.astype("i8"), parent
        named = name(depth)
        parents, parent_least = (name(depth - 1)[parent], levels[depth - 1][2][parent]) if depth else ([None], [0])
        yield pa.table([
            pa.array(named, pa.binary()), pa.array(parents, pa.binary()), least, np.full(len(least), depth), parent_least, n, n_children, leaves, saved,
            pa.array(own_ends, pa.string()),
        ], schema=_NODES)


def _build(paths: pa.Table, edges: pa.Table) -> pa.Table:
    columns = (paths[c].to_numpy() for c in ("conv_id", "n_convs"))
    ends = np.array(paths["ends_sha256"].to_pylist(), object)
    before, after = edges["before"][0].as_py(), edges["after"][0].as_py()
    return pa.concat_tables(_shard_nodes(paths["path"].to_pylist(), *columns, ends, before, after))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes over ``conversation_paths``, one row each.

    ``conv_id`` (smallest member) and ``depth`` name a node, ``parent_conv_id``
    its parent. ``n_convs``: conversations that begin like this;
    ``n_children``; ``n_leaves``: nodes without children from here on, this one
    included; ``saved_tokens``: code points that are not needed again from here
    on if every node's last text is kept once; ``ends_sha256``: digest of the
    ids of the conversations that end here, in order.
    """
    paths = cut_lineage(paths)
    turns = paths.agg(F.sum(F.octet_length("path") / TURN_BYTES + 1)).first()[0] or 0
    shards = int(turns // SHARD_TURNS) + 1
    dealt = cut_lineage(paths.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()))
    in_order = Window.orderBy("shard")  # one row per shard
    edges = dealt.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    nodes = cut_lineage(dealt.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(_build, _NODES_SQL))

    # Figures of the nodes at the edges of shards add up; all others are final.
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    edge = nodes.where("node IS NOT NULL").groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    least = edge.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("node IS NULL")
    return (
        inner.where("parent IS NULL").select(names)
        .unionByName(inner.where("parent IS NOT NULL").drop("parent_conv_id").join(least, "parent").select(names))
        .unionByName(edge.join(least, "parent", "left").select(names))
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOBODY)))
    )
