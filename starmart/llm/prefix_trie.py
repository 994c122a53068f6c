"""A trie of conversations: which openings they share, and how much text that saves.

Every distinct sequence of first turns is a node, below the node of one turn less; the root
has no turns. Conversations are sorted by their turns and cut into ranges, so that the conversations
of a node stand together. Each task writes its range as padded matrices of turn ids, sorts them, and
marks where a column or one before it changes: there a node starts. Counts and sums over
the conversations of each node follow for every depth. Only the nodes at the two ends of a range can
go on in another one; these few are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.storage import stored

COLUMNS = 8  # turns in one matrix; longer conversations go on in further ones
_PAD = -1
_SUMS = ["n_children", "n_leaves", "saved_tokens"]
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", *_SUMS]
_PARTS = pa.schema([*((c, pa.int64()) for c in [*_NODE, "size", "member"]), ("node", pa.binary()), ("parent", pa.binary())])
_PARTS_DDL = ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'long'}" for f in _PARTS)


@dataclass
class Trie:
    """Nodes, and the node at which each conversation ends.

    ``nodes``: ``conv_id`` (smallest conversation of the node; with ``depth`` it names the node),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children
    below it, or itself), ``saved_tokens`` (what storing each shared turn once saves in its subtree).
    ``ends``: ``member``, and ``conv_id`` and ``depth`` of its last node.
    """

    nodes: DataFrame
    ends: DataFrame


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, ids, sizes``: two hashes and the UTF-8 length of each turn, in order.

    Turns are hashed before they are brought together, so no text is moved.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select(
        F.col("conv_id").cast("long"),
        F.struct("turn", role.alias("role"),
                 F.shiftrightunsigned(F.xxhash64(role, text), 1).alias("high"), F.xxhash64(text, role, F.lit(1)).alias("low"),
                 F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        none = F.lit(None).cast(hashed.schema["turn"].dataType)
        hashed = hashed.unionByName(conversations.select(F.col("conv_id").cast("long"), none.alias("turn")))
    ordered = hashed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("t"))
    return ordered.select("conv_id", F.flatten(F.transform("t", lambda t: F.array(t["high"], t["low"]))).alias("ids"),
                          F.transform("t", lambda t: t["size"]).alias("sizes"))


def sort_turns(ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list]:
    """An order of conversations by their turns, and the nodes of each depth from 1 on.

    ``ids`` has one row of two hashes for each turn. A depth's nodes are given as the places, in that
    order, of conversations with so many turns, and where among these a new node starts.
    """
    order = np.argsort(lengths > 0, kind="stable")
    fresh = np.zeros(len(order), bool)
    at, depths = np.arange(len(order)), []
    for done in range(0, int(lengths.max(initial=0)), COLUMNS):
        at = at[lengths[order[at]] > done]
        rows, group = order[at], np.cumsum(fresh)[at]
        turn = done + np.arange(COLUMNS)
        inside = turn < lengths[rows, None]
        matrix = np.full((len(rows), COLUMNS, 2), _PAD, np.int64)
        matrix[inside] = ids[(offsets[rows, None] + turn)[inside]]
        by = np.lexsort([*matrix.reshape(len(rows), -1).T[::-1], group])
        order[at], matrix, inside = rows[by], matrix[by], inside[by]
        change = np.ones((len(rows), COLUMNS), bool)
        change[1:] = (matrix[1:] != matrix[:-1]).any(axis=2) | (np.diff(group) > 0)[:, None]
        np.logical_or.accumulate(change, axis=1, out=change)
        for column in range(min(COLUMNS, int(lengths.max()) - done)):
            held = inside[:, column]
            depths.append((at[held], np.flatnonzero(change[held, column])))
        fresh[at] = change[:, -1]
    return order, depths


def _path_names(ids: np.ndarray) -> list[bytes]:
    """A name for every beginning of one conversation, the empty one included."""
    digest = hashlib.blake2b(digest_size=16)
    names = [digest.digest()]
    for turn in ids:
        digest.update(turn.tobytes())
        names.append(digest.digest())
    return names


def range_nodes(convs: np.ndarray, lengths: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> Iterator[pd.DataFrame]:
    """The nodes of one range, deepest first, then the end of each conversation.

    Nodes at the ends of the range carry a name in ``node`` and lack what nodes of that kind
    add to them; ``parent`` names such a node above another one.
    """
    offsets = np.cumsum(lengths) - lengths
    order, depths = sort_turns(ids, offsets, lengths)
    n = len(order)
    sorted_convs = convs[order]
    edges = [(place, _path_names(ids[offsets[row]:offsets[row] + lengths[row]])) for place, row in ((0, order[0]), (n - 1, order[-1]))]
    last_conv, last_name = np.zeros(n, np.int64), np.full(n, None, object)
    below = {c: np.zeros(n, np.int64) for c in _SUMS}
    waiting = None
    for depth in range(len(depths), -1, -1):
        places, starts = depths[depth - 1] if depth else (np.arange(n), np.zeros(1, np.int64))
        first = places[starts]
        table = {c: np.add.reduceat(v[places], starts) for c, v in below.items()}
        table["conv_id"] = np.minimum.reduceat(sorted_convs[places], starts)
        table["n_convs"] = np.diff(starts, append=len(places))
        table["size"] = sizes[offsets[order[first]] + depth - 1] if depth else np.zeros(1, np.int64)
        name = np.full(len(first), None, object)
        for place, names in edges:
            if depth < len(names):
                name[np.searchsorted(first, place, side="right") - 1] = names[depth]
        whole = np.equal(name, None)
        table["n_leaves"] += whole & (table["n_children"] == 0)
        table["saved_tokens"] += np.where(whole, (table["n_convs"] - 1) * table["size"], 0)
        if waiting is not None:
            children = waiting.pop("first")
            above = np.searchsorted(first, children, side="right") - 1
            yield pd.DataFrame(waiting | {"parent_conv_id": table["conv_id"][above], "parent": name[above]})
            for column in below.values():
                column[children] = 0
        for column, value in (("n_children", 1), ("n_leaves", table["n_leaves"]), ("saved_tokens", table["saved_tokens"])):
            below[column][first] = np.where(whole, value, 0)
        ending = lengths[order[places]] == depth
        own = np.repeat(np.arange(len(first)), table["n_convs"])[ending]
        last_conv[places[ending]], last_name[places[ending]] = table["conv_id"][own], name[own]
        waiting = table | {"first": first, "depth": np.full(len(first), depth), "node": name}
    waiting.pop("first")
    yield pd.DataFrame(waiting)
    yield pd.DataFrame({"conv_id": last_conv, "depth": lengths[order], "member": sorted_convs, "node": last_name})


def _each_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes and ends of the conversations of one task."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    turns, sizes = (table.column(c).combine_chunks() for c in ("ids", "sizes"))
    for part in range_nodes(table.column("conv_id").to_numpy(), sizes.value_lengths().to_numpy().astype(np.int64),
                            turns.flatten().to_numpy().reshape(-1, 2), np.append(sizes.flatten().to_numpy(), 0)):
        yield pa.RecordBatch.from_pandas(part.reindex(columns=_PARTS.names), schema=_PARTS, preserve_index=False)


def _join_edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole nodes from the parts that lie at the ends of ranges."""
    parts = pd.concat([pd.DataFrame(columns=_PARTS.names), *frames])
    if parts.empty:
        return
    how = {c: "first" for c in ("depth", "size", "parent")} | {"conv_id": "min"} | {c: "sum" for c in ["n_convs", *_SUMS]}
    nodes = parts.groupby("node").agg(how).sort_values("depth", ascending=False)
    found = nodes.to_dict("index")
    for node in found.values():
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        above = found.get(node["parent"])
        node["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    out = pd.DataFrame.from_dict(found, orient="index").rename_axis("node").reset_index()
    yield out.astype({"parent_conv_id": "Int64"})[[*_NODE, "node"]]


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns count in the order of ``turn``, NULL first; equal ones in the order of role and then of a hash
    of the text. A NULL role or text is an empty one. ``conversations`` may name further ``conv_id``
    that have no turns; they end at the root. Repeated rows are turns of their own. No
    conversations give no nodes. Other columns are not read. A task holds the hashes of its
    range of conversations, never their texts.
    """
    ranges = sequences(turns, conversations).repartitionByRange("ids", "conv_id")
    parts = stored(ranges.mapInArrow(_each_range, _PARTS_DDL), "trie")
    nodes, ends = parts.where("member IS NULL"), parts.where("member IS NOT NULL")
    edges = stored(nodes.where("node IS NOT NULL").coalesce(1).mapInPandas(
        _join_edges, ", ".join(f"{c} long" for c in _NODE) + ", node binary"), "trie-edges")
    inner = nodes.where("node IS NULL")
    names = edges.select(F.col("node").alias("edge"), F.col("conv_id").alias("smallest"))
    under_edges = (inner.join(names, F.col("parent") == F.col("edge"))
                   .select(*[F.col("smallest").alias(c) if c == "parent_conv_id" else c for c in _NODE]))
    at_edges = (ends.join(names, F.col("node") == F.col("edge"))
                .select("member", F.col("smallest").alias("conv_id"), "depth"))
    return Trie(inner.where("parent IS NULL").select(*_NODE).unionByName(under_edges).unionByName(edges.select(*_NODE)),
                ends.where("node IS NULL").select("member", "conv_id", "depth").unionByName(at_edges))
