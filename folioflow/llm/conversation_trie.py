"""The trie of conversation prefixes: what conversations that begin alike have in common.

Each distinct sequence of first turns is a node.  Processing a shared prefix once instead of
once a conversation saves its words, and the trie says where and how much.

Conversations are sorted by their turns and cut into shards, so that a shard holds a stretch of
the trie in depth-first order.  It is written as balanced parentheses: a node opens one, and
closes it after its subtree.  The excess of open over closed ones has a tree of block minima,
which finds each node's closing parenthesis in logarithmic time.  Between the two lies the
subtree, so its totals are differences of running sums.

Only nodes on the border of two shards (the spines) lie in several of them.  A shard counts
such a node as new only if the shard before doesn't have it, so that partial results add up.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow.llm.shared import lookup, ordered_parts, stored

_WORD = r"[^\x20\x09-\x0D]+"
# Bytes of a turn's digest in a path.
_STEP = 16
# Parentheses in a block, and nodes that are looked up at a time.
_BLOCK = 64
_AT_ONCE = 1 << 16

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = (
    "part int, node binary, parent binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>"
)


class PrefixTrie(NamedTuple):
    """``nodes``: one row a node, named by ``depth`` and ``conv_id``, the least of its conversations.

    ``ends``: the conversations that end at a node, in pieces of ascending ``part`` and conv_id.
    """

    nodes: DataFrame
    ends: DataFrame


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each opening parenthesis is closed; ``excess`` counts those open after each place."""
    blocks = -(-len(excess) // _BLOCK)
    rows = np.concatenate([excess, np.zeros(blocks * _BLOCK - len(excess), excess.dtype)]).reshape(blocks, _BLOCK)
    leaves = 1 << max(0, blocks - 1).bit_length()
    least = np.full(2 * leaves, len(excess) + 1, np.int64)  # a heap: node i covers 2i and 2i + 1
    least[leaves : leaves + blocks] = rows.min(axis=1)
    for i in range(leaves.bit_length() - 2, -1, -1):
        level = least[2 << i : 4 << i]
        least[1 << i : 2 << i] = np.minimum(level[0::2], level[1::2])
    found = np.empty(len(opens), np.int64)
    for first in range(0, len(opens), _AT_ONCE):
        at = opens[first : first + _AT_ONCE]
        goal = excess[at] - 1
        block = at // _BLOCK
        hit = (rows[block] <= goal[:, None]) & (np.arange(_BLOCK) > (at % _BLOCK)[:, None])
        far = np.flatnonzero(~hit.any(axis=1))
        # Up until the subtree to the right goes low enough, then down to its first such block.
        node, climbing = block[far] + leaves, np.ones(len(far), bool)
        while climbing.any():
            right = climbing & (node % 2 == 0)
            right[right] = least[node[right] + 1] <= goal[far[right]]
            node = np.where(right, node + 1, np.where(climbing, node // 2, node))
            climbing &= ~right
        while len(node) and (node < leaves).any():
            down = node < leaves
            child = 2 * node[down]
            node[down] = child + (least[child] > goal[far[down]])
        block[far] = node - leaves
        hit[far] = rows[block[far]] <= goal[far, None]
        found[first : first + _AT_ONCE] = block * _BLOCK + hit.argmax(axis=1)
    return found


def _common(a: bytes | None, b: bytes | None) -> int:
    """Turns that two paths have in common from the start; -1 if one isn't there."""
    return -1 if a is None or b is None else len(os.path.commonprefix([a, b])) // _STEP


def _common_with_previous(digests: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    both = np.minimum(length[1:], length[:-1])
    pair = np.repeat(np.arange(len(both)), both)
    step = np.arange(both.sum()) - (np.cumsum(both) - both)[pair]
    differs = (digests[start[1:][pair] + step] != digests[start[:-1][pair] + step]).any(axis=1)
    np.minimum.at(both, pair[differs], step[differs])
    return np.concatenate([[0], both])


def _prefix_names(path: bytes, depth: int) -> list[bytes]:
    """A name for each of the path's prefixes of 0 to ``depth`` turns."""
    names, digest = [], hashlib.blake2b(digest_size=16)
    for d in range(depth + 1):
        names.append(digest.digest())
        digest.update(path[d * _STEP : (d + 1) * _STEP])
    return names


def _shard_nodes(shard: pa.Table, border: pa.Table) -> pa.Table:
    """The nodes of one shard's trie.  Those that a neighbour has too are named by ``node``."""
    shard = shard.sort_by([("path", "ascending"), ("conv_id", "ascending")]).combine_chunks()
    paths, convs = shard.column("path").combine_chunks(), shard.column("conv_id").to_numpy()
    before, after = (border.column(c)[0].as_py() for c in ("before", "after"))
    first, last = paths[0].as_py(), paths[-1].as_py()
    length = pc.binary_length(paths).to_numpy().astype(np.int64) // _STEP
    start = np.cumsum(length) - length
    digests = np.frombuffer(b"".join(paths.to_pylist()), np.uint64).reshape(-1, _STEP // 8)
    common = _common_with_previous(digests, start, length)

    new = length - common
    turns = np.empty(2 * len(length), np.int64)
    turns[0::2], turns[1::2] = np.concatenate([[0], length[:-1]]) - common, new
    body = np.repeat(np.tile(np.array([-1, 1], np.int8), len(length)), turns)
    brackets = np.concatenate([np.ones(1, np.int8), body, np.full(length[-1] + 1, -1, np.int8)])
    excess = np.cumsum(brackets, dtype=np.int64)
    opens = np.flatnonzero(brackets == 1)
    closes = find_close(excess, opens)

    n = len(opens)
    node, depth, stop = np.arange(n), excess[opens] - 1, np.arange(n) + (closes - opens + 1) // 2
    level = np.sort(depth * n + node)
    parent = np.concatenate([[-1], level[np.searchsorted(level, ((depth - 1) * n + node)[1:]) - 1] % n])
    words = np.zeros(n, np.int64)
    words[1:] = shard.column("words").combine_chunks().flatten().to_numpy()[np.repeat(start + length - np.cumsum(new), new) + node[1:] - 1]

    ends_at = np.cumsum(new)  # the node where each conversation ends
    from_conv, to_conv = np.searchsorted(ends_at, node), np.searchsorted(ends_at, stop)
    least = np.minimum.reduceat(np.append(convs, 0), np.stack([from_conv, to_conv], 1).reshape(-1))[0::2]

    known, continued = _common(first, before), _common(last, after)
    inherited = node <= known  # the first path's nodes come first
    pairs = np.concatenate([(brackets[:-1] == 1) & (brackets[1:] == -1), [False]])
    if continued == length[-1]:  # the next shard goes on from the last node and says if it is a leaf
        pairs[opens[ends_at[-1]]] = False
    leaves = np.concatenate([[0], np.cumsum(pairs)])
    savings = np.concatenate([[0], np.cumsum((to_conv - from_conv - ~inherited) * words)])
    names = dict(enumerate(_prefix_names(first, known))) if known >= 0 else {}
    if continued >= 0:
        spine = [ends_at[-1]]
        while parent[spine[-1]] >= 0:
            spine.append(parent[spine[-1]])
        names |= dict(zip(map(int, spine[::-1]), _prefix_names(last, continued), strict=False))
    shared = np.zeros(n, bool)
    shared[list(names)] = True
    above = np.where(parent >= 0, parent, 0)
    own_parent = (parent >= 0) & ~shared[above]
    return pa.table({
        "part": pa.array(np.full(n, shard.column("_part")[0].as_py(), np.int32)),
        "node": pa.array([names.get(i) for i in range(n)], pa.binary()),
        "parent": pa.array([None if own else names.get(i) for i, own in zip(parent.tolist(), own_parent.tolist(), strict=True)], pa.binary()),
        "conv_id": least,
        "depth": depth,
        "parent_conv_id": pa.array(least[above], mask=~own_parent),
        "n_convs": to_conv - from_conv,
        "n_children": np.bincount(parent[1:][~inherited[1:]], minlength=n),
        "n_leaves": leaves[closes] - leaves[opens],
        "saved_tokens": savings[stop] - savings[node],
        "ends": pa.ListArray.from_arrays(np.searchsorted(ends_at, np.arange(n + 1)).astype(np.int32), convs),
    })


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns in order: a digest of 16 bytes (``path``) and the number of ``words`` of each.

    Only digests are shuffled.  A conversation must fit into a task by its digests.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).cast("int").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns.digest", F.hex), ""))
    return ordered.select("conv_id", path.alias("path"), F.col("turns.words").alias("words"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, nulls first, equal ones in an order that their content fixes.
    A null role or text counts as empty; rows without a conv_id are left out.  Conversations
    without turns end at the root: name them in ``conversations``.  Without any conversation
    there is no node.

    A node has ``n_convs`` conversations, ``n_children``, ``n_leaves`` (childless nodes in its
    subtree, itself included) and ``saved_tokens``, the words saved in its subtree if each
    node's last turn is processed once.
    """
    parts = ordered_parts(stored(conversation_paths(turns, conversations), "paths"), [F.col("path"), F.col("conv_id")])
    by_part = Window.orderBy("part")  # one row a shard
    borders = parts.groupBy(F.col("_part").alias("part")).agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "part", F.lag("last").over(by_part).alias("before"), F.lead("first").over(by_part).alias("after")
    )
    found = stored(parts.groupBy("_part").cogroup(borders.groupBy("part")).applyInArrow(_shard_nodes, _NODES), "trie")

    spines = found.where("node is not null")
    merged = spines.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _COUNTS))
    names = merged.select("node", "conv_id")
    below = found.where("node is null and parent is not null").select("parent", "depth", "conv_id", *_COUNTS)
    below = below.union(merged.select("parent", "depth", "conv_id", *_COUNTS))
    # Many nodes may hang on one spine, the root above all.
    below = lookup(below, names.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), ["parent"], F.col("conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS]
    nodes = found.where("node is null and parent is null").select(*columns).union(below.select(*columns))

    ended = found.where("size(ends) > 0")
    ends = ended.where("node is null").select("conv_id", "depth", "part", "ends").union(
        ended.where("node is not null").drop("conv_id").join(names, "node").select("conv_id", "depth", "part", "ends")
    )
    return PrefixTrie(nodes, ends)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined conversations, read piece by piece."""
    node, digest = None, None
    for batch in batches:
        done = []
        for conv_id, depth, ends in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ends")), strict=True):
            text = ",".join(map(str, ends)).encode()
            if (conv_id, depth) == node:
                digest.update(b"," + text)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (conv_id, depth), hashlib.sha256(text)
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    conv_id, depth, digest = zip(*rows, strict=True) if rows else ((), (), ())
    arrays = [pa.array(conv_id, pa.int64()), pa.array(depth, pa.int64()), pa.array(digest, pa.string())]
    return pa.RecordBatch.from_arrays(arrays, names=["conv_id", "depth", "ends_sha256"])


def report_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, each with a checksum of the conversations that end there."""
    trie = prefix_trie(turns, conversations)
    pieces = trie.ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part").select("conv_id", "depth", "ends")
    digests = pieces.mapInArrow(_digest_ends, "conv_id long, depth long, ends_sha256 string")
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))
    )
