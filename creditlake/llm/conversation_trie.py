"""Prefix trie over conversations: which openings are shared, and what sharing them saves.

Conversations are sorted by their sequence of turns, so those with a common opening are
neighbours. Each task reads its stretch of that order in runs and writes every run's trie as
balanced parentheses, a node being an opening one and its subtree all up to the closing one.
On that sequence, findclose over blocks of least excess delimits subtrees, counting "()" pairs
gives their leaves, and cumulative arrays give their conversations and savings.

Only the first and the last path of a run, its spines, can go on in the next run. All counts
of a node add up over runs, apart from what two neighbouring runs both counted on the path
that they share; that is taken off again when the spines are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.staging import staged
from creditlake.llm.text_hash import BASE, mixed

#: Turns in a run, the part of the order whose trie a task holds at once.
RUN_TURNS = 1 << 18
#: Range of conv_id whose members are listed in one value.
ID_RANGE = 1024
_NONE = np.iinfo(np.int64).max

COUNTS = "a long, b long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends binary"
NODES = f"{COUNTS}, parent_a long, parent_b long, parent_conv_id long, run long, size long, on_first boolean, on_last boolean"


def turn_sequences(turns: DataFrame) -> DataFrame:
    """One row per conv_id of turns(conv_id, turn, role, text), with the array `turns` in order.

    An element holds a 128-bit key of role and text, and the text's length in code points. Null
    roles and texts count as empty. Null turn numbers come first; equal ones are ordered by role
    and text. The keys of one conversation (24 bytes a turn) have to fit one row.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turn = F.struct(F.row_number().over(order).alias("at"), F.xxhash64("role", "text").alias("a"),
                    F.xxhash64(F.lit("b"), "role", "text").alias("b"), F.char_length("text").alias("size"))
    ordered = F.sort_array(F.collect_list("turn"))
    return (rows.select("conv_id", turn.alias("turn")).groupBy("conv_id")
            .agg(F.transform(ordered, lambda t: F.struct(t.a.alias("a"), t.b.alias("b"), t.size.alias("size"))).alias("turns")))


def find_close(excess: np.ndarray, opened: np.ndarray) -> np.ndarray:
    """Where the parentheses opened at these places close: the first later place of lower excess.

    Blocks of 1, 2, 4, ... places know their least excess. Each search climbs to the first block
    that goes low enough, and descends to the place in it.
    """
    blocks = [excess]
    while len(blocks[-1]) > 1:
        below = blocks[-1] if len(blocks[-1]) % 2 == 0 else np.append(blocks[-1], _NONE)
        blocks.append(np.minimum(below[::2], below[1::2]))
    level, at, height = excess[opened], opened + 1, np.full(len(opened), -1)
    climbing = np.arange(len(opened))
    for h, least in enumerate(blocks):
        second = climbing[at[climbing] % 2 == 1]
        low = least[at[second]] < level[second]
        height[second[low]] = h
        at[second[~low]] += 1
        climbing = climbing[height[climbing] < 0]
        at[climbing] >>= 1
    for h in range(len(blocks) - 2, -1, -1):
        inside = np.flatnonzero(height > h)
        at[inside] *= 2
        at[inside] += blocks[h][at[inside]] >= level[inside]
    return at


def _least_in(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of values[start:end] for each pair, from minima over spans of 1, 2, 4, ..."""
    least, span, result = values, 1, np.empty(len(start), values.dtype)
    exponent = np.frexp((end - start).astype(float))[1] - 1
    for e in range(int(exponent.max()) + 1):
        those = np.flatnonzero(exponent == e)
        result[those] = np.minimum(least[start[those]], least[end[those] - span])
        least = np.minimum(least[:-span], least[span:]) if len(least) > span else least
        span *= 2
    return result


def _run_trie(run: int, lengths: np.ndarray, keys: np.ndarray, sizes: np.ndarray,
              convs: np.ndarray, firsts: np.ndarray, ends: list[bytes]) -> pa.RecordBatch:
    """The nodes of distinct, sorted paths of turns, in preorder; the root has depth 0."""
    starts = np.cumsum(lengths) - lengths
    path = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(path)) - starts[path]
    # A turn is a new node unless it and all turns before it stand in the previous path too.
    shared = (path > 0) & (at < lengths[path - 1])
    shared[shared] = (keys[starts[path[shared] - 1] + at[shared]] == keys[shared]).all(axis=1)
    parting, first_unlike = np.unique(path[~shared], return_index=True)
    common = lengths.copy()
    common[parting] = at[~shared][first_unlike]
    new = at >= common[path]

    depth = np.concatenate([[0], at[new] + 1])
    size = np.concatenate([[0], sizes[new]])
    n = len(depth)
    node = np.arange(n)
    ids = np.zeros((n, 2), np.int64)
    for k in range(2):
        sums = np.zeros(len(path) + 1, np.uint64)
        np.cumsum(mixed(np.ascontiguousarray(keys[:, k]).view(np.uint64) + at.astype(np.uint64) * np.uint64(BASE)), out=sums[1:])
        ids[1:, k] = (sums[1:] - sums[starts[path]])[new].view(np.int64)

    opened = 2 * node - depth
    parentheses = np.full(2 * n, -1)
    parentheses[opened] = 1
    excess = parentheses.cumsum()
    closed = find_close(excess, opened)
    after = (closed + 1 + excess[closed]) // 2  # the first node behind the subtree
    pairs = np.concatenate([[0], ((parentheses[:-1] == 1) & (parentheses[1:] == -1)).cumsum()])

    def subtree_sum(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], values.cumsum()])
        return total[after] - total[node]

    last = np.where(lengths > 0, new.cumsum()[starts + lengths - 1] if len(new) else 0, 0)
    ending, first = np.zeros(n, np.int64), np.full(n, _NONE)
    ending[last], first[last] = convs, firsts
    n_convs, first = subtree_sum(ending), _least_in(first, node, after)
    place = np.sort(depth * (n + 1) + node)
    parent = place[np.searchsorted(place, (depth[1:] - 1) * (n + 1) + node[1:]) - 1] % (n + 1)
    digests = np.full(n, None, object)
    digests[last] = ends
    on_first, on_last = node <= lengths[0], after == n
    open_parent = np.concatenate([[False], (on_first | on_last)[parent]])
    parent = np.concatenate([[0], parent])
    columns = {
        "a": ids[:, 0], "b": ids[:, 1], "depth": depth, "conv_id": first, "n_convs": n_convs,
        "n_children": np.bincount(parent[1:], minlength=n), "n_leaves": pairs[closed] - pairs[opened],
        "saved_tokens": subtree_sum((n_convs - 1) * size), "ends": pa.array(digests, pa.binary()),
        "parent_a": pa.array(ids[parent, 0], mask=~open_parent), "parent_b": pa.array(ids[parent, 1], mask=~open_parent),
        "parent_conv_id": pa.array(first[parent], mask=open_parent | (node == 0)),
        "run": np.full(n, run), "size": size, "on_first": on_first, "on_last": on_last,
    }
    return pa.RecordBatch.from_pydict(columns)


def _tries(run_turns: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One trie for each run of sorted rows(turns, n, first, ids); rows of equal turns are one path."""
        run = TaskContext.get().partitionId() << 33
        paths: list[list] = []  # keys, sizes, conversations, smallest conv_id, digest of their ids
        held, known = 0, None

        def trie() -> pa.RecordBatch:
            keys, sizes, convs, firsts, digests = zip(*paths, strict=True)
            return _run_trie(run, np.array([len(k) for k in keys]), np.concatenate(keys), np.concatenate(sizes).astype(np.int64),
                             np.array(convs), np.array(firsts), [d.digest() for d in digests])

        for batch in batches:
            turns = batch.column("turns")
            values, offsets = turns.values, turns.offsets.to_numpy()
            keys = np.stack([values.field("a").to_numpy(), values.field("b").to_numpy()], axis=1)
            sizes = values.field("size").to_numpy()
            rest = (batch.column(c).to_pylist() for c in ("n", "first", "ids"))
            for start, end, n, first, ids in zip(offsets[:-1], offsets[1:], *rest, strict=True):
                path = keys[start:end]
                content = path.tobytes()
                if content == known:
                    paths[-1][2] += n
                    paths[-1][3] = min(paths[-1][3], first)
                    paths[-1][4].update(b"," + ids.encode())
                    continue
                if held >= run_turns:
                    yield trie()
                    paths, held, run = [], 0, run + 1
                paths.append([path, sizes[start:end], n, first, sha256(ids.encode())])
                held, known = held + len(path) + 1, content
        if paths:
            yield trie()

    return build


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What neighbouring runs both counted on the path they share, as counts to be added.

    Reads the spines in order of run and depth and holds two of them.
    """
    names = ("run", "a", "b", "size", "on_first", "on_last")
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in names), strict=True))
    before: list[tuple] = []
    for _, spine in groupby(rows, key=lambda row: row[0]):
        spine = list(spine)
        first, last = [r[1:4] for r in spine if r[4]], [r[1:4] for r in spine if r[5]]
        depth = 0
        while depth < min(len(before), len(first)) and before[depth] == first[depth]:
            depth += 1
        if depth:
            shared = before[:depth]
            sizes = np.array([s for _, _, s in shared])
            yield pa.RecordBatch.from_pydict({
                "a": pa.array([a for a, _, _ in shared], pa.int64()), "b": pa.array([b for _, b, _ in shared], pa.int64()),
                "depth": np.arange(depth), "conv_id": pa.nulls(depth, pa.int64()), "n_convs": np.zeros(depth, np.int64),
                "n_children": -(np.arange(depth) < depth - 1).astype(np.int64),
                # The path ended in the run before and goes on in this one.
                "n_leaves": np.full(depth, -int(depth == len(before))),
                "saved_tokens": sizes[::-1].cumsum()[::-1], "ends": pa.nulls(depth, pa.binary()),
            })
        before = last


def prefix_trie(conversations: DataFrame, run_turns: int = RUN_TURNS) -> DataFrame:
    """The nodes of the prefix trie of conversations(conv_id, turns), as turn_sequences gives them.

    A node is a distinct sequence of first turns; conversations that begin with it are its
    members, all of them those of the root at depth 0. Returns for each node: conv_id, its
    smallest member; depth; parent_conv_id, the parent's conv_id, null for the root; n_convs;
    n_children; n_leaves and saved_tokens, the childless nodes in its subtree and the code points
    that storing each of the subtree's texts once saves; ends_sha256, the hex digest of the
    comma-joined ascending ids of the conversations that end there.

    conv_id is unique and not null. Equal conversations are one path, counted before the sort;
    a conversation without turns is a member of the root alone. Without any there are no nodes.
    Savings are counted in code points of the last turn's text.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = (conversations.groupBy("turns", F.floor(F.col("conv_id") / ID_RANGE).alias("piece"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), ids.alias("ids")))
    ordered = (pieces.withColumn("path", F.transform("turns", lambda t: t.a)).repartitionByRange("path")
               .sortWithinPartitions("turns", "piece").select("turns", "n", "first", "ids"))
    nodes = staged(ordered.mapInArrow(_tries(run_turns), NODES), "trie")

    # Two paths a run, that is few rows for each RUN_TURNS turns.
    spines = nodes.where("on_first or on_last")
    in_order = spines.select("run", "depth", "a", "b", "size", "on_first", "on_last").repartition(1).sortWithinPartitions("run", "depth")
    partial = spines.drop("parent_conv_id", "run", "size", "on_first", "on_last")
    seams = in_order.mapInArrow(_seams, COUNTS).withColumns({"parent_a": F.lit(None).cast("long"), "parent_b": F.lit(None).cast("long")})
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = staged(partial.unionByName(seams).groupBy("a", "b", "depth")
                    .agg(F.min("conv_id").alias("conv_id"), *sums, *(F.max(c).alias(c) for c in ("ends", "parent_a", "parent_b"))), "trie")

    inner = nodes.where("not on_first and not on_last").drop("run", "size", "on_first", "on_last")
    parents = merged.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("_parent"))
    both = inner.unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long"))).join(parents, ["parent_a", "parent_b"], "left")
    return both.select("conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), "n_convs", "n_children",
                       "n_leaves", "saved_tokens", F.coalesce(F.lower(F.hex("ends")), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
