"""The trie of shared conversation openings: how many conversations start alike, and what storing a start once saves.

A node is a distinct sequence of first turns. Its key is a sum of hashes of
(place, role, text), one for each turn, so all keys of a conversation come from
one running sum and the key above is a subtraction.

Totals of subtrees climb the trie by time-forward processing. Nodes are sorted
by depth from the bottom up; each sends its totals to the node above through a
priority queue, which has them ready when that node's turn comes. This runs in
shards: a shard root is the first node on a path with at most a 1024th of all
conversations, and everything below it lies in one task. The nodes above the
shard roots are at most 1024 on each level. They go through the same process
last, starting from the totals of the shards.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.durable import cut
from marketlens.functions.ordered import bucketed_prefix
from marketlens.llm.common import Batches

SHARDS, TURN_BUCKET, BLOCK = 1024, 256, 1000
WORD = r"[^\x20\x09-\x0D]+"
KEY = "decimal(38,0)"
NODE = f"depth bigint, key {KEY}, above {KEY}, conv_id bigint, n_convs bigint, "
TOTALS = "n_children bigint, n_leaves bigint, saved_tokens bigint"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, role, text and ``depth``, the place of each turn in its conversation from 1.

    Turns are in the order of ``turn``, null first, and where that is equal of
    role and text. Null roles and texts become empty. A long conversation is
    numbered in parts.
    """
    rows = turns.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    part = F.coalesce(F.floor(F.col("turn") / TURN_BUCKET), F.lit(-(2**60)))
    return bucketed_prefix(rows, "conv_id", order, part, False, None, "depth").drop("turn")


class SpillingQueue:
    """A priority queue that sorts what it holds and moves it to a file whenever there are ``limit`` entries in memory.

    The files are scratch space of the task and have no names; they are gone with it.
    """

    def __init__(self, limit: int = 500_000):
        self.limit = limit
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []

    def push(self, entry: tuple) -> None:
        heappush(self.heap, entry)
        if len(self.heap) >= self.limit:
            run = self._stored(sorted(self.heap))
            heappush(self.runs, (next(run), id(run), run))
            self.heap = []

    @staticmethod
    def _stored(entries: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()
        for at in range(0, len(entries), BLOCK):
            pickle.dump(entries[at : at + BLOCK], file)
        blocks = -(-len(entries) // BLOCK)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                for _ in range(blocks):
                    yield from pickle.load(file)

        return read()

    def take(self, first: tuple) -> Iterator[tuple]:
        """Removes and gives the entries that begin with ``first``, which must be the least ones left."""
        n = len(first)
        while self.heap and self.heap[0][:n] == first:
            yield heappop(self.heap)
        while self.runs and self.runs[0][0][:n] == first:
            entry, number, run = self.runs[0]
            following = next(run, None)
            if following is None:
                heappop(self.runs)
            else:
                heapreplace(self.runs, (following, number, run))
            yield entry


def _climb(batches: Batches) -> Batches:
    """Adds up subtrees. Rows come from the bottom up, with what other shards have sent them already."""
    queue = SpillingQueue()
    for batch in batches:
        totals = []
        columns = (batch.column(c).to_pylist() for c in ("depth", "key", "above", "root", "own", "n_children", "n_leaves", "saved_tokens"))
        for depth, key, above, root, own, children, leaves, saved in zip(*columns, strict=True):
            for *_, more_leaves, more_saved in queue.take((-depth, key)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves, saved = leaves or 1, saved + own
            totals.append((children, leaves, saved))
            if key != root:
                queue.push((1 - depth, above, leaves, saved))
        names = ["depth", "key", "above", "conv_id", "n_convs"]
        made = [pa.array(x, pa.int64()) for x in zip(*totals, strict=True)] if totals else [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in names), *made], [*names, "n_children", "n_leaves", "saved_tokens"]
        )


def _ends(batches: Batches) -> Batches:
    """Per node the digest of the conversations that end there, from rows sorted by node and conversation."""
    node, digest = None, None
    for batch in batches:
        out = []
        for depth, key, conv_id in zip(*(batch.column(c).to_pylist() for c in ("depth", "key", "conv_id")), strict=True):
            if (depth, key) == node:
                digest.update(b",%d" % conv_id)
                continue
            if node:
                out.append((*node, digest.hexdigest()))
            node, digest = (depth, key), hashlib.sha256(b"%d" % conv_id)
        yield _ended(out)
    if node:
        yield _ended([(*node, digest.hexdigest())])


def _ended(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ((), (), ())
    types = pa.int64(), pa.decimal128(38, 0), pa.string()
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["depth", "key", "ends_sha256"])


def _totals(nodes: DataFrame, members: DataFrame, conversations: int) -> DataFrame:
    """Every node with the totals of its subtree: first within shards, then above them."""
    most = -(-conversations // SHARDS)
    own = F.col("words") * (F.col("n_convs") - 1)
    nothing = [F.lit(0).cast("bigint").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    light = nodes.where((F.col("n_convs") <= most) & (F.col("depth") > 0))
    roots = members.join(light.select("depth", "key"), ["depth", "key"]).groupBy("conv_id").agg(
        F.min_by("key", "depth").alias("root")
    )
    bottom_up = [F.col("depth").desc(), F.col("key")]
    sharded = light.join(roots, "conv_id").select("*", own.alias("own"), *nothing)
    below = cut(sharded.repartition("root").sortWithinPartitions(*bottom_up).mapInArrow(_climb, NODE + TOTALS))
    tops = below.join(roots.select(F.col("root").alias("key")).distinct(), "key", "left_semi")
    sent = tops.groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("key")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    upper = nodes.where((F.col("n_convs") > most) | (F.col("depth") == 0)).join(sent, ["depth", "key"], "left")
    upper = upper.fillna(0, ["n_children", "n_leaves", "saved_tokens"]).select(
        "*", own.alias("own"), F.when(F.col("depth") == 0, F.col("key")).alias("root")
    )
    return below.unionByName(upper.repartition(1).sortWithinPartitions(*bottom_up).mapInArrow(_climb, NODE + TOTALS))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and ends_sha256.

    Needs conv_id, turn, role and text; other columns are ignored.
    ``conversations`` (conv_id) adds those without turns, which end at the
    root. A node goes by the smallest conv_id that starts with its turns and by
    its depth; the root has depth 0 and no parent. ``saved_tokens`` are the
    words that need not be stored again where conversations share a turn of
    the subtree. ``ends_sha256`` is the digest of the ids of conversations that
    end at the node, ascending and joined by commas.

    Turns without a conv_id belong to no conversation and are left out. Repeated
    rows are turns of their own. Without conversations there are no nodes.
    """
    placed = numbered_turns(turns.where("conv_id is not null"))
    value = F.xxhash64("depth", "role", "text").cast(KEY) * F.lit(2**32) + F.hash("text", "role", "depth")
    hashed = placed.select("conv_id", "depth", value.cast(KEY).alias("value"), F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"))
    part = F.floor(F.col("depth") / TURN_BUCKET)
    members = cut(bucketed_prefix(hashed, "conv_id", [F.col("depth")], part, False, "value", "key"))
    ids = members.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("bigint")).where("conv_id is not null"))
    ids = cut(ids.distinct())
    top = F.lit(0).cast(KEY)
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("bigint").alias("depth"), top.alias("key"), F.lit(None).cast(KEY).alias("above"), "conv_id", "n_convs",
        F.lit(0).cast("bigint").alias("words"),
    )
    nodes = members.groupBy("depth", "key").agg(
        (F.col("key") - F.max("value")).cast(KEY).alias("above"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.max("words").alias("words"),
    )
    nodes = cut(nodes.unionByName(root))
    last = members.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.max_by("key", "depth").alias("key"))
    ends = ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("key", top).alias("key"))
    ended = ends.repartition("depth", "key").sortWithinPartitions("depth", "key", "conv_id").mapInArrow(
        _ends, f"depth bigint, key {KEY}, ends_sha256 string"
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    totals = _totals(nodes, members, ids.count()).join(parents, ["depth", "above"], "left").join(ended, ["depth", "key"], "left")
    return totals.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
