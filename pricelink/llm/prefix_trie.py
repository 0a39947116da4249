"""The tree of shared beginnings of conversations.

Conversations that start with the same turns share nodes, so training on the tree reads every shared
beginning once.  A node is known by a digest of its turns.  The tree is cut below the nodes that many
conversations pass: what hangs from such a cut is a small subtree, and subtrees are dealt to shards.
A shard gives each digest a slot by a minimal perfect hash, scatters its counts into flat arrays by
slot, and adds them up through an array of parent slots from the deepest nodes to the top.  The few
nodes above the cuts are added up last, in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelink.llm.tables import ready_for_python, saved

PASSED = 256          # conversations that pass a node in a shard at most, unless there are too many others
MOST_FREQUENT = 100_000  # nodes above the cuts at most
SHARD_ROWS = 4096     # turns in a shard on average
CHUNK_BITS = 10       # ids that differ in so many low bits only are joined before a node's ids are hashed in order

NODE = ["node", "more"]              # 128 bits that name a sequence of turns
PARENT = ["parent", "parent_more"]
_COUNTS = "n_convs long, n_children long, n_leaves long, saved_tokens long"
_NODES = f"conv_id long, depth int, parent_conv_id long, {_COUNTS}, ends_sha256 string, " \
         "node long, more long, parent long, parent_more long, is_top boolean"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


class Slots:
    """A minimal perfect hash: each of n distinct digests (rows of two numbers) has a slot of its own below n.

    Digests that meet no other in a table twice their number get their slots there; the others try
    again in the next, smaller table.
    """

    def __init__(self, digests: np.ndarray):
        self.tables: list[np.ndarray] = []
        self.digests = np.empty_like(digests)
        taken = 0
        while len(digests):
            size = 2 * len(digests)
            at = self._at(digests, len(self.tables), size)
            alone = np.bincount(at, minlength=size) == 1
            self.tables.append(np.where(alone, np.cumsum(alone) - 1 + taken, -1))
            slots = self.tables[-1][at]
            self.digests[slots[slots >= 0]] = digests[slots >= 0]
            taken += np.count_nonzero(alone)
            digests = digests[slots < 0]

    @staticmethod
    def _at(digests: np.ndarray, table: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ (digests[:, 1] * np.uint64(2 * table + 1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def of(self, digests: np.ndarray) -> np.ndarray:
        """The slots of ``digests``, -1 for those that have none: each is compared with the one at its slot."""
        slots, open_ = np.full(len(digests), -1, np.int64), np.arange(len(digests))
        for k, table in enumerate(self.tables):
            found = table[self._at(digests[open_], k, len(table))]
            slots[open_] = found
            open_ = open_[found < 0]
        if len(self.digests):
            slots[(self.digests[slots] != digests).any(axis=1)] = -1
        return slots


def _digests(table: pa.Table, names: list[str]) -> np.ndarray:
    return np.stack([table[c].fill_null(0).to_numpy() for c in names], axis=1).view(np.uint64)


def add_up(parent: np.ndarray, depth: np.ndarray, *sums: np.ndarray) -> None:
    """Adds the value of every slot to all slots above it, for each of the arrays ``sums`` in place."""
    order = np.argsort(-depth, kind="stable")
    order = order[parent[order] >= 0]
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        for values in sums:
            np.add.at(values, parent[level], values[level])


def _finished(nodes: pa.Table, slots: Slots, conv_id: np.ndarray, n_convs: np.ndarray, tokens: np.ndarray, below: list[np.ndarray],
              ends: list[str | None]) -> pa.Table:
    """The nodes of a part of the tree in slot order, given what hangs ``below`` it: children, leaves and
    saved tokens."""
    parent = slots.of(_digests(nodes, PARENT))
    depth = nodes["depth"].to_numpy()
    parent[depth == 0] = -1
    inside = parent >= 0
    children = below[0] + np.bincount(parent[inside], minlength=len(depth))
    leaves = below[1] + (children == 0)
    saved_tokens = below[2] + (n_convs - 1) * tokens
    add_up(parent, depth, leaves, saved_tokens)
    above = pa.array(conv_id[parent], mask=~inside)
    columns = [conv_id, depth, above, n_convs, children, leaves, saved_tokens, pa.array(ends, pa.string()), *[nodes[c] for c in NODE + PARENT],
               ~inside & (depth > 0)]
    return pa.table(columns, names=[c.split()[0] for c in _NODES.split(", ")])


def _shard(rows: pa.Table) -> pa.Table:
    """The nodes of whole subtrees from the turns that pass them."""
    digests = _digests(rows, NODE)
    order = np.lexsort(digests.T)
    first = order[np.r_[True, (digests[order[1:]] != digests[order[:-1]]).any(axis=1)]]
    slots = Slots(digests[first])
    at, ids, n = slots.of(digests), rows["conv_id"].to_numpy(), len(first)
    n_convs = np.bincount(at, minlength=n)
    conv_id = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(conv_id, at, ids)
    row_of = np.empty(n, np.int64)
    row_of[at] = np.arange(len(at))
    nodes = rows.take(row_of)
    ending = np.flatnonzero(rows["ends"].to_numpy())
    ending = ending[np.lexsort((ids[ending], at[ending]))]
    ends: list[str | None] = [None] * n
    for group in np.split(ending, np.flatnonzero(np.diff(at[ending])) + 1):
        if len(group):
            ends[at[group[0]]] = hashlib.sha256(",".join(map(str, ids[group].tolist())).encode()).hexdigest()
    return _finished(nodes, slots, conv_id, n_convs, nodes["tokens"].to_numpy(), [np.zeros(n, np.int64)] * 3, ends)


def _crown(nodes: pa.Table) -> pa.Table:
    """The nodes above the cuts from their own counts and those of the subtrees below."""
    digests = _digests(nodes, NODE)
    slots = Slots(digests)
    nodes = nodes.take(np.argsort(slots.of(digests)))
    below = [nodes[c].fill_null(0).to_numpy() for c in ("n_children", "n_leaves", "saved_tokens")]
    return _finished(nodes, slots, *[nodes[c].to_numpy() for c in ("conv_id", "n_convs", "tokens")], below, nodes["ends_sha256"].to_pylist())


def paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation at every node that it passes, the textless root included: ``conv_id``, ``depth``, the
    digests of the node and its parent, ``tokens`` (characters of the node's last text) and ``ends``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.char_length(text).cast("long").alias("tokens"),
        F.xxhash64(role, F.lit(0), text).alias("a"), F.xxhash64(F.lit(1), role, F.lit(0), text).alias("b"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = said.withColumn("depth", F.row_number().over(order)).withColumn("ends", F.lead("tokens").over(order).isNull())
    # The digest of a sequence combines hashes of its turns, each hashed with its place.
    placed = placed.withColumn("a", F.xxhash64("depth", "a", "b")).withColumn("b", F.xxhash64("b", "depth", "a"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passed = placed.withColumn("node", F.bit_xor("a").over(so_far)).withColumn("more", F.bit_xor("b").over(so_far))
    passed = passed.select("conv_id", "depth", *NODE, F.col("node").bitwiseXOR(F.col("a")).alias("parent"),
                           F.col("more").bitwiseXOR(F.col("b")).alias("parent_more"), "tokens", "ends")
    passed = saved(passed)
    starts = passed.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct().join(starts, "conv_id", "left_anti")
        starts = starts.unionByName(silent.withColumn("ends", F.lit(True)))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    return passed.unionByName(starts.select("conv_id", F.lit(0).alias("depth"), zero.alias("node"), zero.alias("more"),
                                            none.alias("parent"), none.alias("parent_more"), zero.alias("tokens"), "ends"))


def _hashed_in_order(ends: DataFrame) -> DataFrame:
    """``node``, ``more`` and ``ends_sha256`` from ``conv_id`` of those that end there.  A digest is sequential, so
    a node's ids pass one task, but joined to strings of up to 1024 ids and never all at once."""
    chunks = ends.groupBy(*NODE, F.shiftright("conv_id", CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        done = lambda: pa.RecordBatch.from_pylist([{"node": name[0], "more": name[1], "ends_sha256": state.hexdigest()}])
        for b in batches:
            for node, more, ids in zip(*[b.column(c).to_pylist() for c in (*NODE, "ids")]):
                if (node, more) == name:
                    state.update(f",{ids}".encode())
                    continue
                if name:
                    yield done()
                name, state = (node, more), hashlib.sha256(ids.encode())
        if name:
            yield done()

    ordered = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").select(*NODE, "ids")
    return ready_for_python(ordered).mapInArrow(of_batches, "node long, more long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, passed: int = PASSED) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id``: the smallest of the conversations that start so; ``depth``: its turns, 0 for the root;
    ``parent_conv_id``: the ``conv_id`` of the node one turn shorter; ``n_convs``: how many start so;
    ``n_children``; ``n_leaves``: nodes without children at or below it; ``saved_tokens``: characters that need no
    second reading, at or below it; ``ends_sha256``: a digest of the ids that end there, in order, joined
    by commas.

    Turns are ordered by ``turn``, missing ones first, and those with the same number by a hash of what
    they say.  A missing role or text is an empty one.  Turns without a ``conv_id`` are left out.
    ``conversations`` (``conv_id``) adds those that may have no turns.  Without any conversation there is no node.
    """
    every = saved(paths(turns, conversations))
    total = every.count()
    # Nodes that over a hundred-thousandth of all rows pass are fewer than that number.
    passed = max(passed, total // MOST_FREQUENT)
    frequent = saved(every.groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                              F.first("tokens").alias("tokens"), *[F.first(c).alias(c) for c in PARENT])
                     .where(F.col("n_convs") > passed))
    above = F.broadcast(frequent.select(*NODE))  # at most MOST_FREQUENT rows
    # A conversation belongs to one subtree, named by its first node below the cuts.
    of_conversation = Window.partitionBy("conv_id").orderBy("depth")
    rare = (every.join(above, NODE, "left_anti")
            .withColumn("shard", F.pmod(F.first("node").over(of_conversation), F.lit(1 + total // SHARD_ROWS))))
    shards = saved(ready_for_python(rare).groupBy("shard").applyInArrow(lambda table: _shard(table), _NODES))
    tops = (shards.where("is_top").groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                                        F.sum("saved_tokens").alias("saved_tokens"))
            .withColumnsRenamed(dict(zip(PARENT, NODE))))
    ends = _hashed_in_order(every.where("ends").join(above, NODE, "left_semi"))
    crown = frequent.join(tops, NODE, "left").join(ends, NODE, "left").groupBy().applyInArrow(lambda table: _crown(table), _NODES)
    owners = F.broadcast(frequent.select(F.col("conv_id").alias("owner"), *[F.col(a).alias(b) for a, b in zip(NODE, PARENT)]))
    lower = shards.join(owners, PARENT, "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "owner"))
    out = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *[c.split()[0] for c in _COUNTS.split(", ")],
           F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")]
    return lower.select(*out).unionByName(crown.select(*out))
