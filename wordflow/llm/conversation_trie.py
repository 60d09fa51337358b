"""The prefix tree of conversations: which openings conversations share, and what that saves.

Conversations are cut into shards by their opening, so that a shard holds whole subtrees.
Each task packs its shards into a double array: a node is a cell, the child by turn ``t``
of node ``s`` is cell ``base[s] + t`` if ``check`` of that cell names ``s``. Turns are
numbered densely inside the task, in the order in which the tree meets them, so siblings
have neighbouring numbers and the arrays stay dense.

An opening under which too many turns lie is no shard by itself: its conversations are cut
after twice as many turns. Nodes above the cuts are met by several tasks. Those tasks report
parts of their figures, which are merged over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wordflow.llm.textarrays import mix
from wordflow.session import materialize

#: Openings with more turns than this under them are divided further; also the turns packed into one array at least.
SHARD_TURNS = 100_000
#: Conversation ids hashed at a time: those in one range of this width.
ID_RANGE = 1000
NO_ENDS = hashlib.sha256(b"").hexdigest()
WORD = r"[^\x20\x09-\x0D]+"

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = (
    "node long, parent long, depth long, shared boolean, parent_shared boolean, tokens long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class DoubleArray:
    """A trie in two arrays that grow as needed; cell 0 is the root."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(64, dtype=np.int64), np.full(64, -1, dtype=np.int64)
        self.check[0] = 0
        self.low = self.top = 1

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, dtype=np.int64)])

    def _free(self, n: int) -> np.ndarray:
        """The ``n`` lowest free cells."""
        width = n + 64
        while True:
            self._reach(self.low + width)
            free = np.flatnonzero(self.check[self.low : self.low + width] < 0)[:n] + self.low
            if len(free) == n:
                return free
            width *= 2

    def _place(self, turns: np.ndarray) -> int:
        """A base under which the cells of all ``turns`` (ascending) are free."""
        gaps = turns - turns[0]
        if len(turns) <= 256:
            free = self._free(256)
            self._reach(free[-1] + gaps[-1] + 1)
            fits = (self.check[free[:, None] + gaps] < 0).all(axis=1)
            if fits.any():
                return free[np.argmax(fits)] - turns[0]
        return self.top - turns[0]

    def add(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Add children and return their cells; sorted by parent and turn, all of a parent at once."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(np.append(starts, len(parents)))
        for start, n in zip(starts[counts > 1], counts[counts > 1]):
            own = turns[start : start + n]
            base = self._place(own)
            self._reach(base + own[-1] + 1)
            self.base[parents[start]] = base
            self.check[base + own] = parents[start]
            self.top = max(self.top, base + own[-1] + 1)
        single = starts[counts == 1]
        if len(single):
            cells = self._free(len(single))
            self.base[parents[single]] = cells - turns[single]
            self.check[cells] = parents[single]
            self.low = cells[-1] + 1
            self.top = max(self.top, self.low)
        return self.step(parents, turns)

    def step(self, cells: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``cells`` by ``turns``; -1 where there is none."""
        to = self.base[cells] + turns
        inside = (to >= 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == cells) & (to > 0), to, -1)


def _whole_shards(batches: Iterator[pa.RecordBatch], turns: int) -> Iterator[pa.Table]:
    """Regroup rows sorted by ``shard`` into tables of about ``turns`` turns that divide no shard."""
    held, size, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        shard = batch.column("shard").to_numpy()
        begins = np.flatnonzero(np.append(shard[0] != last, shard[1:] != shard[:-1]))
        before = np.append(0, np.cumsum(batch.column("length").to_numpy()))
        start, last = 0, shard[-1]
        while len(full := begins[size + before[begins] - before[start] >= turns]):
            held.append(batch.slice(start, full[0] - start))
            yield pa.Table.from_batches(held)
            held, size, start, begins = [], 0, full[0], begins[begins > full[0]]
        held.append(batch.slice(start))
        size += before[-1] - before[start]
    if held:
        yield pa.Table.from_batches(held)


def _numbered(ids: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Dense numbers of turns, in the order of their first place from the root down."""
    order = np.argsort(depth, kind="stable")
    _, first, code = np.unique(ids[order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), dtype=np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    out = np.empty(len(ids), dtype=np.int64)
    out[order] = rank[code]
    return out


def shard_nodes(table: pa.Table) -> pa.RecordBatch:
    """The nodes of the trie of some whole shards, with figures of their subtrees.

    Nodes above a shard's cut are marked as shared: their figures hold only what this
    trie has below the cut, as other shards may have more.
    """
    length, members, first_conv, cut = (table.column(name).to_numpy() for name in ("length", "members", "conv_id", "cut"))
    ids, tokens = (pa.chunked_array([c.flatten() for c in table.column(name).chunks]).to_numpy() for name in ("ids", "tokens"))
    begin = np.append(0, np.cumsum(length))[:-1]
    turns = _numbered(ids, np.arange(len(ids)) - np.repeat(begin, length))

    trie = DoubleArray()
    at = np.zeros(len(length), dtype=np.int64)
    found = {name: [] for name in ("cell", "parent", "node", "tokens", "depth", "shared", "conv_id", "n_convs")}
    nodes_at, last = np.zeros(1, dtype=np.uint64), np.full(1, -1, dtype=np.int64)
    live, depth = np.arange(len(length)), 0
    while True:
        # ``live`` are the conversations that reach this depth; ``at`` is the cell where each stands.
        cells, where, place = np.unique(at[live], return_index=True, return_inverse=True)
        n, conv = np.zeros(len(cells), dtype=np.int64), np.full(len(cells), np.iinfo(np.int64).max)
        np.add.at(n, place, members[live])
        np.minimum.at(conv, place, first_conv[live])
        one = live[where]
        if depth:
            parents = trie.check[cells]
            own = ids[begin[one] + depth - 1].view(np.uint64)
            keys = mix((nodes_at[np.searchsorted(found["cell"][-1], parents)] ^ own) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(depth))
        else:
            parents, keys = np.zeros(1, dtype=np.int64), nodes_at
        spent = tokens[begin[one] + depth - 1] if depth else np.zeros(1, dtype=np.int64)
        level = (cells, parents, keys, spent, np.full(len(cells), depth), depth < cut[one], conv, n)
        for values, new in zip(found.values(), level):
            values.append(new)
        nodes_at = keys
        last = np.append(last, np.full(max(0, len(trie.check) - len(last)), -1))
        ending = live[length[live] == depth]
        last[at[ending]] = ending
        live, depth = live[length[live] > depth], depth + 1
        if not len(live):
            break
        turn = turns[begin[live] + depth - 1]
        edges = np.unique(np.stack([at[live], turn]), axis=1)
        trie.add(edges[0], edges[1])
        at[live] = trie.step(at[live], turn)

    size = len(trie.check)
    leaves, saved, children, convs, shared, keys = (np.zeros(size, dtype=np.int64) for _ in range(6))
    for cells, parents, node, spent, _, above, conv, n in reversed(list(zip(*found.values()))):
        whole, own = ~above, cells[~above]
        leaves[own] += children[own] == 0
        saved[own] += ((n - 1) * spent)[whole]
        convs[cells], shared[cells], keys[cells] = conv, above, node.view(np.int64)
        if len(parents) and cells[0] != 0:
            for total, value in ((leaves, leaves[own]), (saved, saved[own]), (children, 1)):
                np.add.at(total, parents[whole], value)
    cells, parents, _, spent, depths, above, conv, n = (np.concatenate(values) for values in found.values())
    digests = table.column("ends_sha256").to_pylist()
    last = np.append(last, np.full(size - len(last), -1))
    values = [
        keys[cells], keys[parents], depths, above, shared[parents] > 0, spent, conv, convs[parents],
        n, children[cells], leaves[cells], saved[cells], [digests[i] if i >= 0 else NO_ENDS for i in last[cells]],
    ]
    names = [field.split()[0] for field in _NODES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined pieces of each path; rows are sorted by path and place."""
    path, running = None, None
    for batch in batches:
        done = []
        for own, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own == path:
                running.update(b"," + piece.encode())
                continue
            if running:
                done.append((path, running.hexdigest()))
            path, running = own, hashlib.sha256(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], names=["path", "ends_sha256"])
    if running:
        yield pa.RecordBatch.from_pydict({"path": [path], "ends_sha256": [running.hexdigest()]})


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation as the hashes of its turns, and their words; the texts stay behind."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("at"))
    if conversations is not None:
        empty = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(empty, allowMissingColumns=True)
    path = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    return path.select("conv_id", F.col("at.id").alias("ids"), F.col("at.tokens").alias("tokens")).withColumn(
        "path", F.xxhash64("ids", F.size("ids"))
    )


def _cuts(distinct: DataFrame, shard_turns: int) -> DataFrame:
    """After how many turns paths with crowded openings are cut; openings are tried at 1, 2, 4, 8... turns."""
    openings = F.expr("transform(sequence(0, length(bin(length)) - 1), k -> struct(k, xxhash64(slice(ids, 1, shiftleft(1, k)), k) AS opening))")
    tried = distinct.where("length > 0").select("path", "length", F.explode(openings).alias("at")).select("path", "length", "at.*")
    crowded = tried.groupBy("opening").agg(F.sum("length").alias("turns")).where(F.col("turns") > shard_turns)
    return tried.join(crowded, "opening").groupBy("path").agg(F.expr("shiftleft(1, max(k) + 1)").alias("cut"))


def _merged(nodes: DataFrame) -> DataFrame:
    """The shared nodes, with the figures of all shards and of the shared nodes beneath them."""
    upper = nodes.where("shared").groupBy("node").agg(
        *(F.min(name).alias(name) for name in ("parent", "depth", "tokens", "conv_id")),
        *(F.sum(name).alias(name) for name in _SUMS),
        F.coalesce(F.min(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    upper = materialize(upper.withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))), "shared-nodes")
    children = upper.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("more"))
    count = F.col("n_children") + F.coalesce("more", F.lit(0))
    upper = upper.join(children, "node", "left").withColumn("n_children", count)
    leaf = (F.col("n_children") == 0).cast("long")
    upper = upper.withColumn("n_leaves", F.col("n_leaves") + leaf).withColumn(
        "saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("tokens")
    )
    upper = materialize(upper.withColumn("above", F.col("parent")), "shared-figures")
    # Each pass doubles how far down the sums reach: a node takes the sums of those that end where its own reach ends.
    for _ in range((upper.agg(F.max("depth")).first()[0] or 0).bit_length()):
        below = upper.groupBy(F.col("above").alias("node")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        higher = upper.select(F.col("node").alias("above"), F.col("above").alias("next"))
        upper = upper.join(below, "node", "left").join(higher, "above", "left").withColumns(
            {
                "n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)),
                "saved_tokens": F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0)),
                "above": F.col("next"),
            }
        )
        upper = materialize(upper.drop("more_leaves", "more_saved", "next"), "shared-figures")
    return upper


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns follow their number,
    null first, and equal numbers a hash of role and text. A null role or text counts as
    empty. ``conversations`` may name further ``conv_id`` without turns. Rows without
    ``conv_id`` are left out; without any conversation the result is empty.

    Returns ``conv_id`` (the smallest that opens so), ``depth`` (turns), ``parent_conv_id``
    (that of the opening one turn shorter), ``n_convs``, ``n_children`` (distinct next
    turns), ``n_leaves`` (openings in the subtree that nothing continues), ``saved_tokens``
    (words that need no second pass if every opening of the subtree is read once) and
    ``ends_sha256`` (of the ascending, comma-joined ids of the conversations that end here).
    Turns are told apart by a 64-bit hash. The hashes of one conversation, 16 bytes a turn,
    must fit into a task.
    """
    paths = materialize(_paths(turns, conversations), "conversation-paths")
    distinct = paths.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("members"),
        *(F.any_value(name).alias(name) for name in ("ids", "tokens")),
    )
    distinct = materialize(distinct.withColumn("length", F.size("ids").cast("long")), "distinct-conversations")

    in_range = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    pieces = paths.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("at")).agg(F.array_join(in_range, ",").alias("piece"))
    pieces = pieces.repartition("path").sortWithinPartitions("path", "at").select("path", "piece")
    ends = pieces.mapInArrow(_digests, "path long, ends_sha256 string")

    cut: Column = F.coalesce("cut", F.lit(1))
    shards = (
        distinct.join(ends, "path")
        .join(materialize(_cuts(distinct, shard_turns), "crowded-openings"), "path", "left")
        .withColumn("cut", cut)
        .withColumn("shard", F.xxhash64(F.slice("ids", F.lit(1), F.col("cut"))))
        .drop("path")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for table in _whole_shards(batches, shard_turns):
                yield shard_nodes(table)

    nodes = materialize(shards.mapInArrow(build, _NODES), "trie-nodes")
    upper = _merged(nodes)
    out = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    firsts = materialize(upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("first")), "shared-firsts")
    below = nodes.where("NOT shared AND parent_shared").join(firsts, "parent").withColumn("parent_conv_id", F.col("first"))
    top = upper.join(firsts, "parent", "left").withColumn("parent_conv_id", F.col("first"))
    return nodes.where("NOT shared AND NOT parent_shared").select(out).union(below.select(out)).union(top.select(out))
