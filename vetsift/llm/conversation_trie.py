"""The prefix tree of all conversations: what they share from their first turn on.

Every distinct sequence of first turns is a node, from the root (no turn) down. Conversations are dealt into shards, each
a range of their lexicographic order. A shard sorts its conversations as padded matrices of turn ids. Where a row
first differs from the row before it, nodes start at that depth and all deeper ones, so every count of a node is a sum
over a run of rows. Only nodes on the border of a shard go on in the next one; their parts are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetsift.llm.skew import join_spread
from vetsift.llm.turns import content_ids
from vetsift.session import materialise

# Turns that one shard holds on average, at most. This bounds a worker's memory.
SHARD_TURNS = 1 << 20
# Columns of a matrix. Longer conversations take several, so one long conversation doesn't widen all rows.
WIDTH = 32
# Conversation ids in one row of a border node's members, which can be more than fit in memory.
LISTED = 500
EMPTY_SHA = hashlib.sha256(b"").hexdigest()
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PART = (
    "shard int, part int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, node string, parent string, ends string"
)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id`` (the smallest conversation that begins with the node's turns), ``depth`` (their number),
    ``parent_conv_id`` (null for the root), ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves``
    (nodes without children at or below it), ``saved_tokens`` (over it and all nodes below: bytes of the last text times
    conversations but one, that is, what storing or computing shared turns once saves) and ``ends_sha256`` (SHA-256 of
    the ascending, comma-joined ids of the conversations that end there).

    Turns stand in the order of ``turn``, nulls first; rows of equal ``turn`` in a fixed order by their content. Repeated
    rows are turns of their own. A null role or text is empty. ``conversations`` (``conv_id``) may name conversations
    without any turn, which end at the root. Rows without ``conv_id`` belong to no conversation and are left out. No
    conversation gives no node. Other columns are ignored.
    """
    shards = _sorted_shards(_sequences(turns, conversations))
    parts = materialise(shards.mapInArrow(_node_parts(_first_rows(shards)), PART))
    border = parts.filter("node is not null").repartition("node").sortWithinPartitions("node", "shard", "part")
    border = materialise(border.mapInArrow(_joined_parts, PART))
    nodes = parts.filter("node is null").union(border)
    parents = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("border_parent"))
    return join_spread(nodes, parents, ["parent"], F.struct("conv_id", "depth")).select(
        "conv_id", "depth", F.coalesce("border_parent", "parent_conv_id").alias("parent_conv_id"), *COUNTS, "ends_sha256"
    )


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(conv_id, ids, sizes)``: two numbers a turn that stand for its role and text, and the bytes of its text."""
    a, b = content_ids()
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    turn = F.struct("turn", a.alias("a"), b.alias("b"), size.alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    ordered = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    pairs = F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"])))
    return ordered.select(F.col("conv_id").cast("long"), pairs.alias("ids"), F.col("turns.size").alias("sizes"))


def _sorted_shards(sequences: DataFrame) -> DataFrame:
    """The conversations in ranges of their order. Equal ones are told apart by id, so a very common one can span many."""
    sequences = materialise(sequences)
    spark = sequences.sparkSession
    turns = sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    count = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // SHARD_TURNS))
    return materialise(sequences.repartitionByRange(count, "ids", "conv_id").withColumn("shard", F.spark_partition_id()))


def _first_rows(shards: DataFrame) -> dict[int, list[int]]:
    """For each shard the first conversation after it: one row a shard comes to the driver."""
    rows = shards.groupBy("shard").agg(F.min("ids").alias("ids")).collect()
    rows.sort(key=lambda r: r.shard)
    return {before.shard: after.ids for before, after in zip(rows, rows[1:])}


class _Rows:
    """Conversations of one shard: ``ids`` (two columns) and ``sizes`` of all turns in a row, and where each one starts."""

    def __init__(self, table: pa.Table, following: list[int] | None) -> None:
        sizes = table.column("sizes").combine_chunks()
        self.conv = table.column("conv_id").to_numpy()
        self.count = len(self.conv)
        self.lengths = np.asarray(pc.list_value_length(sizes), np.int64)
        self.sizes = np.asarray(sizes.flatten(), np.int64)
        self.ids = np.asarray(table.column("ids").combine_chunks().flatten(), np.int64).reshape(-1, 2)
        if following is not None:
            after = np.array(following, np.int64).reshape(-1, 2)
            self.ids, self.lengths = np.concatenate((self.ids, after)), np.append(self.lengths, len(after))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def matrix(self, rows: np.ndarray, at: int) -> np.ndarray:
        """The ids of turns ``at`` and following, one row a conversation, padded with 0."""
        turn = at + np.arange(min(WIDTH, self.lengths.max() - at))
        inside = turn < self.lengths[rows][:, None]
        return np.where(inside[..., None], self.ids[np.where(inside, self.starts[rows][:, None] + turn, 0)], 0)

    def order(self) -> np.ndarray:
        """The rows by their turns, equal ones by conversation id. The last columns are sorted first, and each
        sort keeps the order of rows that it finds equal."""
        order = np.argsort(self.conv, kind="stable")
        longest = self.lengths[: self.count].max()
        for at in range((longest - 1) // WIDTH * WIDTH, -1, -WIDTH):
            longer = self.lengths[order] > at
            rows = order[longer]
            columns = self.matrix(rows, at).reshape(len(rows), -1).T
            order = np.concatenate((order[~longer], rows[np.lexsort(columns[::-1])]))
        return order

    def shared(self, order: np.ndarray) -> np.ndarray:
        """How many first turns each row has in common with the next in ``order``."""
        found = np.zeros(len(order) - 1, np.int64)
        common = np.minimum(self.lengths[order[:-1]], self.lengths[order[1:]])
        for at in range(0, common.max(initial=0), WIDTH):
            rows = np.flatnonzero((found == at) & (common > at))
            changed = (self.matrix(order[rows], at) != self.matrix(order[rows + 1], at)).any(axis=2)
            starts = np.logical_or.accumulate(changed, axis=1)  # a node that starts takes all below it along
            found[rows] = np.minimum(at + (~starts).sum(axis=1), common[rows])
        return found


def _prefix_names(ids: np.ndarray) -> list[str]:
    """A name for each prefix of a conversation, the empty one included."""
    running = hashlib.blake2b(digest_size=16)
    names = [running.hexdigest()]
    for turn in ids:
        running.update(turn.tobytes())
        names.append(running.hexdigest())
    return names


def _node_parts(following: dict[int, list[int]]):
    """A function that gives the nodes of a shard. Those on its first row's path, and those that go on in the next
    shard, have a name and may be parts of a node."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        shard = batches[0].column("shard")[0].as_py()
        after = following.get(shard)
        rows = _Rows(pa.Table.from_batches(batches), after)
        order = rows.order()
        shared = rows.shared(np.append(order, rows.count) if after is not None else order)
        # The very last conversation has nothing in common with what follows, not even the root.
        shared = shared if after is not None else np.append(shared, -1)
        yield from _nodes_by_depth(shard, rows, order, shared)

    return parts


def _nodes_by_depth(shard: int, rows: _Rows, order: np.ndarray, shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    conv, lengths, starts = rows.conv[order], rows.lengths[order], rows.starts[order]
    before = np.concatenate(([-1], shared[:-1]))
    bytes_before = np.concatenate(([0], np.cumsum(rows.sizes)))
    shared_end = bytes_before[starts + np.maximum(shared, 0)]
    leaf = (shared < lengths).astype(np.int64)
    ends = [rows.ids[starts[i] : starts[i] + lengths[i]] for i in (0, -1)]
    first_names, last_names = map(_prefix_names, ends)
    last_open = int(shared[-1])
    alive = np.arange(len(order))
    parent_of, parent_conv, parent_name = None, None, None  # of the nodes one level up: first rows, smallest ids, names
    for depth in range(int(lengths.max()) + 1):
        alive = alive[lengths[alive] >= depth]
        at = np.flatnonzero(before[alive] < depth)
        first = alive[at]
        smallest = np.minimum.reduceat(conv[alive], at)
        goes_on = shared[alive] >= depth
        saved = np.where(goes_on, shared_end[alive] - bytes_before[starts[alive] + max(depth - 1, 0)], 0)
        children = (lengths[alive] > depth) & (shared[alive] <= depth)
        names = np.full(len(at), None, object)
        if depth <= last_open and alive[-1] == len(order) - 1:
            names[-1] = last_names[depth]
        if alive[0] == 0:
            names[0] = first_names[depth]
        if depth:
            parent = np.searchsorted(parent_of, first, side="right") - 1
            parents, parent_names = parent_conv[parent], parent_name[parent]
        else:
            parents, parent_names = np.full(len(at), None, object), np.full(len(at), None, object)
        digests, lists = np.full(len(at), EMPTY_SHA, object), {}
        ended = np.flatnonzero(lengths[alive] == depth)
        owner = np.searchsorted(at, ended, side="right") - 1
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        for node, start, stop in zip(owner[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(owner)]):
            members = conv[alive[ended[start:stop]]].tolist()
            if names[node] is None:
                digests[node] = hashlib.sha256(",".join(map(str, members)).encode()).hexdigest()
            else:
                lists[node] = members
        parent_of, parent_conv, parent_name = first, smallest, names
        yield _part_rows(
            shard, depth, smallest, parents, np.diff(at, append=len(alive)), np.add.reduceat(children.astype(np.int64), at),
            np.add.reduceat(leaf[alive], at), np.add.reduceat(saved, at), digests, names, parent_names, lists,
        )


def _part_rows(shard, depth, conv, parents, convs, children, leaves, saved, digests, names, parent_names, lists) -> pa.RecordBatch:
    """The nodes of one depth as rows, and further rows with no counts for long lists of members."""
    chunks = [(node, at // LISTED, ",".join(map(str, own[at : at + LISTED]))) for node, own in lists.items() for at in range(0, len(own), LISTED)]
    first = {node: text for node, part, text in chunks if part == 0}
    more = [c for c in chunks if c[1]]
    index = np.concatenate((np.arange(len(conv)), np.array([c[0] for c in more], np.int64))).astype(np.int64)
    part = np.concatenate((np.zeros(len(conv), np.int32), np.array([c[1] for c in more], np.int32))).astype(np.int32)
    texts = [first.get(i) for i in range(len(conv))] if first else [None] * len(conv)
    counts = [np.where(part == 0, values[index], 0) for values in (convs, children, leaves, saved)]
    columns = [
        pa.array(np.full(len(index), shard, np.int32)), pa.array(part), pa.array(np.full(len(index), depth, np.int64)),
        pa.array(conv[index]), pa.array(parents[index], pa.int64()), *(pa.array(c.astype(np.int64)) for c in counts),
        pa.array(digests[index], pa.string()), pa.array(names[index], pa.string()), pa.array(parent_names[index], pa.string()),
        pa.array([*texts, *(c[2] for c in more)], pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PART.split(", ")])


def _joined_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes from their parts, which follow each other in the order of shards. Members are hashed as they come."""
    node, digest, listed = None, None, False

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest(), "ends": None}], schema)

    for batch in batches:
        schema = batch.schema
        for row in batch.to_pylist():
            if node is None or row["node"] != node["node"]:
                if node is not None:
                    yield finished()
                node, digest, listed = row, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for count in COUNTS:
                    node[count] += row[count]
            if row["ends"]:
                digest.update((("," if listed else "") + row["ends"]).encode())
                listed = True
    if node is not None:
        yield finished()
