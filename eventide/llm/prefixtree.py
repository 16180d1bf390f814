"""The prefix tree of conversations, with totals for the subtree of every node, by time-forward processing.

A node stands for the conversations that begin with the same turns; its id is a hash of these turns. Nodes that many
conversations share lie above, the subtrees below them are spread over shards. A shard sorts its nodes from the deepest
level up and hands each node's totals to its parent through a priority queue, which gives them out when the parent's turn
comes. Then the nodes above do the same with the totals of the shards' roots.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.shipping import ship_package
from eventide.llm.storage import stored

SHARD = 100  # conversations that a node below may have
MOST_ABOVE = 100_000  # nodes above, of which every task has a list
MOST_WAITING = 100_000  # messages that a queue holds in memory
ID_BLOCK = 1 << 16  # range of conversation ids that are joined into one text before they are hashed

ROOT = bytes(16)
PATH = "conv_id long, depth long, node binary, parent binary, size long, last boolean, top binary"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, above binary")


class Node(NamedTuple):
    """A node as it is processed: what is known of it, and what its children outside this shard have sent."""

    depth: int
    node: bytes
    parent: bytes | None
    conv_id: int
    n: int
    size: int
    ends: str
    children: int = 0
    leaves: int = 0
    saved: int = 0


class SpillingQueue:
    """A priority queue that writes its entries to a sorted temporary file of the task when it holds too many."""

    def __init__(self, most: int = MOST_WAITING):
        self.most, self.heap, self.runs = most, [], []

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.heap, entry)
        if len(self.heap) > self.most:
            file = tempfile.TemporaryFile()
            for waiting in sorted(self.heap):
                pickle.dump(waiting, file)
            file.seek(0)
            self.heap = []
            heapq.heappush(self.runs, (pickle.load(file), len(self.runs), file))

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove the entries that begin with ``key``, which must be the smallest beginning of all."""
        while self.heap and self.heap[0][:len(key)] == key:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][:len(key)] == key:
            entry, number, file = self.runs[0]
            yield entry
            try:
                heapq.heapreplace(self.runs, (pickle.load(file), number, file))
            except EOFError:
                heapq.heappop(self.runs)[2].close()


def pass_totals(nodes: Iterator[Node], above: dict[bytes, int], most_waiting: int = MOST_WAITING) -> Iterator[tuple]:
    """Rows of ``NODE`` for whole subtrees, given from the deepest level up.

    ``above`` gives the smallest conversation of the nodes outside; a node with such a parent, or with none, is a root. A
    row leaves when its parent is known, so that a queue holds one level at most.
    """
    queue = SpillingQueue(most_waiting)
    for node in nodes:
        children, leaves, saved = node.children, node.leaves, node.saved
        for _, _, conv_id, *row in queue.take((-node.depth, node.node)):
            children, leaves, saved = children + 1, leaves + row[2], saved + row[3]
            yield conv_id, node.depth + 1, node.conv_id, *row, None
        row = node.n, children, leaves or 1, saved + (node.n - 1) * node.size, node.ends
        if node.parent is None or node.parent in above:
            yield node.conv_id, node.depth, above.get(node.parent), *row, node.parent
        else:
            queue.push((1 - node.depth, node.parent, node.conv_id, *row))


def _batches(rows: Iterator[tuple], schema: str, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [field.split() for field in schema.split(", ")]

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*held, strict=True), fields, strict=True)],
                                          names=[name for name, _ in fields])
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch(held)
            held = []
    if held:
        yield batch(held)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _paths(turns: Iterator[tuple], above: dict[bytes, int]) -> Iterator[tuple]:
    """Each conversation's nodes from the root on; ``top`` is the first one that is not above."""
    now = None
    for conv_id, turn, size in turns:
        if now is None or conv_id != now[0]:
            if now:
                yield *now[:5], True, now[5]
            now = conv_id, 0, ROOT, None, 0, None if ROOT in above else ROOT
        if turn is not None:
            yield *now[:5], False, now[5]
            node = hashlib.blake2b(now[2] + turn, digest_size=16).digest()
            now = conv_id, now[1] + 1, node, now[2], size, now[5] or (None if node in above else node)
    if now:
        yield *now[:5], True, now[5]


def _shard_nodes(rows: Iterator[tuple]) -> Iterator[Node]:
    """Nodes of a shard from its sorted conversation rows."""
    now, ends = None, None
    for conv_id, depth, node, parent, size, last in rows:
        if now is None or (node, depth) != (now.node, now.depth):
            if now:
                yield now._replace(n=n, ends=ends.hexdigest())
            now, ends, n, comma = Node(depth, node, parent, conv_id, 0, size, ""), hashlib.sha256(), 0, b""
        n += 1
        if last:
            ends.update(comma + str(conv_id).encode())
            comma = b","
    if now:
        yield now._replace(n=n, ends=ends.hexdigest())


def _hash_ends(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One hash for each node, of its sorted pieces of text joined by commas."""
    now = None
    for node, piece in rows:
        if now is None or node != now:
            if now is not None:
                yield now, ends.hexdigest()
            now, ends = node, hashlib.sha256(piece.encode())
        else:
            ends.update(b"," + piece.encode())
    if now is not None:
        yield now, ends.hexdigest()


def prefix_tree(turns: DataFrame, *, conversation: str = "conv_id", role: str = "role", text: str = "text",
                order: Sequence[str | Column] = ("turn",), silent: DataFrame | None = None, shard: int = SHARD,
                most_waiting: int = MOST_WAITING) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one (depth 0) included.

    conv_id       smallest conversation that begins so; together with ``depth`` it names the node
    depth         turns
    parent_conv_id  ``conv_id`` of the node one turn shorter, null for the root
    n_convs       conversations that begin so
    n_children    nodes one turn longer
    n_leaves      nodes in the subtree that no conversation goes on from
    saved_tokens  characters that need not be stored again: over the subtree, each node's last text for all conversations but one
    ends_sha256   SHA-256 of the ids of the conversations that end here, ascending and joined by commas

    Turns follow each other by the columns ``order``, nulls first; turns that tie are ordered by a hash of role and text. Null
    role or text counts as empty. Repeated rows are turns of their own. Rows without a conversation id are left out.
    ``silent`` may name conversations, in its first column, that need not have any turn. An empty table gives no rows.
    """
    spark = turns.sparkSession
    ship_package(spark)
    who, said = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text))
    digest = F.sha2(F.concat(F.char_length(who).cast("string"), F.lit(" "), who, said), 256)
    keys = [(F.col(f"`{c}`") if isinstance(c, str) else c).alias(f"order{i}") for i, c in enumerate(order)]
    rows = turns.select(F.col(f"`{conversation}`").cast("long").alias("conv_id"), *keys, F.unhex(F.substring(digest, 1, 32)).alias("turn"),
                        F.char_length(said).cast("long").alias("size"))
    if silent is not None:
        rows = rows.unionByName(silent.select(F.col(f"`{silent.columns[0]}`").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    rows = stored(rows.where("conv_id is not null"), "turns")
    walked = rows.repartition("conv_id").sortWithinPartitions("conv_id", *(f"order{i}" for i in range(len(keys))), "turn") \
        .select("conv_id", "turn", "size")

    def paths(above: Broadcast) -> DataFrame:
        return walked.mapInArrow(lambda batches: _batches(_paths(_rows(batches), above.value), PATH), PATH)

    # Fewer than rows / most nodes of one depth can have more than ``most`` conversations.
    most = max(shard, rows.count() // MOST_ABOVE)
    many = paths(spark.sparkContext.broadcast({})).groupBy("node").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                         F.first("parent").alias("parent"), F.first("size").alias("size")).where(F.col("n") > most)
    many = stored(many, "above")
    known = spark.sparkContext.broadcast({bytes(r.node): r.conv_id for r in many.select("node", "conv_id").collect()})
    path = stored(paths(known), "paths")

    below = path.where("top is not null").repartition("top").sortWithinPartitions("top", F.desc("depth"), "node", "conv_id") \
        .select("conv_id", "depth", "node", "parent", "size", "last") \
        .mapInArrow(lambda batches: _batches(pass_totals(_shard_nodes(_rows(batches)), known.value, most_waiting), NODE), NODE)
    below = stored(below, "below")
    sent = below.where("above is not null").groupBy(F.col("above").alias("node")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))

    block = F.floor(F.col("conv_id") / ID_BLOCK)
    pieces = path.where("top is null and last").groupBy("node", block.alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece"))
    ends = pieces.repartition("node").sortWithinPartitions("node", "block").select("node", "piece").mapInArrow(
        lambda batches: _batches(_hash_ends(_rows(batches)), "node binary, ends string"), "node binary, ends string")
    numbers = (F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "leaves", "saved"))
    upper = many.join(ends, "node", "left").join(sent, "node", "left").select(
        "depth", "node", "parent", "conv_id", "n", "size", F.coalesce("ends", F.sha2(F.lit(""), 256)), *numbers)
    upper = upper.repartition(1).sortWithinPartitions(F.desc("depth"), "node").mapInArrow(
        lambda batches: _batches(pass_totals((Node(*row) for row in _rows(batches)), {}, most_waiting), NODE), NODE)
    return below.union(upper).drop("above")
