"""The trie of conversation prefixes, built from adaptive radix trees.

Each turn gets a fixed-width id, the digest of its role and text, so a
conversation is a byte string and conversations that start alike share a
prefix. Distinct strings are dealt to tasks in key order. A task keeps its range
in an adaptive radix tree and gives one row for each depth where a turn ends.
Only prefixes of a range's first and last string can go on in another task;
their few partial rows are put together afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sensorline.llm.common import staged

WIDTH = 16  # bytes of a turn id
TASK_SEQUENCES = 100_000
ROWS = 20_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
NO_TURNS = hashlib.md5(b"").digest()


class Node:
    """A radix tree node: the bytes that lead to it, the sequence that ends there, and its children.

    Children are laid out by their number: up to 16 in a sorted list of edge
    bytes, up to 48 behind a table of 256 places, more in 256 slots.
    """

    __slots__ = ("path", "ends", "edges", "kids")

    def __init__(self, path: bytes, ends=None):
        self.path, self.ends, self.edges, self.kids = path, ends, b"", []

    def child(self, edge: int) -> Node | None:
        if len(self.kids) == 256:
            return self.kids[edge]
        if len(self.edges) == 256:
            return self.kids[self.edges[edge] - 1] if self.edges[edge] else None
        at = self.edges.find(edge)
        return self.kids[at] if at >= 0 else None

    def put(self, edge: int, kid: Node) -> None:
        """Adds a child, or replaces the one at that edge; moves to the next layout when this one is full."""
        if len(self.kids) == 256:
            self.kids[edge] = kid
        elif len(self.edges) == 256:
            if self.edges[edge]:
                self.kids[self.edges[edge] - 1] = kid
            elif len(self.kids) < 48:
                self.kids.append(kid)
                self.edges[edge] = len(self.kids)
            else:
                self.kids = [self.kids[place - 1] if place else None for place in self.edges]
                self.edges = b""
                self.kids[edge] = kid
        else:
            at = bisect_left(self.edges, edge)
            if self.edges[at:at + 1] == bytes([edge]):
                self.kids[at] = kid
            elif len(self.kids) < 16:
                self.edges = self.edges[:at] + bytes([edge]) + self.edges[at:]
                self.kids.insert(at, kid)
            else:
                places = bytearray(256)
                for i, byte in enumerate(self.edges):
                    places[byte] = i + 1
                self.edges = places
                self.put(edge, kid)

    def children(self) -> list[Node]:
        return [kid for kid in self.kids if kid]


def insert(root: Node, key: bytes, ends) -> None:
    """Adds a key; a node's path is split where the key leaves it."""
    node, at = root, 0
    while at < len(key):
        kid = node.child(key[at])
        if kid is None:
            node.put(key[at], Node(key[at:], ends))
            return
        path = kid.path
        if key.startswith(path, at):
            node, at = kid, at + len(path)
            continue
        same = next((i for i, (a, b) in enumerate(zip(path, key[at:at + len(path)])) if a != b), len(key) - at)
        upper = Node(path[:same])
        kid.path = path[same:]
        upper.put(path[same], kid)
        node.put(path[0], upper)
        node, at = upper, at + same
    node.ends = ends


class Subtree:
    """A radix tree node on the way through it, with what is known of the turns below.

    turns has (depth, turn id, prefix digest or None) for each turn id that the node's path
    completes; key is the digest of the last prefix above, None unless other tasks may hold it too.
    """

    __slots__ = ("node", "kids", "depth", "tail", "key", "turns", "members", "first", "children", "leaves", "saved", "waiting", "sizes")

    def __init__(self, node: Node, depth: int, tail: bytes, key: bytes | None, shared: dict):
        self.node, self.kids, self.key, self.turns = node, iter(node.children()), key, []
        text = tail + node.path
        for i in range(0, len(text) // WIDTH * WIDTH, WIDTH):
            depth, key = depth + 1, shared.get((key, text[i:i + WIDTH]))
            self.turns.append((depth, key))
        self.depth, self.tail = depth, text[len(text) // WIDTH * WIDTH:]
        self.members, self.first, self.children, self.leaves, self.saved = 0, None, 0, 0, 0
        self.waiting, self.sizes = [], None  # rows that wait for their parent; text bytes of the turns
        if node.ends:
            self.members, self.first, self.sizes = node.ends["members"], node.ends["first"], node.ends["sizes"]

    def last_key(self) -> bytes | None:
        return self.turns[-1][1] if self.turns else self.key

    def add(self, other: Subtree) -> None:
        self.members += other.members
        self.first = other.first if self.first is None else min(self.first, other.first)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.sizes = self.sizes or other.sizes
        small, large = sorted((self.waiting, other.waiting), key=len)
        large.extend(small)
        self.waiting = large

    def rows(self) -> Iterator[dict]:
        """Finished rows below; this node's own start to wait, except those that other tasks may hold."""
        ends = self.node.ends and self.node.ends["ends"]
        above = [self.key, *(key for _, key in self.turns)]
        for (depth, key), parent_key in zip(reversed(self.turns), reversed(above[:-1])):
            yield from self.line(depth, key, parent_key, ends)
            ends = None

    def line(self, depth: int, key: bytes | None, parent_key: bytes | None, ends: str | None) -> Iterator[dict]:
        size = self.sizes[depth - 1] if depth else 0
        for child in self.waiting:
            child["parent_conv_id"], child["parent_key"] = (None, key) if key else (self.first, None)
            yield child
        row = {"node_key": key, "parent_key": parent_key, "conv_id": self.first, "depth": depth, "parent_conv_id": None,
               "n_convs": self.members, "n_children": self.children, "last_bytes": size, "ends_sha256": ends}
        if key:
            self.children, self.leaves, self.saved, self.waiting = 0, 0, 0, []
            yield row
        else:
            row["n_leaves"] = self.leaves = self.leaves or 1
            row["saved_tokens"] = self.saved = self.saved + (self.members - 1) * size
            self.children, self.waiting = 1, [row]


def trie_rows(root: Node, shared: dict[tuple[bytes, bytes], bytes]) -> Iterator[dict]:
    """A row for each turn-aligned depth of the radix tree, children before parents.

    shared maps the digest of a prefix and the turn id after it to the longer prefix's
    digest, for prefixes that other tasks may hold too. Their rows are partial: node_key
    is set and sums over longer prefixes are missing. Rows below them name them in parent_key.
    """
    top = Subtree(root, 0, b"", NO_TURNS, shared)
    stack = [top]
    while stack:
        last = stack[-1]
        kid = next(last.kids, None)
        if kid:
            stack.append(Subtree(kid, last.depth, last.tail, last.last_key(), shared))
            continue
        yield from last.rows()
        stack.pop()
        if stack:
            stack[-1].add(last)
    yield from top.line(0, NO_TURNS, None, root.ends and root.ends["ends"])


def shared_prefixes(keys: list[bytes]) -> dict[tuple[bytes, bytes], bytes]:
    """The digests of all prefixes of keys, by the digest of the next shorter one and the last turn id."""
    found = {}
    for key in keys:
        path, above = hashlib.md5(), NO_TURNS
        for i in range(0, len(key), WIDTH):
            path.update(key[i:i + WIDTH])
            found[above, key[i:i + WIDTH]] = above = path.digest()
    return found


COLUMNS = {"node_key": "binary", "parent_key": "binary", "conv_id": "bigint", "depth": "bigint", "parent_conv_id": "bigint",
           "n_convs": "bigint", "n_children": "bigint", "n_leaves": "bigint", "saved_tokens": "bigint",
           "last_bytes": "bigint", "ends_sha256": "string"}
ARROW = pa.schema([(name, {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}[kind])
                   for name, kind in COLUMNS.items()])
LAYOUT = ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items())


def batched(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_pylist(held, ARROW)
            held = []
    yield pa.RecordBatch.from_pylist(held, ARROW)


def range_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie rows of one range of sequences (key, members, first, sizes, ends)."""
    root, low, high = Node(b""), None, None
    for batch in batches:
        for row in batch.to_pylist():
            key = row.pop("key")
            low, high = key if low is None else min(low, key), key if high is None else max(high, key)
            insert(root, key, row)
    if low is not None:
        yield from batched(trie_rows(root, shared_prefixes([low, high])))


def joined_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole rows of the shared prefixes, from the sums of their partial rows."""
    nodes = {row["node_key"]: row for batch in batches for row in batch.to_pylist()}
    for row in sorted(nodes.values(), key=lambda row: -row["depth"]):
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["last_bytes"]
        above = nodes.get(row["parent_key"])
        if above:
            row["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    yield from batched(iter(nodes.values()))


def member_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each sequence's conversation ids, joined by commas; rows arrive sorted by (sequence, conv_id)."""
    sequence, digest, done = None, None, []
    for batch in batches:
        for name, conv_id in zip(batch["sequence"].to_pylist(), batch["conv_id"].to_pylist()):
            if name == sequence:
                digest.update(b",%d" % conv_id)
                continue
            if digest:
                done.append((sequence, digest.hexdigest()))
            sequence, digest = name, hashlib.sha256(b"%d" % conv_id)
        if len(done) >= ROWS:
            yield pa.RecordBatch.from_pylist([{"sequence": s, "ends": e} for s, e in done])
            done = []
    if digest:
        done.append((sequence, digest.hexdigest()))
        yield pa.RecordBatch.from_pylist([{"sequence": s, "ends": e} for s, e in done])


def turn_lists(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as structs with id (hexadecimal) and size.

    Turns without a number come first; turns with equal numbers are ordered by role, then id.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.md5(F.concat_ws(":", F.octet_length(role), F.concat(role, text)).cast("binary"))
    turn = F.struct("turn", role.alias("role"), turn_id.alias("id"), F.octet_length(text).cast("bigint").alias("size"))
    turns = F.sort_array(F.collect_list(turn))
    return conversations.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["id"], t["size"])).alias("turns"))


def prefix_trie(lists: DataFrame) -> DataFrame:
    """One row per distinct prefix of the turn lists (conv_id, turns), the empty one included.

    conv_id is the smallest conversation that starts with the prefix and
    parent_conv_id that of the prefix one turn shorter (root: null). n_convs counts
    the conversations, n_children the prefixes one turn longer and n_leaves those
    below without children. saved_tokens adds up, over the prefix and all longer ones,
    the bytes of the last text for each conversation beyond the first. ends_sha256 is
    the digest of the ids of conversations that end there. Without conversations there
    are no rows. Lists must fit in memory one by one, and so must the ids of their turns.
    """
    key = F.unhex(F.array_join("turns.id", ""))
    strings = staged(lists.select("conv_id", key.alias("key"), F.md5(key).alias("sequence"), F.col("turns.size").alias("sizes")),
                     "turn-strings")
    ends = strings.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id") \
        .mapInArrow(member_digests, "sequence string, ends string")
    distinct = strings.groupBy("sequence").agg(
        F.first("key").alias("key"), F.count("*").alias("members"), F.min("conv_id").alias("first"), F.first("sizes").alias("sizes"))
    sequences = staged(distinct.join(ends, "sequence").drop("sequence"), "turn-sequences")
    tasks = max(sequences.sparkSession.sparkContext.defaultParallelism, -(-sequences.count() // TASK_SEQUENCES))
    rows = staged(sequences.repartitionByRange(tasks, "key").mapInArrow(range_tries, LAYOUT), "trie-rows")
    whole, parts = rows.filter("node_key is null"), rows.filter("node_key is not null")
    under = whole.filter("parent_key is not null").groupBy(F.col("parent_key").alias("node_key")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    merged = parts.groupBy("node_key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"), F.first("last_bytes").alias("last_bytes"), F.max("ends_sha256").alias("ends_sha256"),
    ).join(under, "node_key", "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"]) \
        .withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(*COLUMNS)
    # Two strings a task and their prefixes: few rows, which one task can put together.
    shared = staged(merged.coalesce(1).mapInArrow(joined_prefixes, LAYOUT), "shared-prefixes")
    parents = shared.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = whole.filter("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("above"))
    columns = [c for c in COLUMNS if c not in ("node_key", "parent_key", "last_bytes")]
    return whole.filter("parent_key is null").select(*columns).union(below.select(*columns)).union(shared.select(*columns)) \
        .fillna(NO_ENDS, ["ends_sha256"])
