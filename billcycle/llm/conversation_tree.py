"""The tree of all beginnings that conversations share.

A conversation is the path of its turns' digests. The distinct paths are
sorted, so that those with a common beginning lie side by side, and cut into
blocks. Within a block the edges between neighbours are joined from the
longest common beginning to the shortest: every join of two groups makes a
node where they part. A block knows how much it shares with the blocks beside
it. Nodes that reach across such a border are worked out in part by each block
and then added up; all others are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billcycle.llm.storage import saved

_DIGEST = 16
_NOBODY = hashlib.sha256(b"").hexdigest()


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 200_000) -> DataFrame:
    """One row for every distinct beginning of the conversations in `turns`
    (`conv_id` long, `turn`, `role`, `text`; more columns are ignored), from the
    empty one, which all share:

    - `conv_id`: its smallest member, a member being a conversation that begins so,
    - `depth`: its number of turns,
    - `parent_conv_id`: the smallest member of the beginning one turn shorter,
    - `n_convs`, `n_children`: members, and beginnings one turn longer,
    - `n_leaves`: nodes without children in its subtree, itself included,
    - `saved_tokens`: characters that a store sharing equal beginnings saves in its subtree,
    - `ends_sha256`: SHA-256 of the ids of conversations that end here, ascending, comma-joined.

    Turns are equal if role and text are; null is an empty text. They are
    ordered by `turn`, null first, and those of one number by their digests.
    Repeated rows are turns of their own. Rows without a `conv_id` are left
    out. `conversations` (`conv_id`) may name more, without turns. A
    conversation is held as 20 bytes a turn. No conversations, no rows.
    """
    order = saved(_sorted_paths(_paths(turns, conversations), block_turns), "paths")
    ends = order.groupBy("block").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    in_order = Window.orderBy("block")  # a row for each block
    ends = ends.select("block", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    nodes = saved(order.groupBy("block").cogroup(ends.groupBy("block")).applyInArrow(_block_nodes, _NODES), "nodes")
    across = saved(
        nodes.where("key is not null").groupBy("key", "depth").agg(
            F.max("parent_key").alias("parent_key"),
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            F.max("ends_sha256").alias("ends_sha256"),
        ),
        "across",
    )
    columns = ["depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = across.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    whole = nodes.where("key is null")
    inner = whole.where("parent_key is null").select("parent_conv_id", *columns)
    top = whole.where("parent_key is not null").select("parent_key", *columns)
    joined = top.unionByName(across.select("parent_key", *columns)).join(parents, "parent_key", "left")
    every = inner.unionByName(joined.select(F.col("shared_parent").alias("parent_conv_id"), *columns))
    return every.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NOBODY)).alias("ends_sha256"),
    )


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """`conv_id`, `path` (the turns' digests end to end) and `chars` (the texts' lengths)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).cast("bigint").alias("chars"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), turn.alias("t"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    held = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))  # skips null
    path = F.unhex(F.array_join("turns.digest", ""))
    return saved(held.select("conv_id", path.alias("path"), F.col("turns.chars").alias("chars")), "conversations")


def _sorted_paths(paths: DataFrame, block_turns: int) -> DataFrame:
    """The distinct paths in order, each with its conversations' smallest id, number and digest."""
    # ids are hashed in order as they stream by, so a path may have any number of copies
    copies = paths.select(F.md5("path").alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    copies = saved(copies.mapInArrow(_hashed_ids, "conv_id bigint, n bigint, ends string"), "copies")
    distinct = paths.join(copies, "conv_id").repartitionByRange("path").sortWithinPartitions("path")
    return distinct.select("path", "chars", "conv_id", "n", "ends").mapInArrow(
        partial(_in_blocks, most=block_turns),
        "path binary, chars array<bigint>, conv_id bigint, n bigint, ends string, block bigint",
    )


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))

    def hashed() -> Iterator[tuple[int, int, str]]:
        for _, group in groupby(rows, lambda row: row[0]):
            first = next(group)[1]
            digest, n = hashlib.sha256(b"%d" % first), 1
            for _, conv_id in group:
                digest.update(b",%d" % conv_id)
                n += 1
            yield first, n, digest.hexdigest()

    found = hashed()
    while part := list(islice(found, 10_000)):
        kinds = [pa.int64(), pa.int64(), pa.string()]
        columns = [pa.array(c, k) for c, k in zip(zip(*part, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "n", "ends"])


def _in_blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Numbers runs of rows that hold about `most` turns together, across tasks in order."""
    block, held = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        blocks = []
        for n in batch.column("chars").value_lengths().to_pylist():
            if held and held + n > most:
                block, held = block + 1, 0
            held += n + 1
            blocks.append(block)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.int64())], [*batch.schema.names, "block"])


_NODES = (
    "depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,"
    "saved_tokens bigint, ends_sha256 string, key binary, parent_key binary"
)
_KINDS = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary()]


def _common(a: bytes | None, b: bytes | None) -> int:
    """The number of turns that two paths begin with alike; -1 if there is no other path."""
    if a is None or b is None:
        return -1
    d, most = 0, min(len(a), len(b))
    while d < most and a[d : d + _DIGEST] == b[d : d + _DIGEST]:
        d += _DIGEST
    return d // _DIGEST


class _Node:
    """A beginning within a block: of the rows `low` to `high`, `depth` turns long."""

    __slots__ = ("children", "conv_id", "depth", "ends", "high", "leaves", "low", "n", "parent", "saved")

    def __init__(self, depth: int, row: int) -> None:
        self.depth, self.low, self.high, self.parent = depth, row, row, None
        self.conv_id, self.n, self.children, self.leaves, self.saved, self.ends = None, 0, 0, 0, 0, None


class _Forest:
    """Joins a block's paths into its part of the tree."""

    def __init__(self, rows: dict[str, list], before: bytes | None, after: bytes | None) -> None:
        self.chars, paths = rows["chars"], rows["path"]
        self.left, self.right = _common(before, paths[0]), _common(paths[-1], after)
        self.last = len(paths) - 1
        shared = [_common(a, b) for a, b in zip(paths[:-1], paths[1:], strict=True)]
        self.nodes: list[_Node] = []
        tops = []
        for i, (path, next_) in enumerate(zip(paths, [*shared, self.right], strict=True)):
            node = self._new(len(path) // _DIGEST, i)
            node.conv_id, node.n, node.ends = rows["conv_id"][i], rows["n"][i], rows["ends"][i]
            node.leaves = int(next_ < node.depth)  # else the next path goes on from here
            tops.append(node)
        group = list(range(len(paths)))

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        for i in sorted(range(len(shared)), key=lambda i: -shared[i]):  # equal depths from left to right
            a, b = find(i), find(i + 1)
            node = tops[a]
            if node.depth > shared[i]:
                node = self._above(node, shared[i])
            self._attach(self._above(tops[b], shared[i] + 1), node)
            group[b], tops[a] = a, node
        root = self._above(tops[find(0)], 0)
        self._complete(root)

    def _new(self, depth: int, row: int) -> _Node:
        self.nodes.append(_Node(depth, row))
        return self.nodes[-1]

    def is_shared(self, node: _Node) -> bool:
        return self._began_before(node) or (node.high == self.last and node.depth <= self.right)

    def _began_before(self, node: _Node) -> bool:
        return node.low == 0 and node.depth <= self.left

    def _complete(self, node: _Node) -> None:
        """Counts the node's own last text: for all members, but one copy, which the block where it begins takes off."""
        if node.depth:
            node.saved += (node.n - (not self._began_before(node))) * self.chars[node.low][node.depth - 1]

    def _attach(self, child: _Node, node: _Node) -> None:
        self._complete(child)
        child.parent = node
        node.low, node.high = min(node.low, child.low), max(node.high, child.high)
        node.conv_id = child.conv_id if node.conv_id is None else min(node.conv_id, child.conv_id)
        node.n += child.n
        node.children += not self._began_before(child)
        node.leaves += child.leaves
        node.saved += child.saved

    def _above(self, node: _Node, depth: int) -> _Node:
        """The beginning of `node` of length `depth`, with all those between."""
        while node.depth > depth:
            above = self._new(node.depth - 1, node.low)
            self._attach(node, above)
            node = above
        return node


def _keys(path: bytes, most: int) -> list[bytes]:
    """A digest of each beginning of up to `most` turns."""
    running = hashlib.md5(usedforsecurity=False)
    keys = [running.digest()]
    for d in range(0, most * _DIGEST, _DIGEST):
        running.update(path[d : d + _DIGEST])
        keys.append(running.copy().digest())
    return keys


def _block_nodes(rows: pa.Table, ends: pa.Table) -> pa.Table:
    held = rows.sort_by("path").to_pydict()
    forest = _Forest(held, ends.column("before")[0].as_py(), ends.column("after")[0].as_py())
    left, right = _keys(held["path"][0], forest.left), _keys(held["path"][-1], forest.right)

    def key(node: _Node | None) -> bytes | None:
        if node is None or not forest.is_shared(node):
            return None
        return left[node.depth] if node.low == 0 and node.depth <= forest.left else right[node.depth]

    out = [
        (x.depth, x.conv_id, x.parent and x.parent.conv_id, x.n, x.children, x.leaves, x.saved, x.ends, key(x), key(x.parent))
        for x in forest.nodes
    ]
    names = [c.split()[0] for c in _NODES.split(",")]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*out, strict=True), _KINDS, strict=True)], names)
