"""The prefix trie of conversations: which beginnings are shared, and what sharing them saves.

A node is a sequence of turns with which some conversation starts. Sorted conversations
have their shared beginnings side by side, so the trie follows from how many turns each
has in common with its neighbour. These neighbour links are taken in order of descending
depth; a union-find structure joins the conversations below a node as soon as all that
lies deeper is done, and every join makes a branching node.

Spark sorts the conversations over many tasks, and each task builds the trees within
short stretches of its part. Only nodes on the path of a stretch's first or last
conversation can have members elsewhere. They are contracted to those two paths, with
what is known so far, and joined across the boundaries in the same way, in as many steps
as it takes until one stretch is left.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blazeline.llm.common import broadcast_if_small, materialize

STRETCH = 20_000            # sorted conversations, or contracted paths, that are joined at once
KEY = 16                    # bytes that identify a turn
IDS_PER_CHUNK = 10_000

PATH_SQL = ("place long, path binary, chars array<int>, "
            "parts array<struct<depth: int, n: long, first: long, children: long, leaves: long, saved: long>>")
NODE_SQL = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
            "n_children long, n_leaves long, saved_tokens long")
_PART = pa.struct([("depth", pa.int32()), *[(c, pa.int64()) for c in ("n", "first", "children", "leaves", "saved")]])
ROWS = pa.schema([
    ("place", pa.int64()), ("path", pa.binary()), ("chars", pa.list_(pa.int32())), ("parts", pa.list_(_PART)),
    ("node", pa.binary()), ("parent", pa.binary()),
    *[(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]])
ROWS_SQL = f"{PATH_SQL}, {NODE_SQL}"

# What is known of a node: members, smallest member, children, leaves and saving below it.
Part = tuple[int, int, int, int, int]


def add(a: Part | None, b: Part) -> Part:
    return b if a is None else (a[0] + b[0], min(a[1], b[1]), a[2] + b[2], a[3] + b[3], a[4] + b[4])


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of turns with which both paths start."""
    low, high = 0, min(len(a), len(b)) // KEY
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * KEY] == b[:middle * KEY] else (low, middle - 1)
    return low


def node_key(path: bytes, depth: int) -> bytes:
    return hashlib.md5(path[:depth * KEY]).digest()


class Tree:
    """Conversations joined so far: the node at which they meet, and finished nodes that wait for it."""

    def __init__(self, path: bytes, chars: list[int], parts: dict[int, Part], is_open: bool):
        self.path, self.chars, self.parts, self.is_open = path, chars, parts, is_open
        self.depth = len(path) // KEY
        self.waiting: list[list] = []

    def rise(self, depth: int, finished: list[list]) -> None:
        """Finish the nodes below ``depth``; those of an open tree stay as they are."""
        while self.depth > depth and not self.is_open:
            n, first, children, leaves, saved = self.parts.pop(self.depth)
            saved += (n - 1) * self.chars[self.depth - 1] if self.depth else 0
            leaves = leaves if children else 1
            node = [node_key(self.path, self.depth), None, first, self.depth, None, n, children, leaves, saved]
            finished.append(node)
            for child in self.waiting:
                child[4] = first
            self.waiting = [node]
            self.depth -= 1
            if self.depth >= 0:
                self.parts[self.depth] = add(self.parts.get(self.depth), (n, first, 1, leaves, saved))

    def join(self, other: Tree, depth: int, finished: list[list]) -> Tree:
        """Both trees as one that meets at ``depth``."""
        self.rise(depth, finished)
        other.rise(depth, finished)
        one, two = (self, other) if self.is_open else (other, self)
        if two.is_open:                                  # both ends of a stretch: each keeps its own part
            return one
        for at, part in two.parts.items():
            one.parts[at] = add(one.parts.get(at), part)
        if one.is_open:
            for child in two.waiting:
                child[1] = node_key(one.path, depth)
        else:
            one.waiting += two.waiting
        return one


def join_stretch(paths: list[tuple[bytes, list[int], dict[int, Part]]], whole: bool) -> tuple[list[list], list[tuple]]:
    """Finished nodes of sorted paths, and the contracted paths of their two ends (none if ``whole``)."""
    finished: list[list] = []
    last = len(paths) - 1
    trees = [Tree(*path, is_open=not whole and i in (0, last)) for i, path in enumerate(paths)]
    ends = [(t.path, t.chars, t.parts) for t in (trees[0], trees[-1])][:len(paths)]
    shared = [shared_turns(a[0], b[0]) for a, b in itertools.pairwise(paths)]
    group = list(range(len(paths)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i in sorted(range(last), key=lambda i: -shared[i]):
        left, right = find(i), find(i + 1)
        group[right] = left
        trees[left] = trees[left].join(trees[right], shared[i], finished)
        trees[right] = None
    if whole:
        trees[0].rise(-1, finished)
        return finished, []
    return finished, ends


def _rows(finished: Iterable[list], ends: Iterable[tuple], places: Iterator[int]) -> pa.RecordBatch:
    rows = [[None] * 4 + node for node in finished]
    for path, chars, parts in ends:
        known = [dict(zip(("depth", "n", "first", "children", "leaves", "saved"), (depth, *part)))
                 for depth, part in parts.items()]
        rows.append([next(places), path, chars, known] + [None] * 9)
    columns = list(zip(*rows)) or [[] for _ in ROWS]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ROWS)], schema=ROWS)


def _join_paths(sorted_paths: DataFrame, whole: bool) -> DataFrame:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = itertools.count(TaskContext.get().partitionId() << 40)
        rows = (row for batch in batches for row in zip(*[batch[c].to_pylist() for c in ("path", "chars", "parts")]))
        paths = ((path, chars, {p["depth"]: (p["n"], p["first"], p["children"], p["leaves"], p["saved"]) for p in parts})
                 for path, chars, parts in rows)
        while stretch := list(paths if whole else itertools.islice(paths, STRETCH)):
            yield _rows(*join_stretch(stretch, whole), places)

    return sorted_paths.mapInArrow(join, ROWS_SQL)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its ``path``, the keys of its turns in order, and the ``chars`` of each text.

    Texts stay where they are; a key and a length of each turn are shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    steps = turns.select("conv_id", F.struct("turn", key.alias("key"), F.length(text).alias("chars")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return ordered.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("steps.key", "")).alias("path"),
                          F.col("steps.chars").alias("chars"))


def build_trie(paths: DataFrame) -> DataFrame:
    """One row per node of the trie of :func:`conversation_paths`.

    ``node`` identifies it; ``conv_id`` is its smallest member and ``parent_conv_id`` that of its
    parent (null for the root). ``n_convs`` counts members, ``n_children`` children,
    ``n_leaves`` childless nodes in its subtree, itself included. ``saved_tokens`` sums, over the
    subtree, the characters of a node's last text for every member but one. Without
    conversations there is no root.
    """
    depth = (F.octet_length("path") / KEY).cast("int")
    own = F.struct(depth.alias("depth"), F.lit(1).cast("long").alias("n"), F.col("conv_id").alias("first"),
                   *[F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")])
    # The id parts equal conversations, so that any number of copies spreads over the tasks.
    dealt = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    joined = materialize(_join_paths(dealt.select("path", "chars", F.array(own).alias("parts")), whole=False), "trie")
    steps = [joined]
    while True:
        ends = steps[-1].where("place is not null").select("place", "path", "chars", "parts")
        tasks = -(-ends.count() // STRETCH) or 1
        dealt = ends.repartitionByRange(tasks, "place").sortWithinPartitions("place")
        steps.append(materialize(_join_paths(dealt, whole=tasks == 1), "trie"))
        if tasks == 1:
            break
    columns = [c.split()[0] for c in NODE_SQL.split(", ")]
    inner, *upper = [step.where("node is not null").select(*columns) for step in steps]
    for step in upper[1:]:
        upper[0] = upper[0].unionByName(step)
    nodes = inner.unionByName(upper[0])
    # A parent that was still open then has its smallest member in a later step.
    parents = broadcast_if_small(upper[0].select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent")))
    late = nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("_parent"))
    return nodes.where("parent is null").unionByName(late.drop("_parent")).drop("parent")


def ending_digests(paths: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the SHA-256 of the ids, ascending and comma-joined, of conversations that end there.

    A digest is sequential by nature. The ids are joined to long texts in parallel, and
    the texts of a node stream through one task.
    """
    chunk = F.floor(F.col("conv_id") / IDS_PER_CHUNK)
    texts = (paths.groupBy(F.unhex(F.md5("path")).alias("node"), chunk.alias("chunk"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()))
        for groups in _batched(itertools.groupby(rows, key=lambda row: row[0])):
            yield pa.RecordBatch.from_pydict(groups)

    def _batched(groups: Iterable) -> Iterator[dict]:
        nodes, digests = [], []
        for node, rows in groups:
            total = hashlib.sha256()
            for i, (_, ids) in enumerate(rows):
                total.update(("," * (i > 0) + ids).encode())
            nodes.append(node)
            digests.append(total.hexdigest())
            if len(nodes) == 10_000:
                yield {"node": nodes, "ends_sha256": digests}
                nodes, digests = [], []
        if nodes:
            yield {"node": nodes, "ends_sha256": digests}

    dealt = texts.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
    return dealt.mapInArrow(digest, "node binary, ends_sha256 string")


def describe_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with digests of their endings.

    Turns are ordered by number, null first; a null role or text is an empty one. Turns of
    equal number come in an arbitrary but fixed order. ``conversations`` may name further ones
    that have no turns. Conversations of any number of turns are compared whole.
    """
    paths = materialize(conversation_paths(turns, conversations), "conversation-paths")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (build_trie(paths).join(ending_digests(paths), "node", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    "ends_sha256"))
