"""A prefix trie of conversations, to see how many turns they share.

A node is a distinct sequence of first turns. Every prefix has a key, so tasks can
build tries of their own conversations and join them by key. Within a task, runs
of nodes without a branch are kept as one edge. An edge is found under the key at
its handle, the depth in its range that is divisible by the highest power of two;
so a binary search over depths finds where a conversation leaves the trie, in
few steps however long it is. At the end, edges are expanded to their nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.llm import tables
from scorelake.workspace import ensure_checkpoint_dir

# Turns of a conversation that are handled as one path, and nodes a task holds.
PATH_TURNS = 1024
HELD_NODES = 1_000_000
# Conversations that may share their first turns with the first one of their group.
GROUP = 100
MOST_SHARED = 5

KEY = ["high", "low"]
PARENT = ["parent_high", "parent_low"]
# A step of a path: the node's key, its parent's, and the characters of the turns before.
STEP = [*KEY, *PARENT, "before"]
STEP_BYTES = 8 * len(STEP)
NODE_SCHEMA = ", ".join(f"{name} bigint" for name in (*STEP, "depth", "conv_id", "n_convs"))


class PathTrie:
    """Paths of steps, each with a key that stands for all of the path up to it."""

    def __init__(self, above: int):
        self._above = above
        self._handles: dict[bytes, int] = {}
        # Of each edge: depth above it, its last depth, a path through it, the edge above, smallest member, members that end here.
        self.top, self.end, self.path, self.parent, self.lowest, self.members = [], [], [], [], [], []
        self.size = 0

    def _key(self, path: bytes, depth: int) -> bytes:
        at = STEP_BYTES * (depth - self._above - 1)
        return path[at:at + 16]

    @staticmethod
    def _fattest(top: int, end: int) -> int:
        return end & (-1 << ((top ^ end).bit_length() - 1))

    def _file(self, edge: int) -> None:
        self._handles[self._key(self.path[edge], self._fattest(self.top[edge], self.end[edge]))] = edge

    def _add(self, top: int, end: int, path: bytes, parent: int) -> int:
        for values, value in ((self.top, top), (self.end, end), (self.path, path), (self.parent, parent), (self.lowest, None), (self.members, 0)):
            values.append(value)
        self._file(len(self.top) - 1)
        return len(self.top) - 1

    def _exit(self, path: bytes, length: int) -> tuple[int, int]:
        """The last edge that ``path`` enters (-1: none), and the depth where it
        leaves it."""
        low, high, edge = self._above, length, -1
        while low < high:
            middle = self._fattest(low, high)
            found = self._handles.get(self._key(path, middle))
            if found is None:
                high = middle - 1
                continue
            edge, low = found, self.end[found]
            if low > length or self._key(path, low) != self._key(self.path[found], low):
                break
        if edge < 0:
            return -1, self._above
        low, high = self.top[edge], min(self.end[edge], length)
        while low < high:
            middle = (low + high + 1) // 2
            same = self._key(path, middle) == self._key(self.path[edge], middle)
            low, high = (middle, high) if same else (low, middle - 1)
        return edge, low

    def insert(self, path: bytes, member: int) -> None:
        length = self._above + len(path) // STEP_BYTES
        edge, depth = self._exit(path, length)
        if edge >= 0 and depth < self.end[edge]:
            del self._handles[self._key(self.path[edge], self._fattest(self.top[edge], self.end[edge]))]
            upper = self._add(self.top[edge], depth, self.path[edge], self.parent[edge])
            self.top[edge], self.parent[edge] = depth, upper
            self._file(edge)
            edge = upper
        if depth < length:
            edge = self._add(depth, length, path, edge)
            self.size += length - depth
        self.members[edge] += 1
        self.lowest[edge] = member if self.lowest[edge] is None else min(member, self.lowest[edge])

    def edges(self) -> Iterator[tuple[int, int, bytes, int, int]]:
        """Top, end, path, smallest member and number of members of each edge."""
        for edge in sorted(range(len(self.top)), key=self.end.__getitem__, reverse=True):
            above = self.parent[edge]
            if above >= 0:
                self.members[above] += self.members[edge]
                self.lowest[above] = self.lowest[edge] if self.lowest[above] is None else min(self.lowest[above], self.lowest[edge])
            yield self.top[edge], self.end[edge], self.path[edge], self.lowest[edge], self.members[edge]


def _nodes(tries: dict[int, PathTrie]) -> Iterator[pa.RecordBatch]:
    for above, trie in tries.items():
        columns = []
        for top, end, path, lowest, members in trie.edges():
            rows = np.frombuffer(path, np.int64).reshape(-1, len(STEP))[top - above:end - above]
            columns.append((rows, np.arange(top + 1, end + 1), np.full(end - top, lowest), np.full(end - top, members)))
        steps, *others = (np.concatenate(part) for part in zip(*columns))
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(values)) for values in (*steps.T, *others)],
                                         names=[*STEP, "depth", "conv_id", "n_convs"])


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tries: dict[int, PathTrie] = {}
    for batch in batches:
        steps = batch.column("steps")
        cuts, fields = steps.offsets.to_numpy(), steps.values
        keys = np.stack([fields.field(name).to_numpy() for name in STEP], 1).tobytes()
        for member, above, start, end in zip(batch.column("conv_id").to_pylist(), batch.column("above").to_pylist(), cuts[:-1].tolist(), cuts[1:].tolist()):
            if above not in tries:
                tries[above] = PathTrie(above)
            tries[above].insert(keys[STEP_BYTES * start:STEP_BYTES * end], member)
        if sum(trie.size for trie in tries.values()) > HELD_NODES:
            yield from _nodes(tries)
            tries = {}
    yield from _nodes(tries)


def conversation_paths(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rebuilt conversations without their texts: ``conv_id``, ``depth`` and the
    fields of ``STEP`` for each turn, and all conversation ids.

    A conversation opens with the first turns of the first one of its group of
    ``GROUP`` ids, as many as a hash of its id says, and goes on with its own.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    compact = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"), F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit(1), text, role).alias("two"), F.length(text).cast("bigint").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "one", "two")
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_SHARED + 1)
    own = compact.select("conv_id", F.row_number().over(order).alias("n"), "one", "two", "chars", shared.alias("shared")).checkpoint()
    ids = own.where("n = 1").select("conv_id", (F.col("conv_id") - F.pmod("conv_id", F.lit(GROUP))).alias("head"), "shared")
    heads = own.where((F.pmod("conv_id", F.lit(GROUP)) == 0) & (F.col("n") <= MOST_SHARED)).select(F.col("conv_id").alias("head"), "n", "one", "two", "chars")
    rebuilt = (ids.join(heads, "head").where("n <= shared").select("conv_id", "n", "one", "two", "chars")
               .union(own.where("n > shared").select("conv_id", "n", "one", "two", "chars")))
    numbered = rebuilt.withColumn("depth", F.row_number().over(Window.partitionBy("conv_id").orderBy("n")).cast("bigint"))
    # Hashes of turns with their depths, combined by exclusive or, give a key to every prefix.
    marked = numbered.withColumns({"a": F.xxhash64("one", "depth"), "b": F.xxhash64("two", "depth")})
    until = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keys = marked.withColumns({"high": F.bit_xor("a").over(until), "low": F.bit_xor("b").over(until), "after": F.sum("chars").over(until)})
    paths = keys.select("conv_id", "depth", "high", "low", F.col("high").bitwiseXOR(F.col("a")).alias("parent_high"),
                        F.col("low").bitwiseXOR(F.col("b")).alias("parent_low"), (F.col("after") - F.col("chars")).alias("before"), "after")
    return paths.checkpoint(), ids.select("conv_id")


def trie_nodes(paths: DataFrame) -> DataFrame:
    """The distinct prefixes of ``paths``: the fields of ``STEP``, ``depth``, the
    smallest ``conv_id`` and the number ``n_convs`` of conversations."""
    part = ((F.col("depth") - 1) / PATH_TURNS).cast("bigint")
    pieces = (paths.groupBy("conv_id", (part * PATH_TURNS).alias("above")).agg(F.array_sort(F.collect_list(F.struct("depth", *STEP))).alias("steps")))
    found = pieces.mapInArrow(_grow, NODE_SCHEMA)
    same = [F.min(name).alias(name) for name in (*PARENT, "before", "depth", "conv_id")]
    return found.groupBy(*KEY).agg(*same, F.sum("n_convs").alias("n_convs"))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's parts of a list, which come in order."""
    key, digest = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"high": [key[0]], "low": [key[1]], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for high, low, ids in zip(*(batch.column(name).to_pylist() for name in (*KEY, "ids"))):
            if key == (high, low):
                digest.update(b",")
            else:
                if key is not None:
                    yield row()
                key, digest = (high, low), hashlib.sha256()
            digest.update(ids.encode())
    if key is not None:
        yield row()


def _ends(last: DataFrame) -> DataFrame:
    """Hash of the ids of the conversations that end at a node. Long lists are made
    in parts of 65,536 ids at most, and hashed part by part."""
    part = F.shiftright("conv_id", 16)
    parts = (last.groupBy(*KEY, part.alias("part"))
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")).checkpoint())
    lists = parts.groupBy(*KEY).agg(F.count("*").alias("parts"), F.min("part").alias("part"))
    short = parts.join(lists.where("parts = 1").drop("parts"), [*KEY, "part"]).select(*KEY, F.sha2(F.col("ids").cast("binary"), 256).alias("ends_sha256"))
    long = parts.join(lists.where("parts > 1").select(*KEY), KEY)
    return short.union(long.repartition(*KEY).sortWithinPartitions(*KEY, "part").select(*KEY, "ids")
                       .mapInArrow(_hash_lists, "high bigint, low bigint, ends_sha256 string"))


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of the rebuilt conversations
    (see ``conversation_paths``), down from the root, which has no turn.

    Reads ``conv_id``, ``turn``, ``role``, ``text``. Turns are ordered by ``turn``,
    null first, then by role and a hash of the text; null roles and texts are empty.
    Turns without a ``conv_id`` are left out. No turns give no rows. Returns
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_tokens`` (characters that needn't be stored again, in the subtree) and
    ``ends_sha256`` (hash of the ids of conversations that end here, joined by commas).
    """
    ensure_checkpoint_dir(turns.sparkSession)
    paths, ids = conversation_paths(turns)
    zero = F.lit(0).cast("bigint")
    root = (ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(zero.alias("high"), zero.alias("low"), *[F.lit(None).cast("bigint").alias(name) for name in PARENT],
                    zero.alias("before"), zero.alias("depth"), "conv_id", "n_convs"))
    found = trie_nodes(paths).unionByName(root)
    children = found.where("depth > 0").groupBy(*[F.col(up).alias(own) for up, own in zip(PARENT, KEY)]).agg(F.count("*").alias("n_children"))
    nodes = found.join(children, KEY, "left").fillna(0, ["n_children"]).checkpoint()

    # A conversation owns the nodes of which it is the smallest member: the end of its path, from where it leaves all smaller ones.
    owned = (nodes.where("depth > 0").groupBy("conv_id")
             .agg(F.min("before").alias("saved"), F.min(F.when(F.col("n_convs") == 1, F.col("depth"))).alias("alone"),
                  F.count_if(F.col("n_children") == 0).alias("leaves")))
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY, "after")).alias("last"))
    about = (ids.join(last, "conv_id", "left").join(owned, "conv_id", "left")
             .select("conv_id", *[F.coalesce(f"last.{name}", zero).alias(name) for name in KEY],
                     F.coalesce("saved", "last.after", zero).alias("saved"), "alone", F.coalesce("leaves", zero).alias("leaves")).checkpoint())
    shared = (paths.select("conv_id", "depth", *KEY).join(about.drop(*KEY), "conv_id").where("alone is null or depth < alone").select(*KEY, "saved", "leaves")
              .union(about.select(zero, zero, "saved", "leaves")))
    sums = shared.groupBy(*KEY).agg(F.sum("saved").alias("all_saved"), F.sum("leaves").alias("all_leaves"))
    parents = nodes.select(*[F.col(own).alias(up) for up, own in zip(PARENT, KEY)], F.col("conv_id").alias("parent_conv_id"))
    own_saved = about.select("conv_id", "saved")
    return (nodes.join(sums, KEY, "left").join(_ends(about), KEY, "left").join(parents, PARENT, "left").join(own_saved, "conv_id")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("all_leaves", F.lit(1)).cast("bigint").alias("n_leaves"),
                    F.coalesce(F.col("all_saved") - F.col("saved") - (F.col("n_convs") - 1) * F.col("before"), zero).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def shared_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which conversations open alike, and how much text do they share?"""
    return conversation_trie(tables.read(spark, base_dir, "conversations"))
