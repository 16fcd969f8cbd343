"""The tree of shared conversation beginnings, from double-array tries over parts of the corpus.

Conversations become paths of turn digests.  Equal paths are counted once, and the
distinct ones are sorted, so that those with a common beginning lie together.  Each
run of sorted paths is a shard with a trie of its own: turns get dense ids, and the
arrays BASE and CHECK lead from a node and a turn to the next node.

All nodes are complete in their shard but for those on its first and last path,
which the neighbouring shards may share.  These paths go on, with what was counted
on them so far, and are merged by tries in turn until one shard holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.llm.common import saved

#: Bytes of a turn in a path: its digest, then the length of its text.
TURN = np.dtype([("digest", "V16"), ("length", ">u4")])
#: A shard ends after so many turns, but holds a few paths at least.
TURNS, FEWEST = 200_000, 8
#: What is known of a node: conversations, smallest one, smallest one that ends here, children, leaves, saved bytes.
N, LOW, ENDS, CHILDREN, LEAVES, SAVED = range(6)
NEUTRAL = np.array([0, np.iinfo(np.int64).max, np.iinfo(np.int64).max, 0, 0, 0])
FREE = -1

NODES = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                   ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_bytes", pa.int64()),
                   ("ends_conv_id", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()),
                   ("path", pa.binary()), ("known", pa.binary())])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``: each conversation's turns in order, as digests of role and text.

    Turns are put in the order of turn (null first), then of their digests; null
    role or text is empty, and turns without a conv_id are left out.
    ``conversations`` names, by conv_id, further ones that may have no turns.  A
    conversation becomes one row of 20 bytes a turn; texts are not moved.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")),
                    F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long").alias("at"), turn.alias("turn")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("turn"))["turn"]
    return (rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.unhex(F.array_join(ordered, "")).alias("path")))


class DoubleArray:
    """A trie in two arrays: the child of a node by a code lies at BASE[node] + code, and CHECK there names the node."""

    def __init__(self) -> None:
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, FREE, np.int64)
        self.check[0] = 0  # the root
        self.first = self.start = 1

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.pad(self.base, (0, more))
            self.check = np.pad(self.check, (0, more), constant_values=FREE)

    def _free(self, n: int) -> np.ndarray:
        """The first ``n`` free cells."""
        span = n + 64
        while True:
            self._reserve(self.first + span)
            cells = self.first + np.flatnonzero(self.check[self.first:self.first + span] == FREE)
            if len(cells) >= n:
                self.first = int(cells[n - 1]) + 1 if n else self.first
                return cells[:n]
            span *= 2

    def _fitting(self, codes: np.ndarray) -> int:
        """A base at which the cells of all ``codes`` are free.

        Where many places had to be tried, the next search starts behind them; the
        gaps are left to nodes with one child.
        """
        low, tried, width = int(codes.min()), 0, max(1, 4096 // len(codes))
        at = max(self.start, self.first)
        while True:
            self._reserve(at + width + int(codes.max()) - low + 1)
            bases = np.arange(at, at + width) - low
            fits = (self.check[bases[:, None] + codes] == FREE).all(1)
            if fits.any():
                found = int(bases[fits.argmax()])
                if tried > 8:
                    self.start = found + low
                return found
            at, tried = at + width, tried + 1

    def add(self, nodes: np.ndarray, codes: np.ndarray) -> None:
        """Give each node its children: ``nodes`` repeats a node, in a row, once for each of its codes."""
        starts = np.flatnonzero(np.diff(nodes, prepend=-1))
        counts = np.diff(starts, append=len(nodes))
        for start, n in zip(starts[counts > 1].tolist(), counts[counts > 1].tolist()):
            base = self._fitting(codes[start:start + n])
            self.base[nodes[start]] = base
            self.check[base + codes[start:start + n]] = nodes[start]
        single = starts[counts == 1]
        cells = self._free(len(single))
        self.base[nodes[single]] = cells - codes[single]
        self.check[cells] = nodes[single]

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The child of each node by its code; `FREE` where there is none."""
        cells = self.base[nodes] + codes
        there = (cells >= 0) & (cells < len(self.check))
        return np.where(there & (self.check[np.where(there, cells, 0)] == nodes), cells, FREE)


def keys_along(path: bytes) -> list[bytes]:
    """A digest of each beginning of a path, from the empty one to the whole."""
    digest, keys = hashlib.md5(), [hashlib.md5().digest()]
    for start in range(0, len(path), TURN.itemsize):
        digest.update(path[start:start + TURN.itemsize])
        keys.append(digest.digest())
    return keys


def shard(paths: list[bytes], known: np.ndarray, merging: bool, last: bool) -> Iterator[pa.Table]:
    """The complete nodes of sorted distinct ``paths``, then the paths that other shards may share.

    ``known`` has a row for every beginning of every path.  When ``merging``, all
    nodes are ones that earlier shards left open, and get keys by which their
    children in those shards find them.  The ``last`` shard completes all nodes.
    """
    turns = np.array([len(p) // TURN.itemsize for p in paths])
    n_turns, joined = int(turns.sum()), b"".join(paths)
    level = np.arange(n_turns) - np.repeat(np.cumsum(turns) - turns, turns)
    order = np.argsort(level, kind="stable")  # first turns first: so children of a node get ids close to each other
    rows, per_level = np.repeat(np.arange(len(paths)), turns)[order], np.bincount(level)
    codes = (pa.Array.from_buffers(pa.binary(TURN.itemsize), n_turns, [None, pa.py_buffer(joined)])
             .take(pa.array(order)).dictionary_encode().indices.to_numpy().astype(np.int64))

    trie, places = DoubleArray(), np.cumsum(turns + 1) - turns - 1
    node, cells = np.zeros(len(paths), np.int64), np.zeros(len(known), np.int64)
    at = 0
    for depth, n in enumerate(per_level.tolist(), 1):
        own, code = rows[at:at + n], codes[at:at + n]
        new = np.diff(node[own], prepend=-1).astype(bool) | np.diff(code, prepend=-1).astype(bool)
        trie.add(node[own[new]], code[new])
        node[own] = trie.step(node[own], code)
        cells[places[own] + depth] = node[own]
        at += n

    depths, lengths = np.zeros((2, len(trie.check)), np.int64)
    about = np.tile(NEUTRAL, (len(trie.check), 1))
    for column in range(6):
        (np.minimum if column in (LOW, ENDS) else np.add).at(about[:, column], cells, known[:, column])
    beginning = np.ones(len(known), bool)
    beginning[places] = False
    depths[cells[beginning]] = level + 1
    lengths[cells[beginning]] = np.frombuffer(joined, TURN)["length"]
    edges = [] if last else [0] if len(paths) == 1 else [0, len(paths) - 1]
    ways = [cells[places[i]:places[i] + turns[i] + 1] for i in edges]
    is_open = np.zeros(len(trie.check), bool)
    for way in ways:
        is_open[way] = True
    done = np.flatnonzero((trie.check != FREE) & ~is_open)
    done = done[np.argsort(-depths[done], kind="stable")]
    for own in np.split(done, np.flatnonzero(np.diff(depths[done])) + 1):  # from the deepest nodes up
        about[own, LEAVES] += about[own, CHILDREN] == 0
        about[own, SAVED] += (about[own, N] - 1) * lengths[own]
        if len(own) and own[0]:
            above = trie.check[own]
            for column in (N, LEAVES, SAVED):
                np.add.at(about[:, column], above, about[own, column])
            np.add.at(about[:, CHILDREN], above, 1)
            np.minimum.at(about[:, LOW], above, about[own, LOW])

    keys: dict[int, bytes] = {}
    for i in range(len(paths)) if merging else edges:
        keys.update(zip(cells[places[i]:places[i] + turns[i] + 1].tolist(), keys_along(paths[i])))
    above = trie.check[done]
    unknown = is_open[above]
    ends = about[done, ENDS]
    yield pa.table({
        "conv_id": about[done, LOW], "depth": depths[done],
        "parent_conv_id": pa.array(about[above, LOW], mask=unknown | (done == 0)),
        "n_convs": about[done, N], "n_children": about[done, CHILDREN], "n_leaves": about[done, LEAVES],
        "saved_bytes": about[done, SAVED], "ends_conv_id": pa.array(ends, mask=ends == NEUTRAL[ENDS]),
        "key": pa.array([keys.get(x) for x in done.tolist()] if merging else [None] * len(done), pa.binary()),
        "parent_key": pa.array([keys[x] if o else None for x, o in zip(above.tolist(), unknown.tolist())], pa.binary()),
        "path": pa.nulls(len(done), pa.binary()), "known": pa.nulls(len(done), pa.binary())}, schema=NODES)
    for i, way in zip(edges, ways):
        rest = about[way].astype("<i8").tobytes()
        about[way] = NEUTRAL  # what both paths share counts on the first one only
        yield pa.Table.from_pylist([{"path": paths[i], "known": rest}], schema=NODES)


def _shards(paths: DataFrame, merging: bool = False, last: bool = False) -> DataFrame:
    """`shard` over sorted partitions, in runs of bounded size."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known, turns = [], [], 0
        for batch in batches:
            for path, n, low, rest in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if not last and len(held) >= FEWEST and turns >= TURNS:
                    for table in shard(held, np.concatenate(known), merging, last):
                        yield from table.to_batches()
                    held, known, turns = [], [], 0
                held.append(path)
                turns += len(path) // TURN.itemsize
                if rest is None:
                    own = np.tile(NEUTRAL, (len(path) // TURN.itemsize + 1, 1))
                    own[-1, :3] = n, low, low
                else:
                    own = np.frombuffer(rest, "<i8").reshape(-1, 6)
                known.append(own)
        if held:
            for table in shard(held, np.concatenate(known), merging, last):
                yield from table.to_batches()

    return paths.select("path", "n", "low", "known").mapInArrow(
        cut, "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
             "saved_bytes long, ends_conv_id long, key binary, parent_key binary, path binary, known binary")


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``paths`` (conv_id, path).

    A node is the sequence of its first ``depth`` turns, from the empty root on.
    conv_id is the smallest conversation that begins so, parent_conv_id that of the
    node above (null for the root), n_convs their number and ends_conv_id the
    smallest that ends here (null if none does).  n_children counts the nodes
    below, n_leaves those in the subtree that have none, and saved_bytes the text
    that is stored once in place of n_convs times in the subtree, the node's own
    last turn included.  Without conversations there are no nodes.
    """
    distinct = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("low"))
    ordered = distinct.withColumn("known", F.lit(None).cast("binary")).repartitionByRange("path").sortWithinPartitions("path")
    found = saved(_shards(ordered), "prefix-shards")
    nodes, last = [found], False
    while not last:
        rest = found.where(F.col("path").isNotNull()).select(
            "path", F.lit(0).alias("n"), F.lit(0).alias("low"), "known")
        n, size = rest.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("path")), F.lit(0))).first()
        last = n <= FEWEST or size <= TURNS * TURN.itemsize
        dealt = rest.coalesce(1) if last else rest.repartitionByRange(int(size // (TURNS * TURN.itemsize)) + 1, "path")
        found = saved(_shards(dealt.sortWithinPartitions("path"), merging=True, last=last), "prefix-shards")
        nodes.append(found)
    merged = nodes[1]
    for more in nodes[2:]:
        merged = merged.unionByName(more)
    above = merged.where(F.col("key").isNotNull()).select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    every = merged.unionByName(nodes[0]).where(F.col("path").isNull())
    columns = NODES.names[:8]
    return every.where(F.col("parent_key").isNull()).select(columns).unionByName(
        every.join(above, "parent_key").withColumn("parent_conv_id", F.col("above")).select(columns))


def end_digests(paths: DataFrame) -> DataFrame:
    """For each distinct path: ``ends_conv_id``, its smallest conversation, and ``ends_sha256`` of them all.

    The digest is that of the decimal ids in ascending order, joined by commas, so
    that two versions of a corpus can be compared.  A digest is made in one go: the
    ids of a path pass through one task, as a sorted stream that is never held.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = digest = first = None
        for batch in batches:
            keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            done, starts = [], [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                text = ",".join(map(str, ids[start:end])).encode()
                if keys[start] == key:
                    digest.update(b"," + text)
                    continue
                if digest:
                    done.append({"ends_conv_id": first, "ends_sha256": digest.hexdigest()})
                key, digest, first = keys[start], hashlib.sha256(text), ids[start]
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"ends_conv_id": first, "ends_sha256": digest.hexdigest()}], schema=schema)

    schema = pa.schema([("ends_conv_id", pa.int64()), ("ends_sha256", pa.string())])
    keyed = paths.select(F.md5("path").alias("key"), "conv_id")
    return keyed.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        digested, "ends_conv_id long, ends_sha256 string")


def prefix_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of `prefix_tree`, each with the digest of the conversations that end there."""
    paths = saved(conversation_paths(turns, conversations), "conversation-paths")
    digests = end_digests(paths).withColumn("is_end", F.lit(True)).withColumnRenamed("ends_conv_id", "at")
    nodes = (prefix_tree(paths).withColumn("is_end", F.col("ends_conv_id").isNotNull())
             .withColumn("at", F.coalesce("ends_conv_id", "conv_id")))
    return nodes.join(digests, ["at", "is_end"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
