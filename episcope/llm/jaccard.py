"""Exact similarity join of documents on word shingles, and the groups it links.

Every document is the set of its distinct five-word shingles.  A set is listed
under its rarest shingles, together with how large a partner it can have from
that position on, so whole stretches of a list are skipped.  Sets with a highly
similar neighbour take over its answers: first each set is compared with one
leader, then with one candidate at a time outside its group.  Within a group every
set is then known by its difference from the group's first set, and two of them are
compared by these differences alone.  Sets of different groups meet in the lists.
Small parity sketches, from which the least possible difference follows, spare most
whole comparisons there.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from episcope.llm.common import key_filter, maybe_in, restored, rows_of, saved, table
from episcope.operators.components import components
from episcope.operators.prefix import running_totals

SHINGLE = 5
#: Two sets link when SHARED_A * overlap >= SHARED_B * (size + size): a Jaccard index of 0.75.
SHARED_A, SHARED_B = 7, 3
#: Bits of a shingle's hash under which its frequency is counted.
BUCKET_BITS = 18
POSTING = "shingle long, size int, reach int, set_id long"
PAIR = "a long, b long"
#: Rounds in which a set meets one set of another group, before all that are left.
LINEAR_ROUNDS = 2
#: Bits of the sketch that a set has in each list.  It tells sets of up to about 500 shingles
#: apart; whole sketches do so for larger ones, after the lists.
BRIEF = 512
#: Lists up to this length are compared together, longer ones one by one.
SHORT = 64
#: Rows of one group or list that a task compares with as many others at a time, and hashes it looks at together.
BLOCK, COLUMNS = 1024, 4096
#: Texts whose shingles a task holds at a time.
TEXTS = 512


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text.

    On bytes, ``lower`` and ``split`` touch exactly A-Z and ASCII white space.
    A text of fewer than five words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        joined = (joined ^ hashes[i:len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(29)
    return np.unique(joined)


def _set_id(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def _sketch(found: np.ndarray, slots: int | None = None) -> bytes:
    """Parity of the number of hashes in each of at least 2 n slots, or of ``slots``, as bits."""
    slots = slots or 1 << max(6, (2 * len(found) - 1).bit_length())
    counts = np.bincount((found & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _apart(one: np.ndarray, two: np.ndarray) -> int:
    """The least number of hashes that only one of two sets can have, by their sketches."""
    one, two = sorted((one, two), key=len)
    return int(np.bitwise_count(one ^ np.bitwise_xor.reduce(two.reshape(-1, len(one)), axis=0)).sum())


def _bucket(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    return (text.as_buffer().to_pybytes() for text in batch.column(column))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` in small parts: the shingles of many texts take several times the memory of the texts."""
    return (batch.slice(i, TEXTS) for batch in batches for i in range(0, len(batch), TEXTS))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its set; at the end, a row per bucket with its number of shingles."""
    buckets = np.zeros(1 << BUCKET_BITS, np.int64)
    names = ["doc_id", "text_hash", "set_id", "n_shingles", "sketch", "brief", "bucket"]
    for batch in batches:
        ids, sizes, sketches, briefs = [], [], [], []
        for text in _texts(batch):
            found = shingles(text)
            sketches.append(_sketch(found))
            briefs.append(_sketch(found, BRIEF))
            ids.append(_set_id(found) if len(found) else None)
            sizes.append(len(found))
            np.add.at(buckets, _bucket(found), 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(sketches, pa.binary()), pa.array(briefs, pa.binary()), pa.nulls(len(ids), pa.int32())], names=names)
    used = np.flatnonzero(buckets)
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(len(used), pa.int64())] * 3 + [pa.array(buckets[used]), *[pa.nulls(len(used), pa.binary())] * 2,
                                             pa.array(used.astype(np.int32))], names=names)


def _postings(docs: DataFrame, frequency: np.ndarray) -> DataFrame:
    """Each set under its rarest shingles: as many as a partner can't miss all of.

    ``reach`` is the largest size that a partner can have if this is the first
    shingle that the two share.  Copies within a partition are listed once.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in _steps(batches):
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for text in _texts(batch):
                found = shingles(text)
                size, own = len(found), _set_id(found)
                if not size or own in seen:
                    continue
                seen.add(own)
                rarest = np.lexsort((found, frequency[_bucket(found)]))
                first = rarest[:size - (3 * size + 3) // 4 + 1]
                left = size - np.arange(len(first))
                for column, values in zip(columns, (found[first].view(np.int64), np.full(len(first), size, np.int32),
                                                    (SHARED_A * left // SHARED_B - size).astype(np.int32),
                                                    np.full(len(first), own, np.int64))):
                    column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                                 names=["shingle", "size", "reach", "set_id"])

    return docs.select("text").mapInArrow(listed, POSTING)


def _in_order(postings: DataFrame) -> DataFrame:
    """Each list in one partition, by size."""
    return postings.repartition("shingle").sortWithinPartitions("shingle", "size", "set_id")


def _drop_single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted postings without repeated rows and without lists of one set."""
    held, held_shared = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        shingle, own = rows.column(0).to_numpy(), rows.column(3).to_numpy()
        new = np.r_[True, (shingle[1:] != shingle[:-1]) | (own[1:] != own[:-1])]
        rows, shingle = rows.filter(pa.array(new)), shingle[new]
        as_next = np.r_[shingle[1:] == shingle[:-1], False]
        shared = as_next | np.r_[held is not None and held_shared, as_next[:-1]]
        held, held_shared = rows.slice(len(shingle) - 1), bool(shared[-1])
        yield rows.slice(0, len(shingle) - 1).filter(pa.array(shared[:-1]))
    if held_shared:
        yield held


def _leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted postings -> (a leader, b): each set with the first set of its list that can link to it."""
    leader = None
    for batch in batches:
        a, b = [], []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if leader and row[0] == leader[0] and row[1] <= leader[2] and leader[1] <= row[2]:
                a.append(leader[3])
                b.append(row[3])
            else:
                leader = row
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _near(size: np.ndarray, brief: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether the brief sketches of rows i and j leave room for a link."""
    apart = np.bitwise_count(brief[i] ^ brief[j]).sum(axis=1, dtype=np.int64)
    return SHARED_A * apart <= size[i].astype(np.int64) + size[j]


def _across(batches: Iterator[pa.RecordBatch], every: bool = True) -> Iterator[pa.RecordBatch]:
    """Sorted postings with their group and brief sketch -> pairs that can link and are not in one group.

    All such pairs, or else for each set of a list at most one, not far behind it;
    then a long list is read in parts.
    """
    def short(size: np.ndarray, reach: np.ndarray, own: np.ndarray, group: np.ndarray, brief: np.ndarray,
              left: np.ndarray) -> list:
        """All pairs of rows up to ``left`` rows apart, for many lists at once."""
        out, i = [], np.arange(len(own))
        for step in range(1, SHORT):
            i = i[left[i] >= step]
            j = i + step
            can = (size[j] <= reach[i]) & (size[i] <= reach[j]) & (group[i] != group[j])
            can[can] = _near(size, brief, i[can], j[can])
            out.append((own[i[can]], own[j[can]]))
            i = i if every else i[~can]
        return out

    def long(size: np.ndarray, reach: np.ndarray, own: np.ndarray, group: np.ndarray, brief: np.ndarray) -> list:
        """Pairs within one list: its largest group is never compared within itself."""
        names, count = np.unique(group, return_counts=True)
        out = []
        for i in np.flatnonzero(group != names[count.argmax()]):
            start, end = np.searchsorted(size, SHARED_B * size[i] // (SHARED_A - SHARED_B)), np.searchsorted(size, reach[i], "right")
            can = np.flatnonzero((reach[start:end] >= size[i]) & (group[start:end] != group[i])) + start
            can = can[_near(size, brief, np.full(len(can), i), can)]
            out.append((np.full(len(can), own[i]), own[can]))
        return out

    def pairs(rows: pa.RecordBatch) -> pa.RecordBatch:
        shingle, *columns = (column.to_numpy() for column in rows.columns[:-1])
        columns.append(np.frombuffer(b"".join(_texts(rows, "brief")), np.uint64).reshape(len(shingle), -1))
        starts = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
        lengths = np.diff(np.r_[starts, len(shingle)])
        left = np.repeat(starts + lengths - 1, lengths) - np.arange(len(shingle))
        small = np.repeat((lengths <= SHORT) | (not every), lengths)
        out = short(*(column[small] for column in columns), left[small])
        for start, length in zip(starts[lengths > SHORT], lengths[lengths > SHORT]) if every else ():
            out += long(*(column[start:start + length] for column in columns))
        a, b = (np.concatenate([pair[k] for pair in out]) for k in (0, 1))
        found = np.column_stack([np.minimum(a, b), np.maximum(a, b)])
        found = np.unique(found, axis=0) if every else found
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        shingle = batch.column(0).to_numpy()
        ends = np.flatnonzero(shingle[1:] != shingle[:-1]) + 1
        if held and len(shingle) and held[-1].column(0)[-1].as_py() != shingle[0]:
            ends = np.r_[0, ends]
        if len(ends):
            yield pairs(pa.concat_batches([*held, batch.slice(0, int(ends[-1]))]))
            held, batch = [], batch.slice(int(ends[-1]))
        if batch.num_rows:
            held.append(batch)
        if len(held) > 1 and not every:
            yield pairs(pa.concat_batches(held))
            held = []
    if held:
        yield pairs(pa.concat_batches(held))


def _can_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, their sketches, sum of their sizes) -> the pairs that may link, and by what margin."""
    for batch in batches:
        one, two = ([np.frombuffer(text, np.uint8) for text in _texts(batch, side)] for side in ("a_sketch", "b_sketch"))
        apart, sizes = np.array([_apart(*pair) for pair in zip(one, two)], np.int64), batch.column("sizes").to_numpy()
        margin = sizes - SHARED_A * apart
        found = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(margin)], names=["a", "b", "margin"])
        yield found.filter(pa.array(margin >= 0))


def _sketched(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Candidate pairs without those whose sketches differ too much."""
    one, two = (sets.select(F.col("set_id").alias(side), F.col("set").alias(f"{side}_set")) for side in ("a", "b"))
    return pairs.join(one, "a").join(two, "b").select(
        "a", "b", F.col("a_set.sketch").alias("a_sketch"), F.col("b_set.sketch").alias("b_sketch"),
        (F.col("a_set.n_shingles") + F.col("b_set.n_shingles")).alias("sizes")).mapInArrow(
        _can_link, f"{PAIR}, margin long")


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, shingles of a, shingles of b) -> the pairs that link."""
    for batch in batches:
        keep = []
        for one, two in zip(_texts(batch, "a_set"), _texts(batch, "b_set")):
            one, two = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
            both = len(np.intersect1d(one, two, assume_unique=True))
            keep.append(SHARED_A * both >= SHARED_B * (len(one) + len(two)))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _steps(batches):
        found = [shingles(text) for text in _texts(batch)]
        yield pa.RecordBatch.from_arrays([pa.array([_set_id(f) for f in found], pa.int64()),
                                          pa.array([f.tobytes() for f in found], pa.binary())], names=["set_id", "members"])


def _members(wanted: DataFrame, docs: DataFrame, measured: DataFrame) -> DataFrame:
    """The whole sets of the distinct ``set_id`` in ``wanted``: set_id, members."""
    holders = saved(measured.join(wanted, "set_id").groupBy("set_id").agg(F.min("text_hash").alias("text_hash")), "sets")
    texts = docs.where(maybe_in(F.col("text_hash"), key_filter(holders, "text_hash"))).select("text", "text_hash")
    return saved(texts.join(holders.select("text_hash"), "text_hash", "left_semi").dropDuplicates(["text_hash"])
                 .select("text").mapInArrow(_sets, "set_id long, members binary"), "sets", "lz4")


def _linked(pairs: DataFrame, docs: DataFrame, measured: DataFrame) -> DataFrame:
    """The candidate pairs whose sets really link, by their whole sets."""
    sets = _members(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), docs, measured)
    one = sets.select(F.col("set_id").alias("a"), F.col("members").alias("a_set"))
    two = sets.select(F.col("set_id").alias("b"), F.col("members").alias("b_set"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "a_set", "b_set").mapInArrow(_overlap, PAIR)


def _cells(rows: DataFrame, key: str, group: str | None = None, open_above_zero: str | None = None) -> DataFrame:
    """``rows`` in cells (``first``, ``second``) of bounded size, for comparing all rows of a ``key``.

    Any two rows whose sizes can link meet in one cell.  Its rows are two blocks,
    of ``side`` 0 and 1, or one block that is to be compared with itself.  Blocks
    that hold one and the same ``group`` only don't meet, nor do blocks in which no
    two values of ``open_above_zero`` have a sum above zero.
    """
    order = [c for c in (group, open_above_zero, "size", "set_id") if c]
    block = F.struct(key, F.floor((F.col("place") - 1) / BLOCK).alias("number"))
    blocks = saved(running_totals(rows, [key], order, {"place": F.lit(1)}).withColumn("block", block).drop("place"), "blocks")
    ranges = blocks.groupBy(key, "block").agg(F.struct(
        F.min("size").alias("low"), F.max("size").alias("high"), F.max(open_above_zero or F.lit(1)).alias("top"),
        *([F.min(group).alias("group"), F.max(group).alias("last_group")] if group else [])).alias("range"))
    one, two = F.col("one"), F.col("two")
    meet = ((F.col("first") <= F.col("second")) & (SHARED_B * two.low <= (SHARED_A - SHARED_B) * one.high)
            & (SHARED_B * one.low <= (SHARED_A - SHARED_B) * two.high) & (one.top + two.top > 0))
    if group:
        meet &= (F.least(one.group, two.group) != F.greatest(one.last_group, two.last_group))
    grid = (ranges.select(key, F.col("block").alias("first"), F.col("range").alias("one"))
            .join(ranges.select(key, F.col("block").alias("second"), F.col("range").alias("two")), key).where(meet))
    sides = grid.select("first", "second", F.posexplode(F.array_distinct(F.array("first", "second"))).alias("side", "block"))
    return blocks.join(sides, "block")


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's size and its difference from the first set of its group, in place of both sets.

    Two sets differ at most by what each of them differs from the first one.  So
    they surely link if the sum of their ``spread`` is not above zero.
    """
    for batch in batches:
        pairs = [(np.frombuffer(own, np.uint64), np.frombuffer(first, np.uint64))
                 for own, first in zip(_texts(batch, "members"), _texts(batch, "first_members"))]
        apart = [np.setxor1d(*pair, assume_unique=True) for pair in pairs]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("component", "set_id", "copies")), pa.array([len(own) for own, _ in pairs], pa.int32()),
             pa.array([found.tobytes() for found in apart], pa.binary()),
             pa.array([SHARED_A * len(found) - len(own) for found, (own, _) in zip(apart, pairs)], pa.int32())],
            names=["component", "set_id", "copies", "size", "apart", "spread"])


def _meeting(rows: pa.Table) -> pa.Table:
    """A cell of a long list -> the pairs that `_across` finds in it."""
    side, own, size, reach, group = (rows.column(c).to_numpy() for c in ("side", "set_id", "size", "reach", "group"))
    brief = np.frombuffer(b"".join(rows.column("brief").to_pylist()), np.uint64).reshape(len(own), -1)
    two, alone = np.flatnonzero(side == 1), not side.any()
    out = [np.zeros((0, 2), np.int64)]
    for i in np.flatnonzero(side == 0):
        can = np.arange(i + 1, len(own)) if alone else two
        can = can[(size[can] <= reach[i]) & (size[i] <= reach[can]) & (group[can] != group[i])]
        can = can[_near(size, brief, np.full(len(can), i), can)]
        out.append(np.column_stack([np.minimum(own[i], own[can]), np.maximum(own[i], own[can])]))
    found = np.concatenate(out)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _all_across(lists: DataFrame) -> DataFrame:
    """All pairs of `_across`; a list above `BLOCK` rows (by its length ``n``) is dealt to many tasks."""
    short = _in_order(lists.where(F.col("n") <= BLOCK).drop("n")).mapInArrow(_across, PAIR)
    long = _cells(lists.where(F.col("n") > BLOCK).drop("n"), "shingle", "group")
    return short.unionByName(long.groupBy("first", "second").applyInArrow(_meeting, PAIR)).distinct()


def _common(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set of ``one`` shares with each of ``two``."""
    names, place = np.unique(np.concatenate([*one, *two]), return_inverse=True)
    row = np.repeat(np.arange(len(one) + len(two)), [len(found) for found in (*one, *two)])
    first = row < len(one)
    in_both = (np.bincount(place[first], minlength=len(names)) > 0) & (np.bincount(place[~first], minlength=len(names)) > 0)
    row, column = row[in_both[place]], (np.cumsum(in_both) - 1)[place[in_both[place]]]
    common = np.zeros((len(one), len(two)), np.float32)
    for start in range(0, int(in_both.sum()), COLUMNS):
        here = (column >= start) & (column < start + COLUMNS)
        has = np.zeros((len(one) + len(two), min(COLUMNS, int(in_both.sum()) - start)), np.float32)
        has[row[here], column[here] - start] = 1
        common += has[:len(one)] @ has[len(one):].T
    return common.astype(np.int64)


def _inside(rows: pa.Table, pairs: bool) -> pa.Table:
    """A cell of one group -> its links (a, b), or else how many documents each set links to, but for sure links (set_id, n)."""
    side, own, size, copies = (rows.column(c).to_numpy() for c in ("side", "set_id", "size", "copies"))
    apart = [np.frombuffer(found, np.uint64) for found in rows.column("apart").to_pylist()]
    one, two = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    alone = not len(two)
    two = one if alone else two
    n = np.array([len(found) for found in apart], np.int64)
    differ = n[one][:, None] + n[two] - 2 * _common([apart[i] for i in one], [apart[i] for i in two])
    link = SHARED_A * differ <= size[one].astype(np.int64)[:, None] + size[two]
    if pairs:
        a, b = np.nonzero(np.triu(link, 1) if alone else link)
        a, b = own[one[a]], own[two[b]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    spread = rows.column("spread").to_numpy().astype(np.int64)
    link &= spread[one][:, None] + spread[two] > 0
    if alone:
        np.fill_diagonal(link, False)
        return pa.table({"set_id": own[one], "n": link @ copies[one]})
    return pa.table({"set_id": np.r_[own[one], own[two]], "n": np.r_[link @ copies[two], link.T @ copies[one]]})


def _sure_links(rows: DataFrame) -> DataFrame:
    """How many documents each set surely links to within its group, without comparing any: set_id, n.

    The documents are counted by spread, of which a group has no more values than
    its largest set has shingles; a running total tells how many lie low enough.
    """
    counts = rows.select("component", F.col("spread").alias("at"), "copies").unionByName(
        rows.select("component", (-F.col("spread")).alias("at"), F.lit(0).cast("long").alias("copies")))
    below = W.partitionBy("component").orderBy("at").rowsBetween(W.unboundedPreceding, W.currentRow)
    totals = (counts.groupBy("component", "at").agg(F.sum("copies").alias("n"))
              .select("component", (-F.col("at")).alias("spread"), F.sum("n").over(below).alias("n")))
    own = F.when(F.col("spread") <= 0, F.col("copies")).otherwise(0)
    return rows.join(totals, ["component", "spread"]).select("set_id", (F.col("n") - own).alias("n"))


class Search(NamedTuple):
    """What the search for links leaves behind."""

    docs: DataFrame
    #: A row per document: doc_id, text_hash, set_id, n_shingles.
    measured: DataFrame
    #: node, component: groups whose sets were not all compared with each other.
    merged: DataFrame
    #: All links (a, b) between sets of different ``merged`` groups.
    across: DataFrame
    #: node, component: the groups that all links make.
    groups: DataFrame

    def copies(self) -> DataFrame:
        """How many documents have each set."""
        return self.measured.where("set_id is not null").groupBy("set_id").agg(F.count("*").alias("copies"))

    def inside(self, pairs: bool) -> DataFrame:
        """`_inside` over all ``merged`` groups."""
        first = self.merged.select(F.col("component").alias("set_id"), "component").distinct()
        placed = self.merged.withColumnRenamed("node", "set_id").unionByName(first)
        whole = _members(placed.select("set_id"), self.docs, self.measured)
        rows = (placed.join(whole, "set_id").join(self.copies(), "set_id")
                .join(whole.select(F.col("set_id").alias("component"), F.col("members").alias("first_members")), "component")
                .mapInArrow(_differences, "component long, set_id long, copies long, size int, apart binary, spread int"))
        rows = saved(rows, "differences")

        def compared(cell: pa.Table) -> pa.Table:
            return _inside(cell, pairs)

        if pairs:
            return _cells(rows, "component").groupBy("first", "second").applyInArrow(compared, PAIR)
        return _cells(rows, "component", open_above_zero="spread").groupBy("first", "second").applyInArrow(
            compared, "set_id long, n long").unionByName(_sure_links(rows))

    def n_links(self) -> DataFrame:
        """To how many other documents a document with this set links: set_id, n_links."""
        copies = self.copies()
        ends = self.across.unionByName(self.across.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outside = ends.join(copies.withColumnRenamed("set_id", "b"), "b").select(F.col("a").alias("set_id"), F.col("copies").alias("n"))
        same = copies.select("set_id", (F.col("copies") - 1).alias("n"))
        return (same.unionByName(outside).unionByName(self.inside(pairs=False))
                .groupBy("set_id").agg(F.sum("n").alias("n_links")))


def _search(docs: DataFrame) -> Search:
    """Find the groups, and all links but those within the groups that the first rounds made."""
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                       F.coalesce("text", F.lit("")).alias("text"))
    counted = saved(docs.mapInArrow(
        _measure, "doc_id long, text_hash long, set_id long, n_shingles long, sketch binary, brief binary, bucket int"), "shingles")
    measured = counted.where("bucket is null").drop("bucket")
    sets = measured.where("set_id is not null").groupBy("set_id").agg(
        F.min_by(F.struct("sketch", "brief", "n_shingles"), "text_hash").alias("set"))
    frequency = np.zeros(1 << BUCKET_BITS, np.int64)
    # As columns: a Python object for each row would take over 100 MB.
    buckets = counted.where("bucket is not null").groupBy("bucket").agg(F.sum("n_shingles").alias("n")).toArrow()
    frequency[buckets["bucket"].to_numpy()] = buckets["n"].to_numpy()
    lists = saved(_in_order(_postings(docs, frequency)).mapInArrow(_drop_single, POSTING), "lists")

    def most_shared(pairs: DataFrame) -> DataFrame:
        """Of each set's candidates the one with which it shares the most lists."""
        return (pairs.groupBy("a", "b").count().groupBy("b")
                .agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b"))

    def nearest(pairs: DataFrame) -> DataFrame:
        """Of each set's candidates the one that its sketch puts nearest."""
        ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        return (_sketched(pairs.distinct(), sets).select("margin", ends.alias("pair")).groupBy("pair.b")
                .agg(F.max_by("pair.a", F.struct("margin", "pair.a")).alias("a"))
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    def mixed_lists(groups: DataFrame) -> DataFrame:
        """The lists that hold sets of several groups, with the groups, brief sketches and lengths."""
        grouped = (lists.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                   .select("shingle", "size", "reach", "set_id", F.coalesce("component", "set_id").alias("group")))
        mixed = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                               F.count("*").alias("n"))
        return (grouped.join(mixed.where("low != high").select("shingle", "n"), "shingle")
                .join(sets.select("set_id", "set.brief"), "set_id")
                .select("shingle", "size", "reach", "set_id", "group", "brief", "n"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _linked(saved(pairs, "pairs"), docs, measured)

    def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
        """The groups after more links: each old group counts as links to its smallest set."""
        return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
                          .unionByName(links))

    groups = components(confirmed(_sketched(most_shared(_in_order(lists).mapInArrow(_leaders, PAIR)), sets).select("a", "b")))
    for _ in range(LINEAR_ROUNDS):
        near = _in_order(mixed_lists(groups).drop("n")).mapInArrow(functools.partial(_across, every=False), PAIR)
        groups = joined(groups, confirmed(nearest(near)))
    left = _all_across(saved(mixed_lists(groups), "mixed-lists"))
    across = saved(confirmed(_sketched(left, sets).select("a", "b")), "links")
    return Search(docs, measured, groups, across, joined(groups, across))


def similar_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All links of `link_groups` between distinct sets (a, b), a < b, and each row's set (doc_id, set_id).

    Rows with the same set link too.  Rows without shingles have a null set_id.
    """
    found = _search(docs)
    return found.across.unionByName(found.inside(pairs=True)), found.measured.select("doc_id", "set_id")


def _placed(found: Search) -> DataFrame:
    """Each document with the ``component`` of its set; null without shingles."""
    return (found.measured.join(found.groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))


def link_groups(docs: DataFrame, count_links: bool = False) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, n_shingles and component_id.

    Two rows link when their sets of distinct five-word shingles (A-Z in lower
    case) have a Jaccard index of 0.75 or more.  ``component_id`` is the smallest
    doc_id that links lead to, the row's own included.  ``count_links`` adds
    ``n_links``, the number of other rows that a row links to.  Null, empty and
    blank texts have no shingles and link with nothing.  No link is lost: a
    skipped comparison can't reach the threshold, or lies within one group and is
    made when links are counted or listed.
    """
    found = _search(docs)
    placed = _placed(found)
    if count_links:
        placed = placed.join(found.n_links(), "set_id", "left")
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of `link_groups`: that of the smallest doc_id (null last), then text hash.

    Rows without shingles all stay.
    """
    key = ["id", "no_id", "hash"]

    def keys(doc_id: Column, text_hash: Column) -> list[Column]:
        return [F.coalesce(doc_id, F.lit(0)).alias("id"), doc_id.isNull().alias("no_id"), text_hash.alias("hash")]

    placed = _placed(_search(docs)).where("component is not null").select("component", *keys(F.col("doc_id"), F.col("text_hash")))
    counted = saved(placed.groupBy("component", *key).agg(F.count("*").alias("n")), "group-rows")
    stays = counted.groupBy("component").agg(F.min(F.struct("no_id", "id", "hash")).alias("stays"))
    fate = saved(counted.join(stays, "component").select(*key, "n", (F.struct("no_id", "id", "hash") == F.col("stays")).alias("first"))
                 .where("n > 1 or not first"), "repeated-rows")
    rows = rows_of(docs, *keys(F.col("doc_id").cast("long"), F.xxhash64("text")))
    repeated = rows.join(fate.where("first").select(*key), key, "left_semi").dropDuplicates(key)
    return restored(rows.join(fate.select(*key), key, "left_anti").unionByName(repeated), docs)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set, its group of near copies and its number of links."""
    return link_groups(table(spark, folder, "documents"), count_links=True).select(
        "doc_id", "n_shingles", "component_id", "n_links")
