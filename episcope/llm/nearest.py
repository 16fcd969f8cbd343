"""Nearest vectors by inner product: an inverted-list index with an adaptive dimension scan.

Vectors get one more component, after which the largest inner product is the
smallest distance.  They are dealt to lists by their nearest centroid.  A query
scans its nearest lists.  There the rotated vectors lie in blocks of columns;
after each block a hypothesis test drops the candidates whose partial distance
already shows that they can't be among the nearest.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from episcope.llm.common import saved, table

#: Vectors on which the index is fitted, at most, and the sampled vectors per list.
SAMPLE, PER_LIST = 65_536, 64
#: Sampled vectors that set a query's first distance to beat.
YARDSTICK = 8192
#: Vectors and queries that one task compares at a time: longer lists are split.
VECTORS, QUERIES = 4096, 2048
#: Columns per block, and how far a partial distance may mislead (in its standard errors).
COLUMNS, CONFIDENCE = 16, 2.1
#: Vectors share an index if their lengths differ by a factor below this power of two.
BAND = 8


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (floats) of the rows that can be compared.

    Rows with a null id, and vectors that are null, empty, zero or hold a null
    or non-finite component, take no part.  Of rows that share an id, the one with
    the smallest vector does.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


class Index:
    """Rotation, centroids and how many lists to read; the same for the same vectors."""

    def __init__(self, sample: np.ndarray, n_rows: int, longest: float, top: int, recall: float) -> None:
        rng = np.random.default_rng(7)
        self.longest, self.top = longest, top
        width = sample.shape[1] + 1
        self.rotation = np.linalg.qr(rng.standard_normal((width, width)))[0].astype(np.float32)
        points = self.rotated(sample)
        n_lists = int(max(1, min(n_rows ** 0.5 / 2, len(points) / PER_LIST)))
        self.centroids = points[rng.choice(len(points), n_lists, replace=False)]
        for _ in range(10):
            near = self.lists(points)
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, near, points)
            counts = np.bincount(near, minlength=n_lists)[:, None]
            self.centroids = np.where(counts > 0, sums / np.maximum(counts, 1), self.centroids).astype(np.float32)
        self.yardstick = points[:YARDSTICK]
        self.yardstick_lists = self.lists(self.yardstick)
        self.n_probe = self._lists_for(recall, sample[:200], points)

    def _lists_for(self, recall: float, queries: np.ndarray, points: np.ndarray) -> int:
        """Nearest lists to read so that sampled queries find this share of their sampled neighbours."""
        turned = self.rotated(queries, query=True)
        top = min(self.top + 1, len(points))
        near = np.argpartition(squares(turned, points), top - 1, axis=1)[:, :top]
        place = self.distances(turned).argsort(1).argsort(1)
        return int(np.quantile(np.take_along_axis(place, self.lists(points)[near], 1), recall, method="higher")) + 1

    def limits(self, turned: np.ndarray, read: np.ndarray) -> np.ndarray:
        """For each query, a distance within which its lists hold twice ``top`` sampled vectors.

        ``read`` says by query and list which lists the query reads.  Infinite
        where these hold fewer sampled vectors.
        """
        at = 2 * self.top
        if len(self.yardstick) <= at:
            return np.full(len(turned), np.inf)
        return np.concatenate([
            np.partition(np.where(read[i:i + 512, self.yardstick_lists], squares(turned[i:i + 512], self.yardstick), np.inf),
                         at, axis=1)[:, at] for i in range(0, len(turned), 512)])

    def rotated(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with the added component, rotated, so that any columns are a random sample."""
        # lengths up to 1, so that 32-bit floats hold the squares of any vectors; a query's length changes no order
        vectors = vectors / (np.abs(vectors).max(1, keepdims=True) if query else self.longest)
        if query:
            vectors = vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(1)))
        return (np.column_stack([vectors, rest]) @ self.rotation).astype(np.float32)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """To each centroid, less a part that is the same for all centroids."""
        return (self.centroids ** 2).sum(1) - 2 * points @ self.centroids.T

    def lists(self, points: np.ndarray) -> np.ndarray:
        """Nearest centroid of each point."""
        return np.concatenate([self.distances(points[i:i + 4096]).argmin(1) for i in range(0, len(points), 4096)]
                              or [np.zeros(0, np.int64)])


def squares(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distance of each query to each point."""
    return (queries ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * queries @ points.T


def scan(queries: np.ndarray, points: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) whose distance is within the query's limit.

    Goes through the columns block by block.  A pair is dropped as soon as its
    partial distance, scaled to all columns, exceeds the limit by more than
    chance allows.  While most pairs are alive, a block is one matrix product;
    afterwards only the live pairs are followed.
    """
    width = points.shape[1]
    limits = limits * (1 + 1e-5) + 1e-5
    partial = np.zeros((len(queries), len(points)), np.float32)
    live = None
    for start in range(0, width, COLUMNS):
        end = min(width, start + COLUMNS)
        bound = limits * (end / width * (1 + CONFIDENCE / end ** 0.5) ** 2 if end < width else 1)
        if live is None:
            partial += squares(queries[:, start:end], points[:, start:end])
            keep = partial <= bound[:, None]
            if end == width or np.count_nonzero(keep) < 0.1 * keep.size:
                live = np.nonzero(keep)
                partial = partial[live]
        else:
            partial += ((queries[live[0], start:end] - points[live[1], start:end]) ** 2).sum(1)
            keep = partial <= bound[live[0]]
            live, partial = (live[0][keep], live[1][keep]), partial[keep]
    return live


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``top`` vectors with the largest inner product for each query.

    Both frames have vec_id and embedding; rows that `usable` drops take no
    part, nor does a vector with the query's own id.  A query reads as many of its
    nearest lists as found ``recall`` of the neighbours in the sample, and more
    where these hold few vectors.  Columns: query_id, rank (from 1), vec_id, score (the inner product
    of the original vectors, in double precision); ties go to the smaller id.

    The index is fitted on `SAMPLE` vectors at most; every vector is
    indexed.  Long lists are split into parts of bounded size, so vectors that
    repeat a million times are shared among tasks.  Vectors with different numbers
    of components can't be compared, and very long ones would blur the distances
    of all others: each such kind has an index of its own.
    """
    largest = F.array_max(F.transform("embedding", F.abs))
    length = largest * F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (x / largest) ** 2))
    rows = saved(usable(vectors).withColumns({"width": F.size("embedding"), "length": length}), "vectors")
    queries = saved(usable(queries).withColumn("width", F.size("embedding")), "query-vectors")
    band = F.floor(F.log2("length") / BAND).cast("int")
    kinds = rows.groupBy("width", band.alias("band")).agg(F.count("*"), F.max("length")).collect()
    found = [_nearest(rows.where((F.col("width") == width) & (band == own)).select("vec_id", "embedding"),
                      queries.where(F.col("width") == width).select("vec_id", "embedding"), n_rows, longest, top, recall)
             for width, own, n_rows, longest in sorted(kinds)]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (functools.reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score"))


def _nearest(rows: DataFrame, queries: DataFrame, n_rows: int, longest: float, top: int, recall: float) -> DataFrame:
    """The best ``top`` of each list part and query among vectors of one width and similar length, or more."""
    spark = rows.sparkSession
    picked = [r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toLocalIterator()]
    index = Index(np.array(picked, np.float32), n_rows, longest, top, recall)

    def assigned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(list=index.lists(index.rotated(np.stack(frame.embedding))))

    listed = rows.mapInPandas(assigned, "vec_id long, embedding array<double>, list int")
    sizes = np.zeros(len(index.centroids), np.int64)
    for number, size in listed.groupBy("list").count().collect():
        sizes[number] = size

    def probed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                turned = index.rotated(np.stack(frame.embedding), query=True)
                order = index.distances(turned).argsort(1)
                before = np.cumsum(sizes[order], 1) - sizes[order]
                wanted = (np.arange(len(sizes)) < index.n_probe) | (before < 50 * top)
                read = np.zeros_like(wanted)
                np.put_along_axis(read, order, wanted, 1)
                read &= sizes > 0
                yield frame.assign(limit=index.limits(turned, read), list=[np.flatnonzero(lists) for lists in read])

    asked = (queries.mapInPandas(probed, "vec_id long, embedding array<double>, limit double, list array<int>")
             .select("vec_id", "embedding", "limit", F.explode("list").alias("list")))
    parts = spark.createDataFrame([(i, int(-(-size // VECTORS))) for i, size in enumerate(sizes) if size],
                                  "list int, parts int")
    query_parts = asked.groupBy("list").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("query_parts"))
    grid = F.broadcast(parts.join(query_parts, "list"))  # one row per list

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        """Each row to one of its list's parts, and to all parts of the other side."""
        part = F.pmod(F.xxhash64("vec_id", "list"), F.col(own)).cast("int")
        return (frame.join(grid, "list").withColumn(own, part)
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    def compared(found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, wanted = np.stack(found.embedding), np.stack(asking.embedding)
        query, point = scan(index.rotated(wanted, query=True), index.rotated(vectors), asking.limit.to_numpy())
        pairs = pd.DataFrame({"query_id": asking.vec_id.to_numpy()[query], "vec_id": found.vec_id.to_numpy()[point],
                              "score": np.concatenate([(wanted[query[i:i + 100_000]] * vectors[point[i:i + 100_000]]).sum(1)
                                                       for i in range(0, len(query), 100_000)] or [np.zeros(0)])})
        pairs = pairs[pairs.query_id != pairs.vec_id].sort_values(["query_id", "score", "vec_id"],
                                                                  ascending=[True, False, True])
        return pairs[pairs.groupby("query_id").cumcount() < top]

    keys = ["list", "parts", "query_parts"]
    return (dealt(listed, "parts", "query_parts").groupBy(*keys)
            .cogroup(dealt(asked, "query_parts", "parts").groupBy(*keys))
            .applyInPandas(compared, "query_id long, vec_id long, score double"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
