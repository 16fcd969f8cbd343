"""Hard negatives: near vectors of another label, chosen by exact integer scores.

Scores are inner products of integer vectors.  Each is computed modulo a few
small primes with 32-bit float matrix products, whose sums stay below 2**24 and
are thus exact, and put together from its remainders.  So ties and the borders of
the score window come out the same on every machine.

Vectors and anchors are dealt to blocks, and every block of anchors meets every
block of vectors in a task of its own.  From each meeting only the best few rows
per anchor go on.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from episcope.llm.common import saved

#: Rows of each side that one task compares at a time.
VECTORS, ANCHORS = 8192, 1024
#: Integers up to here are exact in 32-bit floats.
EXACT = 1 << 24
#: Columns per matrix product; remainders are below this in size, so that a product's sums stay exact.
COLUMNS = 64
LARGEST = 2 * int((EXACT / COLUMNS) ** 0.5)
#: Squared length that a scaled vector must stay below, so that its scores fit 64 bits.
LONGEST = 2.0 ** 62
NONE = np.iinfo(np.int64).min


@functools.cache
def moduli() -> list[int]:
    """Primes up to `LARGEST`, largest first."""
    return [n for n in range(LARGEST, 2, -1) if all(n % k for k in range(2, int(n ** 0.5) + 1))]


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime / 2 and prime / 2."""
    half = prime // 2
    return (values + half) % prime - half


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, exact if they fit 64 bits.

    The number of primes follows from the largest product that the two matrices
    could have.
    """
    most = left.shape[1] * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    primes, covered = [], 1
    while covered <= 2 * most:
        primes.append(moduli()[len(primes)])
        covered *= primes[-1]
    total, digits = np.zeros((len(left), len(right)), np.int64), []
    for prime in primes:
        a, b = (centred(m, prime).astype(np.float32) for m in (left, right))
        rest = np.zeros(total.shape, np.int32)
        for start in range(0, left.shape[1], COLUMNS):
            rest = centred(rest + (a[:, start:start + COLUMNS] @ b[:, start:start + COLUMNS].T).astype(np.int32), prime)
        for earlier, digit in digits:  # the Chinese remainder, digit by digit
            rest = centred((rest - digit) * pow(earlier, -1, prime), prime)
        digits.append((prime, rest))
    for prime, digit in reversed(digits):
        total = total * prime + digit
    return total


def best(scores: np.ndarray, top: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, column) of the highest score per row, then of the next, ``top`` times; `NONE` doesn't count.

    Changes ``scores``.  Equal scores come in the order of their columns.
    """
    every = np.arange(len(scores))
    for _ in range(min(top, scores.shape[1])):
        column = scores.argmax(1)
        row = every[scores[every, column] != NONE]
        yield row, column[row]
        scores[every, column] = NONE


def usable(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id``, ``label``, ``embedding`` and its length ``width`` of the rows that can be compared, one per vec_id."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * scale).cast("double"), 2))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)))
    kept = rows.where(finite).where(squares < LONGEST)
    return (kept.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
            .select("vec_id", "row.*", F.size("row.embedding").alias("width")))


def in_blocks(vectors: DataFrame, anchors: DataFrame, keys: list[str], scale: float,
              choose: Callable[..., Iterator[pa.Table]], schema: str) -> DataFrame:
    """What ``choose`` finds where a block of vectors meets a block of anchors with the same ``keys``.

    It gets the exact scores by anchor and vector, and the tables of both, the
    vectors in the order of their ids.
    """
    anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns))  # columns of its own, not those of vectors
    parts = (vectors.groupBy(*keys).agg(F.ceil(F.count("*") / VECTORS).cast("int").alias("parts"))
             .join(anchors.groupBy(*keys).agg(F.ceil(F.count("*") / ANCHORS).cast("int").alias("anchor_parts")), keys))

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, for all blocks of the other."""
        block = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")
        return (frame.join(parts, keys).withColumn(own, block)
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .groupBy(*keys, "parts", "anchor_parts"))

    result = pa.schema([(column.split()[0], pa.int64()) for column in schema.split(", ")])

    def compared(found: pa.Table, asking: pa.Table) -> pa.Table:
        if not found.num_rows or not asking.num_rows:
            return result.empty_table()
        found = found.sort_by("vec_id").combine_chunks()
        left, right = (np.floor(scale * t["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64))
                       .astype(np.int64).reshape(t.num_rows, -1) for t in (asking, found))
        return pa.concat_tables([result.empty_table(), *choose(exact_products(left, right), asking, found)])

    return (dealt(vectors, "parts", "anchor_parts").cogroup(dealt(anchors, "anchor_parts", "parts"))
            .applyInArrow(compared, schema))


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: float = 256.0) -> DataFrame:
    """For each anchor and positive, the nearest rows of other labels within a window of scores.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on
    vec_id.  Components become floor(scale * x), and a row's score is its inner
    product with the anchor.  An anchor's positives are its ``positives`` best
    other rows of the same label.  Its negatives for a positive are the best
    ``negatives`` rows of other labels whose score lies between the two per cents
    of the positive's score that ``window`` names.  Ties go to the smaller vec_id.

    Rows take no part if their id, label or vector is null, if the vector is empty
    or holds a null or non-finite component, or if it is so long that scores don't
    fit 64 bits.  Of rows that share an id, the smallest label and vector counts.
    Only vectors of equal length are compared.  Columns: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score, negative_score.
    """
    rows = saved(usable(vectors, scale), "scored-vectors")
    anchors = rows.where(is_anchor)

    def nearest_of_label(scores: np.ndarray, asking: pa.Table, found: pa.Table) -> Iterator[pa.Table]:
        anchor, vector = (t["vec_id"].to_numpy() for t in (asking, found))
        scores[anchor[:, None] == vector] = NONE
        for row, column in best(scores.copy(), positives):
            yield pa.table({"anchor_id": anchor[row], "positive_id": vector[column], "positive_score": scores[row, column]})

    pairs = in_blocks(rows, anchors, ["width", "label"], scale, nearest_of_label,
                      "anchor_id long, positive_id long, positive_score long")
    order = W.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    wanted = (pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
              .groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("wanted")))
    low, high = window

    def nearest_in_window(scores: np.ndarray, asking: pa.Table, found: pa.Table) -> Iterator[pa.Table]:
        anchor, label = (asking[c].to_numpy() for c in ("vec_id", "label"))
        vector, other = (found[c].to_numpy() for c in ("vec_id", "label"))
        scores[label[:, None] == other] = NONE
        lists = asking["wanted"].combine_chunks()
        owner, place = np.array([(i, k) for i, n in enumerate(lists.value_lengths().to_pylist()) for k in range(n)]).T
        own_id, own_score = (lists.flatten().field(c).to_numpy() for c in ("positive_id", "positive_score"))
        for k in range(place.max() + 1):  # one positive of every anchor at a time
            at = place == k
            rows, ids, score = owner[at], own_id[at], own_score[at]
            share, rest = score // 100, score % 100
            lowest, highest = low * share - (-low * rest // 100), high * share + high * rest // 100
            near = scores[rows]
            near[(near < lowest[:, None]) | (near > highest[:, None])] = NONE
            for row, column in best(near, negatives):
                yield pa.table({"anchor_id": anchor[rows[row]], "positive_id": ids[row], "negative_id": vector[column],
                                "positive_score": score[row], "negative_score": scores[rows[row], column]})

    found = in_blocks(rows, anchors.join(wanted, "vec_id"), ["width"], scale, nearest_in_window,
                      "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
