"""Mixing of sources to target shares along a time-varying curriculum.

Each source has a weight that changes over the training run.  Its integral sets
how many words the source gives.  Inverting the source's cumulative demand
turns each document's place in its source into a position in the run, and the
documents are range-sorted by that position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from episcope.llm.common import SPACE, WORD, restored, rows_of, saved, table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: How much each of them rises over the run, as a share of its mean: the broad sources
#: fade out while the rare ones come in.
RISES = (-0.5, 0.5, 0.0)
#: Documents of a source that one task orders at a time.
BLOCK_ROWS = 16384


def _cycle(values: tuple[float, ...], rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (rank % len(values) + 1).cast("int"))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``n_docs`` -> + ``target``.

    The total is ``share`` of all sizes, dealt by weight.  No source gives more
    than ``most`` times its size; the excess goes to the others by weight until
    none is above.  That ends at one level for all: in the order of size over
    weight, sources are full up to some point and share by weight what is left
    behind it.  The level that each point would give is highest at the right one.
    """
    everything = W.partitionBy()
    ranked = sources.withColumn("rank", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = ranked.withColumns({"weight": _cycle(WEIGHTS, F.col("rank")), "rise": _cycle(RISES, F.col("rank")),
                                   "most": F.col("source_size") * F.lit(most)})
    full = W.orderBy(F.col("most") / F.col("weight"), "rank")
    levels = weighted.withColumns({
        "full": F.sum("most").over(full.rowsBetween(W.unboundedPreceding, -1)),
        "open": F.sum("weight").over(full.rowsBetween(0, W.unboundedFollowing)),
        "total": F.sum("source_size").over(everything) * F.lit(share)})
    level = levels.withColumn("level", (F.col("total") - F.coalesce("full", F.lit(0.0))) / F.col("open"))
    return (level.withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
            .select("source", "source_size", "n_docs", "rise", "target"))


def _when_due(given: Column, rise: Column) -> Column:
    """Position in [0, 1] at which a source has given this part of its target.

    The weight is (1 - rise) + 2 rise t, its integral (1 - rise) t + rise t^2;
    this is the inverse, in a form that also holds for rise 0.
    """
    level = 1 - rise
    return 2 * given / (level + F.sqrt(level * level + 4 * rise * given))


def plan_mix(docs: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words the mix takes of each row, and when in the run.

    Columns: doc_id, source, text_hash, size (words), source_size, target (of
    its source), taken, positions (one per pass in which the row is taken).
    A source is read in the order of a hash, as often as its target asks, and
    the row at which the target is reached is cut.  Thus ``taken`` sums to the
    target, and is at most ``most`` sizes.  Null source is a source of its own;
    null, empty or blank text has size 0 and no position.
    """
    rows = saved(docs.select(
        F.col("doc_id").cast("long"), "source", F.xxhash64("text").alias("text_hash"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit("mix")).alias("order")), "mixing")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sources, share, most).withColumnRenamed("source", "_source")
    placed = (rows.join(targets, rows.source.eqNullSafe(targets._source)).drop("_source")
              .withColumn("block", F.floor((F.col("order") / F.lit(2.0 ** 64) + 0.5)
                                           * F.ceil(F.col("n_docs") / BLOCK_ROWS)).cast("long")))
    blocks = placed.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    before = W.partitionBy("source").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    starts = blocks.select(F.col("source").alias("_source"), F.col("block").alias("_block"),
                           F.coalesce(F.sum("block_size").over(before), F.lit(0)).alias("block_start"))
    within = (W.partitionBy("source", "block").orderBy("order", "doc_id", "text_hash")
              .rowsBetween(W.unboundedPreceding, -1))
    passes = F.sequence(F.lit(0), F.lit(max(0, int(-(-most // 1)) - 1)))
    return (placed.join(starts, placed.source.eqNullSafe(starts._source) & (placed.block == starts._block))
            .withColumn("start", F.col("block_start") + F.coalesce(F.sum("size").over(within), F.lit(0)))
            .withColumn("words", F.round("target").cast("long"))
            .withColumn("parts", F.transform(passes, lambda p: F.struct(
                F.greatest(F.lit(0), F.least("size", F.col("words") - F.col("start") - p * F.col("source_size")))
                .alias("words"), (F.col("start") + p * F.col("source_size")).alias("start"))))
            .withColumn("parts", F.filter("parts", lambda part: part.words > 0))
            .select("doc_id", "source", "text_hash", "size", "source_size", "target",
                    F.aggregate("parts", F.lit(0).cast("long"), lambda n, part: n + part.words).alias("taken"),
                    F.transform("parts", lambda part: _when_due(part.start / F.col("words"), F.col("rise")))
                    .alias("positions")))


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, position: str | None = None) -> DataFrame:
    """``docs`` as the run reads them: rows repeated, cut or left out, in order of position.

    Columns as before.  ``position`` names a further column for the place in the
    run, from 0 to 1: files that are read again come in no fixed order.  A cut row
    keeps its first words as they stand.  Rows without words are left out, since
    they add nothing to a mix.
    """
    keys = ["id", "from", "hash"]
    share_of_copy = F.when(F.col("taken") > 0, F.struct("taken", "positions"))
    plan = plan_mix(docs, share, most).groupBy(
        F.col("doc_id").alias("id"), F.col("source").alias("from"), F.col("text_hash").alias("hash")).agg(
        F.any_value("size").alias("size"), F.count("*").alias("n_copies"), F.collect_list(share_of_copy).alias("shares"))
    rows = rows_of(docs, F.col("doc_id").cast("long").alias("doc_id"), "source", "text", F.xxhash64("text").alias("text_hash"))
    joined = rows.join(plan.where(F.size("shares") > 0), F.col("doc_id").eqNullSafe(F.col("id"))
                       & F.col("source").eqNullSafe(F.col("from")) & (F.col("text_hash") == F.col("hash")))
    # repeated rows are numbered, so that each takes the share of one of them
    repeated = joined.where("n_copies > 1").withColumn("copy", F.row_number().over(W.partitionBy(*keys).orderBy("n_copies")) - 1)
    each = joined.where("n_copies = 1").withColumn("copy", F.lit(0)).unionByName(repeated)
    entries = (each.withColumn("part", F.get("shares", F.col("copy"))).select(
        "row", "text", "size", F.col("part.taken").alias("taken"), F.posexplode("part.positions").alias("pass", "position")))
    words = F.least(F.col("size"), F.col("taken") - F.col("pass") * F.col("size"))
    first_words = F.concat(F.lit(f"^(?:{SPACE}*+{WORD}+){{"), words, F.lit("}+"))
    text = F.when(words == F.col("size"), F.col("text")).otherwise(F.regexp_substr("text", first_words))
    placed = {position: F.col("position")} if position else {}
    return restored(entries.orderBy("position"), docs, text=text, **placed)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words taken of it, in training order."""
    return (plan_mix(table(spark, folder, "documents"))
            .withColumn("position", F.get("positions", F.lit(0)))
            .orderBy("position", "doc_id")
            .select("doc_id", "size", "source_size", "target", "taken", "source", "position"))
