"""Keyed best-copy state with count revisions, merged once per micro-batch.

Several feeds resend records: a person is reported again, a specimen result
is resent.  The record that counts is the best copy by a fixed ordering, and
a later copy may beat the one already counted.  ``best_copy_counts`` returns
a ``foreachBatch`` function that keeps the best copy per key in a table and,
for each micro-batch:

1. picks the best copy per key among the batch rows and the stored copies of
   the keys the batch touches (a grouped ``min``, combined map-side);
2. finds the keys whose best copy changed and emits revisions: minus one at
   the old copy's cells, plus one at the new copy's;
3. sums the revisions per cell into the counts table and replaces the changed
   keys in the state table, of which it reads and writes only their buckets.

All of it is DataFrame work on the executors; no per-key Python runs.  State
and counts are committed together as one version tagged by the batch id, and
each batch starts from the newest version with a smaller tag, so a batch that
is replayed after a failure rebuilds the same version instead of counting
twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import row_hash
from ..operators.dedup import keep_first
from ..sources import tables
from ..sources.buckets import KeyedTable


def best_copy_counts(root: str, key: str, order: Sequence, cells: Sequence[str],
                     measures: dict[str, Column], counts_when: Column):
    """``foreachBatch`` function keeping per-cell counts of the best copy per ``key``.

    ``order`` ranks copies (ascending, nulls last; every other column follows
    as tie-breaker).  A counted copy adds, to the cell named by its ``cells``
    columns, 1 to ``kept`` and 1 to each measure whose condition holds;
    ``counts_when`` decides whether a copy counts at all.  The table at
    ``root`` holds the parts ``best`` (state) and ``counts``.
    """
    value_cols = ["kept", *measures]

    def contributions(rows: DataFrame) -> DataFrame:
        return (rows.where(counts_when)
                .select(*cells, F.col("_s").alias("kept"),
                        *[F.when(cond, F.col("_s")).otherwise(F.lit(0)).alias(m)
                          for m, cond in measures.items()]))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = tables.batch_tag(batch_id)
        cols = batch.columns
        table = KeyedTable(spark, root, key, before_tag=tag)
        batch = batch.persist()
        try:
            buckets = table.touched(batch)
            state = table.read("best", batch.schema, buckets)
            counts = spark.read.parquet(f"{table.path}/counts") if table.path else None
            touched = state.join(batch.select(key).distinct(), key, "left_semi")
            best = keep_first(batch.unionByName(touched), [key], order)
            new = best.withColumn("_h", row_hash(cols))
            old = touched.withColumn("_h", row_hash(cols))
            changed = new.join(old.select(key, "_h"), [key, "_h"], "left_anti").drop("_h")
            replaced = old.drop("_h").join(changed.select(key), key, "left_semi")
            revisions = (contributions(changed.withColumn("_s", F.lit(1)))
                         .unionByName(contributions(replaced.withColumn("_s", F.lit(-1)))))
            delta = revisions.groupBy(*cells).agg(*[F.sum(c).alias(c) for c in value_cols])
            if counts is not None:
                delta = (counts.unionByName(delta).groupBy(*cells)
                         .agg(*[F.sum(c).alias(c) for c in value_cols]))
            new_state = state.join(changed.select(key), key, "left_anti").unionByName(changed)
            table.commit({"best": new_state}, buckets, tag, whole={"counts": delta.where(F.col("kept") > 0)})
        finally:
            batch.unpersist()

    return write


def read_counts(spark, root: str) -> DataFrame:
    """The counts part of the newest committed version at ``root``."""
    return spark.read.parquet(f"{tables.latest_path(spark, root)}/counts")


def run_to_end(query_builder, checkpoint: str):
    """Start a stream that processes all available input, wait for it, and stop."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
