"""Exact deduplication of documents through a keyed, disk-backed stream state.

Arriving documents are read as a stream of digests.  A streaming aggregation,
whose state never expires, keeps for each digest the document that stays and
where it stands.  Documents that hit a known digest are compared with that
document byte by byte.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.llm.common import SPACE, key_filter, maybe_in, new_folder, restored, rows_of, table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _normal() -> Column:
    """The text without white space: equal texts are identical in this form."""
    return F.regexp_replace(F.coalesce("text", F.lit("")), f"{SPACE}+", "")


def register_arrivals(docs: DataFrame, folder: str) -> None:
    """Append one row per document to ``folder``/arrivals: digest, id, length, and its place.

    The place is the row's number in this arrival, and the arrival's own name.
    """
    (docs.select(F.sha2(_normal(), 256).alias("digest"), F.col("doc_id").cast("long"),
                 F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                     F.struct(F.lit(uuid.uuid4().hex).alias("arrival"),
                          F.monotonically_increasing_id().alias("row")).alias("place"))
     .write.mode("append").parquet(f"{folder}/arrivals"))


def update_groups(spark: SparkSession, folder: str) -> None:
    """Bring the keyed state up to date with all arrivals not seen before.

    Runs until the arrivals are used up and stops.  The state lives in RocksDB
    on the executors' disks and is snapshotted to ``folder``, from where the
    next call, or a replacement executor, resumes.  Each batch writes the
    digests it changed; a replayed batch replaces its own output.
    """
    session = spark.newSession()
    partitions = "spark.sql.shuffle.partitions"
    for name, value in {partitions: spark.conf.get(partitions),  # each partition has a RocksDB of its own
                        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
                        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
                        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
                        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
                        "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200"}.items():
        session.conf.set(name, value)
    arrivals = session.read.parquet(f"{folder}/arrivals")
    groups = (session.readStream.schema(arrivals.schema).parquet(f"{folder}/arrivals")
              .groupBy("digest")
              .agg(F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("low_id"), "place")).alias("keeper"),
                   F.count("*").alias("group_size")))
    (groups.writeStream.outputMode("update").trigger(availableNow=True)
     .option("checkpointLocation", f"{folder}/state")
     .foreachBatch(lambda changed, batch: changed.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch}"))
     .start().awaitTermination())


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which document of its group of equal texts stays.

    Texts are equal when they are identical without white space.  Of a group
    stays the row with the most code points, then the smallest ``doc_id`` (null
    last); of rows repeated whole, one.  Null text counts as empty.  Columns:
    doc_id, keep_id, group_size, kept, digest.  A text that had another text's
    digest would stay, as a group of its own.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "exact-dedup")
    register_arrivals(docs, folder)
    update_groups(spark, folder)
    groups = (spark.read.option("basePath", f"{folder}/groups").parquet(f"{folder}/groups")
              .groupBy("digest").agg(F.max_by(F.struct("keeper", "group_size"), "batch").alias("last"))
              .select("digest", "last.keeper", "last.group_size"))
    found = spark.read.parquet(f"{folder}/arrivals").join(groups, "digest").select(
        "doc_id", F.bitwise_not("keeper.low_id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("keeper.place")).alias("kept"), "digest")
    other = _different_bytes(docs, groups.where("group_size > 1")).withColumn("other", F.lit(True))
    return (found.join(other, found.doc_id.eqNullSafe(other.other_id) & (found.digest == other.other_digest), "left")
            .select("doc_id", F.when(F.col("other"), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.when(F.col("other"), F.lit(1)).otherwise(F.col("group_size")).alias("group_size"),
                    (F.coalesce("other", F.lit(False)) | F.col("kept")).alias("kept"), "digest"))


def _different_bytes(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows whose digest is that of a group but whose text is not that of the group's keeper."""
    texts = docs.select(F.col("doc_id").cast("long").alias("other_id"), _normal().alias("normal"),
                        F.sha2(_normal(), 256).alias("other_digest"))
    hits = texts.where(maybe_in(F.col("other_digest"), key_filter(groups, "digest")))
    keepers = (hits.join(groups, (F.col("other_digest") == F.col("digest"))
                         & F.col("other_id").eqNullSafe(F.bitwise_not("keeper.low_id")))
               .groupBy("digest").agg(F.min("normal").alias("kept_normal")))
    return (hits.join(keepers, (F.col("other_digest") == F.col("digest")) & (F.col("normal") != F.col("kept_normal")))
            .select("other_id", "other_digest").distinct())


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that `find_copies` drops; columns as before."""
    found = find_copies(docs).groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("found")).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")).where("not kept or n_rows > 1")
    rows = rows_of(docs, F.col("doc_id").cast("long").alias("doc_id"), F.sha2(_normal(), 256).alias("digest"))
    marked = rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("found")), "left")
    longest = F.max_by("row", F.char_length("row.text"))
    once = marked.where("kept").groupBy("doc_id", "digest").agg(longest.alias("row"))
    return restored(marked.where("found is null").select("row").unionByName(once.select("row")), docs)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    return find_copies(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
