"""Shared pieces of the corpus operations: reading, saving, key filters."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.session import work_root

#: White space of the text rules: space and the control characters 09 to 0D.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

FILTER_BITS = 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_key(text: str = "text") -> Column:
    """A 128-bit digest that stands for a row's whole text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def rows_of(docs: DataFrame, *columns: Column) -> DataFrame:
    """Each row whole, as ``row``, next to working columns, whatever its own columns are called."""
    return docs.select(F.struct("*").alias("row"), *columns)


def restored(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with the ``changed`` ones replaced or added."""
    same = [changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]
    return rows.select(*same, *(value.alias(c) for c, value in changed.items() if c not in docs.columns))


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the session's shared work folder."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: a lost executor costs only the tasks it was running, and
    everything derived from the result sees the same rows.
    """
    folder = new_folder(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(1 << FILTER_BITS))


def key_filter(keys: DataFrame, column: str) -> Column:
    """A fixed-size bit set over ``keys`` as a scalar subquery, for `maybe_in`.

    It has 2**20 bits (128 KB) whatever the number of keys.  It only thins out
    rows ahead of an exact join: with very many keys it lets more rows pass.
    """
    words = (keys.select(_slot(F.col(column)).alias("slot"))
             .select(F.shiftright("slot", 6).alias("word"),
                     F.expr("shiftleft(1L, cast(slot & 63 AS int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")))
    every = keys.sparkSession.range(1 << (FILTER_BITS - 6)).withColumnRenamed("id", "word")
    return (every.join(words, "word", "left")
            .agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits"))))
                 .alias("words"))
            .select(F.col("words.bits"))).scalar()


def maybe_in(key: Column, bits: Column) -> Column:
    """False only where ``key`` is surely not among the keys of `key_filter`."""
    slot = _slot(key)
    word = F.get(bits, F.shiftright(slot, 6).cast("int"))
    return F.getbit(word, slot.bitwiseAND(F.lit(63)).cast("int")) == 1
