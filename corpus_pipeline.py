"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept.  `run` writes every
result as Parquet under the session's shared work folder and reads it again, so
an executor lost in one stage never costs the work of an earlier one.  A new call
starts from the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episcope.llm.common import saved, table
from episcope.llm.exact_dedup import drop_copies
from episcope.llm.jaccard import drop_near_copies
from episcope.llm.mixing import mix
from episcope.llm.packing import pack
from episcope.llm.quality import drop_poor

#: Column that carries the training order from the source mix to the packing.
POSITION = "training_position"


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_poor(docs, table(spark, folder, "labels"))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated, cut or left out so that each source has its share, in training order."""
    return mix(docs, position=POSITION)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, in sequences of 2048 that follow the training order."""
    return pack(docs, order=POSITION)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact deduplication", keep_one_exact_copy),
    ("near-duplicate removal", keep_one_near_copy),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
