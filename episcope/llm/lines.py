"""Removal of lines that many documents share: menus, notices, footers.

Lines are exploded with a hash of their normalised form, documents are counted
per hash, and the text is put together again, by position, from what remains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from episcope.llm.common import restored, rows_of, table, text_key


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text_key, text) -> a row per line that has a key: text_key, position, hash, first.

    ``bytes.strip`` and ``bytes.lower`` touch exactly the ASCII white space and
    A-Z, so other letters keep their case.
    """
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        rows, positions, hashes, firsts = [], [], [], []
        for row, text in enumerate(batch.column(1)):
            seen = set()
            for position, line in enumerate(text.as_buffer().to_pybytes().split(b"\n")):
                if key := line.strip().lower():
                    h = digest(key)
                    rows.append(row)
                    positions.append(position)
                    hashes.append(h)
                    firsts.append(h not in seen)
                    seen.add(h)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(positions, pa.int32()),
             pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(firsts, pa.bool_())],
            names=["text_key", "position", "hash", "first"])


@F.pandas_udf(StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Each text without the lines at the dropped positions; null stays null."""
    kept = []
    for text, positions in zip(texts, dropped):
        if text is not None:
            gone = set(positions)
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        kept.append(text)
    return pd.Series(kept, dtype=object)


def drop_shared_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """``docs`` with ``text`` free of widely shared lines, and two more columns.

    A line's key is the line without white space at its ends, A-Z in lower
    case.  Every line whose non-empty key occurs in at least ``min_documents``
    rows goes, wherever it stands; repeats within one row count once.  Adds
    ``n_lines`` (before) and ``n_dropped``.  Null or empty text is one empty
    line, which stays.  Rows with equal text are rows of their own.

    The lines to drop follow from the text alone, so they are kept per distinct
    text and joined by its digest: doc_id may be null or repeated.
    """
    whole = rows_of(docs, F.coalesce("text", F.lit("")).alias("text"), text_key().alias("text_key"))
    lines = whole.select("text_key", F.col("text").cast("binary")).mapInArrow(
        _line_hashes, "text_key binary, position int, hash long, first boolean")
    shared = lines.where("first").groupBy("hash").count().where(F.col("count") >= min_documents).select("hash")
    dropped = (lines.join(shared, "hash", "left_semi").groupBy("text_key")
               .agg(F.collect_set("position").alias("dropped")))
    changed = F.col("dropped").isNotNull()
    return restored(whole.join(dropped, "text_key", "left"), docs,
                    text=F.coalesce(_without(F.when(changed, F.col("text")), F.col("dropped")), F.col("text")),
                    n_lines=F.size(F.split("text", "\n")).cast("long"),
                    n_dropped=F.coalesce(F.size("dropped"), F.lit(0)).cast("long"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line counts and the digest of its text without shared lines."""
    return drop_shared_lines(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
