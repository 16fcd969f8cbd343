"""Keyed tables in versions, of which each one writes only the buckets that it changes.

Rows are dealt to buckets by the hash of their key.  A version's manifest line says
for every bucket in which version's folder its rows lie, so a merge of a few keys
reads and writes only their buckets, and every version stays whole.  Versions are
published, superseded and found as in ``tables``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from . import tables

BUCKET = "bucket"
MANIFEST = StructType([*tables.MANIFEST.fields, StructField("folders", ArrayType(StringType()))])


class KeyedTable:
    """The version of the table at ``root`` that is in force (the newest before ``before_tag``, if given).

    ``buckets`` holds for a new table only.  At best a bucket is some hundred
    megabytes large, and there are many more buckets than keys in a usual merge.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 32, before_tag: str | None = None) -> None:
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.path = tables.latest_path(spark, root, before_tag=before_tag)
        self.folders: list[str | None] = [None] * buckets
        if self.path:
            manifest = spark.read.schema(MANIFEST).json(f"{self.root}/_manifest")
            self.folders = manifest.where(F.col("path") == self.path).select("folders").first()[0]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(len(self.folders))).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets to which the keys of ``rows`` belong."""
        return sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())

    def read(self, part: str, schema: StructType, buckets: Sequence[int] | None = None) -> DataFrame:
        """One part of the table, or only some of its buckets."""
        wanted = range(len(self.folders)) if buckets is None else buckets
        paths = [f"{self.root}/{self.folders[i]}/{part}/{BUCKET}={i}" for i in wanted if self.folders[i]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, parts: dict[str, DataFrame], buckets: Sequence[int], tag: str = "",
               whole: dict[str, DataFrame] | None = None) -> str:
        """Publish a version with the given rows of ``buckets``, and all other buckets as they are.

        Every part must have rows in each of these buckets.  ``whole`` names small
        frames that are written in full beside them.  Returns the version's folder.
        """
        stamp, seq = tables._now()
        name = f"v{seq}-{uuid.uuid4().hex[:8]}"
        for part, rows in parts.items():
            (tables.clustered(rows.withColumn(BUCKET, self._bucket()), [BUCKET])
             .write.partitionBy(BUCKET).parquet(f"{self.root}/{name}/{part}"))
        for part, rows in (whole or {}).items():
            rows.write.parquet(f"{self.root}/{name}/{part}")
        changed = set(buckets)
        folders = [name if i in changed else old for i, old in enumerate(self.folders)]
        line = self.spark.createDataFrame([(tag, seq, f"{self.root}/{name}", stamp, None, folders)], MANIFEST)
        line.coalesce(1).write.mode("append").json(f"{self.root}/_manifest")
        return f"{self.root}/{name}"
