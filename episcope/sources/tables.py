"""Versioned table sink: atomic replacement without deleting anything.

A table is a folder holding one sub-folder per committed version plus a
``_manifest`` of JSON lines, one per commit.  A version becomes visible only
when its manifest line is written, after all of its data files are in place,
so readers never see a half-written table and a job that dies mid-write
leaves an orphan folder that no reader will pick up.  Re-running a commit
with the same ``tag`` (a batch id, a run date) supersedes the earlier one,
which keeps reruns idempotent.  Old versions stay until an operator prunes
them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..session import work_root

MANIFEST = StructType([
    StructField("tag", StringType()), StructField("seq", LongType()),
    StructField("path", StringType()), StructField("committed_at", StringType()),
    StructField("rows", LongType()),
])


def _now() -> tuple[str, int]:
    t = dt.datetime.now(dt.timezone.utc)
    return t.isoformat(), int(t.timestamp() * 1_000_000)


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows range-partitioned on the partition columns, then on a row hash.

    Each task then holds a contiguous run of partition values, so a
    partitioned write makes about (tasks + partition values) files instead
    of one file per value in every task, and all tasks keep writing; the row
    hash lets a value holding a large share of the rows spread over several
    tasks.
    """
    return df.repartitionByRange(*[F.col(c) for c in partition_by],
                                 F.xxhash64(*[F.col(c) for c in df.columns]))


def commit(df: DataFrame, root: str, tag: str = "", partition_by: list[str] | None = None,
           fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and publish it.

    Returns the version folder.  ``tag`` names what the version stands for
    (a batch id, a run date); the newest commit wins among equal tags.
    """
    spark = df.sparkSession
    stamp, seq = _now()
    path = f"{root.rstrip('/')}/v{seq}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = clustered(df, partition_by).write.mode("errorifexists").format(fmt)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    rows = spark.read.format(fmt).options(**(options or {})).load(path).count() if fmt == "parquet" else None
    entry = spark.createDataFrame([(tag, seq, path, stamp, rows)], MANIFEST)
    entry.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_manifest")
    return path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Everything derived from the result sees the same rows in the same files, and a
    lost executor costs only the tasks it was running.
    """
    folder = f"{work_root(df.sparkSession)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """All commits of the table (tag, seq, path, committed_at, rows)."""
    return spark.read.schema(MANIFEST).json(f"{root.rstrip('/')}/_manifest")


def has_table(spark: SparkSession, root: str) -> bool:
    """Whether anything is committed at ``root``.

    Only a manifest that does not exist means no: any other failure to read it is
    raised, since a caller that took it for an empty table would start over.
    """
    try:
        commits = manifest(spark, root)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return not commits.isEmpty()


def latest_path(spark: SparkSession, root: str, before_tag: str | None = None,
                tag: str | None = None) -> str | None:
    """Folder of the newest commit (optionally with ``tag``, or with a tag below ``before_tag``)."""
    if not has_table(spark, root):
        return None
    m = manifest(spark, root)
    if tag is not None:
        m = m.where(F.col("tag") == tag)
    if before_tag is not None:
        m = m.where(F.col("tag") < before_tag)
    row = m.orderBy(F.col("seq").desc()).select("path").limit(1).collect()
    return row[0].path if row else None


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None,
                fmt: str = "parquet") -> DataFrame | None:
    """The newest committed version of the table, or None when nothing is committed."""
    path = latest_path(spark, root)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def batch_tag(batch_id: int) -> str:
    """Sortable tag of a stream batch id."""
    return f"b{batch_id:012d}"
