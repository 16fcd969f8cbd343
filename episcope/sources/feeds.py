"""Feed readers with declared schemas.

Each feed is one table under a base folder (``<base>/<name>.parquet``); the
daily text exports (header CSV, possibly carriage-return line ends) are read
with the same declared schema.  Nothing is inferred, so a drifted export fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from .schemas import FEEDS


def feed_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one feed by name with its declared schema."""
    return spark.read.schema(FEEDS[name]).parquet(feed_path(base, name))


# Text exports as the library writes and reads them: quotes are doubled inside
# quoted fields, backslashes and white space are plain text, and instants carry
# their offset and microseconds.
TEXT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# A character for private use, which stands for a blank field while it is parsed.
BLANK = "\ue000"


def export_csv_feed(feed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a feed as text exports from which `read_exact_csv_feed` gets back every value.

    A null is a blank field, an empty text a pair of quotes.
    """
    feed.write.options(**TEXT, nullValue="", maxRecordsPerFile=rows_per_file).csv(path)


def read_exact_csv_feed(spark: SparkSession, path: str, name: str, misfit: str = "misfit") -> DataFrame:
    """Read a feed's text exports character for character, with lines that don't fit set apart.

    Only a blank field is null: empty text in quotes and the text ``NA`` stay text.
    A line with too few or too many fields, or with a value that is not of its
    column's declared type, has its whole text in the column ``misfit``, which is
    null for all others.  The header must name the declared columns in order.

    Fields may hold line breaks, so a file is read by one task: a large export
    should come in several files.
    """
    schema = StructType([*FEEDS[name].fields, StructField(misfit, StringType())])
    return (spark.read.schema(schema)
            .options(**TEXT, nullValue=BLANK, emptyValue="", multiLine="true", lineSep="\n", enforceSchema="false",
                     mode="PERMISSIVE", columnNameOfCorruptRecord=misfit)
            .csv(path))


def read_csv_feed(spark: SparkSession, path: str, name: str,
                  line_sep: str | None = None, null_value: str = "NA") -> DataFrame:
    """Read a header CSV export of a feed with its declared schema.

    ``line_sep='\\r'`` handles sheet exports that end lines with a bare
    carriage return; ``null_value`` is the text the exporter writes for a null.
    """
    reader = (spark.read.schema(FEEDS[name]).option("header", True)
              .option("nullValue", null_value).option("mode", "PERMISSIVE"))
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


class Feeds:
    """Lazy accessors for the feeds under one base folder.

    Each property builds a fresh, un-executed scan; Catalyst prunes columns
    and pushes filters into it per query.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            return read_feed(self.spark, self.base, name)
        raise AttributeError(name)
