"""The monthly bulletin: outbreaks, cases, incidence and vaccination side by side, as published text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_label
from ..functions.numeric import fixed_decimals
from ..operators.shape import padded
from ..sources import tables
from .cases import monthly_mean_incidence
from .ingest import output_root
from .outbreaks import outbreaks_by_month
from .vaccines import monthly_completion_cumulative

CSV = {"header": "true", "nullValue": "NA", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def bulletin_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per county and month that any of the measures has, months and numbers as published text.

    Numbers have one decimal and are padded to the width of their column's longest;
    what a month lacks is null, never taken from another month.
    """
    counts = outbreaks_by_month(spark, base).select("county", "month", "outbreaks", "cases")
    incidence = monthly_mean_incidence(spark, base).select("county", "month", fixed_decimals("mean_rate").alias("incidence"))
    vaccinated = monthly_completion_cumulative(spark, base).select("county", "month", fixed_decimals("pct").alias("vaccinated"))
    joined = counts.join(incidence, ["county", "month"], "full").join(vaccinated, ["county", "month"], "full")
    return padded(joined, ["incidence", "vaccinated"]).withColumn("month", month_label("month"))


def monthly_bulletin(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write the bulletin as delimited text, with NA for null, and return what was written."""
    table = bulletin_table(spark, base)
    root = root or output_root(spark, base, "monthly_bulletin")
    path = tables.commit(table, root, fmt="csv", options=CSV)
    return spark.read.schema(table.schema).options(**CSV).csv(path)
