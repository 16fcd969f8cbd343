"""Sequenced-variant indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.feeds import Feeds

OTHER = "Other lineages"


def variant_case_counts(spark: SparkSession, base: str, days: int = 28) -> DataFrame:
    """Cases per variant in the last ``days`` days, before, and in total.

    A case counts once per variant, however many specimens it has, and is recent
    if its latest one lies within ``days`` days of the newest collection date.
    Every classified variant has a row; lineages without a classification are
    counted together, and failed sequencings not at all.
    """
    f = Feeds(spark, base)

    def key(df: DataFrame) -> DataFrame:
        return df.withColumn("lineage", F.upper(F.trim("lineage")))

    rows = key(f.variant_sequences).where("lineage != '' and profileid is not null")
    known = key(f.variant_lineages)
    newest = f.variant_sequences.agg(F.max("collectiondate").alias("newest"))
    cases = (rows.join(known, "lineage", "left").withColumn("variant", F.coalesce("variant", F.lit(OTHER)))
             .groupBy("variant", "profileid").agg(F.max("collectiondate").alias("latest"))
             .withColumn("recent", F.coalesce(F.col("latest") > F.date_sub(newest.scalar(), days), F.lit(False))))
    counts = cases.groupBy("variant").agg(F.count_if("recent").alias("recent"), F.count("*").alias("total"))
    variants = known.groupBy("variant").agg(F.min("classification").alias("classification"))
    n, total = F.coalesce("recent", F.lit(0)), F.coalesce("total", F.lit(0))
    return variants.join(counts, "variant", "full").select(
        "variant", "classification", n.alias("last_28_days"), (total - n).alias("history"), total.alias("total"))
