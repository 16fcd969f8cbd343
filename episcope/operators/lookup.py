"""Bounded lookups: census denominators, canonical counties, label maps.

Joins carry no broadcast hint: Spark ships a lookup to every executor only
below its own size limit (``spark.sql.autoBroadcastJoinThreshold``) and shuffles
both sides above it, so a lookup that grows stays safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import county_key

def census_table(census: DataFrame) -> DataFrame:
    """Census rows, one per (county, dimension, category); copies collapse."""
    return census.dropDuplicates(["county", "dimension", "category"])


def county_lookup(census: DataFrame) -> DataFrame:
    """Canonical county spellings with their match key: (county_key, county)."""
    return (census.select("county").distinct()
            .select(county_key("county").alias("_ckey"), F.col("county").alias("_county")))


def match_county(df: DataFrame, col: str, counties: DataFrame, out: str = "county",
                 strip_county_suffix: bool = False,
                 keep_unmatched: bool = False) -> DataFrame:
    """Replace free-text ``col`` by the census spelling it matches.

    Matching ignores case and surrounding space (and optionally a trailing
    ' county').  Unmatched rows are dropped, or kept with a null county when
    ``keep_unmatched``.  The raw text stays available as ``<col>_raw``.
    """
    keyed = df.withColumn("_ckey", county_key(col, strip_county_suffix))
    raw_name = f"{col}_raw"
    keyed = keyed.withColumnRenamed(col, raw_name)
    joined = keyed.join(counties, on="_ckey", how="left" if keep_unmatched else "inner")
    return joined.drop("_ckey").withColumnRenamed("_county", out)


def population(census: DataFrame, dimension: str, category: str | None = None,
               out: str = "population") -> DataFrame:
    """(county, category, population) rows of one census dimension."""
    rows = census.where(F.col("dimension") == dimension)
    if category is not None:
        rows = rows.where(F.col("category") == category)
        return rows.select("county", F.col("population").alias(out))
    return rows.select("county", "category", F.col("population").alias(out))


def eligible_population(census: DataFrame, excluded: Sequence[str] = ("0-11",),
                        dimension: str = "age_group", out: str = "eligible") -> DataFrame:
    """Per county, the sum of the dimension's populations outside ``excluded``."""
    return (census.where((F.col("dimension") == dimension) & ~F.col("category").isin(*excluded))
            .groupBy("county").agg(F.sum("population").alias(out)))


def in_force(df: DataFrame, lookup: DataFrame, key: str, since: str, at: str, values: Sequence[str]) -> DataFrame:
    """``df`` with the ``values`` that were in force for its ``key`` on its date ``at``.

    ``lookup`` has the key, the day from which a row holds, and the values; the
    latest row that began on or before the date counts, and of rows that began on
    one day the one with the smallest values.  They are null before the key's first
    row, for unknown keys and without a date; ``<since>_first`` tells the first day.

    The lookup's rows are gathered per key first, so each row of ``df`` meets one.
    """
    entries = lookup.groupBy(key, since).agg(F.min(F.struct(*values)).alias("_v"))
    history = entries.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(since, "_v"))).alias("_h"))
    begun = F.filter("_h", lambda entry: entry[since] <= F.col(at))
    current = F.get(begun, F.size(begun) - 1)["_v"]
    return (df.join(history, key, "left")
            .select(*df.columns, *(current[v].alias(v) for v in values), F.get("_h", 0)[since].alias(f"{since}_first")))


def translate(df: DataFrame, col: str, translations: DataFrame, out: str) -> DataFrame:
    """Second-language label of ``col`` from (term, translation); unmapped pass through."""
    lk = (
        translations.select(F.col("term").alias("_term"), F.col("translation").alias("_tr")))
    return (df.join(lk, df[col] == F.col("_term"), "left")
            .withColumn(out, F.coalesce(F.col("_tr"), F.col(col))).drop("_term", "_tr"))
