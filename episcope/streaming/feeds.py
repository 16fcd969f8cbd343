"""Streaming daily counts from the case, lab and dose feeds.

Each stream reads a folder of feed files with the declared schema (new
exports land as new files).  Source offsets live in the stream's checkpoint
folder; the best-copy state of the case and lab streams is a table merged
once per micro-batch (``revisions.best_copy_counts``), and the dose stream
keeps its row hashes in Spark's state store.  Outputs are committed per
micro-batch, tagged by batch id, so a stopped stream resumes where it left
off without losing or double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import row_hash
from ..functions.numeric import safe_ratio
from ..functions.rules import CONFIRMED, DIM_AGE_GROUP, INELIGIBLE_AGE_GROUP, PROBABLE, completes_series
from ..operators.lookup import census_table, county_lookup, eligible_population, match_county
from ..plans.ingest import output_root
from ..sources import tables
from ..sources.feeds import Feeds
from ..sources.schemas import CASE_REPORTS, IMMUNIZATIONS, LAB_TESTS
from .revisions import best_copy_counts, read_counts, run_to_end


def feed_path(base: str, feed: str) -> str:
    """One feed among several under ``base``, be it a file or a folder of part files.

    A stream source takes a single file only by a pattern; this one matches one name.
    """
    return f"{base.rstrip('/')}/{feed}.parque[t]"


def _stream(spark: SparkSession, folder: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _counties(census: DataFrame) -> DataFrame:
    return county_lookup(census_table(census))


# ------------------------------------------------------------------ cases

def run_case_stream(spark: SparkSession, folder: str, census: DataFrame, root: str,
                    max_files: int | None = None) -> DataFrame:
    """Daily confirmed and probable counts per county from a stream of case exports.

    State keeps each person's chosen report (earliest report date, earliest
    export, then the rest of the row); a late report that wins moves its
    person's count to the new day.
    """
    rows = match_county(_stream(spark, folder, CASE_REPORTS, max_files), "county",
                        _counties(census))
    status = F.lower(F.trim("casestatus"))
    sink = best_copy_counts(
        f"{root}/table", "profileid", ["reporteddate", "exported_at"], ["county", "reporteddate"],
        {"confirmed": status == CONFIRMED, "probable": status == PROBABLE},
        counts_when=F.col("reporteddate").isNotNull())
    run_to_end(rows.writeStream.foreachBatch(sink), f"{root}/table_checkpoint")
    out = read_counts(spark, f"{root}/table")
    return out.select("county", F.col("reporteddate").alias("date"),
                      F.col("confirmed").cast("long"), F.col("probable").cast("long"))


def case_stream_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """The case feed under ``base`` read as a stream; returns the final daily counts."""
    root = output_root(spark, base, "case_stream_daily_counts")
    census = Feeds(spark, base).census_population
    return run_case_stream(spark, feed_path(base, "case_reports"), census, root)


# -------------------------------------------------------------------- labs

def run_lab_stream(spark: SparkSession, folder: str, census: DataFrame, root: str,
                   max_files: int | None = None) -> DataFrame:
    """Tests and positives per county, arrival date and test type, one per specimen.

    A resent specimen adds nothing; when copies differ the smallest copy
    (column by column, nulls last) counts, and a better late copy moves the
    count.
    """
    rows = match_county(_stream(spark, folder, LAB_TESTS, max_files), "county",
                        _counties(census))
    sink = best_copy_counts(
        f"{root}/table", "specimen_id", [], ["county", "dateadded", "test_type"],
        {"positives": F.lower(F.trim("result")) == "positive"},
        counts_when=F.lit(True))
    run_to_end(rows.writeStream.foreachBatch(sink), f"{root}/table_checkpoint")
    out = read_counts(spark, f"{root}/table")
    return out.select("county", F.col("dateadded").alias("date"), "test_type",
                      F.col("kept").cast("long").alias("tests"), F.col("positives").cast("long"))


def lab_stream_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """The lab feed under ``base`` read as a stream; returns the final daily counts."""
    root = output_root(spark, base, "lab_stream_daily_counts")
    census = Feeds(spark, base).census_population
    return run_lab_stream(spark, feed_path(base, "lab_tests"), census, root)


# ----------------------------------------------------------- immunizations

def run_dose_stream(spark: SparkSession, folder: str, census: DataFrame, root: str,
                    max_files: int | None = None) -> DataFrame:
    """Running doses and completed vaccinations per county from a stream of registry rows.

    Exact repeats are dropped across batches by a content hash kept in state
    (32 bytes per distinct row instead of the row), then counted per county.
    """
    raw = _stream(spark, folder, IMMUNIZATIONS, max_files)
    keyed = raw.withColumn("_row", row_hash(raw.columns))
    rows = match_county(keyed.dropDuplicates(["_row"]), "patient_county", _counties(census),
                        strip_county_suffix=True)
    counts = rows.groupBy("county").agg(F.count(F.lit(1)).alias("doses"),
                                        F.count_if(completes_series()).alias("full"))

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.commit(batch, f"{root}/counts", tag=tables.batch_tag(batch_id))

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(write), f"{root}/checkpoint")
    out = tables.read_latest(spark, f"{root}/counts")
    eligible = eligible_population(census_table(census), excluded=(INELIGIBLE_AGE_GROUP,),
                                   dimension=DIM_AGE_GROUP)
    return (out.join(eligible, "county", "left")
            .select("county", F.col("doses").cast("long"), F.col("full").cast("long"),
                    safe_ratio("full", "eligible", 100.0).alias("full_pct")))


def immunization_stream_coverage(spark: SparkSession, base: str) -> DataFrame:
    """The dose registry under ``base`` read as a stream; returns running coverage per county."""
    root = output_root(spark, base, "immunization_stream_coverage")
    census = Feeds(spark, base).census_population
    return run_dose_stream(spark, feed_path(base, "immunizations"), census, root)
