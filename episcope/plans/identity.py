"""Persons behind the records of the person index, whose names are typed by hand.

Two records are one person's when their birth dates are equal and at most two
edits turn one's names into the other's, or when the names are equal and day and
month of birth are exchanged.  This carries over from record to record.

Names are not compared pair by pair.  Two edits leave at least one of three pieces
of a name as it is, moved by two letters at most.  So each distinct name is listed under
its pieces and looked up by the pieces that a longer or equally long name may share with
it.  Only names that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_iso_or_us_date
from ..functions.keys import text_key
from ..operators.components import components
from ..sources.feeds import Feeds
from ..sources.tables import staged

#: Single-letter edits by which the names of one person may differ in all.
EDITS = 2
PERSON = ["first", "last", "born"]


def _piece(text: Column, length: Column, i: int, moved: int = 0) -> Column:
    """Key of the i-th of ``EDITS + 1`` even pieces of a name of this length, read ``moved`` letters further on in ``text``."""
    start, end = (F.floor(length * k / (EDITS + 1)).cast("int") for k in (i, i + 1))
    return F.xxhash64("born", length, F.lit(i), F.substring(text, start + 1 + moved, end - start))


def _similar(people: DataFrame) -> DataFrame:
    """Edges (a, b) between people born on one day whose names are at most `EDITS` edits apart."""
    tasks = int(people.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    people = people.repartition(tasks, "node")  # a few rows become many: they are dealt out before
    whole = F.concat_ws("\n", "first", "last")
    length = F.length(whole)
    own = [_piece(whole, length, i) for i in range(EDITS + 1)]
    # of a name shorter by some letters; what moves a piece takes edits before it, and the rest of the difference edits after it
    shared = [_piece(whole, length - less, i, moved) for less in range(EDITS + 1) for i in range(EDITS + 1)
              for moved in range(-EDITS, EDITS + 1) if abs(moved) + abs(less - moved) <= EDITS]
    listed, sought = (people.select(F.col("node").alias(n), F.explode(F.array_distinct(F.array(*keys))).alias("key"))
                      for n, keys in (("one", own), ("other", shared)))
    # Spark takes these tables for as small as the files they come from, so it is told not to send one whole to every executor
    met = (listed.hint("merge").join(sought, "key").where("one != other")
           .select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct())
    a, b = (people.select(F.col("node").alias(n), *(F.col(c).alias(f"{c}_{n}") for c in PERSON)) for n in "ab")
    edits = F.levenshtein("first_a", "first_b") + F.levenshtein("last_a", "last_b")
    return met.join(a.hint("merge"), "a").join(b.hint("merge"), "b").where((edits <= EDITS) & (F.col("born_a") == F.col("born_b"))).select("a", "b")


def _exchanged(people: DataFrame) -> DataFrame:
    """Edges (a, b) between people of equal names whose day and month of birth are exchanged."""
    day, month = F.dayofmonth("born"), F.month("born")
    turned = people.where(day <= 12).select(
        F.col("node").alias("a"), "first", "last", F.make_date(F.year("born"), day, month).alias("born"))
    return turned.join(people.hint("merge"), PERSON).select("a", F.col("node").alias("b")).where("a < b")


def identified(records: DataFrame) -> DataFrame:
    """``records`` with ``person_id``, the smallest record_id of the person, and ``records``, their number.

    Records of equal names and birth date are counted together first, so a person
    with very many records costs no more than one with a few.  A record with a blank
    name or without a readable birth date stays alone.
    """
    keyed = records.select("*", text_key("first_name").alias("first"), text_key("last_name").alias("last"),
                           parse_iso_or_us_date(F.trim("date_of_birth")).alias("born"))
    known = (F.col("first") != "") & (F.col("last") != "") & F.col("born").isNotNull()
    keyed = keyed.withColumn("_known", F.coalesce(known, F.lit(False)))
    people = staged(keyed.where("_known").groupBy(*PERSON).agg(F.min("record_id").alias("node"), F.count("*").alias("n")), "people")
    groups = components(_similar(people).unionByName(_exchanged(people)))
    persons = people.join(groups.hint("merge"), "node", "left").withColumn("person_id", F.coalesce("component", "node"))
    sizes = persons.groupBy("person_id").agg(F.sum("n").alias("records"))
    sized = persons.join(sizes.hint("merge"), "person_id").select(*PERSON, "person_id", "records")
    found = keyed.where("_known").join(sized.hint("merge"), PERSON)
    alone = keyed.where("NOT _known").withColumns({"person_id": F.col("record_id"), "records": F.lit(1).cast("long")})
    return found.unionByName(alone).select(*records.columns, "person_id", "records")


def person_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    """The person behind each record of the person index, and how many records the person has."""
    return identified(Feeds(spark, base).person_records).select("record_id", "person_id", "records")


def unreported_positive_tests(spark: SparkSession, base: str) -> DataFrame:
    """Persons with a positive test but no case report, even a misspelt one, for follow-up."""
    rows = identified(Feeds(spark, base).person_records)
    positive = F.coalesce((text_key("feed") == "lab") & (text_key("result") == "positive"), F.lit(False))
    return (rows.groupBy("person_id").agg(
        F.count_if(positive).alias("positive_tests"), F.count_if(text_key("feed") == "case").alias("_reports"),
        F.min(F.when(positive, F.col("event_date"))).alias("first_positive"),
        F.max(F.when(positive, F.col("event_date"))).alias("last_positive"))
        .where((F.col("positive_tests") > 0) & (F.col("_reports") == 0)).drop("_reports"))
