"""Ranks and running totals over raw rows, where one group may hold most of the table.

A window over a group runs in one task.  Here the rows are sorted into ranges,
each range is totalled by itself, and what the ranges before it add up to is added
on: a distributed prefix sum.  The table of range totals is small.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import staged


def running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[str], totals: dict[str, Column | int]) -> DataFrame:
    """``rows`` with the running total of each column of ``totals``, per ``keys`` in ``order``.

    All columns of ``order`` ascend, nulls last; rows that are equal in all of them
    may take their places in any order.  Without ``keys`` the whole table is one
    group.  The total of 1 is the row number.  Where every total is of a plain number, the
    places of the sorted rows give it, and the rows are exchanged once instead of twice.
    """
    sort = [F.col(c).asc_nulls_last() for c in (*keys, *order)]
    if all(isinstance(value, int) for value in totals.values()):
        return _by_place(rows, keys, sort, totals)
    ranged = staged(rows.select("*", *(value.alias(f"_{name}") for name, value in totals.items()))
                    .repartitionByRange(*sort).withColumn("_range", F.spark_partition_id()), "running-totals")
    sums = ranged.groupBy("_range", *(F.col(k).alias(f"_key_{k}") for k in keys)).agg(
        *(F.sum(f"_{name}").alias(f"_sum_{name}") for name in totals))
    earlier = (Window.partitionBy(*(f"_key_{k}" for k in keys)).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = sums.select(F.col("_range").alias("_at"), *(f"_key_{k}" for k in keys), *(
        F.coalesce(F.sum(f"_sum_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}") for name in totals))
    within = Window.partitionBy("_range", *keys).orderBy(*sort[len(keys):]).rowsBetween(Window.unboundedPreceding, 0)
    counted = ranged.select("*", *(F.sum(f"_{name}").over(within).alias(f"_within_{name}") for name in totals))
    return counted.join(before, _same_run(keys)).select(
        *rows.columns, *((F.col(f"_within_{name}") + F.col(f"_before_{name}")).alias(name) for name in totals))


def _by_place(rows: DataFrame, keys: Sequence[str], sort: Sequence[Column], totals: dict[str, int]) -> DataFrame:
    """`running_totals` of plain numbers: each row's place in its range, moved on by what its group has in earlier ranges."""
    placed = staged(rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
                    .withColumn("_place", F.monotonically_increasing_id())
                    .withColumn("_range", F.spark_partition_id()), "running-totals")
    runs = placed.groupBy(F.col("_range").alias("_at"), *(F.col(k).alias(f"_key_{k}") for k in keys)).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    earlier = (Window.partitionBy(*(f"_key_{k}" for k in keys)).orderBy("_at")
               .rowsBetween(Window.unboundedPreceding, -1))
    # written first, so that its true size decides how it is joined
    starts = staged(runs.select("_at", *(f"_key_{k}" for k in keys), (
        F.col("_first") - F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - 1).alias("_start")), "range-starts")
    number = F.col("_place") - F.col("_start")
    return placed.join(starts, _same_run(keys)).select(*rows.columns, *((number * n).alias(name) for name, n in totals.items()))


def _same_run(keys: Sequence[str]) -> Column:
    """Whether a row of a range belongs to a line of the table of range totals."""
    return functools.reduce(operator.and_, (F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys),
                            F.col("_range") == F.col("_at"))
