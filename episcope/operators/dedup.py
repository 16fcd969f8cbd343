"""Deterministic deduplication.

``keep_first`` picks one row per key by an explicit ordering.  It is written
as a grouped ``min`` over a struct whose leading fields encode the ordering
(null flags first, so nulls sort last; descending keys negated).  Unlike a
``row_number`` window, the aggregate combines map-side, so a key holding a
large share of the rows is reduced inside each input partition before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType, TimestampNTZType

from ..functions.keys import row_hash

#: Into how many partitions the rows of one input split are dealt to find repeats.
PARTS_PER_SPLIT = 8


class Desc:
    """Marks an ordering column as descending (nulls still last)."""

    def __init__(self, col: str):
        self.col = col


def desc(col: str) -> Desc:
    return Desc(col)


def _sortable(df: DataFrame, spec) -> tuple[str, Column, bool]:
    descending = isinstance(spec, Desc)
    name = spec.col if descending else spec
    c = F.col(name)
    if not descending:
        return name, c, False
    dtype = df.schema[name].dataType
    if isinstance(dtype, DateType):
        c = -F.unix_date(c)
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        c = -F.unix_micros(c)
    else:
        c = -c
    return name, c, True


def ordering_struct(df: DataFrame, order: Sequence, tail: bool = True,
                    exclude: Sequence[str] = ()) -> Column:
    """Struct whose natural ascending order is ``order``, nulls last.

    With ``tail`` every other column of ``df`` follows, ascending, nulls last,
    so that ties are broken by the whole row.
    """
    fields: list[Column] = []
    used: list[str] = []
    for i, spec in enumerate(order):
        name, c, _ = _sortable(df, spec)
        used.append(name)
        fields += [F.col(name).isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    if tail:
        for j, name in enumerate(c for c in df.columns if c not in used and c not in exclude):
            fields += [F.col(name).isNull().alias(f"tn{j}"), F.col(name).alias(f"tv{j}")]
    return F.struct(*fields)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence,
               tail: bool = True) -> DataFrame:
    """One row per ``keys``: the first by ``order``, then by every other column.

    ``order`` items are column names (ascending) or ``desc(name)``; nulls sort
    last in both directions.  Output columns equal the input columns.
    """
    ranked = {spec.col if isinstance(spec, Desc) else spec for spec in order}
    # the ordering struct holds most columns already; only the others travel beside it
    held = {spec: f"v{i}" for i, spec in enumerate(order) if not isinstance(spec, Desc)}
    if tail:
        held |= {c: f"tv{j}" for j, c in enumerate(c for c in df.columns if c not in ranked and c not in keys)}
    rest = {c: f"p{i}" for i, c in enumerate(c for c in df.columns if c not in keys and c not in held)}
    rank = ordering_struct(df, order, tail=tail, exclude=keys)
    best = df.groupBy(*keys).agg(F.min(F.struct(rank.alias("o"), *[F.col(c).alias(p) for c, p in rest.items()])).alias("_k"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_k.{rest[c]}" if c in rest else f"_k.o.{held[c]}").alias(c)
                         for c in df.columns])


def distinct_rows(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Exact repeats once (all columns compared, nulls equal), with the columns ``keep`` only if given.

    Then a hash stands for the whole row while rows are compared, so tasks hold and
    exchange no column that nobody reads afterwards.  Rows are dealt by that hash before
    any are held, to a number of partitions that grows with the table: a task compares a
    fraction of what one reads, however large the table is.
    """
    if keep is None:
        return df.dropDuplicates()
    rows = df.select(F.unhex(row_hash(df.columns)).alias("_row"), *keep)
    return rows.repartition(PARTS_PER_SPLIT * max(1, df.rdd.getNumPartitions()), "_row").distinct().drop("_row")
