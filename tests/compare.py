"""Compare a Spark query result with its DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["case_reports", "lab_tests", "lab_rollup", "immunizations", "hospital_census",
          "outbreaks", "census_population", "submitter_sources", "label_translations", "variant_sequences", "variant_lineages",
          "person_records"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "isoformat"):
        try:
            return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
        except Exception:
            return str(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, limit: int = 5) -> str | None:
    """None when equal (columns, row multiset, doubles to 6 decimals), else a message."""
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"
    a, b = rows(spark_pdf), rows(duck_pdf)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; spark only {only_a}; sql only {only_b}"
