"""Every query with reference SQL returns exactly what the SQL states.

The SQL runs in DuckDB over the same parquet tables; rows are compared as
multisets with doubles rounded to six decimals.  The odd-rows copy of the
tables (nulls, repeated rows and keys) is checked as well when present.
"""

from __future__ import annotations

import importlib
import os

import pytest

import compare
from episcope.plans.sql import available, reference_sql

MODULES = [importlib.import_module(f"episcope.plans.{m}")
           for m in ("cases", "labs", "vaccines", "hospital", "outbreaks", "ingest", "upsert", "variants", "persons", "situation",
                    "identity", "bulletin")] + [importlib.import_module("episcope.streaming.feeds")]


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.exists(base):
        base = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    got = query(name)(spark, base).toPandas()
    want = compare.duck(base, reference_sql(name))
    assert compare.diff(got, want) is None, compare.diff(got, want)
