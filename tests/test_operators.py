"""Operators on small hand-built frames, including nulls, ties and gaps."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from episcope.functions.dates import parse_iso_or_us_date, parse_mdy_padded, parse_us_date, week_start
from episcope.functions.keys import county_key, five_digit_zip
from episcope.functions.numeric import fixed_decimals, safe_ratio, shortest_decimal, signif
from episcope.functions.rules import (COVERAGE_RULES, INCIDENCE_RULES, POSITIVITY_RULES,
                                      age_decade, classify, trend, vaccine_age_group)
from episcope.operators.dedup import desc, keep_first
from episcope.operators.rolling import carry_forward, cumulative, fill_gaps, latest_n, rolling
from episcope.operators.spine import date_range_per_group, densify

D = dt.date


def test_keep_first_orders_nulls_last_and_breaks_ties(spark):
    rows = [("a", None, 5, "x"), ("a", D(2020, 1, 2), 9, "y"), ("a", D(2020, 1, 2), 3, "z"),
            ("b", None, None, "q"), ("b", None, 1, "p")]
    df = spark.createDataFrame(rows, "k string, d date, n int, s string")
    got = {r.k: (r.d, r.n, r.s) for r in keep_first(df, ["k"], ["d", "n"]).collect()}
    assert got == {"a": (D(2020, 1, 2), 3, "z"), "b": (None, 1, "p")}


def test_keep_first_descending(spark):
    df = spark.createDataFrame([(1, None, 1), (1, 7, 2), (1, 9, None), (2, None, None)],
                               "k int, occ int, pac int")
    got = {r.k: (r.occ, r.pac) for r in keep_first(df, ["k"], [desc("occ"), desc("pac")]).collect()}
    assert got == {1: (9, None), 2: (None, None)}


def test_date_parsers(spark):
    df = spark.createDataFrame([("5/11/2020",), ("05/11/2020",), ("2020-07-04",), ("NA",),
                                ("",), (None,), ("00/00/0000",), ("2/30/2021",)], "s string")
    got = [tuple(r) for r in df.select(parse_us_date("s"), parse_mdy_padded("s"),
                                         parse_iso_or_us_date("s")).collect()]
    assert got[0] == (D(2020, 5, 11), None, None)
    assert got[1] == (D(2020, 5, 11), D(2020, 5, 11), D(2020, 5, 11))
    assert got[2] == (None, None, D(2020, 7, 4))
    assert all(v is None for row in got[3:] for v in row)


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(D(2021, 6, 13),), (D(2021, 6, 14),), (D(2021, 6, 20),)], "d date")
    assert [r[0] for r in df.select(week_start("d")).collect()] == [D(2021, 6, 7), D(2021, 6, 14), D(2021, 6, 14)]


def test_keys(spark):
    df = spark.createDataFrame([("  Aspen Fork County ",), ("ASPEN FORK",), ("US-80655",),
                                ("80637-3577",), ("none",)], "s string")
    got = df.select(county_key("s", True), five_digit_zip("s")).collect()
    assert got[0][0] == "aspen fork" and got[1][0] == "aspen fork"
    assert [r[1] for r in got] == [None, None, "80655", "80637", None]


def test_signif_and_formatting(spark):
    vals = [8.0755, 73.299, 105.3, 0.0, 71.55, 0.012345, 1234.5, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [tuple(r) for r in df.select(signif("x"), shortest_decimal(signif("x")),
                                         fixed_decimals("x", 1)).collect()]
    assert [g[0] for g in got] == [8.08, 73.3, 105.0, 0.0, 71.6, 0.0123, 1230.0, None]
    assert [g[1] for g in got[:7]] == ["8.08", "73.3", "105", "0", "71.6", "0.0123", "1230"]
    assert got[4][2] == "71.6" and got[0][2] == "8.1"


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1, 0), (1, 4), (None, 2)], "a int, b int")
    assert [r[0] for r in df.select(safe_ratio("a", "b", 100.0)).collect()] == [None, 25.0, None]
    assert [r[0] for r in df.select(safe_ratio("a", "b", 100.0, zero=0.0)).collect()] == [0.0, 25.0, 0.0]


def test_bins_and_levels(spark):
    df = spark.createDataFrame([(None,), (0,), (9,), (10,), (79,), (80,), (999,), (12,), (15,), (16,)], "a int")
    got = df.select(age_decade("a"), vaccine_age_group("a")).collect()
    assert [r[0] for r in got] == [None, "0-9", "0-9", "10-19", "70-79", "80+", "80+", "10-19", "10-19", "10-19"]
    assert [r[1] for r in got][7:] == ["12-15", "12-15", "16-19"]
    lv = spark.createDataFrame([(100.0,), (100.5,), (500.0,), (500.1,), (None,)], "x double")
    assert [r[0] for r in lv.select(classify("x", INCIDENCE_RULES)).collect()] == [
        "Level Green: Little to No Threat", "Level Blue: Caution", "Level Yellow: Concern",
        "Level Orange: High Risk", None]
    pv = spark.createDataFrame([(5.0,), (7.5,), (9.99,), (10.0,)], "x double")
    assert [r[0][:12] for r in pv.select(classify("x", POSITIVITY_RULES)).collect()] == [
        "Level Blue: ", "Level Yellow", "Level Orange", "Level Red: S"]
    cv = spark.createDataFrame([(59.9,), (60.0,), (70.0,)], "x double")
    assert [r[0] for r in cv.select(classify("x", COVERAGE_RULES)).collect()] == [
        "Level Yellow: Concern", "Level Blue: Caution", "Level Green: Little to No Threat"]
    tr = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (2.0, 1.0), (1.0, 2.0)], "c double, b double")
    assert [r[0] for r in tr.select(trend("c", "b")).collect()] == ["None", "No Change", "Increasing", "Decreasing"]


def _t_two_sided(t, nu, steps=20000):
    """Brute-force two-sided tail by Simpson integration of the t density."""
    c = math.gamma((nu + 1) / 2) / (math.sqrt(nu * math.pi) * math.gamma(nu / 2))
    h = abs(t) / steps
    s = 0.0
    for i in range(steps + 1):
        x = i * h
        w = 1 if i in (0, steps) else (4 if i % 2 else 2)
        s += w * (1 + x * x / nu) ** (-(nu + 1) / 2)
    return 1 - 2 * c * s * h / 3


def test_spine_and_windows(spark):
    rows = [("a", D(2020, 1, 1), 1), ("a", D(2020, 1, 4), 2), ("b", D(2020, 1, 2), 5)]
    df = spark.createDataFrame(rows, "g string, date date, n int")
    spine = date_range_per_group(df, "date", ["g"])
    dense = densify(df, spine, ["g"], fill={"n": 0})
    assert dense.count() == 5
    out = dense.select("g", "date", rolling("n", "date", ["g"], 3, "sum").alias("t"),
                       rolling("n", "date", ["g"], 3, "sum", side="forward").alias("f"),
                       rolling("n", "date", ["g"], 3, "avg", full_only=True).alias("m"),
                       cumulative("n", "date", ["g"]).alias("c")).orderBy("g", "date").collect()
    a = [(r.t, r.f, r.m, r.c) for r in out if r.g == "a"]
    assert a == [(1, 1, 0.0, 1), (1, 2, 0.0, 1), (1, 2, 1 / 3, 1), (2, 2, 2 / 3, 3)]


def test_forward_and_trailing_mirror_under_reversal(spark):
    vals = [(i, (i * 7) % 5) for i in range(20)]
    df = spark.createDataFrame(vals, "i int, n int")
    fwd = {r.i: r.f for r in df.select("i", rolling("n", "i", [], 7, "sum", side="forward").alias("f")).collect()}
    rev = df.select((F.lit(19) - F.col("i")).alias("i"), "n")
    trl = {19 - r.i: r.t for r in rev.select("i", rolling("n", "i", [], 7, "sum").alias("t")).collect()}
    assert fwd == trl


def test_gap_filling(spark):
    rows = [(1, 1, None), (1, 2, 5), (1, 3, None), (1, 4, 7), (2, 1, None)]
    df = spark.createDataFrame(rows, "k int, d int, v int")
    got = df.select("k", "d", carry_forward("v", "d", ["k"]).alias("f"),
                    fill_gaps("v", "d", ["k"]).alias("b")).orderBy("k", "d").collect()
    assert [(r.f, r.b) for r in got] == [(None, 5), (5, 5), (5, 5), (7, 7), (None, None)]


def test_latest_n_skip(spark):
    df = spark.createDataFrame([("a", i) for i in range(1, 51)], "g string, d int")
    got = sorted(r.d for r in latest_n(df, "d", 37, ["g"], skip=7).collect())
    assert got == list(range(7, 44))
