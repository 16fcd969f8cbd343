"""Running totals, runs, lookups by date and connected groups against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from episcope.operators.components import components
from episcope.operators.lookup import in_force
from episcope.operators.prefix import running_totals
from episcope.operators.rolling import rolling, run_number


def test_running_totals_of_a_group_that_fills_most_ranges(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaaaaaab") if rng.random() > 0.02 else None, rng.randrange(500) or None, i, rng.randrange(9)) for i in range(5000)]
    df = spark.createDataFrame(rows, "k string, day int, id int, n int").repartition(6)
    found = running_totals(df, ["k"], ["day", "id"], {"place": F.lit(1), "total": F.col("n")}).collect()
    want, seen = set(), defaultdict(lambda: [0, 0])
    for k, day, i, n in sorted(rows, key=lambda r: (str(r[0]), r[1] is None, r[1] or 0, r[2])):
        seen[k][0] += 1
        seen[k][1] += n
        want.add((k, day, i, n, *seen[k]))
    assert len(found) == len(rows) and set(map(tuple, found)) == want
    ranges = running_totals(df.where("k = 'a'"), [], ["day", "id"], {"place": F.lit(1)})
    assert sorted(r.place for r in ranges.collect()) == list(range(1, df.where("k = 'a'").count() + 1))
    assert running_totals(df.limit(0), ["k"], ["day"], {"place": F.lit(1)}).count() == 0


def test_row_numbers_need_no_second_exchange(spark, capsys):
    rng = random.Random(5)
    rows = [(rng.choice([*"aaaaaaab", None]), rng.randrange(40) or None, rng.choice(["x", None])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, day int, id string").repartition(6)
    numbered = running_totals(df, ["k"], ["day", "id"], {"place": 1, "double": 2})
    want, seen = [], Counter()
    for k, day, i in sorted(rows, key=lambda r: (str(r[0]), r[1] is None, r[1] or 0, r[2] is None)):
        seen[k] += 1
        want.append((k, day, i, seen[k], 2 * seen[k]))
    assert Counter(map(tuple, numbered.collect())) == Counter(want)
    assert sorted(r.place for r in running_totals(df, [], ["day"], {"place": 1}).collect()) == [*range(1, 3001)]
    assert running_totals(df.limit(0), ["k"], ["day"], {"place": 1}).count() == 0
    capsys.readouterr()
    numbered.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_runs_and_calendar_windows(spark):
    df = spark.createDataFrame([(d, v, n) for d, v, n in zip((1, 2, 3, 9, 10), (None, None, "x", "x", "y"), (1, 2, 4, 8, 16))],
                               "day int, level string, n int")
    got = df.select("day", run_number("level", "day").alias("run"), rolling("n", "day", size=7, frame="range").alias("n7"))
    assert [tuple(r) for r in got.orderBy("day").collect()] == [(1, 1, 1), (2, 1, 3), (3, 2, 7), (9, 2, 12), (10, 3, 24)]


def test_class_in_force_from_its_first_day_on(spark):
    day = [dt.date(2021, 1, d) for d in range(1, 10)]
    lookup = spark.createDataFrame([("a", "new", day[5]), ("a", "old", day[2]), ("a", "older", day[2])], "k string, c string, since date")
    tests = spark.createDataFrame([("a", d) for d in day] + [("b", day[8]), ("a", None)], "k string, d date")
    got = {(r.k, r.d): r.c for r in in_force(tests, lookup, "k", "since", "d", ["c"]).collect()}
    assert got == {("a", d): [None, None, *["old"] * 3, *["new"] * 4][i] for i, d in enumerate(day)} | {("b", day[8]): None, ("a", None): None}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 100), (3, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {i: 7 for i in range(100, 130)}
