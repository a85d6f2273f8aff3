"""The balanced ordered scan equals plain windows, whatever the chunk count."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators import ordered


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(2500):
        key = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.02 else f"k{rng.randint(0, 30)}")
        rows.append((key, rng.randint(0, 400), i, rng.choice([None, rng.randint(-9, 9)])))
    return spark.createDataFrame(rows, "k string, t int, o long, v int")


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_scan_matches_windows(spark, skewed, parts):
    order = ["t", "o"]
    ch = ordered.chunk(skewed, ["k"], order, parts)
    got = ordered.unchunk(ordered.scan(
        ch, ["k"], order, lags={"pl": "v"}, leads={"nl": "v"}, sums={"s": "v"},
        fills_before={"fb": "v"}, fills_upto={"fu": "v"}, row_number="rn"))
    w = Window.partitionBy("k").orderBy(*order)
    expected = skewed.select(
        "*", F.lag("v").over(w).alias("pl"), F.lead("v").over(w).alias("nl"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("fb"),
        F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("fu"),
        F.row_number().over(w).alias("rn"))
    assert sorted(got.collect(), key=repr) == sorted(expected.select(*got.columns).collect(), key=repr)


def test_row_numbers_without_keys(spark, skewed):
    got = ordered.row_numbers(skewed, [], ["o"], "rn", partitions=5)
    assert sorted((r.o, r.rn) for r in got.collect()) == [(i, i + 1) for i in range(2500)]


def test_hot_key_is_spread_over_chunks(spark, skewed):
    ch = ordered.chunk(skewed, ["k"], ["t", "o"], 8)
    chunks = ch.filter(F.col("k") == "hot").select(ordered.CHUNK).distinct().count()
    assert chunks >= 3


def test_only_busy_keys_are_cut(spark):
    rows = [("busy" if i % 2 else f"k{i % 200}", i) for i in range(2000)]
    sliced, cut = ordered.slice_busy_keys(spark.createDataFrame(rows, "k string, t int"), "k", "t", 8)
    sizes = {(r.k, r[ordered.CHUNK]): r["count"] for r in sliced.groupBy("k", ordered.CHUNK).count().collect()}
    busy = [n for (k, _), n in sizes.items() if k == "busy"]
    assert cut and len(busy) == 8 and max(busy) < 150
    assert all(chunk == 0 for k, chunk in sizes if k != "busy")


def test_first_match_picks_lowest_per_key(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("a", 1, "b"), ("b", None, "n"), ("b", 2, "m"),
            (None, 5, "z")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = sorted(ordered.first_match(df, ["k"], ["o"]).collect(), key=repr)
    # NULL order values sort first, as in an ascending sort; ties go to the smaller v.
    assert [tuple(r) for r in got] == sorted([("a", 1, "b"), ("b", None, "n"), (None, 5, "z")], key=repr)
