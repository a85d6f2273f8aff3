"""Recommendations follow what accounts add alike; forecasts keep weekly rhythms and
are about as close as the mean of four weeks on demand without any."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import forecasts
from basketry.plans import demand
from basketry.plans.sessions import replayed_adds
from tests.oracle import data_dir


def test_recommendations_of_the_shop(spark):
    root = data_dir("sf0.001")
    _, priced = replayed_adds(spark, root)
    added = defaultdict(set)
    for r in priced.collect():
        added[r.session_user_id].add(r.product_id)
    products = {r.product_id for r in spark.read.parquet(f"{root}/products.parquet").collect()}
    got = defaultdict(set)
    for r in demand.recommend_products(spark, root).collect():
        got[r.user_id].add(r.product_id)
    assert set(got) == set(added)
    for user, found in got.items():
        assert found <= products - added[user] and len(found) == min(10, len(products - added[user]))


def test_a_weekly_rhythm_is_repeated(spark):
    last = dt.date(2026, 3, 31)
    pattern = [0, 3, 5, 40, 2, 2, 1]
    rows = [(1, dt.datetime(2026, 3, 31, 9) - dt.timedelta(days=d)) for d in range(35) for _ in range(pattern[d % 7])]
    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    got = forecasts.forecast_demand(spark.createDataFrame(rows, "product_id long, ts timestamp"), products, last)
    found = {(r.product_id, r.day): r.adds_forecast for r in got.collect()}
    days = [last + dt.timedelta(days=d) for d in range(1, 8)]
    assert sorted(found) == [(p, day) for p in (1, 2) for day in days]
    for day in days:
        assert found[1, day] == pytest.approx(pattern[(last - day).days % 7])
        assert found[2, day] == 0


def test_forecasts_are_close_to_demand(spark):
    """The last seven days of the log against forecasts made without them."""
    root = data_dir("sf0.01")
    sessionized, priced = replayed_adds(spark, root)
    end = sessionized.agg(F.max("ts")).first()[0].date()
    cut = end - dt.timedelta(days=7)
    products = spark.read.parquet(f"{root}/products.parquet")
    before = priced.where(F.to_date("ts") <= F.lit(cut))
    real = Counter((r.product_id, r.ts.date()) for r in priced.select("product_id", "ts").collect())
    errors = plain = 0.0
    for r in forecasts.forecast_demand(before, products, cut).collect():
        mean = sum(real[r.product_id, cut - dt.timedelta(days=d)] for d in range(28)) / 28
        errors += (r.adds_forecast - real[r.product_id, r.day]) ** 2
        plain += (mean - real[r.product_id, r.day]) ** 2
    assert errors <= 1.1 * plain
