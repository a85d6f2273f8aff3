"""Approximate answers stay within their stated bounds of the exact ones."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry.operators.estimates import cart_total_quantiles
from basketry.plans import carts, estimates
from tests.oracle import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_within_bounds(spark, scale):
    root = data_dir(scale)
    priced = carts.price_cart_adds(spark, root)
    exact = dict(priced.groupBy("product_id").agg(F.countDistinct("session_id")).collect())
    est = dict(estimates.approx_distinct_sessions_per_product(spark, root).collect())
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    totals = sorted(r[0] for r in carts.cart_summary_tables(spark, root)[0].select("total").collect())
    n = len(totals)
    for row in estimates.approx_cart_total_quantiles(spark, root).collect():
        assert row.carts == n
        target = math.ceil(row.quantile * n)
        ranks = [i + 1 for i, t in enumerate(totals) if t == row.total]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n

    adds = dict(priced.groupBy("product_id").count().collect())
    total = sum(adds.values())
    top = {r.product_id: r for r in estimates.approx_top_added_products(spark, root).collect()}
    for pid, c in adds.items():
        if c >= 0.01 * total:
            assert pid in top
        if c < 0.009 * total:
            assert pid not in top
    for pid, r in top.items():
        assert abs(r.adds_estimate - adds[pid]) <= 0.001 * total
        assert r.share == pytest.approx(r.adds_estimate / total)


def test_quantiles_of_huge_totals_are_exact(spark):
    huge = [Decimal(10) ** 30 + Decimal(i) / 100 for i in range(1, 10)]
    summary = spark.createDataFrame([(x,) for x in huge], "total decimal(38,2)")
    got = cart_total_quantiles(summary).collect()
    assert [r.carts for r in got] == [9] * 3 and all(r.total in huge for r in got)
