"""Approximate demand jobs over accepted cart adds. Their results are estimates
within stated error bounds, so they have no exact SQL counterpart; the tests
check the bounds against exact answers instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import carts, estimates
from basketry.sources import read_table


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return carts.price_cart_adds(read_table(spark, root, "cart_adds"),
                                 read_table(spark, root, "products"))


def approx_distinct_sessions_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct carts per product."""
    return estimates.distinct_sessions_per_product(_priced(spark, root))


def approx_cart_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of cart totals."""
    return estimates.cart_total_quantiles(carts.cart_summary(_priced(spark, root)))


def approx_top_added_products(spark: SparkSession, root: str) -> DataFrame:
    """Products taking at least 1% of accepted cart adds."""
    return estimates.top_added_products(_priced(spark, root))
