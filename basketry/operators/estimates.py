"""Approximate demand figures: distinct carts per product, cart-total quantiles and
the products with the largest share of adds.

They trade exactness for bounded memory per group: HyperLogLog sketches
for distinct counts and Greenwald-Khanna summaries for quantiles, both merged
map-side by Spark's aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registers of the distinct-count sketch, as a power of two: about 0.8% error.
REGISTERS_LOG2 = 14
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000
TOP_SHARE = 0.01


def distinct_sessions_per_product(priced: DataFrame,
                                  registers_log2: int = REGISTERS_LOG2) -> DataFrame:
    """Per product: an estimate of the distinct carts that added it, near exact for few carts."""
    return priced.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", registers_log2))
        .cast("double").alias("sessions_estimate"))


def cart_total_quantiles(summary: DataFrame, quantiles: list[float] = QUANTILES,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """quantile, a cart total near that quantile, and the exact number of carts.

    The estimate works on floating-point numbers, which round very large
    totals, so the exact total behind it is looked up.
    """
    rounded = F.col("total").cast("double")
    agg = summary.agg(F.percentile_approx(rounded, quantiles, accuracy).alias("near"),
                      F.count(F.lit(1)).alias("carts"))
    # One row for each quantile.
    near = agg.select(F.posexplode("near").alias("at", "near"), "carts").withColumn(
        "quantile", F.array(*[F.lit(float(q)) for q in quantiles])[F.col("at")])
    return (summary.select("total").join(F.broadcast(near), rounded == F.col("near"))
            .groupBy("quantile", "carts").agg(F.min("total").cast("decimal(38,2)").alias("total"))
            .select("quantile", "total", "carts"))


def top_added_products(priced: DataFrame, share: float = TOP_SHARE) -> DataFrame:
    """Products taking at least ``share`` of accepted adds, with their adds and share.

    Counting per product needs one number per product after the map-side
    combine, which is already less memory than a heavy-hitter sketch would
    take, so the counts are exact.
    """
    per_product = priced.groupBy("product_id").agg(F.count(F.lit(1)).alias("_adds"))
    total = priced.select(F.count(F.lit(1))).scalar()
    shares = per_product.select("product_id", F.col("_adds").cast("double").alias("adds_estimate"),
                                (F.col("_adds") / total).cast("double").alias("share"))
    return shares.filter(F.col("share") >= F.lit(share))
