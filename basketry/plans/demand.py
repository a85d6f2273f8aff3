"""Jobs that learn from carts: pairs of products, recommendations and forecasts.
See :mod:`basketry.plans.carts` for conventions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import functions as fx
from basketry.operators import baskets, carts, forecasts, recommendations
from basketry.plans.carts import PRICED_SQL
from basketry.plans.sessions import accepted_adds
from basketry.sources import read_table


def products_bought_together(spark: SparkSession, root: str,
                             min_carts: int = baskets.MIN_CARTS) -> DataFrame:
    """Pairs of products that at least ``min_carts`` carts hold together, with their lift."""
    priced = carts.price_cart_adds(read_table(spark, root, "cart_adds"),
                                   read_table(spark, root, "products"))
    return baskets.products_bought_together(priced, min_carts)


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT session_id, product_id FROM ({PRICED_SQL}) p),
h AS (SELECT product_id, count(*) AS carts FROM i GROUP BY product_id),
b AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS carts_both
      FROM i a JOIN i b ON a.session_id = b.session_id AND a.product_id < b.product_id
      GROUP BY ALL HAVING count(*) >= {baskets.MIN_CARTS})
SELECT product_a, product_b, carts_both, a.carts AS carts_a, c.carts AS carts_b,
       carts_both * (SELECT count(DISTINCT session_id) FROM i) / (a.carts * c.carts) AS lift
FROM b JOIN h a ON a.product_id = product_a JOIN h c ON c.product_id = product_b
"""


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for every shopping account that it has not put in a cart yet."""
    priced = accepted_adds(spark, root)
    added = priced.select(F.col("session_user_id").alias("user_id"), "product_id")
    return recommendations.recommend_products(added, read_table(spark, root, "products"))


def forecast_product_demand(spark: SparkSession, root: str) -> DataFrame:
    """How often each product will be put in carts on each of the seven days after the log."""
    last_day = read_table(spark, root, "session_events").agg(fx.utc_date(F.max("ts"))).first()[0]
    return forecasts.forecast_demand(accepted_adds(spark, root), read_table(spark, root, "products"), last_day)
