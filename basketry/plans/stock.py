"""Stock jobs: what carts would get from stock, and what to reorder.
See :mod:`basketry.plans.carts` for conventions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import carts, stock
from basketry.plans.carts import PRICED_SQL
from basketry.session import scratch_path
from basketry.sources import read_table, write_table


def allocate_stock(spark: SparkSession, root: str) -> DataFrame:
    """Cart adds served from stock in arrival order; also writes the list of what to reorder.

    Both tables go to a fresh folder below the checkpoint root
    (``allocation`` and ``reorder``); the written allocation is returned.
    """
    products = read_table(spark, root, "products")
    priced = carts.price_cart_adds(read_table(spark, root, "cart_adds"), products)
    out = scratch_path(spark, "stock")
    write_table(stock.allocate_stock(priced, products), f"{out}/allocation")
    allocated = spark.read.parquet(f"{out}/allocation")
    write_table(stock.reorder_list(allocated), f"{out}/reorder")
    return allocated


ALLOCATE_STOCK_SQL = f"""
WITH w AS (
  SELECT a.seq, a.session_id, a.product_id, a.quantity, greatest(coalesce(p.quantity, 0), 0) AS stock,
         greatest(a.quantity, 0) AS wanted,
         sum(greatest(a.quantity, 0)) OVER (PARTITION BY a.product_id ORDER BY a.seq) AS asked
  FROM ({PRICED_SQL}) a JOIN products p ON a.product_id = p.product_id),
s AS (SELECT *, CAST(greatest(least(wanted, stock - (asked - wanted)), 0) AS BIGINT) AS served FROM w)
SELECT seq, session_id, product_id, quantity, served,
       CASE WHEN quantity < 1 THEN 0 ELSE quantity - served END AS short FROM s
"""
