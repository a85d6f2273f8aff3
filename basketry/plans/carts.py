"""Cart jobs over a folder of shop tables: price adds, number lines, total carts.

Each job takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns a DataFrame. The ``*_SQL`` constants state
the same results in plain SQL over views named after the tables; the tests
run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry import functions as fx
from basketry.operators import carts
from basketry.session import scratch_path
from basketry.sources import read_table, write_tables

# Shared SQL fragments: one row per seq, and the shop's quantity coercion.
QUANTITY_SQL = (
    "coalesce(nullif(try_cast(nullif(regexp_extract(quantity_raw, "
    "'^[ \\t\\n\\r\\f\\x0B]*([+-]?[0-9]+)', 1), '') AS BIGINT), 0), 1)"
)
ADDS_SQL = "(SELECT DISTINCT session_id, seq, product_id, quantity_raw FROM cart_adds)"
PRICED_SQL = f"""
SELECT a.seq, a.session_id, a.product_id, p.product_name, p.price, p.image,
       {QUANTITY_SQL} AS quantity
FROM {ADDS_SQL} a JOIN products p ON a.product_id = p.product_id
"""


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "cart_adds"), read_table(spark, root, "products")


def parse_cart_quantities(spark: SparkSession, root: str) -> DataFrame:
    """The ordered quantity of every add-to-cart request, as the shop coerces it."""
    return carts.parse_cart_quantities(read_table(spark, root, "cart_adds"))


PARSE_CART_QUANTITIES_SQL = f"""
SELECT seq, quantity_raw, {QUANTITY_SQL} AS quantity FROM {ADDS_SQL}
"""


def price_cart_adds(spark: SparkSession, root: str) -> DataFrame:
    """Accepted adds with the product's name, price and image copied on."""
    adds, products = _inputs(spark, root)
    return carts.price_cart_adds(adds, products)


PRICE_CART_ADDS_SQL = PRICED_SQL


def rejected_cart_adds(spark: SparkSession, root: str) -> DataFrame:
    """Adds refused because their product id is missing or unknown."""
    adds, products = _inputs(spark, root)
    return carts.rejected_cart_adds(adds, products)


REJECTED_CART_ADDS_SQL = f"""
SELECT seq, session_id, product_id,
       CASE WHEN product_id IS NULL THEN 'missing_id' ELSE 'not_found' END AS reason
FROM {ADDS_SQL} a
WHERE product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = a.product_id)
"""


def cart_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each cart's accepted adds numbered in arrival order, with line totals."""
    adds, products = _inputs(spark, root)
    lines = carts.cart_lines(carts.price_cart_adds(adds, products))
    return lines.select("session_id", "seq", "line_no", "product_id", "product_name", "price",
                        "image", "quantity", "line_total")


LINES_SQL = f"""
SELECT session_id, seq,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY seq) AS INTEGER) AS line_no,
       product_id, product_name, price, image, quantity,
       CAST(coalesce(price, 0) * quantity AS DECIMAL(38,2)) AS line_total
FROM ({PRICED_SQL}) priced
"""
CART_LINES_SQL = LINES_SQL


def cart_summary_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(summary, rejected): per-cart totals and the refused adds with their reason."""
    adds, products = _inputs(spark, root)
    priced, rejected = carts.split_cart_adds(adds, products)
    return carts.cart_summary(priced), rejected


def write_cart_summary(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the cart summary and the rejected adds as tables under ``out``."""
    summary, rejected = cart_summary_tables(spark, root)
    return write_tables({"cart_summary": (summary, f"{out}/cart_summary"),
                         "rejected_adds": (rejected, f"{out}/rejected_adds")})


def cart_summary(spark: SparkSession, root: str) -> DataFrame:
    """Price every add against the catalogue and total each cart (flagship job).

    Writes the summary and the rejected adds to a fresh folder below the
    session's checkpoint root and returns the written summary.
    """
    paths = write_cart_summary(spark, root, scratch_path(spark, "cart-summary"))
    return spark.read.parquet(paths["cart_summary"])


CART_SUMMARY_SQL = f"""
SELECT session_id, count(*) AS item_count,
       CAST(sum(coalesce(price, 0) * quantity) AS DECIMAL(38,2)) AS subtotal,
       CAST(0 AS DECIMAL(38,2)) AS shipping,
       CAST(sum(coalesce(price, 0) * quantity) AS DECIMAL(38,2)) AS total
FROM ({PRICED_SQL}) priced GROUP BY session_id
"""


def merge_cart_lines(spark: SparkSession, root: str) -> DataFrame:
    """Repeated adds of a product in a cart merged into one line."""
    adds, products = _inputs(spark, root)
    return carts.merge_cart_lines(carts.price_cart_adds(adds, products))


MERGED_SQL = f"""
SELECT session_id, product_id, first_seq,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY first_seq) AS INTEGER) AS line_no,
       product_name, price, image, quantity,
       CAST(coalesce(price, 0) * quantity AS DECIMAL(38,2)) AS line_total
FROM (
  SELECT session_id, product_id, min(seq) AS first_seq, CAST(sum(quantity) AS BIGINT) AS quantity,
         arg_min(product_name, seq) AS product_name, arg_min(price, seq) AS price,
         arg_min(image, seq) AS image
  FROM ({PRICED_SQL}) priced GROUP BY session_id, product_id) m
"""
MERGE_CART_LINES_SQL = MERGED_SQL


def merged_cart_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cart totals after merging repeated adds of a product."""
    adds, products = _inputs(spark, root)
    return carts.merged_cart_summary(carts.merge_cart_lines(carts.price_cart_adds(adds, products)))


MERGED_CART_SUMMARY_SQL = f"""
SELECT session_id, count(*) AS item_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS subtotal,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS total
FROM ({MERGED_SQL}) m GROUP BY session_id
"""


def collect_carts(spark: SparkSession, root: str) -> DataFrame:
    """Each session's cart as one ordered list of lines, empty when nothing was accepted."""
    adds, products = _inputs(spark, root)
    return carts.collect_carts(adds, carts.price_cart_adds(adds, products))


def product_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per product: accepted adds, distinct carts, units and value."""
    adds, products = _inputs(spark, root)
    return carts.product_demand(carts.price_cart_adds(adds, products))


PRODUCT_DEMAND_SQL = f"""
SELECT product_id, count(*) AS adds, count(DISTINCT session_id) AS carts,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(coalesce(price, 0) * quantity) AS DECIMAL(38,2)) AS value
FROM ({PRICED_SQL}) priced GROUP BY product_id
"""


def cart_value_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Accepted cart value broken down by product category."""
    adds, products = _inputs(spark, root)
    lines = carts.price_cart_adds(adds, products).withColumn(
        "line_total", fx.line_total("price", "quantity"))
    return carts.cart_value_by_category(lines, products)


CART_VALUE_BY_CATEGORY_SQL = f"""
SELECT lower(p.category) AS category_key, count(*) AS lines,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.line_total) AS DECIMAL(38,2)) AS value
FROM ({LINES_SQL}) l JOIN products p ON l.product_id = p.product_id
GROUP BY lower(p.category)
"""


def low_stock_in_demand(spark: SparkSession, root: str) -> DataFrame:
    """Products low on or out of stock that shoppers keep adding to carts."""
    adds, products = _inputs(spark, root)
    return carts.low_stock_in_demand(carts.price_cart_adds(adds, products), products)


LOW_STOCK_IN_DEMAND_SQL = f"""
SELECT p.product_id, p.quantity,
       CASE WHEN p.quantity > 10 THEN 'In Stock' WHEN p.quantity > 0 THEN 'Low Stock'
            ELSE 'Out of Stock' END AS status,
       d.adds, d.units
FROM products p JOIN (
  SELECT product_id, count(*) AS adds, CAST(sum(quantity) AS BIGINT) AS units
  FROM ({PRICED_SQL}) priced GROUP BY product_id) d ON p.product_id = d.product_id
WHERE coalesce(p.quantity, 0) <= 10
"""


COLLECT_CARTS_SQL = f"""
WITH p AS ({PRICED_SQL}), s AS (SELECT DISTINCT session_id FROM cart_adds)
SELECT s.session_id, CAST(count(p.seq) AS INTEGER) AS item_count,
       coalesce(list(struct_pack(seq := p.seq, product_id := p.product_id,
                                 product_name := p.product_name, price := p.price,
                                 image := p.image, quantity := p.quantity) ORDER BY p.seq)
                FILTER (WHERE p.seq IS NOT NULL), []) AS lines
FROM s LEFT JOIN p ON s.session_id = p.session_id GROUP BY s.session_id
"""
