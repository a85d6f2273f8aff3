"""Carts: price add-to-cart requests against the catalogue, number the lines,
merge repeats and total each cart the way the cart page does.

A cart belongs to a session. Every accepted add is its own line (repeated adds
of a product are not merged unless :func:`merge_cart_lines` is asked for); an
add whose product does not exist is refused and adds nothing. Stock is neither
checked nor reduced. Money stays exact: DECIMAL(12,2) prices, DECIMAL(38,2)
totals.

Cart adds are deduplicated by ``seq`` (a redelivered request counts once).
Totals are plain aggregations, so Spark pre-aggregates them map-side and a
hot session costs no more than any other. Line numbers use the balanced
ordered scan of :mod:`basketry.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry import functions as fx
from basketry.operators import ordered
from basketry.operators.deliveries import one_per_delivery

PRODUCT_COPY = ["product_name", "price", "image"]


def dedupe_by_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing a seq are the same record delivered twice."""
    return one_per_delivery(df)


def parse_cart_quantities(adds: DataFrame) -> DataFrame:
    """seq, quantity_raw and the ordered quantity the shop reads from it."""
    return dedupe_by_seq(adds).select("seq", "quantity_raw",
                                      fx.cart_quantity("quantity_raw").alias("quantity"))


def _catalogue_copy(products: DataFrame) -> DataFrame:
    return products.select("product_id", *PRODUCT_COPY)


def price_cart_adds(adds: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted adds with the product's name, price and image copied onto them.

    An add is accepted when its product_id names a product. The join is a
    plain equi-join: adaptive execution broadcasts the catalogue when it is
    small and splits a hot product's partition when it is not.
    """
    a = dedupe_by_seq(adds).select("seq", "session_id", "product_id", "quantity_raw")
    priced = a.join(_catalogue_copy(products), "product_id", "inner")
    return priced.select("seq", "session_id", "product_id", *PRODUCT_COPY,
                         fx.cart_quantity("quantity_raw").alias("quantity"))


def rejected_cart_adds(adds: DataFrame, products: DataFrame) -> DataFrame:
    """Adds refused because the product id is NULL ('missing_id') or unknown ('not_found')."""
    a = dedupe_by_seq(adds).select("seq", "session_id", "product_id")
    missing = a.filter(F.col("product_id").isNull()).withColumn("reason", F.lit("missing_id"))
    unknown = (a.filter(F.col("product_id").isNotNull())
                .join(products.select("product_id"), "product_id", "left_anti")
                .select("seq", "session_id", "product_id")
                .withColumn("reason", F.lit("not_found")))
    return missing.unionByName(unknown)


def split_cart_adds(adds: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(priced, rejected) from one pass: deduplicate, then one left join to the catalogue.

    The joined adds are persisted so both outputs share the deduplication
    shuffle and the join.
    """
    a = dedupe_by_seq(adds).select("seq", "session_id", "product_id", "quantity_raw")
    cat = _catalogue_copy(products).withColumn("_found", F.lit(True))
    joined = ordered.keep(a.join(cat, "product_id", "left"))
    priced = joined.filter(F.col("_found")).select(
        "seq", "session_id", "product_id", *PRODUCT_COPY,
        fx.cart_quantity("quantity_raw").alias("quantity"))
    reason = F.when(F.col("product_id").isNull(), F.lit("missing_id")).otherwise(F.lit("not_found"))
    rejected = joined.filter(F.col("_found").isNull()).select(
        "seq", "session_id", "product_id", reason.alias("reason"))
    return priced, rejected


def cart_lines(priced: DataFrame, cart_keys: list[str] | None = None,
               order: list[str] | None = None) -> DataFrame:
    """Number each cart's lines 1, 2, ... in arrival order and add ``line_total``.

    ``priced`` holds one row per accepted add (see :func:`price_cart_adds`).
    """
    keys = cart_keys or ["session_id"]
    order = order or ["seq"]
    numbered = ordered.row_numbers(priced, keys, order, "line_no")
    return numbered.withColumn("line_total", fx.line_total("price", "quantity"))


def cart_summary(lines: DataFrame, cart_keys: list[str] | None = None,
                 sessions: DataFrame | None = None) -> DataFrame:
    """Per cart: item_count (lines, not units), subtotal, shipping 0.00, total.

    With ``sessions`` (a frame holding the cart keys), carts without a line
    are listed too, empty, with ``is_empty`` telling them apart.
    """
    keys = cart_keys or ["session_id"]
    value = fx.line_total("price", "quantity")
    agg = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("item_count"),
                                   F.sum(value).cast("decimal(38,2)").alias("subtotal"))
    extra = []
    if sessions is not None:
        agg = sessions.select(*keys).distinct().join(agg, keys, "left")
        agg = agg.select(*keys,
                         F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count"),
                         F.coalesce("subtotal", F.lit(0).cast("decimal(38,2)")).alias("subtotal"))
        extra = [(F.col("item_count") == 0).alias("is_empty")]
    return agg.select(*keys, "item_count", "subtotal",
                      F.lit(0).cast("decimal(38,2)").alias("shipping"),
                      F.col("subtotal").alias("total"), *extra)


def merge_cart_lines(priced: DataFrame) -> DataFrame:
    """One line per (cart, product): quantities summed, first add's seq kept,
    lines numbered by their first add."""
    merged = priced.groupBy("session_id", "product_id").agg(
        F.sum("quantity").alias("quantity"),
        F.min("seq").alias("first_seq"),
        F.min_by(F.struct(*PRODUCT_COPY), F.col("seq")).alias("p"))
    merged = merged.select("session_id", "product_id", "first_seq", "quantity",
                           *[F.col(f"p.{c}").alias(c) for c in PRODUCT_COPY])
    numbered = ordered.row_numbers(merged, ["session_id"], ["first_seq"], "line_no")
    return numbered.select("session_id", "product_id", "first_seq", "line_no", *PRODUCT_COPY,
                           "quantity", fx.line_total("price", "quantity").alias("line_total"))


def merged_cart_summary(merged: DataFrame) -> DataFrame:
    """Per cart after merging: distinct products, units, subtotal and total."""
    agg = merged.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast("decimal(38,2)").alias("subtotal"))
    return agg.select("session_id", "item_count", "units", "subtotal",
                      F.col("subtotal").alias("total"))


def collect_carts(adds: DataFrame, priced: DataFrame) -> DataFrame:
    """Each session's cart as one ordered array of lines; empty when nothing was accepted.

    The array is built with ``collect_list`` (combined map-side) and ordered
    by seq afterwards; sessions without an accepted add get ``[]``.
    """
    line = F.struct("seq", "product_id", "product_name", "price", "image", "quantity")
    carts = priced.groupBy("session_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    sessions = adds.select("session_id").distinct()
    empty = F.array().cast(carts.schema["lines"].dataType)
    out = sessions.join(carts, "session_id", "left")
    lines = F.coalesce(F.col("lines"), empty)
    return out.select("session_id", F.size(lines).cast("int").alias("item_count"),
                      lines.alias("lines"))


def product_demand(priced: DataFrame) -> DataFrame:
    """Per product: accepted adds, distinct carts, units and value."""
    return priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("adds"),
        F.countDistinct("session_id").alias("carts"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(fx.line_total("price", "quantity")).cast("decimal(38,2)").alias("value"))


def cart_value_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted cart value per product category (case ignored, blanks kept)."""
    cats = products.select("product_id", fx.text_key("category").alias("category_key"))
    joined = lines.join(cats, "product_id", "inner")
    return joined.groupBy("category_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast("decimal(38,2)").alias("value"))


def low_stock_in_demand(priced: DataFrame, products: DataFrame) -> DataFrame:
    """Products low on or out of stock that still receive accepted adds."""
    demand = priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("adds"), F.sum("quantity").cast("bigint").alias("units"))
    stock = products.select("product_id", "quantity",
                            fx.stock_status("quantity").alias("status"))
    stock = stock.filter(F.col("status") != F.lit(fx.IN_STOCK))
    return stock.join(demand, "product_id", "inner").select(
        "product_id", "quantity", "status", "adds", "units")
