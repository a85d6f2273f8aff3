"""Serve cart adds from stock in arrival order and list what must be reordered.

The shop never checks stock when a product goes into a cart. Here every
product's units are handed out to its adds as they came in, across all carts,
until they run out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators import ordered

# Holds the sum of any number of 64-bit quantities.
UNITS = "decimal(38,0)"


def allocate_stock(priced: DataFrame, products: DataFrame) -> DataFrame:
    """Units ``served`` to each accepted add and those it is ``short``.

    ``priced`` holds one row per accepted add (seq, session_id, product_id,
    quantity). Products start with their catalogue quantity, NULL or negative
    counting as none. An add may be served in part. A quantity below 1 is
    served nothing, is never short and returns nothing to stock.

    What is left for an add follows from a running sum of the quantities
    asked for before it, taken by the balanced ordered scan, so one product's
    adds are spread over many tasks.
    """
    stock = products.select("product_id", F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))
                            .cast(UNITS).alias("_stock"))
    adds = (priced.select("seq", "session_id", "product_id", "quantity",
                          F.greatest("quantity", F.lit(0)).cast("decimal(20,0)").alias("_wanted"))
            .join(stock, "product_id"))
    keys, order = ["product_id"], ["seq"]
    summed = ordered.scan(ordered.chunk(adds, keys, order), keys, order, sums={"_asked": "_wanted"})
    left = F.col("_stock") - (F.col("_asked") - F.col("_wanted"))
    served = F.greatest(F.least("_wanted", left), F.lit(0)).cast("bigint")
    return (summed.select("seq", "session_id", "product_id", "quantity", served.alias("served"))
            .withColumn("short", F.greatest(F.col("quantity") - F.col("served"), F.lit(0))
                        .cast("bigint")))


def reorder_list(allocated: DataFrame) -> DataFrame:
    """Products with adds that stock could not serve, and the units they are short."""
    return (allocated.where("short > 0").groupBy("product_id")
            .agg(F.sum(F.col("short").cast("decimal(20,0)")).cast(UNITS).alias("units_short"),
                 F.count(F.lit(1)).alias("adds_short")))
