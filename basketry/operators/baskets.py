"""Products that shoppers put in the same cart.

Only products that enough carts hold can form a frequent pair, so others are
dropped first. A pair that ``n`` carts hold is in at least one cart besides
the ``n - 1`` largest ones. Those few carts, which would give the most pairs
by far, are therefore never spelled out as pairs: what they hold is looked up
for pairs found elsewhere. All counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_CARTS = 5
# A task pairs up blocks of about this many products of a cart.
BLOCK = 500


def pairs_within(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """``product_a``, ``product_b`` for all pairs of different products in a cart.

    ``items`` has one row per cart and product, with the cart's ``size``. A
    large cart's products are dealt into blocks, and every two blocks meet in
    a group of their own, so its pairs are spread over many tasks.
    """
    dealt = (items.withColumn("blocks", F.expr(f"cast((size + {block - 1}) div {block} as int)"))
             .withColumn("block", F.expr("pmod(hash(product_id), blocks)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("session_id", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"), "block", "product_id"))
    group = ["session_id", "low", "high"]
    left = dealt.withColumnsRenamed({"product_id": "product_a", "block": "block_a"})
    right = dealt.withColumnsRenamed({"product_id": "product_b", "block": "block_b"})
    return (left.join(right, group)
            .where("product_a < product_b and (low = high or block_a != block_b)")
            .select("product_a", "product_b"))


def products_bought_together(priced: DataFrame, min_carts: int = MIN_CARTS) -> DataFrame:
    """Pairs of products that at least ``min_carts`` carts hold together.

    ``priced`` holds one row per accepted add. Repeated adds and quantities
    don't matter. ``lift`` compares ``carts_both`` with what chance would
    give; above 1 the products attract each other.
    """
    items = priced.select("session_id", "product_id").distinct().persist()
    sizes = items.groupBy("session_id").agg(F.count(F.lit(1)).alias("size"))
    carts = sizes.select(F.count(F.lit(1))).scalar()
    # Never more than min_carts - 1 rows.
    largest = (sizes.orderBy(F.desc("size"), "session_id").limit(min_carts - 1)
               .select("session_id", F.lit(True).alias("largest")))
    marked = items.join(F.broadcast(largest), "session_id", "left")
    held = marked.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("carts"),
        F.collect_set(F.when(F.col("largest"), F.col("session_id"))).alias("among_largest"),
    ).where(F.col("carts") >= min_carts)
    ordinary = (marked.where("largest is null").join(held.select("product_id"), "product_id")
                .join(sizes, "session_id").select("session_id", "product_id", "size"))
    pairs = pairs_within(ordinary).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("found"))
    for side in ("a", "b"):
        facts = held.select(F.col("product_id").alias(f"product_{side}"),
                            F.col("carts").alias(f"carts_{side}"),
                            F.col("among_largest").alias(f"largest_{side}"))
        pairs = pairs.join(facts, f"product_{side}")
    both = F.col("found") + F.size(F.array_intersect("largest_a", "largest_b"))
    lift = F.col("carts_both") * carts / (F.col("carts_a") * F.col("carts_b"))
    return (pairs.withColumn("carts_both", both).where(F.col("carts_both") >= min_carts)
            .select("product_a", "product_b", "carts_both", "carts_a", "carts_b",
                    lift.cast("double").alias("lift")))
