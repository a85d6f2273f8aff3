"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import scratch_path


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every linked node.

    ``links`` has two long columns, whatever their names; direction, repeats
    and self-links don't matter. Each pass hangs every node's larger
    neighbours below its smallest one, then every node's smaller neighbours
    likewise, until only stars are left; long chains shrink at least by half
    each time. A node's smallest neighbour is a plain aggregate, so a hub
    with any number of links isn't gathered in one task. Passes are cut by
    written tables in the shared folder.
    """
    spark = links.sparkSession
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v")
    folder, before, turn = scratch_path(spark, "components"), None, 0
    while True:
        stored = f"{folder}/{turn}"
        edges.distinct().write.parquet(stored)
        edges = spark.read.parquet(stored)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
                          ).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.least("u", "low").alias("v"))).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        edges = (large.join(least, "u").where("v != low")
                 .select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(least.select("u", F.col("low").alias("v"))))
        before, turn = state, turn + 1
