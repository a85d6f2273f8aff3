"""Forecast how often products will be put in carts on each of the next seven days.

A product's demand is its daily mean plus what the weekday adds. Four weeks
show both. The weekday part only counts as far as the differences between
weekdays exceed those between weeks: a steady weekly rhythm is repeated as it
is, and chance is not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry import functions as fx

WEEKS = 4


def forecast_demand(lines: DataFrame, products: DataFrame, last_day: dt.date) -> DataFrame:
    """``adds_forecast`` of every product for the seven days after ``last_day``.

    ``lines`` has a row (product_id, ts) for each time a product was put in a
    cart. Days without any count as 0, those before the first one too.
    """
    age = F.datediff(F.lit(last_day), fx.utc_date("ts"))
    recent = lines.select("product_id", age.alias("age")).where(f"age >= 0 and age < {7 * WEEKS}")
    daily = recent.groupBy("product_id", "age").agg(F.count(F.lit(1)).cast("double").alias("adds"))
    # The weekday, as days back from the last day.
    weekday = daily.groupBy("product_id", (F.col("age") % 7).alias("back")).agg(
        (F.sum("adds") / WEEKS).alias("mean"), F.sum(F.col("adds") ** 2).alias("squares"))
    shape = weekday.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("back", "mean"))).alias("means"),
        (F.sum("mean") / 7).alias("level"), F.sum(F.col("mean") ** 2).alias("of_means"),
        F.sum("squares").alias("squares"))
    between = (F.col("of_means") - 7 * F.col("level") ** 2) / 6
    by_chance = (F.col("squares") - WEEKS * F.col("of_means")) / (7 * (WEEKS - 1)) / WEEKS
    trust = F.when(between > 0, F.greatest(1 - by_chance / between, F.lit(0.0))).otherwise(0.0)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(7)))
    mean = F.coalesce(F.element_at("means", 7 - F.col("ahead")), F.lit(0.0))
    adds = F.col("level") + F.col("trust") * (mean - F.col("level"))
    return (products.select("product_id").join(shape.withColumn("trust", trust), "product_id", "left")
            .withColumn("ahead", ahead)
            .select("product_id", F.date_add(F.lit(last_day), F.col("ahead")).alias("day"),
                    F.greatest(F.coalesce(adds, F.lit(0.0)), F.lit(0.0)).alias("adds_forecast")))
