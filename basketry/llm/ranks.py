"""Gapless row numbers that no single task has to count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def number_rows(rows: DataFrame, spread: Column, order: Sequence[str | Column], name: str,
                total: str | None = None, group: str | None = None,
                buckets: int = BUCKETS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over all rows, or within each value of ``group``.

    Rows are dealt into ``buckets`` by a hash of ``spread`` and numbered by
    ``order`` within each; a bucket's first number is the count of rows in the
    buckets before it. The numbers depend on the values alone, not on how the
    table is partitioned, so a task that runs again gives the same ones. Rows
    equal in ``spread`` and ``order`` may swap numbers. ``total`` names a
    column for the number of rows in all. The counts table, one row for each
    group and bucket, is the only thing broadcast: ``group`` must have a
    bounded number of values.
    """
    keys = [group] if group else []
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(spread), F.lit(buckets)).cast("int"))
    counts = dealt.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    groups = Window.partitionBy(*keys)
    before = groups.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                            *([F.sum("_rows").over(groups).alias(total)] if total else []))
    place = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    return (dealt.withColumn("_place", place.cast("long"))
            .join(F.broadcast(offsets), [*keys, "_bucket"])
            .withColumn(name, F.col("_before") + F.col("_place") - 1)
            .drop("_bucket", "_place", "_before"))
