"""Uploaded product pictures: catalogue them by file name and cross-check them
against the product table.

The shop stores each upload under its original file name, so a later upload
of the same name replaces what the pages show. A file's name is the text
after the last '/' of its path, compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.deliveries import one_per_delivery

FILE_COLUMNS = ["path", "modificationTime", "length", "content"]


def file_name(path: Column | str = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per path (a path listed twice is the same file), with its file_name."""
    return one_per_delivery(files, "path").withColumn("file_name", file_name())


def ingest_images(files: DataFrame) -> DataFrame:
    """One row per file name: the latest upload (ties to the greater path) and copies.

    The winners are chosen without looking at any picture. Only their content
    is fetched then.
    """
    facts = ["path", "modificationTime", "length"]
    listed = (files.select(*facts, file_name().alias("file_name")).groupBy("file_name", *facts)
              .agg(F.count(F.lit(1)).alias("times")))
    latest = listed.groupBy("file_name").agg(
        F.max_by(F.struct(*facts, "times"), F.struct("modificationTime", "path")).alias("f"),
        F.count(F.lit(1)).alias("copies")).select("file_name", "f.*", "copies")
    found = latest.join(files.select("path", "content"), "path").select(
        "file_name", *FILE_COLUMNS, "copies", "times")
    # A winner that is listed more than once has come with as many equal rows.
    if not latest.where("times > 1").isEmpty():
        found = found.where("times = 1").unionByName(found.where("times > 1").dropDuplicates(["path"]))
    return found.drop("times")


def orphan_image_files(files: DataFrame, products: DataFrame) -> DataFrame:
    """File names no product refers to, with their copies and bytes."""
    used = products.filter(F.col("image").isNotNull()).select(
        F.col("image").alias("file_name")).distinct()
    # Without the content: no picture's bytes are read or shuffled.
    orphans = distinct_files(files.select("path", "length")).join(used, "file_name", "left_anti")
    return orphans.groupBy("file_name").agg(F.count(F.lit(1)).alias("copies"),
                                           F.sum("length").cast("bigint").alias("bytes"))


def products_missing_image_file(products: DataFrame, files: DataFrame) -> DataFrame:
    """Products whose image name matches no uploaded file (a broken picture)."""
    names = files.select(file_name().alias("image")).distinct()
    with_image = products.filter(F.col("image").isNotNull()).select("product_id", "image")
    return with_image.join(names, "image", "left_anti").select("product_id", "image")
