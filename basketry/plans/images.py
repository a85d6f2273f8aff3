"""Image-file jobs: the upload catalogue and its cross-checks with products.
See :mod:`basketry.plans.carts` for conventions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import images
from basketry.sources import read_table

FILE_NAME_SQL = "regexp_extract(path, '([^/]*)$', 1)"


def ingest_images(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded images catalogued by file name, the latest upload of each name winning."""
    return images.ingest_images(read_table(spark, root, "image_files"))


INGEST_IMAGES_SQL = f"""
SELECT {FILE_NAME_SQL} AS file_name,
       arg_max(path, struct_pack(t := modificationTime, p := path)) AS path,
       max(modificationTime) AS modificationTime,
       arg_max(length, struct_pack(t := modificationTime, p := path)) AS length,
       arg_max(content, struct_pack(t := modificationTime, p := path)) AS content,
       count(DISTINCT path) AS copies
FROM image_files GROUP BY 1
"""


def orphan_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded image files that no product refers to."""
    return images.orphan_image_files(read_table(spark, root, "image_files"),
                                     read_table(spark, root, "products"))


ORPHAN_IMAGE_FILES_SQL = f"""
SELECT {FILE_NAME_SQL} AS file_name, count(*) AS copies, CAST(sum(length) AS BIGINT) AS bytes
FROM (SELECT DISTINCT path, length FROM image_files) f
WHERE {FILE_NAME_SQL} NOT IN (SELECT image FROM products WHERE image IS NOT NULL)
GROUP BY 1
"""


def products_missing_image_file(spark: SparkSession, root: str) -> DataFrame:
    """Products whose picture matches no uploaded file."""
    return images.products_missing_image_file(read_table(spark, root, "products"),
                                              read_table(spark, root, "image_files"))


PRODUCTS_MISSING_IMAGE_FILE_SQL = f"""
SELECT product_id, image FROM products
WHERE image IS NOT NULL AND image NOT IN (SELECT {FILE_NAME_SQL} FROM image_files)
"""
