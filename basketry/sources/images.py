"""Uploaded image files, read with Spark's binaryFile source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.sources import schemas


def read_image_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Every uploaded file below ``folder``: path, modificationTime, length, content.

    The same shape as the ``image_files`` table, so both feed the same jobs.
    """
    df = (spark.read.format("binaryFile")
          .option("pathGlobFilter", pattern)
          .option("recursiveFileLookup", "true")
          .load(folder))
    return df.select(*[f.name for f in schemas.IMAGE_FILES.fields])
