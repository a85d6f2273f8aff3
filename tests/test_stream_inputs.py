"""Streams over tables stored as folders, and batches whose writer died."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.plans import carts, streams
from basketry.streaming import common


def test_folder_of_part_files_streams_like_one_file(spark, small_root, tmp_path):
    for name in ("cart_adds", "products"):
        table = spark.read.parquet(os.path.join(small_root, f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    want = sorted(map(str, carts.price_cart_adds(spark, small_root).collect()))
    assert want
    for root in (small_root, str(tmp_path)):
        assert sorted(map(str, streams.stream_price_cart_adds(spark, root).collect())) == want


def test_unfinished_attempt_is_not_read(spark, tmp_path):
    path, schema = str(tmp_path / "log"), T.StructType([T.StructField("id", T.LongType())])
    spark.range(3).write.parquet(f"{path}/batch=0/attempt=0")
    assert common.read_batches(spark, f"{path}-none", schema).count() == 0
    common.write_batch(spark.range(10), path, 0)
    spark.range(5).write.parquet(f"{path}/batch=1/attempt=0")
    got = common.read_batches(spark, path, schema)
    assert got.count() == 10 and got.where(F.col("batch") == 1).isEmpty()
