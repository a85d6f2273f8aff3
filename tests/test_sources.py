"""Reading with declared schemas: either naming of the catalogue, and failures."""

import tempfile

import pytest

from basketry.sources import SchemaMismatch, scan_products
from tests.tables import CATALOGUE


def _write(spark, rows, ddl):
    path = tempfile.mkdtemp(prefix="basketry-scan-") + "/products.parquet"
    spark.createDataFrame(rows, ddl).write.parquet(path)
    return path


def test_other_naming_loads_identically(spark):
    ddl = ("productId bigint, productName string, quantity int, price decimal(12,2), "
           "category string, image string")
    path = _write(spark, CATALOGUE, ddl)
    got = scan_products(spark, path)
    assert got.columns == ["product_id", "product_name", "quantity", "price", "category", "image"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(CATALOGUE)


def test_narrower_types_widen(spark):
    rows = [(1, "a", 2, 3, "c", None)]
    path = _write(spark, rows, "product_id int, product_name string, quantity short, "
                               "price int, category string, image string")
    row = scan_products(spark, path).first()
    assert row.product_id == 1 and str(row.price) == "3.00"


@pytest.mark.parametrize("ddl,row", [
    ("product_id bigint, product_name string, quantity int, price decimal(12,2), category string",
     (1, "a", 1, None, "c")),
    ("product_id bigint, product_name string, quantity int, price string, category string, "
     "image string", (1, "a", 1, "1.00", "c", "i")),
    ("product_id double, product_name string, quantity int, price decimal(12,2), "
     "category string, image string", (1.0, "a", 1, None, "c", "i")),
])
def test_missing_or_mistyped_column_fails(spark, ddl, row):
    path = _write(spark, [row], ddl)
    with pytest.raises(SchemaMismatch):
        scan_products(spark, path)


def test_write_table_round_trip_and_no_overwrite(spark):
    from basketry.sources import write_table
    from basketry.sources import schemas
    df = spark.createDataFrame(CATALOGUE, schemas.PRODUCTS)
    path = tempfile.mkdtemp(prefix="basketry-write-") + "/products"
    write_table(df, path, sort_by=["product_id"])
    back = spark.read.schema(schemas.PRODUCTS).parquet(path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(CATALOGUE)
    with pytest.raises(Exception):
        write_table(df, path)
