"""Write small shop tables, built in a test, as Parquet under a fresh folder."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from basketry.sources import schemas

START = dt.datetime(2026, 2, 1, 0, 0, 0)


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    root = tempfile.mkdtemp(prefix="basketry-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1) \
             .write.parquet(f"{root}/{name}.parquet")
    return root


def d(x: str) -> Decimal:
    return Decimal(x)


def minute(m: int) -> dt.datetime:
    return START + dt.timedelta(minutes=m)


# The small catalogue of the golden cases: boundaries of stock, a '%' in a
# name, category case variants, a NULL image, a NULL quantity.
CATALOGUE = [
    (1, "Apples", 50, d("1.50"), "produce", "apples.png"),
    (2, "Bananas", 10, d("0.80"), "produce", "bananas.png"),
    (3, "Milk", 11, d("3.50"), "beverages", "milk.png"),
    (4, "Bread", 0, d("1.50"), "grocery", None),
    (5, "Pineapple Juice", 1, d("4.25"), "Beverages", "juice.png"),
    (6, "50% Cocoa", None, d("2.10"), None, "cocoa.png"),
]

GUARDS = [
    ("GET /", "none"), ("GET /inventory", "admin"), ("GET /register", "none"),
    ("POST /register", "none"), ("GET /login", "none"), ("POST /login", "none"),
    ("GET /shopping", "login"), ("POST /add-to-cart/:id", "login"), ("GET /cart", "login"),
    ("GET /logout", "none"), ("GET /product/:id", "login"), ("GET /addProduct", "admin"),
    ("POST /addProduct", "none"), ("GET /updateProduct/:id", "admin"),
    ("POST /updateProduct/:id", "none"), ("GET /deleteProduct/:id", "none"),
]
