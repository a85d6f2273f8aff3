"""Reading and writing the shop's tables.

Tables live as Parquet under a folder, one ``<name>.parquet`` per table (a file
or a folder of part files). Readers apply the declared schema, so Parquet
column pruning and filter pushdown reach the scan and no footer inference runs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it as another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def _widens_to(stored: T.DataType, declared: T.DataType) -> bool:
    """True when every stored value converts to the declared type without loss."""
    if stored == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    order = {T.ByteType: 0, T.ShortType: 1, T.IntegerType: 2, T.LongType: 3}
    if isinstance(stored, integral) and isinstance(declared, integral):
        return order[type(stored)] <= order[type(declared)]
    if isinstance(declared, T.DecimalType):
        if isinstance(stored, T.DecimalType):
            return (stored.scale <= declared.scale and
                    stored.precision - stored.scale <= declared.precision - declared.scale)
        if isinstance(stored, integral):
            digits = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}
            return digits[type(stored)] <= declared.precision - declared.scale
    return False


def conform(df: DataFrame, declared: T.StructType,
            aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Select the declared columns from ``df``, failing on a missing or mistyped one.

    A column may be stored under one of its ``aliases``. Lossless widenings
    (INT to BIGINT, a narrower decimal) are accepted and cast.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    picks = []
    for field in declared.fields:
        names = [field.name] + list((aliases or {}).get(field.name, []))
        found = next((n for n in names if n in stored), None)
        if found is None:
            raise SchemaMismatch(f"missing column {field.name!r} (stored: {sorted(stored)})")
        if not _widens_to(stored[found], field.dataType):
            raise SchemaMismatch(
                f"column {found!r} is {stored[found].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
        col = F.col(f"`{found}`")
        if stored[found] != field.dataType:
            col = col.cast(field.dataType)
        picks.append(col.alias(field.name))
    return df.select(*picks)


def scan_products(spark: SparkSession, path: str) -> DataFrame:
    """Load a product catalogue file, checked against the declared schema.

    Accepts either naming of the table (``product_id`` or ``productId``). A
    missing declared column or an incompatible stored type raises
    :class:`SchemaMismatch` before any row is returned.
    """
    stored = spark.read.parquet(path)
    return conform(stored, schemas.PRODUCTS, schemas.PRODUCT_ALIASES)


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists",
                sort_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table at ``path`` and return the path.

    The default mode refuses to overwrite: a changed table is written as a new
    version under a new path, never in place. ``sort_by`` range-sorts the
    output so the files come out in that order.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode(mode).parquet(path)
    return path


def write_tables(outputs: dict[str, tuple[DataFrame, str]]) -> dict[str, str]:
    """Write several independent tables as concurrent Spark jobs; returns name -> path.

    Each entry is ``name: (frame, path)``; every table is written as by
    :func:`write_table` (never over an existing path).
    """
    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        futures = {name: pool.submit(write_table, df, path) for name, (df, path) in outputs.items()}
        return {name: future.result() for name, future in futures.items()}


def read_jdbc(spark: SparkSession, url: str, table: str, *, key: str,
              lower_bound: int, upper_bound: int, partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table of the shop's relational database in parallel id ranges.

    Each of ``partitions`` tasks reads one stride of ``key`` between the
    bounds (rows outside them land in the first and last ranges, so nothing
    is lost). Connection settings come from the caller, never from code.
    """
    return spark.read.jdbc(url, table, column=key, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=partitions,
                           properties=dict(properties or {}))


def write_jdbc(df: DataFrame, url: str, table: str, *,
               properties: dict[str, str] | None = None) -> None:
    """Append rows (new products or users) to a database table."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
