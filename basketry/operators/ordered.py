"""Order-dependent steps (lag, lead, running sums, forward fill, row numbers)
that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, so a hot key (a kiosk session, a best-selling product) becomes one
huge task. Here the rows are instead range-partitioned on ``(key, order)``:
Spark samples the data and cuts it into partitions of similar size, so a hot
key is spread over many consecutive partitions ("chunks"). Each step then

1. runs the window locally, per (chunk, key);
2. summarises each (chunk, key) in one row (first and last row, totals, last
   non-null values) - small, at most one row per key and chunk;
3. carries those summaries across the chunks of a key with a window over the
   summary table, whose groups hold at most one row per chunk;
4. joins the carried values back and combines them with the local results.

This is the classic two-level parallel prefix scan. Results do not depend on
the number of chunks. Copies of a row share their range key, so they always
land in the same chunk, next to each other.

The chunked frame is persisted right after the range shuffle. Range bounds
come from sampling, so two separately planned evaluations could cut the
chunks differently; persisting makes every later step read one cached RDD,
whose shuffle dependency (and so its range bounds) is fixed. A block lost
with an executor is recomputed through that same dependency and comes back
identical. Pass ``durable=True`` to checkpoint into ``spark.checkpoint.dir``
instead, which also cuts the lineage at the price of a replicated write.

Usage::

    df = chunk(events, ["session_id"], ["ts", "seq"])
    df = scan(df, ["session_id"], ["ts", "seq"], lags={"prev_ts": "ts"})
    df = scan(df, ["session_id"], ["ts", "seq"], sums={"n": "flag"})
    df = unchunk(df)
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import checkpoint_root, default_partitions

CHUNK = "_chunk"
# A key is busy if it holds more than one in so many rows of an average partition; keys tracked to find them.
BUSY_SHARE = 4
TRACKED = 10_000

ColumnLike = Column | str


_kept: ContextVar[list[DataFrame] | None] = ContextVar("kept", default=None)


def keep(df: DataFrame) -> DataFrame:
    """Persist a frame that several steps read, until :func:`released` ends if inside one."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if _kept.get() is not None:
        _kept.get().append(df)
    return df


@contextmanager
def released() -> Iterator[None]:
    """Release every frame kept within, as a long-running stream must after each micro-batch."""
    token = _kept.set([])
    try:
        yield
    finally:
        for df in _kept.get():
            df.unpersist()
        _kept.reset(token)


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def chunk(df: DataFrame, keys: Sequence[str], order: Sequence[str],
          partitions: int | None = None, durable: bool = False,
          persist: bool = True) -> DataFrame:
    """Range-partition ``df`` on ``keys`` then ``order`` and tag each row's chunk.

    Pass ``persist=False`` only when the caller consumes the result once and
    persists what it derives from it (so every later step still sees one cut).
    """
    spark = df.sparkSession
    n = partitions or default_partitions(spark)
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], *[F.col(o) for o in order])
    tagged = ranged.withColumn(CHUNK, F.spark_partition_id())
    if not persist:
        return tagged
    if durable:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
        return tagged.checkpoint(eager=True)
    return keep(tagged)


def slice_busy_keys(df: DataFrame, key: str, at: str, partitions: int | None = None) -> tuple[DataFrame, bool]:
    """Tag rows with a chunk that needs no range shuffle; also tells if any key has several.

    Only keys that hold much of the table are cut, at points of ``at`` between
    which the table has about equally many rows; their chunks count from 1.
    All rows of any other key are in chunk 0. One look at the two columns
    finds the busy keys, of which there are at most a few for each partition.
    A step by chunk and key then shuffles the table only once.
    """
    n = partitions or default_partitions(df.sparkSession)
    most = BUSY_SHARE * n
    found = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.expr(f"approx_top_k({key}, {most}, {max(TRACKED, 8 * most)})").alias("top"),
                   F.percentile_approx(at, [i / n for i in range(1, n)] or [0.5]).alias("cuts")).first()
    busy = [x["item"] for x in found.top or [] if x["count"] * most > found.rows]
    if not busy or n == 1:
        return df.withColumn(CHUNK, F.lit(0)), False
    cuts = F.array(*[F.lit(x) for x in sorted(set(found.cuts))])
    place = F.size(F.filter(cuts, lambda cut: cut <= F.col(at))) + 1
    return df.withColumn(CHUNK, F.when(F.col(key).isin(busy), place).otherwise(0)), True


def unchunk(df: DataFrame) -> DataFrame:
    return df.drop(CHUNK)


def scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], *,
         lags: Mapping[str, ColumnLike] | None = None,
         leads: Mapping[str, ColumnLike] | None = None,
         sums: Mapping[str, ColumnLike] | None = None,
         fills_before: Mapping[str, ColumnLike] | None = None,
         fills_upto: Mapping[str, ColumnLike] | None = None,
         row_number: str | None = None) -> DataFrame:
    """Add order-dependent columns to a chunked frame (see :func:`chunk`).

    lags:         value of the expression on the previous row of the key.
    leads:        value of the expression on the next row of the key.
    sums:         running sum of the expression up to and including the row.
    fills_before: last non-null value of the expression on an earlier row.
    fills_upto:   last non-null value of the expression up to and including the row.
    row_number:   1, 2, ... within the key.

    Rows of a key must be totally ordered by ``order``.
    """
    lags, leads, sums = dict(lags or {}), dict(leads or {}), dict(sums or {})
    fills_before, fills_upto = dict(fills_before or {}), dict(fills_upto or {})
    keys, order = list(keys), list(order)
    group = [CHUNK] + keys

    # Materialise every source expression once, under a private name.
    src: dict[str, Column] = {}
    for kind, mapping in (("lag", lags), ("lead", leads), ("sum", sums),
                          ("fb", fills_before), ("fu", fills_upto)):
        for name, expr in mapping.items():
            src[f"_s_{kind}_{name}"] = _c(expr)
    base = df.select("*", *[e.alias(n) for n, e in src.items()]) if src else df

    wl = Window.partitionBy(*group).orderBy(*order)
    upto = wl.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = wl.rowsBetween(Window.unboundedPreceding, -1)
    local = base.select(
        "*",
        F.row_number().over(wl).alias("_l_rn"),
        F.lead(F.lit(1)).over(wl).isNull().alias("_l_last"),
        *[F.lag(F.col(f"_s_lag_{n}")).over(wl).alias(f"_l_lag_{n}") for n in lags],
        *[F.lead(F.col(f"_s_lead_{n}")).over(wl).alias(f"_l_lead_{n}") for n in leads],
        *[F.sum(F.col(f"_s_sum_{n}")).over(upto).alias(f"_l_sum_{n}") for n in sums],
        *[F.last(F.col(f"_s_fb_{n}"), ignorenulls=True).over(before).alias(f"_l_fb_{n}")
          for n in fills_before],
        *[F.last(F.col(f"_s_fu_{n}"), ignorenulls=True).over(upto).alias(f"_l_fu_{n}")
          for n in fills_upto],
    )

    # One summary row per (chunk, key).
    order_key = F.struct(*[F.col(o) for o in order])
    aggs = [F.count(F.lit(1)).alias("_c_rows")]
    if lags:
        aggs.append(F.max_by(F.struct(*[F.col(f"_s_lag_{n}").alias(n) for n in lags]),
                             order_key).alias("_c_last"))
    if leads:
        aggs.append(F.min_by(F.struct(*[F.col(f"_s_lead_{n}").alias(n) for n in leads]),
                             order_key).alias("_c_first"))
    for n in sums:
        aggs.append(F.sum(F.col(f"_s_sum_{n}")).alias(f"_c_sum_{n}"))
    for kind, mapping in (("fb", fills_before), ("fu", fills_upto)):
        for n in mapping:
            s = F.col(f"_s_{kind}_{n}")
            aggs.append(F.max_by(s, F.when(s.isNotNull(), order_key)).alias(f"_c_{kind}_{n}"))
    summary = base.groupBy(*group).agg(*aggs)

    # Carry summaries across the chunks of each key.
    wc = Window.partitionBy(*keys).orderBy(CHUNK) if keys else Window.orderBy(CHUNK)
    earlier = wc.rowsBetween(Window.unboundedPreceding, -1)
    carried_cols = [F.coalesce(F.sum("_c_rows").over(earlier), F.lit(0)).alias("_k_rows")]
    if lags:
        carried_cols.append(F.lag("_c_last").over(wc).alias("_k_last"))
    if leads:
        carried_cols.append(F.lead("_c_first").over(wc).alias("_k_first"))
    for n in sums:
        carried_cols.append(F.sum(f"_c_sum_{n}").over(earlier).alias(f"_k_sum_{n}"))
    for kind, mapping in (("fb", fills_before), ("fu", fills_upto)):
        for n in mapping:
            carried_cols.append(
                F.last(f"_c_{kind}_{n}", ignorenulls=True).over(earlier).alias(f"_k_{kind}_{n}"))
    carried = summary.select(*[F.col(g).alias(f"_j_{g}") for g in group], *carried_cols)

    cond = [local[g].eqNullSafe(carried[f"_j_{g}"]) for g in group]
    joined = local.join(carried, cond, "inner")

    out = [F.col(c) for c in df.columns]
    for n in lags:
        out.append(F.when(F.col("_l_rn") == 1, F.col(f"_k_last.{n}"))
                   .otherwise(F.col(f"_l_lag_{n}")).alias(n))
    for n in leads:
        out.append(F.when(F.col("_l_last"), F.col(f"_k_first.{n}"))
                   .otherwise(F.col(f"_l_lead_{n}")).alias(n))
    for n in sums:
        total = F.col(f"_l_sum_{n}")
        out.append(F.when(F.col(f"_k_sum_{n}").isNull(), total)
                   .otherwise(F.coalesce(total, F.lit(0)) + F.col(f"_k_sum_{n}")).alias(n))
    for kind, mapping in (("fb", fills_before), ("fu", fills_upto)):
        for n in mapping:
            out.append(F.coalesce(F.col(f"_l_{kind}_{n}"), F.col(f"_k_{kind}_{n}")).alias(n))
    if row_number:
        out.append((F.col("_l_rn") + F.col("_k_rows")).cast("int").alias(row_number))
    return joined.select(*out)


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str,
                partitions: int | None = None) -> DataFrame:
    """``row_number()`` within ``keys`` by ``order``, balanced under skewed keys."""
    if not keys:
        return global_row_numbers(df, order, name, partitions)
    chunked = chunk(df, keys, order, partitions)
    return unchunk(scan(chunked, keys, order, row_number=name))


def global_row_numbers(df: DataFrame, order: Sequence[str], name: str,
                       partitions: int | None = None) -> DataFrame:
    """Consecutive numbers 1..n (BIGINT) over the whole frame in ``order``, without one big task.

    The rows are range-partitioned and sorted within each partition; a row's
    number is the count of rows in earlier partitions plus its position in
    its own. The per-partition counts have one row per partition, so joining
    them back is a broadcast of a bounded table.
    """
    spark = df.sparkSession
    n = partitions or default_partitions(spark)
    ranged = keep(df.repartitionByRange(n, *[F.col(o) for o in order])
                  .sortWithinPartitions(*order)
                  .withColumn(CHUNK, F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()))
    counts = ranged.groupBy(CHUNK).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        CHUNK, F.coalesce(F.sum("_rows").over(
            Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    # The position counter restarts in every partition: (partition << 33) + index.
    local = F.col("_pos") - F.shiftleft(F.col(CHUNK).cast("bigint"), 33)
    numbered = ranged.join(F.broadcast(offsets), CHUNK)
    return numbered.withColumn(name, F.col("_offset") + local + 1) \
                   .drop(CHUNK, "_pos", "_offset")


def first_match(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (ties broken by the remaining columns).

    An aggregation (``min_by`` of the whole row) rather than a ranked window,
    so Spark combines it map-side and a key holding many rows costs no more
    than any other.
    """
    rest = [c for c in df.columns if c not in keys]
    rank = F.struct(*[F.col(o) for o in order], *[F.col(c) for c in rest if c not in order])
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), rank).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)
