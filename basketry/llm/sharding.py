"""A reproducible global shuffle into shards, computed instead of sorted.

A keyed Feistel network permutes the numbers 0 .. n-1. Row number i moves to
position p(i); with s shards that is slot ``p div s`` of shard ``p mod s``, so
shard sizes differ by one row at most and any row's place can be computed from
its number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.ranks import number_rows

ROUNDS = 6


def _feistel(value: str, left: str, right: str, seed: int) -> str:
    """SQL for one pass of the network over 0 .. left * right - 1 (an even number of rounds).

    A value is split into (value mod left, value div left); each round adds a
    hash of one half to the other, modulo that half's size, and swaps them.
    """
    size = f"if(j % 2 = 1, {left}, {right})"
    return (f"aggregate(sequence(1, {ROUNDS}), "
            f"named_struct('l', {value} % {left}, 'r', {value} div {left}), "
            f"(s, j) -> named_struct('l', s.r, 'r', "
            f"pmod(s.l + pmod(xxhash64({seed}L, j, s.r), {size}), {size})), "
            f"s -> {left} * s.r + s.l)")


def permuted(rows: DataFrame, number: str, total: str, name: str, seed: int) -> DataFrame:
    """Add ``name``: the keyed permutation of ``number`` within 0 .. ``total`` - 1.

    The network permutes a range slightly longer than ``total``. A value that
    lands beyond the end is sent through again until it lands inside (cycle
    walking). A cycle meets each value beyond the end once at most, so as many
    further passes as there are such values always suffice; only the few rows
    that land there make any.
    """
    left = F.ceil(F.sqrt(F.col(total).cast("double"))).cast("long")
    sized = (rows.withColumn("_left", left)
             .withColumn("_right", F.expr(f"(`{total}` + _left - 1) div _left"))
             .withColumn("_first", F.expr(_feistel(f"`{number}`", "_left", "_right", seed))))
    walked = F.expr(f"aggregate(sequence(1L, _left * _right - `{total}`), _first, (p, i) -> "
                    f"if(p < `{total}`, p, {_feistel('p', '_left', '_right', seed)}))")
    return (sized.withColumn(name, F.when(F.col("_first") < F.col(total), F.col("_first"))
                             .otherwise(walked))
            .drop("_left", "_right", "_first"))


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Every row with its ``shard`` (0 .. ``shards`` - 1) and its ``slot`` there (gapless from 0).

    ``key`` should tell rows apart. Rows that share it, nulls included, are
    ordered by a hash of the whole row, so equal rows take interchangeable
    places. The same rows, shard count and seed always give the same places,
    however the table is partitioned. Other columns are carried along,
    whatever their names; an input column called ``shard`` or ``slot`` is
    replaced. An empty table gives an empty result.
    """
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"),
                         F.col(f"`{key}`").alias("_key"))
    packed = packed.withColumn("_tie", F.xxhash64("_row"))
    numbered = number_rows(packed, F.struct("_key", "_tie"), ["_key", "_tie"], "_number", "_total")
    placed = permuted(numbered, "_number", "_total", "_position", seed)
    kept = [F.col(f"_row.`{c}`").alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return placed.select(*kept, F.expr(f"cast(_position % {shards} as int)").alias("shard"),
                         F.expr(f"_position div {shards}").alias("slot"))


def utf8(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")
