"""Compress vectors to a few bytes each: one codebook index for each part of a vector.

Components become whole numbers and vectors are cut into equal parts. Each
part position has its own codebook, learned in rounds that assign every part
to its nearest entry and move the entries to the mean of their parts.

Distances are compared on Walsh-Hadamard spectra. The transform needs only
additions and keeps squared distances, times the length. It gathers most of a
part in the first few places once these are ordered by sequency, their number
of sign changes, so most entries drop out early. All sums are exact integers,
so codes don't depend on how Spark splits the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import scratch_path

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


def _butterfly(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform along the last axis, whose length is a power of two."""
    shape, half = rows.shape, 1
    while half < shape[-1]:
        pairs = rows.reshape(*shape[:-1], -1, 2, half)
        first, second = pairs[..., 0, :], pairs[..., 1, :]
        rows = np.stack([first + second, first - second], -2).reshape(shape)
        half *= 2
    return rows


@lru_cache(maxsize=None)
def _by_sequency(length: int) -> np.ndarray:
    """The transform's places by how often their pattern changes sign."""
    patterns = _butterfly(np.eye(length, dtype=np.int64))
    return np.argsort((np.diff(patterns) != 0).sum(1))


def spectra(parts: np.ndarray) -> np.ndarray:
    """Transform parts, zero-padded to a power of two, into sequency order."""
    length = 1 << max(parts.shape[-1] - 1, 0).bit_length()
    padded = np.zeros((*parts.shape[:-1], length), np.int64)
    padded[..., :parts.shape[-1]] = parts
    return _butterfly(padded)[..., _by_sequency(length)]


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, the lowest of equals, and their squared distance.

    Both are given as spectra. The entry nearest in the first place sets a
    bound for each point; the others add up further places, twice as many each
    time, while they stay within it.
    """
    length = points.shape[1]
    sums = (points[:, None, 0] - entries[None, :, 0]) ** 2
    bound = ((points - entries[sums.argmin(1)]) ** 2).sum(1)
    rows, picks = np.nonzero(sums <= bound[:, None])
    sums, place = sums[rows, picks], 1
    while place < length:
        span = slice(place, 2 * place)
        sums += ((points[rows, span] - entries[picks, span]) ** 2).sum(1)
        near = sums <= bound[rows]
        rows, picks, sums, place = rows[near], picks[near], sums[near], 2 * place
    order = np.lexsort((picks, sums, rows))
    best = order[np.searchsorted(rows[order], np.arange(len(points)))]
    return picks[best], sums[best] // length


def cut(vectors: pa.Array, length: int) -> np.ndarray:
    """Whole-number parts of ``length`` components: an array of vector, part and component.

    Vectors that are too short end in zeros.
    """
    width = PARTS * length
    whole = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    # Squared distances of spectra stay below 2^63.
    if len(whole) and np.abs(whole).max() * length >= 1 << 28:
        raise ValueError("components are too large to code; scale the vectors down")
    filled = np.zeros((len(vectors), width), np.int64)
    sizes = np.asarray(vectors.value_lengths())
    filled[np.arange(width) < sizes[:, None]] = whole
    return filled.reshape(-1, PARTS, length)


def _gather(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The books after one round over all vectors."""
    parts, entries, length = books.shape
    shapes = spectra(books)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            points = cut(batch.column("embedding"), length)
            turned = spectra(points)
            for part in range(parts):
                picks, _ = nearest(turned[:, part], shapes[part])
                np.add.at(sums[part], picks, points[:, part])
                counts[part] += np.bincount(picks, minlength=entries)
        where = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(where), pa.array(sums.ravel()), pa.array(np.repeat(counts.ravel(), length))],
            ["place", "total", "members"])

    found = (vectors.select("embedding")
             .mapInArrow(totals, "place long, total long, members long")
             .groupBy("place").agg(F.sum("total"), F.sum("members")).where("sum(members) > 0"))
    moved = books.ravel().copy()
    # One row for each component of the books, whatever the number of vectors.
    for place, total, members in found.collect():
        moved[place] = total // members
    return moved.reshape(books.shape)


def learn_books(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and component, from all ``vectors`` (none null or non-finite)."""
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    length = max(1, -(-width // PARTS))
    first = (vectors.select("vec_id", "embedding")
             .orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).collect())
    seeds = pa.array([row.embedding for row in first], pa.list_(pa.float64()))
    books = cut(seeds, length).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        books = _gather(vectors, books)
    return books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part) and squared ``error``."""
    schema = vectors.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    shapes = spectra(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            turned = spectra(cut(batch.column("embedding"), books.shape[2]))
            found = [nearest(turned[:, part], shapes[part]) for part in range(len(books))]
            codes = np.stack([picks for picks, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([code.tobytes().hex() for code in codes]),
                 pa.array(sum(errors for _, errors in found))],
                ["vec_id", "label", "code", "error"])

    return vectors.select("vec_id", "label", "embedding").mapInArrow(encode, schema)


def code_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Learn codebooks from all vectors and code each one.

    ``vectors`` needs ``vec_id``, ``embedding`` (an array of floating-point
    numbers) and ``label``; other columns are ignored. Returns ``vec_id``,
    ``code``, ``error``, ``label_error`` (the errors of all vectors with that
    label, nulls together) and ``books_sha256``.

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors count as ending in zeros. Vectors may repeat, share a
    vec_id or have none. An empty table gives an empty result. Components
    large enough to overflow exact sums raise an error.

    The vectors are read once for every round, so store them first if they
    are costly to compute. Each task sends one row of totals for each
    component of the books.
    """
    spark = vectors.sparkSession
    whole = vectors.where("embedding is not null and not exists(embedding, x -> "
                          "x is null or isnan(x) or abs(x) = double('infinity'))")
    books = learn_books(whole, rounds)
    folder = scratch_path(spark, "vector-codes")
    encode_vectors(whole, books).write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    # Stored, so that Spark knows its size and can split a label that many vectors share.
    (codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
     .write.parquet(f"{folder}/labels"))
    labels = spark.read.parquet(f"{folder}/labels")
    return (codes.join(labels, codes["label"].eqNullSafe(labels["_label"]))
            .select("vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("books_sha256")))
