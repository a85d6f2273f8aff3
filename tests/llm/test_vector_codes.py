"""Vector codes against a plain model with Python's own integers, on vectors made up for the test."""

import hashlib
import math
import os
import random

import numpy as np
import pytest

from basketry.llm.vector_codes import code_vectors, nearest, spectra

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def distance(x, y):
    return sum((a - b) ** 2 for a, b in zip(x, y))


def model(rows, rounds=6):
    """Codes, errors and the books' digest, one vector at a time."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    length = -(-max(len(r[1]) for r in kept) // 8)
    parts = []
    for _, vector, *_ in kept:
        whole = [math.floor(4096 * x) for x in vector] + [0] * (8 * length - len(vector))
        parts.append([whole[i * length:(i + 1) * length] for i in range(8)])
    first = sorted(range(len(kept)), key=lambda i: kept[i][0])[:16]
    books = [[parts[i][p] for i in first] for p in range(8)]

    def pick(part, book):
        return min(range(len(book)), key=lambda i: (distance(part, book[i]), i))

    for _ in range(rounds):
        for p in range(8):
            groups = {}
            for vector in parts:
                groups.setdefault(pick(vector[p], books[p]), []).append(vector[p])
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else entry
                        for i, entry in enumerate(books[p])]
    codes = [[pick(v[p], books[p]) for p in range(8)] for v in parts]
    errors = [sum(distance(v[p], books[p][c[p]]) for p in range(8)) for v, c in zip(parts, codes)]
    totals = {}
    for row, error in zip(kept, errors):
        totals[row[2]] = totals.get(row[2], 0) + error
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    sha = hashlib.sha256(text.encode()).hexdigest()
    return [(r[0], bytes(c).hex(), e, totals[r[2]], sha) for r, c, e in zip(kept, codes, errors)]


def test_nearest_equals_plain_distances():
    rng = np.random.default_rng(2)
    for length in (1, 3, 8, 13):
        points, entries = rng.integers(-9, 9, (300, length)), rng.integers(-9, 9, (7, length))
        plain = ((points[:, None] - entries) ** 2).sum(2)
        picks, errors = nearest(spectra(points), spectra(entries))
        assert (picks == plain.argmin(1)).all() and (errors == plain.min(1)).all()


def test_odd_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(20)], rng.choice([1, 2, None]), "own") for i in range(90)]
    rows += [(90, None, 1, "own"), (91, [1.0, None], 1, "own"), (92, [math.nan] * 20, 1, "own"),
             (93, [math.inf] * 20, 2, "own"), (94, [0.0] * 20, 2, "own"), (95, [0.5], None, "own"),
             (96, [], 1, "own"), (97, rows[5][1], 7, "own")]
    table = spark.createDataFrame(rows, SCHEMA)
    # The stored numbers are single precision, as in the table.
    want = model([tuple(r) for r in table.collect()])
    assert sorted(map(tuple, code_vectors(table.repartition(5)).collect())) == sorted(want)
    few = table.where("vec_id < 3")
    assert sorted(map(tuple, code_vectors(few).collect())) == sorted(model([tuple(r) for r in few.collect()]))
    assert code_vectors(table.limit(0)).isEmpty()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tables(spark, folder):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{folder}/embeddings.parquet")
    want = model([(r.vec_id, r.embedding, r.label) for r in table.collect()])
    assert sorted(map(tuple, code_vectors(table).collect())) == sorted(want)
