"""Aligned tokens of two tokenizers against a plain model, on texts made up for the test."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from basketry.llm import queries
from basketry.llm.alignment import Aligner, align_documents, digest, whole

TEXTS = [None, "", " ", "One two  three\n\tfour.", "don't I'll 'tis", "naïve café — 日本語の文章です。これは長い。",
         "the cat sat", "the cat sat", "a▁b keeps no bytes", "<|endoftext|> is text, </s> too", "x" * 400,
         " leading", "trailing ", "😀😀 🇩🇪", "\x00 \r\n", "1234567 89", "== == ======== ==="]


@pytest.fixture(scope="module")
def files():
    return queries.read_tokenizer(queries.BYTE_TOKENIZER), queries.read_piece_model()


def plain_groups(aligner, text):
    """Groups of ids from whole texts, token by token."""
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids if text else []
    b = aligner.b.encode(text) if text else []
    spelled = [b"".join(names[i] for i in ids) for names, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))]
    if not text or any(data != (" " + text).encode() for data in spelled):
        return []
    groups, ahead, b = [([], [])], 0, iter(b)
    for i in a:
        groups[-1][0].append(i)
        ahead += len(aligner.a_bytes[i])
        while ahead > 0:
            groups[-1][1].append(next(b))
            ahead -= len(aligner.b_bytes[groups[-1][1][-1]])
        if ahead == 0:
            groups.append(([], []))
    return groups[:-1]


def model(aligner, rows):
    docs = [(doc, plain_groups(aligner, text)) for doc, text in rows]
    links = [Counter((a, b) for x, y in groups for a in x for b in y) for _, groups in docs]
    held = Counter(pair for found in links for pair in found)
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for (doc, groups), found in zip(docs, links):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (doc, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups),
               sum(found.values()), sum(n for p, n in found.items() if held[p] == most[p[0]]),
               sum(n * held[p] for p, n in found.items()),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


def test_fragments_join_in_any_nesting(files):
    aligner = Aligner(*files)
    text = " ".join(t for t in TEXTS if t and "▁" not in t)
    want = next(aligner.digests([text]))
    rng = random.Random(1)
    for length in (1, 7, 50):
        row = [aligner.part_fragment(*part) for part in aligner.parts(text, length)]
        while len(row) > 1:
            i = rng.randrange(len(row) - 1)
            row[i:i + 2] = [row[i].then(row[i + 1])]
        got = digest(whole(row[0]))
        assert got[:5] == want[:5] and all(np.array_equal(x, y) for x, y in zip(got[5:], want[5:]))


@pytest.mark.parametrize("part_chars", [100_000, 12])
def test_odd_texts(spark, files, part_chars):
    rows = [*enumerate(TEXTS), (6, "the cat sat"), (None, "the cat")]
    docs = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, row string")
    got = align_documents(docs, *files, part_chars=part_chars).collect()
    assert sorted(map(tuple, got), key=str) == sorted(model(Aligner(*files), rows), key=str)
    assert align_documents(docs.limit(0), *files).isEmpty()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tables(spark, files, folder):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{folder}/documents.parquet")
    got = align_documents(docs, *files, part_chars=20_000).collect()
    want = model(Aligner(*files), [(r.doc_id, r.text) for r in docs.collect()])
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
