"""Benchmark passages in documents against a plain search, on small rows made up for the test."""

import os
import re

import pytest

from basketry.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


def search(docs, items, window=10):
    """The plain way: every window of every item at every place of every document."""
    windows = {}
    for item, text in items:
        item_words = words(text)
        size = min(window, len(item_words))
        for i in range(len(item_words) - size + 1 if size else 0):
            windows.setdefault(tuple(item_words[i:i + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    for doc, text in docs:
        found, hit, doc_words = set(), set(), words(text)
        for size in sizes:
            for i in range(len(doc_words) - size + 1):
                holders = windows.get(tuple(doc_words[i:i + size]))
                if holders:
                    found |= holders
                    hit |= set(range(i, i + size))
        yield doc, len(doc_words), len(hit), sorted(str(i) for i in found if i is not None)


def compare(docs, items):
    got = [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in find_contamination(docs, items).collect()]
    want = list(search(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect()))
    assert sorted(got, key=str) == sorted(want, key=str)
    return got


def test_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    edge = " ".join(f"p{i}" for i in range(15, 25))
    texts = [None, "", "...", passage, passage.upper() + "!", f"Before it: {edge}", f"{edge[:-1]} cut short",
             "to be, or not to be", "so to be or not", "É p1", "é", f"{passage} x {passage} {passage}",
             "again " * 30, "one two three four five six seven eight nine ten " * 3]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)]
                                 + [(3, passage, "own"), (3, "other text", "own"), (None, passage, "own")],
                                 "doc_id long, text string, window string")
    items = spark.createDataFrame(
        [(1, passage, 0), (2, edge + " more", 0), (10, "or NOT to be", 0), (11, "é", 0), (12, None, 0),
         (13, " ", 0), (14, "again " * 12, 0), (2, "so to", 0), (None, "not to be", 0),
         (15, "six seven eight nine ten one two", 0)], "item_id long, text string, place int")
    got = {r[0]: r[2:] for r in compare(docs, items) if r[0] not in (3, None)}
    assert got[5] == (10, ["1", "2"]) and got[6] == (0, [])
    compare(docs.limit(0), items)
    compare(docs, items.limit(0))
    compare(docs, items.where("item_id = 1"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tables(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = compare(*(spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark")))
    assert any(n_hit for _, _, n_hit, _ in got)
