"""Find benchmark passages inside training documents.

Benchmark items are cut into windows of ten words. A window can only occur
where all its shingles of five words do, so it is looked up by the one that is
rarest in the documents: most windows then have few places to check, or none.
A place counts when the document is long enough there and shingles that cover
the whole window stand in a row. Shingles are compared as text, so there are
no false hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import scratch_path

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII other than digits and small letters parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """A text's words, with A-Z in lower case; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def item_windows(items: DataFrame, window: int = WINDOW_WORDS,
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``item_id``, ``window`` (its text), its ``size`` in words and its ``shingles``.

    An item shorter than a window is one window, and one shorter than a
    shingle one shingle. ``shingles`` lists each one's offset in the window
    and text.
    """
    return (items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
            .withColumn("size", F.least(F.size("words"), F.lit(window)))
            .withColumn("start", F.explode(F.expr("sequence(1, size(words) - size + 1)")))
            .withColumn("words", F.expr("slice(words, start, size)"))
            .select("item_id", F.array_join("words", " ").alias("window"), "size", F.expr(
                f"transform(sequence(0, size - least(size, {shingle})), o -> struct(o as offset, "
                f"array_join(slice(words, o + 1, {shingle}), ' ') as shingle))").alias("shingles")))


def _places(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """A row for every word of every document with the shingles of ``sizes`` words that start there.

    One more row follows each document's last word. Its ``shingle`` is null
    and its ``place`` the number of words, so that no document is lost.
    """
    longest = max(sizes, default=1)
    following = [F.expr(f"slice(words, {i + 1}, greatest(size(words), 1))").alias(f"w{i}")
                 for i in range(1, longest)]
    ended = F.concat("words", F.array(F.lit(None).cast("string"))).alias("w0")
    rows = (docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        words_of(F.col("text")).alias("words"))
            .select("doc_id", "text_key", F.size("words").alias("n_words"), ended, *following)
            .select("doc_id", "text_key", "n_words",
                    F.posexplode(F.arrays_zip(*[f"w{i}" for i in range(longest)]))
                    .alias("place", "w")))
    shingles = [F.when(F.col(f"w.w{size - 1}").isNotNull(),
                       F.concat_ws(" ", *[f"w.w{i}" for i in range(size)])) for size in sizes]
    if len(shingles) == 1:
        return rows.select("doc_id", "text_key", "n_words", "place", shingles[0].alias("shingle"))
    return rows.select("doc_id", "text_key", "n_words", "place",
                       F.explode_outer(F.array_compact(F.array(*shingles))).alias("shingle"))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                       shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Every document with the benchmark windows that occur in it.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored, whatever their names. Returns one row
    for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    an occurrence of any window), ``n_items`` and ``item_ids`` (items with an
    occurring window, sorted as strings).

    Null and empty texts have no words. Items that share an ``item_id`` count
    as one; items without one mark words but aren't listed. Documents may
    share a ``doc_id`` or have none. Empty tables are fine.

    The documents are read and cut into words once. What they share with the
    benchmark is stored in the shared folder and decides everything else. The
    benchmark's shingles go to every executor only while Spark's own size
    limit for that holds; beyond it both sides are shuffled.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "contamination")
    item_windows(items, window, shingle).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    sizes = [row[0] for row in windows.select(F.least("size", F.lit(shingle))).distinct().collect()]
    parts = windows.dropDuplicates(["window"]).select("window", "size",
                                                      F.explode("shingles").alias("part"))
    parts = parts.select("window", "size", "part.*")
    known = parts.select("shingle").distinct().withColumn("known", F.lit(True))
    (_places(docs, sizes or [1]).join(known, "shingle", "left")
     .where("known or place = n_words").drop("known").write.parquet(f"{folder}/shared"))
    shared = spark.read.parquet(f"{folder}/shared")

    doc = ["doc_id", "text_key"]
    ends, places = shared.where("place = n_words"), shared.where("place < n_words").distinct()
    found = _occurrences(places, parts, shingle)

    earlier = (Window.partitionBy(*doc).orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hits = (found.withColumn("fresh", F.greatest(F.col("end") - reached, F.lit(0)))
            .groupBy(*doc).agg(F.sum("fresh").alias("n_hit")))
    listed = (found.select(*doc, "window").distinct()
              .join(windows.select("window", "item_id").distinct(), "window")
              .groupBy(*doc).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string")))
                                 .alias("item_ids")))
    rows = ends.select(*doc, "n_words")
    for part in (hits, listed):
        part = part.withColumnsRenamed({c: f"_{c}" for c in doc})
        same = [rows[c].eqNullSafe(part[f"_{c}"]) for c in doc]
        rows = rows.join(part, same, "left").drop(*[f"_{c}" for c in doc])
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return rows.select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                       F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                       F.size(item_ids).cast("long").alias("n_items"), item_ids.alias("item_ids"))


def _occurrences(places: DataFrame, parts: DataFrame, shingle: int) -> DataFrame:
    """Where windows occur: ``doc_id``, ``text_key``, ``start``, ``end`` and ``window``."""
    counts = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("rows"))
    # A window with a shingle that no document has is dropped: its rarest one joins nothing.
    rarest = (parts.join(counts, "shingle", "left").groupBy("window", "size")
              .agg(F.min_by(F.struct("offset", "shingle"),
                            F.struct(F.coalesce("rows", F.lit(0)), "offset")).alias("rare"))
              .select("window", "size", "rare.*"))
    # Shingles side by side, and the last one, cover a window.
    cover = parts.where(f"offset % {shingle} = 0 or offset = size - least(size, {shingle})")
    needed = cover.groupBy("window").agg(
        F.collect_list(F.struct("offset", "shingle")).alias("cover"))
    start = F.col("place") - F.col("offset")
    likely = (places.join(rarest, "shingle")
              .select("doc_id", "text_key", "n_words", start.alias("start"), "window", "size")
              .where("start >= 0 and start + size <= n_words")
              .join(needed, "window")
              .withColumn("wanted", F.size("cover")).withColumn("part", F.explode("cover"))
              .select("doc_id", "text_key", "start", "size", "window", "wanted",
                      (F.col("start") + F.col("part.offset")).alias("at"),
                      F.col("part.shingle").alias("needs")))
    there = places.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "place",
                          "shingle")
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
            & (F.col("at") == F.col("place")) & (F.col("needs") == F.col("shingle")))
    return (likely.join(there, same)
            .groupBy("doc_id", "text_key", "start", "size", "window", "wanted")
            .agg(F.count(F.lit(1)).alias("present")).where("present = wanted")
            .select("doc_id", "text_key", "start", (F.col("start") + F.col("size")).alias("end"),
                    "window"))
