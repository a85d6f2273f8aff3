"""Joining texts whose shingle sets have a Jaccard similarity of at least 0.75, without misses.

Two such sets of sizes r and s differ in at most (r + s) / 7 shingles. Cut
the universe of shingle hashes into more segments than that, and by the
pigeonhole principle the two sets agree completely in some segments. So texts
are indexed by what they have in each segment:

* Sets are handled in bands of similar size, which fix the number of segments.
* A band may use some wide segments that also match when one shingle is
  missing (one-deletion neighbourhoods). One of them is worth two plain
  segments, yet costs an entry for each of its shingles. A cost estimate
  picks their number.
* There are more plain segments than needed, and each text leaves its
  cheapest-to-match ones out: empty ones and single shingles, which frequent
  passages fill. As the choice depends on a segment's content alone, two texts
  that agree in enough segments always keep a common one.

Texts that share an entry are candidates. Parity sketches, which never
overstate a difference, rule most pairs out; the others are compared by their
whole sets. Hundreds of similar texts would make a great many pairs, so first
each text is only compared with its likeliest partner, and then all pairs that
neither these links nor the sketches have settled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import components
from basketry.llm.shingles import mixed, shingle_set
from basketry.session import default_partitions, scratch_path

# Sizes of a band's sets differ by this factor at most.
BAND = 4 / 3
# Plain segments beyond the necessary ones, as a share of those.
SPARE = 0.25
# What an entry of one shingle or none costs, in entries: it may match unrelated texts.
WEAK_COST = 8
WIDE = 3
ENTRIES_PER_PART = 2_000_000
FLUSH_ENTRIES = 2_000_000
# The least width; sketches widen with their sets.
SKETCH_BITS = 1024
# Entries shared by more texts are compared in blocks of so many.
BLOCK = 2048
# Pairs per member up to which a group's pairs are all compared at once.
FEW_PAIRS = 4
FILTER_BITS = 1 << 23


def _differences(low: int, high: int) -> int:
    """The most shingles in which similar sets can differ, the smaller of low .. high."""
    return (high + high * 4 // 3) // 7


@lru_cache(maxsize=None)
def bands() -> np.ndarray:
    """The smallest size of each band."""
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append(max(sizes[-1] + 1, math.ceil(sizes[-1] * BAND)))
    return np.array(sizes)


@lru_cache(maxsize=None)
def allocation(band: int) -> tuple[np.ndarray, int, int] | None:
    """Segment bounds, the number of wide segments (which come first) and of plain ones to keep.

    None if similar sets of the band must be equal.
    """
    low, high = int(bands()[band]), int(bands()[band + 1]) - 1
    needed = _differences(low, high) + 1
    if needed == 1:
        return None

    def split(wide: int) -> tuple[int, int]:
        keep = needed - 2 * wide
        return keep, keep + int(SPARE * keep)

    def cost(wide: int) -> float:
        keep, plain = split(wide)
        size = (low + high) / 2 / (plain + WIDE * wide)
        weak = plain * math.exp(-size) * (1 + size) - (plain - keep)
        weak_wide = wide * math.exp(-size * WIDE) * (1 + size * WIDE) if plain or wide > 1 else 0
        return keep + wide * (1 + WIDE * size) + WEAK_COST * (max(0, weak) + weak_wide)

    wide = min({0, needed // 2}, key=cost)
    keep, plain = split(wide)
    widths = np.cumsum([WIDE] * wide + [1] * plain)
    bounds = [int(w) * (1 << 64) // int(widths[-1]) for w in widths[:-1]]
    return np.array(bounds, np.uint64), wide, keep


def entries(shingles: np.ndarray) -> np.ndarray:
    """What a set is indexed by: hashes that it shares with any similar, different set."""
    size, found = len(shingles), []
    if not size:
        return shingles
    own = int(np.searchsorted(bands(), size, "right")) - 1
    # A set meets smaller partners in the band below its own, too.
    for band in (own - 1, own):
        if band < 0 or band < own and size > (int(bands()[own]) - 1) * 4 // 3:
            continue
        if not (given := allocation(band)):
            continue
        bounds, wide, keep = given
        values = mixed(shingles + np.uint64(band))
        cuts = np.concatenate([[0], np.searchsorted(shingles, bounds), [size]])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        contents, counts = sums[cuts[1:]] - sums[cuts[:-1]], np.diff(cuts)
        salts = np.arange(len(counts), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        whole = mixed(contents + salts + np.uint64(band))
        found.append(whole[:wide])
        if wide:
            end = cuts[wide]
            segment = np.repeat(np.arange(wide), counts[:wide])
            found.append(mixed(contents[segment] - values[:end] + salts[segment]
                               + np.uint64(band)))
        if keep:
            plain = whole[wide:]
            found.append(plain[np.lexsort((plain, -counts[wide:]))[:keep]])
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def set_id(shingles: np.ndarray) -> int | None:
    """A hash of a whole set, as a signed 64-bit integer; None for the empty set."""
    if not len(shingles):
        return None
    total = mixed(mixed(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))
    return int(total.view(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    """Per hash value, whether an odd number of shingles has it; a power of two above their number."""
    width = max(SKETCH_BITS, 1 << len(shingles).bit_length())
    odd = np.bincount((mixed(shingles) % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches cut to the shortest one's width, by adding their halves up."""
    width = min(map(len, sketches))
    return np.array([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8))
                     for s in sketches])


def text_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id and sketch of every document (doc_id, text)."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), set_id(s), sketch(s)) for s in
                    map(shingle_set, (t.as_py() for t in batch.column("text")))]
            if rows:
                sizes, ids, sketches = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                     pa.array(ids, pa.int64()), pa.array(sketches, pa.binary())],
                    ["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.mapInArrow(summarise, "doc_id long, n_shingles long, set_id long, sketch binary")


def shared_entries(docs: DataFrame, parts: int) -> DataFrame:
    """Groups of sets that share an entry: ``shared`` (a hash of the group), ``size``, ``set_id``.

    Entries travel in blocks, one for each of ``parts`` parts of the index
    and batch, so Spark moves few rows, and a task looks for equal ones in one
    part at a time. Only the low half of an entry is kept: a chance match costs
    one comparison.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, found, owners, size = set(), [], [], 0

        def flush() -> pa.RecordBatch:
            hashes = np.concatenate(found)
            ids = np.repeat(np.array(owners, np.int64), [len(f) for f in found])
            part = (hashes >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            used, starts = np.unique(part[order], return_index=True)
            low = hashes[order].astype(np.uint32)
            return pa.RecordBatch.from_arrays([
                pa.array(used.astype(np.int32)),
                pa.array([x.tobytes() for x in np.split(low, starts[1:])], pa.binary()),
                pa.array([x.tobytes() for x in np.split(ids[order], starts[1:])], pa.binary())],
                ["part", "entries", "ids"])

        for batch in batches:
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py())
                own = set_id(shingles)
                if own is None or own in seen:
                    continue
                seen.add(own)
                found.append(entries(shingles))
                owners.append(own)
                size += len(found[-1])
                if size > FLUSH_ENTRIES:
                    yield flush()
                    # Copies are only dropped to save work; equal ids meet again below.
                    seen, found, owners, size = set(), [], [], 0
        if size:
            yield flush()

    def groups(hashes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch | None:
        order = np.argsort(hashes, kind="stable")
        hashes, ids = hashes[order], ids[order]
        same = hashes[1:] == hashes[:-1]
        several = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        hashes, ids = hashes[several], ids[several]
        order = np.lexsort((ids, hashes))
        hashes, ids = hashes[order], ids[order]
        fresh = np.ones(len(ids), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
        hashes, ids = hashes[fresh], ids[fresh]
        if not len(ids):
            return None
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        counts = np.diff(np.append(starts, len(ids)))
        names = mixed(np.add.reduceat(mixed(ids.view(np.uint64)), starts))
        # Similar texts share many entries; a group of the same members is needed once.
        once = np.zeros(len(starts), bool)
        once[np.unique(names, return_index=True)[1]] = True
        member = np.repeat(once & (counts > 1), counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(names, counts)[member].view(np.int64)),
             pa.array(np.repeat(counts, counts)[member]), pa.array(ids[member])],
            ["shared", "size", "set_id"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, hashes, ids = None, [], []
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("part", "entries", "ids"))):
                now = row[0].as_py()
                if now != part and hashes:
                    if found := groups(np.concatenate(hashes), np.concatenate(ids)):
                        yield found
                    hashes, ids = [], []
                part = now
                hashes.append(np.frombuffer(row[1].as_py(), np.uint32))
                ids.append(np.frombuffer(row[2].as_py(), np.int64))
        if hashes and (found := groups(np.concatenate(hashes), np.concatenate(ids))):
            yield found

    return (docs.select("text").mapInArrow(index, "part int, entries binary, ids binary")
            .repartition(parts, "part").sortWithinPartitions("part")
            .mapInArrow(match, "shared long, size long, set_id long").distinct())


def _whole_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """set_id and ``shingles`` of the sets in ``wanted`` (set_id, doc_id).

    A bit table of fixed size tells most documents that aren't wanted before
    their texts are cut into shingles; the join tells the rest.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = (wanted.select(place.alias("bit"))
             .groupBy(F.expr("bit div 32").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits")))
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    for row in words.toLocalIterator():
        table[row.word] = row.bits
    schema = pa.schema([("set_id", pa.int64()), ("shingles", pa.binary())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bit").to_numpy()
            hit = np.flatnonzero(table[bits // 32] >> (bits % 32).astype(np.uint32) & 1)
            for at in range(0, len(hit), 500):
                sets = [shingle_set(batch.column("text")[int(i)].as_py())
                        for i in hit[at:at + 500]]
                rows = [(set_id(s), s.tobytes()) for s in sets]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)),
                                                 schema=schema)

    built = docs.select("text", place.alias("bit")).mapInArrow(
        build, "set_id long, shingles binary")
    return built.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def _likely_pairs(members: DataFrame, every: bool) -> DataFrame:
    """Pairs ``a`` < ``b`` of sets in a group that their sketches don't rule out.

    ``members`` has shared, size, set_id, n, sketch and root. With ``every``,
    all pairs of different roots are returned. Otherwise a group with many
    pairs for its size only gives each set's likeliest partner, and a row
    with its ``shared`` as ``a`` and no ``b`` says that it is still open.
    """
    own = F.expr("cast(pmod(xxhash64(set_id), blocks) as int)")
    dealt = (members.withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
             .withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("shared", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j"), "set_id", "n", "sketch", "root")
             .repartition("shared", "i", "j").sortWithinPartitions("shared", "i", "j", "set_id"))

    def pairs(shared: int, ids: np.ndarray, sizes: np.ndarray, bits: np.ndarray,
              roots: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        found, best, many = [], [], False
        for at in range(len(ids)):
            apart = np.bitwise_count(bits ^ bits[at]).sum(1, dtype=np.int64)
            spare = sizes + sizes[at] - 7 * apart
            likely = ((spare >= 0) & (roots != roots[at])
                      & (4 * np.minimum(sizes, sizes[at]) >= 3 * np.maximum(sizes, sizes[at])))
            hit = np.flatnonzero(likely)
            if len(hit):
                best.append((hit[np.argmax(spare[hit])], at))
            if not many:
                found += [(i, at) for i in hit[hit < at]]
                many = not every and len(found) > FEW_PAIRS * len(ids)
        chosen = np.array(best if many else found, np.int64).reshape(-1, 2)
        a, b = ids[chosen].min(1), ids[chosen].max(1)
        return np.append(a, shared) if many else a, [*b.tolist(), *[None] * many]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def found() -> Iterator[pa.RecordBatch]:
            ids, sizes, sketches, roots = zip(*rows)
            bits = _folded(sketches)
            a, b = pairs(key[0], np.array(ids), np.array(sizes), bits, np.array(roots))
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, pa.int64())],
                                                 ["a", "b"])

        for batch in batches:
            for shared, i, j, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (shared, i, j) != key and rows:
                    yield from found()
                    rows = []
                key = shared, i, j
                rows.append(row)
        if rows:
            yield from found()

    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * common >= 75 * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(
        verify, "a long, b long")


def similar_texts(docs: DataFrame) -> DataFrame:
    """Every document with its class of similar texts.

    ``docs`` has ``doc_id`` and ``text``. A text's set holds its distinct
    shingles of five words; a shorter text is one shingle, and a null text or
    one without words has none and is similar to nothing. Returns doc_id,
    n_shingles and component_id, the smallest doc_id reachable through similar
    texts. Rows that repeat a doc_id all appear; a null doc_id counts as
    larger than any other.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "similar")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stored("sets", text_sets(docs))
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(default_partitions(spark), total // ENTRIES_PER_PART + 1)
    shared = stored("shared", shared_entries(docs, parts))
    first = sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"),
        F.min("sketch").alias("sketch"))
    members = shared.join(first.drop("doc_id"), "set_id")
    likely = stored("pairs", _likely_pairs(members.withColumn("root", F.col("set_id")),
                                           every=False))
    pairs, still_open = likely.where("b is not null"), likely.where("b is null")
    # Whoever has any likely partner is in some pair.
    paired = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = stored("wanted", paired.join(first.select("set_id", "doc_id"), "set_id"))
    whole = stored("whole", _whole_sets(docs, wanted))
    roots = stored("roots", components(_linked(pairs, whole)))
    if not still_open.isEmpty():
        # Only members with partners matter, and only between what isn't linked yet.
        rest = (shared.join(still_open.select(F.col("a").alias("shared")), "shared", "left_semi")
                .join(paired, "set_id", "left_semi")
                .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                .withColumn("root", F.coalesce("root", "set_id"))
                .join(first.drop("doc_id"), "set_id"))
        more = _linked(stored("rest", _likely_pairs(rest, every=True)), whole)
        # Roots stand for all that is linked already.
        roots = components(more.unionByName(
            roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    classes = first.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    least = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(least, "root").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those similar to a row of smaller doc_id, all columns kept.

    Rows with a null doc_id stay. If rows with different texts share a doc_id,
    they go only if each of them would.
    """
    dropped = (similar_texts(docs).groupBy("doc_id")
               .agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("gone"))
               .where("gone").select(F.col("doc_id").alias("_gone")))
    return docs.join(dropped, docs["doc_id"] == dropped["_gone"], "left_anti")
