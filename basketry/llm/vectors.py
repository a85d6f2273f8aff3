"""Near-duplicate embeddings through one search graph per shard.

Vectors are dealt into shards, each of which one task turns into a search graph
in the shared folder: centres with the vectors closest to each. Then every
vector is looked up in every shard, at all centres that score nearly as well as
its best one. How nearly is the search's beam. An audit, which first compares
some of a block's vectors with the entire shard, widens it if partners would be
missed. Cosines close to the threshold are taken again in double precision, and
the links are joined into components.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import components
from basketry.llm.graphs import Graph
from basketry.llm.storage import locate
from basketry.session import scratch_path

THRESHOLD = 0.95
SHARDS = 4
# Components of a shard's vectors, of which a task holds 12 bytes each, and of a task's queries.
SHARD_CELLS = 25_000_000
QUERY_CELLS = 25_000_000
# Scores held at once, and pairs verified at once.
BEAM_CELLS = 4_000_000
PAIRS = 100_000
AUDITED = 256
RECALL = 0.99
# Steps in which an audit widens the beam; no gap between two scores exceeds 2.
BEAMS = np.linspace(0, 2, 201)
# How far single precision may be off.
MARGIN = 1e-4


def _matrix(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that no square overflows or vanishes.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_graphs(vectors: DataFrame, folder: str, shards: int) -> list[tuple[str, int]]:
    """Write a graph for each shard of ``vectors`` (vec_id, embedding, copies).

    Vectors of each length have shards of their own. Returns the files and
    their vectors' length; only files of attempts that finished count.
    """
    fs, path = locate(folder)
    fs.create_dir(path, recursive=True)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, []

        def save() -> pa.RecordBatch:
            ids, copies, vectors = (np.concatenate(x) for x in zip(*held))
            order = np.random.default_rng(len(ids)).permutation(len(ids))
            unit = _unit(vectors[order])
            graph = Graph(unit.astype(np.float32))
            name = f"{folder}/{uuid.uuid4().hex}.npz"
            fs, path = locate(name)
            with fs.open_output_stream(path, compression=None) as out:
                np.savez(out, ids=ids[order], copies=copies[order], unit=unit, members=graph.members,
                         centres=graph.centres, starts=graph.starts)
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([unit.shape[1]])],
                                              ["file", "length"])

        for batch in batches:
            for part in np.unique(keys := batch.column("shard").to_numpy()):
                if part != shard and held:
                    yield save()
                    held = []
                shard = part
                rows = batch.filter(pa.array(keys == part))
                held.append((rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy(),
                             _matrix(rows.column("embedding"))))
        if held:
            yield save()

    stored = f"{folder}/files"
    shard = F.size("embedding") * F.lit(shards).cast("long") + F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    (vectors.withColumn("shard", shard)
     .repartitionByRange(shards, "shard").sortWithinPartitions("shard", "vec_id")
     .mapInArrow(build, "file string, length long").write.parquet(stored))
    return sorted(map(tuple, vectors.sparkSession.read.parquet(stored).collect()))


def _load(file: str) -> tuple[Graph, dict]:
    fs, path = locate(file)
    with fs.open_input_file(path) as source:
        data = dict(np.load(source))
    graph = object.__new__(Graph)
    graph.members, graph.centres, graph.starts = data["members"], data["centres"], data["starts"]
    graph.vectors = data["unit"].astype(np.float32)[graph.members]
    return graph, data


def compare(nodes: np.ndarray, queries: np.ndarray,
            least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs (query, node) with a score of ``least`` or more and their scores, some at a time."""
    width = max(1, min(len(nodes), int(BEAM_CELLS ** 0.5)))
    step = max(1, BEAM_CELLS // width)
    for start in range(0, len(queries), step):
        for first in range(0, len(nodes), width):
            scores = queries[start:start + step] @ nodes[first:first + width].T
            query, node = np.nonzero(scores >= least)
            if len(query):
                yield query + start, node + first, scores[query, node]


def look_up(graph: Graph, queries: np.ndarray, least: float,
            beam: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The same for the nodes at centres that score at most ``beam`` below a query's best centre."""
    centre, query = graph.opened(queries, beam)
    opened, first = np.unique(centre, return_index=True)
    for at, asked in zip(opened, np.split(query, first[1:])):
        start, end = graph.starts[at:at + 2]
        for row, node, score in compare(graph.vectors[start:end], queries[asked], least):
            yield asked[row], graph.members[start + node], score


def audited_beam(graph: Graph, queries: np.ndarray, least: float) -> float:
    """The beam that finds enough of some queries' partners, each query counting the same.

    It is never less than what a partner's score differs by in a random
    direction, as the queries looked at may have no partners.
    """
    apart = 2 * (1 - least) ** 0.5
    usual = min(2.0, 2 * apart / queries.shape[1] ** 0.5)
    some = queries[np.random.default_rng(len(queries)).permutation(len(queries))[:AUDITED]]
    gaps = np.searchsorted(BEAMS, graph.gaps(some))
    counts = np.zeros((len(some), len(BEAMS) + 1))
    for query, node, score in compare(graph.vectors, some, least):
        # A query's own vector is always found and says nothing of others.
        query, node = (x[score < 1 - MARGIN] for x in (query, node))
        centre = np.searchsorted(graph.starts, node, "right") - 1
        counts += np.bincount(query * counts.shape[1] + gaps[query, centre],
                              minlength=counts.size).reshape(counts.shape)
    found = counts[counts.any(1)].cumsum(1)
    if not len(found):
        return usual
    enough = np.argmax((found / found[:, -1:]).mean(0) >= RECALL)
    return max(usual, BEAMS[min(enough, len(BEAMS) - 1)])


def partners(graph: Graph, unit: np.ndarray, queries: np.ndarray,
             threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, node) whose cosine reaches ``threshold``, some at a time."""
    single, least = queries.astype(np.float32), threshold - MARGIN
    for query, node, score in look_up(graph, single, least, audited_beam(graph, single, least)):
        linked = score >= threshold + MARGIN
        close = np.flatnonzero(~linked)
        for i in range(0, len(close), PAIRS):
            some = close[i:i + PAIRS]
            linked[some] = np.einsum("ij,ij->i", queries[query[some]], unit[node[some]]) >= threshold
        yield query[linked], node[linked]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the smallest place each place leads to, after links ``a``-``b`` were added."""
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for at in (a, b, root[a], root[b]):
            np.minimum.at(new, at, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id of the links ``a``-``b`` with the smallest that these links lead to."""
    ids, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[:len(a)], places[len(a):]
    return ids, ids[_merge(np.arange(len(ids)), a, b)]


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every vector with its number of partners and its component.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors are linked if their
    cosine is ``threshold`` or more; only vectors of the same length are
    compared. Those that are null, empty or zero or hold null or non-finite
    components have no partners. Returns vec_id, n_links (other rows linked to it),
    component_id (the smallest vec_id reachable, its own included) and kept
    (vec_id = component_id). Equal vectors are searched for once. The number
    of links found is a lower bound where a search misses some.
    """
    spark = vectors.sparkSession
    folder = scratch_path(spark, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.expr("size(embedding) > 0 AND exists(embedding, x -> x != 0) AND forall(embedding, "
                    "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    good = rows.where("vec_id is not null").where(usable)
    singles = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                          F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias(
        "copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    cells = distinct.agg(F.sum(F.size("embedding"))).first()[0]
    if not cells:
        return singles
    files = build_graphs(distinct, f"{folder}/graphs", max(SHARDS, cells // SHARD_CELLS + 1))

    def look_up_all(batch: pa.Table, files: list[str]) -> pa.RecordBatch:
        """Link counts of vectors of one length, and the smallest vec_id that their links lead to."""
        ids, queries = batch["vec_id"].to_numpy(), _unit(_matrix(batch["embedding"]))
        links, held = batch["copies"].to_numpy() - 1, [(ids[:0], ids[:0])]
        for file in files:
            graph, data = _load(file)
            # Queries, then nodes. Most links of a dense group join what is joined already.
            both = np.concatenate([ids, data["ids"]])
            root, new, waiting = np.arange(len(both)), [], 0
            for query, node in partners(graph, data["unit"], queries, threshold):
                other = ids[query] != data["ids"][node]
                np.add.at(links, query[other], data["copies"][node[other]])
                apart = root[query] != root[len(ids) + node]
                new.append((query[apart], len(ids) + node[apart]))
                waiting += len(new[-1][0])
                if waiting > len(both) + 10 * PAIRS:
                    root, new, waiting = _merge(root, *map(np.concatenate, zip(*new))), [], 0
            if new:
                root = _merge(root, *map(np.concatenate, zip(*new)))
            joined = np.flatnonzero(root != np.arange(len(both)))
            held.append((both[joined], both[root[joined]]))
        found, roots = _forest(*map(np.concatenate, zip(*held)))
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([ids, found])),
            pa.array([*links.tolist(), *[None] * len(found)], pa.int64()),
            pa.array(np.concatenate([ids, roots]))], ["vec_id", "n_links", "root"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task's queries are held together, so that it loads each graph once.
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            lengths = np.asarray(pc.list_value_length(table["embedding"]))
            for length in np.unique(lengths):
                yield look_up_all(table.filter(pa.array(lengths == length)),
                                  [file for file, n in files if n == length])

    # Every task loads every graph, so there are no more tasks than can run at once or must be.
    (distinct.repartition(max(spark.sparkContext.defaultParallelism, cells // QUERY_CELLS + 1), "vec_id")
     .mapInArrow(search, "vec_id long, n_links long, root long").write.parquet(f"{folder}/found"))
    found = spark.read.parquet(f"{folder}/found")
    roots = components(found.select("vec_id", "root")).withColumnRenamed("node", "first")
    counts = found.where("n_links is not null").select(F.col("vec_id").alias("first"), "n_links")
    known = distinct.select("embedding", F.col("vec_id").alias("first")).join(counts, "first").join(
        roots, "first", "left")
    linked = good.join(known, "embedding").select(
        "vec_id", "n_links", F.coalesce("root", "first").alias("component_id"))
    rest = singles.join(linked.select("vec_id").distinct(), "vec_id", "left_anti")
    return linked.withColumn("kept", F.expr("vec_id = component_id")).unionByName(rest)
