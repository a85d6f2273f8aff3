"""Exact deduplication of whole texts by Grace hashing.

Spark's shuffle is the first partitioning: equal texts meet in one task, after
each input task has combined its own copies, so a text with any number of
copies sends one row per input task. A task gathers its texts in a hash table.
When that outgrows its memory bound, the records go to spill files by further
digits of their hash, and each file is then treated the same way.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import locate
from basketry.session import scratch_path

TABLE_BYTES = 64 << 20
FAN_OUT = 16
BATCH_BYTES = 8 << 20
# What a table entry takes besides its text.
ENTRY_BYTES = 200
RECORDS = pa.schema([("content", pa.binary()), ("digest", pa.binary()),
                     ("keep_id", pa.int64()), ("group_size", pa.int64())])
GROUPS = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])

Record = tuple[bytes, bytes, int | None, int]


def _contents(batch: pa.RecordBatch) -> list[bytes]:
    """Texts in UTF-8 with A-Z in lower case; null becomes empty."""
    text = pc.fill_null(batch.column("text"), "")
    return pc.ascii_lower(text).cast(pa.binary()).to_pylist()


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


class ContentTable:
    """Groups of equal contents. A dict is an open-addressing table; it compares whole keys."""

    def __init__(self) -> None:
        self.groups: dict[bytes, list] = {}
        self.bytes = 0

    def add(self, record: Record) -> None:
        content, digest, keep_id, size = record
        group = self.groups.get(content)
        if group is None:
            self.groups[content] = [digest, keep_id, size]
            self.bytes += len(content) + ENTRY_BYTES
        else:
            group[1] = _larger(group[1], keep_id)
            group[2] += size

    def take(self) -> Iterator[Record]:
        """Hand over all groups and empty the table."""
        groups, self.groups, self.bytes = self.groups, {}, 0
        for content, (digest, keep_id, size) in groups.items():
            yield content, digest, keep_id, size


def _batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record[0])
        if size >= BATCH_BYTES or len(rows) >= 10_000:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), RECORDS.types)),
                                             schema=RECORDS)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), RECORDS.types)),
                                         schema=RECORDS)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in RECORDS.names))


def _grace(records: Iterable[Record], folder: str, limit: int, depth: int = 0) -> Iterator[Record]:
    """Combine records of equal content, spilling whenever the table outgrows ``limit`` bytes.

    A table of one text is never split, so this ends: different contents have
    different digests and part at some depth.
    """
    table, records = ContentTable(), iter(records)
    for record in records:
        table.add(record)
        if table.bytes > limit and len(table.groups) > 1:
            break
    else:
        yield from table.take()
        return
    fs, base = locate(f"{folder}/{uuid.uuid4().hex}")
    fs.create_dir(base, recursive=True)
    try:
        paths = [f"{base}/{i}.arrow" for i in range(FAN_OUT)]
        sinks = [pa.ipc.new_stream(fs.open_output_stream(p), RECORDS) for p in paths]
        files = [ContentTable() for _ in paths]

        def spill(record: Record) -> None:
            # Two digits to a byte; the shuffle used another hash.
            at = record[1][depth // 2] >> 4 * (depth % 2) & FAN_OUT - 1
            files[at].add(record)
            if files[at].bytes > limit // FAN_OUT:
                for batch in _batches(files[at].take()):
                    sinks[at].write_batch(batch)

        for record in table.take():
            spill(record)
        for record in records:
            spill(record)
        for sink, rest in zip(sinks, files):
            for batch in _batches(rest.take()):
                sink.write_batch(batch)
            sink.close()
        for path in paths:
            with fs.open_input_stream(path) as source:
                yield from _grace(_records(pa.ipc.open_stream(source)), folder, limit, depth + 1)
            fs.delete_file(path)
    finally:
        fs.delete_dir(base)


def duplicate_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct text: ``digest`` (SHA-256), ``keep_id`` (largest doc_id), ``group_size``.

    ``docs`` has ``doc_id`` and ``text``. Texts are equal when identical after
    lower-casing A-Z; null counts as empty. A task holds ``table_bytes`` of
    texts at most, or one text.
    """
    spill_folder = scratch_path(docs.sparkSession, "grace")

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable()
        for batch in batches:
            for content, doc_id in zip(_contents(batch), batch.column("doc_id").to_pylist()):
                table.add((content, hashlib.sha256(content).digest(), doc_id, 1))
                if table.bytes > table_bytes:
                    yield from _batches(table.take())
        yield from _batches(table.take())

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for _, *row in _grace(_records(batches), spill_folder, table_bytes):
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), GROUPS.types)),
                                                 schema=GROUPS)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), GROUPS.types)),
                                             schema=GROUPS)

    records = "content binary, digest binary, keep_id long, group_size long"
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(combine, records)
            .repartition("digest")
            .mapInArrow(group, "digest binary, keep_id long, group_size long"))


def text_hash() -> Column:
    """Tells the texts of rows that share a doc_id apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def digests(docs: DataFrame) -> DataFrame:
    """Per document its ``doc_id``, a ``text_hash`` and the normalised text's ``digest``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed = [hashlib.sha256(c).digest() for c in _contents(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(hashed, pa.binary())],
                ["doc_id", "text_hash", "digest"])

    return (docs.select(F.col("doc_id").cast("long"), "text", text_hash().alias("text_hash"))
            .mapInArrow(digest, "doc_id long, text_hash long, digest binary"))


def mark_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every document with its group of equal texts.

    Returns ``doc_id``, ``keep_id`` (the row that stays: the largest doc_id of
    the group), ``group_size``, ``kept``, ``text_sha256`` of the normalised text
    and ``text_hash`` of the text as it is. Rows that repeat a doc_id count singly, so all copies of a kept row
    are kept; a null doc_id loses to any other and stays only in a group that
    has no other. Only groups of several documents are joined back, so the
    join's one heavy side is the list of documents, which Spark can split.
    """
    several = duplicate_groups(docs, table_bytes).where("group_size > 1")
    joined = digests(docs).join(several, "digest", "left")
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep.alias("keep_id"), size.alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"), "text_hash")


def drop_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row of ``docs`` for each different text, with all its columns: the largest doc_id.

    Rows that agree in doc_id and text are copies too, and one of them stays.
    """
    kept = mark_duplicates(docs, table_bytes).where("kept").select(
        "doc_id", "text_hash").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id").cast("long").alias("id"), text_hash().alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
