"""Binary token files that give up single documents.

A file is a row of independent Zstandard frames, one per document, followed by
a seek table in the public seekable format: a skippable frame that lists each
frame's compressed size, raw size and checksum (the low half of its XXH64). A
frame holds the document's token ids as little-endian unsigned 32-bit
integers. A reader fetches the table from the file's end and then only the
frames it wants; any Zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.encoding import slices, spaceless_encoder
from basketry.llm.storage import locate

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("raw", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
# A document of more ids takes several frames; sizes in the table have 32 bits.
FRAME_IDS = 16 << 20
READ_AHEAD = 4 << 20
INDEX = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("frame", pa.int64()),
                   ("frames", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class CorruptFrame(ValueError):
    """A file without a seek table, or a frame that does not match its checksum."""


class TokenWriter:
    """Writes one token file."""

    def __init__(self, uri: str) -> None:
        fs, path = locate(uri)
        self.out = fs.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.table: list[tuple[int, int, int]] = []

    def add(self, ids: np.ndarray) -> tuple[int, int]:
        """Append a document; returns its first frame and its number of frames."""
        first = len(self.table)
        for at in range(0, max(len(ids), 1), FRAME_IDS):
            raw = ids[at:at + FRAME_IDS].astype("<u4").tobytes()
            packed = self.compressor.compress(raw)
            self.out.write(packed)
            self.table.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        return first, len(self.table) - first

    def close(self) -> None:
        table = np.array(self.table, ENTRY).tobytes()
        footer = FOOTER.pack(len(self.table), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)))
        self.out.write(table + footer)
        self.out.close()


class TokenReader:
    """Reads documents of one token file by frame number."""

    def __init__(self, uri: str) -> None:
        fs, path = locate(uri)
        self.source = fs.open_input_file(path)
        size = self.source.size()
        count, _, magic = FOOTER.unpack(self.source.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise CorruptFrame(f"{uri} has no seek table")
        length = count * ENTRY.itemsize
        self.uri = uri
        self.table = np.frombuffer(
            self.source.read_at(length, size - FOOTER.size - length), ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()
        self.block, self.block_start, self.next_frame = b"", 0, -1

    def _packed(self, frame: int) -> bytes:
        start, end = int(self.offsets[frame]), int(self.offsets[frame + 1])
        if not self.block_start <= start <= end <= self.block_start + len(self.block):
            # Read ahead only while frames are asked for in a row.
            ahead = READ_AHEAD if frame == self.next_frame else 0
            length = min(max(end - start, ahead), int(self.offsets[-1]) - start)
            self.block, self.block_start = self.source.read_at(length, start), start
        self.next_frame = frame + 1
        return self.block[start - self.block_start:end - self.block_start]

    def read(self, frame: int, frames: int = 1) -> np.ndarray:
        """The ids of the document in ``frames`` frames from ``frame`` on, checked."""
        parts = []
        for at in range(frame, frame + frames):
            size = int(self.table["raw"][at])
            raw = self.decompressor.decompress(self._packed(at)) if size else b""
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.table["checksum"][at]:
                raise CorruptFrame(f"frame {at} of {self.uri} does not match its checksum")
            parts.append(np.frombuffer(raw, "<u4"))
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def close(self) -> None:
        self.source.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files below ``folder``, in ascending doc_id order.

    ``tokenizer`` is the text of a tokenizer file that drops white space.
    ``end_id`` closes every document, so a null or empty text is one id. Rows
    that share a doc_id all appear, ordered by text; null ids come first.

    Returns the index, stored in the folder: doc_id, file, frame, frames,
    start (ids before it in the file) and n_tokens. Each task attempt writes
    a file of its own name. Only files of attempts that finished enter the
    index, so a lost executor leaves nothing worse than an unused file.
    """
    spark = docs.sparkSession
    fs, path = locate(folder)
    fs.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, start, rows = spaceless_encoder(tokenizer), None, 0, []
        name = f"{uuid.uuid4().hex}.zst"
        for batch in batches:
            doc_ids, texts = (batch.column(c).to_pylist() for c in ("doc_id", "text"))
            for cut in slices(texts):
                for doc_id, tokens in zip(doc_ids[cut], encoder.encode(texts[cut])):
                    writer = writer or TokenWriter(f"{folder}/{name}")
                    tokens = np.append(tokens, np.uint32(end_id))
                    rows.append((doc_id, name, *writer.add(tokens), start, len(tokens)))
                    start += len(tokens)
        if writer:
            # The index may name a file only once it is whole.
            writer.close()
            for at in range(0, len(rows), 10_000):
                columns = map(pa.array, zip(*rows[at:at + 10_000]), INDEX.types)
                yield pa.RecordBatch.from_arrays(list(columns), schema=INDEX)

    index = f"{folder}/index"
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, "doc_id long, file string, frame long, frames int, start long, "
                        "n_tokens long")
     .write.parquet(index))
    return spark.read.parquet(index)


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read the documents that ``index`` lists from their files below ``folder``.

    Returns doc_id, file, start (ids before it in the file), ``ids`` (the
    document's ids as little-endian unsigned 32-bit integers), n_tokens and
    ids_crc32. Filter the index first to read single documents.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            rows, size = [], 0
            for row in batch.to_pylist():
                if row["file"] != name:
                    if reader:
                        reader.close()
                    name, reader = row["file"], TokenReader(f"{folder}/{row['file']}")
                raw = reader.read(row["frame"], row["frames"]).tobytes()
                rows.append((row["doc_id"], name, row["start"], raw, len(raw) // 4,
                             zlib.crc32(raw)))
                size += len(raw)
                if size > READ_AHEAD:
                    yield pa.RecordBatch.from_arrays(
                        list(map(pa.array, zip(*rows), READ.types)), schema=READ)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, zip(*rows), READ.types)), schema=READ)
        if reader:
            reader.close()

    return index.mapInArrow(read, "doc_id long, file string, start long, ids binary, "
                                  "n_tokens long, ids_crc32 long")


READ = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("start", pa.int64()),
                  ("ids", pa.binary()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def file_offsets(index: DataFrame) -> DataFrame:
    """Per file, ``before``: the ids in all files of smaller doc_ids. One row per file."""
    files = index.groupBy("file").agg(F.min(F.struct("doc_id", "file")).alias("first"),
                                      F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))
                        .alias("before"))


def corpus_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``docs`` as token files, read them back and locate each document in the corpus.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, the last two taken from the files as read.
    """
    index = write_token_files(docs, folder, tokenizer, end_id)
    found = read_token_files(index, folder).drop("ids")
    return found.join(file_offsets(index), "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
