"""Packing tokenised documents into fixed windows with hardly any padding.

Documents longer than a window fill whole windows first; what remains of each
is shorter. How to combine those remainders depends only on how many there are
of each length, a table of one row per length whatever the corpus size. A plan
is made from it by minimum bin slack: for the longest remaining length, a
subset-sum table kept as a bitset finds which other lengths fill its window
best, and that window is repeated while pieces last. If it still has slack,
one more piece is cut to fill it. Every piece then looks its place up by its
length and its number among pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.encoding import slices, spaced_encoder
from basketry.llm.ranks import number_rows
from basketry.session import scratch_path

WINDOW = 1024
PIECE_BUCKETS = 64
RANKS = 1 << 48


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, at most ``counts`` of each, whose sum comes closest to ``room``.

    Bit t of ``reach`` says that some multiset sums to t. Multiplicities are
    added in doubling steps, and the bitset before each step is kept, so the
    chosen sum can be traced back to the steps that made it.
    """
    mask, reach, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reach >> room:
            taken = min(times, left)
            steps.append((length, taken, reach))
            reach |= reach << length * taken & mask
            left, times = left - taken, times * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + taken
            total -= length * taken
    return chosen


def plan_windows(counts: dict[int, int], window: int = WINDOW) -> np.ndarray:
    """Where the pieces of each length go.

    ``counts`` maps a length (1 .. ``window``) to its number of pieces. A row
    covers the pieces of ``length`` numbered ``low`` to ``high`` - 1, dealt
    ``each`` to a window from ``sequence`` on and from ``offset`` in it. If
    ``cut`` is set, only so many ids of a piece go there; the rest counts as
    a piece of the shorter length from number ``rest`` on. Rows are sorted
    by length and number.
    """
    left = {n: c for n, c in counts.items() if c}
    used, made = dict.fromkeys(range(1, window + 1), 0), dict(counts)
    rows, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = best_fill({n: c for n, c in left.items() if c}, window - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        slack = window - sum(n * c for n, c in chosen.items())
        repeats = min(left[n] // c for n, c in chosen.items())
        donor = 0
        if slack:
            rest = {n: left[n] - chosen.get(n, 0) for n in left if n > slack}
            donor = max((n for n, c in rest.items() if c > 0), default=0)
            if donor:
                each = {**chosen, donor: chosen.get(donor, 0) + 1}
                repeats = min(left[n] // c for n, c in each.items())
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], used[length] + each * repeats, each, sequence,
                         offset, 0, 0))
            used[length] += each * repeats
            left[length] -= each * repeats
            offset += length * each
        if donor:
            shorter = donor - slack
            rows.append((donor, used[donor], used[donor] + repeats, 1, sequence, offset, slack,
                         made.get(shorter, 0)))
            used[donor] += repeats
            left[donor] -= repeats
            made[shorter] = made.get(shorter, 0) + repeats
            left[shorter] = left.get(shorter, 0) + repeats
        sequence += repeats
        left = {n: c for n, c in left.items() if c}
    return np.array(sorted(rows), np.int64).reshape(-1, 8)


def place(plan: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> Iterator[tuple]:
    """Look pieces up in the plan.

    Yields arrays (piece, start, length, sequence, offset), a further set of
    arrays for each time that pieces were cut; start counts from the piece's.
    """
    keys = plan[:, 0] * RANKS + plan[:, 1]
    pieces, starts = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    while len(pieces):
        rows = plan[np.searchsorted(keys, lengths * RANKS + numbers, "right") - 1]
        _, low, _, each, sequence, offset, cut, rest = rows.T
        placed = np.where(cut > 0, cut, lengths)
        at = numbers - low
        yield pieces, starts, placed, sequence + at // each, offset + at % each * lengths
        again = cut > 0
        pieces, starts = pieces[again], (starts + placed)[again]
        lengths, numbers = (lengths - placed)[again], (rest + at)[again]


def tokenised_pieces(docs: DataFrame, tokenizer: str, end_id: int,
                     window: int = WINDOW) -> DataFrame:
    """Cut documents (doc_id, text) into pieces of ``window`` ids and one shorter rest.

    ``tokenizer`` is the text of a byte-level tokenizer file; ``end_id``
    closes every document, so a null or empty text is one id. Returns doc_id,
    doc_tokens, start, length and ``ids`` (little-endian, unsigned, of 16 bits
    where the vocabulary allows and 32 otherwise).
    """
    schema = pa.schema([("doc_id", pa.int64()), ("doc_tokens", pa.int64()),
                        ("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = spaced_encoder(tokenizer)
        kind = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        for batch in batches:
            doc_ids, texts = (batch.column(c).to_pylist() for c in ("doc_id", "text"))
            for part in slices(texts):
                rows = []
                for doc_id, ids in zip(doc_ids[part], encoder.encode(texts[part])):
                    ids = np.append(ids, np.uint32(end_id)).astype(kind)
                    for start in range(0, len(ids), window):
                        piece = ids[start:start + window]
                        rows.append((doc_id, len(ids), start, len(piece), piece.tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, doc_tokens long, start long, length int, ids binary")


def pack(pieces: DataFrame, window: int = WINDOW, keep_ids: bool = True) -> DataFrame:
    """Give every piece of a stored table its sequence and offset, cutting some further.

    ``pieces`` is what :func:`tokenised_pieces` returns, read from storage, as
    it is used three times. Returns doc_id, doc_tokens, start, length, ids
    (little-endian, unsigned 32-bit; null without ``keep_ids``), their
    ids_crc32, sequence_id and offset. Sequences are numbered from 0 and hold
    ``window`` ids, but for the few last ones. The driver sees one count per
    length.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_windows(counts, window)
    numbered = number_rows(pieces, F.struct("doc_id", "start"), ["doc_id", "start", "ids"],
                           "number", group="length", buckets=PIECE_BUCKETS)
    schema = pa.schema([("doc_id", pa.int64()), ("doc_tokens", pa.int64()),
                        ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("ids_crc32", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                                for c in ("length", "number"))
            starts = batch.column("start").to_numpy()
            ids = [np.frombuffer(i.as_buffer(), f"<u{i.as_buffer().size // n}")
                   for i, n in zip(batch.column("ids"), lengths)]
            for piece, start, length, sequence, offset in place(plan, lengths, numbers):
                parts = [ids[p][s:s + n].astype("<u4").tobytes()
                         for p, s, n in zip(piece, start, length)]
                where = pa.array(piece)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(where), batch.column("doc_tokens").take(where),
                    pa.array(starts[piece] + start), pa.array(length),
                    pa.array(parts if keep_ids else [None] * len(parts), pa.binary()),
                    pa.array(map(zlib.crc32, parts), pa.int64()),
                    pa.array(sequence), pa.array(offset)], schema=schema)

    return numbered.select("doc_id", "doc_tokens", "start", "length", "ids", "number").mapInArrow(
        assign, "doc_id long, doc_tokens long, start long, length long, ids binary, "
                "ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW,
                   keep_ids: bool = True) -> DataFrame:
    """Tokenise ``docs``, store the pieces in the shared folder and pack them."""
    spark = docs.sparkSession
    stored = scratch_path(spark, "pieces")
    tokenised_pieces(docs, tokenizer, end_id, window).write.parquet(stored)
    return pack(spark.read.parquet(stored), window, keep_ids)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed windows themselves: sequence_id, doc_ids and ``ids`` in their order.

    A group holds one window's pieces, so it is bounded by the window.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"),
        F.expr("aggregate(parts.ids, cast('' as binary), (a, x) -> concat(a, x))").alias("ids"))
