"""Line up the tokens that two tokenizers make of the same text.

Wherever tokens of both end at the same byte, the text is cut; the tokens
between two cuts form a group. A stretch of text gives a ``Fragment``: tokens
up to its first cut, whole groups, and tokens after its last cut. Fragments
side by side join into one, in any nesting, so words are aligned once and
reused, and the parts of a very long text are aligned by different tasks and
joined in a tree.

Tokenizer A is a byte-level BPE and reads a space before the text. Tokenizer B
is a SentencePiece BPE with byte fallback and adds that space itself.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from basketry.llm.encoding import slices
from basketry.session import scratch_path

# Texts of more characters are cut into parts of about this length.
PART_CHARS = 100_000
# So many neighbouring fragments are joined by one task.
FAN_IN = 16
# A worker forgets its words when their texts pass this size.
MEMORY_CHARS = 3_000_000
# New words are aligned so many at a time.
NEW_WORDS = 20_000
# Texts of about so many characters are aligned at once.
SLICE_CHARS = 1_000_000
# A token is one number: its last byte's place, then a bit for tokenizer B, then its id.
ID_BITS = 20
_ID = (1 << ID_BITS) - 1
NO_TOKENS = np.empty(0, np.int64)

# Between these characters every word ends for tokenizer A.
_WORD_END = regex.compile(r"(?<=[\p{L}\p{N}])(?![\p{L}\p{N}])")
_LONE_SPACE = regex.compile(r"(?<=\S) (?=\S)")


class Groups(NamedTuple):
    """Groups in a row: their ids as text, and links of ids with how often each occurs."""

    text: str = ""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    links: np.ndarray = NO_TOKENS
    times: np.ndarray = NO_TOKENS

    def then(self, other: Groups) -> Groups:
        text = ";".join(filter(None, (self.text, other.text)))
        return Groups(text, *(x + y for x, y in zip(self[1:4], other[1:4])),
                      *merge_links(np.concatenate([self.links, other.links]),
                                   np.concatenate([self.times, other.times])))


class Fragment(NamedTuple):
    """``head`` ends at the first cut, or holds all tokens of a stretch that is not ``cut``."""

    cut: bool
    head: np.ndarray
    groups: Groups
    tail: np.ndarray

    def then(self, other: Fragment) -> Fragment:
        """This fragment and the one that follows it as one."""
        if not self.cut:
            first = fragment(np.concatenate([self.head, other.head]))
            if not other.cut:
                return first
            return Fragment(True, first.head, first.groups.then(other.groups), other.tail)
        middle = fragment(np.concatenate([self.tail, other.head]))
        if not middle.cut:
            return Fragment(True, self.head, self.groups, middle.head)
        groups = self.groups.then(whole(middle))
        if not other.cut:
            return Fragment(True, self.head, groups, middle.tail)
        return Fragment(True, self.head, groups.then(other.groups), other.tail)


def merge_links(links: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct links, ascending, with the sum of their times."""
    order = np.argsort(links, kind="stable")
    links, times = links[order], times[order]
    first = np.flatnonzero(np.concatenate([[True], links[1:] != links[:-1]])[:len(links)])
    return links[first], np.add.reduceat(times, first) if len(first) else times


def tokens(ids: np.ndarray, ends: np.ndarray, second: bool) -> np.ndarray:
    return ends << ID_BITS + 1 | int(second) << ID_BITS | ids


def common_ends(row: np.ndarray) -> np.ndarray:
    """Where tokens of both tokenizers end; ``row`` is ascending."""
    ends = row >> ID_BITS + 1
    return ends[1:][ends[1:] == ends[:-1]]


def fragment(row: np.ndarray) -> Fragment:
    """The fragment of a stretch's tokens, in any order."""
    row = np.sort(row)
    cuts = common_ends(row)
    if not len(cuts):
        return Fragment(False, row, Groups(), NO_TOKENS)
    first, last = np.searchsorted(row >> ID_BITS + 1, [cuts[0], cuts[-1]], "right")
    return Fragment(True, row[:first], group(row[first:last], cuts[1:]), row[last:])


def whole(part: Fragment) -> Groups:
    """All groups of a cut fragment that starts at a cut."""
    return group(part.head, part.head[-1:] >> ID_BITS + 1).then(part.groups)


def link_groups(number: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group number, link and times of all pairs of an A and a B token in the same group.

    Equal ids of a group are counted first, so a long group costs no more
    than its distinct ids ask for.
    """
    ids, times = np.unique(number << ID_BITS + 1 | row & (_ID << 1 | 1), return_counts=True)
    second = ids >> ID_BITS & 1 == 1
    a, b = ids[~second], ids[second]
    a_times, b_times = times[~second], times[second]
    low = np.searchsorted(b >> ID_BITS + 1, a >> ID_BITS + 1)
    partners = np.searchsorted(b >> ID_BITS + 1, a >> ID_BITS + 1, "right") - low
    ends = np.cumsum(partners)
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) + np.repeat(low - ends + partners, partners)
    return (a[left] >> ID_BITS + 1, (a[left] & _ID) << ID_BITS | b[right] & _ID,
            a_times[left] * b_times[right])


def group_texts(row: np.ndarray, cuts: np.ndarray) -> list[str]:
    """Each group's ids in decimal: those of A, a bar, those of B."""
    second = row >> ID_BITS & 1 == 1
    ends, found = row >> ID_BITS + 1, []
    for side in (row[~second], row[second]):
        names = list(map(str, (side & _ID).tolist()))
        stops = np.searchsorted(side >> ID_BITS + 1, cuts, "right").tolist()
        found.append([names[i] if j == i + 1 else ",".join(names[i:j])
                      for i, j in zip([0, *stops], stops)])
    return list(map("|".join, zip(*found)))


def group(row: np.ndarray, cuts: np.ndarray) -> Groups:
    """Ascending tokens as groups that end at ``cuts``, the last of which ends them all."""
    second = int((row >> ID_BITS & 1).sum())
    number = np.searchsorted(cuts, row >> ID_BITS + 1)
    _, links, times = link_groups(number, row)
    return Groups(";".join(group_texts(row, cuts)), len(row) - second, second, len(cuts),
                  *merge_links(links, times))


def byte_level_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from U+0100 on.
    """
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(seen))
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Aligns texts, keeping the groups of words it has met."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_tokenizer)
        # The special tokens' strings in a text are ordinary text.
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_level_alphabet()
        vocabulary = sorted(self.a.get_vocab().items(), key=lambda item: item[1])
        self.a_bytes = [bytes(alphabet.get(c, 0) for c in entry) for entry, _ in vocabulary]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i)
                        else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        if any("▁" in piece.lstrip("▁") or "\n" in piece for piece in pieces):
            raise ValueError("a piece of this vocabulary spans words or lines")
        # Neighbouring characters that some piece holds; B always parts others.
        self.inside = {piece[i:i + 2] for i, piece in enumerate(pieces)
                       for i in range(len(piece) - 1) if not self.b.is_byte(i)}
        self.a_lengths = np.array(list(map(len, self.a_bytes)))
        self.b_lengths = np.array(list(map(len, self.b_bytes)))
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.chars, self.texts = 0, []
        # Per word: whether both tokenizers keep its bytes, counts, and where its links lie.
        self.words = np.empty((0, 6), np.int64)
        self.links = self.times = NO_TOKENS

    def _learn(self, words: list[str]) -> None:
        """Align new words, all in one row of tokens."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words],
                                                     add_special_tokens=False)]
        b = self.b.encode(words)
        exact = np.array([self._spells(" " + w, x, y) for w, x, y in zip(words, a, b)])
        kept = np.flatnonzero(exact)
        sizes = [np.fromiter((len(side[i]) for i in kept), np.int64, len(kept)) for side in (a, b)]
        rows = []
        for second, (side, lengths) in enumerate(((a, self.a_lengths), (b, self.b_lengths))):
            ids = np.fromiter((t for i in kept for t in side[i]), np.int64, int(sizes[second].sum()))
            rows.append(tokens(ids, np.cumsum(lengths[ids]), bool(second)))
        word_ends = (rows[0] >> ID_BITS + 1)[np.cumsum(sizes[0]) - 1]
        row = np.sort(np.concatenate(rows))
        cuts = common_ends(row)
        number, links, times = link_groups(np.searchsorted(cuts, row >> ID_BITS + 1), row)
        last = np.searchsorted(cuts, word_ends, "right")
        link_ends = np.searchsorted(number, last)
        texts = group_texts(row, cuts)
        facts = np.zeros((len(words), 6), np.int64)
        groups = np.diff(last, prepend=0)
        found = np.diff(link_ends, prepend=0)
        facts[kept] = np.stack([np.ones(len(kept), np.int64), *sizes, groups,
                                len(self.links) + link_ends - found, found], 1)
        stops = iter(last.tolist())
        start = 0
        for ok in exact:
            stop = next(stops) if ok else start
            self.texts.append(";".join(texts[start:stop]))
            start = stop
        self.words = np.concatenate([self.words, facts])
        self.links = np.concatenate([self.links, links])
        self.times = np.concatenate([self.times, times])
        self.chars += sum(map(len, words))

    def _spells(self, text: str, a: Sequence[int], b: Sequence[int]) -> bool:
        """Whether both tokenizers' tokens add up to the text."""
        data = text.encode()
        return (b"".join(map(self.a_bytes.__getitem__, a)) == data
                == b"".join(map(self.b_bytes.__getitem__, b)))

    def digests(self, texts: Sequence[str | None]) -> Iterator[tuple]:
        """Each text's ``digest``, from the groups of its words."""
        if self.chars > MEMORY_CHARS:
            self._forget()
        numbers, new = [], []
        for text in texts:
            # Both tokenizers always part words at a single space, which starts the next word.
            words = _LONE_SPACE.split(text) if text else []
            for word in words:
                if word not in self.numbers:
                    self.numbers[word] = len(self.numbers)
                    new.append(word)
            numbers.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        for start in range(0, len(new), NEW_WORDS):
            self._learn(new[start:start + NEW_WORDS])
        for row in numbers:
            facts = self.words[row]
            if not len(row) or not facts[:, 0].all():
                yield digest(Groups())
                continue
            lengths = facts[:, 5]
            ends = np.cumsum(lengths)
            where = np.repeat(facts[:, 4] - ends + lengths, lengths) + np.arange(ends[-1])
            yield digest(Groups(";".join(map(self.texts.__getitem__, row.tolist())),
                                *facts[:, 1:4].sum(0).tolist(),
                                *merge_links(self.links[where], self.times[where])))

    def parts(self, text: str, length: int) -> Iterator[tuple[int, int, str, int, str]]:
        """Cut a text about every ``length`` characters, for each tokenizer where it always parts.

        Gives the part's number and, for A and B, its first byte's place and text.
        """
        def next_a(place: int) -> int:
            found = _WORD_END.search(text, place)
            return found.start() if found else len(text)

        def next_b(place: int) -> int:
            while place < len(text) and text[place - 1:place + 1].replace(" ", "▁") in self.inside:
                place += 1
            return min(place, len(text))

        number, a, b, a_byte, b_byte = 0, 0, 0, 0, 0
        while a < len(text) or b < len(text):
            target = (number + 1) * length
            a_part = text[a:max(a, next_a(target))]
            b_part = text[b:max(b, next_b(target))]
            yield number, a_byte, a_part, b_byte, b_part
            a, b, number = a + len(a_part), b + len(b_part), number + 1
            # The text starts after a space.
            a_byte += len(a_part.encode()) + (number == 1)
            b_byte += len(b_part.encode()) + (number == 1)

    def part_fragment(self, number: int, a_byte: int, a_text: str, b_byte: int,
                      b_text: str) -> Fragment | None:
        """The fragment of one part, or none if a tokenizer does not keep its bytes."""
        if number == 0:
            a_text = " " + a_text
            b_ids, b_text = self.b.encode(b_text), " " + b_text
        else:
            # A line end keeps the added space away from the part; both are dropped again.
            b_ids = self.b.encode("\n" + b_text)[2:]
        a_ids = self.a.encode(a_text, add_special_tokens=False).ids
        if (b"".join(map(self.a_bytes.__getitem__, a_ids)) != a_text.encode()
                or b"".join(map(self.b_bytes.__getitem__, b_ids)) != b_text.encode()):
            return None
        a, b = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        return fragment(np.concatenate([tokens(a, a_byte + np.cumsum(self.a_lengths[a]), False),
                                        tokens(b, b_byte + np.cumsum(self.b_lengths[b]), True)]))


@lru_cache(maxsize=1)
def aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(byte_tokenizer, piece_model)


def digest(groups: Groups) -> tuple:
    """Counts, the hash of the groups' text (empty without tokens), links and their times."""
    sha = hashlib.sha256(groups.text.encode()).hexdigest() if groups.n_groups else ""
    return (groups.n_a, groups.n_b, groups.n_groups, int(groups.times.sum()), sha,
            groups.links, groups.times)


DIGEST = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "links array<long>, times array<long>")
FRAGMENT = ("row long, part long, exact boolean, cut boolean, head array<long>, text string, "
            "n_a long, n_b long, n_groups long, links array<long>, times array<long>, "
            "tail array<long>")


def _to_row(row: int, part: int, found: Fragment | None) -> tuple:
    exact = found is not None
    found = found or fragment(NO_TOKENS)
    return row, part, exact, found.cut, found.head, *found.groups, found.tail


def _from_row(row: tuple) -> Fragment | None:
    _, _, exact, cut, head, *groups, tail = row
    return Fragment(cut, head, Groups(*groups), tail) if exact else None


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def align_long_texts(texts: DataFrame, byte_tokenizer: str, piece_model: bytes,
                     part_chars: int) -> DataFrame:
    """The digests of texts too long for one task: ``row`` and the columns of a digest.

    ``texts`` has ``row``, unique, and ``text``. Parts are dealt to tasks one
    by one, and neighbouring fragments are joined until each text has one.
    """
    spark = texts.sparkSession
    part_schema = "row long, part long, a_byte long, a_text string, b_byte long, b_text string"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = aligner(byte_tokenizer, piece_model)
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                for part in found.parts(text, part_chars):
                    yield pd.DataFrame([(row, *part)], columns=_names(part_schema))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = aligner(byte_tokenizer, piece_model)
        for batch in batches:
            for row, *part in batch.itertuples(index=False):
                yield pd.DataFrame([_to_row(row, part[0], found.part_fragment(*part))],
                                   columns=_names(FRAGMENT))

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        joined, *rest = map(_from_row, group.sort_values("part").itertuples(index=False))
        for following in rest:
            joined = joined and following and joined.then(following)
        return pd.DataFrame([_to_row(*key, joined)], columns=_names(FRAGMENT))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(row[0], *digest(whole(_from_row(row)) if row[2] else Groups()))
                    for row in batch.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=["row", *_names(DIGEST)])

    folder = scratch_path(spark, "fragments")
    (texts.select("row", "text").mapInPandas(cut, part_schema).repartition("row", "part")
     .mapInPandas(align, FRAGMENT).write.parquet(folder))
    joined = spark.read.parquet(folder)
    left = (joined.agg(F.max("part")).first()[0] or 0) + 1
    while left > 1:
        joined = (joined.groupBy("row", F.expr(f"part div {FAN_IN}").alias("part"))
                  .applyInPandas(join, FRAGMENT))
        left = -(-left // FAN_IN)
    return joined.mapInPandas(finish, f"row long, {DIGEST}")


def _arrow(values: Sequence) -> pa.Array:
    if isinstance(values[0], np.ndarray):
        ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(values))
    return pa.array(values)


def _digests(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, part_chars: int,
             folder: str) -> DataFrame:
    """Store and return ``doc_id``, ``row`` (unique) and the digest of every document."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    is_long = F.coalesce(F.length("text") > part_chars, F.lit(False))
    schema = StructType([*docs.select("doc_id").schema.fields,
                         *StructType.fromDDL(f"row long, {DIGEST}").fields])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = aligner(byte_tokenizer, piece_model)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in slices(texts, SLICE_CHARS) if texts else []:
                kept = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [kept.column("doc_id"), kept.column("row"),
                     *map(_arrow, zip(*found.digests(texts[part])))], schema.names)

    short = rows.where(~is_long).withColumn("row", 2 * F.col("row")).mapInArrow(align, schema)
    # Stored, so that numbers stay with their texts.
    rows.where(is_long).withColumn("row", 2 * F.col("row") + 1).write.parquet(f"{folder}/long")
    long = spark.read.parquet(f"{folder}/long")
    aligned = align_long_texts(long, byte_tokenizer, piece_model, part_chars)
    (short.unionByName(long.drop("text").join(aligned, "row"))
     .write.parquet(f"{folder}/digests"))
    return spark.read.parquet(f"{folder}/digests")


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: bytes,
                    part_chars: int = PART_CHARS) -> DataFrame:
    """How two tokenizers' tokens correspond in every document, and how usual that is.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row for each: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (pairs of an A and a B token in the same group), ``n_best``
    (links whose pair of ids is in as many documents as any other of its A
    id), ``count_sum`` (over all links, the documents that hold their pair)
    and ``groups_sha256``, the hash of all groups as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or whose bytes either tokenizer changes,
    have no tokens: zeros and an empty string. Every row counts as a document,
    repeated ones and those that share a doc_id too. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "alignment")
    digests = _digests(docs, byte_tokenizer, piece_model, part_chars, folder)
    links = (digests.select("row", F.explode(F.arrays_zip("links", "times")).alias("found"))
             .select("row", F.col("found.links").alias("link"), "found.times"))
    counts = (links.groupBy("link").agg(F.count(F.lit(1)).alias("documents"))
              .withColumn("a", F.shiftright("link", ID_BITS)))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    (counts.join(most, "a").select("link", "documents", (F.col("documents") == F.col("most"))
                                   .alias("best")).write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    sums = (links.join(counts, "link").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("documents")).alias("count_sum")))
    return (digests.join(sums, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")],
                    "groups_sha256"))
