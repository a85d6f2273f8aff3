"""Counting a unigram tokenizer's pieces without building them.

A unigram tokenizer picks the segmentation with the best total score. To count
its pieces, dynamic programming carries just two numbers for each position:
the best score up to there and how many pieces it took. An Aho-Corasick
automaton of the vocabulary lists the pieces that end at each position in one
pass. White space always separates pieces, so a text's count is the sum of its
words' counts, and each worker counts a word once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
# An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
MEMORY_WORDS = 1_000_000
LONGEST_KEPT = 64


class PieceCounter(dict):
    """Maps a word to its number of pieces.

    ``pieces`` are (text, score) pairs. A word starts with the space mark.
    Of equally good segmentations, the one whose last piece is longest wins,
    at every position. Unknown characters in a row make one piece, or one for
    each of their UTF-8 bytes if the vocabulary has ``byte_pieces``.
    """

    def __init__(self, pieces: Sequence[tuple[str, float]], byte_pieces: bool) -> None:
        super().__init__({"": 0})
        self.byte_pieces = byte_pieces
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        count = self.count(word if word.startswith(SPACE) else SPACE + word)
        if len(word) <= LONGEST_KEPT:
            if len(self) > MEMORY_WORDS:
                self.clear()
                self[""] = 0
            self[word] = count
        return count

    def count(self, word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)
        # For each position: best score, pieces so far, whether the last is unknown.
        scores, counts, unknown = [0.0], [0], [False]
        for end, pieces in enumerate(ends):
            best, start, known = float("-inf"), end, False
            for length, score in sorted(pieces, reverse=True):
                total = scores[end + 1 - length] + score
                if total > best:
                    best, start, known = total, end + 1 - length, True
            if not any(length == 1 for length, _ in pieces):
                total = scores[end] + self.unknown
                if total > best:
                    best, start, known = total, end, False
            if known:
                more = 1
            elif self.byte_pieces:
                more = len(word[end].encode())
            else:
                more = 0 if unknown[end] else 1
            scores.append(best)
            counts.append(counts[start] + more)
            unknown.append(not known)
        return counts[-1]

    def text(self, text: str | None) -> int:
        """Pieces of a text, which is cut at spaces, tabs, line ends and before space marks."""
        if not text:
            return 0
        for blank in "\t\n\r":
            text = text.replace(blank, " ")
        return sum(map(self.__getitem__, text.replace(SPACE, " " + SPACE).split(" ")))


@lru_cache(maxsize=2)
def _counter(pieces: tuple[tuple[str, float], ...], byte_pieces: bool) -> PieceCounter:
    return PieceCounter(pieces, byte_pieces)


def count_tokens(docs: DataFrame, pieces: Sequence[tuple[str, float]],
                 byte_pieces: bool) -> DataFrame:
    """doc_id and ``n_tokens`` of every row of ``docs``; null and empty texts have none."""
    vocabulary = tuple(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary, byte_pieces)
        for batch in batches:
            counts = [counter.text(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_tokens"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        count, "doc_id long, n_tokens long")
