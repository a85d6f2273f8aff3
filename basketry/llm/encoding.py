"""Tokenizer ids of whole texts, encoding every different word once.

Both tokenizers' split rules always cut where a word meets a space, so a
text's ids are those of its words in a row. Words repeat; a worker keeps the
ids of those it has met and looks most of a text up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# A worker forgets its words when their texts pass this size.
MEMORY_CHARS = 12_000_000
_RUN_OF_SPACE = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def split_spaceless(text: str) -> list[str]:
    """Words for a tokenizer that drops white space."""
    return text.replace("\n", " ").replace("\t", " ").split(" ")


def split_spaced(text: str) -> list[str]:
    """Words for a tokenizer that puts a single space before a word into the word's own tokens.

    All but the first word stand without that space. The first is marked by a
    leading space, which no other word has: runs of white space stay inside
    the word before or around them.
    """
    words = _LONE_SPACE.split(text) if _RUN_OF_SPACE.search(text) else text.split(" ")
    words[0] = " " + words[0]
    return words


def _as_is(word: str) -> str:
    return word


def _with_space(word: str) -> str:
    return word[1:] if word.startswith(" ") else " " + word


class _Words(dict):
    """Numbers words as it first meets them; ``met`` lists those not encoded yet."""

    def __init__(self) -> None:
        super().__init__()
        self.met: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.met.append(word)
        return number


class TextEncoder:
    """Encodes texts with a tokenizer file's contents, without adding special tokens.

    A special token's string inside a text becomes that token, as the
    tokenizers library has it.
    """

    def __init__(self, tokenizer: str, split: Callable[[str], list[str]],
                 restore: Callable[[str], str]) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.split, self.restore = split, restore
        self._forget()

    def _forget(self) -> None:
        self.words, self.chars = _Words(), 0
        self.ids = np.empty(0, np.uint32)
        self.starts = self.lengths = np.empty(0, np.int64)

    def _learn(self) -> None:
        met, self.words.met = self.words.met, []
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(
            list(map(self.restore, met)), add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(met))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, flat])
        self.chars += sum(map(len, met))

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text; null and empty texts have none."""
        if self.chars > MEMORY_CHARS:
            self._forget()
        numbers = []
        for text in texts:
            words = self.split(text) if text else []
            numbers.append(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
        if self.words.met:
            self._learn()
        return [self._ids(n) for n in numbers]

    def _ids(self, numbers: np.ndarray) -> np.ndarray:
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(self.starts[numbers] - ends + lengths, lengths)
                        + np.arange(total)]


@lru_cache(maxsize=2)
def spaceless_encoder(tokenizer: str) -> TextEncoder:
    """One encoder for all tasks of a worker; for tokenizers that drop white space."""
    return TextEncoder(tokenizer, split_spaceless, _as_is)


@lru_cache(maxsize=2)
def spaced_encoder(tokenizer: str) -> TextEncoder:
    """The same for byte-level tokenizers, which keep white space."""
    return TextEncoder(tokenizer, split_spaced, _with_space)


def slices(texts: Sequence[str | None], chars: int = 4_000_000) -> list[slice]:
    """Cut a batch so that a slice's texts hold ``chars`` characters at most, or are one text."""
    cuts, start, size = [], 0, 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if i > start and size + length > chars:
            cuts.append(slice(start, i))
            start, size = i, 0
        size += length
    return [*cuts, slice(start, len(texts))]
