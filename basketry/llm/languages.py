"""Which languages a text is written in, as a mixture fitted to each document.

Each learned language is a distribution over three-byte runs of letters. A
document is taken as a mixture: every word comes from one of its languages.
Expectation-maximisation estimates the shares; a further language is only
admitted if it raises the likelihood by more than a penalty that grows with
the logarithm of the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.encoding import slices

CELLS = 1 << 16
STEPS = 12
PENALTY = 3.0
SLICE_CHARS = 1_000_000
UNKNOWN = "und"
LETTER = r"\p{L}"
_LETTER = regex.compile(LETTER)
# ASCII that isn't a letter separates words; bytes of other scripts are letters.
_TO_SPACE = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The table cell of each three-byte run inside a word, and where each word's runs start.

    Words are padded with a space on both sides.
    """
    data = np.frombuffer(b" " + text.lower().encode().translate(_TO_SPACE) + b"  ", np.uint8)
    code = data.astype(np.uint32)
    code = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761) >> np.uint32(16)
    # A run belongs to the word that its middle byte is in.
    inside = data[1:-1] != 32
    first = inside & (data[:-2] == 32)
    return code[inside], np.cumsum(inside)[first] - 1


def train(labelled: DataFrame) -> DataFrame:
    """Run counts (lang, cell, n) over all rows of ``labelled`` (text, lang).

    Each task adds its own rows up first, so no more than one count per
    language and cell leaves it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                total = totals.setdefault(lang, np.zeros(CELLS, np.int64))
                cells, _ = _runs(text.as_py())
                if len(cells) > CELLS // 8:
                    total += np.bincount(cells, minlength=CELLS)
                else:
                    np.add.at(total, cells, 1)
        for lang, total in totals.items():
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(cells), pa.string()), pa.array(cells.astype(np.int32)),
                 pa.array(total[cells])], ["lang", "cell", "n"])

    return (labelled.select("text", "lang").where("text is not null and lang is not null")
            .mapInArrow(count, "lang string, cell int, n long")
            .groupBy("lang", "cell").agg(F.sum("n").alias("n")))


def log_likelihoods(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages and, per cell and language, the log-probability of a run.

    The driver holds one table of 65,536 cells per language.
    """
    table = counts.toPandas()
    langs = sorted(table["lang"].unique())
    totals = np.full((CELLS, len(langs)), 0.5)
    totals[table["cell"], np.searchsorted(langs, table["lang"])] += table["n"]
    return langs, np.log(totals / totals.sum(0)).astype(np.float32)


def _fit(words: np.ndarray, owner: np.ndarray, starts: np.ndarray,
         allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in each document, and the mixtures' log-likelihoods.

    ``words`` has each word's likelihood per language, ``owner`` its document
    and ``starts`` each document's first word.
    """
    counts = np.diff(np.append(starts, len(words)))[:, None]
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(STEPS):
        parts = shares[owner] * words
        parts /= parts.sum(1, keepdims=True)
        shares = np.add.reduceat(parts, starts) / counts
    fit = np.log((shares[owner] * words).sum(1))
    return shares, np.add.reduceat(fit, starts)


def mixtures(texts: list[str], model: np.ndarray) -> np.ndarray:
    """The share of each language in each text; zeros for a text without words."""
    found = np.zeros((len(texts), model.shape[1]))
    logs, counts = [], []
    for text in texts:
        cells, starts = _runs(text)
        counts.append(len(starts))
        if len(starts):
            logs.append(np.add.reduceat(model[cells], starts))
    if not logs:
        return found
    words, counts = np.concatenate(logs).astype(np.float64), np.array(counts)
    # Relative to the best language, and never so small that a share can't recover.
    words = np.exp(np.maximum(words - words.max(1, keepdims=True), -30))
    rows = np.flatnonzero(counts)
    counts = counts[rows]
    starts = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(rows)), counts)
    everyone = np.ones((len(rows), words.shape[1]))
    shares, _ = _fit(words, owner, starts, everyone)
    rank = np.argsort(np.argsort(-shares, 1, kind="stable"), 1)
    best = np.where(rank == 0, 1.0, 0.0)
    value = np.add.reduceat(np.log((best[owner] * words).sum(1)), starts)
    active = np.arange(len(rows))
    for size in range(2, words.shape[1] + 1):
        if not len(active):
            break
        mine = np.isin(owner, active)
        inner = np.repeat(np.arange(len(active)), counts[active])
        first = np.cumsum(counts[active]) - counts[active]
        shares, fit = _fit(words[mine], inner, first, (rank[active] < size).astype(float))
        gain = fit - value[active] > PENALTY * np.log(counts[active] + 1)
        active = active[gain]
        best[active], value[active] = shares[gain], fit[gain]
    found[rows] = best
    return found


def identify(docs: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """Predict the language of every row of ``docs`` from its ``text`` alone.

    Adds ``lang_pred``, the language with the largest share, and ``score``,
    that share (0 to 1). A text that is null or has no letter gets 'und' and
    0, as does every text if no language was learned. Ties go to the first
    language in order. Other columns are carried along; the input must not
    have columns of these two names.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text").to_pylist()
            for part in slices(column, SLICE_CHARS):
                texts = [t if t and _LETTER.search(t) else "" for t in column[part]]
                shares = mixtures(texts, model) if langs else np.zeros((len(texts), 1))
                top = shares.argmax(1)
                score = np.minimum(shares.max(1), 1.0)
                names = [langs[i] if s > 0 else langs[0] if t and langs else UNKNOWN
                         for i, s, t in zip(top, score, texts)]
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(names, pa.string()), pa.array(score, pa.float64())],
                    [*rows.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def drop_unknown(docs: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """The rows of ``docs`` that have a language, with all their columns, whatever the names.

    Every text with a letter has one, also if no language was learned.
    """
    if not langs:
        return docs.where(F.col("text").rlike(LETTER))
    plain = [c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)]
    found = identify(docs.toDF(*plain), langs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*plain).toDF(*docs.columns)
