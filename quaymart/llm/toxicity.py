"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Each text is the set of its lower-cased words, word pairs and pairs with one word
between them, hashed into a table of ``2 ** BITS`` coordinates.  FTRL-proximal
gives every coordinate its own learning rate and an L1 threshold, so that few
weights differ from zero; only these go to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.llm.samples import fit, labelled_texts
from quaymart.llm.texts import blocks, combine, distinct, span_hashes, word_spans

BITS = 20


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and coordinate of each word, pair and skip-gram."""
    start, end, bounds = word_spans(data, offsets)
    word = span_hashes(data, start, end)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    texts, found = [text], [combine(word)]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        texts.append(text[gap:][same])
        kind = np.full(same.sum(), gap, np.uint64)
        found.append(combine(kind, word[:-gap][same], word[gap:][same]))
    return np.concatenate(texts), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """The coordinates whose weight is not zero, their weights, and the bias."""
    coordinates: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """A column of scores from 0 to 1 of whole texts; null and empty texts score by the bias alone."""
        def scores(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = np.zeros(1 << BITS, np.float64)
            table[self.coordinates] = self.weights
            for texts in arrays:
                total = np.full(len(texts), self.bias)
                for a, b, data, offsets in blocks(pc.utf8_lower(texts)):
                    row, at = _features(data, offsets)
                    hit = table[at] != 0
                    once = distinct(row[hit] << BITS | at[hit])
                    total[a:b] += np.bincount(once >> BITS, table[once & ((1 << BITS) - 1)], b - a)
                yield pa.array(np.where(total == -np.inf, 0, 1 / (1 + np.exp(-np.clip(total, -30, 30)))))

        return F.arrow_udf(scores, "double")(text)


def ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int, alpha: float, beta: float,
         l1: float, l2: float) -> ToxicityModel:
    """Weights after ``epochs`` passes over rows of coordinates and the bias, which L1 leaves alone."""
    used = distinct(np.concatenate([*rows, np.zeros(0, np.int64)]))
    rows = [np.searchsorted(used, r) for r in rows]
    bias = len(used)
    z, n, l1 = np.zeros(bias + 1), np.zeros(bias + 1), np.r_[np.full(bias, l1), 0.0]
    for _ in range(epochs):
        for at, label in zip((np.append(r, bias) for r in rows), labels, strict=True):
            before, squares = z[at], n[at]
            root = np.sqrt(squares)
            w = _weights(before, root, l1[at], alpha, beta, l2)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            squares += g * g
            z[at] = before + g - (np.sqrt(squares) - root) / alpha * w
            n[at] = squares
    w = _weights(z, np.sqrt(n), l1, alpha, beta, l2)
    kept = np.flatnonzero(w[:-1])
    return ToxicityModel(used[kept], w[kept], float(w[-1]))


def _weights(z, root, l1, alpha, beta, l2):
    return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + root) / alpha + l2)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rows_per_label: int = 6000, min_texts: int = 4, epochs: int = 4, alpha: float = 0.5,
                   beta: float = 1.0, l1: float = 4.0, l2: float = 0.1) -> ToxicityModel:
    """Fit a model on the texts of at most ``rows_per_label`` rows of each label.

    Coordinates that fewer than ``min_texts`` of these texts have get no weight.
    ``labels`` has the columns (id, label), 1 for toxic and 0 for clean; null ids, null labels and
    ids without a document are left out.  Unless both labels occur there is no evidence against any text,
    and all of them score 0.
    """
    def train(table: pa.Table) -> ToxicityModel | None:
        label = table["label"].to_numpy()
        if len({*label}) < 2:
            return None
        rows = []
        for chunk in pc.utf8_lower(table["text"]).chunks:
            for a, b, data, offsets in blocks(chunk):
                text, at = _features(data, offsets)
                once = distinct(text << BITS | at)
                cuts = np.searchsorted(once, np.arange(1, b - a) << BITS)
                rows += np.split(once & ((1 << BITS) - 1), cuts)
        often = np.bincount(np.concatenate(rows), minlength=1 << BITS) >= min_texts
        rows = [r[often[r]] for r in rows]
        order = np.random.default_rng(0).permutation(len(rows))
        return ftrl([rows[i] for i in order], label[order], epochs, alpha, beta, l1, l2)

    model = fit(labelled_texts(docs, labels, rows_per_label, id_col, text_col), train, rows_per_label)
    return model or ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
