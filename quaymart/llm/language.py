"""Language identification: string kernels with Nyström landmarks and kernel ridge regression.

The kernel of two texts counts the byte n-grams of one to four bytes that occur in
both, divided by the geometric mean of their own counts (a blended spectrum
kernel over presence, not frequency).  A few texts of each language serve as
landmarks: a text is described by its kernel values with them, and one ridge
regression per language separates that language from the rest.  Scoring is
three matrix products for each block of texts.

A very long text has nearly every n-gram of any language, so texts are compared in
pieces of at most 8 KB, and a text's class values are the mean over all of its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.llm.samples import fit, hashed_share
from quaymart.llm.texts import blocks

BITS = 13
PIECE = 8 << 10
UNKNOWN = "und"


def _presence(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of pieces: the row of each one's text, its share of that text, and its 0/1 row over the hashed
    n-grams, of unit length.

    The pieces of a text are of equal size, and there is one for an empty text.
    """
    for a, b, data, ends in blocks(pc.utf8_lower(texts), 1 << 20):
        count = np.maximum(-(-np.diff(ends) // PIECE), 1)
        text = np.repeat(np.arange(b - a), count)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        offsets = np.r_[ends[text] + np.diff(ends)[text] * nth // count[text], ends[-1]]
        for c in range(0, len(text), 256):
            d = min(len(text), c + 256)
            part, cuts = data[offsets[c]:offsets[d]].astype(np.uint32), offsets[c:d + 1] - offsets[c]
            row = np.repeat(np.arange(d - c, dtype=np.int64) << BITS, np.diff(cuts))
            seen = np.zeros((d - c) << BITS, np.float32)
            gram = np.zeros(len(part), np.uint32)
            for n in range(4):
                gram = gram[:len(part) - n] * np.uint32(0x01000193) + part[n:] + np.uint32(1)
                same = row[:len(gram)] == row[n:]
                at = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
                seen[(row[n:] | at)[same]] = 1
            seen = seen.reshape(d - c, 1 << BITS)
            yield a + text[c:d], 1 / count[text[c:d]], seen / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))


def _mean_products(texts: pa.Array, *factors: np.ndarray) -> np.ndarray:
    """For each text, the mean over its pieces of their rows times all ``factors``."""
    out = np.zeros((len(texts), factors[-1].shape[1]))
    for text, share, rows in _presence(texts):
        for factor in factors:
            rows = rows @ factor
        np.add.at(out, text, rows * share[:, None])
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Landmark rows, the map from kernel values to class values, and the languages in order."""
    landmarks: np.ndarray
    weights: np.ndarray
    languages: list[str]

    def predict(self, text: Column | str) -> Column:
        """A struct column (lang, score) for whole texts.

        Null texts and texts without a letter give ``und`` and score 0; so does every text where
        there was nothing to learn from.
        """
        def predictions(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            names = np.array([*self.languages, UNKNOWN], object)
            for texts in arrays:
                best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                if self.languages and len(texts):
                    value = 8 * _mean_products(texts, self.landmarks.T, self.weights)
                    value = np.exp(value - value.max(1, keepdims=True))
                    best, score = value.argmax(1), value.max(1) / value.sum(1)
                none = ~pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                best[none], score[none] = len(names) - 1, 0
                yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)],
                                                 ["lang", "score"])

        return F.arrow_udf(predictions, "lang string, score double")(text)


def train_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   rows_per_language: int = 1200, landmarks_per_language: int = 48,
                   ridge: float = 1e-2) -> LanguageModel:
    """Fit a model on at most ``rows_per_language`` texts of each language; null languages are left out."""
    def train(table: pa.Table) -> LanguageModel:
        languages = sorted(set(table["label"].to_pylist()))
        label = np.searchsorted(languages, table["label"].to_pylist())
        text = table["text"].combine_chunks()
        text = text if isinstance(text, pa.Array) else text.chunk(0)
        size = pc.binary_length(text).to_numpy(zero_copy_only=False)
        chosen = [np.flatnonzero(label == k)[np.argsort(-size[label == k], kind="stable")]
                  for k in range(len(languages))]
        # landmarks are spread evenly over the upper half of each language's text lengths
        at = np.concatenate([c[np.unique(np.linspace(0, len(c) // 2, landmarks_per_language).astype(int))
                               .clip(max=len(c) - 1)] for c in chosen])
        # of a long text, its first piece is the landmark
        found = [(row, rows) for row, _, rows in _presence(text.take(pa.array(np.unique(at))))]
        first = np.unique(np.concatenate([row for row, _ in found]), return_index=True)[1]
        marks = np.concatenate([rows for _, rows in found])[first]
        kernel = _mean_products(text, marks.T)
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
        kept = values > 1e-6 * values.max()
        root = vectors[:, kept] / np.sqrt(values[kept])
        mapped = kernel @ root
        share = 1 / np.bincount(label)[label]  # every language weighs the same
        target = np.where(label[:, None] == np.arange(len(languages)), 1.0, -1.0)
        gram = mapped.T @ (mapped * share[:, None]) + ridge * np.eye(mapped.shape[1]) / len(languages)
        weights = root @ np.linalg.solve(gram, mapped.T @ (target * share[:, None]))
        return LanguageModel(marks, weights.astype(np.float32), languages)

    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("label"), F.col(text_col).alias("text"))
    return fit(hashed_share(rows, rows_per_language), train, rows_per_language) \
        or LanguageModel(np.zeros((0, 1 << BITS), np.float32), np.zeros((0, 0), np.float32), [])
