"""Quality scores: how much better a text compresses with a dictionary of good text than with one of bad text.

Two zstandard dictionaries are built from labelled texts.  A text is cut into
pieces of ``PIECE`` bytes, so that the dictionary counts throughout long texts
as well; each piece is compressed with either dictionary.  The difference of
the two total sizes, divided by the text's own size, becomes a probability by a logistic
curve fitted on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.llm.samples import fit, labelled_texts

PIECE = 1024
LEVEL = 3


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False)


def _difference(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """(size with bad - size with good) / (size of the text); 0 for an empty text."""
    pieces = [text[i:i + PIECE] for i in range(0, len(text), PIECE)]
    with_good = sum(len(good.compress(x)) for x in pieces)
    with_bad = sum(len(bad.compress(x)) for x in pieces)
    return (with_bad - with_good) / max(1, len(text))


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the logistic curve over the size difference."""
    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """A column of scores from 0 to 1 of whole texts; null and empty texts get the score of no difference."""
        def scores(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            good, bad = _compressor(self.good), _compressor(self.bad)
            for texts in arrays:
                x = np.array([_difference((t.as_py() or "").encode(), good, bad) for t in texts], float)
                yield pa.array(1 / (1 + np.exp(-np.clip(self.slope * x + self.intercept, -30, 30))))

        return F.arrow_udf(scores, "double")(text)


def _logistic(x: np.ndarray, y: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, over weighted rows, by Newton's steps with a slight pull to zero."""
    scale = float(np.abs(x).max()) or 1.0
    rows, w = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (rows * (share * p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        w -= np.linalg.solve(slope, rows.T @ (share * (p - y)) + 1e-3 * w)
    return float(w[0] / scale), float(w[1])


def _even_weights(label: np.ndarray) -> np.ndarray:
    """A weight for each row, 1 on average, that lets every label count the same however many rows it has."""
    _, which, count = np.unique(label, return_inverse=True, return_counts=True)
    return len(label) / (len(count) * count[which])


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """An equal share of the dictionary from each text, from its middle."""
    share = max(64, size // max(1, len(texts)))
    return b"\n".join(t[(at := max(0, (len(t) - share) // 2)):at + share] for t in texts)[:size]


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rows_per_label: int = 3000, dictionary_bytes: int = 256 << 10) -> QualityModel:
    """Fit a model on the texts of at most ``rows_per_label`` rows of each label.

    ``labels`` has the columns (id, label), 1 for good and 0 for bad; null ids, null labels and ids
    without a document are left out.  Every other text goes into a dictionary, the rest fit the curve.
    Both labels weigh the same in the curve, whatever their mix.  Without texts of both labels every text scores 0.5.
    """
    def train(table: pa.Table) -> QualityModel | None:
        label = table["label"].to_numpy()
        texts = [t.encode() for t in table["text"].to_pylist()]
        nth = np.zeros(len(label), int)
        for k in (0, 1):
            nth[label == k] = np.arange((label == k).sum())
        sides = [[t for t, k, i in zip(texts, label, nth, strict=True) if k == side and i % 2 == 0 and t]
                 for side in (1, 0)]
        rest = np.flatnonzero(nth % 2 == 1)
        if not all(sides) or len({*label[rest]}) < 2:
            return None
        good, bad = (_dictionary(s, dictionary_bytes) for s in sides)
        pair = _compressor(good), _compressor(bad)
        x = np.array([_difference(texts[i], *pair) for i in rest])
        return QualityModel(good, bad, *_logistic(x, label[rest], _even_weights(label[rest])))

    return fit(labelled_texts(docs, labels, rows_per_label, id_col, text_col), train, rows_per_label) \
        or QualityModel(b"", b"", 0.0, 0.0)
