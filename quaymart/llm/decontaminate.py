"""Benchmark decontamination: find benchmark passages in documents with an FM-index of each shard of texts.

A benchmark text is searched for as its windows of consecutive words.  A shard is
a block of whole documents.  Words outside the benchmark's vocabulary can be in no
occurrence, so the index covers the documents' runs of benchmark words, each run
behind a separator.  All windows are searched backwards together, by ranks in a
wavelet matrix over the Burrows-Wheeler transform; sampled suffix positions give
the places of the occurrences, and overlapping places merge into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.llm.texts import ASCII_LOWER, blocks, distinct, span_hashes, utf8, word_spans

SAMPLING = 8
BENCHMARK_BLOCK = 8 << 20


@dataclass(frozen=True)
class Phrases:
    """Different windows of benchmark words, as rows of word numbers from 1, and the items that have them."""
    vocabulary: np.ndarray  # word hashes in order
    windows: np.ndarray     # word numbers; 0 before the first word of a short window
    pairs: np.ndarray       # (window, item) rows in order of the window
    items: list[str | None]

    @property
    def sizes(self) -> np.ndarray:
        return (self.windows > 0).sum(1)


def phrases(items: list, texts: list[str | None], width: int) -> Phrases:
    """The windows of ``width`` words of each text; a text of fewer words, but not none, is one window."""
    data, offsets = utf8(pa.array(texts, pa.string()))
    data = ASCII_LOWER[data]
    start, end, bounds = word_spans(data, offsets)
    hashes = span_hashes(data, start, end)
    vocabulary = distinct(hashes)
    words = np.searchsorted(vocabulary, hashes) + 1
    windows, owner = [np.zeros((0, width), np.int64)], []
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if b > a:
            found = np.lib.stride_tricks.sliding_window_view(words[a:b], min(width, b - a))
            windows.append(np.pad(found, ((0, 0), (width - found.shape[1], 0))))
            owner += [i] * len(found)
    windows, which = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
    pairs = np.unique(np.c_[which.ravel(), np.array(owner, np.int64)], axis=0)
    return Phrases(vocabulary, windows, pairs, [None if i is None else str(i) for i in items])


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the length that the ranks tell apart."""
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(len(symbols), np.int64)
    step = 0
    while True:
        key = symbols if not step else rank * (len(rank) + 1) + np.r_[rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)]
        if step:
            order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(len(symbols), np.int64)
        rank[order] = np.cumsum(np.r_[False, key[1:] != key[:-1]])
        if not len(rank) or rank[order[-1]] == len(rank) - 1:
            return order
        step = step * 2 or 1


class FMIndex:
    """Backward search and location of words in runs, each of which follows a separator."""

    def __init__(self, text: np.ndarray, size: int):
        """``text``: word numbers from 1 to ``size``, with a 0 before each run."""
        breaks = text == 0
        # every separator is a symbol of its own, so no two suffixes agree beyond one
        order = suffix_array(np.where(breaks, np.cumsum(breaks) - 1, text + breaks.sum()))
        last = text[order - 1]
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=size + 1))]
        at = np.arange(len(text))
        sampled = (at % SAMPLING == 0) | breaks | np.r_[False, breaks[:-1]]  # no walk crosses a separator
        self.position = np.where(sampled[order], order, -1)
        self.last = last
        self.levels = []
        for bit in reversed(range(max(1, size.bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(ones)], len(last) - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the transform."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            at = np.where(one, zeros + ones[at], at - ones[at])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return at - start

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last + 1 row of the suffixes that begin with each window (words right-aligned)."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.last))
        going = np.arange(len(windows))
        for column in reversed(range(windows.shape[1])):
            going = going[(windows[going, column] > 0) & (high[going] > low[going])]
            if not len(going):
                break
            word = windows[going, column]
            low[going] = self.first[word] + self.rank(word, low[going])
            high[going] = self.first[word] + self.rank(word, high[going])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each row, by stepping back to a sampled one."""
        rows, found = rows.copy(), self.position[rows]
        going, steps = np.flatnonzero(found < 0), 0
        while len(going):
            steps += 1
            word = self.last[rows[going]]
            rows[going] = self.first[word] + self.rank(word, rows[going])
            at = self.position[rows[going]]
            found[going] = np.where(at >= 0, at + steps, -1)
            going = going[at < 0]
        return found


def _occurrences(words: np.ndarray, text: np.ndarray, known: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Window and first word of every occurrence; words: numbers or 0, text: the text of each word."""
    size = known.sizes
    least = size.min() if len(size) else 1
    inside = words > 0
    joined = np.r_[False, inside[1:] & inside[:-1] & (text[1:] == text[:-1])]
    first = np.flatnonzero(inside & ~joined)
    length = np.diff(np.r_[np.flatnonzero((inside & ~joined)[inside]), inside.sum()])
    first, length = first[length >= least], length[length >= least]  # shorter runs hold no window
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = np.cumsum(length + 1) - length - 1  # of each run's separator in the indexed text
    place = np.repeat(first - start - 1, length + 1) + np.arange(length.sum() + len(length))
    separator = np.zeros(len(place), bool)
    separator[start] = True
    index = FMIndex(np.where(separator, 0, words[place]), len(known.vocabulary))
    low, high = index.search(known.windows)
    count = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(count)), count)
    rows = np.arange(len(window)) - np.repeat(np.cumsum(count) - count - low, count)
    return window, place[index.locate(rows)]


def _contamination(texts: pa.Array, benchmark: list) -> Iterator[tuple]:
    """(n_words, n_hit, items, spans) of each text."""
    for a, b, data, offsets in blocks(texts):
        data = ASCII_LOWER[data]
        start, end, bounds = word_spans(data, offsets)
        hashes = span_hashes(data, start, end)
        text = np.repeat(np.arange(b - a), np.diff(bounds))
        cover, items = np.zeros(len(start) + 1, np.int64), {}
        for known in benchmark:
            known = known.value
            if not len(known.vocabulary):
                continue
            at = np.searchsorted(known.vocabulary, hashes).clip(max=len(known.vocabulary) - 1)
            window, first = _occurrences(np.where(known.vocabulary[at] == hashes, at + 1, 0), text, known)
            np.add.at(cover, first, 1)
            np.add.at(cover, first + known.sizes[window], -1)
            met = distinct(text[first] * len(known.windows) + window)
            row, window = met // max(1, len(known.windows)), met % max(1, len(known.windows))
            low, high = (np.searchsorted(known.pairs[:, 0], window, side) for side in ("left", "right"))
            for r, i, j in zip(row.tolist(), low.tolist(), high.tolist(), strict=True):
                items.setdefault(r, set()).update(known.items[k] for k in known.pairs[i:j, 1])
        hit = np.cumsum(cover[:-1]) > 0
        total = np.r_[0, np.cumsum(hit)][bounds]
        for i, (x, y) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            spans = []
            if n := int(total[i + 1] - total[i]):
                edges = np.flatnonzero(np.diff(np.r_[False, hit[x:y], False])).reshape(-1, 2)
                spans = [{"start": int(start[x + p] - offsets[i]), "end": int(end[x + q - 1] - offsets[i])}
                         for p, q in edges]
            yield int(y - x), n, sorted(items.get(i, set()) - {None}), spans


SCHEMA = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"


def contamination(text: Column | str, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                  width: int = 13) -> Column:
    """A struct column (n_words, n_hit, items, spans) for whole texts.

    n_words counts a text's words, n_hit those inside an occurrence of a benchmark window; items are the
    ids, as text and in order, of the items with such windows, and spans the merged occurrences as byte
    offsets into the UTF-8 text.  Null and empty texts have no words.  Words of an item with a null id
    count as hit, but the item isn't listed.  The benchmark reaches the executors in blocks of about
    ``BENCHMARK_BLOCK`` characters, which each shard is searched for in turn.
    """
    spark, parts, ids, texts, size = benchmark.sparkSession, [], [], [], 0

    def close():
        parts.append(spark.sparkContext.broadcast(phrases(ids, texts, width)))

    for row in benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).toLocalIterator():
        if size > BENCHMARK_BLOCK:
            close()
            ids, texts, size = [], [], 0
        ids.append(row["id"])
        texts.append(row["text"])
        size += len(row["text"] or "")
    close()

    def found(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()),
                 pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        for batch in arrays:
            columns = list(zip(*_contamination(batch, parts), strict=True)) or [()] * 4
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["n_words", "n_hit", "items", "spans"])

    return F.arrow_udf(found, SCHEMA)(text)


def is_contaminated(found: Column) -> Column:
    """Whether at least a twentieth of the words, and at least one, stand in benchmark passages."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
