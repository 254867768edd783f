"""Token counts of whole texts for a sentencepiece BPE model, by merging arrays of pre-tokens in step.

No piece of the model has a space mark after another character, so a text's
pre-tokens are its runs of space marks with the characters that follow.  All new
pre-tokens of a block of texts lie in one ragged array of symbols.  In each round
every pre-token merges all places of its own lowest-ranked pair at once; those
without a pair left are done, and their surviving symbols are their tokens.

Two neighbouring characters that no piece has side by side never merge, so a
pre-token falls apart there into parts that merge on their own.  That keeps long
texts without a space, such as encoded files, from needing a round over their
whole length for each pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quaymart.llm.texts import blocks

SPACE = "▁"
PRE_TOKENS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

KNOWN = 300_000
BLOCK = 8 << 20
NEVER = np.iinfo(np.int32).max


class PieceMerges:
    """The pieces of a sentencepiece BPE model in the order in which they merge."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        pieces = [(-model.get_score(i), i) for i in range(model.get_piece_size())
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        names = [model.id_to_piece(i) for _, i in sorted(pieces)]
        if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in names):
            raise ValueError(f"{path} has pieces that go on after a space; its texts have no pre-tokens")
        rank = {name: i for i, name in enumerate(names)}
        self.size = len(names)
        self.letters = np.full(0x110000, -1, np.int32)
        for name, i in rank.items():
            if len(name) == 1:
                self.letters[ord(name)] = i
        beside = {(a, b) for name in names for a, b in zip(name, name[1:])}
        self.beside = np.array(sorted(rank[a] * self.size + rank[b] for a, b in beside
                                      if a in rank and b in rank), np.int64)
        splits = sorted((rank[name[:k]] * self.size + rank[name[k:]], i) for name, i in rank.items()
                        for k in range(1, len(name)) if name[:k] in rank and name[k:] in rank)
        self.keys, self.merged = (np.array(x, np.int64) for x in zip(*splits, strict=True))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into, which is its rank too; ``NEVER`` if there is none."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], NEVER)

    def apart(self, letters: np.ndarray) -> np.ndarray:
        """Whether no piece has each letter right after the one before it; the first has none before it."""
        keys = letters[:-1].astype(np.int64) * self.size + letters[1:]
        at = np.searchsorted(self.beside, keys).clip(max=len(self.beside) - 1)
        return np.r_[True, (self.beside[at] != keys) | (letters[:-1] < 0) | (letters[1:] < 0)]


@lru_cache(maxsize=2)
def piece_merges(path: str) -> PieceMerges:
    return PieceMerges(path)


def count_all(words: list[str], merges: PieceMerges) -> np.ndarray:
    """The number of tokens of each word (none of them empty)."""
    sizes = np.array([len(w) for w in words], np.int64)
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    symbol = merges.letters[points]
    # a character that is no piece gives a token for each of its bytes
    width = np.where(symbol >= 0, 1, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
    first = np.cumsum(sizes) - sizes
    cut = merges.apart(symbol)
    cut[first] = True
    word = np.cumsum(cut) - 1  # parts of words from here on
    owner = word[first]
    counts = np.zeros(word[-1] + 1, np.int64)

    def pairs(at):
        right = np.minimum(at + 1, len(symbol) - 1)
        found = merges.ranks(symbol[at], symbol[right])
        return np.where((right > at) & (word[right] == word[at]), found, NEVER)

    rank = pairs(np.arange(len(symbol)))
    while len(symbol):
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        length = np.diff(np.r_[first, len(word)])
        best = np.minimum.reduceat(rank, first)
        done = best == NEVER
        counts[word[first[done]]] = np.add.reduceat(width, first)[done]
        if done.all():
            break
        going, best = np.repeat(~done, length), np.repeat(best, length)[np.repeat(~done, length)]
        symbol, width, word, rank = symbol[going], width[going], word[going], rank[going]
        chosen = rank == best
        if (chosen[1:] & chosen[:-1]).any():  # overlapping pairs merge from the left
            at = np.arange(len(chosen))
            start = np.maximum.accumulate(np.where(chosen & ~np.r_[False, chosen[:-1]], at, 0))
            chosen &= (at - start) % 2 == 0
        symbol[chosen] = best[chosen]
        kept = np.r_[True, ~chosen[:-1]]
        stale = (chosen | np.r_[chosen[1:], False] | np.r_[chosen[2:], False, False][:len(chosen)])[kept]
        symbol, width, word, rank = symbol[kept], width[kept], word[kept], rank[kept]
        stale = np.flatnonzero(stale)
        rank[stale] = pairs(stale)
    return np.add.reduceat(counts, owner)


class Counter:
    """Counts tokens of blocks of texts, and keeps the counts of the pre-tokens it has seen."""

    def __init__(self, merges: PieceMerges):
        self.merges, self.known = merges, {}

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > KNOWN:
            self.known = {}
        known = self.known
        parts = [PRE_TOKENS.findall((SPACE + t).replace(" ", SPACE)) if t else [] for t in texts]
        new = list({w for part in parts for w in part if w not in known})
        if new:
            known.update(zip(new, count_all(new, self.merges).tolist(), strict=True))
        return [sum([known[w] for w in part]) for part in parts]


def count_tokens(text: Column | str, path: str) -> Column:
    """A long column: tokens of whole texts without begin and end marks; null and empty texts have none.

    ``path`` is a sentencepiece BPE model with byte fallback that every executor can read.
    """
    def counted(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(piece_merges(path))
        for texts in arrays:
            counts = [n for a, b, _, _ in blocks(texts, BLOCK)
                      for n in counter.count([t or "" for t in texts.slice(a, b - a).to_pylist()])]
            yield pa.array(counts, pa.int64())

    return F.arrow_udf(counted, "long")(text)
