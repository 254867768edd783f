"""Byte-pair encoding and decoding of whole texts with a byte-level vocabulary.

Texts are split into pre-tokens, and each block of texts merges all its new
pre-tokens together.  An index maps every mergeable pair to the places where it
occurs.  Ranks are taken in ascending order; all places of a pair merge at once,
and the pairs that this makes are added to the lists of their own, higher ranks.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from quaymart.llm.texts import blocks

# How byte-level vocabularies split a text: contractions, words, numbers, other signs, white space.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Pre-tokens kept from earlier blocks of a task; beyond this many the store starts anew.
KNOWN = 300_000
BLOCK = 8 << 20


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*ids.values(), *self.special.values()])
        self.bytes = [b""] * self.size
        for token, i in ids.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = ids[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in pairs], np.int64)
        self.right = np.array([ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = self.left * self.size + self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        specials = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.split = regex.compile(f"({specials})") if specials else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 where it never merges."""
        keys = left * self.size + right
        at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _by_rank(index: dict[int, list], active: list[int], ranks: np.ndarray, places: np.ndarray) -> None:
    """Add places to the lists of their pairs' ranks."""
    found = ranks >= 0
    ranks, places = ranks[found], places[found]
    if not len(ranks):
        return
    order = np.argsort(ranks, kind="stable")
    ranks, places = ranks[order], places[order]
    cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
    starts = [0, *cuts.tolist(), len(ranks)]
    for rank, a, b in zip(ranks[starts[:-1]].tolist(), starts, starts[1:], strict=False):
        if rank in index:
            index[rank].append(places[a:b])
        else:
            index[rank] = [places[a:b]]
            heapq.heappush(active, rank)


def merge_all(words: list[bytes], vocab: Vocabulary) -> list[np.ndarray]:
    """The token ids of each word."""
    if not words:
        return []
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes)
    symbol = vocab.first[np.frombuffer(b"".join(words), np.uint8)]
    after = np.arange(1, len(symbol) + 1)
    before = np.arange(-1, len(symbol) - 1)
    after[ends[sizes > 0] - 1] = -1
    before[(ends - sizes)[sizes > 0]] = -1
    index: dict[int, list] = {}
    active: list[int] = []
    places = np.flatnonzero(after >= 0)
    _by_rank(index, active, vocab.ranks(symbol[places], symbol[after[places]]), places)
    while active:
        rank = heapq.heappop(active)
        left, right, merged = vocab.left[rank], vocab.right[rank], vocab.merged[rank]
        lists = index.pop(rank)
        places = np.sort(np.concatenate(lists)) if len(lists) > 1 else lists[0]
        # earlier merges may have used a place, or listed it twice
        places = places[(symbol[places] == left) & (after[places] >= 0)]
        places = places[symbol[after[places]] == right]
        if len(places) > 1:
            places = places[np.r_[True, places[1:] != places[:-1]]]
            if left == right:  # of a run of the same symbol, every other place counted from its start
                joined = np.r_[False, after[places[:-1]] == places[1:]]
                nth = np.arange(len(places))
                places = places[(nth - np.maximum.accumulate(np.where(joined, 0, nth))) % 2 == 0]
        if not len(places):
            continue
        gone = after[places]
        beyond = after[gone]
        symbol[places], symbol[gone] = merged, -1
        after[places] = beyond
        inner = beyond >= 0
        before[beyond[inner]] = places[inner]
        ahead = before[places]
        ahead = ahead[ahead >= 0]
        changed = np.concatenate([ahead, places[inner]])
        _by_rank(index, active, vocab.ranks(symbol[changed], symbol[after[changed]]), changed)
    kept = symbol >= 0
    counts = np.r_[0, np.cumsum(kept)][np.r_[0, ends]]
    symbol = symbol[kept].astype("<u4")
    return [symbol[a:b] for a, b in zip(counts.tolist(), counts[1:].tolist(), strict=False)]


class Encoder:
    """Encodes blocks of texts, and keeps the ids of the pre-tokens it has seen."""

    def __init__(self, vocab: Vocabulary):
        self.vocab, self.known = vocab, {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > KNOWN:
            self.known = {}
        known, special, split = self.known, self.vocab.special, self.vocab.split
        parts = []
        for text in texts:
            if split and split.search(text):
                part = []
                for piece in split.split(text):
                    part += [piece] if piece in special else PRE_TOKENS.findall(piece)
            else:
                part = PRE_TOKENS.findall(text)
            parts.append(part)
        for token, i in special.items():
            known[token] = np.array([i], "<u4").tobytes()
        new = list({w for part in parts for w in part if w not in known})
        for word, ids in zip(new, merge_all([w.encode() for w in new], self.vocab), strict=True):
            known[word] = ids.tobytes()
        for part in parts:
            yield b"".join([known[w] for w in part])


def decode(ids: bytes, vocab: Vocabulary) -> str:
    """The text of token ids; bytes that are not UTF-8 become replacement characters."""
    table = vocab.bytes
    return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def _batches(texts: pa.Array) -> Iterator[list[str]]:
    for a, b, _, _ in blocks(texts, BLOCK):
        yield [t or "" for t in texts.slice(a, b - a).to_pylist()]


def encode_texts(text: Column | str, path: str) -> Column:
    """An array column of the token ids of whole texts; null and empty texts have none.

    ``path`` is a vocabulary file that every executor can read.  Special tokens written in a text
    are encoded as such; none are added.
    """
    def encoded(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary(path))
        for texts in arrays:
            ids = [np.frombuffer(x, "<i4") for part in _batches(texts) for x in encoder.encode(part)]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, "<i4"), *ids])))

    return F.arrow_udf(encoded, "array<int>")(text)


def decode_ids(ids: Column | str, path: str) -> Column:
    """A string column of the texts of token ids; null gives an empty text."""
    def decoded(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(path)
        for lists in arrays:
            yield pa.array([decode(np.array(x.as_py() or [], "<u4").tobytes(), vocab) for x in lists], pa.string())

    return F.arrow_udf(decoded, "string")(ids)


def round_trip(text: Column | str, path: str) -> Column:
    """A struct column (n_tokens, ids_sha256, decoded_sha256) from encoding whole texts and decoding their ids.

    The digests are of the ids as little-endian unsigned 32-bit integers and of the decoded text in
    UTF-8, so that two encoders can be compared without moving the ids of a corpus.
    """
    def digests(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(path)
        encoder = Encoder(vocab)
        for texts in arrays:
            rows = [(len(ids) // 4, sha256(ids).hexdigest(), sha256(decode(ids, vocab).encode()).hexdigest())
                    for part in _batches(texts) for ids in encoder.encode(part)]
            counts, ids, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)
