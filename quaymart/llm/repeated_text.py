"""Removal of text that also occurs in an earlier document, by suffix order over shards of the corpus.

Documents are packed into chunks of whole texts.  In every string of ``length``
bytes, the 16 bytes of least hash are its anchor, so equal strings have equal
anchors wherever they are.  The rows between the steps are small tables of
anchors or regions, sent from each chunk to each shard of anchors and back:

1. each chunk sends its anchors, and learns which ones other documents have too;
2. it sends the regions around those, equal regions once, with the least id;
3. each shard sorts the suffixes of its regions by induced sorting, and answers
   which strings also start in a region of a smaller id;
4. the chunk removes the bytes that such strings cover.

A passage that very many documents share thus reaches its shard once per chunk.
An anchor with very many different regions around it, such as a common line between
all kinds of neighbours, is not left to one shard: its regions are cut into single
strings, which equal content sends to the same shard and all else spreads out.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaymart.llm.induced_sort import suffix_groups
from quaymart.llm.texts import blocks, combine, span_hashes, utf8
from quaymart.session import materialize

CHUNK = 4 << 20
PIECE = 1 << 20
MOST_SHARDS = 4096
ANCHOR = 16
#: Different regions of one anchor beyond which they are cut into strings; about what a shard holds anyway.
CROWD = 1 << 15
MESSAGE = "to long, sender long, body binary"
OWN = -1  # the sender of a chunk's own row


def _squeeze(*arrays: np.ndarray) -> bytes:
    """Compressed arrays; bytes of the same place value stand together."""
    planes = [(a.dtype.str, np.ascontiguousarray(a.view(np.uint8).reshape(-1, a.itemsize).T).tobytes()) for a in arrays]
    return zstandard.compress(pickle.dumps(planes), 3)


def _expand(body: bytes) -> list[np.ndarray]:
    return [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
            for kind, x in pickle.loads(zstandard.decompress(body))]


def _messages(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    to, sender, body = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(to, pa.int64()), pa.array(sender, pa.int64()),
                                       pa.array(body, pa.binary())], ["to", "sender", "body"])


def _deliver(messages: DataFrame, answer: Callable[[int, dict[int, bytes]], Iterator[pa.RecordBatch]],
             schema: str | StructType = MESSAGE) -> DataFrame:
    """``answer`` applied to each receiver and its messages by sender."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        receiver, inbox = None, {}
        for batch in batches:
            for to, sender, body in zip(*batch.columns, strict=True):
                if (to := to.as_py()) != receiver:
                    if inbox:
                        yield from answer(receiver, inbox)
                    receiver, inbox = to, {}
                inbox[sender.as_py()] = body.as_py()
        if inbox:
            yield from answer(receiver, inbox)

    return messages.repartition("to").sortWithinPartitions("to").mapInArrow(run, schema)


def _regions(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last string start, anchor and content hash, and text of each run of strings with one anchor."""
    found = [tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.int64))]
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    width, half = length - ANCHOR + 1, 1 << (length.bit_length() - 1)
    for at in range(0, len(data) - length + 1, PIECE):
        gram, size, grams = data[at:at + PIECE + length - 1] + np.uint64(1), 1, {}
        text = texts[at:at + len(gram)]
        starts = np.flatnonzero(text[:len(gram) - length + 1] == text[length - 1:])
        if not len(starts):
            continue
        while size < half:
            gram = gram[:-size] * np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64)) + gram[size:]
            if size == 4:  # so that no sum of differences cancels out
                gram ^= gram >> np.uint64(29)
            size *= 2
            if size in (ANCHOR, half):
                grams[size] = gram
        anchors = combine(grams[ANCHOR])
        place = np.uint64((1 << 21) - 1)
        least, size = (anchors & ~place) | np.arange(len(anchors), dtype=np.uint64), 1
        while 2 * size <= width:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        chosen = (np.minimum(least[starts], least[starts + width - size]) & place).astype(np.int64)
        new = np.r_[True, (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)]
        first, last = starts[new], starts[np.r_[new[1:], True]]
        whole, shift = grams[half], length - half
        content = combine(whole[first], whole[first + shift], whole[last], whole[last + shift],
                          (last - first).astype(np.uint64))
        found.append((first + at, last + at, anchors[chosen[new]], content, text[first]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each ``start``, one range after the other."""
    return np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)


def _least_of_equal(content: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each different content the row of least owner, and for each row the number of its content."""
    order = np.lexsort((owner, content))
    new = np.r_[True, content[order][1:] != content[order][:-1]][:len(order)]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


class _Chunk:
    """A chunk's rows with the anchors and regions of its texts; every step derives the same ones."""

    def __init__(self, body: bytes, shards: int, length: int):
        self.batch = pa.ipc.open_stream(body).read_next_batch()
        self.length, self.shards = length, shards
        # a null id counts as larger than any other
        self.ids = self.batch["id"].fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        self.data, self.offsets = utf8(self.batch["text"])
        self.first, self.last, anchor, self.content, self.text = _regions(self.data, self.offsets, length)
        self.shard = (anchor % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((self.text, anchor, self.shard))
        new = np.r_[True, anchor[order][1:] != anchor[order][:-1]][:len(order)]
        self.anchors = order[new]  # a region of each different anchor
        self.values = anchor[self.anchors] >> np.uint64(24)
        ends = np.r_[new[1:], True][:len(order)]
        self.many = self.text[order[ends]] != self.text[self.anchors]
        self.number = np.empty(len(order), np.int64)  # of each region's anchor
        self.number[order] = np.cumsum(new) - 1

    def by_shard(self, regions: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Shard, first and last + 1 place of runs of regions in the order of their shards."""
        shard = self.shard[regions]
        cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]][:len(shard)]).tolist()
        return zip(shard[cuts].tolist(), cuts, [*cuts[1:], len(shard)][:len(cuts)], strict=True)

    def crowds(self) -> np.ndarray:
        """How many different regions each anchor has, counted up to 65,535."""
        count = np.bincount(self.number, minlength=len(self.anchors))
        several = np.flatnonzero(count[self.number] > 1)
        found = np.unique(combine(self.number[several].astype(np.uint64), self.content[several]), return_index=True)[1]
        count[count > 1] = 0
        count += np.bincount(self.number[several[found]], minlength=len(count))
        return np.minimum(count, 65535).astype(np.uint16)

    def shared(self, answers: dict[int, bytes]) -> None:
        """Take in which anchors other documents have too, and choose one region of each content around them."""
        known, crowded = np.zeros((2, len(self.anchors)), bool)
        for shard, a, b in self.by_shard(self.anchors):
            found = np.unpackbits(np.frombuffer(answers[shard], np.uint8), count=2 * (b - a))
            known[a:b], crowded[a:b] = found[:b - a], found[b - a:]
        self.regions = np.flatnonzero(known[self.number]) if len(known) else np.zeros(0, np.int64)
        if crowded.any():
            self.cut(crowded[self.number[self.regions]])
        owner, content = self.ids[self.text[self.regions]], self.content[self.regions]
        order = np.lexsort((owner, content, self.shard[self.regions]))
        new = np.r_[True, content[order][1:] != content[order][:-1]][:len(order)]
        self.chosen = self.regions[order[new]]
        self.copy_of = np.empty(len(order), np.int64)
        self.copy_of[order] = np.cumsum(new) - 1

    def cut(self, crowded: np.ndarray) -> None:
        """Replace some of ``regions`` by their strings, each a region of its own that its content sends to a shard."""
        whole, parts = self.regions[~crowded], self.regions[crowded]
        count = self.last[parts] - self.first[parts] + 1
        start, content = _ranges(self.first[parts], count), []
        for a in range(0, len(start), PIECE >> 6):
            at = start[a:a + (PIECE >> 6)]
            edges = np.arange(len(at) + 1) * self.length
            content.append(span_hashes(self.data[_ranges(at, np.full(len(at), self.length))], edges[:-1], edges[1:]))
        content = np.concatenate([np.zeros(0, np.uint64), *content])
        self.shard = np.r_[self.shard[whole], (content % np.uint64(self.shards)).astype(np.int64)]
        self.text = np.r_[self.text[whole], np.repeat(self.text[parts], count)]
        self.first, self.last = np.r_[self.first[whole], start], np.r_[self.last[whole], start]
        self.content = np.r_[self.content[whole], content]
        self.regions = np.arange(len(self.first))

    def covered(self, answers: dict[int, bytes]) -> np.ndarray:
        """Whether each byte lies in a string that also starts in a document of a smaller id."""
        strings = self.last[self.chosen] - self.first[self.chosen] + 1
        starts = np.r_[0, np.cumsum(strings)]
        earlier = np.zeros(starts[-1], bool)
        for shard, a, b in self.by_shard(self.chosen):
            earlier[starts[a]:starts[b]] = np.unpackbits(np.frombuffer(answers[shard], np.uint8),
                                                         count=starts[b] - starts[a])
        count = strings[self.copy_of]
        same = self.ids[self.text[self.regions]] == self.ids[self.text[self.chosen[self.copy_of]]]
        found = earlier[_ranges(starts[self.copy_of], count)] | ~np.repeat(same, count)
        start = _ranges(self.first[self.regions], count)[found]
        change = np.bincount(start, minlength=len(self.data) + 1)
        change -= np.bincount(start + self.length, minlength=len(self.data) + 1)
        return np.cumsum(change)[:-1] > 0


def _repeated_anchors(shard: int, inbox: dict[int, bytes], crowd: int) -> Iterator[pa.RecordBatch]:
    """For each chunk, which of its anchors are in another document, and which have more than ``crowd`` regions."""
    parts = {sender: _expand(body) for sender, body in inbox.items()}
    values = np.concatenate([np.cumsum(steps) for steps, _, _ in parts.values()])
    found = np.concatenate([many for _, many, _ in parts.values()]).astype(bool)
    regions = np.concatenate([count for _, _, count in parts.values()]).astype(np.int64)
    order = np.argsort(values, kind="stable")
    first = np.r_[True, values[order][1:] != values[order][:-1]][:len(order)]
    same = ~first[1:]
    found[order[1:][same]] = found[order[:-1][same]] = True
    crowded = np.empty(len(order), bool)
    crowded[order] = (np.add.reduceat(regions[order], np.flatnonzero(first)) > crowd)[np.cumsum(first) - 1]
    ends = np.cumsum([len(steps) for steps, _, _ in parts.values()])[:-1]
    yield _messages([(sender, shard, np.packbits(np.concatenate(answer)).tobytes()) for sender, *answer in zip(
        parts, np.split(found, ends), np.split(crowded, ends), strict=True)])


def _earlier_strings(shard: int, inbox: dict[int, bytes], length: int) -> Iterator[pa.RecordBatch]:
    """For each chunk, which strings of its regions also start in a region of a smaller id."""
    parts = {sender: _expand(body) for sender, body in inbox.items()}
    sizes = np.concatenate([size for size, _, _ in parts.values()]).astype(np.int64)
    owner = np.concatenate([ids for _, ids, _ in parts.values()])
    data = np.concatenate([data for _, _, data in parts.values()])
    # equal regions of several chunks are sorted once, for their least id
    start = np.cumsum(sizes) - sizes
    chosen, copy_of = _least_of_equal(span_hashes(data, start, start + sizes), owner)
    strings = sizes - length + 1
    first = np.cumsum(strings[chosen]) - strings[chosen]
    earlier = _also_earlier(data[_ranges(start[chosen], sizes[chosen])], sizes[chosen], owner[chosen], length)
    found = earlier[_ranges(first[copy_of], strings)] | np.repeat(owner > owner[chosen[copy_of]], strings)
    cuts = np.r_[0, np.cumsum(strings)][np.cumsum([0, *(len(size) for size, _, _ in parts.values())])]
    yield _messages([(sender, shard, np.packbits(found[a:b]).tobytes())
                     for sender, a, b in zip(parts, cuts[:-1], cuts[1:], strict=True)])


def _also_earlier(data: np.ndarray, sizes: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For each string of each region, in order, whether a region of a smaller id has it too."""
    ends = np.cumsum(sizes + 1)
    text = np.zeros(ends[-1], np.uint8)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    text[inside] = data + np.uint8(1)
    is_start = np.zeros(len(text), bool)
    is_start[_ranges(ends - 1 - sizes, sizes - length + 1)] = True
    at, group, last = [], [], 0
    for suffixes, shared in suffix_groups(text, length):
        number = last + np.cumsum(shared < length)
        last, wanted = number[-1], is_start[suffixes]
        at.append(suffixes[wanted].astype(np.int32))
        group.append(number[wanted].astype(np.int32))
    at, group = np.concatenate(at), np.concatenate(group)
    ids = owner[np.searchsorted(ends, at, "right")]
    first = np.r_[True, group[1:] != group[:-1]]
    least = np.minimum.reduceat(ids, np.flatnonzero(first))
    earlier = np.zeros(len(text), bool)
    earlier[at] = ids > least[np.cumsum(first) - 1]
    return earlier[is_start]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, _, _ in blocks(batch["text"], CHUNK):
            sink = pa.BufferOutputStream()
            part = pa.RecordBatch.from_arrays([c.take(pa.array(range(a, b))) for c in batch.columns], schema=batch.schema)
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(part)
            yield _messages([(uuid.uuid4().int >> 65, OWN, sink.getvalue().to_pybytes())])


def _each_chunk(docs: DataFrame, length: int, emit: Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray],
                                                            pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """``emit`` (rows, bytes, offsets, covered bytes) applied to every chunk of ``docs``, with columns id and text."""
    if length < 2 * ANCHOR:
        raise ValueError(f"strings need at least {2 * ANCHOR} bytes")
    chunks = materialize(docs.mapInArrow(_chunks, MESSAGE), "chunks")
    shards, crowd = min(MOST_SHARDS, max(1, chunks.count() * 3 // 5)), CROWD

    def send_anchors(batches):
        for batch in batches:
            for to, body in zip(batch["to"].to_pylist(), batch["body"], strict=True):
                chunk = _Chunk(body.as_py(), shards, length)
                crowds = chunk.crowds()
                yield _messages([(shard, to, _squeeze(np.diff(chunk.values[a:b], prepend=np.uint64(0)),
                                                      chunk.many[a:b].astype(np.uint8), crowds[a:b]))
                                 for shard, a, b in chunk.by_shard(chunk.anchors)])

    def send_regions(to, inbox):
        chunk = _Chunk(inbox.pop(OWN), shards, length)
        chunk.shared(inbox)
        size = chunk.last[chunk.chosen] - chunk.first[chunk.chosen] + length
        for shard, a, b in chunk.by_shard(chunk.chosen):
            regions, n = chunk.chosen[a:b], size[a:b]
            yield _messages([(shard, to, _squeeze(n.astype(np.uint16), chunk.ids[chunk.text[regions]],
                                                  chunk.data[_ranges(chunk.first[regions], n)]))])

    def finish(to, inbox):
        chunk = _Chunk(inbox.pop(OWN), shards, length)
        chunk.shared({-2 - s: b for s, b in inbox.items() if s < OWN})
        yield emit(chunk.batch, chunk.data, chunk.offsets,
                   chunk.covered({s: b for s, b in inbox.items() if s >= 0}))

    known = materialize(_deliver(chunks.mapInArrow(send_anchors, MESSAGE),
                                 lambda shard, inbox: _repeated_anchors(shard, inbox, crowd)), "anchors")
    regions = _deliver(chunks.unionByName(known), send_regions)
    earlier = _deliver(regions, lambda shard, inbox: _earlier_strings(shard, inbox, length))
    # answers about anchors come from senders -2, -3 ... in the last step, beside those about strings
    return _deliver(chunks.unionByName(known.withColumn("sender", -2 - F.col("sender"))).unionByName(earlier),
                    finish, schema)


def _spans(covered: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of the maximal covered runs within each text, and each text's first run."""
    edge = np.zeros(len(covered) + 1, bool)
    edge[offsets] = True
    before = np.r_[False, covered[:-1]][:len(covered)]
    start = np.flatnonzero(covered & (~before | edge[:-1]))
    after = np.r_[covered[1:], False][:len(covered)]
    return start, np.flatnonzero(covered & (~after | edge[1:])) + 1, np.searchsorted(start, offsets)


def find_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """(id, n_bytes, spans, kept) for every row of ``docs``.

    spans are the maximal runs (start, end) of UTF-8 bytes that lie in a string of ``length`` bytes which
    also starts in a row of a smaller id, and kept the other bytes.  Null and empty texts have no bytes.
    A null id counts as larger than all others; rows of equal ids take nothing from each other.
    """
    def emit(batch, data, offsets, covered):
        start, end, bounds = _spans(covered, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        spans = pa.StructArray.from_arrays([pa.array(start - offsets[text]), pa.array(end - offsets[text])],
                                           ["start", "end"])
        kept = np.r_[0, np.cumsum(~covered)][offsets].astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spans),
             pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(kept), pa.py_buffer(data[~covered])])],
            ["id", "n_bytes", "spans", "kept"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return _each_chunk(rows, length, emit,
                       "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def without_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """``docs`` with the repeated text taken out of ``text_col``, whole characters only; null texts stay null."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    place = docs.columns.index(text_col)
    rows = docs.toDF(*names).withColumns({"id": F.col(names[docs.columns.index(id_col)]).cast("long"),
                                          "text": F.col(names[place])}).drop(names[place])

    def emit(batch, data, offsets, covered):
        lead = (data & 0xC0) != 0x80  # a character goes if all of its bytes are covered
        first = np.flatnonzero(lead)
        if len(first):
            covered = np.repeat(np.logical_and.reduceat(covered, first), np.diff(np.r_[first, len(data)]))
        kept = np.r_[0, np.cumsum(~covered)][offsets].astype(np.int32)
        text = pa.Array.from_buffers(pa.string(), len(batch), [None, pa.py_buffer(kept), pa.py_buffer(data[~covered])])
        text = pc.if_else(batch["text"].is_null(), pa.scalar(None, pa.string()), text)
        return pa.RecordBatch.from_arrays([text if n == names[place] else batch[n] for n in names], names)

    return _each_chunk(rows, length, emit, docs.toDF(*names).schema).toDF(*docs.columns)
