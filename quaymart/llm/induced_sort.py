"""Suffix order and common prefixes up to a given length, by induced sorting through queues on disk.

A suffix whose first byte is at least its second comes right behind what its
successor's place implies: scanning the suffixes in order and queueing each one's
predecessor under its first byte gives all of these in order.  The tuples in the
queues carry a suffix and the prefix that it shares with the one queued before it.
A second scan over the complemented bytes gives the others, from the first ones.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Tuples that are handled at once, and bytes of a queue that stay in memory.
BATCH = 1 << 18
IN_MEMORY = 1 << 17

TUPLE = np.dtype([("at", "<i4"), ("shared", "<i4")])


class Queue:
    """Tuples in the order in which they came; beyond ``IN_MEMORY`` bytes they lie in a temporary file."""

    def __init__(self):
        self.file, self.read, self.written = tempfile.SpooledTemporaryFile(max_size=IN_MEMORY), 0, 0

    def put(self, rows: np.ndarray) -> None:
        self.file.seek(self.written)
        self.written += self.file.write(rows.tobytes())

    def take(self) -> np.ndarray:
        self.file.seek(self.read)
        rows = np.frombuffer(self.file.read(BATCH * TUPLE.itemsize), TUPLE)
        self.read += rows.nbytes
        return rows

    def reversed(self) -> Queue:
        """The same tuples from the last to the first, each with what it shares with the one after it."""
        out, end, shared = Queue(), self.written, 0
        while end:
            start = max(0, end - BATCH * TUPLE.itemsize)
            self.file.seek(start)
            rows = np.frombuffer(self.file.read(end - start), TUPLE)[::-1].copy()
            shared, rows["shared"] = rows["shared"][-1], np.r_[np.int32(shared), rows["shared"][:-1]]
            out.put(rows)
            end = start
        return out


def _least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The minimum of values[low:high] for each pair (low < high)."""
    out = np.zeros(len(low), np.uint8)
    level = np.frexp(high - low)[1] - 1
    step = 0
    while True:
        here = level == step
        out[here] = np.minimum(values[low[here]], values[high[here] - (1 << step)])
        if step >= level.max(initial=0):
            return out
        values = np.minimum(values[:-(1 << step)], values[1 << step:])
        step += 1


def _shared(text: np.ndarray, a: int, b: int, depth: int) -> int:
    same = text[a:a + depth][:len(text) - b] == text[b:b + depth][:len(text) - a]
    return len(same) if same.all() else int(same.argmin())


def induce(text: np.ndarray, seeds: list[Queue], depth: int) -> list[Queue]:
    """Queues, by first byte, of the suffixes that descend from the seeds (queues by first byte as well)."""
    queues = [Queue() for _ in range(256)]
    since = np.full(256, depth, np.uint8)  # what has been shared throughout since the last tuple for a byte
    started = np.zeros(256, bool)

    def scan(rows: np.ndarray, least: int) -> None:
        nonlocal since
        shared = rows["shared"].astype(np.uint8)
        source = np.flatnonzero(rows["at"] > 0)
        byte = text[rows["at"][source] - 1]
        going = byte >= least
        order = np.argsort(byte[going], kind="stable")
        source, byte = source[going][order], byte[going][order]
        starts = np.flatnonzero(np.r_[True, byte[1:] != byte[:-1]][:len(byte)])
        before = np.r_[-1, source[:-1]][:len(source)]
        before[starts] = -1
        common = _least_between(shared, before + 1, source + 1)
        common[starts] = np.minimum(common[starts], since[byte[starts]])
        new = np.empty(len(source), TUPLE)
        new["at"] = rows["at"][source] - 1
        new["shared"] = np.minimum(common.astype(np.int64) + 1, depth)
        since = np.minimum(since, shared.min())
        for a, b in zip(starts, [*starts[1:], len(byte)], strict=False):
            k = byte[a]
            if not started[k]:
                new["shared"][a], started[k] = 0, True
            queues[k].put(new[a:b])
            since[k] = shared[source[b - 1] + 1:].min(initial=depth)

    for byte in range(256):
        last = -1
        while len(rows := queues[byte].take()):
            scan(rows, byte)
            last = int(rows["at"][-1])
        while len(rows := seeds[byte].take()):
            if last >= 0:
                rows = rows.copy()
                rows["shared"][0] = _shared(text, last, int(rows["at"][0]), depth)
                last = -1
            scan(rows, byte + 1)
    return queues


def _first_seeds(text: np.ndarray, depth: int) -> list[Queue]:
    """The suffixes that are less than both neighbours, in order, from their first ``depth`` bytes."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    at = np.arange(len(text))
    following = np.minimum.accumulate(np.where(step != 0, at, len(text) - 1)[::-1])[::-1]
    rising = step[following] > 0
    rising[-1] = True
    at = np.flatnonzero(rising & ~np.r_[True, rising[:-1]])
    words = np.r_[text, np.zeros(depth + 16, np.uint8)].astype(np.uint64)
    for size in (1, 2, 4):  # the eight bytes from each place as one number
        words = words[:-size] << np.uint64(8 * size) | words[size:]
    # from the last bytes to the first, each pass sorts by as many as fit in a number beside the row
    order, bits = np.arange(len(at)), max(1, len(at).bit_length())
    width = (64 - bits) // 8
    for k in reversed(range(0, depth, width)):
        key = words[at[order] + k] >> np.uint64(64 - 8 * width) << np.uint64(bits)
        key = np.sort(key | np.arange(len(at), dtype=np.uint64))
        order = order[(key & np.uint64((1 << bits) - 1)).astype(np.int64)]
    shared, going, sorted_at = np.zeros(len(at), np.int64), np.arange(1, len(at)), at[order]
    for k in range(0, depth, 8):
        differ = words[sorted_at[going] + k] ^ words[sorted_at[going - 1] + k]
        shared[going] += sum((differ >> np.uint64(bits) == 0).astype(np.int64) for bits in range(0, 64, 8))
        going = going[differ == 0]
    rows = np.empty(len(at), TUPLE)
    rows["at"], rows["shared"] = at[order], np.minimum(shared, depth)
    seeds, cuts = [], np.searchsorted(text[rows["at"]], np.arange(257))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        seeds.append(Queue())
        seeds[-1].put(rows[a:b])
    return seeds


def suffix_groups(text: np.ndarray, depth: int):
    """Yield (suffixes in order, what each shares with the one before it, up to ``depth``) in batches.

    ``text`` holds parts of bytes from 1, none empty, with one 0 behind each.  A batch's first suffix may
    share a prefix with the last one of the batch before.
    """
    falling = induce(text, _first_seeds(text, depth), depth)
    rising = induce(255 - text, [q.reversed() for q in reversed(falling)], depth)
    for byte in range(256):
        last = -1
        for queue in (falling[byte], rising[255 - byte].reversed()):
            queue.read, begun = 0, False
            while len(rows := queue.take()):
                if not begun and last >= 0:
                    rows = rows.copy()
                    rows["shared"][0] = _shared(text, last, int(rows["at"][0]), depth)
                begun, last = True, int(rows["at"][-1])
                yield rows["at"], rows["shared"]
