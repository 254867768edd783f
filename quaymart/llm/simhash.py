"""SimHash near-duplicates: fingerprints of word shingles, linked where few bits differ.

Two 64-bit fingerprints that differ in at most three bits agree in one of four
16-bit blocks.  So every different fingerprint goes to the four groups of its
blocks; a group of more than ``GROUP`` rows is dealt again by four blocks of the
other 48 bits, by the same argument.  Within a group, a table of distances to
fixed pivot fingerprints discards pairs: by the triangle inequality, no distance
of a linked pair differs by more than the limit.  Survivors are verified.  A group
returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.llm.components import components, unite
from quaymart.session import materialize

PIVOTS = np.random.default_rng(64).integers(0, 1 << 63, 12, np.uint64) * np.uint64(2) + np.uint64(1)
GROUP = 5000
SEED = 42

# The eight bits of each byte value as eight one-byte counters.
_COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprint_of(text: bytes, words: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer; 0 without a word."""
    parts = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    last = ends[min(words, len(parts)) - 1:].tolist()
    first = [0, *(ends + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last, strict=False)], "<u8")
    lanes = np.add.reduceat(_COUNTERS[hashes.view(np.uint8).reshape(-1, 8)], np.arange(0, len(hashes), 255), axis=0)
    counts = lanes.view(np.uint8).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, words: int = 3) -> Column:
    """A long column: SimHash of the word shingles of whole texts; 0 for null texts and texts without words."""
    def fingerprints(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            yield pa.array([fingerprint_of((t.as_py() or "").encode(), words) for t in texts], pa.int64())

    return F.arrow_udf(fingerprints, "long")(text)


def link_groups(group: np.ndarray, prints: np.ndarray, most: int) -> np.ndarray:
    """For each row, the number of a row of its group that it is linked to through links of its group.

    ``group`` is sorted.  Linked fingerprints differ in at most ``most`` bits.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS)
    order = np.lexsort((table[:, 0], group))
    group, prints, table = group[order], prints[order], table[order].astype(np.int8)
    end = np.searchsorted(group, group, "right")
    parent, at, lag = np.arange(len(group)), np.arange(len(group)), 1
    while True:
        at = at[at + lag < end[at]]
        at = at[table[at + lag, 0] - table[at, 0] <= most]  # sorted by this distance: none further on either
        if not len(at):
            break
        a, b = at, at + lag
        for k in range(1, table.shape[1]):
            near = np.abs(table[a, k] - table[b, k]) <= most
            a, b = a[near], b[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= most
        unite(parent, a[near], b[near])
        lag += 1
    while (parent[parent] != parent).any():
        parent = parent[parent]
    out = np.empty_like(parent)
    out[order] = order[parent]
    return out


def _links(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Edges (u, v) within runs of rows (key, print, node) of the same key; a key's rows follow each other."""
    rest = None

    def edges(rows: np.ndarray) -> pa.RecordBatch:
        to = link_groups(rows[0], rows[1].view(np.uint64), most)
        moved = to != np.arange(len(to))
        return pa.RecordBatch.from_arrays([pa.array(rows[2][moved]), pa.array(rows[2][to[moved]])], ["u", "v"])

    for batch in batches:
        rows = np.array([c.to_numpy() for c in batch.columns])
        rows = rows if rest is None else np.concatenate([rest, rows], 1)
        if rows.shape[1]:
            cut = np.searchsorted(rows[0], rows[0, -1])
            if cut:
                yield edges(rows[:, :cut])
            rest = rows[:, cut:]
    if rest is not None:
        yield edges(rest)


def _keys(bits: Column, above: Column, width: int) -> Column:
    """Four keys, one for each block of ``width`` bits, below the bits of ``above``."""
    return F.explode(F.array(*(
        above.bitwiseOR(F.shiftleft(F.lit(k).cast("long"), width))
        .bitwiseOR(F.shiftrightunsigned(bits, k * width).bitwiseAND((1 << width) - 1)) for k in range(4))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, most: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    component_id is the least id that links of at most ``most`` (up to 3) differing bits reach.  Rows
    with a null id have a fingerprint, and belong to the component of equal fingerprints, if any.
    """
    if not 0 <= most <= 3:
        raise ValueError("four blocks find fingerprints of at most 3 differing bits")
    prints = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, words).alias("fingerprint")),
                         "fingerprints")
    nodes = prints.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("node"))
    keyed = nodes.select(_keys(F.col("fingerprint"), F.lit(0).cast("long"), 16).alias("key"), "fingerprint", "node")
    large = keyed.groupBy("key").count().where(F.col("count") > GROUP).select("key", F.lit(True).alias("large"))
    keyed = keyed.join(large, "key", "left")
    block = F.shiftrightunsigned("key", 16).cast("int")
    shift = (block + 1) * 16  # the other 48 bits move to the end
    others = F.expr("shiftrightunsigned(fingerprint, s) | shiftleft(fingerprint, 64 - s)")
    again = (keyed.where("large").withColumn("s", shift).withColumn("others", others)
             .select(_keys(F.col("others"), F.shiftleft(F.col("key") + (1 << 18), 14), 12).alias("key"),
                     "fingerprint", "node"))
    groups = keyed.where("large IS NULL").select("key", "fingerprint", "node").unionByName(again)
    edges = (groups.repartition("key").sortWithinPartitions("key")
             .mapInArrow(lambda batches: _links(batches, most), "u long, v long"))
    found = nodes.join(components(edges), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "fingerprint", "left").select("id", "fingerprint", "component_id")
