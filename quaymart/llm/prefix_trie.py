"""A trie of conversation prefixes: which openings conversations share, and what storing them once saves.

Every prefix of a conversation is named by a chained digest of its turns.  A
count-min sketch of all digests, merged from one small table per task, never
underestimates: where it says one, the prefix belongs to a single conversation,
and its node is complete where it stands.  Only prefixes that may be shared are
shuffled, without their text, and grouped exactly.  What lies below a shared
prefix is summed along each conversation first, then over the conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaymart.session import materialize

DIGEST = 16
ROOT = bytes(DIGEST)
#: Rows of the sketch, and the most cells of a row (a byte each).  Beyond that more prefixes are shuffled.
SKETCH_ROWS = 3
SKETCH_CELLS = 1 << 24
SLICE = 1 << 14
PREFIX = "conv_id long, depth long, digest binary, parent binary, words long, last boolean"


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefix that ends at each turn; a conversation's turns (conv_id, role, text) follow each other."""
    held, conversation, depth, digest = None, None, 0, ROOT
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            same = conv_id == conversation
            if held:
                rows.append((*held, not same))
            if not same:
                conversation, depth, digest = conv_id, 0, ROOT
            role, text = role.encode(), text.encode()
            parent, depth = digest, depth + 1
            digest = hashlib.blake2b(b"%b%d:%b%b" % (parent, len(role), role, text), digest_size=DIGEST).digest()
            held = conv_id, depth, digest, parent, len(text.split())
        yield _rows(rows)
    if held:
        yield _rows([(*held, True)])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 6
    types = pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      ["conv_id", "depth", "digest", "parent", "words", "last"])


def _cells(digests: pa.Array, width: int) -> np.ndarray:
    """The cell of each digest in each row of the sketch."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 2)
    return np.array([(halves[:, 0] + np.uint64(k) * halves[:, 1]) % np.uint64(width) for k in range(SKETCH_ROWS)],
                    np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The sketch of a partition's digests in slices; a cell counts none, one or several (2)."""
    table = np.zeros((SKETCH_ROWS, width), np.uint8)
    for batch in batches:
        for row, cells in zip(table, _cells(batch["digest"], width), strict=True):
            cell, n = np.unique(cells, return_counts=True)
            row[cell] = np.minimum(row[cell] + np.minimum(n, 2), 2)
    slices = table.reshape(-1, min(SLICE, width))
    used = np.flatnonzero(slices.any(1))
    yield pa.RecordBatch.from_pydict({"slice": pa.array(used), "cells": pa.array([slices[i].tobytes() for i in used],
                                                                                 pa.binary())})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One slice for each run of slices of the same number."""
    number, total = None, None
    for batch in batches:
        for i, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            cells = np.frombuffer(cells, np.uint8)
            if i != number:
                if number is not None:
                    yield pa.RecordBatch.from_pydict({"slice": [number], "cells": [total.tobytes()]})
                number, total = i, cells
            else:
                total = np.minimum(total + cells, 2)
    if number is not None:
        yield pa.RecordBatch.from_pydict({"slice": [number], "cells": [total.tobytes()]})


def _screen(batches: Iterator[pa.RecordBatch], sketch: Broadcast) -> Iterator[pa.RecordBatch]:
    """Add whether each prefix, and the one before it, is proved to belong to one conversation."""
    table = sketch.value

    def alone(digests: pa.Array) -> np.ndarray:
        cells = _cells(digests, table.shape[1])
        return np.min([row[c] for row, c in zip(table, cells, strict=True)], 0) == 1

    for batch in batches:
        below_root = batch["depth"].to_numpy() > 1
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(alone(batch["digest"])), pa.array(alone(batch["parent"]) & below_root)],
            [*batch.schema.names, "alone", "parent_alone"])


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each run of rows (digest, conv_id) of the same digest."""
    current, state = None, None
    for batch in batches:
        done = []
        for digest, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if digest != current:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = digest, hashlib.sha256(b"%d" % conv_id)
            else:
                state.update(b",%d" % conv_id)
        yield pa.RecordBatch.from_pydict({"digest": pa.array([d for d, _ in done], pa.binary()),
                                          "ends_sha256": pa.array([h for _, h in done], pa.string())})
    if state:
        yield pa.RecordBatch.from_pydict({"digest": pa.array([current], pa.binary()), "ends_sha256": [state.hexdigest()]})


def _merged_sketch(prefixes: DataFrame) -> Broadcast:
    """The sketch of all digests, at most ``SKETCH_ROWS * SKETCH_CELLS`` bytes."""
    width = min(SKETCH_CELLS, 1 << (4 * prefixes.count()).bit_length())
    slices = (prefixes.select("digest").mapInArrow(lambda b: _sketch(b, width), "slice long, cells binary")
              .repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge, "slice long, cells binary"))
    table = np.zeros((SKETCH_ROWS, width), np.uint8).reshape(-1, min(SLICE, width))
    for row in slices.toLocalIterator():
        table[row["slice"]] = np.frombuffer(row["cells"], np.uint8)
    return prefixes.sparkSession.sparkContext.broadcast(table.reshape(SKETCH_ROWS, width))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different sequence of first turns (role, text), the empty one included.

    ``turns`` has the columns (conv_id, turn, role, text); a conversation's turns are taken in the order of
    turn, then role and text, nulls first.  ``conversations`` (conv_id) may name conversations without turns.
    Null roles and texts count as empty, equal rows as several turns, and rows with a null conv_id are left out.

    A node has the conv_id of its smallest member and of its parent's, its depth, the conversations that start
    with it (n_convs), its children, the leaves below it (itself, if it is one), the words that storing each
    shared turn once saves from it downwards (saved_words), and a digest of the ids that end at it.  Without
    conversations there is no node.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    prefixes = materialize(rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
                           .select("conv_id", "role", "text").mapInArrow(_prefixes, PREFIX), "prefixes")
    sketch = _merged_sketch(prefixes)
    screened = materialize(prefixes.mapInArrow(
        lambda b: _screen(b, sketch), f"{PREFIX}, alone boolean, parent_alone boolean"), "screened")
    sketch.unpersist()
    shared, single = screened.where("NOT alone"), screened.where("alone")
    tails = single.where("NOT parent_alone")  # where a conversation leaves the prefixes that may be shared

    # one id for each conversation: those with turns have one last turn
    with_turns = screened.where("last").select("conv_id")
    turnless = with_turns.limit(0) if conversations is None else (
        conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        .join(with_turns, "conv_id", "left_anti"))
    top = (with_turns.unionByName(turnless).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
           .where("n_convs > 0").withColumns({"digest": F.lit(ROOT), "depth": F.lit(0).cast("long")}))

    groups = materialize(shared.groupBy("digest", "parent", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")), "shared-prefixes")
    children = (groups.select("parent").unionByName(tails.select("parent")).groupBy(F.col("parent").alias("digest"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = groups.join(children, "digest", "left").na.fill(0, ["n_children"]).withColumn(
        "saved", (F.col("n_convs") - 1) * F.col("words"))

    # each node's leaf and saving go to its smallest member, and from there to all prefixes of that conversation
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), "saved")
    nothing = F.lit(0).cast("long")
    along = (shared.select("conv_id", "depth", "digest").join(own, ["conv_id", "depth"], "left").na.fill(0, ["leaf", "saved"])
             .unionByName(tails.select("conv_id", "depth", F.lit(None).cast("binary").alias("digest"),
                                       F.lit(1).cast("long").alias("leaf"), nothing.alias("saved"))))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = (along.select("digest", F.max("leaf").over(below).alias("leaf"), F.sum("saved").over(below).alias("saved"))
            .where("digest IS NOT NULL").groupBy("digest").agg(
                F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_words")))
    ends = (shared.where("last").select("digest", "conv_id").unionByName(turnless.select(F.lit(ROOT).alias("digest"), "conv_id"))
            .repartition("digest").sortWithinPartitions("digest", "conv_id")
            .mapInArrow(_id_lists, "digest binary, ends_sha256 string"))
    ends = materialize(ends, "prefix-ends")

    parents = groups.select("digest", "conv_id").unionByName(top.select("digest", "conv_id")).select(
        F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    no_ends = F.sha2(F.lit(""), 256)
    ends_of = F.coalesce("ends_sha256", no_ends).alias("ends_sha256")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends_sha256"]
    # a parent that is not among them was proved to be single, so its one conversation is this one
    grouped = (nodes.join(sums, "digest").join(ends, "digest", "left").join(parents, "parent", "left")
               .withColumns({"ends_sha256": ends_of, "parent_conv_id": F.coalesce("parent_conv_id", "conv_id")})
               .select(columns))
    one = F.lit(1).cast("long")
    own_end = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(no_ends)
    singles = (single.where("parent_alone").withColumn("parent_conv_id", F.col("conv_id"))
               .unionByName(tails.join(parents, "parent")).select(
        "conv_id", "depth", "parent_conv_id", one.alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
        one.alias("n_leaves"), nothing.alias("saved_words"), own_end.alias("ends_sha256")))

    leaves = nodes.where("n_children = 0").agg(F.count(F.lit(1)).alias("a"), F.lit(1).alias("k")).join(
        single.where("last").agg(F.count(F.lit(1)).alias("b"), F.lit(1).alias("k")), "k").join(
        nodes.agg(F.coalesce(F.sum("saved"), nothing).alias("saved_words"), F.lit(1).alias("k")), "k").select(
        F.lit(ROOT).alias("digest"), F.greatest(F.lit(1), F.col("a") + F.col("b")).alias("n_leaves"), "saved_words")
    root = (top.join(children, "digest", "left").join(leaves, "digest").join(ends, "digest", "left")
            .withColumns({"n_children": F.coalesce("n_children", nothing), "ends_sha256": ends_of,
                          "parent_conv_id": F.lit(None).cast("long")}).select(columns))
    return grouped.unionByName(singles).unionByName(root)
