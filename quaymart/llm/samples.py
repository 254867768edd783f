"""Labelled samples of bounded size, and models fitted on them in one Spark task."""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPARE = 1.25
SAMPLE_BYTES = 64 << 20


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def hashed_share(labels: DataFrame, rows_per_label: int) -> DataFrame:
    """The rows of ``labels`` whose id hashes low enough to leave about ``SPARE * rows_per_label`` ids a label.

    ``labels`` has the columns (id, label) and maybe more; null ids and labels are left out.  Each
    row is judged on its own, by one estimated count of ids per label, so nothing is sorted or shuffled.
    """
    known = labels.where("id IS NOT NULL AND label IS NOT NULL")
    sizes = known.groupBy("label").agg(F.approx_count_distinct("id").alias("_ids"))
    place = F.xxhash64("id") / F.lit(2.0 ** 64) + 0.5
    return (known.join(F.broadcast(sizes), "label")  # one row for each label that the model tells apart
            .where(F.col("_ids") * place <= SPARE * rows_per_label).drop("_ids"))


def labelled_texts(docs: DataFrame, labels: DataFrame, rows_per_label: int, id_col: str, text_col: str) -> DataFrame:
    """(id, label, text) for the hashed share of ``labels``, whose number of ids is bounded."""
    chosen = hashed_share(labels.select("id", "label"), rows_per_label).distinct()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").select("id", "label", "text"))


def fit(sample: DataFrame, train: Callable[[pa.Table], object], rows_per_label: int, most_bytes: int = SAMPLE_BYTES):
    """``train`` applied in one task to (id, label, text) rows in the order of id and text; None without rows.

    Of rows with the same id and label only the least text counts; null texts are empty.  The task takes rows in
    the order of a hash of their id, at most ``rows_per_label`` of each label, and passes over a text
    that would bring all of them beyond ``most_bytes``.  So the same rows are taken each time, however
    they are partitioned.
    """
    def run(batches):
        taken, size, kept = Counter(), 0, []
        for batch in batches:
            lengths = pc.binary_length(batch["text"]).to_pylist()
            chosen = np.zeros(batch.num_rows, bool)
            for i, (label, length) in enumerate(zip(batch["label"].to_pylist(), lengths, strict=True)):
                if taken[label] < rows_per_label and size + length <= most_bytes:
                    chosen[i] = True
                    taken[label] += 1
                    size += length
            if chosen.any():
                kept.append(batch.filter(pa.array(chosen)))
        table = pa.Table.from_batches(kept).sort_by([("id", "ascending"), ("text", "ascending")]) if kept else None
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(table and train(table))], pa.binary())})

    rows = sample.groupBy("id", "label").agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
    found = (rows.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "label")
             .mapInArrow(run, "model binary").collect())
    return pickle.loads(bytes(found[0]["model"])) if found else None
