"""Surrogate keys: consecutive numbering, minting and lookups by natural key.

Consecutive ids are the one place where a naive plan would funnel every row
into one task (``row_number()`` over an unpartitioned window).  Here a
global sort range-partitions the rows, each row records its partition and
its position inside it, the tagged rows are written to the shared checkpoint
folder so that the split is fixed, and a tiny table of per-partition counts (one row per partition)
supplies each partition's offset.  The work stays spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "_seq_part"
_POS = "_seq_pos"
_OFFSET = "_seq_offset"


def _columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sequence_keys(rows: DataFrame, order_by: Sequence[str | Column], id_col: str,
                  start: int = 1) -> DataFrame:
    """Add ``id_col`` numbering the rows start, start+1, ... in ``order_by`` order.

    Rows that tie on the order get distinct ids in an unspecified order.  The
    sorted, tagged rows are written once to the shared checkpoint folder, so
    the ids never change when a stage is recomputed after an executor loss.
    """
    from quaymart.session import materialize
    keep = rows.columns
    tagged = materialize(
        rows.orderBy(*_columns(order_by))
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_POS)),
        "numbered")
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort: a bounded table, safe to broadcast.
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    position = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return tagged.join(F.broadcast(offsets), _PART).select(
        *keep, (F.lit(start).cast("long") + F.col(_OFFSET) + position).alias(id_col))


def high_water(dim: DataFrame, id_col: str) -> int:
    """Highest id of a dimension, 0 when it is empty."""
    value = dim.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None and value > 0 else 0


def high_waters(tables: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """Highest id of several dimensions at once (one Spark job), 0 for an empty one."""
    from functools import reduce
    parts = [df.agg(F.max(F.col(id_col).cast("long")).alias("high")).select(F.lit(name).alias("name"), "high")
             for name, (df, id_col) in tables.items()]
    rows = reduce(lambda a, b: a.unionByName(b), parts).collect()
    return {r["name"]: (int(r["high"]) if r["high"] is not None and r["high"] > 0 else 0) for r in rows}


def natural_key_index(dim: DataFrame, key_cols: Sequence[str], id_col: str) -> DataFrame:
    """One id per natural key: the highest id among members sharing it, plus how many share it.

    NULL key parts group together, comparison is exact.
    """
    return dim.groupBy(*key_cols).agg(
        F.max(id_col).alias(id_col), F.count(F.lit(1)).alias("members"))


def _key_condition(left: DataFrame, right: DataFrame, left_cols: Sequence[str],
                   right_cols: Sequence[str], null_safe: bool) -> Column:
    parts = []
    for lc, rc in zip(left_cols, right_cols):
        parts.append(left[lc].eqNullSafe(right[rc]) if null_safe else left[lc] == right[rc])
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond


def match_natural_key(rows: DataFrame, index: DataFrame, row_key: Sequence[str],
                      index_key: Sequence[str], id_col: str, out_col: str,
                      null_safe: bool = False) -> DataFrame:
    """Add ``out_col``: the index id whose key equals the row's key, NULL when none does.

    ``index`` must hold one row per key (see :func:`natural_key_index`).  With
    ``null_safe`` False a NULL key part never matches.
    """
    idx = index.select(*[F.col(c).alias(f"_ix_{i}") for i, c in enumerate(index_key)],
                       F.col(id_col).alias(out_col))
    idx_cols = [f"_ix_{i}" for i in range(len(index_key))]
    joined = rows.join(idx, _key_condition(rows, idx, row_key, idx_cols, null_safe), "left")
    return joined.drop(*idx_cols)


def lookup_key(rows: DataFrame, dim: DataFrame, row_col: str, dim_col: str, id_col: str,
               out_col: str, missing: int = -1, null_safe: bool = False) -> DataFrame:
    """Swap a value for its member id; ``missing`` when no member carries it."""
    matched = match_natural_key(rows, dim, [row_col], [dim_col], id_col, out_col, null_safe)
    return matched.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(missing).cast("long")))


#: Bits of the filter that :func:`likely_related` builds, so at most a million rows of 64 each.
FILTER_BITS = 1 << 26


def _place(value: Column) -> Column:
    return F.pmod(F.xxhash64(value.cast("long")), F.lit(FILTER_BITS))


def _with_filter(rows: DataFrame, column: str, keys: DataFrame, key: str, how: str) -> DataFrame:
    """``rows`` joined to a Bloom filter of ``keys``, with ``_likely``: whether ``column`` may be one of them."""
    words = keys.select(_place(F.col(key)).alias("_at")).groupBy(F.shiftright("_at", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_at & 63 as int))")).alias("_bits"))
    marked = rows.withColumn("_at", _place(F.col(column))).withColumn("_word", F.shiftright("_at", 6))
    return marked.join(F.broadcast(words), "_word", how).withColumn(
        "_likely", F.expr("coalesce(shiftright(_bits, cast(_at & 63 as int)) & 1 = 1, false)"))


def likely_related(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` is no ``key`` of ``keys``; all others stay.

    A Bloom filter of one hash, whose size does not grow with the keys, is
    broadcast, so unrelated rows go before anything is shuffled.  With far more
    keys than ``FILTER_BITS`` it lets more rows pass, never fewer.
    """
    known = rows.where(F.col(column).isNotNull())
    return _with_filter(known, column, keys, key, "inner").where("_likely").select(rows.columns)


def unrelated(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``column`` is no ``key`` of ``keys``; those without a value stay.

    The filter of :func:`likely_related` clears most rows where they are read, and
    only the others are shuffled to meet the keys.  ``rows`` and ``keys`` are read twice.
    """
    marked = _with_filter(rows, column, keys, key, "left")
    unsure = marked.where("_likely").select(rows.columns)
    rest = unsure.join(keys.select(F.col(key).alias(column)), column, "left_anti").select(rows.columns)
    return marked.where("NOT _likely").select(rows.columns).unionByName(rest)


def mint_keys(rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str],
              existing: DataFrame | None, existing_key: Sequence[str] | None,
              id_col: str, high: int) -> DataFrame:
    """Ids for natural keys that ``existing`` does not hold.

    Each distinct key of ``rows`` not found in ``existing`` (plain equality, so
    NULL parts never match) gets high+1, high+2, ... in order of its first
    appearance by ``order_cols``; repeats of a key share its id.  Returns the
    key columns, ``_first`` (the first appearance) and ``id_col``.
    """
    firsts = rows.groupBy(*key_cols).agg(F.min(F.struct(*order_cols)).alias("_first"))
    if existing is not None:
        ex = existing.select(*[F.col(c).alias(f"_ex_{i}") for i, c in enumerate(existing_key)])
        ex_cols = [f"_ex_{i}" for i in range(len(existing_key))]
        firsts = firsts.join(ex, _key_condition(firsts, ex, key_cols, ex_cols, False), "left_anti")
    return sequence_keys(firsts, ["_first"], id_col, start=high + 1)


def dense_numbering(values: DataFrame, order_by: Sequence[str | Column], id_col: str,
                    start: int = 1) -> DataFrame:
    """Number the distinct rows of ``values`` in order, from ``start``."""
    return sequence_keys(values.distinct(), order_by, id_col, start)
