"""Exact top-k search by inner product over integer vectors, in blocks sorted by length.

Vectors are turned to common principal axes and packed into blocks in descending
order of their length.  Every block of queries first meets the block of the longest
vectors, which gives each query a k-th best row to beat.  A block of queries then
meets only blocks whose longest vector may still do that.  Within a pair of blocks, a
query skips vectors whose length rules them out, and then those whose leading
coordinates do: by Cauchy-Schwarz, the rest of the product is at most the product of
the residual lengths.  What remains is scored in whole numbers.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymart.session import materialize

BLOCK = 8192
QUERIES = 4096
STRIP = 1024
LEADING = 16
#: Vectors that the axes are taken from.  They affect the work, never the result.
SAMPLE = 4096
#: The score to beat of a query that has fewer than k rows so far.
NOTHING = np.iinfo(np.int64).min

QUERY_BLOCKS = "queries binary, least binary, least_id binary, reach double"


def whole_vector(vector: Column | str, scale: int = 64) -> Column:
    """floor(scale * x) of each component as longs; null if the vector or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _pack(**arrays: np.ndarray) -> bytes:
    file = io.BytesIO()
    np.savez(file, **arrays)
    return file.getvalue()


def _unpack(block: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(block)) as file:
        return dict(file)


def _padded(vectors: list[np.ndarray], width: int) -> np.ndarray:
    return np.array([np.pad(v, (0, width - len(v))) for v in vectors], np.int64).reshape(-1, width)


def packed_block(ids: list[int], vectors: list[np.ndarray], axes: np.ndarray) -> tuple[float, bytes]:
    """The greatest length of some vectors, and the vectors with what their bounds need, longest first."""
    rows, ids = _padded(vectors, len(axes)), np.array(ids, np.int64)
    turned = rows @ axes
    length = np.sqrt((turned ** 2).sum(1))
    order = np.lexsort((ids, -length))
    small = next(t for t in (np.int8, np.int16, np.int32, np.int64)
                 if np.iinfo(t).min <= rows.min() and rows.max() <= np.iinfo(t).max)
    return float(length.max()), _pack(
        ids=ids[order], rows=rows[order].astype(small), length=length[order], lead=turned[order, :LEADING],
        rest=np.sqrt((turned[order, LEADING:] ** 2).sum(1)))


def _blocks(batches: Iterator[pa.RecordBatch], size: int, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Packed blocks of the rows (id, vector) of a partition."""
    ids, vectors = [], []

    def block():
        longest, body = packed_block(ids, vectors, axes)
        return pa.RecordBatch.from_pydict({"longest": [longest], "block": pa.array([body], pa.binary())})

    for batch in batches:
        for i, v in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(i)
            vectors.append(v.values.to_numpy())
            if len(ids) == size:
                yield block()
                ids, vectors = [], []
    if ids:
        yield block()


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best rows of each query: highest scores, then smallest ids."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    nth = np.arange(len(query)) - np.searchsorted(query, query)
    return query[nth < k], ids[nth < k], score[nth < k]


def search_block(queries: dict, block: dict, least: np.ndarray, least_id: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query number, id, score) of the k best rows of a block for each query.

    Only rows that are no worse than the row (``least``, ``least_id``) count.  That is raised in place
    to the k-th best row found.
    """
    rows = block["rows"]
    # doubles are exact as long as no sum can reach 2 ** 53
    greatest = int(np.abs(queries["rows"].astype(float)).max()) * int(np.abs(rows.astype(float)).max()) * rows.shape[1]
    kind = np.float64 if greatest < 1 << 52 else np.int64
    q, rows = queries["rows"].astype(kind), rows.astype(kind)
    best = tuple(np.zeros(0, np.int64) for _ in range(3))

    def may_reach(bound: np.ndarray, of: np.ndarray) -> np.ndarray:
        return bound + np.abs(bound) * 1e-9 + 1e-3 >= of

    for a in range(0, len(rows), STRIP):
        b = a + STRIP
        # the strip's first row is its longest
        going = np.flatnonzero(may_reach(queries["length"] * block["length"][a], least))
        if not len(going):
            continue
        bound = queries["lead"][going] @ block["lead"][a:b].T + np.outer(queries["rest"][going], block["rest"][a:b])
        near = may_reach(bound, least[going, None])
        near &= queries["ids"][going, None] != block["ids"][None, a:b]
        at, row = np.nonzero(near)
        if near.mean() > 0.02:  # one product of whole blocks is quicker than many of single rows
            score = (q[going] @ rows[a:b].T)[at, row]
        else:
            score = np.einsum("ij,ij->i", q[going[at]], rows[a + row])
        score, at, row = score.astype(np.int64), going[at], a + row
        good = (score > least[at]) | ((score == least[at]) & (block["ids"][row] <= least_id[at]))
        best = _best(*(np.concatenate(x) for x in zip(
            best, (at[good], block["ids"][row[good]], score[good]), strict=True)), k)
        full, count = np.unique(best[0], return_counts=True)
        last = np.searchsorted(best[0], full, "right")[count == k] - 1
        least[full[count == k]], least_id[full[count == k]] = best[2][last], best[1][last]
    return best


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each block for each of its blocks of queries (queries, least, least_id, block)."""
    for batch in batches:
        for queries, least, least_id, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            queries = _unpack(queries)
            at, ids, score = search_block(queries, _unpack(block), np.frombuffer(least, np.int64).copy(),
                                          np.frombuffer(least_id, np.int64).copy(), k)
            yield pa.RecordBatch.from_pydict({"query_id": queries["ids"][at], "vec_id": ids, "score": score})


def _with_least(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Query blocks with each query's k-th best row in the block of the longest vectors.

    ``reach`` is the length that a vector must have to beat that row for any of the queries.
    """
    for batch in batches:
        for queries, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows = _unpack(queries)
            least, least_id = np.full(len(rows["ids"]), NOTHING), np.full(len(rows["ids"]), np.iinfo(np.int64).max)
            search_block(rows, _unpack(block), least, least_id, k)
            known = (least > NOTHING) & (rows["length"] > 0)
            needed = np.where(known, least / np.where(known, rows["length"], 1), -np.inf)
            yield pa.RecordBatch.from_pydict({
                "queries": pa.array([queries], pa.binary()), "least": pa.array([least.tobytes()], pa.binary()),
                "least_id": pa.array([least_id.tobytes()], pa.binary()),
                "reach": [float(needed.min())]})


def block_pairs(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pairs of a query block and a block of vectors that are long enough for one of its queries."""
    return queries.join(blocks, F.col("longest") * (1 + 1e-9) + 1e-3 >= F.col("reach"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of highest inner product for each query row but itself.

    Scores are products of ``whole_vector(...)``, exact as long as they fit a long; equal scores rank by the
    smaller id.  Rows with a null id, and vectors that are empty or have a null or non-finite component, take
    no part; a shorter vector counts as if zeros followed.  Queries with fewer than k partners return all of them.
    """
    rows = vectors.select(F.col(id_col).alias("id"), whole_vector(vector_col, scale).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asked")).where("id IS NOT NULL AND vector IS NOT NULL")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"]
    sample = _padded([v.values.to_numpy() for v in sample], width).astype(float)
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]

    schema, squares = "longest double, block binary", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    blocks = materialize(rows.withColumn("length", squares).repartitionByRange(F.desc("length"), "id")
                         .select("id", "vector").mapInArrow(lambda b: _blocks(b, BLOCK, axes), schema), "blocks")
    queries = rows.where("asked").select("id", "vector").mapInArrow(
        lambda b: _blocks(b, QUERIES, axes), schema).select(F.col("block").alias("queries"))
    first = blocks.orderBy(F.desc("longest"), "block").limit(1).select("block")
    queries = materialize(queries.crossJoin(F.broadcast(first)).mapInArrow(
        lambda b: _with_least(b, k), QUERY_BLOCKS), "queries")
    found = (block_pairs(queries, blocks).select("queries", "least", "least_id", "block")
             .repartition(F.xxhash64("queries", "block"))
             .mapInArrow(lambda b: _search(b, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
