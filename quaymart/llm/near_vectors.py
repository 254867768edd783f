"""Near-duplicate vectors of the same label, by a pigeonhole join over subspaces.

The squared distance of two unit vectors is the sum of their squared distances
within each of several subspaces, so a near pair keeps within its proportional
budget in at least one of them.  Vectors are turned to their principal axes, the
axes dealt out to the subspaces, and each subspace joined with itself over a grid
of its leading axes.  A pair that several subspaces or grid cells find counts in
the first subspace and one cell only, so links can be counted where they are found
and never travel as pairs: a cell returns each vector's number of links and one
edge to its group.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaymart.llm.components import components, unite
from quaymart.session import materialize

SUBSPACES = 4
#: Leading axes of a subspace that the grid is made of.
GRID_AXES = 3
#: A cell of more vectors is split into tiles, and each two tiles meet in a task of their own.
TILE = 4096
#: Vectors that the principal axes are taken from.  They affect the work, never the result.
SAMPLE = 4096
#: Turned coordinates are whole numbers of this fraction, so that all tasks agree on every comparison.
UNIT = 1 << 24
PAIRS = 1 << 16


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Unit vectors of ``width`` components; shorter ones go on with zeros."""
    size = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(size), width))
    rows[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy()
    rows /= np.abs(rows).max(1, keepdims=True)  # no square overflows
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _turn(batches: Iterator[pa.RecordBatch], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turned = np.rint(_matrix(batch["vector"], len(axes)) @ axes * UNIT).astype(np.int32)
        offsets = pa.array(np.arange(len(turned) + 1, dtype=np.int32) * len(axes))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(turned.ravel()))],
                                         [*batch.schema.names, "turned"])


def _links(cell: pa.Table, least: float, starts: np.ndarray, budgets: np.ndarray, widths: np.ndarray) -> pa.Table:
    """(u, links, v): links of each vector within a cell, and the one that its group is named after."""
    space, place = cell["space"][0].as_py(), np.array(cell["place"][0].as_py())
    low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
    node, size, tile = (cell[c].to_numpy() for c in ("node", "size", "tile"))
    turned = cell["turned"].combine_chunks()
    turned = turned.flatten().to_numpy().reshape(len(turned), -1).astype(np.int64)
    unit = _matrix(cell["vector"].combine_chunks(), turned.shape[1])
    first = starts[space]
    part = turned[:, first:[*starts[1:], turned.shape[1]][space]].astype(float)
    squares = (part * part).sum(1)
    left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
    links, parent = np.zeros(len(node), np.int64), np.arange(len(node))
    for a in range(0, len(left), 512):
        rows = left[a:a + 512]
        apart = squares[rows, None] + squares[right] - 2 * part[rows] @ part[right].T
        at, to = np.nonzero(apart <= budgets[space] * 1.001)
        at, to = rows[at], right[to]
        if low == high:
            at, to = at[at < to], to[at < to]
        for k in range(0, len(at), PAIRS):
            u, v = at[k:k + PAIRS], to[k:k + PAIRS]
            here = (np.minimum(turned[u, first:first + len(place)], turned[v, first:first + len(place)])
                    // widths[space] == place).all(1)
            u, v = u[here], v[here]
            within = np.add.reduceat((turned[u] - turned[v]) ** 2, starts, axis=1) <= budgets
            found = within[:, space] & ~within[:, :space].any(1)
            u, v = u[found], v[found]
            near = np.einsum("ij,ij->i", unit[u], unit[v]) >= least
            u, v = u[near], v[near]
            np.add.at(links, u, size[v])
            np.add.at(links, v, size[u])
            unite(parent, u, v)
    while (parent[parent] != parent).any():
        parent = parent[parent]
    linked = links > 0
    return pa.table({"u": node[linked], "links": links[linked], "v": node[parent[linked]]})


def _places(space: int, first: int, axes: int, width: int, reach: int) -> Column:
    """Grid cells that may hold the lower corner of this vector and another one within ``reach`` on each axis."""
    def with_axis(places: Column, axis: int) -> Column:
        x = F.col("turned")[axis]
        cells = F.array_distinct(F.array(F.floor((x - reach) / width), F.floor(x / width)))
        return F.flatten(F.transform(places, lambda place: F.transform(cells, lambda c: F.concat(place, F.array(c)))))

    places = functools.reduce(with_axis, range(first, first + axes), F.array(F.array().cast("array<long>")))
    return F.transform(places, lambda place: F.struct(F.lit(space).alias("space"), place.alias("place")))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", least: float = 0.98) -> DataFrame:
    """(id, n_links, component_id) for every row of ``vectors``.

    Rows are linked if their labels are equal and their cosine is at least ``least``; component_id is the
    least id that links reach.  Rows with a null label, and vectors that are null, empty, zero or have a
    null or non-finite component, are linked to nothing.  Shorter vectors count as if zeros followed.
    Repeated rows are linked to each other, and rows with a null id count as links but name no component.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    alone = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    width = usable.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return alone

    sample = usable.orderBy(F.xxhash64("id", "vector")).limit(SAMPLE).select("vector").toArrow()
    sample = _matrix(sample["vector"].combine_chunks(), width)
    variance, axes = np.linalg.eigh(sample.T @ sample / len(sample))
    spaces = min(SUBSPACES, width)
    dealt = [np.arange(width)[::-1][k::spaces] for k in range(spaces)]  # the widest axis of each comes first
    starts = np.cumsum([0, *map(len, dealt)])[:-1]
    share = np.array([variance[d].sum() for d in dealt]).clip(0)
    share = (share / share.sum() + 1 / spaces) / 2  # no subspace goes without
    reach = np.sqrt((2 - 2 * least + 1e-5) * share) * UNIT
    budgets, reach = np.ceil(reach ** 2), np.ceil(reach * 1.001).astype(np.int64)
    axes = axes[:, np.concatenate(dealt)]

    schema = usable.select("label", "vector").schema.add("size", "long").add("least_id", usable.schema["id"].dataType)
    classes = materialize(
        usable.groupBy("label", "vector").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("least_id"))
        .mapInArrow(lambda batches: _turn(batches, axes), schema.add("turned", T.ArrayType(T.IntegerType())))
        .withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    placed = F.explode(F.concat(*[
        _places(k, int(starts[k]), min(GRID_AXES, len(dealt[k])), int(2 * reach[k]), int(reach[k]))
        for k in range(spaces)])).alias("cell")
    cell = ["label", "space", "place"]
    crowded = materialize(classes.select("label", placed).select("label", "cell.*").groupBy(*cell).count()
                          .where(F.col("count") > TILE).select(*cell, F.ceil(F.col("count") / TILE).alias("tiles")),
                          "crowded-cells")
    tiled = (classes.select("label", "vector", "turned", "size", "node", placed)
             .select("label", "vector", "turned", "size", "node", "cell.*").join(crowded, cell, "left")
             .withColumn("tiles", F.coalesce("tiles", F.lit(1).cast("long")))
             .withColumn("tile", F.expr("pmod(xxhash64(node), tiles)"))
             .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
             .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}))

    def links(rows: pa.Table) -> pa.Table:
        return _links(rows, least, starts, budgets, 2 * reach)

    found = materialize(tiled.drop("tiles", "other").groupBy(*cell, "low", "high").applyInArrow(
        links, "u long, links long, v long"), "vector-links")

    groups = components(found.select("u", "v")).withColumnRenamed("node", "u")
    joined = (classes.select("label", "vector", "size", "least_id", F.col("node").alias("u"))
              .join(found.groupBy("u").agg(F.sum("links").alias("links")), "u", "left").join(groups, "u", "left")
              .withColumn("component", F.coalesce("component", "u")))
    named = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classed = joined.join(named, "component").select(
        "label", "vector", "component_id", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.join(classed, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
