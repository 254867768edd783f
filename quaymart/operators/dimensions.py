"""Type-1 maintenance of dimensions: keyed difference, update-join and upsert.

Each is one join on the member id, so a dimension of any size is handled by
a shuffle on the id (or a broadcast that adaptive execution picks when one
side turns out small).  Nothing is updated in place: the functions return the
new dimension, which the mart store writes as a new version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_members(staged: DataFrame, dim: DataFrame, staged_id: str, dim_id: str) -> DataFrame:
    """Staged rows whose id no member of ``dim`` carries (NOT EXISTS)."""
    ids = dim.select(F.col(dim_id).alias(staged_id))
    return staged.join(ids, staged_id, "left_anti")


def changed_members(dim: DataFrame, staged: DataFrame, id_col: str, insert_only: Sequence[str] = ()) -> DataFrame:
    """Staged rows that would change ``dim``; ``known`` tells different members from new ones.

    Columns in ``insert_only`` do not count, since a staged row never overwrites them.
    """
    compared = [c for c in dim.columns if c != id_col and c not in insert_only]
    old = dim.select(id_col, F.struct(*compared).alias("_old"))
    return (staged.join(old, id_col, "left").where(~F.col("_old").eqNullSafe(F.struct(*compared)))
            .select(*dim.columns, F.col("_old").isNotNull().alias("known")))


def update_members(dim: DataFrame, staged: DataFrame, id_col: str,
                   columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of members whose id is staged, NULL values included.

    Members without a staged row keep their values; no row is added or removed.
    """
    st = staged.select(F.col(id_col), F.lit(True).alias("_matched"),
                       *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = dim.join(st, id_col, "left")
    out = []
    for c in dim.columns:
        if c in columns:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def upsert_dimension(dim: DataFrame, staged: DataFrame, id_col: str,
                     update: Sequence[str] | None = None,
                     insert_only: Sequence[str] = ()) -> DataFrame:
    """Type-1 upsert: staged ids overwrite their members, unseen ids are inserted, none deleted.

    ``update`` lists the columns a staged row overwrites (default: all but the
    id and ``insert_only``); ``insert_only`` columns keep the existing value
    on a match and take the staged value on insert.
    """
    attrs = [c for c in dim.columns if c != id_col]
    update = [c for c in (update if update is not None else attrs) if c not in insert_only]
    old = dim.select(F.col(id_col), F.lit(True).alias("_old"), *[F.col(c).alias(f"_o_{c}") for c in attrs])
    new = staged.select(F.col(id_col), F.lit(True).alias("_new"),
                        *[F.col(c).alias(f"_n_{c}") for c in attrs])
    joined = old.join(new, id_col, "full_outer")
    out = [F.col(id_col)]
    for c in attrs:
        if c in update:
            value = F.when(F.col("_new"), F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}"))
        else:
            value = F.when(F.col("_old"), F.col(f"_o_{c}")).otherwise(F.col(f"_n_{c}"))
        out.append(value.alias(c))
    return joined.select(*out)
