"""Integrity checks of a star, each returning the offending rows.

The mart declares primary keys, foreign keys, non-null keys and column
widths.  Parquet enforces none of these, so every load runs these checks on
the new version before readers are switched to it.  Each check is a single
aggregation or anti-join per table; the summaries use one pass per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.model import CHAR_LIMITS, DECIMAL_LIMITS, FOREIGN_KEYS, MART_TABLES, PRIMARY_KEYS, Star
from quaymart.session import scratch_path


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique_keys(star: Star) -> DataFrame:
    """Non-null primary keys found more than once, per table."""
    parts = []
    for name in MART_TABLES:
        key = PRIMARY_KEYS[name]
        parts.append(
            star.table(name).where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("long").alias("id")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(name).alias("mart_table"), "id", "occurrences"))
    return _union(parts)


def check_foreign_keys(star: Star) -> DataFrame:
    """Per fact key column, values no member carries and how many facts carry each.

    One pass counts the facts of every key value; only those counts meet the members.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(fk).alias("fk_column"), F.col(fk).cast("long").alias("missing_id"))
                               for fk in FOREIGN_KEYS])).alias("key")
    used = (star.viagens.select(keys).select("key.*").where(F.col("missing_id").isNotNull())
            .groupBy("fk_column", "missing_id").agg(F.count(F.lit(1)).alias("facts")))
    members = _union([star.table(dim).select(F.lit(fk).alias("fk_column"),
                                             F.col(PRIMARY_KEYS[dim]).cast("long").alias("missing_id"))
                      for fk, dim in FOREIGN_KEYS.items()])
    return used.join(members, ["fk_column", "missing_id"], "left_anti")


def in_ranges(column: str, ranges: list[list[int]]) -> Column:
    """Whether a column lies in one of the inclusive ranges."""
    return reduce(lambda a, b: a | b, [F.col(column).between(low, high) for low, high in ranges], F.lit(False))


def orphan_flag(facts: DataFrame, star: Star) -> DataFrame:
    """Add ``orphan``: true when any of the six keys matches no member."""
    out = facts
    flags = []
    for i, (fk, dim) in enumerate(FOREIGN_KEYS.items()):
        ids = star.table(dim).select(F.col(PRIMARY_KEYS[dim]).alias(fk), F.lit(True).alias(f"_hit{i}"))
        out = out.join(ids, fk, "left")
        flags.append(F.col(f"_hit{i}").isNull())
    orphan = reduce(lambda a, b: a | b, flags)
    return out.select(*facts.columns, orphan.alias("orphan"))


def check_not_null(star: Star) -> DataFrame:
    """NULL counts of each primary key and of the six fact keys, zeros included."""
    parts = []
    for name in MART_TABLES:
        cols = [PRIMARY_KEYS[name]] + (list(FOREIGN_KEYS) if name == "viagens" else [])
        counts = star.table(name).agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("key_column"), F.col(c).cast("long").alias("null_rows"))
            for c in cols])).alias("s"))
        parts.append(stacked.select(F.lit(name).alias("mart_table"), "s.key_column", "s.null_rows"))
    return _union(parts)


def column_limit_rows(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Values too wide for their declared columns, for whichever mart tables are given."""
    parts = []
    for (table, column), limit in CHAR_LIMITS.items():
        if table in tables:
            parts.append(
                tables[table].where(F.char_length(column) > limit)
                .select(F.lit(table).alias("mart_table"), F.lit(column).alias("column_name"),
                        F.col(PRIMARY_KEYS[table]).cast("long").alias("row_id"),
                        F.col(column).cast("string").alias("value")))
    for (table, column), bound in DECIMAL_LIMITS.items():
        if table in tables:
            parts.append(
                tables[table].where(F.abs(F.col(column)) >= F.lit(bound))
                .select(F.lit(table).alias("mart_table"), F.lit(column).alias("column_name"),
                        F.col(PRIMARY_KEYS[table]).cast("long").alias("row_id"),
                        F.col(column).cast("string").alias("value")))
    return _union(parts) if parts else None


def check_column_limits(star: Star) -> DataFrame:
    """Values longer than their column's width, or decimals too large for DECIMAL(10,2)."""
    return column_limit_rows(star.tables())


def integrity_report(star: Star) -> DataFrame:
    """One row per check: how many offending rows (or facts, or NULLs) and whether it passed."""
    unique = check_unique_keys(star).agg(F.count(F.lit(1)).alias("offending"))
    foreign = check_foreign_keys(star).agg(F.coalesce(F.sum("facts"), F.lit(0)).alias("offending"))
    nulls = check_not_null(star).agg(F.coalesce(F.sum("null_rows"), F.lit(0)).alias("offending"))
    limits = check_column_limits(star).agg(F.count(F.lit(1)).alias("offending"))
    parts = [df.select(F.lit(name).alias("check_name"), F.col("offending").cast("long").alias("offending"))
             for name, df in [("unique_keys", unique), ("foreign_keys", foreign),
                              ("not_null", nulls), ("column_limits", limits)]]
    return _union(parts).select("check_name", "offending", (F.col("offending") == 0).alias("passed"))


class CheckFailed(RuntimeError):
    """A mart version broke an integrity check and was not published.

    ``rows`` holds every offending row of every check as (check_name, row), the
    row as JSON; they are kept in the folder ``path``.
    """

    def __init__(self, check: str, count: int, path: str, rows: DataFrame):
        super().__init__(f"integrity check {check} failed for {count} rows; all offending rows are in {path}")
        self.check, self.count, self.path, self.rows = check, count, path, rows


def stop_on(found: list[tuple[str, DataFrame | None]], rows: DataFrame | None = None) -> None:
    """Write the offending rows of several checks to the checkpoint folder; raise if there are any.

    ``rows`` (check_name, row) may hold more of them.
    """
    parts = [df.select(F.lit(name).alias("check_name"), F.to_json(F.struct("*")).alias("row"))
             for name, df in found if df is not None]
    rows = _union(parts + ([rows] if rows is not None else []))
    path = scratch_path(rows.sparkSession, "offending-rows")
    rows.write.parquet(path)
    kept = rows.sparkSession.read.parquet(path)
    counts = {r["check_name"]: r["count"] for r in kept.groupBy("check_name").count().collect()}
    for name in ("unique_keys", "foreign_keys", "not_null", "column_limits"):
        if name in counts:
            raise CheckFailed(name, counts[name], path, kept)


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _key_columns(name: str) -> list[str]:
    return [PRIMARY_KEYS[name]] + (list(FOREIGN_KEYS) if name == "viagens" else [])


def row_metrics(name: str) -> list[Column]:
    """What a table's rows can show while they are written: their number, highest id, NULL keys and wide values."""
    wide = [F.char_length(c) > limit for (table, c), limit in CHAR_LIMITS.items() if table == name]
    wide += [F.abs(c) >= F.lit(bound) for (table, c), bound in DECIMAL_LIMITS.items() if table == name]
    return [F.count(F.lit(1)).alias("rows"), F.max(F.col(PRIMARY_KEYS[name]).cast("long")).alias("high"),
            F.count_if(_any([F.col(c).isNull() for c in _key_columns(name)])).alias("null_keys"),
            F.count_if(_any(wide)).alias("too_wide")]


def _row_faults(suspects: dict[str, DataFrame]) -> list[tuple[str, DataFrame | None]]:
    """Rows of ``suspects`` with NULL keys or values that are too wide."""
    nulls = [("not_null", rows.where(_any([F.col(c).isNull() for c in _key_columns(name)])))
             for name, rows in suspects.items()]
    return [*nulls, ("column_limits", column_limit_rows(suspects))]


def _key_faults(star: Star, bound: DataFrame) -> DataFrame:
    """Repeated primary keys, and keys of the facts in ``bound`` without member, as (check_name, row).

    Members and uses of every key are counted together, so each table is read once.
    """
    def keys(table: str, column: str, members: int) -> Column:
        return F.struct(F.lit(table).alias("mart_table"), F.col(column).cast("long").alias("id"),
                        F.lit(members).alias("members"), F.lit(1 - members).alias("facts"))

    parts = [star.table(name).select(keys(name, PRIMARY_KEYS[name], 1).alias("k")) for name in FOREIGN_KEYS.values()]
    if bound is star.viagens:
        parts.append(bound.select(F.explode(F.array(keys("viagens", "idviagens", 1), *[
            keys(dim, fk, 0) for fk, dim in FOREIGN_KEYS.items()])).alias("k")))
    else:
        parts.append(star.viagens.select(keys("viagens", "idviagens", 1).alias("k")))
        parts.append(bound.select(F.explode(F.array(*[keys(dim, fk, 0) for fk, dim in FOREIGN_KEYS.items()])).alias("k")))
    counted = _union(parts).select("k.*").where("id IS NOT NULL").groupBy("mart_table", "id").agg(
        F.sum("members").alias("members"), F.sum("facts").alias("facts"))
    column = F.create_map(*[F.lit(x) for fk, dim in FOREIGN_KEYS.items() for x in (dim, fk)])[F.col("mart_table")]
    return counted.where("members <> 1 AND (members > 1 OR facts > 0)").select(
        F.when(F.col("members") > 1, "unique_keys").otherwise("foreign_keys").alias("check_name"),
        F.when(F.col("members") > 1, F.to_json(F.struct("mart_table", "id", F.col("members").alias("occurrences"))))
        .otherwise(F.to_json(F.struct(column.alias("fk_column"), F.col("id").alias("missing_id"), "facts"))).alias("row"))


def enforce(star: Star, orphans: list[list[int]] | None = None, suspects: dict[str, DataFrame] | None = None) -> None:
    """Raise :class:`CheckFailed` when a check finds offending rows; facts in ``orphans`` may lack members.

    ``suspects`` are the tables that may hold NULL keys or values too wide for their columns (default: all).
    """
    bound = star.viagens.where(~in_ranges("idviagens", orphans)) if orphans else star.viagens
    suspects = star.tables() if suspects is None else suspects
    stop_on(_row_faults(suspects) if suspects else [], _key_faults(star, bound))


def enforce_appended(star: Star, added: dict[str, DataFrame], high: dict[str, int], foreign_keys: bool = True,
                     suspects: dict[str, DataFrame] | None = None) -> None:
    """Raise :class:`CheckFailed` when rows appended to a checked mart break a check.

    The mart before the append passed every check and only grows, so it is
    enough that the added rows have unique, non-NULL keys above the highest
    earlier ones, fit their columns, and (for facts) point at members.
    ``suspects`` are those that may not (default: all added).
    """
    found = []
    for name, rows in added.items():
        key = PRIMARY_KEYS[name]
        ids = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("id")).agg(
            F.count(F.lit(1)).alias("occurrences"))
        found.append(("unique_keys", ids.where((F.col("occurrences") > 1) | (F.col("id") <= high[name]))
                      .select(F.lit(name).alias("mart_table"), "*")))
    if foreign_keys and "viagens" in added:
        found.append(("foreign_keys", check_foreign_keys(star.with_tables(viagens=added["viagens"]))))
    suspects = added if suspects is None else suspects
    stop_on(found + (_row_faults(suspects) if suspects else []))
