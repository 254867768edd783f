"""Cube queries over a star: totals, group-bys, slices, roll-ups and members.

A query names measures, attributes and filters; the star join brings in only
the dimensions those attributes live in, each joined at its key.  Catalyst
pushes filters on dimension attributes below the joins and adaptive
execution broadcasts the dimensions that turn out small, so the fact table
is scanned once and shuffled at most once, for the final aggregate.

A published mart stores its facts by arrival year, so a query on dates reads
only the years it needs, and keeps totals by month, origin and voyage type.
Totals, group-bys and roll-ups take the smallest of these that knows all
their attributes, and read no facts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.model import ARRIVAL_YEAR, FOREIGN_KEYS, MART_SCHEMAS, PRIMARY_KEYS, TOTALS, Star

_DIM_OF_FK = FOREIGN_KEYS
_FK_OF_DIM = {dim: fk for fk, dim in FOREIGN_KEYS.items()}

# Attribute name -> dimension holding it (the id columns included).
ATTRIBUTES: dict[str, str] = {}
for _dim in _FK_OF_DIM:
    for _f in MART_SCHEMAS[_dim].fields:
        ATTRIBUTES.setdefault(_f.name, _dim)


def measure_columns(of_totals: bool = False) -> list[Column]:
    """The cube's six measures: five sums of fact columns and the count of fact rows."""
    rows = F.sum("contagem_viagens").cast("long") if of_totals else F.count(F.lit(1))
    return [
        F.sum("receitataxas").cast("decimal(20,2)").alias("receitataxas"),
        F.sum("numcontentores").cast("long").alias("numcontentores"),
        F.sum("teutotal").cast("decimal(20,2)").alias("teutotal"),
        F.sum("contagemviagens").cast("long").alias("contagemviagens"),
        F.sum("numdias").cast("long").alias("numdias"),
        rows.alias("contagem_viagens"),
    ]


MEASURE_NAMES = ["receitataxas", "numcontentores", "teutotal", "contagemviagens", "numdias",
                 "contagem_viagens"]


def star_join(star: Star, attributes: Iterable[str], facts: DataFrame | None = None) -> DataFrame:
    """Facts with the named member attributes, joining only the dimensions they live in."""
    attributes = list(attributes)
    wanted: dict[str, list[str]] = {}
    for a in attributes:
        dim = ATTRIBUTES[a]
        if a == PRIMARY_KEYS[dim]:
            continue
        wanted.setdefault(dim, []).append(a)
    by_year = facts is None and star.facts_by_year is not None and "tempo" in wanted
    out = star.facts_by_year if by_year else star.viagens if facts is None else facts
    for dim, attrs in wanted.items():
        on, members = [_FK_OF_DIM[dim]], [F.col(PRIMARY_KEYS[dim]).alias(_FK_OF_DIM[dim]), *attrs]
        if by_year and dim == "tempo":  # a filter on dates then prunes the years that are read
            on, members = [*on, ARRIVAL_YEAR], [*members, F.col("ano").alias(ARRIVAL_YEAR)]
        out = out.join(star.table(dim).select(*members), on, "inner")
    out = out.drop(ARRIVAL_YEAR)
    for a in attributes:
        dim = ATTRIBUTES[a]
        if a == PRIMARY_KEYS[dim]:
            out = out.withColumn(a, F.col(_FK_OF_DIM[dim]))
    return out


# The column of the stored totals that an attribute follows from.
_KNOWN_BY = {"ano": "ano", "mes": "mes", "semestre": "mes"} | {
    a: _FK_OF_DIM[dim] for a, dim in ATTRIBUTES.items() if _FK_OF_DIM[dim] in TOTALS["members"]}


def fact_totals(facts: DataFrame, tempo: DataFrame) -> DataFrame:
    """The six measures per month, origin and voyage type of ``facts``; the finest stored totals."""
    dates = tempo.select(F.col("idtempo").alias("tempo_idtempo"), "ano", "mes").dropDuplicates(["tempo_idtempo"])
    return facts.join(dates, "tempo_idtempo", "left").groupBy(*TOTALS["members"]).agg(*measure_columns())


def _rows(star: Star, attributes: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """Rows to aggregate by ``attributes``, and their measures: of the smallest totals that will do, else facts."""
    for name, columns in TOTALS.items():
        if name in star.totals and all(_KNOWN_BY.get(a) in columns for a in attributes):
            rows, dated = star.totals[name], [a for a in attributes if ATTRIBUTES[a] == "tempo"]
            if dated:
                rows = rows.where(F.col("ano").isNotNull()).withColumn(
                    "semestre", F.when(F.col("mes") <= 6, 1).otherwise(2))
            return star_join(star, [a for a in attributes if a not in dated], rows), measure_columns(of_totals=True)
    return star_join(star, attributes), measure_columns()


def cube_totals(star: Star) -> DataFrame:
    """The six measures over all facts."""
    rows, measures = _rows(star, [])
    return rows.agg(*measures).na.fill(0, ["contagem_viagens"])


def cube_by(star: Star, attributes: Sequence[str]) -> DataFrame:
    """The six measures per combination of attributes that has facts; NULL is a group of its own."""
    rows, measures = _rows(star, attributes)
    return rows.groupBy(*attributes).agg(*measures)


def cube_slice(star: Star, where: dict[str, Sequence], attributes: Sequence[str]) -> DataFrame:
    """Restrict to members whose attributes take the listed values, then aggregate by ``attributes``."""
    joined = star_join(star, list(dict.fromkeys(list(where) + list(attributes))))
    for attr, values in where.items():
        joined = joined.where(F.col(attr).isin(list(values)))
    return joined.groupBy(*attributes).agg(*measure_columns())


def cube_subtotals(star: Star, hierarchy: Sequence[str]) -> DataFrame:
    """Roll-up along a hierarchy: every level from the finest to the grand total.

    ``level`` counts the rolled-up attributes (0 = finest); at a rolled-up
    level the attribute is NULL, meaning 'All'.  ``grouping_id`` keeps 'All'
    apart from a NULL member.
    """
    rows, measures = _rows(star, hierarchy)
    rolled = rows.rollup(*hierarchy).agg(F.grouping_id().alias("_gid"), *measures)
    level = F.lit(0)
    for i in range(len(hierarchy)):
        level = level + F.shiftright(F.col("_gid"), i).bitwiseAND(F.lit(1))
    return rolled.select(*hierarchy, level.cast("int").alias("level"), *MEASURE_NAMES)


def cube_members(star: Star, attribute: str) -> DataFrame:
    """Distinct members of an attribute with their fact counts, 0 included, NULL first then ascending."""
    from quaymart.operators.keys import dense_numbering
    dim = ATTRIBUTES[attribute]
    members = dense_numbering(star.table(dim).select(attribute),
                              [F.col(attribute).asc_nulls_first()], "member_order")
    counts = cube_by(star, [attribute]).select(attribute, F.col("contagem_viagens").alias("facts"))
    joined = members.join(counts, members[attribute].eqNullSafe(counts[attribute]), "left")
    return joined.select(members[attribute].alias(attribute),
                         F.col("member_order").cast("int").alias("member_order"),
                         F.coalesce(F.col("facts"), F.lit(0)).cast("long").alias("facts"))
