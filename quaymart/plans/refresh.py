"""Corrections of a published mart: facts follow the voyages and feed files they came from.

The store remembers the source of each fact.  A correction works out the facts
that the sources give now, compares them with those in the mart, and writes only
the arrival years in which a fact changes or goes; all others keep their files.
Facts that stay keep their ids, so what refers to them stays right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.model import ARRIVAL_YEAR, DEFAULTS, FACT_COLUMNS, PortSettings
from quaymart.operators.keys import likely_related, sequence_keys
from quaymart.plans.build import erp_changes, quarantine_rejects, unnumbered_facts, until_published
from quaymart.plans.feed import ORDER, fold_feed, release_from_quarantine
from quaymart.session import materialize
from quaymart.sources.mart import MartStore, Version, conform, in_years

_VALUES = [c for c in FACT_COLUMNS if c != "idviagens"]


def compare_facts(store: MartStore, base: Version, wanted: DataFrame, key: list[str],
                  files: DataFrame | None = None) -> DataFrame:
    """Facts that differ between a version and ``wanted``, by the source columns ``key``.

    ``change`` is 'added', 'changed' or 'removed'; ``idviagens`` and the arrival year
    are those of the fact in the mart, ``new`` holds the wanted values.  ``files``
    (ficheiro) limits the comparison to facts of these feed files.
    """
    sources = store.sources(base).where(F.col(key[0]).isNotNull()).select("idviagens", *key)
    if files is not None:
        sources = sources.join(files, "ficheiro", "left_semi")
    # Facts of other sources are dropped where they are read.
    facts = likely_related(store.read(base).facts_by_year, "idviagens", sources, "idviagens")
    old = facts.join(sources, "idviagens").select(
        *key, "idviagens", ARRIVAL_YEAR, F.struct(*_VALUES).alias("old"))
    new = conform(wanted.withColumn("idviagens", F.lit(None)), "viagens", *key).select(*key, F.struct(*_VALUES).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return materialize(old.join(new, key, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
                       .withColumn("change", change).drop("old"), "changed-facts")


def corrected_facts(store: MartStore, base: Version, changes: DataFrame, key: list[str]) -> tuple[DataFrame, list[int | None]]:
    """The facts to write for ``changes``, and the arrival years whose earlier facts they stand in for.

    Changed facts keep their ids; added ones are numbered after the mart's highest, in the order of ``key``.
    """
    added = sequence_keys(changes.where("change = 'added'").select(*key, "new.*"), key, "idviagens", base.high["viagens"] + 1)
    outdated = changes.where("change <> 'added'")
    years = [row[0] for row in outdated.select(ARRIVAL_YEAR).distinct().collect()]
    rows = added.unionByName(changes.where("change = 'changed'").select("idviagens", "new.*"), allowMissingColumns=True)
    if years:
        facts = store.read(base).facts_by_year.where(in_years(ARRIVAL_YEAR, years)).drop(ARRIVAL_YEAR)
        rows = rows.unionByName(facts.join(outdated.select("idviagens"), "idviagens", "left_anti"), allowMissingColumns=True)
    return rows, years


def refresh_mart(store: MartStore, erp: dict[str, DataFrame], s: PortSettings = DEFAULTS) -> DataFrame:
    """Bring the mart's ERP facts in line with the operational tables as they are now.

    Facts of voyages that no longer qualify go, changed ones get their new values,
    newly completed voyages are added.  Members are added and updated, never
    deleted, and feed and extra facts stay.  If nothing differs, nothing is published.
    Returns the number of voyages added, changed and removed, which is also kept
    as the version's report.
    """
    def attempt(base: Version) -> DataFrame:
        append, replace, staged = erp_changes(store.read(base), base.high, erp, s)
        changes = compare_facts(store, base, unnumbered_facts(staged), ["idviagem"])
        report = materialize(changes.groupBy("change").agg(F.count_distinct("idviagem").alias("voyages")), "refresh-report")
        years: list[int | None] = []
        if not report.isEmpty():
            append["viagens"], years = corrected_facts(store, base, changes, ["idviagem"])
        if append or replace:
            store.publish(append=append, replace=replace, report=report, rewritten_years=years, note="erp refresh", base=base)
        return report

    return until_published(store, attempt)


def replace_feed_files(store: MartStore, lines: DataFrame, s: PortSettings = DEFAULTS,
                       headers: DataFrame | None = None) -> DataFrame:
    """Load new versions of feed files; each accepted one replaces what the file brought before.

    A line that comes back keeps its fact's id, a line that is gone loses its fact,
    and a file never loaded is simply loaded.  A refused file changes nothing and goes
    to the quarantine; an accepted one leaves it.  Returns per accepted file its
    facts added, changed, removed and kept.
    """
    quarantine_rejects(store, lines, s, headers)

    def attempt(base: Version) -> DataFrame:
        fold = fold_feed(store.read(base), lines, s, highs=base.high, headers=headers)
        if not fold.added:
            return _file_report(fold.report.where("false"), None)
        append = {name: rows for name, rows in fold.added.items() if name != "viagens" and not rows.isEmpty()}
        changes = compare_facts(store, base, fold.added["viagens"], ORDER, fold.files)
        report = materialize(_file_report(fold.report.where("status = 'accepted'"), changes), "replaced-files")
        unknown = fold.files.join(store.committed_files(), "ficheiro", "left_anti")
        years: list[int | None] = []
        if not changes.isEmpty():
            append["viagens"], years = corrected_facts(store, base, changes, ORDER)
        if append or not unknown.isEmpty():
            store.publish(append=append, files=unknown, report=report, rewritten_years=years,
                          note="replaced feed files", base=base)
        release_from_quarantine(fold.files, f"{store.root}/quarantine")
        return report

    return until_published(store, attempt)


def _file_report(files: DataFrame, changes: DataFrame | None) -> DataFrame:
    kinds = ["added", "changed", "removed"]
    if changes is None:
        return files.select("ficheiro", *[F.lit(0).cast("long").alias(c) for c in (*kinds, "kept")])
    counts = changes.groupBy("ficheiro").agg(*[F.count_if(F.col("change") == kind).alias(kind) for kind in kinds])
    filled = [F.coalesce(kind, F.lit(0)).alias(kind) for kind in kinds]
    return files.join(counts, "ficheiro", "left").select("ficheiro", "facts", *filled).select(
        "ficheiro", *kinds, (F.col("facts") - F.col("added") - F.col("changed")).alias("kept"))
