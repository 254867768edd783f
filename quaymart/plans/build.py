"""End-to-end loads: the ERP load, the feed load, the extra facts and the full rebuild.

``erp_star`` and ``feed_star`` build a mart as DataFrames (ids are numbered
and checkpointed along the way); ``load_*`` and ``build_mart`` additionally
check it and publish it through a :class:`quaymart.sources.mart.MartStore`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.model import DEFAULTS, FACT_COLUMNS, FOREIGN_KEYS, NATURAL_KEYS, PRIMARY_KEYS, PortSettings, Star
from quaymart.operators import checks
from quaymart.operators.dimensions import changed_members, upsert_dimension
from quaymart.operators.keys import high_water, mint_keys, natural_key_index, sequence_keys
from quaymart.plans import erp as E
from quaymart.plans.feed import FeedFold, fold_feed, rejected_lines, write_quarantine
from quaymart.session import materialize, run_concurrently
from quaymart.sources.commits import NumberTaken
from quaymart.sources.mart import MartStore, Version, conform, staging_counts, write_staging

T = TypeVar("T")


@dataclass
class ErpExtract:
    """The typed extracts of one ERP load (the staging tables), still lazy."""

    qualifying: DataFrame
    barco: DataFrame
    localizacao: DataFrame
    empresa: DataFrame
    condutor: DataFrame
    tipo_viagem: DataFrame
    tempo: DataFrame
    facts: DataFrame

    def staging(self) -> dict[str, DataFrame]:
        """The extracts under the staging tables' names and columns."""
        return {
            "stg_barco": self.barco.select(
                F.col("idbarco").alias("id_barco_bk"), F.col("nomebarco").alias("nome_barco"),
                F.col("tamanhobarco").alias("tamanho"), F.col("paisbarco").alias("pais"),
                F.col("tipobarco").alias("tipo_barco"), F.col("capacidadeteu").alias("capacidade_teu")),
            "stg_localizacao": self.localizacao.select(
                F.col("idorigem").alias("id_localizacao_bk"), F.col("nomeporto").alias("nome_porto"), "pais"),
            "stg_empresa": self.empresa.select(
                F.col("idempresabarco").alias("id_empresa_bk"), F.col("nomeempresabarco").alias("nome_empresa"),
                F.col("paisempresa").alias("pais_empresa"), F.col("emailempresa").alias("email_empresa")),
            "stg_condutor": self.condutor.select(
                F.col("idcondutor").alias("id_condutor_bk"), F.col("nomecondutor").alias("nome_condutor"),
                F.col("idadecondutor").alias("idade"), F.col("tipocertificado").alias("certificacao")),
            "stg_tipo_viagem": self.tipo_viagem.select(
                F.col("idtipoviagem").alias("id_tipo_seq"), F.col("descricaotipoviagem").alias("descricao")),
            "stg_tempo": self.tempo.select(
                F.col("idtempo").alias("id_tempo_seq"), F.col("datacompleta").alias("data_completa"),
                "dia", "mes", "ano", "semestre"),
            "stg_fact_viagens": self.facts,
        }


def extract_erp(erp: dict[str, DataFrame], as_written: bool = False, s: PortSettings = DEFAULTS,
                check_dates: bool = True) -> ErpExtract:
    """Dimensions and staged facts of the operational tables.

    Raises :class:`quaymart.plans.erp.LoadBlocked` when a voyage that would
    become a fact has no departure or arrival date.
    """
    qualifying = E.completed_arrivals(erp["viagem"], erp["localizacao"], s)

    _, tempo, tipos = run_concurrently(
        lambda: E.require_dates(qualifying, erp["barco"]) if check_dates else None,
        lambda: E.dim_date(qualifying), lambda: E.dim_voyage_type(erp["viagem"]))
    facts = E.erp_facts(qualifying, erp["barco"], erp["taxas"], erp["contentores"], tempo, tipos,
                        as_written, s)
    return ErpExtract(
        qualifying=qualifying,
        barco=E.dim_ship(erp["barco"]),
        localizacao=E.dim_origin(erp["viagem"], erp["localizacao"], s),
        empresa=E.dim_company(erp["empresabarco"]),
        condutor=E.dim_driver(erp["condutor"], s),
        tipo_viagem=tipos,
        tempo=tempo,
        facts=facts,
    )


def unnumbered_facts(staged: DataFrame) -> DataFrame:
    """Mart fact rows without an id from staged ERP facts, each with its voyage."""
    return staged.select(
        F.col("dd_id_viagem").alias("idviagem"),
        F.col("receita_eur").cast("decimal(20,2)").alias("receitataxas"),
        F.col("num_cont").alias("numcontentores"),
        F.col("peso_total").cast("decimal(20,2)").alias("teutotal"),
        F.col("contagem").alias("contagemviagens"),
        F.col("dias_viagem").alias("numdias"),
        F.col("fk_tempo").alias("tempo_idtempo"),
        F.col("fk_origem").alias("localizacaoorigem_idorigem"),
        F.col("fk_tipo").alias("tipoviagem_idtipoviagem"),
        F.col("fk_empresa").alias("empresabarco_idempresabarco"),
        F.col("fk_condutor").alias("condutor_idcondutor"),
        F.col("fk_barco").alias("barco_idbarco"))


def facts_from_staged(staged: DataFrame, start: int = 1) -> DataFrame:
    """Mart fact rows from staged ERP facts, numbered in source voyage order, each with its voyage."""
    return sequence_keys(unnumbered_facts(staged), ["idviagem"], "idviagens", start).select(*FACT_COLUMNS, "idviagem")


def erp_star(erp: dict[str, DataFrame], as_written: bool = False, s: PortSettings = DEFAULTS) -> Star:
    """The mart of a full ERP reload: six dimensions from the extracts, facts numbered from 1."""
    x = extract_erp(erp, as_written, s)
    return star_of(x, x.facts)


def star_of(x: ErpExtract, staged: DataFrame) -> Star:
    """A mart of the extracts' dimensions and of staged facts, numbered from 1."""
    return Star(tempo=x.tempo, localizacaoorigem=x.localizacao, barco=x.barco, condutor=x.condutor,
                empresabarco=x.empresa, tipoviagem=x.tipo_viagem, viagens=facts_from_staged(staged))


def erp_changes(existing: Star, high: dict[str, int], erp: dict[str, DataFrame],
                s: PortSettings = DEFAULTS) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """Members that an ERP load adds to an existing mart, dimensions that it replaces, by table, and its staged facts.

    Dates and voyage types are matched by value; values the mart lacks get
    ids after its highest, in value order.  Of the other dimensions only those
    with a new or different member are written: appended to if all of these are
    new, else replaced.
    """
    qualifying = E.completed_arrivals(erp["viagem"], erp["localizacao"], s)
    E.require_dates(qualifying, erp["barco"])
    dates = qualifying.select(F.col("datachegada").alias("datacompleta")).where(
        F.col("datacompleta").isNotNull())
    types = erp["viagem"].select(F.col("tipoviagem").alias("descricaotipoviagem"))
    present = existing.tipoviagem.select("descricaotipoviagem")
    missing = types.distinct().join(present, types["descricaotipoviagem"].eqNullSafe(
        present["descricaotipoviagem"]), "left_anti")
    staged = {"localizacaoorigem": E.dim_origin(erp["viagem"], erp["localizacao"], s), "barco": E.dim_ship(erp["barco"]),
              "condutor": E.dim_driver(erp["condutor"], s), "empresabarco": E.dim_company(erp["empresabarco"])}
    insert_only = {"condutor": ["sexo"]}

    def changes(name: str) -> DataFrame:
        return materialize(changed_members(existing.table(name), conform(staged[name], name), PRIMARY_KEYS[name],
                                           insert_only.get(name, ())), "changed-members")

    new_dates, new_types, *changed = run_concurrently(
        lambda: mint_keys(dates, ["datacompleta"], ["datacompleta"], existing.tempo, ["datacompleta"],
                          "idtempo", high["tempo"]),
        lambda: sequence_keys(missing, [F.col("descricaotipoviagem").asc_nulls_last()], "idtipoviagem",
                              high["tipoviagem"] + 1),
        *[lambda name=name: changes(name) for name in staged])
    append = {"tempo": E.date_members(new_dates.select("idtempo", "datacompleta")),
              "tipoviagem": new_types.select("idtipoviagem", "descricaotipoviagem")}
    append = {name: rows for name, rows in append.items() if not rows.isEmpty()}
    grown = existing.with_tables(**{name: existing.table(name).unionByName(rows) for name, rows in append.items()})
    facts = E.erp_facts(qualifying, erp["barco"], erp["taxas"], erp["contentores"], grown.tempo, grown.tipoviagem, False, s)

    replace = {}
    for name, rows in zip(staged, changed, strict=True):
        found = rows.agg(F.min(PRIMARY_KEYS[name]).alias("least"), F.count_if("known").alias("known")).first()
        if found["least"] is None:
            continue
        if found["known"] or found["least"] <= high[name]:
            replace[name] = upsert_dimension(existing.table(name), rows.drop("known"), PRIMARY_KEYS[name],
                                             insert_only=insert_only.get(name, ()))
        else:
            append[name] = rows.drop("known")
    return append, replace, facts


def feed_star(erp: dict[str, DataFrame], lines: DataFrame, as_written: bool = False,
              s: PortSettings = DEFAULTS) -> FeedFold:
    """The ERP mart with every accepted feed file folded in (the mart cube queries read)."""
    return fold_feed(erp_star(erp, as_written, s), lines, s, origins_per_file=as_written)


def extra_facts(extra: DataFrame, high: int) -> DataFrame:
    """The third source's ready-made facts, numbered after ``high`` (order among them open)."""
    measures = extra.select(
        F.col("receitataxas").cast("decimal(20,2)").alias("receitataxas"),
        "numcontentores", F.col("teutotal").cast("decimal(20,2)").alias("teutotal"),
        "contagemviagens", "numdias", "tempo_idtempo", "localizacaoorigem_idorigem",
        "tipoviagem_idtipoviagem", "empresabarco_idempresabarco", "condutor_idcondutor", "barco_idbarco")
    order = [c for c in measures.columns]
    numbered = sequence_keys(measures, order, "idviagens", high + 1)
    return numbered.select(FACT_COLUMNS)


def append_extra(star: Star, extra: DataFrame) -> Star:
    """The mart with the extra facts added, whether or not their keys match members."""
    added = extra_facts(extra, high_water(star.viagens, "idviagens"))
    return star.with_tables(viagens=star.viagens.unionByName(added, allowMissingColumns=True))


# ------------------------------------------------------------- publishing

def load_erp(store: MartStore, erp: dict[str, DataFrame], full_reload: bool = True,
             s: PortSettings = DEFAULTS) -> Star:
    """Load the operational tables into ``store``: a full reload, or an upsert and append onto the current mart.

    A full reload stages its seven extracts under the store first, loads the
    facts from there, and keeps the extracts' row counts as the version's report.
    """
    base = store.current()
    if full_reload or base is None:
        x = extract_erp(erp, False, s)
        staged = write_staging(store.spark, f"{store.root}/staging", x.staging())
        store.publish(replace=star_of(x, staged["stg_fact_viagens"]).tables(), report=staging_counts(staged),
                      note="erp full reload")
    else:
        def attempt(base: Version) -> None:
            append, replace, staged = erp_changes(store.read(base), base.high, erp, s)
            append["viagens"] = facts_from_staged(staged, base.high["viagens"] + 1)
            store.publish(append=append, replace=replace, note="erp append", base=base)

        until_published(store, attempt)
    return store.read()


def until_published(store: MartStore, attempt: Callable[[Version], T], base: Version | None = None) -> T:
    """Run ``attempt`` on ``base`` (default: the current version); if another load publishes first, again on its version.

    Ids are minted anew each time, after the other load's, and members that it brought are found.
    """
    base = base or store.current()
    if base is None:
        raise LookupError(f"no published mart under {store.root}")
    while True:
        try:
            return attempt(base)
        except NumberTaken:
            base = store.current()


def load_feed(store: MartStore, lines: DataFrame, s: PortSettings = DEFAULTS, origins_per_file: bool = False,
              resume: bool = False, headers: DataFrame | None = None, base: Version | None = None) -> FeedFold:
    """Fold feed files into the current mart and publish all accepted ones as one commit.

    With ``resume``, files whose lines are already in the facts are skipped, so
    a stopped load can be run again; without it, loading a file again adds its
    facts again.  The reject rows of refused files go to the store's quarantine
    before the mart is touched, and the per-file report is kept with the version.
    Several loads may run at once: one that comes second folds its files again on
    what the first has published.  ``base`` is the version to start from.
    """
    quarantine_rejects(store, lines, s, headers)

    def attempt(base: Version) -> FeedFold:
        left = lines.join(store.committed_files(), "ficheiro", "left_anti") if resume else lines
        fold = fold_feed(store.read(base), left, s, origins_per_file, base.high, headers)
        if fold.added:
            fold.report = materialize(fold.report, "feed-report")
            store.publish(append=fold.added, files=fold.files, report=fold.report, note="feed load", base=base)
        return fold

    return until_published(store, attempt, base)


def quarantine_rejects(store: MartStore, lines: DataFrame, s: PortSettings = DEFAULTS,
                       headers: DataFrame | None = None) -> None:
    """Keep the reject rows of refused feed files in the store's quarantine."""
    write_quarantine(rejected_lines(lines, s, headers), f"{store.root}/quarantine")


def load_extra(store: MartStore, extra: DataFrame) -> DataFrame:
    """Append ready-made facts to the current mart; returns them with ``orphan``: whether a key has no member."""
    def attempt(base: Version) -> Version:
        high = base.high["viagens"]
        return store.publish(append={"viagens": extra_facts(extra, high)}, orphans_above=high, note="extra facts", base=base)

    version = until_published(store, attempt)
    star, (first, last) = store.read(version), version.orphans[-1]
    return checks.orphan_flag(star.viagens.where(F.col("idviagens").between(first, last)), star)


def build_mart(store: MartStore, erp: dict[str, DataFrame], lines: DataFrame,
               extra: DataFrame | None = None, as_written: bool = False,
               s: PortSettings = DEFAULTS) -> Star:
    """Rebuild the mart from the three sources and publish it as one checked version.

    Reject rows of refused feed files go to the store's quarantine.  Only extra
    facts may be orphans; ``store.accepted_orphans()`` lists them, and the
    version records the rows of each table.
    """
    quarantine_rejects(store, lines, s)
    fold = feed_star(erp, lines, as_written, s)
    star, above = fold.star, None
    if extra is not None:
        above = high_water(star.viagens, "idviagens")
        star = append_extra(star, extra)
    store.publish(replace=star.tables(), files=fold.files, report=fold.report, orphans_above=above,
                  note="full rebuild")
    return store.read()


def merge_duplicate_members(store: MartStore) -> Star:
    """Merge members that share a natural key into the one of highest id, and publish the result.

    Facts of a merged member point at the one kept.  The version's report lists
    which member replaced which.
    """
    star = store.read()
    merged = materialize(shared_members(star.tables()).where("member_id <> kept_id"), "merged-members")
    tables, facts = {}, star.viagens
    for fk, name in FOREIGN_KEYS.items():
        if name not in MERGED:
            continue
        gone = merged.where(F.col("dimension") == name).select(F.col("member_id").alias(fk), "kept_id")
        tables[name] = star.table(name).join(gone.withColumnRenamed(fk, PRIMARY_KEYS[name]), PRIMARY_KEYS[name],
                                             "left_anti")
        facts = facts.join(gone, fk, "left").withColumn(fk, F.coalesce("kept_id", fk)).drop("kept_id")
    store.publish(replace=tables | {"viagens": facts}, same_facts=True, report=merged, note="merged members")
    return store.read()


MERGED = ("barco", "condutor", "empresabarco", "localizacaoorigem")


def shared_members(tables: dict[str, DataFrame]) -> DataFrame:
    """Members sharing a natural key with another member, and the one that lookups keep (the highest id).

    Keys are aggregated first (partially, map-side) and joined back, so a key
    shared by very many members is never gathered into one task.
    """
    out = None
    for name in MERGED:
        dim, id_col, key = tables[name], PRIMARY_KEYS[name], NATURAL_KEYS[name]
        index = natural_key_index(dim, key, id_col).where(F.col("members") > 1).select(
            *[F.col(c).alias(f"_k{i}") for i, c in enumerate(key)],
            F.col(id_col).alias("kept_id"), F.col("members").alias("sharers"))
        cond = None
        for i, c in enumerate(key):
            part = dim[c].eqNullSafe(index[f"_k{i}"])
            cond = part if cond is None else cond & part
        shared = dim.join(index, cond, "inner").select(
            F.lit(name).alias("dimension"), F.col(id_col).alias("member_id"), "kept_id", "sharers")
        out = shared if out is None else out.unionByName(shared)
    return out
