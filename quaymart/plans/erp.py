"""Extract and transform of the operational (ERP) tables into dimensions and staged facts.

Every function takes and returns DataFrames and stays lazy, except where a
dimension is numbered (see :func:`quaymart.operators.keys.sequence_keys`).
Child tables are aggregated per voyage before they meet the voyages, so a
voyage with many fees and containers never multiplies rows, and a voyage
that holds a large share of the children is pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.functions.cleanse import calendar_columns, convert_currency, port_label, voyage_days
from quaymart.model import DEFAULTS, PortSettings
from quaymart.operators.keys import dense_numbering, likely_related, lookup_key
from quaymart.session import scratch_path


# Latin letters with or without accents, and accents that follow their letter.
ACCENTED_LETTERS = r"\A[A-Za-z\u00C0-\u024F\u1E00-\u1EFF\u0300-\u036F]*\z"


class LoadBlocked(RuntimeError):
    """Voyages without dates stop a load before anything is published.

    ``rows`` holds all of them; they are kept in the folder ``path``.
    """

    def __init__(self, count: int, path: str, rows: DataFrame):
        super().__init__(f"{count} qualifying voyages lack a date; they are listed in {path}")
        self.count, self.path, self.rows = count, path, rows


# --------------------------------------------------------------- filters

def arrival_places(localizacao: DataFrame, s: PortSettings = DEFAULTS) -> DataFrame:
    """Ids of the places that are the arrival port: city contains the port name, country matches, any case."""
    return localizacao.filter(
        F.lower("cidade").contains(s.erp_city.lower())
        & (F.lower("pais") == F.lit(s.erp_country.lower()))
    ).select("idlocalizacao")


def is_completed(status: str | Column, s: PortSettings = DEFAULTS) -> Column:
    """Status equal to the completed status ignoring case and accents.

    The collation also ignores invisible characters and the width of letters, which do count here.
    """
    c = F.col(status) if isinstance(status, str) else status
    return (F.collate(c, "UNICODE_CI_AI") == F.lit(s.completed_status)) & c.rlike(ACCENTED_LETTERS)


def bound_for_port(viagem: DataFrame, localizacao: DataFrame, s: PortSettings = DEFAULTS) -> DataFrame:
    """Voyages whose destination is the arrival port, whatever their status."""
    port = arrival_places(localizacao, s).withColumnRenamed("idlocalizacao", "localizacao_idlocalizacao1")
    return viagem.join(port, "localizacao_idlocalizacao1", "left_semi").select(viagem.columns)


def completed_arrivals(viagem: DataFrame, localizacao: DataFrame, s: PortSettings = DEFAULTS) -> DataFrame:
    """Completed voyages bound for the port: the voyages the ERP load turns into facts."""
    return bound_for_port(viagem.filter(is_completed("status", s)), localizacao, s)


# ------------------------------------------------------------ dimensions

def dim_ship(barco: DataFrame) -> DataFrame:
    """Every ship; size rounded half away from zero to cents, a missing size becomes 0."""
    size = F.coalesce(F.round("tamanhobarco", 2), F.lit(0)).cast("decimal(10,2)")
    return barco.select("idbarco", "nomebarco", size.alias("tamanhobarco"),
                        "paisbarco", "tipobarco", "capacidadeteu")


def dim_company(empresabarco: DataFrame) -> DataFrame:
    """Every company with its country and email under the mart's names."""
    return empresabarco.select(
        "idempresabarco", "nomeempresabarco",
        F.col("paisempresabarco").alias("paisempresa"),
        F.col("emailempresabarco").alias("emailempresa"))


def dim_driver(condutor: DataFrame, s: PortSettings = DEFAULTS) -> DataFrame:
    """Every driver; the operational table has no sex, so it is the unknown constant."""
    return condutor.select(
        "idcondutor", "nomecondutor", "idadecondutor",
        F.lit(s.erp_driver_sex).alias("sexo"),
        F.col("certificacao").alias("tipocertificado"))


def dim_origin(viagem: DataFrame, localizacao: DataFrame, s: PortSettings = DEFAULTS) -> DataFrame:
    """Places that are the origin of any voyage bound for the port, whatever its status."""
    origins = (bound_for_port(viagem, localizacao, s)
               .select(F.col("localizacao_idlocalizacao").alias("idlocalizacao")).distinct())
    return localizacao.join(origins, "idlocalizacao", "left_semi").select(
        F.col("idlocalizacao").alias("idorigem"),
        port_label("cidade", "pais").alias("nomeporto"),
        "pais")


def dim_voyage_type(viagem: DataFrame) -> DataFrame:
    """Distinct type texts of all voyages, exact, numbered by code point with NULL last."""
    types = viagem.select(F.col("tipoviagem").alias("descricaotipoviagem"))
    numbered = dense_numbering(types, [F.col("descricaotipoviagem").asc_nulls_last()], "idtipoviagem")
    return numbered.select("idtipoviagem", "descricaotipoviagem")


def date_members(dates: DataFrame, id_col: str = "idtempo") -> DataFrame:
    """Calendar columns of a dimension of dates, in the mart's column order."""
    cal = calendar_columns("datacompleta")
    return dates.select(id_col, "datacompleta", cal["semestre"].alias("semestre"),
                        cal["ano"].alias("ano"), cal["mes"].alias("mes"), cal["dia"].alias("dia"))


def dim_date(qualifying: DataFrame) -> DataFrame:
    """Distinct arrival dates of the qualifying voyages, numbered in date order."""
    dates = qualifying.select(F.col("datachegada").alias("datacompleta")).where(
        F.col("datacompleta").isNotNull())
    return date_members(dense_numbering(dates, ["datacompleta"], "idtempo"))


# ---------------------------------------------------------------- facts

def voyage_company(qualifying: DataFrame, barco: DataFrame) -> DataFrame:
    """Qualifying voyages with their ship's owner; voyages without a known ship drop out."""
    ships = barco.select(F.col("idbarco").alias("barco_idbarco"), "empresabarco_idempresabarco")
    return qualifying.join(ships, "barco_idbarco", "inner").select(
        "idviagem", "barco_idbarco", "empresabarco_idempresabarco")


def child_summaries(taxas: DataFrame, contentores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fees and containers summarised per voyage id (partial aggregation runs map-side)."""
    fees = (taxas.where(F.col("viagem_idviagem").isNotNull())
            .groupBy(F.col("viagem_idviagem").alias("idviagem"))
            .agg(F.count(F.lit(1)).alias("fee_rows"),
                 F.sum("valor").cast("decimal(22,2)").alias("fee_sum")))
    boxes = (contentores.where(F.col("viagem_idviagem").isNotNull())
             .groupBy(F.col("viagem_idviagem").alias("idviagem"))
             .agg(F.count(F.lit(1)).alias("container_rows"),
                  F.count_distinct("idcontentor").alias("container_count"),
                  F.sum("pesocontentor").cast("decimal(22,2)").alias("weight_sum")))
    return fees, boxes


def voyage_children(qualifying: DataFrame, taxas: DataFrame, contentores: DataFrame) -> DataFrame:
    """Per qualifying voyage: fee and container rows, fee sum, distinct containers, weight; 0 when none.

    Most children of other voyages are dropped where they are read.
    """
    fees, boxes = child_summaries(*[likely_related(children, "viagem_idviagem", qualifying, "idviagem")
                                    for children in (taxas, contentores)])
    zero = F.lit(0).cast("decimal(22,2)")
    return (qualifying.select("idviagem")
            .join(fees, "idviagem", "left")
            .join(boxes, "idviagem", "left")
            .select("idviagem",
                    F.coalesce("fee_rows", F.lit(0).cast("long")).alias("fee_rows"),
                    F.coalesce("fee_sum", zero).alias("fee_sum"),
                    F.coalesce("container_rows", F.lit(0).cast("long")).alias("container_rows"),
                    F.coalesce("container_count", F.lit(0).cast("long")).alias("container_count"),
                    F.coalesce("weight_sum", zero).alias("weight_sum")))


def measure_columns(as_written: bool = False, s: PortSettings = DEFAULTS) -> tuple[Column, Column]:
    """EUR revenue and container weight of a row of :func:`voyage_children`.

    By default each child counts once.  ``as_written`` reproduces the double
    join of fees and containers: fees repeat once per container row and
    weights once per fee row.
    """
    fee, weight = F.col("fee_sum"), F.col("weight_sum")
    if as_written:
        fee = fee * F.greatest(F.lit(1), F.col("container_rows")).cast("decimal(20,0)")
        weight = weight * F.greatest(F.lit(1), F.col("fee_rows")).cast("decimal(20,0)")
    return convert_currency(fee, s.usd_to_eur).cast("decimal(12,2)"), weight.cast("decimal(12,2)")


def voyage_measures(qualifying: DataFrame, taxas: DataFrame, contentores: DataFrame,
                    as_written: bool = False, s: PortSettings = DEFAULTS) -> DataFrame:
    """EUR revenue, container count and weight per voyage; see :func:`measure_columns`."""
    revenue, weight = measure_columns(as_written, s)
    return voyage_children(qualifying, taxas, contentores).select(
        "idviagem", revenue.alias("receita_eur"), F.col("container_count").cast("int").alias("num_cont"),
        weight.alias("peso_total"))


def erp_null_date_blockers(qualifying: DataFrame, barco: DataFrame) -> DataFrame:
    """Voyages that would become facts but miss a date; the load must stop on them."""
    with_ship = qualifying.join(barco.select(F.col("idbarco").alias("barco_idbarco")),
                                "barco_idbarco", "left_semi")
    return with_ship.where(F.col("datapartida").isNull() | F.col("datachegada").isNull()).select(
        "idviagem", "datapartida", "datachegada")


def require_dates(qualifying: DataFrame, barco: DataFrame) -> None:
    """Raise :class:`LoadBlocked` when a voyage that would become a fact lacks a date."""
    blockers, path = erp_null_date_blockers(qualifying, barco), scratch_path(barco.sparkSession, "voyages-without-dates")
    blockers.write.parquet(path)
    kept = barco.sparkSession.read.parquet(path)
    if count := kept.count():
        raise LoadBlocked(count, path, kept)


def erp_facts(qualifying: DataFrame, barco: DataFrame, taxas: DataFrame, contentores: DataFrame,
              dates: DataFrame, types: DataFrame, as_written: bool = False,
              s: PortSettings = DEFAULTS) -> DataFrame:
    """Staged fact rows: six member keys, the voyage id and the measures."""
    ships = barco.select(F.col("idbarco").alias("barco_idbarco"),
                         F.col("empresabarco_idempresabarco").alias("fk_empresa"))
    voyages = qualifying.join(ships, "barco_idbarco", "inner")
    measures = voyage_measures(qualifying, taxas, contentores, as_written, s)
    rows = voyages.join(measures, "idviagem", "left")
    rows = lookup_key(rows, dates, "datachegada", "datacompleta", "idtempo", "fk_tempo")
    rows = lookup_key(rows, types, "tipoviagem", "descricaotipoviagem", "idtipoviagem", "fk_tipo",
                      null_safe=True)
    return rows.select(
        F.col("barco_idbarco").alias("fk_barco"),
        F.col("localizacao_idlocalizacao").alias("fk_origem"),
        F.col("condutor_idcondutor").alias("fk_condutor"),
        "fk_empresa", "fk_tempo", "fk_tipo",
        F.col("idviagem").alias("dd_id_viagem"),
        "receita_eur", "num_cont", "peso_total",
        voyage_days("datachegada", "datapartida").alias("dias_viagem"),
        F.lit(1).alias("contagem"))


def voyage_keys(viagem: DataFrame, dates: DataFrame, types: DataFrame) -> DataFrame:
    """Every voyage's arrival date and type swapped for member ids, -1 when absent."""
    rows = lookup_key(viagem.select("idviagem", "datachegada", "tipoviagem"), dates,
                      "datachegada", "datacompleta", "idtempo", "id_tempo")
    rows = lookup_key(rows, types, "tipoviagem", "descricaotipoviagem", "idtipoviagem", "id_tipo",
                      null_safe=True)
    return rows.select("idviagem", "id_tempo", "id_tipo")


def fanout_report(qualifying: DataFrame, barco: DataFrame, taxas: DataFrame,
                  contentores: DataFrame, s: PortSettings = DEFAULTS) -> DataFrame:
    """Fact voyages whose double-join measures differ from the correct ones."""
    facts = voyage_company(qualifying, barco).select("idviagem")
    children = voyage_children(facts, taxas, contentores)
    revenue, weight = measure_columns(False, s)
    revenue_written, weight_written = measure_columns(True, s)
    return (children.select("idviagem", "fee_rows", "container_rows", revenue.alias("receita_eur"),
                            revenue_written.alias("receita_eur_as_written"), weight.alias("peso_total"),
                            weight_written.alias("peso_total_as_written"))
            .where("receita_eur <> receita_eur_as_written OR peso_total <> peso_total_as_written"))


OUTCOMES = ["elsewhere", "not completed", "unknown ship", "loaded"]


def source_reconciliation(erp: dict[str, DataFrame], s: PortSettings = DEFAULTS) -> DataFrame:
    """Where every fee and container row went: loaded into the mart, or why not, with amounts that add up.

    Children are summed per voyage before they meet the voyages, so a voyage
    or a missing id that holds a large share of them shuffles as a few rows.
    """
    here = arrival_places(erp["localizacao"], s).distinct().select(
        F.col("idlocalizacao").alias("localizacao_idlocalizacao1"), F.lit(True).alias("_here"))
    ships = erp["barco"].select(F.col("idbarco").alias("barco_idbarco"), F.lit(True).alias("_ship")).distinct()
    step = (F.when(F.col("_here").isNull(), 1).when(~F.coalesce(is_completed("status", s), F.lit(False)), 2)
            .when(F.col("_ship").isNull(), 3).otherwise(4))
    voyages = (erp["viagem"].join(here, "localizacao_idlocalizacao1", "left").join(ships, "barco_idbarco", "left")
               .groupBy(F.col("idviagem").alias("viagem_idviagem")).agg(F.max(step).alias("_step")))

    def children(table: str, amount: str) -> DataFrame:
        return erp[table].groupBy("viagem_idviagem").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(amount).isNull()).alias("null_amounts"),
            F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)").alias("amount")).withColumn("source", F.lit(table))

    fees = children("taxas", "valor").withColumn("mart_amount", convert_currency("amount", s.usd_to_eur))
    boxes = children("contentores", "pesocontentor").withColumn("mart_amount", F.col("amount"))
    outcome = (F.when(F.col("viagem_idviagem").isNull(), "no voyage").when(F.col("_step").isNull(), "unknown voyage")
               .otherwise(F.element_at(F.array(*[F.lit(o) for o in OUTCOMES]), F.col("_step"))))
    loaded = F.when(F.col("outcome") == "loaded", F.col("mart_amount")).otherwise(0)
    return (fees.unionByName(boxes).join(voyages, "viagem_idviagem", "left").withColumn("outcome", outcome)
            .groupBy("source", "outcome").agg(
                F.sum("rows").alias("rows"), F.sum("null_amounts").alias("null_amounts"),
                F.sum("amount").cast("decimal(22,2)").alias("amount"),
                F.sum(loaded).cast("decimal(22,2)").alias("mart_amount")))
