"""Folding the historical feed into a mart.

A feed file is accepted whole or not at all.  Lines are kept when they are
bound for the port; a kept line with a bad age or capacity rejects its file.
The lines of the accepted files then act as one feed in (file, line) order:
the default company and voyage type are added once, unseen drivers, ships,
origin ports and dates are minted in order of first appearance, and one fact
per line with a valid arrival date is appended.

Because files are taken in name order and every mint continues from the
mart's highest id, folding files one batch at a time reaches the same mart
as folding them all at once; resumed and streaming loads rely on that.
Each step is a set operation over all lines (group by key, anti-join,
number, join back), never a loop over lines.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.functions.cleanse import (
    calendar_columns, convert_currency, count_text_value, fee_text_value, integer_value, is_integer_text,
    parse_dmy, port_label, voyage_days, weight_text_value,
)
from quaymart.model import DEFAULTS, FACT_COLUMNS, PortSettings, Star
from quaymart.operators.keys import high_waters, match_natural_key, mint_keys, natural_key_index, sequence_keys
from quaymart.session import materialize, run_concurrently
from quaymart.sources.feed import blank_nulls

ORDER = ["ficheiro", "linha"]


def _first_file():
    """The file in which a minted member first appears, kept for the per-file load report."""
    return F.col("_first.ficheiro").alias("_file")


def kept_lines(lines: DataFrame, s: PortSettings = DEFAULTS) -> DataFrame:
    """Lines bound for the port: city contains the port name and country matches, both case-sensitive."""
    blank = blank_nulls(lines)
    return blank.where(F.col("cidade_destino").contains(s.feed_city)
                       & (F.col("pais_destino") == F.lit(s.feed_country)))


def feed_rejects(lines: DataFrame, s: PortSettings = DEFAULTS) -> DataFrame:
    """Kept lines with a non-integer age or a capacity that is neither blank nor an integer."""
    kept = kept_lines(lines, s)
    age = kept.where(~is_integer_text("idadecondutor")).select(
        *ORDER, F.lit("idadecondutor").alias("reason"), F.col("idadecondutor").alias("value"))
    cap = kept.where((F.col("capacidadeteu") != "") & ~is_integer_text("capacidadeteu")).select(
        *ORDER, F.lit("capacidadeteu").alias("reason"), F.col("capacidadeteu").alias("value"))
    return age.unionByName(cap)


def accepted_lines(lines: DataFrame, s: PortSettings = DEFAULTS) -> DataFrame:
    """Kept lines of the files with no rejected line."""
    return kept_lines(lines, s).join(feed_rejects(lines, s).select("ficheiro").distinct(), "ficheiro", "left_anti")


def file_audit(lines: DataFrame, s: PortSettings = DEFAULTS) -> DataFrame:
    """Per file: lines, kept lines, reject rows, acceptance, facts given and bad arrival dates."""
    blank = blank_nulls(lines)
    kept_flag = (F.col("cidade_destino").contains(s.feed_city)
                 & (F.col("pais_destino") == F.lit(s.feed_country)))
    valid = parse_dmy("datachegada").isNotNull()
    age_bad = ~is_integer_text("idadecondutor")
    cap_bad = (F.col("capacidadeteu") != "") & ~is_integer_text("capacidadeteu")
    per_file = blank.groupBy("ficheiro").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kept_flag).alias("kept_lines"),
        (F.count_if(kept_flag & age_bad) + F.count_if(kept_flag & cap_bad)).alias("reject_rows"),
        F.count_if(kept_flag & valid).alias("_valid"),
        F.count_if(kept_flag & ~valid).alias("_invalid"))
    accepted = F.col("reject_rows") == 0
    return per_file.select(
        "ficheiro", "lines", "kept_lines", "reject_rows", accepted.alias("accepted"),
        F.when(accepted, F.col("_valid")).otherwise(F.lit(0)).cast("long").alias("facts"),
        F.when(accepted, F.col("_invalid")).otherwise(F.lit(0)).cast("long").alias("bad_dates"))


# ------------------------------------------------------------ line keys

def with_line_keys(lines: DataFrame) -> DataFrame:
    """Typed keys and values every later step needs, computed once per line."""
    return lines.select(
        *ORDER,
        "nomecondutor", integer_value("idadecondutor").alias("idade"), "sexo", "certificacao",
        "nomebarco", "tipobarco",
        F.when(F.col("capacidadeteu") == "", F.lit(0))
        .otherwise(integer_value("capacidadeteu")).alias("capacidade"),
        "cidade_origem", "pais_origem",
        port_label("cidade_origem", "pais_origem").alias("porto"),
        parse_dmy("datachegada").alias("chegada"),
        parse_dmy("datapartida").alias("partida"),
        "taxa", "numerocontentares", "peso")


# ------------------------------------------------------------ minting

def mint_drivers(keyed: DataFrame, condutor: DataFrame, high: int) -> DataFrame:
    m = mint_keys(keyed, ["nomecondutor", "idade", "sexo", "certificacao"], ORDER, condutor,
                  ["nomecondutor", "idadecondutor", "sexo", "tipocertificado"], "idcondutor", high)
    return m.select("idcondutor", "nomecondutor", F.col("idade").alias("idadecondutor"), "sexo",
                    F.col("certificacao").alias("tipocertificado"), _first_file())


def mint_ships(keyed: DataFrame, barco: DataFrame, high: int, s: PortSettings = DEFAULTS) -> DataFrame:
    m = mint_keys(keyed, ["nomebarco", "tipobarco", "capacidade"], ORDER, barco,
                  ["nomebarco", "tipobarco", "capacidadeteu"], "idbarco", high)
    return m.select("idbarco", "nomebarco", F.lit(0).cast("decimal(10,2)").alias("tamanhobarco"),
                    F.lit(s.unknown_ship_country).alias("paisbarco"), "tipobarco",
                    F.col("capacidade").alias("capacidadeteu"), _first_file())


def mint_origins(keyed: DataFrame, origins: DataFrame, high: int) -> DataFrame:
    m = mint_keys(keyed, ["porto", "pais_origem"], ORDER, origins, ["nomeporto", "pais"],
                  "idorigem", high)
    return m.select("idorigem", F.col("porto").alias("nomeporto"), F.col("pais_origem").alias("pais"), _first_file())


def mint_origins_per_file(keyed: DataFrame, high: int) -> DataFrame:
    """Origins minted per file: one member per file and (city, country), never matching earlier ones."""
    m = mint_keys(keyed, ["ficheiro", "cidade_origem", "pais_origem"], ORDER, None, None,
                  "idorigem", high)
    return m.select("idorigem", port_label("cidade_origem", "pais_origem").alias("nomeporto"),
                    F.col("pais_origem").alias("pais"), "ficheiro", "cidade_origem", "pais_origem", _first_file())


def mint_dates(keyed: DataFrame, tempo: DataFrame, high: int) -> DataFrame:
    dated = keyed.where(F.col("chegada").isNotNull())
    m = mint_keys(dated, ["chegada"], ORDER, tempo, ["datacompleta"], "idtempo", high)
    cal = calendar_columns("datacompleta")
    return m.select("idtempo", F.col("chegada").alias("datacompleta"), _first_file()).select(
        "idtempo", "datacompleta", cal["semestre"].alias("semestre"), cal["ano"].alias("ano"),
        cal["mes"].alias("mes"), cal["dia"].alias("dia"), "_file")


def default_member_rows(star: Star, highs: dict[str, int],
                        s: PortSettings = DEFAULTS) -> tuple[dict[str, DataFrame], int, int]:
    """Default company and voyage type: existing ids, or new members at the next id."""
    spark = star.viagens.sparkSession
    name, country, email = s.default_company
    company = star.empresabarco.where((F.col("nomeempresabarco") == name) & (F.col("paisempresa") == country)
                                      & (F.col("emailempresa") == email))
    vtype = star.tipoviagem.where(F.col("descricaotipoviagem") == s.default_voyage_type)
    found = {r["name"]: r["id"] for r in company.agg(F.max("idempresabarco").alias("id")).select(
        F.lit("company").alias("name"), "id").unionByName(vtype.agg(F.max("idtipoviagem").alias("id")).select(
            F.lit("type").alias("name"), "id")).collect()}
    new: dict[str, DataFrame] = {}
    if found.get("company") is None:
        company_id = highs["empresabarco"] + 1
        new["empresabarco"] = spark.createDataFrame(
            [(company_id, name, country, email)],
            "idempresabarco long, nomeempresabarco string, paisempresa string, emailempresa string")
    else:
        company_id = int(found["company"])
    if found.get("type") is None:
        type_id = highs["tipoviagem"] + 1
        new["tipoviagem"] = spark.createDataFrame(
            [(type_id, s.default_voyage_type)], "idtipoviagem long, descricaotipoviagem string")
    else:
        type_id = int(found["type"])
    return new, company_id, type_id


REPORT_COUNTS = {"condutor": "new_drivers", "barco": "new_ships", "localizacaoorigem": "new_origins",
                 "tempo": "new_dates"}
_REJECTS = "ficheiro string, linha long, reason string, value string, load string"


def file_verdicts(lines: DataFrame, headers: DataFrame | None = None, s: PortSettings = DEFAULTS) -> DataFrame:
    """Per file: status ('accepted' or 'refused'), missing required columns, lines, and facts it gives.

    ``headers`` (ficheiro, missing) adds files without lines and files refused for their header.
    """
    audit = file_audit(lines, s).select("ficheiro", "lines", "accepted", "facts")
    if headers is None:
        audit = audit.withColumn("missing", F.lit(""))
    else:
        audit = headers.select("ficheiro", F.array_join("missing", ",").alias("missing")).join(
            audit, "ficheiro", "left")
    accepted = (F.col("missing") == "") & F.coalesce("accepted", F.lit(True))
    return audit.select(
        "ficheiro", F.when(accepted, "accepted").otherwise("refused").alias("status"), "missing",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.when(accepted, F.coalesce("facts", F.lit(0))).otherwise(0).cast("long").alias("facts"))


def rejected_lines(lines: DataFrame, s: PortSettings = DEFAULTS, headers: DataFrame | None = None) -> DataFrame:
    """Everything that refuses a file: its reject rows, and the required columns that its header lacks."""
    rejects = feed_rejects(lines, s)
    if headers is None:
        return rejects
    return rejects.unionByName(headers.select("ficheiro", "linha", F.lit("missing column").alias("reason"),
                                              F.explode("missing").alias("value")))


def write_quarantine(rejects: DataFrame, root: str) -> None:
    """Keep the reject rows of refused files under ``root``, in a folder of this load."""
    load = f"{time.time_ns():020d}"
    rejects.withColumn("load", F.lit(load)).write.parquet(f"{root}/{load}-{uuid.uuid4().hex[:8]}")


def release_from_quarantine(files: DataFrame, root: str) -> None:
    """Record that ``files`` (ficheiro) have since been accepted; their reject rows no longer count."""
    write_quarantine(files.select("ficheiro", F.lit(None).cast("long").alias("linha"),
                                  *[F.lit(None).cast("string").alias(c) for c in ("reason", "value")]), root)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Reject rows of every file whose last load refused it."""
    rows = spark.read.schema(_REJECTS).parquet(f"{root}/*")
    latest = rows.groupBy("ficheiro").agg(F.max("load").alias("load"))
    return rows.join(latest, ["ficheiro", "load"], "left_semi").where("reason IS NOT NULL").drop("load")


def quarantine_report(rejects: DataFrame) -> DataFrame:
    """Per refused file and reason: reject rows, and the first line with its value."""
    first = F.min(F.struct("linha", "value"))
    return rejects.groupBy("ficheiro", "reason").agg(
        F.count(F.lit(1)).alias("reject_rows"), first.alias("first")).select(
        "ficheiro", "reason", "reject_rows", F.col("first.linha").alias("first_linha"),
        F.col("first.value").alias("first_value"))


@dataclass
class FeedFold:
    """What one fold of feed files adds to a mart."""

    star: Star                      # the mart after the fold
    added: dict[str, DataFrame]     # new rows per mart table; empty when no file is accepted
    rejects: DataFrame              # reject rows of the refused files
    report: DataFrame               # per file: its verdict, lines, facts and the members it minted

    @property
    def files(self) -> DataFrame:
        """Names of the accepted files."""
        return self.report.where("status = 'accepted'").select("ficheiro")


def fold_feed(star: Star, lines: DataFrame, s: PortSettings = DEFAULTS, origins_per_file: bool = False,
              highs: dict[str, int] | None = None, headers: DataFrame | None = None) -> FeedFold:
    """Fold feed lines into ``star``.

    ``highs`` are the highest ids of the star's tables where known; see
    :func:`file_verdicts` for ``headers``.
    """
    verdicts = materialize(file_verdicts(lines, headers, s), "feed-files")
    rejects = rejected_lines(lines, s, headers)
    accepted = verdicts.where("status = 'accepted'").select("ficheiro")
    if accepted.isEmpty():
        nothing = [F.lit(0).cast("long").alias(c) for c in REPORT_COUNTS.values()]
        return FeedFold(star, {}, rejects, verdicts.select("*", *nothing))
    keyed = materialize(with_line_keys(kept_lines(lines, s).join(accepted, "ficheiro", "left_semi")), "feed-lines")

    highs = highs or high_waters({name: (star.table(name), key) for name, key in [
        ("condutor", "idcondutor"), ("barco", "idbarco"), ("localizacaoorigem", "idorigem"),
        ("tempo", "idtempo"), ("empresabarco", "idempresabarco"), ("tipoviagem", "idtipoviagem"),
        ("viagens", "idviagens")]})
    added, company_id, type_id = default_member_rows(star, highs, s)
    if origins_per_file:
        def origin_step():
            return mint_origins_per_file(keyed, highs["localizacaoorigem"])
    else:
        def origin_step():
            return mint_origins(keyed, star.localizacaoorigem, highs["localizacaoorigem"])
    # The four dimensions are minted independently of each other.
    drivers, ships, minted_origins, dates = run_concurrently(
        lambda: mint_drivers(keyed, star.condutor, highs["condutor"]),
        lambda: mint_ships(keyed, star.barco, highs["barco"], s),
        origin_step,
        lambda: mint_dates(keyed, star.tempo, highs["tempo"]))
    if origins_per_file:
        per_file = minted_origins
        origins = per_file.select("idorigem", "nomeporto", "pais", "_file")
    else:
        origins = minted_origins
    minted = {"condutor": drivers, "barco": ships, "localizacaoorigem": origins, "tempo": dates}
    added.update({name: rows.drop("_file") for name, rows in minted.items()})
    if origins_per_file:
        per_file = per_file.drop("_file")

    grown = {name: star.table(name).unionByName(rows) for name, rows in added.items()}
    new_star = star.with_tables(**grown)

    facts = keyed.where(F.col("chegada").isNotNull())
    facts = match_natural_key(
        facts, natural_key_index(new_star.condutor, ["nomecondutor", "idadecondutor", "sexo", "tipocertificado"], "idcondutor"),
        ["nomecondutor", "idade", "sexo", "certificacao"],
        ["nomecondutor", "idadecondutor", "sexo", "tipocertificado"], "idcondutor", "condutor_idcondutor")
    facts = match_natural_key(
        facts, natural_key_index(new_star.barco, ["nomebarco", "tipobarco", "capacidadeteu"], "idbarco"),
        ["nomebarco", "tipobarco", "capacidade"], ["nomebarco", "tipobarco", "capacidadeteu"],
        "idbarco", "barco_idbarco")
    if origins_per_file:
        facts = match_natural_key(
            facts, per_file, ["ficheiro", "cidade_origem", "pais_origem"],
            ["ficheiro", "cidade_origem", "pais_origem"], "idorigem", "localizacaoorigem_idorigem")
    else:
        facts = match_natural_key(
            facts, natural_key_index(new_star.localizacaoorigem, ["nomeporto", "pais"], "idorigem"),
            ["porto", "pais_origem"], ["nomeporto", "pais"], "idorigem", "localizacaoorigem_idorigem")
    facts = match_natural_key(
        facts, natural_key_index(new_star.tempo, ["datacompleta"], "idtempo"),
        ["chegada"], ["datacompleta"], "idtempo", "tempo_idtempo")
    facts = facts.select(
        *ORDER,
        convert_currency(fee_text_value("taxa"), s.usd_to_eur).cast("decimal(20,2)").alias("receitataxas"),
        count_text_value("numerocontentares").alias("numcontentores"),
        weight_text_value("peso").cast("decimal(20,2)").alias("teutotal"),
        F.lit(1).alias("contagemviagens"),
        F.coalesce(voyage_days("chegada", "partida"), F.lit(0)).alias("numdias"),
        "tempo_idtempo", "localizacaoorigem_idorigem",
        F.lit(type_id).cast("long").alias("tipoviagem_idtipoviagem"),
        F.lit(company_id).cast("long").alias("empresabarco_idempresabarco"),
        "condutor_idcondutor", "barco_idbarco")
    numbered = sequence_keys(facts, ORDER, "idviagens", start=highs["viagens"] + 1).select(*FACT_COLUMNS, *ORDER)
    added["viagens"] = numbered
    new_star = new_star.with_tables(viagens=star.viagens.unionByName(numbered, allowMissingColumns=True))
    return FeedFold(new_star, added, rejects, load_report(verdicts, minted))


def load_report(verdicts: DataFrame, minted: dict[str, DataFrame]) -> DataFrame:
    """The verdict of each file with the drivers, ships, origins and dates that appear in it first."""
    parts = [minted[name].select(F.col("_file").alias("ficheiro"), F.lit(label).alias("what"))
             for name, label in REPORT_COUNTS.items()]
    counts = reduce(lambda a, b: a.unionByName(b), parts).groupBy("ficheiro").pivot(
        "what", list(REPORT_COUNTS.values())).agg(F.count(F.lit(1)))
    return verdicts.join(counts, "ficheiro", "left").select(
        *verdicts.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in REPORT_COUNTS.values()])
