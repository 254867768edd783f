"""Schemas and the description of the voyage star.

Every table is flat.  Source tables are read with the schemas declared here,
never inferred.  The mart holds six dimensions with integer ids and one fact
table whose six foreign keys point at them.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# ---------------------------------------------------------------- sources

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "localizacao": T.StructType([
        T.StructField("idlocalizacao", T.LongType()),
        T.StructField("cidade", T.StringType()),
        T.StructField("pais", T.StringType()),
    ]),
    "empresabarco": T.StructType([
        T.StructField("idempresabarco", T.LongType()),
        T.StructField("nomeempresabarco", T.StringType()),
        T.StructField("paisempresabarco", T.StringType()),
        T.StructField("emailempresabarco", T.StringType()),
    ]),
    "barco": T.StructType([
        T.StructField("idbarco", T.LongType()),
        T.StructField("nomebarco", T.StringType()),
        T.StructField("tamanhobarco", T.DecimalType(10, 3)),
        T.StructField("paisbarco", T.StringType()),
        T.StructField("tipobarco", T.StringType()),
        T.StructField("capacidadeteu", T.IntegerType()),
        T.StructField("empresabarco_idempresabarco", T.LongType()),
    ]),
    "condutor": T.StructType([
        T.StructField("idcondutor", T.LongType()),
        T.StructField("nomecondutor", T.StringType()),
        T.StructField("idadecondutor", T.IntegerType()),
        T.StructField("certificacao", T.StringType()),
    ]),
    "viagem": T.StructType([
        T.StructField("idviagem", T.LongType()),
        T.StructField("datapartida", T.DateType()),
        T.StructField("datachegada", T.DateType()),
        T.StructField("tipoviagem", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("barco_idbarco", T.LongType()),
        T.StructField("condutor_idcondutor", T.LongType()),
        T.StructField("localizacao_idlocalizacao", T.LongType()),
        T.StructField("localizacao_idlocalizacao1", T.LongType()),
    ]),
    "taxas": T.StructType([
        T.StructField("viagem_idviagem", T.LongType()),
        T.StructField("valor", T.DecimalType(12, 2)),
    ]),
    "contentores": T.StructType([
        T.StructField("idcontentor", T.LongType()),
        T.StructField("viagem_idviagem", T.LongType()),
        T.StructField("pesocontentor", T.DecimalType(12, 2)),
    ]),
}

# Id column of each operational table; used to split JDBC reads into ranges.
SOURCE_KEYS: dict[str, str | None] = {
    "localizacao": "idlocalizacao",
    "empresabarco": "idempresabarco",
    "barco": "idbarco",
    "condutor": "idcondutor",
    "viagem": "idviagem",
    "taxas": "viagem_idviagem",
    "contentores": "idcontentor",
}

FEED_TEXT_COLUMNS: list[str] = [
    "nomecondutor", "idadecondutor", "sexo", "certificacao",
    "nomebarco", "tipobarco", "capacidadeteu",
    "cidade_origem", "pais_origem", "cidade_destino", "pais_destino",
    "datapartida", "datachegada", "taxa", "numerocontentares", "peso",
]

# Columns a feed file may leave out; every other column is required.
FEED_OPTIONAL_COLUMNS: tuple[str, ...] = ("datapartida", "datachegada", "taxa", "numerocontentares", "peso")

FEED_SCHEMA = T.StructType(
    [T.StructField("ficheiro", T.StringType()), T.StructField("linha", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS]
)

# ------------------------------------------------------------------- mart

MART_SCHEMAS: dict[str, T.StructType] = {
    "tempo": T.StructType([
        T.StructField("idtempo", T.LongType()),
        T.StructField("datacompleta", T.DateType()),
        T.StructField("semestre", T.IntegerType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("dia", T.IntegerType()),
    ]),
    "localizacaoorigem": T.StructType([
        T.StructField("idorigem", T.LongType()),
        T.StructField("nomeporto", T.StringType()),
        T.StructField("pais", T.StringType()),
    ]),
    "barco": T.StructType([
        T.StructField("idbarco", T.LongType()),
        T.StructField("nomebarco", T.StringType()),
        T.StructField("tamanhobarco", T.DecimalType(10, 2)),
        T.StructField("paisbarco", T.StringType()),
        T.StructField("tipobarco", T.StringType()),
        T.StructField("capacidadeteu", T.IntegerType()),
    ]),
    "condutor": T.StructType([
        T.StructField("idcondutor", T.LongType()),
        T.StructField("nomecondutor", T.StringType()),
        T.StructField("idadecondutor", T.IntegerType()),
        T.StructField("sexo", T.StringType()),
        T.StructField("tipocertificado", T.StringType()),
    ]),
    "empresabarco": T.StructType([
        T.StructField("idempresabarco", T.LongType()),
        T.StructField("nomeempresabarco", T.StringType()),
        T.StructField("paisempresa", T.StringType()),
        T.StructField("emailempresa", T.StringType()),
    ]),
    "tipoviagem": T.StructType([
        T.StructField("idtipoviagem", T.LongType()),
        T.StructField("descricaotipoviagem", T.StringType()),
    ]),
    "viagens": T.StructType([
        T.StructField("idviagens", T.LongType()),
        T.StructField("receitataxas", T.DecimalType(10, 2)),
        T.StructField("numcontentores", T.IntegerType()),
        T.StructField("teutotal", T.DecimalType(10, 2)),
        T.StructField("contagemviagens", T.IntegerType()),
        T.StructField("numdias", T.IntegerType()),
        T.StructField("tempo_idtempo", T.LongType()),
        T.StructField("localizacaoorigem_idorigem", T.LongType()),
        T.StructField("tipoviagem_idtipoviagem", T.LongType()),
        T.StructField("empresabarco_idempresabarco", T.LongType()),
        T.StructField("condutor_idcondutor", T.LongType()),
        T.StructField("barco_idbarco", T.LongType()),
    ]),
}

DIMENSIONS: tuple[str, ...] = (
    "tempo", "localizacaoorigem", "barco", "condutor", "empresabarco", "tipoviagem",
)
MART_TABLES: tuple[str, ...] = DIMENSIONS + ("viagens",)

PRIMARY_KEYS: dict[str, str] = {
    "tempo": "idtempo",
    "localizacaoorigem": "idorigem",
    "barco": "idbarco",
    "condutor": "idcondutor",
    "empresabarco": "idempresabarco",
    "tipoviagem": "idtipoviagem",
    "viagens": "idviagens",
}

# Fact foreign key column -> dimension it points at, in the fact's column order.
FOREIGN_KEYS: dict[str, str] = {
    "tempo_idtempo": "tempo",
    "localizacaoorigem_idorigem": "localizacaoorigem",
    "tipoviagem_idtipoviagem": "tipoviagem",
    "empresabarco_idempresabarco": "empresabarco",
    "condutor_idcondutor": "condutor",
    "barco_idbarco": "barco",
}

FACT_MEASURES: tuple[str, ...] = (
    "receitataxas", "numcontentores", "teutotal", "contagemviagens", "numdias",
)
FACT_COLUMNS: list[str] = [f.name for f in MART_SCHEMAS["viagens"].fields]

# The stored facts lie in a folder for each arrival year.
ARRIVAL_YEAR = "arrival_year"

# Where a fact came from: an operational voyage, or a line of a feed file. Kept beside the facts, not in them.
FACT_SOURCES = T.StructType([
    T.StructField("idviagem", T.LongType()),
    T.StructField("ficheiro", T.StringType()),
    T.StructField("linha", T.LongType()),
])

# Columns of the totals that every version keeps of its facts, the smallest totals first.
TOTALS: dict[str, list[str]] = {
    "months": ["ano", "mes"],
    "members": ["ano", "mes", "localizacaoorigem_idorigem", "tipoviagem_idtipoviagem"],
}

# Declared widths of the mart's character columns, in Unicode characters.
CHAR_LIMITS: dict[tuple[str, str], int] = {
    ("localizacaoorigem", "nomeporto"): 60,
    ("localizacaoorigem", "pais"): 16,
    ("barco", "nomebarco"): 20,
    ("barco", "paisbarco"): 16,
    ("barco", "tipobarco"): 19,
    ("condutor", "nomecondutor"): 27,
    ("condutor", "sexo"): 3,
    ("condutor", "tipocertificado"): 18,
    ("empresabarco", "nomeempresabarco"): 20,
    ("empresabarco", "paisempresa"): 18,
    ("empresabarco", "emailempresa"): 33,
    ("tipoviagem", "descricaotipoviagem"): 13,
}

# DECIMAL(10,2) columns: absolute values must stay below this bound.
DECIMAL_LIMITS: dict[tuple[str, str], int] = {
    ("barco", "tamanhobarco"): 100_000_000,
    ("viagens", "receitataxas"): 100_000_000,
    ("viagens", "teutotal"): 100_000_000,
}

# Natural keys the feed load matches members on.
NATURAL_KEYS: dict[str, list[str]] = {
    "barco": ["nomebarco", "tipobarco", "capacidadeteu"],
    "condutor": ["nomecondutor", "idadecondutor", "sexo", "tipocertificado"],
    "empresabarco": ["nomeempresabarco", "paisempresa", "emailempresa"],
    "localizacaoorigem": ["nomeporto", "pais"],
    "tipoviagem": ["descricaotipoviagem"],
    "tempo": ["datacompleta"],
}

# ---------------------------------------------------------------- staging

STAGING_SCHEMAS: dict[str, T.StructType] = {
    "stg_barco": T.StructType([
        T.StructField("id_barco_bk", T.LongType()),
        T.StructField("nome_barco", T.StringType()),
        T.StructField("tamanho", T.DecimalType(10, 2)),
        T.StructField("pais", T.StringType()),
        T.StructField("tipo_barco", T.StringType()),
        T.StructField("capacidade_teu", T.IntegerType()),
    ]),
    "stg_localizacao": T.StructType([
        T.StructField("id_localizacao_bk", T.LongType()),
        T.StructField("nome_porto", T.StringType()),
        T.StructField("pais", T.StringType()),
    ]),
    "stg_empresa": T.StructType([
        T.StructField("id_empresa_bk", T.LongType()),
        T.StructField("nome_empresa", T.StringType()),
        T.StructField("pais_empresa", T.StringType()),
        T.StructField("email_empresa", T.StringType()),
    ]),
    "stg_condutor": T.StructType([
        T.StructField("id_condutor_bk", T.LongType()),
        T.StructField("nome_condutor", T.StringType()),
        T.StructField("idade", T.IntegerType()),
        T.StructField("certificacao", T.StringType()),
    ]),
    "stg_tipo_viagem": T.StructType([
        T.StructField("id_tipo_seq", T.LongType()),
        T.StructField("descricao", T.StringType()),
    ]),
    "stg_tempo": T.StructType([
        T.StructField("id_tempo_seq", T.LongType()),
        T.StructField("data_completa", T.DateType()),
        T.StructField("dia", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("semestre", T.IntegerType()),
    ]),
    "stg_fact_viagens": T.StructType([
        T.StructField("fk_barco", T.LongType()),
        T.StructField("fk_origem", T.LongType()),
        T.StructField("fk_condutor", T.LongType()),
        T.StructField("fk_empresa", T.LongType()),
        T.StructField("fk_tempo", T.LongType()),
        T.StructField("fk_tipo", T.LongType()),
        T.StructField("dd_id_viagem", T.LongType()),
        T.StructField("receita_eur", T.DecimalType(12, 2)),
        T.StructField("num_cont", T.IntegerType()),
        T.StructField("peso_total", T.DecimalType(12, 2)),
        T.StructField("dias_viagem", T.IntegerType()),
        T.StructField("contagem", T.IntegerType()),
    ]),
}


# ------------------------------------------------------------- parameters

@dataclass(frozen=True)
class PortSettings:
    """Business constants of one mart; the defaults describe the figfoz port."""

    erp_city: str = "figfoz"            # ERP destination city, matched as a substring, any case
    erp_country: str = "Portugal"       # ERP destination country, any case
    completed_status: str = "concluida"  # ERP status of a finished voyage, any case or accent
    under_way_status: str = "em curso"
    feed_city: str = "Figueira"         # feed destination city, case-sensitive substring
    feed_country: str = "Portugal"      # feed destination country, exact
    usd_to_eur: str = "0.86"            # exchange rate applied to fee sums
    erp_driver_sex: str = "U"           # the ERP has no sex column
    default_company: tuple[str, str, str] = ("Empresa Desconhecida", "N/A", "N/A")
    default_voyage_type: str = "Viagem CSV"
    unknown_ship_country: str = "Desconhecido"


DEFAULTS = PortSettings()


@dataclass
class Star:
    """The six dimensions and the fact table of one mart, as DataFrames."""

    tempo: DataFrame
    localizacaoorigem: DataFrame
    barco: DataFrame
    condutor: DataFrame
    empresabarco: DataFrame
    tipoviagem: DataFrame
    viagens: DataFrame
    # Of a published mart: the facts with their arrival year, which they are stored by, and totals of them.
    facts_by_year: DataFrame | None = None
    totals: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in MART_TABLES}

    def with_tables(self, **tables: DataFrame) -> "Star":
        return replace(self, **tables, facts_by_year=None, totals={})
