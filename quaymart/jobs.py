"""Ready-to-run jobs over a folder of source tables.

Each job takes a session and the folder holding the Parquet tables
(``viagem``, ``localizacao``, ``barco``, ``empresabarco``, ``condutor``,
``taxas``, ``contentores``, ``feed``, ``viagens_extra``) and returns a
DataFrame.  Jobs that publish a mart write it to a new folder under the
session's checkpoint folder.  "The mart" below is the ERP load followed by
the feed load, the star every cube and KPI query reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaymart.functions import cleanse as C
from quaymart.model import DEFAULTS, MART_SCHEMAS, Star
from quaymart.operators import checks as V
from quaymart.operators import cube as Q
from quaymart.operators.dimensions import new_members as unseen_members
from quaymart.operators.dimensions import update_members, upsert_dimension
from quaymart.operators.keys import high_water, sequence_keys
from quaymart.plans import build as B
from quaymart.plans import erp as E
from quaymart.plans import feed as FD
from quaymart.plans import kpis as K
from quaymart.plans.arrivals import expected_arrivals as ships_under_way
from quaymart.plans.drivers import link_drivers as drivers_as_persons
from quaymart.session import ensure_checkpoint_dir, run_concurrently, scratch_path, shared_root
from quaymart.sources.commits import NumberTaken
from quaymart.sources.erp import erp_scan as scan_summary
from quaymart.sources.erp import read_erp, read_table
from quaymart.sources.feed import feed_scan as scan_feed
from quaymart.sources.feed import parse_feed_text, read_feed
from quaymart.sources.mart import MartStore, conform, staging_counts, write_staging
from quaymart.streaming.revenue import read_revenue, start_revenue_by_country

# The extra fact rows carry every fact column but the id.
_EXTRA_SCHEMA = T.StructType(MART_SCHEMAS["viagens"].fields[1:])


# ---------------------------------------------------------------- inputs

def _erp(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    ensure_checkpoint_dir(spark)
    return read_erp(spark, root)


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, f"{root.rstrip('/')}/feed.parquet")


def _extra(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_EXTRA_SCHEMA).parquet(f"{root.rstrip('/')}/viagens_extra.parquet")


# Part of a stored mart's name; raise it when a load changes what it writes.
MART_FORMAT = 4


def source_fingerprint(spark: SparkSession, root: str) -> str:
    """A digest of the input files (path, size, modification time) under ``root``.

    The files are only listed (``binaryFile`` without its content column), and hashed in Spark.
    """
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in
             ("viagem", "localizacao", "barco", "empresabarco", "condutor", "taxas", "contentores", "feed")]
    one = F.xxhash64("path", "length", F.col("modificationTime").cast("string"))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    total = files.agg(F.sum(one.cast("decimal(38,0)")).alias("digest"), F.count(F.lit(1)).alias("files"))
    return f"{MART_FORMAT}-" + total.select(F.hex(F.xxhash64("digest", "files"))).first()[0].lower()


def _mart_root(spark: SparkSession, root: str) -> str:
    ensure_checkpoint_dir(spark)
    return f"{shared_root(spark)}/quaymart/marts/{source_fingerprint(spark, root)}"


def published_mart(spark: SparkSession, root: str) -> MartStore:
    """The store holding the checked mart of the tables under ``root``, built and published on first use.

    The store is keyed by a fingerprint of the input files, so a changed
    input gets a new mart while repeated queries over the same input read
    the published version instead of rebuilding it.
    """
    store = MartStore(spark, _mart_root(spark, root))
    if store.current() is None:
        try:
            B.build_mart(store, _erp(spark, root), _feed(spark, root))
        except NumberTaken:
            pass  # another query published the same mart first
    return store


def mart(spark: SparkSession, root: str) -> Star:
    """The mart of the ERP load plus the feed load, checked and in the declared types."""
    return published_mart(spark, root).read()


def mart_with_extra(spark: SparkSession, root: str) -> Star:
    """The mart with the extra fact rows appended, unchecked (the input of the integrity checks).

    When the mart itself fails its checks it is never published; the checks
    then run on the same star built in memory, so they can name the faults.
    """
    try:
        star = mart(spark, root)
    except V.CheckFailed:
        star = B.feed_star(_erp(spark, root), _feed(spark, root)).star
    return B.append_extra(star, _extra(spark, root))


# ------------------------------------------------------- sources and cleansing

def label_ports(spark: SparkSession, root: str) -> DataFrame:
    """Port label 'Porto - city - country' of every place; NULL when a part is missing."""
    return C.label_ports(read_table(spark, root, "localizacao"))


def calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Day, month, year, semester and ISO text of every distinct arrival date of any voyage."""
    dates = (read_table(spark, root, "viagem").select(F.col("datachegada").alias("datacompleta"))
             .where(F.col("datacompleta").isNotNull()).distinct())
    return C.calendar_attributes(dates).select("datacompleta", "dia", "mes", "ano", "semestre", "texto")


def erp_scan(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and columns selected per operational table."""
    return scan_summary(_erp(spark, root))


def feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line as text, blanks for absent fields, numbered in file and line order."""
    ensure_checkpoint_dir(spark)
    return scan_feed(_feed(spark, root))


def parse_feed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Arrival and departure dates of every feed line; NULL when the text is not a real d/M/yyyy date."""
    return C.parse_feed_dates(_feed(spark, root))


def parse_feed_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Fee of every feed line in USD and in EUR; 0 when the text is unreadable."""
    return C.parse_feed_amounts(_feed(spark, root), DEFAULTS.usd_to_eur)


def parse_feed_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Container count and weight of every feed line; 0 when bad, blank or absent."""
    return C.parse_feed_quantities(_feed(spark, root))


# ------------------------------------------------------------------ ERP

def _qualifying(spark: SparkSession, root: str) -> DataFrame:
    return E.completed_arrivals(read_table(spark, root, "viagem"), read_table(spark, root, "localizacao"))


def completed_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Completed voyages bound for the port: the voyages the ERP load turns into facts."""
    return _qualifying(spark, root)


def voyage_duration(spark: SparkSession, root: str) -> DataFrame:
    """Days from departure to arrival of each completed arrival, negatives kept."""
    return _qualifying(spark, root).select(
        "idviagem", C.voyage_days("datachegada", "datapartida").alias("numdias"))


def erp_null_date_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Completed arrivals with a known ship but a missing date; any row stops the ERP load."""
    return E.erp_null_date_blockers(_qualifying(spark, root), read_table(spark, root, "barco"))


def dim_ship(spark: SparkSession, root: str) -> DataFrame:
    """Ship dimension: every ship, size rounded to cents, a missing size as 0."""
    return E.dim_ship(read_table(spark, root, "barco"))


def dim_company(spark: SparkSession, root: str) -> DataFrame:
    """Company dimension: every company with country and email under the mart's names."""
    return E.dim_company(read_table(spark, root, "empresabarco"))


def dim_driver(spark: SparkSession, root: str) -> DataFrame:
    """Driver dimension: every driver, sex unknown."""
    return E.dim_driver(read_table(spark, root, "condutor"))


def dim_origin(spark: SparkSession, root: str) -> DataFrame:
    """Origin dimension: origins of any voyage bound for the port, whatever its status."""
    return E.dim_origin(read_table(spark, root, "viagem"), read_table(spark, root, "localizacao"))


def dim_voyage_type(spark: SparkSession, root: str) -> DataFrame:
    """Voyage-type dimension: distinct type texts, numbered by code point, NULL last."""
    ensure_checkpoint_dir(spark)
    return E.dim_voyage_type(read_table(spark, root, "viagem"))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension: distinct arrival dates of completed arrivals, numbered in date order."""
    ensure_checkpoint_dir(spark)
    return E.dim_date(_qualifying(spark, root))


def voyage_company(spark: SparkSession, root: str) -> DataFrame:
    """Completed arrivals with their ship's owner; voyages without a known ship drop out."""
    return E.voyage_company(_qualifying(spark, root), read_table(spark, root, "barco"))


def voyage_children(spark: SparkSession, root: str) -> DataFrame:
    """Fee and container rows of each completed arrival, summarised."""
    return E.voyage_children(_qualifying(spark, root), read_table(spark, root, "taxas"),
                             read_table(spark, root, "contentores"))


def voyage_measures(spark: SparkSession, root: str) -> DataFrame:
    """Correct per-voyage revenue in EUR, container count and weight, each child counted once."""
    return E.voyage_measures(_qualifying(spark, root), read_table(spark, root, "taxas"),
                             read_table(spark, root, "contentores"))


def voyage_measures_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Per-voyage measures of a plain double join of fees and containers (each multiplies the other)."""
    return E.voyage_measures(_qualifying(spark, root), read_table(spark, root, "taxas"),
                             read_table(spark, root, "contentores"), as_written=True)


def erp_facts(spark: SparkSession, root: str) -> DataFrame:
    """Staged ERP facts: member keys and correct measures per voyage with a known ship."""
    return B.extract_erp(_erp(spark, root), check_dates=False).facts


def erp_facts_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Staged ERP facts with the double-join measures, for reconciling figures computed that way."""
    return B.extract_erp(_erp(spark, root), as_written=True, check_dates=False).facts


def voyage_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    """Fact voyages whose double-join measures differ from the correct ones."""
    return E.fanout_report(_qualifying(spark, root), read_table(spark, root, "barco"),
                           read_table(spark, root, "taxas"), read_table(spark, root, "contentores"))


def lookup_key(spark: SparkSession, root: str) -> DataFrame:
    """Every voyage's arrival date and type swapped for member ids, -1 when absent."""
    ensure_checkpoint_dir(spark)
    viagem = read_table(spark, root, "viagem")
    return E.voyage_keys(viagem, E.dim_date(_qualifying(spark, root)), E.dim_voyage_type(viagem))


def new_members(spark: SparkSession, root: str) -> DataFrame:
    """Ship ids used by completed arrivals that no ship carries, with how many voyages use each."""
    used = (_qualifying(spark, root).where(F.col("barco_idbarco").isNotNull())
            .groupBy("barco_idbarco").agg(F.count(F.lit(1)).alias("voyages")))
    return unseen_members(used, read_table(spark, root, "barco"), "barco_idbarco", "idbarco")


def source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every fee and container row accounted for: loaded into the mart, or why not."""
    return E.source_reconciliation(_erp(spark, root))


def expected_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Ships under way to the port: when each should arrive, by past trips, and what it carries."""
    return ships_under_way(*[read_table(spark, root, name) for name in ("viagem", "localizacao", "contentores")])


def natural_key_index(spark: SparkSession, root: str) -> DataFrame:
    """One ship id per (name, type, capacity): the highest, with how many ships share the key."""
    from quaymart.operators.keys import natural_key_index as index
    return index(E.dim_ship(read_table(spark, root, "barco")),
                 ["nomebarco", "tipobarco", "capacidadeteu"], "idbarco")


def duplicate_natural_keys(spark: SparkSession, root: str) -> DataFrame:
    """Members sharing a natural key with another member, and the id lookups keep."""
    erp = _erp(spark, root)
    return B.shared_members({
        "barco": E.dim_ship(erp["barco"]), "condutor": E.dim_driver(erp["condutor"]),
        "empresabarco": E.dim_company(erp["empresabarco"]),
        "localizacaoorigem": E.dim_origin(erp["viagem"], erp["localizacao"])})


def key_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Highest id of each dimension of the ERP-built mart, 0 when empty."""
    return _erp_sizes(spark, root).where("name <> 'viagens'").select(F.col("name").alias("dimension"),
                                                                     F.col("high").alias("max_id"))


def stage_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven typed staging extracts (replacing earlier ones) and count them back."""
    x = B.extract_erp(_erp(spark, root), check_dates=False)
    return staging_counts(write_staging(spark, f"{_mart_root(spark, root)}/staging", x.staging()))


# ------------------------------------------------------------------ feed

def feed_destination_filter(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines bound for the port (case-sensitive city and country test)."""
    return FD.kept_lines(_feed(spark, root)).select("ficheiro", "linha", "cidade_destino", "pais_destino")


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Kept feed lines with a bad age or capacity; each rejects its whole file."""
    return FD.feed_rejects(_feed(spark, root))


def feed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file: lines, kept lines, rejects, acceptance, facts and bad arrival dates."""
    return FD.file_audit(_feed(spark, root))


def match_natural_key(spark: SparkSession, root: str) -> DataFrame:
    """The existing ship id of each kept feed line, matched on name, type and capacity."""
    from quaymart.operators.keys import match_natural_key as match
    kept = FD.kept_lines(_feed(spark, root))
    lines = kept.where((F.col("capacidadeteu") == "") | C.is_integer_text("capacidadeteu")).select(
        "ficheiro", "linha", "nomebarco", "tipobarco",
        F.when(F.col("capacidadeteu") == "", F.lit(0)).otherwise(C.integer_value("capacidadeteu"))
        .alias("capacidade"))
    index = natural_key_index(spark, root)
    return match(lines, index, ["nomebarco", "tipobarco", "capacidade"],
                 ["nomebarco", "tipobarco", "capacidadeteu"], "idbarco", "idbarco").select(
        "ficheiro", "linha", "idbarco")


def _erp_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Highest id and rows of each table of the ERP mart (name, high, rows), from the source tables.

    Ship, driver, company and origin members keep their source ids, so their
    highest id is a maximum; dates, types and facts are numbered from 1, so
    their highest id is their count.
    """
    erp = _erp(spark, root)
    qualifying = E.completed_arrivals(erp["viagem"], erp["localizacao"])
    rows = F.count(F.lit(1))
    parts = {
        "barco": erp["barco"].agg(F.max("idbarco"), rows),
        "condutor": erp["condutor"].agg(F.max("idcondutor"), rows),
        "empresabarco": erp["empresabarco"].agg(F.max("idempresabarco"), rows),
        "localizacaoorigem": E.dim_origin(erp["viagem"], erp["localizacao"]).agg(F.max("idorigem"), rows),
        "tempo": qualifying.where(F.col("datachegada").isNotNull()).select("datachegada").distinct().agg(rows, rows),
        "tipoviagem": erp["viagem"].select("tipoviagem").distinct().agg(rows, rows),
        "viagens": E.voyage_company(qualifying, erp["barco"]).agg(rows, rows),
    }
    out = None
    for name, df in parts.items():
        part = df.toDF("high", "rows").select(
            F.lit(name).alias("name"), F.greatest(F.coalesce("high", F.lit(0)), F.lit(0)).cast("long").alias("high"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def _erp_high(spark: SparkSession, root: str, name: str) -> int:
    return _erp_sizes(spark, root).where(F.col("name") == name).first()["high"]


def _feed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the feed lines that mint members: kept lines of accepted files."""
    ensure_checkpoint_dir(spark)
    return FD.with_line_keys(FD.accepted_lines(_feed(spark, root)))


def feed_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Drivers the feed load mints, in order of first appearance."""
    known = E.dim_driver(read_table(spark, root, "condutor"))
    return conform(FD.mint_drivers(_feed_keys(spark, root), known, high_water(known, "idcondutor")), "condutor")


def feed_ships(spark: SparkSession, root: str) -> DataFrame:
    """Ships the feed load mints, with size 0 and an unknown country."""
    known = E.dim_ship(read_table(spark, root, "barco"))
    return conform(FD.mint_ships(_feed_keys(spark, root), known, high_water(known, "idbarco")), "barco")


def feed_origins(spark: SparkSession, root: str) -> DataFrame:
    """Origin ports the feed load mints, matched on the port label."""
    known = dim_origin(spark, root)
    return conform(FD.mint_origins(_feed_keys(spark, root), known, high_water(known, "idorigem")),
                   "localizacaoorigem")


def feed_origins_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Origin ports minted again per file, never matching members that already exist."""
    high = high_water(dim_origin(spark, root), "idorigem")
    return FD.mint_origins_per_file(_feed_keys(spark, root), high).select("idorigem", "nomeporto", "pais", "ficheiro")


def feed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Arrival dates the feed load mints, in order of first appearance."""
    known = dim_date(spark, root)
    return conform(FD.mint_dates(_feed_keys(spark, root), known, high_water(known, "idtempo")), "tempo")


def feed_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts the feed load appended, one per accepted kept line with a valid arrival date."""
    return mart(spark, root).viagens.where(F.col("idviagens") > _erp_high(spark, root, "viagens"))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Per refused feed file and reason, the reject rows that the quarantine holds and the first of them."""
    store = _store(spark)
    B.quarantine_rejects(store, _feed(spark, root))  # the first step of a feed load, before it needs a mart
    return FD.quarantine_report(FD.read_quarantine(spark, f"{store.root}/quarantine"))


def default_members(spark: SparkSession, root: str) -> DataFrame:
    """Default company and voyage type the feed load added for its facts."""
    sizes = {r["name"]: r["high"] for r in _erp_sizes(spark, root).collect()}
    star = mart(spark, root)
    company = star.empresabarco.where(F.col("idempresabarco") > sizes["empresabarco"]).select(
        F.lit("empresabarco").alias("dimension"), F.col("idempresabarco").alias("member_id"),
        F.col("nomeempresabarco").alias("name"), F.col("paisempresa").alias("pais"),
        F.col("emailempresa").alias("email"))
    vtype = star.tipoviagem.where(F.col("idtipoviagem") > sizes["tipoviagem"]).select(
        F.lit("tipoviagem").alias("dimension"), F.col("idtipoviagem").alias("member_id"),
        F.col("descricaotipoviagem").alias("name"), F.lit(None).cast("string").alias("pais"),
        F.lit(None).cast("string").alias("email"))
    return company.unionByName(vtype)


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each ERP extract, of the ERP and feed facts, and the number of rejected feed files."""
    labels = {"barco": "barco", "localizacaoorigem": "localizacao", "empresabarco": "empresa",
              "condutor": "condutor", "tipoviagem": "tipo_viagem", "tempo": "tempo", "viagens": "fact_erp"}
    extracts = _erp_sizes(spark, root).replace(labels, subset=["name"]).select("name", "rows")
    rows = F.count(F.lit(1)).alias("rows")
    refused = FD.file_audit(_feed(spark, root)).where("NOT accepted")
    return (extracts.unionByName(feed_facts(spark, root).agg(rows).select(F.lit("fact_feed").alias("name"), "rows"))
            .unionByName(refused.agg(rows).select(F.lit("rejected_files").alias("name"), "rows")))


# --------------------------------------------------------- loads and marts

def _store(spark: SparkSession) -> MartStore:
    return MartStore(spark, scratch_path(spark, "mart"))


def load_erp(spark: SparkSession, root: str) -> DataFrame:
    """Full ERP reload into a new mart: six dimensions, facts numbered in voyage order."""
    store = _store(spark)
    return B.load_erp(store, _erp(spark, root)).viagens


def load_erp_append(spark: SparkSession, root: str) -> DataFrame:
    """ERP load onto an existing mart: dimensions upserted, facts appended again."""
    store = _store(spark)
    erp = _erp(spark, root)
    B.load_erp(store, erp)
    return B.load_erp(store, erp, full_reload=False).viagens


def load_feed(spark: SparkSession, root: str) -> DataFrame:
    """ERP load, then the feed files folded in as a second commit."""
    store = _store(spark)
    B.load_erp(store, _erp(spark, root))
    B.load_feed(store, _feed(spark, root))
    return store.read().viagens


def _delivery(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Headers and lines of the newer delivery's raw files."""
    return parse_feed_text(spark.read.schema("ficheiro string, linha long, texto string").parquet(
        f"{root.rstrip('/')}/feed_entrega.parquet"))


def load_feed_delivery(spark: SparkSession, root: str) -> DataFrame:
    """A new delivery of raw feed files loaded onto the mart: what became of each file, and what it added."""
    store = published_mart(spark, root).clone(scratch_path(spark, "mart"))
    headers, lines = _delivery(spark, root)
    return B.load_feed(store, lines, headers=headers).report.select(
        "ficheiro", "status", "missing", "lines", "facts", "new_drivers", "new_ships", "new_origins", "new_dates")


def load_two_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every fact, with its members, after two loads that each bring half of a delivery's files at the same time."""
    store = published_mart(spark, root).clone(scratch_path(spark, "mart"))
    headers, lines = _delivery(spark, root)
    place = sequence_keys(headers.select("ficheiro"), ["ficheiro"], "place").where("place % 2 = 1").select("ficheiro")
    halves = [[df.join(place, "ficheiro", how) for df in (headers, lines)] for how in ("left_semi", "left_anti")]
    base = store.current()
    run_concurrently(*[lambda half=half: B.load_feed(store, half[1], headers=half[0], base=base) for half in halves])
    return _facts_with_members(store.read())


def process_cube(spark: SparkSession, root: str) -> DataFrame:
    """The cube's stored totals after three loads, each of which adds what its own facts contribute."""
    store = _store(spark)
    B.load_erp(store, _erp(spark, root))
    B.load_feed(store, _feed(spark, root))
    headers, lines = _delivery(spark, root)
    B.load_feed(store, lines, headers=headers)
    return store.totals()


def clean_mart_versions(spark: SparkSession, root: str) -> DataFrame:
    """What can still be read of each version after a clean-up that keeps the last two.

    Three loads publish, and a fourth leaves its rows behind when its checks stop it.
    """
    store = _store(spark)
    _three_loads(spark, root, store)
    try:
        store.publish(append={"viagens": store.read().viagens}, note="the same ids again")
    except V.CheckFailed:
        store.clean(keep=2, grace_seconds=0)
    return store.stored_versions()


def append_extra_facts(spark: SparkSession, root: str) -> DataFrame:
    """The third source's facts appended to the mart, each flagged when a key is an orphan."""
    return B.load_extra(published_mart(spark, root).clone(scratch_path(spark, "mart")), _extra(spark, root))


def merge_duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """The mart's facts after members that share a natural key were merged into one."""
    return B.merge_duplicate_members(published_mart(spark, root).clone(scratch_path(spark, "mart"))).viagens


def mart_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions that an ERP load, a feed load and the extra facts publish, one after the other."""
    store = _store(spark)
    _three_loads(spark, root, store)
    return store.history()


def _three_loads(spark: SparkSession, root: str, store: MartStore) -> None:
    B.load_erp(store, _erp(spark, root))
    B.load_feed(store, _feed(spark, root))
    B.load_extra(store, _extra(spark, root))


def stream_kpi_revenue_by_origin_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per origin country from a stream that follows an ERP load and, after a restart, a feed load."""
    store, output, checkpoint = _store(spark), scratch_path(spark, "revenue"), scratch_path(spark, "stream")
    B.load_erp(store, _erp(spark, root))
    start_revenue_by_country(store, output, checkpoint).awaitTermination()
    B.load_feed(store, _feed(spark, root))
    start_revenue_by_country(store, output, checkpoint).awaitTermination()
    return read_revenue(spark, output)


def build_mart(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the mart from the ERP tables, the feed and the extra facts.

    The part that cube queries read is published for them first; the extra facts join a clone of it.
    """
    store = MartStore(spark, _mart_root(spark, root))
    B.build_mart(store, _erp(spark, root), _feed(spark, root))
    whole = store.clone(scratch_path(spark, "mart"))
    B.load_extra(whole, _extra(spark, root))
    return whole.read().viagens


def build_mart_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild with the double-join measures and per-file origin ports."""
    store = _store(spark)
    return B.build_mart(store, _erp(spark, root), _feed(spark, root), as_written=True).viagens


def publish_mart(spark: SparkSession, root: str) -> DataFrame:
    """Publish the built mart as a new checked version; rows and columns per table read back."""
    store = _store(spark)
    B.build_mart(store, _erp(spark, root), _feed(spark, root))
    return store.shape()


def mart_scan(spark: SparkSession, root: str) -> DataFrame:
    """Rows and highest key of each table of the current published mart of ``root``."""
    return published_mart(spark, root).scan()


def update_members_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged ERP drivers written over the mart's drivers by id, NULLs included; feed drivers kept."""
    star = mart(spark, root)
    staged = E.dim_driver(read_table(spark, root, "condutor"))
    return update_members(star.condutor, staged, "idcondutor",
                          ["nomecondutor", "idadecondutor", "tipocertificado"])


def upsert_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 upsert of the staged ERP ships into the mart's ships."""
    star = mart(spark, root)
    return upsert_dimension(star.barco, E.dim_ship(read_table(spark, root, "barco")), "idbarco")


# --------------------------------------------------------------- checks

def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary keys found more than once in the mart with the extra facts."""
    return V.check_unique_keys(mart_with_extra(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys that match no member, per key column and value."""
    return V.check_foreign_keys(mart_with_extra(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every primary key and fact key."""
    return V.check_not_null(mart_with_extra(spark, root))


def check_column_limits(spark: SparkSession, root: str) -> DataFrame:
    """Values too long or too large for their declared columns."""
    return V.check_column_limits(mart_with_extra(spark, root))


def mart_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per integrity check, with whether it passed."""
    return V.integrity_report(mart_with_extra(spark, root))


# ------------------------------------------------------------ cube, KPIs

STAR_JOIN_ATTRIBUTES = ["datacompleta", "ano", "semestre", "mes", "dia", "nomeporto", "pais",
                        "descricaotipoviagem", "nomeempresabarco", "nomecondutor", "sexo", "nomebarco"]


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Every fact with the attributes of its six members."""
    return _facts_with_members(mart(spark, root))


def _facts_with_members(star: Star) -> DataFrame:
    return Q.star_join(star, STAR_JOIN_ATTRIBUTES).select(
        "idviagens", "receitataxas", "numcontentores", "teutotal", "contagemviagens", "numdias",
        *STAR_JOIN_ATTRIBUTES)


def cube_totals(spark: SparkSession, root: str) -> DataFrame:
    """The six measures over all facts."""
    return Q.cube_totals(mart(spark, root))


def cube_by(spark: SparkSession, root: str) -> DataFrame:
    """The six measures by arrival year, month and origin country."""
    return Q.cube_by(mart(spark, root), ["ano", "mes", "pais"])


def cube_slice(spark: SparkSession, root: str) -> DataFrame:
    """2019 arrivals of the types 'Comercial' and the feed's type, by type and origin port."""
    star = mart(spark, root)
    sliced = Q.cube_slice(star, {"ano": [2019], "descricaotipoviagem": ["Comercial", DEFAULTS.default_voyage_type]},
                          ["descricaotipoviagem", "idorigem", "nomeporto"])
    return sliced.select("descricaotipoviagem", "idorigem", "nomeporto", *Q.MEASURE_NAMES)


def cube_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Roll-up over year, semester and month with every 'All' level and the grand total."""
    return Q.cube_subtotals(mart(spark, root), ["ano", "semestre", "mes"])


def cube_members(spark: SparkSession, root: str) -> DataFrame:
    """Origin countries in order with their fact counts, countries without facts included."""
    return Q.cube_members(mart(spark, root), "pais")


def kpi_revenue_by_origin_country(spark: SparkSession, root: str) -> DataFrame:
    """Fee revenue in EUR and voyages per origin country."""
    return K.revenue_by_origin_country(mart(spark, root))


def kpi_trip_duration(spark: SparkSession, root: str) -> DataFrame:
    """Voyages and total, mean, shortest and longest days by origin port and arrival year."""
    return K.trip_duration(mart(spark, root))


def kpi_fleet_resources(spark: SparkSession, root: str) -> DataFrame:
    """Voyages, days, containers and weight per company, per ship and per driver."""
    return K.fleet_resources(mart(spark, root))


def kpi_finance_by_voyage_type(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, voyages and revenue per voyage of every voyage type."""
    return K.finance_by_voyage_type(mart(spark, root))


def approx_distinct_ships_by_origin_country(spark: SparkSession, root: str) -> DataFrame:
    """Voyages and an estimate of distinct ships per origin country."""
    return K.approx_distinct_ships_by_origin_country(mart(spark, root))


def approx_trip_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Voyages and approximate median and 90th percentile of trip days per origin country."""
    return K.approx_trip_duration_quantiles(mart(spark, root))


def double_counted_voyages(spark: SparkSession, root: str) -> DataFrame:
    """Voyages that the mart holds more than once, and the revenue they overstate."""
    return K.double_counted_voyages(mart(spark, root), _erp_high(spark, root, "viagens"))


def kpi_fleet_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Share of each year that each ship spent at sea."""
    return K.fleet_utilisation(mart(spark, root))


def link_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Which members of the driver dimension are the same person, and how many voyages each person has."""
    return drivers_as_persons(mart(spark, root))
