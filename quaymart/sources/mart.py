"""Versioned mart storage on Parquet: write a new version, check it, then switch readers.

Parquet has no transactions, so a load never rewrites the tables readers
use.  It writes its tables into a new version folder and checks them there.
Only when every check passes does it add a commit record naming the folders of
each table.  Readers take the newest record, so they see the previous mart or
the new one, never a mixture, and a run that fails leaves no record behind.
Appends (feed files, extra facts) reuse the folders of the previous version and
add one folder per table they grow, so a commit costs the size of its new rows.
Facts are stored by arrival year, and every version keeps totals of its facts,
which an append extends by what its new facts add up to.  A correction rewrites
only the years of the facts it changes.  Facts that carry the columns of
``FACT_SOURCES`` have them kept in a table of their own, so that a later load can
find the facts of a voyage or of a file again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaymart.model import (
    ARRIVAL_YEAR, DECIMAL_LIMITS, FACT_SOURCES, MART_SCHEMAS, MART_TABLES, PRIMARY_KEYS, STAGING_SCHEMAS, TOTALS,
    Star,
)
from quaymart.operators import checks
from quaymart.operators.cube import fact_totals, measure_columns
from quaymart.session import run_concurrently
from quaymart.sources.commits import CommitLog
from quaymart.sources.folders import list_folders, matching_paths, new_folder, remove

_COUNTS = T.MapType(T.StringType(), T.LongType())
_TEXTS = T.ArrayType(T.StringType())
_RECORD = (T.StructType().add("number", "long").add("published_at", "long").add("note", "string")
           .add("tables", T.MapType(T.StringType(), _TEXTS)).add("high", _COUNTS).add("rows", _COUNTS)
           .add("files", _TEXTS).add("own_files", "string").add("report", "string")
           .add("orphans", T.ArrayType(T.ArrayType(T.LongType())))
           .add("totals", T.MapType(T.StringType(), _TEXTS)).add("sources", _TEXTS))
_KEPT = T.StructType().add("number", "long").add("first_kept", "long")

_TOO_WIDE = "value too large for its declared column"


def conform(df: DataFrame, name: str, *keep: str) -> DataFrame:
    """Select a mart table's declared columns with their declared types, after the columns in ``keep``.

    A decimal too large for its column stops the write with an error naming
    the column; it is never truncated or turned into NULL.
    """
    cols = []
    for f in MART_SCHEMAS[name].fields:
        c = F.col(f.name)
        bound = DECIMAL_LIMITS.get((name, f.name))
        if bound is not None:
            c = F.when(F.abs(c) >= F.lit(bound),
                       F.raise_error(F.lit(f"{_TOO_WIDE}: {name}.{f.name}"))).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*keep, *cols)


def in_years(column: str, years: Sequence[int | None]) -> Column:
    """Whether a year is one of ``years``, of which None is the missing year."""
    return reduce(lambda a, b: a | b, [F.col(column).eqNullSafe(F.lit(year)) for year in years])


def read_facts(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Stored facts with the arrival year that they are stored by (NULL for a date without member)."""
    schema = T.StructType([*MART_SCHEMAS["viagens"].fields, T.StructField(ARRIVAL_YEAR, T.IntegerType())])
    by_base: dict[str, list[str]] = {}
    for folder in folders:
        by_base.setdefault(folder.rsplit("/load=", 1)[0], []).append(folder)
    return reduce(lambda a, b: a.unionByName(b), [
        spark.read.schema(schema).option("basePath", base).parquet(*paths).select(schema.names)
        for base, paths in by_base.items()])


@dataclass
class Version:
    """One published version of a mart."""

    number: int
    published_at: int                # microseconds since 1970
    note: str
    tables: dict[str, list[str]]     # folders of each table
    high: dict[str, int]             # highest primary key of each table
    rows: dict[str, int]             # row count of each table
    files: list[str] = field(default_factory=list)  # folders naming the feed files in the facts
    own_files: str | None = None     # the one of them that this version added
    report: str | None = None        # folder of the load's own report
    orphans: list[list[int]] = field(default_factory=list)  # fact id ranges that may hold orphans
    totals: dict[str, list[str]] = field(default_factory=dict)  # folders of each totals table
    sources: list[str] | None = None  # folders saying where facts came from


class MartStore:
    """A mart kept as versions under ``root`` (any path Spark can write)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/commits", _RECORD)

    # ------------------------------------------------------------ reading

    def current(self) -> Version | None:
        """The published version, or None before the first publish."""
        row = self.log.latest()
        return None if row is None else Version(**row.asDict())

    def _published(self) -> Version:
        version = self.current()
        if version is None:
            raise LookupError(f"no published mart under {self.root}")
        return version

    def read(self, version: Version | None = None) -> Star:
        """The seven tables of a version (default: the current one), with the declared schemas."""
        version = version or self._published()
        facts = read_facts(self.spark, version.tables["viagens"])
        return Star(**{name: self._rows(name, version.tables[name]) for name in MART_TABLES}, facts_by_year=facts,
                    totals={name: self.spark.read.parquet(*folders) for name, folders in version.totals.items()})

    def _rows(self, name: str, folders: list[str]) -> DataFrame:
        if name == "viagens":
            return read_facts(self.spark, folders).drop(ARRIVAL_YEAR)
        return self.spark.read.schema(MART_SCHEMAS[name]).parquet(*folders)

    def totals(self) -> DataFrame:
        """The stored totals of the current version: the six measures per month, origin and voyage type."""
        rows = self.read().totals["members"]
        return rows.groupBy("ano", "mes", F.col("localizacaoorigem_idorigem").alias("idorigem"),
                            F.col("tipoviagem_idtipoviagem").alias("idtipoviagem")).agg(*measure_columns(of_totals=True))

    def committed_files(self) -> DataFrame:
        """Names of the feed files whose lines are in the current facts."""
        version = self.current()
        if version is None or not version.files:
            return self.spark.createDataFrame([], "ficheiro string")
        return self.spark.read.parquet(*version.files).select("ficheiro").distinct()

    def sources(self, version: Version | None = None) -> DataFrame:
        """Where the facts of a version came from: ``idviagens`` with the columns of ``FACT_SOURCES``."""
        schema = T.StructType([T.StructField("idviagens", T.LongType()), *FACT_SOURCES.fields])
        folders = (version or self._published()).sources
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def report(self) -> DataFrame | None:
        """What the load of the current version reported."""
        version = self._published()
        return None if version.report is None else self.spark.read.parquet(version.report)

    def accepted_orphans(self) -> DataFrame:
        """Facts of the current version that were let in although a key matches no member."""
        version = self._published()
        star = self.read(version)
        allowed = star.viagens.where(checks.in_ranges("idviagens", version.orphans))
        return checks.orphan_flag(allowed, star).where("orphan").drop("orphan")

    # ------------------------------------------------------------ writing

    def publish(self, replace: dict[str, DataFrame] | None = None, append: dict[str, DataFrame] | None = None,
                files: DataFrame | None = None, report: DataFrame | None = None,
                orphans_above: int | None = None, same_facts: bool = False, note: str = "",
                base: Version | None = None, rewritten_years: Sequence[int | None] = ()) -> Version:
        """Write a new version, check it and make it current.

        ``replace`` tables are written whole; ``append`` tables are written as
        a new folder added to the previous version's folders; tables in
        neither keep the previous version's folders.  ``files`` (ficheiro) names
        the feed files that the new facts come from, and ``report`` is kept with
        the version.  Facts with an id above ``orphans_above`` may be orphans;
        later checks remember that.  ``same_facts`` says that replaced facts are
        the earlier ones rewritten, so what is known of them stays.  ``base`` is
        the version that the rows were made for; if another one has been
        published since, :class:`quaymart.sources.commits.NumberTaken` is raised.
        The appended facts stand in for all earlier ones of the ``rewritten_years``
        (None: facts without a date).
        Raises :class:`quaymart.operators.checks.CheckFailed` and leaves the current
        version in place when a check fails.
        """
        replace, append = replace or {}, append or {}
        writes = {**replace, **append}
        base = base or self.current()
        number = base.number + 1 if base else 1
        label = f"v{number:010d}-{uuid.uuid4().hex[:8]}"
        tables = {name: list(base.tables[name]) if base and name not in replace else [] for name in MART_TABLES}
        outdated: list[str] = []
        if rewritten_years:
            tables["viagens"], outdated = self._split_by_year(tables["viagens"], rewritten_years)
        for name in MART_TABLES:
            if name in writes:
                folder = f"facts/load={label}" if name == "viagens" else f"versions/{label}/{name}"
                tables[name].append(new_folder(f"{self.root}/{folder}"))
            elif not tables[name]:
                raise ValueError(f"first version needs table {name}")

        def write(name: str) -> dict[str, int]:
            rows, path, seen = conform(writes[name], name), tables[name][-1], Observation(name)
            if name != "viagens":
                rows.observe(seen, *checks.row_metrics(name)).write.parquet(path)
            else:
                dates = [writes["tempo"]] if "tempo" in writes else []
                if base and "tempo" not in replace:
                    dates.append(self._rows("tempo", base.tables["tempo"]))
                years = reduce(lambda a, b: a.unionByName(b), [d.select(
                    F.col("idtempo").cast("long").alias("tempo_idtempo"), F.col("ano").cast("int").alias(ARRIVAL_YEAR))
                    for d in dates]).dropDuplicates(["tempo_idtempo"])
                # Rows of a year come together in files of a good size; a large year is spread over several tasks.
                (rows.join(years, "tempo_idtempo", "left").select(*rows.columns, ARRIVAL_YEAR).hint("rebalance", ARRIVAL_YEAR)
                 .observe(seen, *checks.row_metrics(name)).write.partitionBy(ARRIVAL_YEAR).parquet(path))
            return seen.get

        steps = [lambda name=name: write(name) for name in writes]
        own_files = report_folder = source_folder = None
        known_sources = [c for c in FACT_SOURCES.names if "viagens" in writes and c in writes["viagens"].columns]
        if known_sources:
            source_folder = new_folder(f"{self.root}/sources/{label}")
            traced = writes["viagens"].select("idviagens", *[
                (F.col(f.name) if f.name in known_sources else F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT_SOURCES])
            steps.append(lambda: traced.where(F.coalesce("idviagem", "linha").isNotNull()).write.parquet(source_folder))
        if files is not None:
            own_files = new_folder(f"{self.root}/feed_files/{label}")
            named = files.select(F.lit(number).cast("long").alias("number"), "ficheiro")
            steps.append(lambda: named.write.parquet(own_files))
        if report is not None:
            report_folder = new_folder(f"{self.root}/reports/{label}")
            steps.append(lambda: report.write.parquet(report_folder))
        try:
            # The tables are written side by side; none depends on another.
            seen = dict(zip(writes, run_concurrently(*steps), strict=False))
        except Exception as err:
            if _TOO_WIDE in str(err):
                checks.stop_on([("column_limits", checks.column_limit_rows(writes))])
            raise
        high = {name: max(seen[name]["high"] or 0, 0) if name in seen else 0 for name in MART_TABLES}
        rows = {name: seen[name]["rows"] if name in seen else 0 for name in MART_TABLES}
        for name in MART_TABLES:
            if base and name not in replace:
                high[name] = max(high[name], base.high[name])
                rows[name] += base.rows[name]
        if outdated:
            rows["viagens"] -= read_facts(self.spark, outdated).count()
        # Newly loaded facts do not hold the files that were folded into the replaced ones.
        known = base if base and ("viagens" not in replace or same_facts) else None
        orphans = list(known.orphans) if known else []
        if orphans_above is not None:
            orphans.append([orphans_above + 1, high["viagens"]])
        version = Version(
            number, max(time.time_ns() // 1000, base.published_at if base else 0), note, tables, high, rows,
            (known.files if known else []) + ([own_files] if own_files else []), own_files, report_folder, orphans,
            {name: list(base.totals[name]) if base and "viagens" not in replace and not outdated else [] for name in TOTALS},
            ((known.sources or []) if known else []) + ([source_folder] if source_folder else []))
        star = self.read(Version(**(asdict(version) | {"totals": {}})))
        added = {name: self._rows(name, tables[name][-1:]) for name in writes}
        suspects = {name: added[name] for name in writes if seen[name]["null_keys"] or seen[name]["too_wide"]}

        def check() -> None:
            if base and not replace and not outdated:
                # Only rows were added: checking the added rows is enough, so a
                # commit costs the size of its delta, not the size of the mart.
                checks.enforce_appended(star, added, base.high, orphans_above is None, suspects)
            else:
                checks.enforce(star, orphans, suspects)

        def add_totals() -> None:
            folders = {name: new_folder(f"{self.root}/totals/{name}/{label}") for name in TOTALS}
            totals = fact_totals(added["viagens"], star.tempo)
            if outdated:
                totals = totals.unionByName(self.read(base).totals["members"].where(~in_years("ano", rewritten_years)))
            totals.write.parquet(folders["members"])
            self.spark.read.parquet(folders["members"]).groupBy(*TOTALS["months"]).agg(
                *measure_columns(of_totals=True)).write.parquet(folders["months"])
            for name, folder in folders.items():
                version.totals[name].append(folder)

        run_concurrently(check, *([add_totals] if "viagens" in writes else []))
        version.published_at = max(time.time_ns() // 1000, version.published_at)
        self.log.add(number, asdict(version))
        return version

    def _split_by_year(self, folders: list[str], years: Sequence[int | None]) -> tuple[list[str], list[str]]:
        """Folders of the facts of other years, and of those of ``years``."""
        named = {f"{ARRIVAL_YEAR}={'__HIVE_DEFAULT_PARTITION__' if year is None else year}" for year in years}
        others, found = [], []
        for folder in folders:
            parts = [folder] if f"/{ARRIVAL_YEAR}=" in folder else [
                f"{folder}/{path.rsplit('/', 1)[1]}" for path in matching_paths(self.spark, f"{folder}/{ARRIVAL_YEAR}=*")]
            hit = [part for part in parts if part.rsplit("/", 1)[1] in named]
            found += hit
            others += [part for part in parts if part not in hit] if hit else [folder]
        return others, found

    def compact(self, note: str = "compaction") -> Version:
        """Rewrite the current version's tables into one folder each, as a new checked version.

        Appends leave each table spread over one folder per commit; after many
        commits, compacting keeps reads to a few large files.  Old versions
        stay on disk untouched.
        """
        return self.publish(replace=self.read().tables(), same_facts=True, note=note)

    def clone(self, root: str) -> MartStore:
        """A new mart under ``root`` that starts from this one's current tables without copying them."""
        other, version = MartStore(self.spark, root), self._published()
        version.number, version.own_files, version.note = 1, None, f"clone of {self.root}"
        other.log.add(1, asdict(version))
        return other

    # ------------------------------------------------------------ clean-up

    def clean(self, keep: int = 2, grace_seconds: float = 7 * 86400) -> DataFrame:
        """Free what the last ``keep`` versions do not need; returns (folder, files, bytes, deleted).

        Tables, totals and reports of older versions go, as do staging tables and
        what stopped loads left behind, once older than the grace period.  Files
        that a kept version shares with an older one stay, and so do the
        quarantine and every version's entry in the history.  Only folders written
        by this process are deleted; those of earlier runs are listed with
        ``deleted`` false.  Clones read this mart's folders: compact them first.
        """
        versions = [Version(**{k: v for k, v in r.asDict().items() if k != "recorded_at"})
                    for r in self.log.records().orderBy(F.desc("number")).limit(keep).collect()]
        needed = {f for v in versions for group in (v.tables, v.totals) for folders in group.values() for f in folders}
        # Of a load whose facts were partly rewritten, the other years are still read.
        needed = {f.split(f"/{ARRIVAL_YEAR}=")[0] for f in needed} | {f for v in versions for f in v.sources or []}
        needed |= {v.report for v in versions}
        log, before = CommitLog(self.spark, f"{self.root}/kept", _KEPT), time.time() - grace_seconds
        last, first = log.latest(), min((v.number for v in versions), default=0)
        if first > (last["first_kept"] if last else 1):
            number = last["number"] + 1 if last else 1
            log.add(number, {"number": number, "first_kept": first})
        out = []
        for pattern in ("versions/*/*", "facts/*", "totals/*/*", "reports/*", "sources/*", "staging/[0-9a-f]*[0-9a-f]"):
            for folder in list_folders(self.spark, self.root, pattern):
                if folder.path not in needed and folder.changed_at <= before and not folder.path.endswith("/current"):
                    out.append((folder.path, folder.files, folder.bytes, remove(self.spark, folder.path)))
        return self.spark.createDataFrame(out, "folder string, files long, bytes long, deleted boolean")

    def stored_versions(self) -> DataFrame:
        """Per published version and table: whether it can still be read, and its rows counted now."""
        kept = CommitLog(self.spark, f"{self.root}/kept", _KEPT).latest()
        first = kept["first_kept"] if kept else 1
        counted = [self._counts(Version(**{k: v for k, v in r.asDict().items() if k != "recorded_at"}))
                   for r in self.log.records().where(F.col("number") >= first).collect()]
        rows = reduce(lambda a, b: a.unionByName(b), counted)
        return (self.log.records().select(F.col("number").alias("version_no"),
                                          F.explode(F.array(*map(F.lit, MART_TABLES))).alias("mart_table"))
                .join(rows, ["version_no", "mart_table"], "left")
                .select("version_no", "mart_table", F.col("rows").isNotNull().alias("readable"), "rows"))

    def _counts(self, version: Version) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b), [
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(version.number).cast("long").alias("version_no"), F.lit(name).alias("mart_table"), "rows")
            for name, df in self.read(version).tables().items()])

    # ------------------------------------------------------------ summaries

    def history(self) -> DataFrame:
        """Every published version: time, note, the feed files it committed and the rows of each table."""
        log = self.log.records()
        folders = [r["own_files"] for r in log.where("own_files IS NOT NULL").select("own_files").collect()]
        files = (self.spark.read.parquet(*folders) if folders
                 else self.spark.createDataFrame([], "number long, ficheiro string"))
        named = files.groupBy("number").agg(F.sort_array(F.collect_set("ficheiro")).alias("feed_files"))
        return log.join(named, "number", "left").select(
            F.col("number").alias("version_no"), F.col("recorded_at").alias("published_at"), "note",
            F.coalesce("feed_files", F.array().cast("array<string>")).alias("feed_files"),
            *[F.col("rows")[name].alias(name) for name in (
                "tempo", "localizacaoorigem", "barco", "condutor", "empresabarco", "tipoviagem", "viagens")])

    def _each(self, *measures: tuple[str, object]) -> DataFrame:
        """One row per table of the current version; a measure may be a function of the table's name."""
        star, out = self.read(), None
        for name in MART_TABLES:
            part = star.table(name).agg(*[m(name).alias(label) for label, m in measures]).select(
                F.lit(name).alias("mart_table"), *[label for label, _ in measures])
            out = part if out is None else out.unionByName(part)
        return out

    def scan(self) -> DataFrame:
        """Rows and highest key of each table of the current version."""
        return self._each(("rows", lambda name: F.count(F.lit(1))),
                          ("max_id", lambda name: F.max(PRIMARY_KEYS[name]).cast("long")))

    def shape(self) -> DataFrame:
        """Rows and declared column count of each table of the current version."""
        return self._each(("rows", lambda name: F.count(F.lit(1))),
                          ("cols", lambda name: F.max(F.lit(len(MART_SCHEMAS[name].fields)))))


# ---------------------------------------------------------------- staging

_STAGED = T.StructType().add("number", "long").add("folder", "string")


def write_staging(spark: SparkSession, root: str, staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace the staging tables of ``root``; returns them as read back.

    Each snapshot has its own folder, and a record switches readers to it once
    all seven tables are written.
    """
    log, folder = CommitLog(spark, f"{root.rstrip('/')}/current", _STAGED), f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    last = log.latest()
    new_folder(folder)
    run_concurrently(*[
        lambda name=name, schema=schema: staged[name].select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        .write.parquet(f"{folder}/{name}") for name, schema in STAGING_SCHEMAS.items()])
    number = last["number"] + 1 if last else 1
    log.add(number, {"number": number, "folder": folder})
    return read_staging(spark, root)


def read_staging(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The staging tables last written under ``root``."""
    folder = CommitLog(spark, f"{root.rstrip('/')}/current", _STAGED).latest()["folder"]
    return {name: spark.read.schema(schema).parquet(f"{folder}/{name}") for name, schema in STAGING_SCHEMAS.items()}


def staging_counts(staged: dict[str, DataFrame]) -> DataFrame:
    """Rows of each staging table."""
    out = None
    for name, df in staged.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("staging_table"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
