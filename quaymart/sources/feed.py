"""Readers of the historical feed: its lines as text, in file and line order.

The feed is a set of ';'-separated files.  Stored line by line it is a table
of (ficheiro, linha, sixteen text fields); raw CSV files can be read into the
same shape with :func:`read_feed_csv`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.model import FEED_OPTIONAL_COLUMNS, FEED_SCHEMA, FEED_TEXT_COLUMNS
from quaymart.operators.keys import sequence_keys
from quaymart.session import materialize


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Feed lines stored as Parquet, every field declared as text."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def blank_nulls(lines: DataFrame) -> DataFrame:
    """Absent fields (NULL) become '' so that blanks compare equal, as in the files."""
    return lines.select(
        "ficheiro", "linha",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in FEED_TEXT_COLUMNS])


def feed_scan(lines: DataFrame) -> DataFrame:
    """Every feed line with blanks for absent fields and its position in file and line order."""
    numbered = sequence_keys(blank_nulls(lines), ["ficheiro", "linha"], "order_no")
    return numbered.select("ficheiro", "linha", "order_no", *FEED_TEXT_COLUMNS)


def read_feed_text(spark: SparkSession, path: str, name: str = "_metadata.file_name") -> DataFrame:
    """Raw feed files as whole records (ficheiro, linha, registo, texto); linha is a record's first line.

    The header is line 1 and record 1.  A line break within double quotes belongs
    to its record, so a field that holds a quote must be quoted itself.  Files are
    read in pieces at once: every piece counts its quotes, and the sum of those
    before it tells whether it begins inside a record.
    """
    piece, file = Window.partitionBy("ficheiro", "_block"), Window.partitionBy("ficheiro").orderBy("_block")
    earlier, none = Window.unboundedPreceding, F.lit(0)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.expr(name).alias("ficheiro"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("texto"))
    quotes = F.length("texto") - F.length(F.replace("texto", F.lit('"'), F.lit("")))
    ordered = piece.orderBy("_pos")
    lines = materialize(
        lines.withColumn("_quotes", quotes)
        .withColumns({"_nth": F.row_number().over(ordered), "_odd": F.coalesce(
            F.sum("_quotes").over(ordered.rowsBetween(earlier, -1)), none) % 2})
        # records that start up to here, if the piece begins outside of quotes
        .withColumn("_starts", F.sum(1 - F.col("_odd")).over(ordered.rowsBetween(earlier, 0))).drop("_pos"), "feed-text")

    def before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(file.rowsBetween(earlier, -1)), none)

    pieces = (lines.groupBy("ficheiro", "_block").agg(F.count(none).alias("_n"), F.sum("_quotes").alias("_q"),
                                                      F.sum(1 - F.col("_odd")).alias("_even"))
              .withColumn("_inside", before("_q") % 2)
              .withColumn("_records", F.when(F.col("_inside") == 0, F.col("_even")).otherwise(F.col("_n") - F.col("_even")))
              .select("ficheiro", "_block", "_inside", before("_n").alias("_lines"), before("_records").alias("_before")))
    starts = F.when(F.col("_inside") == 0, F.col("_starts")).otherwise(F.col("_nth") - F.col("_starts"))
    placed = lines.join(pieces, ["ficheiro", "_block"]).select(
        "ficheiro", (F.col("_lines") + F.col("_nth")).alias("linha"), (F.col("_before") + starts).alias("registo"), "texto",
        ((F.col("_odd") == F.col("_inside")) & (F.col("_quotes") % 2 == 0)).alias("_whole"))
    parts = F.array_sort(F.collect_list(F.struct("linha", "texto")))
    broken = placed.where("NOT _whole").groupBy("ficheiro", "registo").agg(parts.alias("_parts")).select(
        "ficheiro", F.col("_parts")[0]["linha"].alias("linha"), "registo",
        F.array_join(F.col("_parts.texto"), "\n").alias("texto"))
    records = placed.where("_whole").drop("_whole").unionByName(broken)
    return records.withColumn("texto", F.regexp_replace("texto", "\r\\z", ""))


#: A line of more fields is cut there; no header comes near it.
MOST_FIELDS = 20000


def _with_fields(lines: DataFrame, width: int, sep: str) -> DataFrame:
    """Replace ``texto`` by its first ``width`` fields as an array; a quote inside a quoted field is doubled."""
    names = [f"c{i}" for i in range(width)]
    most = max(width, MOST_FIELDS)
    parsed = F.from_csv(F.substring_index("texto", sep, most), ", ".join(f"{n} STRING" for n in names),
                        {"sep": sep, "escape": '"', "maxColumns": str(most + 1), "multiLine": "true", "lineSep": "\n",
                         "maxCharsPerColumn": "-1"})
    # Parsed in a step of its own, so that each line is parsed once and not once per field.
    return lines.withColumn("_parsed", parsed).select(
        *[c for c in lines.columns if c != "texto"], F.array(*[F.col(f"_parsed.{n}") for n in names]).alias("_fields"))


def parse_feed_text(text: DataFrame, sep: str = ";", columns: list[str] = FEED_TEXT_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Headers (ficheiro, linha, missing) and feed lines of raw records (ficheiro, linha, texto).

    The lowest line of a file is its header; a byte order mark before it is
    dropped, and ``missing`` lists the required columns it lacks.  The fields of
    ``columns`` bind by the exact names in their own file's header, at any position.
    An empty field reads as '' and an absent one as NULL; NULL and empty lines are
    skipped.  A record may hold line breaks within double quotes.  Other columns of
    ``text`` stay beside the fields.
    """
    first = text.groupBy("ficheiro").agg(F.min(F.struct("linha", "texto")).alias("first"))
    header = F.regexp_replace(F.coalesce("first.texto", F.lit("")), "^\ufeff", "")
    heads = materialize(first.select("ficheiro", F.col("first.linha").alias("_head"), header.alias("texto")), "feed-heads")
    # Fields beyond the widest header can bind to nothing.
    width = heads.agg(F.max(F.size(F.split("texto", re.escape(sep), -1)))).first()[0] or 1
    heads = materialize(_with_fields(heads, width, sep).withColumnRenamed("_fields", "_names"), "feed-headers")
    required = F.array(*[F.lit(c) for c in FEED_TEXT_COLUMNS if c not in FEED_OPTIONAL_COLUMNS])
    headers = heads.select("ficheiro", F.col("_head").alias("linha"),
                           F.array_except(required, "_names").alias("missing"))
    others = [c for c in text.columns if c not in ("ficheiro", "linha", "texto")]
    body = _with_fields(
        text.where(F.col("texto") != "").join(heads, "ficheiro").where(F.col("linha") > F.col("_head"))
        .select("ficheiro", F.col("linha").cast("long").alias("linha"), *others, "_names",
                F.size(F.split("texto", re.escape(sep), -1)).alias("_width"), "texto"), width, sep)
    out = []
    for c in columns:
        at = F.array_position("_names", F.lit(c)).cast("int")
        value = F.coalesce(F.get("_fields", at - 1), F.lit(""))
        out.append(F.when((at > 0) & (at <= F.col("_width")), value).alias(c))
    return headers, materialize(body.select("ficheiro", "linha", *others, *out), "feed-lines")


def read_feed_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The feed lines of raw feed files (UTF-8, header line first)."""
    return parse_feed_text(read_feed_text(spark, path).drop("registo"), sep)[1]
