"""Readers of the operational tables, always with the declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.model import SOURCE_KEYS, SOURCE_SCHEMAS

ERP_TABLES: tuple[str, ...] = (
    "viagem", "localizacao", "barco", "empresabarco", "condutor", "taxas", "contentores",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One operational table stored as Parquet under ``root``, read with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_erp(spark: SparkSession, root: str, tables: Iterable[str] = ERP_TABLES) -> dict[str, DataFrame]:
    """The operational tables under ``root``; Parquet splits are read in parallel."""
    return {name: read_table(spark, root, name) for name in tables}


def read_erp_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                  tables: Iterable[str] = ERP_TABLES, num_partitions: int = 64) -> dict[str, DataFrame]:
    """The operational tables from a database, each split into ``num_partitions`` id ranges.

    The id bounds come from a ``min``/``max`` query the database answers, so
    the read fans out over executors instead of one connection pulling all rows.
    """
    out = {}
    for name in tables:
        schema = SOURCE_SCHEMAS[name]
        columns = ", ".join(f.name for f in schema.fields)
        key = SOURCE_KEYS[name]
        query = f"(SELECT {columns} FROM {name}) src"
        bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) lo, MAX({key}) hi FROM {name}) b",
                                  properties=properties).first())
        if bounds is None or bounds[0] is None:
            df = spark.read.jdbc(url, query, properties=properties)
        else:
            df = spark.read.jdbc(url, query, column=key, lowerBound=int(bounds[0]),
                                 upperBound=int(bounds[1]) + 1, numPartitions=num_partitions,
                                 properties=properties)
        out[name] = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    return out


def erp_scan(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows read and columns selected per operational table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source_table"), "rows", F.lit(len(df.columns)).alias("cols"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
