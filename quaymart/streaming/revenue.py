"""Revenue and voyages per origin country, kept current as loads are published to a mart.

The stream follows the mart's commit records, so it sees published facts only.
Each new version adds the folders of facts that are not counted yet to running
totals per origin port; when a load has replaced the facts, the totals start
anew.  A record names the totals together with the fact folders they cover, so
a batch that runs again after a failure finds its facts counted.  Countries are
looked up when the result is read, from the members of the version covered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quaymart.model import MART_SCHEMAS
from quaymart.sources.commits import CommitLog
from quaymart.sources.mart import MartStore, read_facts

_FOLDERS = T.ArrayType(T.StringType())
_RECORD = (T.StructType().add("version", "long").add("counted", _FOLDERS).add("origins", _FOLDERS)
           .add("totals", "string"))


def _log(spark: SparkSession, output: str) -> CommitLog:
    return CommitLog(spark, f"{output.rstrip('/')}/commits", _RECORD)


def refresh_revenue(store: MartStore, output: str) -> None:
    """Bring the totals under ``output`` up to the mart's current version."""
    spark, log, version = store.spark, _log(store.spark, output), store.current()
    last = log.latest()
    if version is None or (last and last["version"] >= version.number):
        return
    folders = version.tables["viagens"]
    going_on = last is not None and folders[:len(last["counted"])] == last["counted"]
    new = folders[len(last["counted"]):] if going_on else folders
    parts = [spark.read.parquet(last["totals"])] if going_on else []
    if new:
        parts.append(read_facts(spark, new).select(
            F.col("localizacaoorigem_idorigem").alias("idorigem"), F.lit(1).cast("long").alias("voyages"),
            F.col("receitataxas").cast("decimal(20,2)").alias("revenue")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    totals = f"{output.rstrip('/')}/totals/{uuid.uuid4().hex}"
    rows.groupBy("idorigem").agg(F.sum("voyages").alias("voyages"),
                                 F.sum("revenue").cast("decimal(20,2)").alias("revenue")).write.parquet(totals)
    log.add(version.number, {"version": version.number, "counted": folders,
                             "origins": version.tables["localizacaoorigem"], "totals": totals})


def read_revenue(spark: SparkSession, output: str) -> DataFrame:
    """Voyages and revenue per origin country, as of the last version counted."""
    last = _log(spark, output).latest()
    origins = spark.read.schema(MART_SCHEMAS["localizacaoorigem"]).parquet(*last["origins"])
    return spark.read.parquet(last["totals"]).join(origins, "idorigem").groupBy("pais").agg(
        F.sum("voyages").alias("voyages"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def start_revenue_by_country(store: MartStore, output: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep the totals under ``output`` current with every version published to ``store``."""
    commits = store.spark.readStream.text(f"{store.log.root}/v*")
    writer = (commits.writeStream.foreachBatch(lambda batch, batch_id: refresh_revenue(store, output))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
