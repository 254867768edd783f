"""Continuous ingestion of feed files into a published mart.

Feed files land in a folder as they arrive, each landed file holding all the
lines of one feed file, so a file is only ever judged whole.  A Structured
Streaming query picks the landed files up in arrival order and hands each
micro-batch to :func:`quaymart.plans.build.load_feed`, which validates every
file, quarantines rejected ones, and commits the accepted files' members and
facts as one new mart version together with the names of the files.

Exactly once: the stream's checkpoint records which landed files each batch
covered, and the mart's commit record names every feed file already folded
in.  A batch replayed after a failure finds its files committed and adds
nothing, so a restart neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quaymart.model import DEFAULTS, FEED_SCHEMA, PortSettings
from quaymart.plans.build import load_feed
from quaymart.sources.mart import MartStore


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1000) -> DataFrame:
    """Landed feed files (Parquet, one per feed file) as a stream of lines."""
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def start_feed_ingest(spark: SparkSession, store: MartStore, landing: str, checkpoint: str,
                      files_per_batch: int = 1000,
                      available_now: bool = True, s: PortSettings = DEFAULTS) -> StreamingQuery:
    """Start folding landed feed files into ``store``; returns the running query.

    A batch commits many whole files at once.  Ids follow file names within a
    batch, so a file should not land before one of a lesser name is complete.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        load_feed(store, batch, s, resume=True)

    writer = (feed_stream(spark, landing, files_per_batch).writeStream
              .foreachBatch(commit)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
