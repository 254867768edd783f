"""Numbered commit records in a shared folder: what has been published, in order.

A record is a one-line JSON file in a folder of its own.  It is written aside and
then renamed to its number without overwriting, so readers see whole records only
and of two writers that want the same number one fails.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaymart.sources.folders import matching_paths


class NumberTaken(RuntimeError):
    """Another writer published a record of this number first."""


class CommitLog:
    """The records under ``root``, read with ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def records(self) -> DataFrame:
        """Every record and when it was written (``recorded_at``), in no particular order."""
        return self.spark.read.schema(self.schema).json(f"{self.root}/v*").select(
            "*", F.col("_metadata.file_modification_time").alias("recorded_at"))

    def latest(self) -> Row | None:
        """The record of the highest number, None before the first.

        Records are only listed (their folders carry the number); just the newest is read.
        """
        found = matching_paths(self.spark, f"{self.root}/v*")
        return self.spark.read.schema(self.schema).json(max(found)).first() if found else None

    def add(self, number: int, record: dict) -> None:
        """Publish ``record`` as ``number``; raises :class:`NumberTaken` when that exists."""
        aside = f"{self.root}-pending/{uuid.uuid4().hex}"
        self.spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.text(aside)
        fs, gateway = self.spark._jvm.org.apache.hadoop.fs, self.spark.sparkContext._gateway
        source, target = fs.Path(aside), fs.Path(f"{self.root}/v{number:010d}")
        files = fs.FileContext.getFileContext(self.spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdir(target.getParent(), fs.permission.FsPermission.getDirDefault(), True)
        try:
            files.rename(source, target, gateway.new_array(fs.Options.Rename, 0))
        except Py4JJavaError as err:
            if "FileAlreadyExists" in str(err.java_exception):
                raise NumberTaken(f"{self.root} already has record {number}") from None
            raise
