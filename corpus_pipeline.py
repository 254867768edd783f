"""A training corpus in five stages: clean, deduplicate, decontaminate and encode the documents.

``run(spark, folder)`` reads ``documents`` of the folder and writes the rows of
each stage as Parquet to the checkpoint folder, where the next stage reads them.

Every stage takes any rows: null and empty texts pass all of them, rows are
dropped one by one even if they share an id, further columns are kept whatever
their names, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.llm.bpe import encode_texts
from quaymart.llm.decontaminate import contamination, is_contaminated
from quaymart.llm.queries import tokenizer_file
from quaymart.llm.repeated_text import without_repeated
from quaymart.llm.simhash import near_duplicates
from quaymart.llm.toxicity import train_toxicity
from quaymart.session import materialize

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below ``TOXIC``; the model learns from the labels of the folder.

    Without labels of both kinds all documents stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select(
        F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return docs.where(train_toxicity(docs, labels).score("text") < TOXIC)


def _new_column(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    return "_" + max(docs.columns, key=len)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that of the least id, null ids last; repeated rows are copies too."""
    row = _new_column(docs)
    docs = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(docs.select(F.col(row).alias("doc_id"), "text")).select("id", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col("id").alias("row")))["row"]
    kept = docs.select(F.col(row).alias("id"), "doc_id").join(groups, "id").groupBy("component_id").agg(first.alias(row))
    return docs.join(kept.select(row), row, "left_semi").drop(row)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 50 bytes or more that an earlier document has; n_chars follows."""
    return without_repeated(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in passages of the benchmark."""
    found = _new_column(docs)
    return (docs.withColumn(found, contamination("text", spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
            .where(~is_contaminated(F.col(found))).drop(found))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The id and the token ids of every document."""
    ids = docs.select("doc_id", encode_texts("text", tokenizer_file("byte_bpe_50k.json")).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", drop_repeated_text),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that every stage keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
