"""The corpus operators applied to a folder of tables, each to the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.llm.bpe import round_trip
from quaymart.llm.decontaminate import contamination, is_contaminated
from quaymart.llm.divergence import source_divergence
from quaymart.llm.language import train_language
from quaymart.llm.near_vectors import near_vectors
from quaymart.llm.quality import train_quality
from quaymart.llm.repeated_text import find_repeated
from quaymart.llm.samples import fold
from quaymart.llm.simhash import near_duplicates
from quaymart.llm.token_counts import count_tokens
from quaymart.llm.top_k import top_k
from quaymart.llm.toxicity import train_toxicity


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _labels(spark: SparkSession, root: str, column: str) -> DataFrame:
    return _table(spark, root, "labels").select(F.col("doc_id").alias("id"), F.col(column).alias("label"))


def _scored(docs: DataFrame, held_out, score, threshold: float) -> DataFrame:
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from training."""
    docs, held_out = _table(spark, root, "documents"), fold("doc_id", 4) == 2
    model = train_toxicity(docs, _labels(spark, root, "toxic").where(fold("id", 4) != 2))
    return _scored(docs, held_out, model.score("text"), 0.3)


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training."""
    docs, held_out = _table(spark, root, "documents"), fold("doc_id", 3) == 1
    model = train_quality(docs, _labels(spark, root, "quality").where(fold("id", 3) != 1))
    return _scored(docs, held_out, model.score("text"), 0.5)


def language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from training."""
    docs = _table(spark, root, "documents")
    model = train_language(docs.where(fold("doc_id", 4) != 2))
    return (docs.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                        model.predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the items concerned."""
    found = contamination("text", _table(spark, root, "benchmark"))
    return (_table(spark, root, "documents").select("doc_id", found.alias("found"))
            .select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                    is_contaminated(F.col("found")).alias("contaminated"), "found.spans"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document for a 32,000-piece model, and whether they exceed a window of 4,096."""
    counted = _table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens("text", tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded by a byte-level vocabulary of 50,257 tokens and decoded again, as digests."""
    return (_table(spark, root, "documents")
            .select("doc_id", round_trip("text", tokenizer_file("byte_bpe_50k.json")).alias("found"))
            .select("doc_id", "found.*"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector."""
    return top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that lie in a 50-byte string of an earlier document, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return find_repeated(_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language diverge from each other, and the terms that set each apart."""
    return source_divergence(_table(spark, root, "documents")).withColumn("rank", F.col("rank").cast("int"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every vector whose cosine to others of its label is 0.98 or more; one of each group stays."""
    found = near_vectors(_table(spark, root, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
