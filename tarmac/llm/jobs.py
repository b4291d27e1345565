"""The operators applied to a data folder's tables, one row for each document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (clusters, decontaminate, filter_audit, mixing, near_duplicates, packing,
                        private_data, quality, repeats, secret_scan, tokens, toxicity)
from tarmac.llm.documents import annotate, flat, read_documents
from tarmac.session import materialize

ID = ["doc_id"]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix takes of each document."""
    return flat(mixing.mix_sources(read_documents(spark, data_dir)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, with trees trained on the same corpus."""
    docs = read_documents(spark, data_dir)
    return flat(private_data.find_private_data(docs, private_data.train(docs), keep=ID))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document."""
    return flat(secret_scan.find_secrets(read_documents(spark, data_dir), keep=ID))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether it is over a context of 1,024."""
    return flat(tokens.count_tokens(read_documents(spark, data_dir), keep=ID))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups on three-word shingles at 85 %; one document of each is kept."""
    found = near_duplicates.near_duplicates(read_documents(spark, data_dir), words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a quarter of the ids is held out from training."""
    docs, labels = read_documents(spark, data_dir), read_documents(spark, data_dir, "labels")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    return (flat(toxicity.score_toxicity(docs, model, keep=ID))
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items and the words they cover in each document."""
    found = decontaminate.find_passages(read_documents(spark, data_dir),
                                        read_documents(spark, data_dir, "benchmark"), keep=ID)
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form measures of each document and whether the weighed rules keep it."""
    measured = materialize(annotate(read_documents(spark, data_dir), quality.measure, quality.RESULTS, ID))
    return flat(quality.verdicts(measured)).drop("votes")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur more than once."""
    return repeats.remove_repeats(read_documents(spark, data_dir))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the embeddings after five rounds."""
    return flat(clusters.cluster_vectors(read_documents(spark, data_dir, "embeddings"), keep=["vec_id"]))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove in every order, by language."""
    return filter_audit.audit_filters(read_documents(spark, data_dir), read_documents(spark, data_dir, "labels"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document's tokens lies in windows of 2,048."""
    return packing.pack(read_documents(spark, data_dir))
