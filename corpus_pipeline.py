"""Prepares the documents of a data folder for training, stage by stage.

Each stage works on all that the one before kept, stored as Parquet in between:
low quality goes, one document of each near-duplicate group stays, benchmark
passages and credentials are cut out, and the sources are mixed to their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontaminate, mixing, near_duplicates, quality, secret_scan
from tarmac.llm.documents import flat, read_documents
from tarmac.session import work_dir


def with_text(found: DataFrame, text: Column) -> DataFrame:
    """The documents in ``row`` with a new text, and its length where they have one."""
    changed = found.select("row", text.alias("changed"))
    new = {"text": F.col("changed"), "n_chars": F.length("changed").cast("bigint")}
    return changed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in found.schema["row"].dataType.names])


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the weighed quality rules reject."""
    return quality.judge_quality(docs).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates
    (five-word shingles, 80 % alike); of equal rows one stays."""
    first = (near_duplicates.near_duplicates(docs)
             .where("row_key = component_key").select("row_key").distinct())
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    return keyed.join(first, "row_key").dropDuplicates(["row_key"]).select("row.*")


def cut_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts."""
    cut = F.udf(decontaminate.cut_words, "string", useArrow=True)
    found = decontaminate.find_passages(docs, read_documents(spark, data_dir, "benchmark"))
    return with_text(found, cut("row.text", "spans"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces credentials in the texts by a mark."""
    redact = F.udf(secret_scan.redact, "string", useArrow=True)
    found = secret_scan.find_secrets(docs)
    return with_text(found, redact("row.text", "spans"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The texts of the mix as a training run reads them: one row for each reading of a
    document, the last one cut where the mix stops.  ``taken`` counts the row's words."""
    read = flat(mixing.mixed_texts(mixing.mix_sources(docs, keep=docs.columns)))
    return read.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else read


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", cut_benchmarks),
    ("secrets", redact_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the mix."""
    docs, path = read_documents(spark, data_dir), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
