"""The operators over a folder of tables, with the settings meant for whole corpora."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from record_repair.llm import decontamination, language, lexical, near, packing, personal, quality, sharding
from record_repair.llm import token_files, toxicity
from record_repair.plans.session import fresh_dir


def _fold(folds: int) -> Column:
    """A number below ``folds`` that depends on the document's id only."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of all documents, and which of them to keep."""
    return quality.score_quality(spark.read.parquet(f"{root}/documents.parquet"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of all documents; a fifth is held out, so that scores can be judged on it."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(documents, labels, known=_fold(5) != 0)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents; a third is held out, so that predictions can be judged on it."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = language.fit_languages(documents, known=_fold(3) != 1)
    found = language.identify_languages(documents, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "spans")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents on eight shards, and where each would lie with a ninth."""
    ninth = sharding.Shard("region1", "rack3", 8)
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return sharding.place_documents(documents, added=ninth).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_batches(spark: SparkSession, root: str) -> DataFrame:
    """All documents in token-budget batches inside sixteen length buckets."""
    return packing.pack_documents(spark.read.parquet(f"{root}/documents.parquet"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents, counted and digested per document."""
    return decontamination.contamination_digests(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts, digest and spans."""
    return personal.personal_data_digests(spark.read.parquet(f"{root}/documents.parquet"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word shingles."""
    return near.near_groups(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=90)


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """The token ids of all documents, written to files and read back: place, number and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_dir(spark, "token-ids")
    token_files.write_token_ids(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer, end_id=2)
    return token_files.token_digests(spark, path)


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.rank_documents(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
