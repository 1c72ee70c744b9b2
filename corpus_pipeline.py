"""Turns a folder of raw documents into token sequences for training a language model.

Poor documents go, one of each group of near-duplicates stays, documents that repeat
benchmark items go, secrets are blotted out, and the texts that remain are encoded. Each
stage reads the whole table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import run_folder
from shelfwise.llm import bpe, contamination, jaccard, quality, secrets
from shelfwise.llm.columns import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their labelled neighbours rate as good. Null and empty texts get the labelled share."""
    model = quality.train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    good = docs.withColumn("__score", quality.quality_score(F.col("text"), model, spark))
    return good.filter(F.col("__score") >= quality.PREDICT_FROM).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return jaccard.keep_one_per_group(docs).select(*DOCUMENT_COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten words in a row of the benchmark, or a shorter question with its answer."""
    benchmark = contamination.telling_items(read_table(spark, sf_dir, "benchmark"))
    checked = contamination.find_benchmark_passages(docs, benchmark)
    return checked.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced and n_chars counted anew."""
    clean = secrets.redact_secrets(docs, secrets.train_on_documents(docs))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents: doc_id, lang, source, n_tokens, ids."""
    encoded = docs.select("doc_id", "lang", "source", bpe.encode_text(spark, F.col("text"), bpe.read_vocabulary()).alias("ids"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in `sf_dir` and returns the last one's table.

    Every stage's table is kept, in a new folder of the session's shared folder.
    """
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
