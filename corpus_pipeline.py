"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the corpus tables) and works on all that
the stage before kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmart.llm import line_dedup, packing, quality, secret_scan, simhash
from plantmart.llm.jobs import GOOD_FROM
from plantmart.session import scratch_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(quality.describe_documents(docs), spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality.score_documents(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where(F.col("score") >= GOOD_FROM).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that a document with a smaller id holds, and count characters anew."""
    return line_dedup.dedup_lines(docs, others=True).select(
        *({"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint").alias("n_chars")}.get(c, F.col("row")[c].alias(c))
          for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; a null id counts as the smallest.

    Ids may be null or repeated, so documents are told apart by two hashes of id and text, as one number.
    """
    key = (F.xxhash64("doc_id", "text").cast("decimal(19,0)") * F.lit(Decimal(10 ** 19)) + F.xxhash64(F.lit(1), "doc_id", "text")).cast("decimal(38,0)").alias("key")
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), words=3, max_bits=2)
    groups = groups.select(F.col("doc_id").alias("key"), F.col("component_id").alias("group")).distinct()
    kept = docs.select("doc_id", key).join(groups, "key").groupBy("group").agg(F.min(F.struct("doc_id", "key")).alias("least")).select("least.key")
    return docs.select(key, F.struct("*").alias("row")).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Overwrite every secret with a mark, and count characters anew."""
    return secret_scan.redact_documents(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences; each piece carries its part of the text as UTF-8 bytes."""
    return packing.pack_documents(docs.select("doc_id", packing.byte_length("text").alias("length"), F.col("text").cast("binary").alias("content")))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again by the next."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
