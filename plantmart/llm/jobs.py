"""Ready-to-run corpus jobs: each takes a session and the folder that holds the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, embedding_dedup, filter_audit, line_dedup, markov, packing, quality, secret_scan, sharding, simhash, url_filter

#: Host and path rules of the page filter.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
SHARDS = [f"shard-{i:03d}" for i in range(64)]
GOOD_FROM = 0.3


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _sha256(column: str) -> Column:
    return F.sha2(F.col(column), 256)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the plain kinds, a digest of their spans, and all spans."""
    docs = secret_scan.scan_documents(_read(spark, folder, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    base = of(*secret_scan.BASE_KINDS)
    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS]
    return docs.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def place_on_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard, by its id."""
    return sharding.assign_shards(_read(spark, folder, "documents"), SHARDS, ["doc_id"])


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document holds: line counts and a digest of what stays."""
    docs = line_dedup.dedup_lines(_read(spark, folder, "documents"))
    return docs.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def encode_and_decode(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = bpe.read_ranks(path)
    encoded = bpe.encode_documents(_read(spark, folder, "documents").select("doc_id", "text"), tokens).drop("text")
    return bpe.decode_documents(encoded, tokens).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), _sha256("ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; the labels of a fifth of the ids are held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    described = quality.describe_documents(_read(spark, folder, "documents"))
    model = quality.fit_quality(described, _read(spark, folder, "labels").where(~held_out))
    return quality.score_described(described, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    return simhash.near_duplicates(_read(spark, folder, "documents"), words=3, max_bits=2)


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings with equal labels."""
    return embedding_dedup.near_duplicates(_read(spark, folder, "embeddings"), cosine=0.93)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, as UTF-8 bytes and an end mark, with its training sequence and position."""
    docs = _read(spark, folder, "documents")
    return packing.pack_documents(docs.select("doc_id", packing.byte_length("text").alias("length"), F.col("text").cast("binary").alias("content")))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by host and path rules and otherwise by the words of its url."""
    return url_filter.judge_pages(_read(spark, folder, "pages").select("page_id", "url"), PAGE_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def audit_text_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language's documents in every order of applying them."""
    failures = filter_audit.count_failures(_read(spark, folder, "documents"), _read(spark, folder, "labels"))
    return filter_audit.audit_filters(failures)


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is by single words and by a hidden Markov model; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    blocks = markov.encode_blocks(_read(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("trained")))
    counted = markov.count_words(blocks)
    return markov.score_blocks(blocks, counted, markov.fit_model(blocks, counted)).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
