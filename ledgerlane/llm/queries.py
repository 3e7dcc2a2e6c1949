"""The operators over a folder of tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm.bpe import Tokenizer
from ledgerlane.llm.centroids import cluster
from ledgerlane.llm.contamination import find_leaks
from ledgerlane.llm.language import identify_language
from ledgerlane.llm.lines import remove_repeated_lines
from ledgerlane.llm.neighbours import nearest
from ledgerlane.llm.pieces import PieceTokenizer
from ledgerlane.llm.quality import fit_quality
from ledgerlane.llm.sharding import assign_shards, text_size
from ledgerlane.llm.shingle_join import similar_documents

VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and confidence of every document; its source stands for the host."""
    found = identify_language(read(spark, data_dir, "documents"), "text", "lang", "source")
    return found.select("doc_id", "source", F.col("lang").alias("declared"), "language", "confidence")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and confidence of every web page, by its text, declared language, address suffix and host."""
    pages = read(spark, data_dir, "pages").select(
        "page_id",
        F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([\w-]+)", 1).alias("declared"),
        F.regexp_extract(F.lower("url"), r"^[a-z]+://(?:[^/@]*@)?([^/:?#]+)", 1).alias("host"),
    )
    suffixed = pages.withColumn("suffix", F.substring_index("host", ".", -1))
    return identify_language(suffixed, "text", "declared", "host", "suffix").drop("text", "suffix")


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 40 shards of equal source mixture and row counts."""
    documents = read(spark, data_dir, "documents")
    sizes = documents.select(
        "doc_id", "source", text_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    )
    return assign_shards(sizes, "doc_id", "source", 40, carried=("size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    texts = read(spark, data_dir, "documents").select("doc_id", "text")
    return tokenizer.encode(texts, "text", "ids", "text").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    tokenizer = PieceTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    texts = read(spark, data_dir, "documents").select("doc_id", "text")
    return tokenizer.encode(texts, "text", "ids", "text").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all vectors, with every vector's distance and the sums of distances."""
    return cluster(read(spark, data_dir, "embeddings"), "vec_id", "embedding", 8, size=64, rounds=10, scale=1024, seed="3")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a machine that never saw the held-out fifth of the labels."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    documents = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(fold != 0).select("doc_id", "quality")
    machine = fit_quality(documents.join(labels, "doc_id"), "text", "n_chars", "quality")
    scored = documents.select("doc_id", (fold == 0).alias("held_out"), machine.score(F.col("text"), F.col("n_chars")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), "vec_id", "embedding", 10)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that link by shared four-word shingles at 85 in 100 or more."""
    found = similar_documents(read(spark, data_dir, "documents"), "doc_id", "text", words=4, percent=85)
    return found.withColumnRenamed("component", "component_id")


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with passages of three or more repeated lines cut."""
    return remove_repeated_lines(read(spark, data_dir, "documents"), "doc_id", "text").select("doc_id", "text", "removed_lines")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, as it is or with other values."""
    return find_leaks(read(spark, data_dir, "documents"), "doc_id", "text", read(spark, data_dir, "benchmark"), "item_id", "text")
