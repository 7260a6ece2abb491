"""The operators applied to the tables of a source folder, each as ``f(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (bpe, compression, decontamination, filter_audit, licenses, line_templates, near_duplicates, secret_scan, toxicity,
                           training_order, whitening)
from orderlake.llm import repeated_bytes as suffixes
from orderlake.llm import repeated_words as words
from orderlake.llm.documents import read_documents
from orderlake.session import checkpoint_dir, fresh_location

VOCABULARY = "byte_bpe_50k.json"
# The same vocabulary as ranks.
RANKS = "byte_bpe_50k.tiktoken"
# The vocabulary's end of text, and the first id that it leaves free.
END_OF_TEXT, PADDING = 50_256, 50_257
TRAINING_SEED = 20_250_101
TOXIC_SCORE = 0.3


def compression_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, compression figures and the quality verdict for every document."""
    return compression.compression_quality(read_documents(spark, source_dir))


def bpe_round_trip(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text; the vocabulary is looked up in ``$TOKENIZER_DIR`` by default."""
    return bpe.round_trip_digests(read_documents(spark, source_dir),
                                  vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def recurring_line_templates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.line_report(read_documents(spark, source_dir))


def training_order_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as sequences of the vocabulary's token ids in training order, in shards of fixed stride."""
    return training_order.training_shards(read_documents(spark, source_dir), TRAINING_SEED, end=END_OF_TEXT, pad=PADDING,
                                          ranks=os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 85 percent of three-word shingles shared."""
    return near_duplicates.near_duplicate_groups(read_documents(spark, source_dir), words=3, percent=85)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages found in documents, with their places and edits."""
    benchmark = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.benchmark_passages(read_documents(spark, source_dir), benchmark)


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_scan.scan_documents(read_documents(spark, source_dir))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices recognised in every document."""
    return licenses.license_notices(read_documents(spark, source_dir))


def repeated_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's digest without word sequences that occurred earlier in the corpus."""
    return words.remove_repeated_words(read_documents(spark, source_dir)).drop("kept_text")


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's digest without strings of 50 bytes that start in an earlier document."""
    return suffixes.remove_repeated_bytes(read_documents(spark, source_dir)).drop("kept")


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five quality filters remove together and alone, in every order, for each language."""
    source = source_dir.rstrip("/")
    counters = filter_audit.update_counters(spark, f"{source}/documents.parquet", fresh_location(checkpoint_dir(spark), "filter-audit"),
                                            spark.read.parquet(f"{source}/labels.parquet"))
    return filter_audit.interactions(counters)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 32 whitened components of greatest variance, for every embedding."""
    components = whitening.whitened_components(spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet"))
    return components.withColumn("deviation", F.col("deviation").cast("long"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels, held out by a checksum of the id, stays unseen."""
    docs = read_documents(spark, source_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    tagger = toxicity.fit(docs, labels.filter(~held_out))
    return toxicity.score(docs, tagger).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
                                               "spans")
