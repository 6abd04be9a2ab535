"""Predefined corpus jobs, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, sha2, size

from epitally.llm import personal_data, recipe, secret_scan
from epitally.llm.corpus import read_corpus_table
from epitally.llm.exact_dedup import find_exact_duplicates
from epitally.llm.line_dedup import LineDeduplicator
from epitally.llm.near_dedup import ChosenPathJoin
from epitally.llm.repeated_passages import remove_repeated_passages
from epitally.llm.spans import build_span_report
from epitally.llm.vector_search import PostingIndex


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 100
) -> DataFrame:
    """Deduplicate passages of ``length`` bytes and return removal statistics per document."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), length
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Remove near-duplicates of earlier lines; return the cleaned text and removed line numbers."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = LineDeduplicator(threshold).deduplicate(docs)
    return cleaned.select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        array_join("removed_lines", ",").alias("removed_lines"),
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = recipe.fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels"))
    predicted = (
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    held_out = recipe.held_out().alias("held_out")
    return model.score(docs).select("doc_id", held_out, "score", predicted)


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingles, marking the smallest id as kept."""
    return ChosenPathJoin(threshold).components(
        read_corpus_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document (source weights cycle 5, 2, 1; at most 3 epochs)."""
    return recipe.SOURCE_MIXER.plan(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id as kept."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, neighbors: int = 10
) -> DataFrame:
    """Search all embeddings for the nearest neighbors (excluding self) of ids divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return PostingIndex(vectors, neighbors).search(vectors.filter("vec_id % 100 = 0"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 4,096-token training sequences."""
    return recipe.build_sequence_layout(read_corpus_table(spark, data_dir, "documents"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of credentials and random-looking tokens in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanner = secret_scan.SecretScanner.fit(secret_scan.generate_training_samples(docs))
    return build_span_report(scanner.scan(docs), list(secret_scan.PATTERNS))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plain or obfuscated PII spans per document: addresses, card and phone numbers."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_span_report(
        personal_data.find_personal_data(docs), personal_data.PII_KINDS
    )
