"""Corpus table reader and column expressions shared by all text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

# ASCII whitespace for use in a regex character class; matches the delimiters of ``bytes.split``.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# Names of the ``document_key`` columns, in order of sort precedence.
DOCUMENT_KEY = ("doc_order", "checksum")

_MAX_DOC_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to BIGINT."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return ``text`` as a string, with null as empty and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_bytes() -> Column:
    """Return the raw bytes of ``text``, treating null as empty."""
    return coalesce(col("text").cast("string").cast("binary"), lit(b""))


def document_key() -> list[Column]:
    """Return two non-null columns that identify and sort documents, even with null or duplicate ids.

    Null ids sort last, and a checksum of the text breaks ties between duplicate ids.
    """
    doc_order = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return [doc_order.alias("doc_order"), F.hash(text_bytes()).alias("checksum")]


def row_struct() -> Column:
    """Wrap all input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")
