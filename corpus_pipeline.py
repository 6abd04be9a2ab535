"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the schema of ``documents``, including any extra columns, regardless of
their names.

Null and empty texts are duplicates of each other, and the retained row contributes no words to
source mixing. Long texts are not truncated. Exact deduplication reduces repeated rows to one. A
row with a null id is never a near-duplicate, and a null source is treated as a separate source.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.llm import recipe
from epitally.llm.corpus import read_corpus_table
from epitally.llm.exact_dedup import drop_exact_duplicates
from epitally.llm.near_dedup import ChosenPathJoin
from epitally.sources.storage import make_scratch_path, write_once


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the ``labels`` table and drop the documents it flags."""
    model = recipe.fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return model.drop_toxic(docs, recipe.TOXICITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, similarity >= 0.8)."""
    return ChosenPathJoin(threshold=0.8, shingle_words=5).drop_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its budget. Repeated documents keep their ids."""
    return recipe.SOURCE_MIXER.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence, including repeated rows."""
    return recipe.build_sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back, so
    losing an executor recomputes at most part of one stage. Each checkpoint is deleted once the
    next one is written.
    """
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous = None
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        written = write_once(result, f"{scratch_dir}/{name}")
        if previous:
            previous.remove()
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
        previous = written
    return docs
