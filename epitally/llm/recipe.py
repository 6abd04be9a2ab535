"""Operator configuration shared by the built-in corpus jobs and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit

from epitally.llm.mixing import SourceMixer
from epitally.llm.packing import GeneticPacker
from epitally.llm.tokens import Vocabulary, tokenize_documents
from epitally.llm.toxicity import ToxicityModel, ToxicityTrainer

TOXICITY_THRESHOLD = 0.7
SOURCE_MIXER = SourceMixer(weights=(5, 2, 1), share=1.0, max_epochs=3)
CONTEXT_TOKENS = 4096
VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1, word_by_word=True)


def held_out() -> Column:
    """Return a predicate selecting the third of documents held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity classifier, excluding the held-out labels."""
    return ToxicityTrainer().fit(docs, labels.filter(~held_out()))


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Assign each document chunk a sequence and offset, replacing its token ids with a checksum."""
    chunks = tokenize_documents(docs, VOCABULARY, CONTEXT_TOKENS)
    chunks = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return GeneticPacker(CONTEXT_TOKENS).pack(chunks)
