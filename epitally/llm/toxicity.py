"""Score texts for toxicity with averaged subword embeddings and a linear softmax.

A misspelt insult shares most of its character n-grams, and thus their embeddings, with the correct
spelling. Spark clusters near-duplicates and counts subwords in a bounded sample of labelled texts.
NumPy trains the hashed subword embeddings one mini-batch at a time, and each executor then scores
its partitions of the corpus without a shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from tempfile import TemporaryFile
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from epitally.llm import arrays, corpus
from epitally.llm.near_dedup import ChosenPathJoin
from epitally.llm.shuffles import bounded_sample, checkpoint, with_group_totals
from epitally.llm.subwords import (
    NUM_BUCKETS,
    SubwordBags,
    MiniBatch,
    SubwordSoftmax,
    compute_penalty_scales,
    train_softmax,
)

_COUNT_BATCH_BYTES = 2**19
_SCORE_BATCH_BYTES = 2**21
_TRAIN_BATCH_CHARS = 2**21


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    Each row is scored independently on its full text, including duplicates, very long texts and
    rows with a null id. A null or empty text scores the same as one with no known subwords. Empty
    input returns no rows. Other columns never affect the score, regardless of their names.
    """

    softmax: SubwordSoftmax

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic."""
        return docs.select(corpus.doc_id(), self._probability().alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self._probability() < threshold)

    def _probability(self) -> Column:
        scorer = self.softmax.scorer()

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            batches = arrays.split_batches_by_bytes(
                [pa.record_batch({"text": texts})], "text", _SCORE_BATCH_BYTES
            )
            scores = [scorer(batch["text"]) for batch in batches]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return probability(corpus.text())


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a ``ToxicityModel`` on the full texts of at most ``max_examples`` labelled rows.

    Each subword is hashed to a trained embedding of size ``dimensions``. No subwords are pruned;
    instead, the L2 ``penalty`` is stronger for those only weakly associated with the label.
    """

    max_examples: int = 20_000
    dimensions: int = 16
    steps: int = 300
    penalty: float = 1.0
    seed: int = 0

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model to ``labels`` (``doc_id`` and ``toxic``), using text as the only feature.

        Labels other than 0 and 1 are ignored. Identical texts are deduplicated and count as toxic
        if any duplicate is labelled toxic. Near-duplicates with the same label share the weight of
        one example. With no training examples, every score is 0.5.
        """
        examples = _weighted(self._examples(docs, labels))
        penalty_scales = _fit_penalty_scales(examples)
        hyperparams = self.dimensions, self.steps, self.penalty, self.seed
        with TemporaryFile() as spill_file:
            batches = _SpilledBatches(_iter_mini_batches(examples), spill_file)
            return ToxicityModel(train_softmax(batches, penalty_scales, *hyperparams))

    def _examples(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        valid_labels = labels.select(
            corpus.doc_id(), col("toxic").try_cast("int").alias("toxic")
        )
        valid_labels = valid_labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        sample = broadcast(
            bounded_sample(valid_labels, "doc_id", self.max_examples, self.seed)
        )
        return checkpoint(
            docs.select(corpus.doc_id(), "text")
            .join(sample, "doc_id")
            .groupBy(corpus.text().alias("text"))
            .agg(F.max("toxic").alias("toxic"))
            # Unlike the input ids, these are unique, and sorting by them interleaves the classes.
            .withColumn("doc_id", xxhash64("text"))
        )


class _SpilledBatches(Sequence[MiniBatch]):
    """Compressed mini-batches spilled to disk, so training keeps only one in memory at a time."""

    def __init__(self, batches: Iterable[MiniBatch], file: BinaryIO):
        self._file = file
        self._codec = pa.Codec("zstd", 3)
        self._places = []
        for batch in batches:
            offset = file.tell()
            pickled = pickle.dumps(batch, pickle.HIGHEST_PROTOCOL)
            compressed_size = file.write(self._codec.compress(pickled))
            self._places.append((offset, compressed_size, len(pickled)))

    def __len__(self) -> int:
        return len(self._places)

    def __getitem__(self, position: int) -> MiniBatch:
        offset, compressed_size, raw_size = self._places[position]
        self._file.seek(offset)
        return pickle.loads(
            self._codec.decompress(self._file.read(compressed_size), raw_size)
        )


def _weighted(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column that sums to one across near-duplicates with the same label."""
    clusters = (
        ChosenPathJoin().components(examples).join(examples.drop("text"), "doc_id")
    )
    group_sizes = with_group_totals(
        clusters, ["component_id", "toxic"], copies=(F.sum, lit(1))
    )
    weights = group_sizes.select("doc_id", (1 / col("copies")).alias("weight"))
    return checkpoint(examples.join(broadcast(weights), "doc_id"))


def _fit_penalty_scales(examples: DataFrame) -> np.ndarray:
    class_sizes = np.zeros(2)
    doc_freqs = np.zeros((NUM_BUCKETS, 2))
    for label, weight in examples.groupBy("toxic").sum("weight").collect():
        class_sizes[label] = weight
    bucket_weights = (
        examples.mapInArrow(
            _sum_bucket_weights, "bucket BIGINT, toxic BIGINT, weight DOUBLE"
        )
        .groupBy("bucket", "toxic")
        .sum("weight")
    )
    buckets, labels, weights = (
        column.to_numpy() for column in bucket_weights.toArrow().columns
    )
    doc_freqs[buckets, labels] = weights
    # Cast to float32 to mask rounding differences caused by the summation order across tasks.
    return compute_penalty_scales(
        doc_freqs.astype(np.float32), class_sizes.astype(np.float32)
    )


def _sum_bucket_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the weights of the texts containing each bucket, separately for each label."""
    totals = np.zeros(2 * NUM_BUCKETS)
    for batch in arrays.split_batches_by_bytes(batches, "text", _COUNT_BATCH_BYTES):
        text_indices, buckets = SubwordBags(batch["text"]).held_buckets()
        labels, weights = (
            batch[name].to_numpy()[text_indices] for name in ("toxic", "weight")
        )
        totals += np.bincount(2 * buckets + labels, weights, len(totals))
    keys = np.flatnonzero(totals)
    yield pa.record_batch(
        {"bucket": keys // 2, "toxic": keys % 2, "weight": totals[keys]}
    )


def _iter_mini_batches(examples: DataFrame) -> Iterator[MiniBatch]:
    """Yield all examples in mini-batches that are independent of the input partitioning."""
    rows, n_chars = [], 0
    for row in (
        examples.orderBy("doc_id")
        .select("text", "toxic", "weight")
        .toLocalIterator(True)
    ):
        rows.append(row)
        n_chars += len(row.text)
        if n_chars >= _TRAIN_BATCH_CHARS:
            yield _build_mini_batch(rows)
            rows, n_chars = [], 0
    if rows:
        yield _build_mini_batch(rows)


def _build_mini_batch(rows: Sequence[Row]) -> MiniBatch:
    texts, labels, weights = zip(*rows, strict=True)
    return MiniBatch(pa.array(texts), np.array(labels), np.array(weights))
