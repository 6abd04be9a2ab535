"""Bag-of-character-n-gram features and a linear softmax classifier over their mean embedding.

Implements the model of Joulin et al. (2017) with the subwords of Bojanowski et al. (2017). This
module contains the NumPy routines; ``toxicity`` runs them on Spark.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epitally.llm import arrays

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 6

# Number of hash buckets for subwords. Each bucket has one trained embedding.
NUM_BUCKETS = 2**18

# Punctuation that is stripped from both ends of a word.
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"

# Scale embeddings by the subword count of a passage of about fifty words, so that a single word
# can shift the mean embedding at a typical learning rate.
_EMBEDDING_SCALE = 1000.0

# Smooth each bucket's positive rate with this many pseudo-examples at the overall rate.
_PRIOR_EXAMPLES = 10.0

# Penalty scale of a bucket that is equally common in both classes, relative to _EMBEDDING_SCALE.
_MIN_PENALTY_SCALE = 0.01

# Adam learning rate and decay rates for the first and second moments.
_STEP = 0.05
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999


class SubwordBags:
    """Lowercased subwords for a batch of texts: each whole word plus the n-grams of ``<word>``.

    Subwords are extracted once per distinct word. Occurrence ``i`` is word ``words[i]`` in text
    ``texts[i]``, and the hash ``subwords[j]`` belongs to word ``owners[j]``.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.utf8_split_whitespace(texts)
        encoded = pc.dictionary_encode(word_lists.flatten())
        self.n_texts = len(texts)
        self.n_words = len(encoded.dictionary)
        self.texts = np.repeat(
            np.arange(len(texts)), word_lists.value_lengths().to_numpy()
        )
        self.words = encoded.indices.to_numpy()
        self.subwords, self.owners = _hash_subwords(
            pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _PUNCTUATION)
        )

    @property
    def buckets(self) -> np.ndarray:
        """The embedding table index of each entry in ``subwords``."""
        return self.subwords % NUM_BUCKETS

    def sums(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-subword ``values`` by text, or count each text's subwords if omitted."""
        word_sums = np.bincount(self.owners, values, self.n_words)
        return np.bincount(self.texts, word_sums[self.words], self.n_texts)

    def word_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word index and count of each distinct (text, word) pair."""
        pair_keys, counts = np.unique_counts(self.texts << 32 | self.words)
        return *np.divmod(pair_keys, 2**32), counts

    def held_buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and bucket of each distinct (text, bucket) pair."""
        buckets_by_word = self.buckets[np.argsort(self.owners, kind="stable")]
        subword_counts = np.bincount(self.owners, minlength=self.n_words)
        text_indices, word_indices, _ = self.word_counts()
        repeats = subword_counts[word_indices]
        offsets = np.cumsum(subword_counts)[word_indices] - np.cumsum(repeats)
        buckets = buckets_by_word[
            np.arange(repeats.sum()) + np.repeat(offsets, repeats)
        ]
        pair_keys = np.sort(np.repeat(text_indices, repeats) << 32 | buckets)
        return np.divmod(pair_keys[arrays.run_start_mask(pair_keys)], 2**32)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each subword and the index of its source word."""
    delimited = "".join(f"<{word}>" for word in words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    lengths = pc.utf8_length(words).to_numpy()
    char_to_word = np.repeat(np.arange(len(words), dtype=np.int32), lengths + 2)
    ngrams, hashes, word_indices = code_points, [], []
    for n in range(2, _LONGEST_GRAM + 1):
        ngrams = arrays.combine_hashes(ngrams[:-1], code_points[n - 1 :])
        if n >= _SHORTEST_GRAM:
            within_word = char_to_word[: len(ngrams)] == char_to_word[n - 1 :]
            hashes.append(ngrams[within_word])
            word_indices.append(char_to_word[: len(ngrams)][within_word])
    word_hashes = lengths.astype(np.uint64)
    np.add.at(word_hashes, word_indices[0], hashes[0])
    nonempty_indices = np.flatnonzero(lengths)
    subwords = np.concatenate([*hashes, word_hashes[nonempty_indices]]).view(np.int64)
    return subwords, np.concatenate([*word_indices, nonempty_indices])


class MiniBatch:
    """Weighted examples for one training step.

    Stores normalized word counts per text and buckets per word, which takes far less memory
    than storing the buckets of every text.
    """

    def __init__(self, texts: pa.Array, labels: np.ndarray, weights: np.ndarray):
        bags = SubwordBags(texts)
        self.labels = labels
        self.weights = weights
        self.n_words = bags.n_words
        self.buckets = bags.buckets.astype(np.int32)
        self.owners = bags.owners.astype(np.int32)
        text_indices, word_indices, counts = bags.word_counts()
        self.examples = text_indices.astype(np.int32)
        self.words = word_indices.astype(np.int32)
        self.shares = (counts / np.maximum(bags.sums(), 1)[text_indices]).astype(
            np.float32
        )

    def slopes(self, margins: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
        """Return gradients of the summed cross-entropy with respect to bucket margins and bias."""
        word_margins = np.bincount(
            self.owners, margins.take(self.buckets), self.n_words
        )
        terms = self.shares * word_margins.take(self.words)
        mean_margins = np.bincount(self.examples, terms, len(self.labels))
        errors = self.weights * (_sigmoid(mean_margins + bias) - self.labels)
        word_grad = np.bincount(
            self.words, self.shares * errors.take(self.examples), self.n_words
        )
        return (
            np.bincount(self.buckets, word_grad.take(self.owners), NUM_BUCKETS),
            errors.sum(),
        )


@dataclass(frozen=True)
class SubwordSoftmax:
    """Two-class softmax over the mean of a text's subword embeddings.

    ``embeddings`` has one row per bucket. A text without subwords is scored by the bias alone.
    """

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return self.scorer()(texts)

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return ``probabilities`` as a callable small enough to serialize with every task."""
        # The layers are linear, so embeddings can be projected before averaging.
        margins = self.embeddings @ np.diff(self.weights).ravel()
        return partial(_predict_probabilities, margins, np.diff(self.bias))


def _predict_probabilities(
    margins: np.ndarray, bias: np.ndarray, texts: pa.Array
) -> np.ndarray:
    bags = SubwordBags(texts)
    return _sigmoid(
        bags.sums(margins[bags.buckets]) / np.maximum(bags.sums(), 1) + bias
    )


def compute_penalty_scales(
    doc_freqs: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Compute each bucket's penalty scale: the nonzero embedding norm that incurs unit penalty.

    ``doc_freqs`` holds each bucket's document frequency per class. The scale grows with the squared
    log-count ratio (following Wang and Manning, 2012), because a uniform penalty would let a text's
    many uninformative subwords fit its label as cheaply as the few discriminative ones.
    """
    class_priors = (class_sizes + 1) / (class_sizes.sum() + 2)
    log_ratios = np.diff(np.log(doc_freqs / class_priors + _PRIOR_EXAMPLES)).ravel()
    return _EMBEDDING_SCALE * (_MIN_PENALTY_SCALE + log_ratios**2 / 2)


def train_softmax(
    batches: Sequence[MiniBatch],
    penalty_scales: np.ndarray,
    dimensions: int,
    steps: int,
    penalty: float,
    seed: int,
) -> SubwordSoftmax:
    """Jointly train the embeddings and output layer with Adam on L2-regularized cross-entropy.

    ``steps`` is rounded up to whole epochs so that every batch is used equally often. With no
    training examples, the model predicts 0.5 for every text.
    """
    embeddings = np.zeros((dimensions, NUM_BUCKETS), np.float32)
    weights = (
        np.random.default_rng(seed).standard_normal((dimensions, 2), np.float32)
        / dimensions
    )
    bias = np.zeros(2, np.float32)
    # Update the embedding table one dimension at a time so each update fits in the CPU cache.
    parameters = [*embeddings, weights, bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    class_signs = np.array([-1, 1], np.float32)
    steps = math.ceil(steps / len(batches)) * len(batches) if batches else 0

    for step in range(1, steps + 1):
        projection = weights @ class_signs
        margins = penalty_scales * (projection @ embeddings)
        margin_grad, bias_grad = batches[step % len(batches)].slopes(
            margins, bias @ class_signs
        )
        bucket_grad = (len(batches) * penalty_scales * margin_grad).astype(np.float32)
        gradients = [
            *(
                coef * bucket_grad + penalty * row
                for coef, row in zip(projection, embeddings)
            ),
            np.outer(embeddings @ bucket_grad, class_signs) + penalty * weights,
            len(batches) * bias_grad * class_signs,
        ]
        learning_rate = _STEP * (1 - (step - 1) / steps)
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += (1 - _MEAN_DECAY) * (gradient - m)
            v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
            denominator = np.sqrt(v / (1 - _SQUARE_DECAY**step)) + 1e-8
            param -= learning_rate / (1 - _MEAN_DECAY**step) * m / denominator
    return SubwordSoftmax(
        (embeddings * penalty_scales.astype(np.float32)).T, weights, bias
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute an overflow-safe sigmoid: the softmax of two logits that differ by ``margins``."""
    return 0.5 + 0.5 * np.tanh(margins / 2)
