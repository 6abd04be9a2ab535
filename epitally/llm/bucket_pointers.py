"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from epitally.llm.arrays import run_start_mask

# N-gram length for the initial buckets: the number of bytes that fit in one sort key.
_GRAM_BYTES = 8


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the bucket's start index in the suffix array for each suffix of >= ``depth`` bytes.

    Two suffixes share a pointer if and only if their first ``depth`` bytes are equal; otherwise
    the pointers give their sort order. The input is read only to build the initial buckets. Each
    bucket with multiple suffixes is then sorted by the pointers at later offsets of those
    suffixes, and the pointers are updated in place for the next pass.
    """
    size = len(data)
    pointers = np.zeros(size + depth, np.int64)
    pointer_bits = max(size.bit_length(), 1)
    prefix_length = min(_GRAM_BYTES, depth)
    tied_suffixes = _refine_buckets(
        pointers, np.arange(size), _encode_ngrams(data, prefix_length)
    )
    while prefix_length < depth and len(tied_suffixes):
        steps = range(1, 63 // pointer_bits)
        offsets = sorted(
            {min(step * prefix_length, depth - prefix_length) for step in steps}
        )
        keys = pointers[tied_suffixes]
        for offset in offsets:
            keys = keys << pointer_bits | pointers[tied_suffixes + offset]
        tied_suffixes = _refine_buckets(pointers, tied_suffixes, keys)
        prefix_length += offsets[-1]
    return pointers[: max(size - depth + 1, 0)]


def _encode_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Encode the first ``length`` bytes of each suffix as an integer."""
    padded = np.concatenate([data, np.zeros(_GRAM_BYTES, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    return words >> np.uint64(8 * (_GRAM_BYTES - length))


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split whole buckets by ``keys``, update their pointers and return the suffixes still tied."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    old_pointers = pointers[suffixes]
    indices = np.arange(len(suffixes))
    is_bucket_start = run_start_mask(keys[order])
    new_start = np.maximum.accumulate(indices * is_bucket_start)
    old_start = np.maximum.accumulate(indices * run_start_mask(old_pointers))
    pointers[suffixes] = old_pointers + new_start - old_start
    return suffixes[~(is_bucket_start & np.roll(is_bucket_start, -1))]
