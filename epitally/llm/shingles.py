"""Task-local helpers for word shingling, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import xxhash

from epitally.llm import arrays

# Maximum number of cells in an intermediate matrix.
_MAX_MATRIX_CELLS = 2**20


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles of ``shingle_size`` words.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer words produces a
    single shingle, and a text with no words produces none.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingles = np.sort(
        arrays.sliding_reduce(
            arrays.combine_hashes, hashes, min(shingle_size, len(hashes))
        )
    )
    return shingles[arrays.run_start_mask(shingles)]


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a shingle set, with one permutation per odd multiplier."""
    values = shingles.astype(np.uint32)
    signature = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(values), 1024):
        permuted = np.multiply.outer(multipliers, values[start : start + 1024])
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature.view(np.int32)


def find_similar_groups(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield the indices of each connected component of similar sets, excluding singletons.

    Two sets are adjacent if their exact Jaccard similarity is at least ``threshold``.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    # Test intersection / (a + b - intersection) >= p / q using integer arithmetic.
    p, q = threshold.as_integer_ratio()
    rows = zip(sizes, _intersection_sizes(sets, sizes), strict=True)
    adjacency = np.stack(
        [
            intersection * np.int64(p + q) >= p * (size + sizes)
            for size, intersection in rows
        ]
    )
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        component = np.zeros(len(sets), bool)
        frontier = adjacency[unvisited.argmax()]
        while frontier.any():
            component |= frontier
            frontier = adjacency[frontier].any(axis=0) & ~component
        unvisited &= ~component
        yield np.flatnonzero(component)


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    The incidence matrix only includes shingles that occur in more than one set.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_run_start = arrays.run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)), np.int32)
    num_columns = columns.max(initial=-1) + 1
    block_width = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, num_columns, block_width):
        low, high = np.searchsorted(columns, [start, start + block_width])
        incidence = np.zeros(
            (len(sets), min(block_width, num_columns - start)), np.float32
        )
        incidence[rows[low:high], columns[low:high] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersections, sizes)
    return intersections
