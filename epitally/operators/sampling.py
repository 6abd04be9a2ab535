"""Deterministic splits and samples based on a key hash, independent of row order and partitioning.

The same rows are selected across task retries, reruns and cluster sizes.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, struct, when

from epitally.functions.expressions import named_columns, quoted
from epitally.session import create_small_dataframe

_DIGITS_PER_PASS = 3


def with_split(
    df: DataFrame,
    key: str,
    test_fraction: float = 0.5,
    seed: int = 42,
    sort_limit: int = 100_000,
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``test_fraction`` of the rows, rounded up, else 'train'.

    The test rows are those with the lowest MD5 of ``<seed>:<key>``. To avoid a full sort or
    shuffle, counts per hash prefix narrow the search for the last test row to at most
    ``sort_limit`` candidates, and each row is then compared with that boundary. The key must be
    unique and non-null.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"test_fraction must be from 0 to 1, got {test_fraction}")
    sort_key = expr(
        f"named_struct('digest', {_digest(key, seed)}, 'key', {quoted(key)})"
    )
    sort_keys_df = df.select(sort_key.alias("place")).select("place.*")
    boundary = _find_split_boundary(
        sort_keys_df, Fraction(str(test_fraction)), sort_limit
    )
    is_test = lit(False) if boundary is None else sort_key <= boundary
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def with_position(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """Add ``position``: each row's 0-based index in the hash order used by ``with_split``.

    The window is partitioned by thousands of hash prefixes, so no single task numbers all rows.
    """
    hashed_df = df.select("*", *named_columns(digest=_digest(key, seed)))
    prefix_counts = dict(sorted(_count_by_prefix(hashed_df, "").items()))
    offsets = zip(prefix_counts, accumulate(prefix_counts.values(), initial=0))
    offsets_df = broadcast(
        create_small_dataframe(
            df.sparkSession, offsets, "prefix STRING, earlier BIGINT"
        )
    )
    row_number_sql = (
        f"row_number() OVER (PARTITION BY prefix ORDER BY digest, {quoted(key)})"
    )
    return hashed_df.join(
        offsets_df, expr(f"left(digest, {_DIGITS_PER_PASS}) = prefix")
    ).select(
        *map(quoted, df.columns),
        *named_columns(position=f"earlier + {row_number_sql} - 1"),
    )


def _digest(key: str, seed: int) -> str:
    return f"md5(concat('{seed:d}:', {quoted(key)}))"


def _find_split_boundary(
    sort_keys_df: DataFrame, fraction: Fraction, sort_limit: int
) -> Column | None:
    """Return the last ``(digest, key)`` in the first ``fraction`` of rows, or ``None`` if empty."""
    prefix_counts = _count_by_prefix(sort_keys_df, "")
    rank = math.ceil(fraction * sum(prefix_counts.values()))
    if rank == 0:
        return None
    while True:
        for prefix, count in sorted(prefix_counts.items()):
            if rank <= count:
                break
            rank -= count
        if count <= sort_limit or len(prefix) == 32:
            break
        prefix_counts = _count_by_prefix(sort_keys_df, prefix)
    candidates_df = sort_keys_df.filter(f"startswith(digest, '{prefix}')").orderBy(
        "digest", "key"
    )
    boundary = candidates_df.offset(rank - 1).first()
    return struct(lit(boundary.digest).alias("digest"), lit(boundary.key).alias("key"))


def _count_by_prefix(hashed_df: DataFrame, prefix: str) -> dict[str, int]:
    extended_prefix = expr(f"left(digest, {len(prefix) + _DIGITS_PER_PASS})")
    return dict(
        hashed_df.filter(f"startswith(digest, '{prefix}')")
        .groupBy(extended_prefix)
        .count()
        .collect()
    )


def hash_sample(
    df: DataFrame, key: str, size: int, total_rows: int, seed: int = 42
) -> DataFrame:
    """Return the first ``size`` rows in key hash order, out of approximately ``total_rows``.

    A pre-filter drops hashes that are far too large to qualify, so the tasks emit little more
    than twice ``size`` rows in total, regardless of the number of tasks.
    """
    normalized_hash_sql = (
        f"shiftrightunsigned(xxhash64({seed:d}, {quoted(key)}), 11) / {2**53}D"
    )
    threshold = (2 * size + 64) / max(total_rows, 1)
    return (
        df.filter(f"{normalized_hash_sql} < {threshold}D")
        .orderBy(expr(normalized_hash_sql), key)
        .limit(size)
    )
