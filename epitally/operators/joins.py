"""Skew-resistant equi-joins that salt hot keys, regardless of the session configuration.

Adaptive query execution splits a skewed partition only above a compressed-size threshold, which
duplicate rows are slow to reach, and never when one side is an aggregate on the join keys. Tables
are sampled for hot keys only when neither side is small enough for Spark to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from epitally.functions.expressions import named_columns
from epitally.operators.skew import HotKeys, fits_broadcast, find_hot_keys
from epitally.session import create_small_dataframe

# Approximate ratio of in-memory hash table size to compressed file size.
IN_MEMORY_SIZE_FACTOR = 10


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    If ``df`` is expensive to compute, pass a cheaper ``keyed_like`` to sample for hot keys.
    """
    if fits_broadcast(lookup_df, IN_MEMORY_SIZE_FACTOR):
        return df.join(lookup_df, list(join_keys), how)
    hot_keys = find_hot_keys(df if keyed_like is None else keyed_like, join_keys)
    return salted_join(df, lookup_df, join_keys, hot_keys, how=how)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    right_like: DataFrame | None = None,
) -> DataFrame:
    """Inner-join two DataFrames that may both have duplicate and skewed join keys.

    If ``right`` is expensive to compute, pass a cheaper ``right_like`` to sample for hot keys.
    """
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, list(join_keys))
    right_hot_keys = find_hot_keys(
        right if right_like is None else right_like, join_keys
    )
    return salted_join(
        left, right, join_keys, find_hot_keys(left, join_keys), right_hot_keys
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys | None = None,
    how: str = "inner",
) -> DataFrame:
    """Compute ``left.join(right, join_keys, how)``, salting each side's hot keys.

    Matching rows on the other side are replicated once per salt value. Without hot keys this is a
    plain join. The right side can be salted only in an inner join, and a salted side must produce
    the same rows whenever it is recomputed.
    """
    if how not in (
        ["inner"] if right_hot_keys else ["inner", "left", "left_semi", "left_anti"]
    ):
        raise ValueError(f"copying rows would change the result of this {how} join")
    salt_columns = []
    if left_hot_keys:
        salt_columns.append("left_slice")
        left, right = _salt_and_replicate(
            left, right, join_keys, left_hot_keys, "left_slice"
        )
    if right_hot_keys:
        salt_columns.append("right_slice")
        right, left = _salt_and_replicate(
            right, left, join_keys, right_hot_keys, "right_slice"
        )
    return left.join(right, [*join_keys, *salt_columns], how).drop(*salt_columns)


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    hot_keys: HotKeys,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each row of ``skewed_df`` and replicate ``other_df`` rows for every salt of their key."""
    # Safe to broadcast: ``find_hot_keys`` returns a bounded number of keys for any table size.
    salt_counts_df = broadcast(
        create_small_dataframe(
            skewed_df.sparkSession, hot_keys.items(), "hot_key LONG, slices LONG"
        )
    )
    # Cast first, because equal keys have equal hashes only if their types match.
    key_hash = xxhash64(
        *(col(key).try_cast(skewed_df.schema[key].dataType) for key in join_keys)
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(salt_counts_df, key_hash == col("hot_key"), "left")
        return joined_df.select("*", *named_columns(**{salt_column: salt_sql})).drop(
            "hot_key", "slices"
        )

    # Hashing the input partition id spreads even identical rows and, unlike a random number or a
    # row's position, is stable across task retries.
    row_salt_sql = "pmod(xxhash64(spark_partition_id(), *), coalesce(slices, 1))"
    all_salts_sql = "explode(sequence(0L, coalesce(slices, 1) - 1))"
    return add_salt(skewed_df, row_salt_sql), add_salt(other_df, all_salts_sql)
