"""Upsert a feed of versioned updates into existing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from epitally.operators.joins import lookup_join


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the entire latest row for each key by ``version_cols``, including null values."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*version_cols)).alias("winner")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "winner.*")


def apply_upserts(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Replace all original rows of each updated key with its latest version, inserting new keys.

    ``version_cols`` must be null in original rows, and updates must have non-null keys. Applying
    updates incrementally, in any order and with duplicates, gives the same result as applying them
    all at once. Rows without an update are preserved, including duplicates.
    """
    is_update = col(version_cols[0]).isNotNull()
    updates_df = df.filter(is_update)
    unchanged_df = lookup_join(
        df.filter(~is_update), updates_df.select(*keys).distinct(), keys, "left_anti"
    )
    return unchanged_df.unionByName(
        latest_per_key(updates_df, keys, version_cols)
    ).select(*df.columns)
