"""Table size estimation and hot key detection for choosing a shuffle strategy.

These checks affect only the query plan. All rows are processed and the result is the same.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, xxhash64

# Maps each hot key's ``xxhash64`` to the number of slices to split its rows into.
HotKeys = Mapping[int, int]

# A key is hot when it has more rows than this.
SLICE_ROWS = 50_000

# Target rows per shuffle partition, small enough for a task to sort or group in memory.
TASK_ROWS = 2**20

# Skip sampling below this size on disk: no key can be large enough to cause a straggler task.
SMALL_TABLE_BYTES = 2 * 2**20

# Keys beyond this limit each hold under 0.01% of the rows and are left to adaptive execution.
_MAX_HOT_KEYS = 10_000
_MAX_SLICES = 4096
_SAMPLES_PER_SLICE = 50


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Return the most frequent keys whose estimated row count exceeds ``SLICE_ROWS``."""
    return sample_keys(df, keys)[0] if should_sample(df) else {}


def sample_keys(df: DataFrame, keys: Sequence[str]) -> tuple[HotKeys, int]:
    """Estimate the hot keys and the shuffle partition count from a single sample."""
    fraction = _SAMPLES_PER_SLICE / SLICE_ROWS
    sample_df = (
        df.select(*keys).sample(fraction, seed=0).select(xxhash64(*keys).alias("key"))
    )
    frequent_df = (
        sample_df.rollup("key").count().filter(f"count > {_SAMPLES_PER_SLICE}")
    )
    key_counts = dict(
        frequent_df.orderBy(desc("count")).limit(_MAX_HOT_KEYS + 1).collect()
    )
    num_partitions = math.ceil(key_counts.pop(None, 0) / fraction / TASK_ROWS)
    hot_keys = {
        key: min(math.ceil(count / _SAMPLES_PER_SLICE), _MAX_SLICES)
        for key, count in key_counts.items()
    }
    # Round up to a multiple of the core count to keep all cores busy.
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return hot_keys, max(math.ceil(num_partitions / num_cores), 1) * num_cores


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large table by ``keys`` into bounded-size partitions, unless a key is hot.

    Downstream aggregations and windows that include those keys then reuse this shuffle. Otherwise
    the input is returned unchanged, and each aggregation combines map-side before it shuffles.
    """
    if not should_sample(df):
        return df
    hot_keys, num_partitions = sample_keys(df, keys)
    return df if hot_keys else df.repartition(num_partitions, *keys)


def repartition_merging_hot_keys(
    df: DataFrame, keys: Sequence[str], pre_aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition a large table by ``keys`` into bounded-size partitions, even with hot keys.

    Rows with hot keys first go through ``pre_aggregate``. It must preserve the columns, leave few
    rows per key, and be an aggregation that the caller later applies to all rows anyway.
    """
    if not should_sample(df):
        return df
    hot_keys, num_partitions = sample_keys(df, keys)
    if hot_keys:
        is_hot = xxhash64(*keys).isin(list(hot_keys))
        df = df.filter(~is_hot).unionByName(pre_aggregate(df.filter(is_hot)))
    return df.repartition(num_partitions, *keys)


def fits_broadcast(df: DataFrame, growth_factor: int = 1) -> bool:
    """Return whether the estimated size times ``growth_factor`` fits the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return not df.isStreaming and growth_factor * _estimated_bytes(df) <= threshold


def should_sample(df: DataFrame) -> bool:
    """Return whether ``df`` is a batch table large enough for the shuffle strategy to matter."""
    return not df.isStreaming and _estimated_bytes(df) >= SMALL_TABLE_BYTES


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
