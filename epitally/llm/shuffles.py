"""Shuffle utilities shared by the corpus operators: salting, checkpointing and bounded sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from epitally.sources.storage import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count, which is also the most salt buckets a hot key needs."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_column(rows: DataFrame, column: str) -> Column:
    """Return a salt that distributes rows evenly by ``column`` and is stable across task retries."""
    return pmod(xxhash64(column), lit(get_shuffle_partitions(rows))).cast("int")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Use only for configs that don't affect results."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and have Spark clean up the upstream shuffle files.

    Those files are no longer needed, but would otherwise fill local disks until the JVM runs
    garbage collection.
    """
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        # A DataFrame reads this config at creation time, so create a new one.
        return materialize(rows.select("*"))


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str = "doc_id",
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window function but salted to avoid skew.

    Specify each aggregate as ``name=(F.sum, column)``; ``F.min`` and ``F.max`` are also supported.
    Groups are salted by ``spread_by``, and only one partial aggregate per salt bucket is merged.
    The keys must not be null, and ``rows`` is read twice.
    """
    salted = rows.withColumn("slice", salt_column(rows, spread_by))
    partial_totals = salted.groupBy(*keys, "slice").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partial_totals.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted.join(group_totals, [*keys, "slice"]).drop("slice")


def bounded_sample(rows: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Deterministically sample up to ``size`` rows by taking the lowest hashes of ``key``."""
    scaled_hash = shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2.0**53
    # Prefilter so that tasks don't each send ``size`` rows to the final merge.
    candidates = rows.filter(scaled_hash < (2 * size + 100) / max(rows.count(), 1))
    return candidates.orderBy(scaled_hash, key).limit(size)
