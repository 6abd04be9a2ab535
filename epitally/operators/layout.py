"""Partition a large table once for both joins by group and aggregations by group member.

A join on state and date would spread each county across all tasks, so a subsequent aggregation by
county would shuffle a partial result per county and task. This layout keeps each group in one
partition, splits hot groups by member, and spreads a member's rows only if it is itself hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from epitally.operators.skew import find_hot_keys, sample_keys, should_sample
from epitally.session import create_small_dataframe


class PartitionLayout:
    """A skew-aware partitioning of ``df``, sized by row count. Small tables are left unchanged.

    A grouping that includes ``keys`` needs no further shuffle. The input must produce the same
    rows whenever it is recomputed.
    """

    def __init__(self, df: DataFrame, group_column: str, member_column: str):
        self.rows, self.keys = df, []
        if not should_sample(df):
            return
        self._group = group_column
        self._member = member_column
        self._schema = df.schema
        self._hot, self._parts = sample_keys(df, [group_column])
        self._hot_members = (
            list(find_hot_keys(df, [group_column, member_column])) if self._hot else []
        )
        salt_hash = self._hash(group_column, member_column)
        if self._hot_members:
            # The input partition id spreads even identical rows and is stable across task retries.
            row_hash = xxhash64(spark_partition_id(), *df.columns)
            salt_hash = when(salt_hash.isin(self._hot_members), row_hash).otherwise(
                salt_hash
            )
        self.rows = self._dealt(df, pmod(salt_hash, "slices"))
        self.keys = ["part"]

    def join(
        self,
        df: DataFrame,
        other_df: DataFrame,
        join_keys: Sequence[str],
        hint: str = "merge",
    ) -> DataFrame:
        """Inner-join on keys that include the group column, shuffling only ``other_df``.

        ``df`` must be this layout's ``rows``, or be derived from them without repartitioning.
        """
        if not self.keys:
            return df.join(other_df, list(join_keys))
        salts = expr("sequence(0L, slices - 1)")
        if self._member in join_keys:
            member_hash = self._hash(self._group, self._member)
            member_salt = array(pmod(member_hash, "slices"))
            salts = when(member_hash.isin(self._hot_members), salts).otherwise(
                member_salt
            )
        return df.join(
            self._dealt(other_df, explode(salts)).hint(hint), [*join_keys, *self.keys]
        )

    def _dealt(self, df: DataFrame, salt: Column) -> DataFrame:
        """Repartition by group and salt, giving each of a group's salts a different partition."""
        group_hash = self._hash(self._group)
        salted_df = df.withColumn("group_slice", lit(0))
        if self._hot:
            salt_counts = (
                (key, min(num_salts, self._parts))
                for key, num_salts in self._hot.items()
            )
            # Safe to broadcast: the number of hot keys is bounded for any table size.
            salt_counts_df = broadcast(
                create_small_dataframe(
                    df.sparkSession, salt_counts, "hot_key LONG, slices LONG"
                )
            )
            salted_df = (
                df.join(salt_counts_df, group_hash == col("hot_key"), "left")
                .withColumn("slices", expr("coalesce(slices, 1)"))
                .withColumn("group_slice", salt)
            )
        partition_id = (
            pmod(group_hash, self._parts) + col("group_slice")
        ) % self._parts
        assigned_df = salted_df.select(
            *df.columns, partition_id.cast("int").alias("part")
        )
        return assigned_df.repartitionById(self._parts, "part")

    def _hash(self, *keys: str) -> Column:
        """Hash the keys cast to the layout's schema, since a value's hash depends on its type."""
        return xxhash64(
            *(col(key).try_cast(self._schema[key].dataType) for key in keys)
        )
