"""Top-N rows of a table or of each group, without sorting all rows in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based rank as the first column.

    Each task keeps only its local top rows, so the ranking window sees at most ``n`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_column), "*")


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank.

    Spark applies the limit within each task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)
