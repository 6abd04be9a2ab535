"""Cumulative counts per entity and date, and the increments between consecutive reports.

Rows are first deduplicated by entity and date, so each window partition holds at most one row per
calendar day, regardless of how many input rows the entity has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    last,
    sequence,
    struct,
    when,
)

from epitally.operators.skew import repartition_merging_hot_keys


def merge_reports(
    rows: DataFrame, entity: Sequence[str], counts: Sequence[str], date: str = "date"
) -> DataFrame:
    """Return the maximum of each count per entity and date, dropping rows with null keys."""
    keys = [*entity, date]
    return (
        rows.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*(F.max(c).alias(c) for c in counts))
    )


def with_increments(
    reports_df: DataFrame,
    entity: Sequence[str],
    counts: Sequence[str],
    date: str = "date",
) -> DataFrame:
    """Add ``new_<count>`` to merged reports: the difference from the previous report's count.

    The increment is null on an entity's first date and when either count is null. Decreases stay
    negative, and increments are not adjusted for gaps between dates.
    """
    window = Window.partitionBy(*entity).orderBy(date)
    return reports_df.withColumns(
        {f"new_{c}": col(c) - lag(c).over(window) for c in counts}
    )


def increments(
    rows: DataFrame, entity: Sequence[str], counts: Sequence[str], date: str = "date"
) -> DataFrame:
    """Merge raw rows into reports and add their increments."""
    merge = partial(merge_reports, entity=entity, counts=counts, date=date)
    rows = rows.select(*entity, date, *counts).dropna(subset=[*entity, date])
    return with_increments(
        merge(repartition_merging_hot_keys(rows, entity, merge)), entity, counts, date
    )


def mean_increments(
    rows: DataFrame, entity: Sequence[str], counts: Sequence[str], date: str = "date"
) -> DataFrame:
    """Return each count's mean increment per entity, keeping the count's column name.

    The aggregation reuses the window's partitioning and adds no shuffle.
    """
    return mean_of_increments(increments(rows, entity, counts, date), entity, counts)


def mean_of_increments(
    increments_df: DataFrame, entity: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Return each count's mean increment per entity from existing ``new_<count>`` columns."""
    return increments_df.groupBy(*entity).agg(
        *(avg(f"new_{c}").alias(c) for c in counts)
    )


def per_calendar_day(
    rows: DataFrame, entity: Sequence[str], counts: Sequence[str], date: str = "date"
) -> DataFrame:
    """Resample to daily ``new_<count>`` values from each entity's first report through its last.

    The change between two consecutive non-null values is spread evenly over the days after the
    first, up to and including the second. Days outside any such interval are null.
    """
    reports_df = merge_reports(rows, entity, counts, date)
    ascending_window = Window.partitionBy(*entity).orderBy(date)
    preceding_window = ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    descending_window = Window.partitionBy(*entity).orderBy(desc(date))
    daily_rates = []
    for count in counts:
        observation = struct(
            col(count).cast("decimal(20)").alias("value"), col(date).alias("day")
        )
        last_non_null = last(
            when(col(count).isNotNull(), observation), ignorenulls=True
        )
        start = last_non_null.over(preceding_window)
        end = last_non_null.over(descending_window)
        delta = (end["value"] - start["value"]).cast("double")
        daily_rates.append(
            (delta / datediff(end["day"], start["day"])).alias(f"new_{count}")
        )
    first_day = coalesce(date_add(lag(date).over(ascending_window), 1), date).alias(
        "first_day"
    )
    intervals_df = reports_df.select(*entity, date, first_day, *daily_rates)
    return intervals_df.withColumn(date, explode(sequence("first_day", date))).drop(
        "first_day"
    )
