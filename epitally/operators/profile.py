"""Single-pass table profiling with one output row per column."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from epitally.functions.aggregates import mean, sample_std
from epitally.functions.expressions import named_columns, quoted, string_literal


def summarise_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, sum, min, max, range, mean and sample standard deviation, ignoring nulls."""
    return _aggregate_per_column(
        df,
        columns,
        lambda column: {
            "n": f"count({column})",
            "total": f"sum({column})",
            "min_value": f"min({column})",
            "max_value": f"max({column})",
            "value_range": f"max({column}) - min({column})",
            "mean": mean(column),
            "std": sample_std(column),
        },
    )


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.05
) -> DataFrame:
    """Return the exact non-null count ``n`` and a HyperLogLog distinct count ``estimate``."""
    return _aggregate_per_column(
        df,
        columns,
        lambda column: {
            "n": f"count({column})",
            "estimate": f"approx_count_distinct({column}, {relative_error})",
        },
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact counts of rows, nulls and distinct non-null values."""
    return _aggregate_per_column(
        df,
        columns,
        lambda column: {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "distinct_count": f"count(DISTINCT {column})",
        },
    )


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], dict[str, str]],
) -> DataFrame:
    structs = []
    for name in columns:
        fields = {"column_name": string_literal(name), **build_aggregates(quoted(name))}
        structs.append(
            f"struct({', '.join(f'{sql} AS {alias}' for alias, sql in fields.items())})"
        )
    return df.agg(*named_columns(records=f"array({', '.join(structs)})")).selectExpr(
        "inline(records)"
    )
