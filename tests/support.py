"""Helpers for comparing Spark results with DuckDB and NumPy."""

import io
import re
from contextlib import contextmanager, redirect_stdout

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tests.made_up_tables import STORED_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in STORED_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.schema.names if name not in float_cols]
    sort_cols = (
        col for col in exact_cols + float_cols if not pa.types.is_list(actual[col].type)
    )
    sort_keys = [(name, "ascending") for name in sort_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_cols).to_pydict() == expected.select(exact_cols).to_pydict()
    )
    pd.testing.assert_frame_equal(
        actual.select(float_cols).to_pandas(),
        expected.select(float_cols).to_pandas(),
        rtol=1e-9,
        atol=1e-12,
    )


def collect_sorted_tuples(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect rows as tuples, sorted by ``order_by`` (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(order_by or df.columns)).collect()]


def examples(spark: SparkSession, x: np.ndarray, y: np.ndarray, ids=None) -> DataFrame:
    """Build classifier input from a feature matrix and labels; ``ids`` defaults to row indices."""
    columns = {
        "id": pa.array(np.arange(len(y)) if ids is None else ids),
        "features": pa.array(np.asarray(x, float).tolist(), pa.list_(pa.float64())),
        "label": pa.array(np.asarray(y, np.int32)),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_column(df: DataFrame, column: str, order_by: str = "id") -> np.ndarray:
    """Collect a column as a NumPy array, sorted by ``order_by``."""
    return df.select(order_by, column).toArrow().sort_by(order_by)[column].to_numpy()


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame, substring: str = "") -> float:
    """Run a query and sum the row counts of shuffles whose description contains ``substring``."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    plan = output.getvalue()
    shuffles = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+).*\n.* Exchange \((\d+)\)", plan
    )
    descriptions = dict(re.findall(r"\((\d+)\) Exchange\n.*\n(.*)", plan))
    counts = [
        float(count)
        for count, node_id in shuffles
        if substring in descriptions[node_id]
    ]
    assert counts
    return sum(counts)


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
