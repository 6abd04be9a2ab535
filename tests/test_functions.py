"""Test scalar and aggregate expressions against Python and NumPy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from epitally.functions import aggregates, arithmetic
from epitally.functions.expressions import (
    double_literal,
    named_columns,
    quoted,
    string_literal,
)
from epitally.functions.moments import Moments
from tests.support import settings


def evaluate(spark, *expressions):
    return list(spark.sql(f"SELECT {', '.join(expressions)}").first())


@pytest.mark.parametrize("places", [0, 2, 4, 10])
def test_round_half_even_matches_python_round(spark, places):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [
            np.divide.outer(np.arange(-40, 200), np.arange(1, 801)).ravel(),
            (np.arange(-5000, 5000) + 0.5) / 10**places,
            rng.normal(size=20_000) * 10.0 ** rng.integers(-12, 20, 20_000),
            [1 / 20_000, 5e-324, 1e308, math.inf],
        ]
    )
    df = spark.createDataFrame(pa.table({"x": values}))
    rounded = df.select(
        "x", *named_columns(r=arithmetic.round_half_even("x", places))
    ).toArrow()
    assert rounded["r"].to_pylist() == [
        round(x, places) for x in rounded["x"].to_pylist()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratios_handle_zero_denominators_and_nulls(spark, ansi):
    operands = [
        ("1", "4"),
        ("1", "0"),
        ("int(NULL)", "0"),
        ("int(NULL)", "4"),
        ("1", "int(NULL)"),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        ratios = evaluate(spark, *(arithmetic.ratio(*pair) for pair in operands))
        guarded_ratios = evaluate(
            spark, *(arithmetic.guarded_ratio(*pair) for pair in operands)
        )
    assert ratios == [0.25, None, None, None, None]
    assert guarded_ratios == [0.25, 0.0, 0.0, None, None]


def test_ratio_percent_rounds_before_scaling(spark):
    assert evaluate(spark, arithmetic.ratio_percent("3", "160")) == [0.0187 * 100]


def test_non_finite_values_become_null(spark):
    values = [1e308, -0.1, math.nan, math.inf, -math.inf, None]
    cleaned = evaluate(
        spark, *(arithmetic.finite_or_null(double_literal(x)) for x in values)
    )
    assert cleaned == [1e308, -0.1, None, None, None, None]


def test_quoting_preserves_identifiers_and_string_literals(spark):
    text = "it's a `name`. \\n ${not.a.setting}"
    df = spark.range(1).select(*named_columns(**{text: string_literal(text)}))
    assert df.columns == [text]
    assert df.selectExpr(quoted(text)).first()[0] == text


def test_constant_values_have_exact_mean_and_zero_std_across_partitions(spark):
    df = spark.range(1003, numPartitions=7).selectExpr(
        "id % 41 AS key", "0.1D * (id % 41) AS x"
    )
    pooled = Moments("3", "x", "0D").pooled()
    agg_exprs = named_columns(
        value="first(x)",
        mean=aggregates.mean("x"),
        std=aggregates.sample_std("x"),
        pooled_mean=pooled.mean,
        pooled_std=pooled.sample_std,
    )
    for row in df.groupBy("key").agg(*agg_exprs).collect():
        assert (
            (row.mean, row.std) == (row.pooled_mean, row.pooled_std) == (row.value, 0)
        )


@pytest.mark.parametrize("center", [0, 1e8])
def test_pooled_moments_match_numpy_on_repeated_values(spark, center):
    rng = np.random.default_rng(1)
    values = center + rng.normal(size=600)
    weights = rng.integers(1, 60, 600)
    df = spark.createDataFrame(pa.table({"x": values, "part": weights})).repartition(5)
    pooled = Moments.from_columns("x").repeated("part").pooled()
    summary = (
        df.groupBy("part")
        .agg(*Moments.of("x").to_columns("x"))
        .agg(*named_columns(n=pooled.n, mean=pooled.mean, std=pooled.sample_std))
        .first()
    )
    repeated = np.repeat(values, weights)
    assert summary.n == len(repeated)
    assert summary.mean == pytest.approx(repeated.mean(), rel=1e-12)
    assert summary.std == pytest.approx(repeated.std(ddof=1), rel=1e-7)
