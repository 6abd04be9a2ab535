"""Test jobs with exact results against reference SQL on realistic, edge-case and empty tables."""

import numpy as np
import pytest

from epitally.plans import (
    features,
    trends,
    trends_sql,
)
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_daily_curves_match_sql_within_cancellation_error(spark, data_dir):
    sort_keys = [(name, "ascending") for name in ("scope", "state", "date")]
    actual = (
        trends.compute_epidemic_curves(spark, data_dir).toArrow().sort_by(sort_keys)
    )
    expected = run_sql(trends_sql.DAILY_CURVES, data_dir).sort_by(sort_keys)
    assert_same_rows(actual.select([0, 1, 2]), expected.select([0, 1, 2]))
    assert actual.schema.names == expected.schema.names
    for actual_col, expected_col in zip(actual.columns[3:], expected.columns[3:]):
        max_magnitude = np.nanmax(np.abs(expected["new_cases"].to_numpy()), initial=1)
        np.testing.assert_allclose(
            actual_col, expected_col, rtol=1e-9, atol=1e-14 * max_magnitude
        )
