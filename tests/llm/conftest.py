"""Spark session configuration for the corpus tests."""

import pytest

from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def three_partitions(spark):
    """Force multiple shuffle partitions and disable auto-broadcast joins to mimic large tables."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield
