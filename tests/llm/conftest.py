import pytest

from postroom.session import settings


@pytest.fixture
def small_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic query plans for large tables."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
