import pytest

from postroom.operators.skew import HEAVY_ROWS_SETTING
from postroom.session import build_session, settings
from postroom.streaming.running import STATE_PARTITIONS_KEY

# The suite runs thousands of tiny jobs, too short to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            STATE_PARTITIONS_KEY: "2",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_pieces(spark):
    """Lower the skew threshold and Arrow batch size so small groups count as skewed and span several batches."""
    with settings(
        spark,
        {HEAVY_ROWS_SETTING: "3", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        yield
