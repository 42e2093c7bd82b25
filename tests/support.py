"""Test helpers for building small tables and comparing results."""

import math
import os
import re
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postroom.schemas import INPUT_TABLES, Schema, to_ddl
from postroom.sources.folders import Folder
from postroom.sources.store import Store
from postroom.sources.tables import Tables


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def _to_arrow_table(schema: Schema, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def create_df(spark: SparkSession, schema: Schema, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the rows, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), to_ddl(schema))


def write_rows(path: Path, schema: Schema, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the directory path. Unspecified tables are empty."""
    for name, schema in INPUT_TABLES.items():
        write_rows(directory / f"{name}.parquet", schema, tables.get(name, []))
    return str(directory)


def create_store(spark: SparkSession, base_dir: Path, **tables: list[dict]) -> Store:
    return Store(
        Folder(spark, base_dir / "store"),
        Tables(spark, write_tables(base_dir / "tables", **tables)),
    )


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[dict]:
    rows = df.toArrow().to_pylist()
    return sorted(
        rows, key=lambda row: _sort_key([row[name] for name in sort_cols] or row)
    )


def collect_column(df: DataFrame, col_name: str, *sort_cols: str) -> list:
    return [
        row[col_name] for row in collect_sorted_rows(df, *(sort_cols or [col_name]))
    ]


def query_duckdb(input_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    return (
        (0,)
        if value is None
        else (1, round(value, 5) if isinstance(value, float) else value)
    )


def same(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and same(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(same, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=2e-7, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not same(actual_row[name], expected_row[name])
        }
        assert not differences, f"(got, expected) {differences} in {actual_row}"
    assert len(actual) == len(expected)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested loop join, row-at-a-time Python UDF or unpartitioned window."""
    plan = get_query_plan(df, "simple")
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    df = create_df(
        spark,
        {"place": "int", "value": data_type},
        [{"place": i, "value": v} for i, v in enumerate(values)],
    )
    return collect_column(
        df.select("place", expression(df.value).alias("result")), "result", "place"
    )
