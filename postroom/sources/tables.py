"""Input tables, each stored as a Parquet file or folder named `<name>.parquet` under a common root."""

from pyspark.sql import DataFrame, SparkSession

from postroom.schemas import INPUT_TABLES, Schema, to_ddl
from postroom.session import set_utc_timezone
from postroom.sources.folders import Folder


def require_columns(spark: SparkSession, path: str, schema: Schema) -> None:
    """Raise if the table or a column is missing. With an explicit schema, Spark would fill the column with nulls."""
    actual_cols = spark.read.parquet(path).columns
    missing_cols = [name for name in schema if name not in actual_cols]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")


class Tables:
    """Provides access to input tables by name: `tables["email_index"]` or `tables.stream("mail_queue")`."""

    def __init__(self, spark: SparkSession, folder: str):
        set_utc_timezone(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            path = f"{self.folder}/{name}.parquet"
            schema = INPUT_TABLES[name]
            require_columns(self.spark, path, schema)
            self._opened[name] = self.spark.read.schema(to_ddl(schema)).parquet(path)
        return self._opened[name]

    def stream(self, name: str, **options: str) -> DataFrame:
        """Stream the table's existing rows, followed by any files that are added later."""
        require_columns(self.spark, f"{self.folder}/{name}.parquet", INPUT_TABLES[name])
        # The file source only accepts a single file through a glob; the braces form one that matches just this name.
        return Folder(self.spark, f"{self.folder}/{{{name}.parquet}}").stream(
            INPUT_TABLES[name], **options
        )


# A report's input: the root path of the input tables, or an existing `Tables` instance, such as a store's.
Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    return source if isinstance(source, Tables) else Tables(spark, source)
