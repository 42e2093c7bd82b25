"""Relational tables that expose the gold layer to reporting tools."""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from postroom.sources.folders import Folder

TABLE_NAME = "email_daily_summary"


class CatalogTable:
    """A table in the Spark catalog, which requires no database server."""

    def __init__(self, spark: SparkSession, name: str = TABLE_NAME):
        self.spark = spark
        self.name = name

    @classmethod
    def inside(cls, folder: Folder) -> "CatalogTable":
        """Create a database at `folder` if needed, named using a hash of the path, and return its reporting table."""
        database = f"postroom_{hashlib.sha256(folder.path.encode()).hexdigest()[:12]}"
        folder.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{path}}",
            path=folder.path,
        )
        return cls(folder.spark, f"{database}.{TABLE_NAME}")

    def overwrite(self, df: DataFrame) -> None:
        df.coalesce(1).write.saveAsTable(self.name, format="parquet", mode="overwrite")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


class JdbcTable:
    """A table in any database with a JDBC driver on the classpath. `options` are passed to Spark's JDBC source."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str = TABLE_NAME,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"url": url, "dbtable": name, **(options or {})}

    def overwrite(self, df: DataFrame) -> None:
        # The table is small (one row per day), so coalesce to insert it over one connection in a single transaction.
        df.coalesce(1).write.save(format="jdbc", mode="overwrite", **self.options)

    def read(self) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self.options)


ReportingTable = CatalogTable | JdbcTable
