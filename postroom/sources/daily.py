"""Date-partitioned tables, such as the gold layer and the daily quality reports."""

from pyspark.sql import DataFrame

from postroom.schemas import Schema
from postroom.sources.folders import Folder


class DailyTable:
    """A date-partitioned table that uses dynamic partition overwrite to replace only the dates being written."""

    def __init__(self, folder: Folder, schema: Schema, file_format: str = "parquet"):
        self.folder = folder
        self.schema = schema
        self.file_format = file_format

    def replace_dates(self, df: DataFrame) -> None:
        # The data is small, but each date needs its own file and a single coalesced task would write them serially.
        output_df = df.select(*self.schema).repartition(
            self.folder.spark.sparkContext.defaultParallelism, "email_date"
        )
        writer = output_df.write.partitionBy("email_date").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.folder.path, self.file_format, mode="overwrite")

    def read(self) -> DataFrame:
        return self.folder.read(self.schema, self.file_format)
