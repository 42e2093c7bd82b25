"""Folder operations for any Hadoop file system, and temporary storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from postroom.schemas import Schema, to_ddl

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_TEMP_FOLDERS: ContextVar[list["Folder"] | None] = ContextVar("temporary", default=None)


class Folder:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def create(self) -> None:
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)

    def discard(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created in the same run."""
        fs, hadoop_path = self._locate()
        fs.delete(hadoop_path, True)

    def partition_values(self, column: str) -> list[str]:
        """List the values of the `column=value` partitions directly under this folder."""
        fs, pattern = (self / f"{column}=*")._locate()
        return [
            status.getPath().getName().partition("=")[2]
            for status in fs.globStatus(pattern) or []
        ]

    def rename(self, target: "Folder") -> None:
        """Rename the folder to `target`, which must not already exist."""
        fs, hadoop_path = self._locate()
        if target.exists() or not fs.rename(hadoop_path, target._locate()[1]):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def read(
        self, schema: Schema, file_format: str = "parquet", **options: str
    ) -> DataFrame:
        """Read the folder, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(to_ddl(schema))
            .options(**options)
            .load(self.path, file_format)
            .select(*schema)
        )

    def stream(
        self, schema: Schema, file_format: str = "parquet", **options: str
    ) -> DataFrame:
        """Stream existing and new files in the folder. By default, each micro-batch reads all unprocessed files."""
        reader = self.spark.readStream.schema(to_ddl(schema)).options(**options)
        return reader.load(self.path, file_format).select(*schema)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .selectExpr(
            *[f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
        )
        .limit(0)
    )


def new_temp_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under the checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postroom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to the checkpoint directory and read it back, to truncate its lineage and survive executor loss."""
    spark = df.sparkSession
    folder = new_temp_folder(spark, prefix)
    df.write.parquet(folder.path)
    if (temp_folders := _TEMP_FOLDERS.get()) is not None:
        temp_folders.append(folder)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the tables that `materialize` creates in this context and delete them on exit."""
    temp_folders = []
    token = _TEMP_FOLDERS.set(temp_folders)
    try:
        yield
    finally:
        _TEMP_FOLDERS.reset(token)
        for folder in temp_folders:
            folder.discard()
