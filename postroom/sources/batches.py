"""Append and upsert tables with atomic, idempotent batch writes."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from postroom.operators.ranking import first_per_group
from postroom.schemas import Schema
from postroom.sources.folders import Folder

BATCHES_PER_SNAPSHOT = 100


class AppendTable:
    """An append-only table of `batch=N` partitions, on top of an optional base table that is read in place.

    Each batch is written to a hidden staging folder and committed by renaming it. As with a streaming checkpoint,
    this requires a file system with atomic renames and a single writer at a time.

    Each batch is partitioned by `partition_cols`. If `gathered_by` is set, rows are clustered by that column so that
    selective filters on it skip most row groups.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        base: DataFrame | None = None,
        file_format: str = "parquet",
        partition_cols: Sequence[str] = (),
        gathered_by: str | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.base = base
        self.file_format = file_format
        self.folders = list(partition_cols)
        self.gathered_by = gathered_by

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(map(int, self.folder.partition_values("batch")))

    def append(self, df: DataFrame, batch: int | None = None) -> int:
        """Write `df` as `batch` (default: the next ID) unless it is already committed, and return the batch ID."""
        if batch is None:
            batch = max(self.batches(), default=-1) + 1
        target = self.folder / f"batch={batch}"
        if target.exists():
            # A stateful stream only commits its state when the batch is evaluated, even on replay.
            df.write.save(format="noop", mode="append")
        else:
            staging = self.folder / f"_pending-{uuid.uuid4().hex}"
            df = df.select(*self.schema)
            if self.gathered_by:
                df = df.hint("rebalance", self.gathered_by).sortWithinPartitions(
                    self.gathered_by
                )
            df.write.save(staging.path, self.file_format, partitionBy=self.folders)
            staging.rename(target)
        return batch

    def read_batch(self, batch: int) -> DataFrame:
        """Read a single batch."""
        return (self.folder / f"batch={batch}").read(self.schema, self.file_format)

    def appended(self) -> DataFrame:
        """Read all batches, excluding the base table."""
        return self.folder.read(self.schema, self.file_format)

    def read(self) -> DataFrame:
        """Read all batches together with the base table, if any."""
        appended_df = self.appended()
        return (
            appended_df
            if self.base is None
            else appended_df.unionByName(self.base, allowMissingColumns=True)
        )

    def stream(self) -> DataFrame:
        """Stream the appended rows, starting from the first batch."""
        self.folder.create()
        return self.folder.stream(
            self.schema, self.file_format, recursiveFileLookup="true"
        )


class UpsertTable:
    """A merge-on-read table. Upserts write only the changed rows, and reads return the latest row per key.

    Periodic full snapshots limit the number of batches that a read has to merge.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        keys: Sequence[str],
        base: DataFrame | None = None,
    ):
        self.changes = AppendTable(folder / "changes", schema)
        self.snapshots = AppendTable(folder / "snapshots", schema)
        self.keys = keys
        self.base = base

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert or replace rows by key. Keys must be unique in `df`. Replaying a batch ID is idempotent."""
        batch = self.changes.append(df, batch)
        if (batch + 1) % BATCHES_PER_SNAPSHOT == 0:
            self.snapshots.append(self.read(), batch)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        if self.base is not None and not self.changes.folder.exists():
            return self.base
        snapshot_id = max(self.snapshots.batches(), default=-1)
        snapshot_df = (
            self.base if snapshot_id < 0 else self.snapshots.read_batch(snapshot_id)
        )
        df = self.changes.folder.read(
            {**self.changes.schema, "batch": "bigint"}
        ).filter(col("batch") > snapshot_id)
        if snapshot_df is not None:
            df = df.unionByName(snapshot_df.withColumn("batch", lit(snapshot_id)))
        return first_per_group(df, self.keys, [desc("batch")]).drop("batch")
