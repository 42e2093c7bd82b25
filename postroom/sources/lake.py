"""The bronze lake: one Parquet row per stored delivery, laid out for partition pruning."""

import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    pmod,
    regexp_replace,
    substring,
    to_date,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from postroom.schemas import LAKE_ROWS
from postroom.session import apply_default_conf
from postroom.sources.folders import Folder, materialize

# Partitioning by mailbox suits large mailboxes; for millions of small ones, hash buckets avoid small files.
BY_MAILBOX_AND_DAY = ("mailbox", "day")
BY_BUCKET_AND_DAY = ("mailbox_bucket", "day")
BY_BUCKET = ("mailbox_bucket",)
BY_DAY = ("day",)

MAILBOX_BUCKETS = 32
_MAX_FOLDER_NAME_LENGTH = 128

WRITE_CONF = {
    # With many output partitions, file count dominates write cost, so coalescing by size leaves cores idle.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # Skip the checksum sidecar files that Hadoop writes on mounted disks. Parquet pages have their own checksums.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}

# Vectored I/O only benefits large files.
_SMALL_FILE_OPTIONS = {"parquet.hadoop.vectored.io.enabled": "false"}

# Spark's default file open cost of 4 MB limits each task to 32 files.
_FILE_PACKING_CONF = {"spark.sql.files.openCostInBytes": "256k"}


def retention_day() -> Column:
    """Return the date used for partitioning and retention: the sent date, falling back to the processing date."""
    return coalesce("email_date", to_date("processed_at"))


def _file_modified_at() -> Column:
    return unix_micros("_metadata.file_modification_time")


class Lake:
    """A partitioned table written by either `append` or a stream, on top of an optional `base` table.

    Partition values are derived from source columns that are also stored unchanged. This keeps null and '' distinct
    and supports addresses that are too long or unsafe for a path. After a rewrite, the latest version supersedes the
    base table and all files written before it.
    """

    def __init__(
        self,
        folder: Folder,
        layout: Sequence[str] = BY_MAILBOX_AND_DAY,
        base: DataFrame | None = None,
        buckets: int = MAILBOX_BUCKETS,
    ):
        self.emails = folder / "emails"
        self.retention = folder / "retention"
        self.versions = folder / "versions"
        self.layout = layout
        self.base = base
        self.buckets = buckets
        self.schema = LAKE_ROWS | {
            column: "date" if column == "day" else "string" for column in layout
        }
        self._read_options = _PAGE_CHECKSUM_OPTIONS | (
            _SMALL_FILE_OPTIONS if "mailbox" in layout else {}
        )
        self._made_emails = False

    def _mailbox_folders(self, mailbox: Column) -> dict[str, Column]:
        exprs = {
            "mailbox": regexp_replace(
                substring(mailbox, 1, _MAX_FOLDER_NAME_LENGTH), "[^A-Za-z0-9@._+-]", "_"
            ),
            "mailbox_bucket": pmod(xxhash64(mailbox), lit(self.buckets)).cast("string"),
        }
        return {column: expr for column, expr in exprs.items() if column in self.layout}

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and rebalance on them to reduce file counts and split skewed partitions."""
        exprs = self._mailbox_folders(col("user_email")) | {"day": retention_day()}
        return df.withColumns({column: exprs[column] for column in self.layout}).hint(
            "rebalance", *self.layout
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, sorting each file by mailbox so that reads can skip data using Parquet statistics."""
        self._made_emails |= not self.emails.exists()
        sorted_df = self._arranged(df).sortWithinPartitions(*self.layout, "user_email")
        with apply_default_conf(df.sparkSession, WRITE_CONF):
            sorted_df.write.partitionBy(*self.layout).parquet(
                self.emails.path, mode="append"
            )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends to the lake with exactly-once semantics."""
        writer = self._arranged(df.select(*LAKE_ROWS)).writeStream.format("parquet")
        return writer.partitionBy(*self.layout).option("path", self.emails.path)

    def stream(self) -> DataFrame:
        """Stream the currently stored rows, followed by any that are appended later.

        A stream that resumes after a rewrite receives all rows of the new version, including those already processed.
        """
        version, max_mtime = self._latest_version() or (0, 0)
        for folder in (self.emails, self.versions):
            folder.create()
        is_latest = col("_metadata.file_path").contains(
            f"/version={version}-{max_mtime}/"
        )
        rewritten_df = self.versions.stream(
            LAKE_ROWS, recursiveFileLookup="true", **_PAGE_CHECKSUM_OPTIONS
        ).filter(is_latest)
        appended_df = self.emails.stream(self.schema, **self._read_options).filter(
            _file_modified_at() > max_mtime
        )
        return (
            appended_df.drop(*self.layout)
            .unionByName(rewritten_df)
            .filter(self.is_kept())
        )

    def first_kept_day(self) -> date | None:
        """Return the earliest retained date, or None if retention has never been applied."""
        return max(
            map(date.fromisoformat, self.retention.partition_values("first_kept_day")),
            default=None,
        )

    def is_kept(self) -> Column:
        """Return a predicate matching rows that have not expired."""
        return (
            retention_day() >= cutoff_date
            if (cutoff_date := self.first_kept_day())
            else lit(True)
        )

    def expire_before(self, cutoff_date: date) -> None:
        """Permanently expire rows before `cutoff_date` in an atomic, metadata-only operation.

        If this instance created the lake and it is partitioned by day, the expired partitions are then also deleted.
        """
        (self.retention / f"first_kept_day={cutoff_date.isoformat()}").create()
        if self._made_emails:
            for partition_day in self.emails.partition_values("day"):
                if (
                    partition_day < cutoff_date.isoformat()
                    and not partition_day.startswith("+")
                ):
                    (self.emails / f"day={partition_day}").discard()

    def _latest_version(self) -> tuple[int, int] | None:
        """Return the latest version number and the modification time of the last file it supersedes, or None."""
        names = self.versions.partition_values("version")
        return max((tuple(map(int, name.split("-"))) for name in names), default=None)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Replace all rows with the result of `transform`, partitioned by mailbox bucket.

        The new version is committed atomically. Appended files are deleted only after the commit, and only if this
        instance created them. Concurrent writes to the lake are not allowed.
        """
        version, max_mtime = self._latest_version() or (0, 0)
        if self.emails.exists():
            max_mtime = max(
                max_mtime,
                self.emails.read(self.schema)
                .select(F.max(_file_modified_at()))
                .first()[0]
                or 0,
            )
        staging = self.versions / f"_pending-{uuid.uuid4().hex}"
        Lake(staging, BY_BUCKET, buckets=self.buckets).append(transform(self.read()))
        staging.rename(self.versions / f"version={version + 1}-{max_mtime}")
        if self._made_emails:
            self.emails.discard()
            self._made_emails = False

    def read(self, mailbox: str | None = None) -> DataFrame:
        """Read unexpired rows, optionally for a single mailbox, using partition pruning."""
        return self._read(mailbox, lambda df: df)

    def snapshot(self, mailbox: str | None = None) -> DataFrame:
        """Return the same rows as `read`, optimized for repeated scans.

        If the lake is partitioned by mailbox, its many small files are read once and copied into a few large ones.
        """
        if "mailbox" not in self.layout:
            return self.read(mailbox)
        with apply_default_conf(self.emails.spark, _FILE_PACKING_CONF):
            return self._read(mailbox, lambda df: materialize(df, "lake-rows"))

    def _read(
        self, mailbox: str | None, transform_appended: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        appended_df = self.emails.read(self.schema, **self._read_options)
        base_df = self.base
        predicate = self.is_kept()
        if latest := self._latest_version():
            version, max_mtime = latest
            base_df = Lake(
                self.versions / f"version={version}-{max_mtime}",
                BY_BUCKET,
                buckets=self.buckets,
            ).read(mailbox)
            appended_df = (
                appended_df.filter(_file_modified_at() > max_mtime)
                if self.emails.exists()
                else appended_df
            )
        if mailbox is not None:
            predicate &= col("user_email") == mailbox
            for column, expr in self._mailbox_folders(lit(mailbox)).items():
                appended_df = appended_df.filter(
                    col(column).eqNullSafe(nullif(expr, lit("")))
                )
        if "day" in self.layout and (cutoff_date := self.first_kept_day()):
            appended_df = appended_df.filter(col("day") >= cutoff_date)
        df = transform_appended(appended_df.drop(*self.layout))
        return (
            df if base_df is None else df.unionByName(base_df, allowMissingColumns=True)
        ).filter(predicate)
