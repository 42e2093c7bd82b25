"""Lake maintenance jobs: retention and compaction."""

import logging
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, input_file_name

from postroom.functions.text import is_non_empty
from postroom.functions.times import to_utc_date
from postroom.operators.ranking import first_per_group
from postroom.sources.folders import materialize
from postroom.sources.lake import Lake, retention_day

log = logging.getLogger(__name__)

RETENTION_DAYS = 30


def apply_retention(
    lake: Lake, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Expire rows older than `days` days and return the retained and removed row counts per mailbox.

    Expiry is atomic: afterwards, neither `read` nor `stream` returns the expired rows. Files from earlier runs are
    left to the storage lifecycle policy, because a run deletes only the files it wrote.
    """
    before = materialize(
        lake.read().groupBy("user_email").agg(count("*").alias("rows_before")),
        "lake-sizes",
    )
    lake.expire_before(to_utc_date(as_of) - timedelta(days=days))
    after = lake.read().select("user_email", retention_day().alias("kept_day"))
    retained_count = count("kept_day")
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("user_email")
        .agg(
            retained_count.alias("kept_rows"),
            (F.sum("rows_before") - retained_count).alias("removed_rows"),
            F.min("kept_day").alias("oldest_kept_day"),
        )
    )


class CompactionStats(NamedTuple):
    """Row and file counts before and after compaction."""

    rows_before: int
    files_before: int
    rows_after: int
    files_after: int


def first_deliveries(bronze: DataFrame) -> DataFrame:
    """Deduplicate by mailbox and ID, keeping the earliest processed row. Rows missing either key are all kept."""
    has_keys = is_non_empty("user_email") & is_non_empty("id")
    deduplicated = first_per_group(
        bronze.filter(has_keys), ["user_email", "id"], ["processed_at"]
    )
    return deduplicated.unionByName(bronze.filter(~has_keys))


def _count_rows_and_files(lake: Lake) -> tuple[int, int]:
    files = lake.read().select(input_file_name().alias("file"))
    return tuple(files.agg(count("*"), count_distinct("file")).first())


def compact(lake: Lake) -> CompactionStats:
    """Compact the lake's files and remove duplicate deliveries. An interrupted run leaves the lake unchanged."""
    counts_before = _count_rows_and_files(lake)
    lake.rewrite(first_deliveries)
    stats = CompactionStats(*counts_before, *_count_rows_and_files(lake))
    log.info("compacted the lake: %s", stats)
    return stats
