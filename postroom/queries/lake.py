"""Bronze lake queries: data quality, silver and gold aggregates, trends and maintenance."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from postroom.functions.times import to_utc_date
from postroom.operators import quality, rollups, trends
from postroom.plans import gold
from postroom.plans.quality import check_lake, gate_lake
from postroom.plans.retention import apply_retention, compact
from postroom.queries import AS_OF
from postroom.sources.folders import new_temp_folder
from postroom.sources.lake import BY_BUCKET, BY_DAY, Lake
from postroom.sources.store import Store
from postroom.sources.tables import Source, open_tables

SHARED_MAILBOX = "helpdesk@veltrano.example"


def _read_bronze(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source)["bronze_emails"]


def bronze_quality_check(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    mailbox: str | None = None,
) -> DataFrame:
    """Compute advisory quality scores for the whole lake and for each mailbox."""
    return check_lake(Store.scratch(spark, source), as_of, mailbox).drop("checked_at")


def quality_by_mailbox_day(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute advisory quality scores per mailbox and day to help locate data quality issues."""
    return quality.quality_report(
        _read_bronze(spark, source), as_of, by=["user_email", "email_date"]
    )


def quality_gate_report(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the quality gate on the lake and return its JSON report as a row."""
    return gate_lake(Store.scratch(spark, source), as_of).drop("checked_at")


def hourly_domain_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return email volume, mean length and subjects per hour and sender domain."""
    return rollups.domain_window_stats(_read_bronze(spark, source))


def hourly_domain_subjects(spark: SparkSession, source: Source) -> DataFrame:
    """Count emails per hour, sender domain and subject."""
    return rollups.domain_window_subjects(_read_bronze(spark, source))


def daily_top_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's top ten sender domains by email count."""
    return rollups.daily_top_domains(_read_bronze(spark, source))


def mailbox_busiest_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Return each mailbox's daily volume and busiest hour."""
    valid_emails = _read_bronze(spark, source).dropna(
        subset=["user_email", "email_timestamp"]
    )
    return rollups.daily_busiest_hour(valid_emails, by=["user_email"])


def gold_daily_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Build and return the gold layer."""
    return gold.build_gold(Store.scratch(spark, source))


def gold_incremental_refresh(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Build gold as of the previous nightly run, refresh it incrementally and return it with change metadata."""
    last_run = (
        datetime.combine(to_utc_date(as_of) - timedelta(days=1), time())
        + quality.NIGHTLY_RUN_AFTER
    )
    store = Store.scratch(spark, source)
    gold.build_gold(store, until=last_run)
    return gold.refresh_gold(store, since=last_run)


def gated_gold_run(spark: SparkSession, source: Source) -> DataFrame:
    """Build and export gold for dates that pass the quality gate, and return each date's status and exported metrics."""
    return gold.run_gated_gold(Store.scratch(spark, source))


def read_mailbox_from_lake(
    spark: SparkSession, source: Source, mailbox: str | None = SHARED_MAILBOX
) -> DataFrame:
    """Write a copy of the lake bucketed by mailbox and read back one mailbox, or all rows if `mailbox` is None."""
    lake = Lake(new_temp_folder(spark, "lake"), BY_BUCKET)
    lake.append(_read_bronze(spark, source))
    return lake.read(mailbox).select(
        "id",
        "user_email",
        "email_date",
        "sender",
        "subject",
        "email_timestamp",
        "processed_at",
        "email_length",
    )


def bronze_retention(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply retention to a copy of the lake partitioned by day and return retained and removed counts per mailbox."""
    lake = Lake(new_temp_folder(spark, "lake"), BY_DAY)
    lake.append(_read_bronze(spark, source))
    return apply_retention(lake, as_of)


def compact_lake(spark: SparkSession, source: Source) -> DataFrame:
    """Write a copy of the lake in three appends, compact it and return the remaining rows."""
    lake = Lake(new_temp_folder(spark, "lake"), BY_BUCKET)
    bronze = _read_bronze(spark, source)
    for batch_index in range(3):
        lake.append(
            bronze.filter(pmod(xxhash64("processed_at"), lit(3)) == batch_index)
        )
    compact(lake)
    return lake.read().select(bronze.columns)


def thirty_day_patterns(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each mailbox's activity patterns over the last 30 days."""
    return trends.mailbox_patterns(_read_bronze(spark, source), as_of)


def domain_volume_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the days on which a domain's volume spiked relative to the preceding week."""
    return trends.domain_volume_spikes(_read_bronze(spark, source))


def approx_distinct_senders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct senders and mailboxes per day, and distinct senders per trailing week."""
    return trends.approx_distinct_senders(_read_bronze(spark, source))


def approx_ingest_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each day's median and tail latency from send time to ingestion."""
    return trends.approx_ingest_lag(_read_bronze(spark, source))
