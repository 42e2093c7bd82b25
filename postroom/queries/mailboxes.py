"""Queries over the provider's export: mailbox sync, message parsing, dashboards and reply threads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postroom.operators import dashboard, exports, sync, threads
from postroom.operators.records import parse_messages
from postroom.plans import sync as sync_jobs
from postroom.queries import AS_OF
from postroom.sources.store import Store
from postroom.sources.tables import Source, open_tables
from postroom.streaming.inbox import start_counters_stream
from postroom.streaming.running import await_queries


def _read_raw_messages(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source)["raw_messages"]


def flatten_messages(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the sender, recipient, subject, labels and UTC sent time of each exported message."""
    return exports.flatten_messages(_read_raw_messages(spark, source), as_of).drop(
        "body"
    )


def extract_plain_bodies(spark: SparkSession, source: Source) -> DataFrame:
    """Extract and clean the plain-text body of each exported message."""
    return exports.extract_plain_bodies(_read_raw_messages(spark, source))


def extract_first_bodies(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the first displayable body of each exported message, wherever it is in the MIME tree."""
    return exports.extract_first_bodies(_read_raw_messages(spark, source))


def recent_mail_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten latest messages per mailbox, with headers and body."""
    return exports.recent_mail_listing(_read_raw_messages(spark, source))


def sync_candidates(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the messages a routine sync would scan in each mailbox, including those already ingested."""
    tables = open_tables(spark, source)
    return sync.sync_candidates(
        tables["raw_messages"], tables["seen_messages"], as_of
    ).drop("internal_date")


def unseen_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exported messages that have not been synced yet."""
    tables = open_tables(spark, source)
    return sync.sync_backlog(tables["raw_messages"], tables["seen_messages"])


def extract_mail_to_queue(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    mailbox: str | None = None,
) -> DataFrame:
    """Sync the connected mailboxes to the queue and return the published messages."""
    store = Store.scratch(spark, source)
    published = parse_messages(
        sync_jobs.extract_mail(store.tables["raw_messages"], store, as_of, mailbox)
    )
    return published.select(
        "user_email",
        "message_id",
        "sender",
        "recipient",
        "subject",
        "labels",
        "timestamp",
        "body",
    )


def update_sync_checkpoints(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill the sync checkpoints from the full export and return totals per mailbox."""
    store = Store.scratch(spark, source)
    return sync_jobs.backfill_checkpoints(store.tables["raw_messages"], store, as_of)


def refresh_user_sync(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Request a sync for the users who need one, then return all accounts."""
    store = Store.scratch(spark, source)
    return sync_jobs.refresh_user_sync(store.tables["raw_messages"], store, as_of)


def weekly_activity(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's daily inbox volume for all seven days of the current week."""
    tables = open_tables(spark, source)
    return dashboard.weekly_activity(tables["raw_messages"], tables["app_users"], as_of)


def weekly_top_senders(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten most frequent inbox senders per mailbox for the current week."""
    return dashboard.weekly_top_senders(_read_raw_messages(spark, source), as_of)


def inbox_dashboard(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one dashboard record per user."""
    tables = open_tables(spark, source)
    return dashboard.inbox_dashboard(tables["raw_messages"], tables["app_users"], as_of)


def inbox_counters_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the export into the daily counters table and return its contents."""
    store = Store.scratch(spark, source)
    await_queries(start_counters_stream(store.tables.stream("raw_messages"), store))
    return store.counters.read()


def reply_threads(spark: SparkSession, source: Source) -> DataFrame:
    """Return each message's position in its reply thread."""
    return threads.reply_threads(_read_raw_messages(spark, source))


def reply_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return received and answered message counts and reply times per mailbox."""
    return threads.reply_times(_read_raw_messages(spark, source))
