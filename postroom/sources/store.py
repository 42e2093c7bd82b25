"""Tables and state persisted between job runs, under a single root folder."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from postroom import schemas
from postroom.sources.batches import AppendTable, UpsertTable
from postroom.sources.daily import DailyTable
from postroom.sources.folders import Folder, new_temp_folder
from postroom.sources.lake import BY_MAILBOX_AND_DAY, Lake
from postroom.sources.reporting import CatalogTable
from postroom.sources.tables import Source, Tables, open_tables


class Store:
    """The persistent tables of one deployment.

    The users, sync checkpoints, lake, index and sentiment log use the corresponding input tables as their base. The
    inputs are read in place and never modified; the store holds only the data that the jobs add.
    """

    def __init__(
        self,
        folder: Folder,
        tables: Tables,
        lake_layout: Sequence[str] = BY_MAILBOX_AND_DAY,
    ):
        self.folder = folder
        self.tables = tables
        self.lake_layout = lake_layout

        self.sync_requests = AppendTable(
            folder / "sync/requests", schemas.SYNC_REQUESTS
        )
        self.published_ids = AppendTable(
            folder / "sync/published_ids", schemas.SEEN_MESSAGES
        )
        self.backfilled_ids = AppendTable(
            folder / "sync/backfilled_ids", schemas.SEEN_MESSAGES
        )
        self.sync_totals = UpsertTable(
            folder / "sync/totals", schemas.SYNC_TOTALS, ["user_email"]
        )

        self.queue = AppendTable(folder / "queue/unvalidated", schemas.MAIL_QUEUE)
        self.passed_records = AppendTable(
            folder / "queue/deduplicated", schemas.VALID_RECORDS
        )
        self.checked_records = folder / "queue/checked"

        self.silver = AppendTable(folder / "silver/by_arrival", schemas.SILVER)
        self.hourly_volume = AppendTable(folder / "silver/by_sent_hour", schemas.SILVER)
        self.gold = DailyTable(folder / "gold", schemas.GOLD)

        report_schema = schemas.QUALITY_REPORT
        scoped_report_schema = {
            "scope": "string",
            "user_email": "string",
        } | report_schema
        self.check_reports = AppendTable(
            folder / "quality/checks", scoped_report_schema
        )
        self.gate_reports = AppendTable(
            folder / "quality/gate", report_schema, file_format="json"
        )
        self.daily_reports = DailyTable(
            folder / "quality/daily_gate",
            {"email_date": "date"} | report_schema,
            "json",
        )

        self.counters = UpsertTable(
            folder / "inbox_counters",
            schemas.DAILY_COUNTERS,
            ["user_email", "activity_date"],
        )
        self.alerts = AppendTable(folder / "escalations/alerts", schemas.ALERTS)
        self.recent_arrivals = AppendTable(
            folder / "escalations/recent_arrivals", schemas.ARRIVAL_COUNTS
        )
        self.responses = AppendTable(folder / "search_responses", schemas.RESPONSES)
        self.answer_sources = AppendTable(
            folder / "answer_sources", schemas.ANSWER_SOURCES
        )

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        source: Source,
        lake_layout: Sequence[str] = BY_MAILBOX_AND_DAY,
    ) -> "Store":
        """Create an empty store under the checkpoint directory, backed by the input tables in `source`."""
        return cls(
            new_temp_folder(spark, "store"), open_tables(spark, source), lake_layout
        )

    @cached_property
    def users(self) -> UpsertTable:
        return UpsertTable(
            self.folder / "users",
            schemas.APP_USERS,
            ["user_id"],
            base=self.tables["app_users"],
        )

    @cached_property
    def lake(self) -> Lake:
        return Lake(
            self.folder / "bronze", self.lake_layout, base=self.tables["bronze_emails"]
        )

    @cached_property
    def index(self) -> AppendTable:
        return AppendTable(
            self.folder / "index",
            schemas.INDEX_ROWS,
            self.tables["email_index"],
            gathered_by="user_id",
        )

    @cached_property
    def sentiment_log(self) -> AppendTable:
        return AppendTable(
            self.folder / "sentiment",
            schemas.SENTIMENT_REPLIES,
            base=self.tables["sentiment_replies"],
        )

    @cached_property
    def reporting(self) -> CatalogTable:
        return CatalogTable.inside(self.folder / "reporting")

    def seen_messages(self) -> DataFrame:
        """Return all sync checkpoints: one row per mailbox and message ID that has already been extracted."""
        base_df = self.tables["seen_messages"]
        return base_df.unionByName(self.published_ids.read()).unionByName(
            self.backfilled_ids.read()
        )

    def progress(self, stream_name: str) -> Folder:
        """Return the checkpoint folder for a stream's offsets and state."""
        return self.folder / "progress" / stream_name

    def backlog(self, stream_name: str) -> Folder:
        """Return the folder where a stream's input is staged in timestamp order."""
        return self.folder / "backlog" / stream_name


class CurrentTables(Tables):
    """A view of the input tables that includes the data the jobs have written to a store."""

    def __init__(self, store: Store):
        super().__init__(store.tables.spark, store.tables.folder)
        self.store = store

    def __getitem__(self, name: str) -> DataFrame:
        store = self.store
        readers = {
            "app_users": lambda: store.users.read(),
            "seen_messages": store.seen_messages,
            "bronze_emails": lambda: store.lake.read(),
            "email_index": lambda: store.index.read(),
            "sentiment_replies": lambda: store.sentiment_log.read(),
        }
        return (
            readers[name]().select(*schemas.INPUT_TABLES[name])
            if name in readers
            else store.tables[name]
        )

    def stream(self, name: str, **options: str) -> DataFrame:
        base_df = self.store.tables.stream(name, **options)
        if name == "email_index":
            return base_df.unionByName(
                self.store.index.stream().select(base_df.columns)
            )
        if name == "bronze_emails":
            return base_df.filter(self.store.lake.is_kept()).unionByName(
                self.store.lake.stream().select(base_df.columns)
            )
        return base_df
