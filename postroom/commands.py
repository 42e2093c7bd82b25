"""CLI commands. Each takes the store as its first argument; the remaining parameters become CLI options."""

from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame

from postroom.models import offline
from postroom.models.inference import Embedder, TextModel, Tokenizer
from postroom.operators import answers
from postroom.operators.records import validation_summary
from postroom.operators.routing import BY_INTENT, BY_STRATEGY, ask_router
from postroom.plans import answering, gold, indexing, nightly, quality, retention, sync
from postroom.schemas import VALIDATION_RESULTS, VECTOR_WIDTH
from postroom.sources import kafka, vector_files
from postroom.sources.reporting import JdbcTable
from postroom.sources.store import CurrentTables, Store
from postroom.streaming import inbox, lake, queue, search
from postroom.streaming.backlog import BATCH_ROWS
from postroom.streaming.running import await_queries


class GateFailed(Exception):
    """Raised when the lake fails the data quality gate, blocking downstream stages."""


def _read_source_records(store: Store, source: str) -> DataFrame:
    if source == "queue":
        return store.queue.stream()
    if source == "validated":
        return queue.validated_stream(store)
    if source == "table":
        return store.tables.stream("mail_queue")
    if source.startswith(kafka.SCHEME):
        return kafka.read_message_stream(store.folder.spark, source)
    raise ValueError(f"unknown source {source}")


def _get_jdbc_target(store: Store, jdbc_url: str | None) -> JdbcTable | None:
    return JdbcTable(store.folder.spark, jdbc_url) if jdbc_url else None


def _load_questions(
    store: Store,
    router: TextModel | None,
    embedder: Embedder,
    as_of: datetime,
    route_by: str,
) -> DataFrame:
    questions_df = store.tables["chat_questions"]
    return (
        ask_router(questions_df, router, embedder, as_of, [route_by])
        if router
        else questions_df
    )


def nightly_sync(
    store: Store,
    as_of: datetime,
    user_id: str | None = None,
    embedder: Embedder = offline.hash_tokens,
    subjects: bool = True,
):
    """Run extraction, validation, ingestion, indexing and quality checks, in that order."""
    return nightly.run_nightly_sync(
        store.tables["raw_messages"], store, as_of, user_id, embedder, subjects
    )


def sync_and_search(
    store: Store,
    as_of: datetime,
    embedder: Embedder = offline.hash_tokens,
    subjects: bool = True,
):
    """Sync requesting users whose data is stale, then serve all search requests."""
    raw_df = store.tables["raw_messages"]
    requests_df = store.tables["search_requests"]
    return nightly.sync_and_search(
        raw_df, requests_df, store, as_of, embedder, subjects
    )


def sync_and_brief(
    store: Store,
    as_of: datetime,
    user_id: str | None = None,
    embedder: Embedder = offline.hash_tokens,
    model: TextModel = offline.rate_sentiment,
    subjects: bool = True,
):
    """Sync, classify the sentiment of new emails, then generate user briefings."""
    return nightly.sync_and_brief(
        store.tables["raw_messages"], store, as_of, user_id, embedder, model, subjects
    )


def extract(store: Store, as_of: datetime, mailbox: str | None = None):
    """Publish new emails from the raw export to the queue."""
    return sync.extract_mail(store.tables["raw_messages"], store, as_of, mailbox)


def backfill_checkpoints(store: Store, as_of: datetime):
    """Backfill sync checkpoints to mark the entire raw export as processed."""
    return sync.backfill_checkpoints(store.tables["raw_messages"], store, as_of)


def refresh_sync(store: Store, as_of: datetime):
    """Request a sync for the users who need one."""
    return sync.refresh_user_sync(store.tables["raw_messages"], store, as_of)


def validate(store: Store, source: str = "queue", every: str | None = None):
    """Stream queue records into the validated and rejected outputs, and return counts for both."""
    await_queries(queue.validate(_read_source_records(store, source), store, every))
    return validation_summary(store.checked_records.read(VALIDATION_RESULTS))


def dedupe(
    store: Store,
    source: str = "queue",
    horizon: str | None = None,
    batch_rows: int = BATCH_ROWS,
    every: str | None = None,
):
    """Deduplicate the queue stream, writing one record per message."""
    queue.run_dedupe(
        _read_source_records(store, source), store, horizon, batch_rows, every
    )


def forward(store: Store, to: str, source: str = "validated", every: str | None = None):
    """Stream queue records to a Kafka topic or a directory for external consumers."""
    sink = (
        ("kafka", kafka.topic_options(to))
        if to.startswith(kafka.SCHEME)
        else ("text", {"path": to})
    )
    checkpoint_dir = store.progress("forward") / quote(to, safe="")
    await_queries(
        queue.write_message_stream(
            _read_source_records(store, source), checkpoint_dir, *sink, every
        )
    )


def ingest(
    store: Store,
    source: str = "validated",
    by_owner: bool = False,
    subjects: bool = True,
    batch_rows: int = BATCH_ROWS,
    every: str | None = None,
):
    """Stream queue records into the bronze layer and the silver window aggregates."""
    lake.run_ingestion(
        _read_source_records(store, source),
        store,
        by_owner,
        subjects,
        batch_rows,
        every,
    )


def hourly_volume(
    store: Store,
    source: str = "validated",
    delay: str = lake.WATERMARK_DELAY,
    every: str | None = None,
):
    """Aggregate the queue stream into hourly windows by sent time."""
    lake.run_hourly_volume(_read_source_records(store, source), store, delay, every)


def check(store: Store, as_of: datetime, mailbox: str | None = None):
    """Run non-blocking data quality checks on the lake."""
    return quality.check_lake(store, as_of, mailbox)


def gate(store: Store, as_of: datetime):
    """Run the data quality gate on the lake, write the JSON report, and exit with status 1 on failure."""
    report_df = quality.gate_lake(store, as_of)
    gate_result = report_df.first()
    if gate_result.status != "PASS":
        raise GateFailed(f"the lake failed the quality gate: {gate_result.asDict()}")
    return report_df


def build_gold(store: Store, since: datetime | None = None):
    """Build the gold layer, or incrementally refresh the dates affected by recently ingested emails."""
    return gold.refresh_gold(store, since) if since else gold.build_gold(store)


def export_gold(store: Store, jdbc_url: str | None = None):
    """Overwrite the reporting table with the gold layer."""
    return gold.export_gold(store, _get_jdbc_target(store, jdbc_url))


def gated_gold(store: Store, jdbc_url: str | None = None):
    """Run the quality gate for each date, then build and export the gold layer for the dates that pass."""
    return gold.run_gated_gold(store, _get_jdbc_target(store, jdbc_url))


def expire(store: Store, as_of: datetime, days: int = retention.RETENTION_DAYS):
    """Remove emails older than the retention period from the lake."""
    return retention.apply_retention(store.lake, as_of, days)


def compact(store: Store):
    """Compact the lake into fewer files and deduplicate redelivered messages."""
    retention.compact(store.lake)


def index(
    store: Store, user_id: str | None = None, embedder: Embedder = offline.hash_tokens
):
    """Embed and index new emails in the lake for registered users."""
    return indexing.index_new_emails(store, user_id, embedder)


def bulk_load(
    store: Store,
    embedder: Embedder = offline.hash_tokens,
    tokenizer: Tokenizer = offline.TOKENIZER,
):
    """Embed and index the full text of all new emails in the lake."""
    return indexing.bulk_load_index(store, embedder, tokenizer).added


def rate(
    store: Store, user_id: str | None = None, model: TextModel = offline.rate_sentiment
):
    """Log a sentiment model response for every indexed email that lacks a valid one."""
    return indexing.complete_sentiment_log(store, user_id, model)


def keep_index(
    store: Store,
    embedder: Embedder = offline.hash_tokens,
    batch_rows: int = BATCH_ROWS,
    every: str | None = None,
):
    """Stream newly ingested rows from the lake into the index."""
    search.run_indexing(store.lake.stream(), store, embedder, batch_rows, every)


def export_vectors(store: Store, csv: str):
    """Write the index's metadata and vectors as CSV."""
    vector_files.write_vectors_csv(store.index.read(), csv)


def keep_counters(store: Store, every: str | None = None):
    """Stream the raw export into the daily dashboard counters."""
    await_queries(
        inbox.start_counters_stream(store.tables.stream("raw_messages"), store, every)
    )


def alert(store: Store, batch_rows: int = BATCH_ROWS, every: str | None = None):
    """Generate escalation alerts from the stream of indexed emails."""
    inbox.run_alerts(
        CurrentTables(store).stream("email_index"), store, batch_rows, every
    )


def answer_requests(store: Store, every: str | None = None):
    """Process the stream of search requests and write the responses."""
    await_queries(
        search.start_search_stream(store.tables.stream("search_requests"), store, every)
    )


def answer(
    store: Store,
    as_of: datetime,
    model: TextModel = offline.answer,
    router: TextModel | None = None,
    embedder: Embedder = offline.hash_tokens,
    width: int = VECTOR_WIDTH,
    budget: int = answers.PROMPT_CHARACTERS,
):
    """Answer the chat questions by retrieval strategy, and persist their sources."""
    questions_df = _load_questions(store, router, embedder, as_of, BY_STRATEGY)
    return answering.answer_by_strategy(
        questions_df, store.tables["chat_turns"], store, model, width, budget
    )


def answer_by_intent(
    store: Store,
    as_of: datetime,
    model: TextModel = offline.answer,
    router: TextModel | None = None,
    embedder: Embedder = offline.hash_tokens,
    width: int = VECTOR_WIDTH,
):
    """Answer the chat questions by intent, including source sentiment and next actions."""
    questions_df = _load_questions(store, router, embedder, as_of, BY_INTENT)
    return answers.answer_by_intent(
        questions_df,
        store.index.read(),
        store.sentiment_log.read(),
        as_of,
        model,
        width,
    )


COMMANDS = (
    nightly_sync,
    sync_and_search,
    sync_and_brief,
    extract,
    backfill_checkpoints,
    refresh_sync,
    validate,
    dedupe,
    forward,
    ingest,
    hourly_volume,
    check,
    gate,
    build_gold,
    export_gold,
    gated_gold,
    expire,
    compact,
    index,
    bulk_load,
    rate,
    keep_index,
    export_vectors,
    keep_counters,
    alert,
    answer_requests,
    answer,
    answer_by_intent,
)
