"""Streaming queries that update the search index and serve search requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get
from pyspark.sql.streaming import StreamingQuery

from postroom.models import offline
from postroom.models.inference import Embedder
from postroom.operators.prefilter import prefilter
from postroom.operators.similarity import semantic_search
from postroom.operators.triage import with_packed_hits
from postroom.plans.indexing import index_emails
from postroom.sources.folders import temporary_tables
from postroom.sources.store import Store
from postroom.streaming.backlog import BATCH_ROWS, by_size, run_in_order
from postroom.streaming.running import start


def start_indexing_stream(
    bronze_df: DataFrame,
    store: Store,
    embedder: Embedder = offline.hash_tokens,
    every: str | None = None,
) -> StreamingQuery:
    """Index bronze rows as they arrive. Already indexed emails are skipped, so replaying a batch is idempotent."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = prefilter(
            store.index.read(),
            batch_df.withColumnRenamed("id", "email_id"),
            ["email_id"],
        )
        with temporary_tables():
            index_emails(batch_df, existing_df, store, embedder)

    return start(
        bronze_df.writeStream.foreachBatch(process_batch),
        store.progress("index"),
        every,
    )


def run_indexing(
    bronze_df: DataFrame,
    store: Store,
    embedder: Embedder = offline.hash_tokens,
    batch_rows: int = BATCH_ROWS,
    every: str | None = None,
) -> None:
    """Run `start_indexing_stream` over a possibly unordered backlog, skipping rows that expire while queued."""

    def start_query(df: DataFrame, every: str | None) -> StreamingQuery:
        return start_indexing_stream(
            df.filter(store.lake.is_kept()), store, embedder, every
        )

    run_in_order(
        bronze_df,
        by_size("processed_at", batch_rows),
        store.backlog("index"),
        start_query,
        every,
    )


def start_search_stream(
    requests: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append one response per request, with semantic search hits from the index as of that micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hits = semantic_search(store.index.read(), batch_df)
        responses = with_packed_hits(batch_df, hits, "email_id", "similarity").select(
            "request_id",
            col("hits.email_id").alias("source_ids"),
            get("hits.similarity", 0).alias("top_similarity"),
        )
        store.responses.append(responses, batch_id)

    input_df = requests.select("request_id", "user_id", "query_embedding")
    return start(
        input_df.writeStream.foreachBatch(process_batch),
        store.progress("responses"),
        every,
    )
