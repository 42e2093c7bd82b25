"""Streaming queries for dashboard counters and escalation alerts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, least, lit
from pyspark.sql.streaming import StreamingQuery

from postroom.operators.dashboard import daily_counters
from postroom.operators.escalation import (
    ESCALATION_SPAN,
    count_arrivals,
    escalation_alerts,
)
from postroom.sources.store import Store
from postroom.streaming.backlog import BATCH_ROWS, by_size, run_in_order
from postroom.streaming.running import start, start_stateful_query


def start_counters_stream(
    raw_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the daily counters changed by each micro-batch. There is no watermark, so late data is never dropped."""
    writer = (
        daily_counters(raw_df)
        .writeStream.outputMode("update")
        .foreachBatch(store.counters.upsert)
    )
    return start_stateful_query(writer, store.progress("counters"), every)


def alert_on_escalation(
    emails: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append `escalation_alerts` for indexed emails that arrive in `sent_at` order.

    State is a table of the arrivals still within the escalation window. Each micro-batch writes it under its batch ID
    for the next one to read. Unlike per-key state, a table lets a high-volume sender's emails span many tasks.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals = count_arrivals(
            batch_df, earlier=store.recent_arrivals.read_batch(batch_id - 1)
        )
        store.alerts.append(escalation_alerts(batch_df, arrivals), batch_id)
        # Cap at the current time so a future-dated email cannot evict arrivals that later batches still need.
        latest_ts = arrivals.agg(least(F.max("sent_at"), current_timestamp())).scalar()
        store.recent_arrivals.append(
            arrivals.filter(col("sent_at") >= latest_ts - lit(ESCALATION_SPAN)),
            batch_id,
        )

    return start(
        emails.writeStream.foreachBatch(process_batch),
        store.progress("escalations"),
        every,
    )


def run_alerts(
    emails: DataFrame,
    store: Store,
    batch_rows: int = BATCH_ROWS,
    every: str | None = None,
) -> None:
    """Run `alert_on_escalation` in `sent_at` order over a possibly unordered backlog of emails."""
    input_df = emails.select("email_id", "user_id", "sender", "sent_at").dropna(
        subset="sent_at"
    )
    start_query = partial(alert_on_escalation, store=store)
    run_in_order(
        input_df,
        by_size("sent_at", batch_rows),
        store.backlog("escalations"),
        start_query,
        every,
    )
