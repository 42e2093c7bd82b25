"""Flatten the provider's nested export into message records.

Export rows with the same mailbox and id are duplicates, and every operator here deduplicates them. Required fields are
extracted from the payload before deduplication and decoded afterwards to minimize shuffle size.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, replace

from postroom.functions import mime
from postroom.functions.text import null_to_empty
from postroom.functions.times import (
    format_iso_time,
    timestamp_literal,
    parse_header_date,
)
from postroom.operators.prefilter import prefilter
from postroom.operators.ranking import top_k
from postroom.operators.skew import deduplicate
from postroom.sources.folders import materialize

MESSAGE_KEY = ["user_email", "id"]
LISTING_SIZE = 10


def distinct_messages(raw_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the message key and the given columns, deduplicated by mailbox and id."""
    return deduplicate(raw_df.select(*MESSAGE_KEY, *columns), MESSAGE_KEY)


def newest_messages(raw_df: DataFrame, n: int) -> DataFrame:
    """Return the key, internal_date and rank of each mailbox's `n` most recently received messages."""
    received_df = raw_df.select(*MESSAGE_KEY, "internal_date").distinct()
    return top_k(received_df, ["user_email"], [desc("internal_date"), "id"], n)


def fetch_messages(
    raw_df: DataFrame, selected_df: DataFrame, date_hint: Column | None = None
) -> DataFrame:
    """Return the deduplicated export row for each message key in `selected_df`, joined with its other columns.

    `date_hint` is a predicate on `internal_date` that most selected messages satisfy. The rest of the export is
    scanned separately for the remaining messages, and skipped entirely if there are none.
    """
    keys_df = materialize(selected_df, "chosen-messages")
    predicates = [lit(True)] if date_hint is None else [date_hint, ~date_hint]
    candidates_df = reduce(
        DataFrame.union,
        [
            prefilter(raw_df.filter(p), keys_df.filter(p), MESSAGE_KEY)
            for p in predicates
        ],
    )
    return candidates_df.dropDuplicates(MESSAGE_KEY).join(
        keys_df.drop("internal_date"), MESSAGE_KEY
    )


def flatten_messages(raw_df: DataFrame, as_of: datetime) -> DataFrame:
    """Flatten messages to the queue schema. Missing headers default to '', and a missing or invalid Date to `as_of`."""
    payload = col("payload")
    messages_df = distinct_messages(
        raw_df,
        null_to_empty(mime.last_header(payload, "From")).alias("sender"),
        null_to_empty(mime.last_header(payload, "To")).alias("recipient"),
        null_to_empty(mime.last_header(payload, "Subject")).alias("subject"),
        col("label_ids").alias("labels"),
        mime.last_header(payload, "Date").alias("timestamp"),
        mime.plain_text_data(payload).alias("body"),
    )
    sent_at = coalesce(parse_header_date(col("timestamp")), timestamp_literal(as_of))
    timestamped_df = messages_df.withColumn("timestamp", format_iso_time(sent_at))
    return _decode_and_clean(timestamped_df).withColumnRenamed("id", "message_id")


def extract_plain_bodies(raw_df: DataFrame) -> DataFrame:
    """Extract plain-text bodies as ingestion stores them: on one line with entities decoded, or '' if undecodable."""
    return _decode_and_clean(
        distinct_messages(raw_df, mime.plain_text_data(col("payload")).alias("body"))
    )


def _decode_and_clean(messages_df: DataFrame) -> DataFrame:
    single_line_body = replace(
        null_to_empty(mime.decode_text(col("body"))), lit("\n"), lit(" ")
    )
    return messages_df.withColumn("body", single_line_body).withColumn(
        "body", mime.unescape_entities(col("body"))
    )


def extract_first_bodies(raw_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Extract a display body: the first text of any type in the MIME tree, unmodified, with its type and depth."""
    nodes = mime.mime_nodes(col("payload"), raw_df.schema["payload"].dataType)
    messages_df = distinct_messages(
        raw_df, *columns, mime.first_text(nodes).alias("found")
    )
    body_cols = {
        "mime_type": col("found.mime_type"),
        "depth": col("found.depth"),
        "body": null_to_empty("found.text"),
    }
    return messages_df.withColumns(body_cols).drop("found")


def recent_mail_listing(raw_df: DataFrame, n: int = LISTING_SIZE) -> DataFrame:
    """List each mailbox's `n` newest messages with raw headers and a body. Only those messages are decoded."""
    headers = {"subject": "Subject", "sender": "From", "date_header": "Date"}
    header_cols = [
        mime.last_header(col("payload"), name, any_case=False).alias(alias)
        for alias, name in headers.items()
    ]
    recent_df = fetch_messages(raw_df, newest_messages(raw_df, n))
    decoded_df = extract_first_bodies(recent_df, "rank", "snippet", *header_cols)
    return decoded_df.select("user_email", "rank", "id", *headers, "snippet", "body")
