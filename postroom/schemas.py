"""Table schemas, defined as ordered mappings from column name to Spark type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

VECTOR = "array<float>"
VECTOR_WIDTH = 64

_MIME_PART = "mime_type: string, body: struct<data: string>"

RAW_MESSAGES = {
    "id": "string",
    "user_email": "string",
    "label_ids": "array<string>",
    "internal_date": "bigint",
    "snippet": "string",
    "payload": (
        "struct<mime_type: string, headers: array<struct<name: string, value: string>>, body: struct<data: string>, "
        f"mime_parts: array<struct<{_MIME_PART}, mime_parts: array<struct<{_MIME_PART}>>>>>"
    ),
}

MAIL_QUEUE = {
    "record_id": "bigint",
    "enqueued_at": "timestamp",
    "record_json": "string",
}

# Fields of a queue record's JSON payload.
MESSAGE = {
    "message_id": "string",
    "user_email": "string",
    "sender": "string",
    "recipient": "string",
    "subject": "string",
    "body": "string",
    "labels": "array<string>",
    "timestamp": "string",
}

BRONZE_EMAILS = {
    "id": "string",
    "user_email": "string",
    "sender": "string",
    "recipient": "string",
    "subject": "string",
    "body": "string",
    "labels": "array<string>",
    "email_timestamp": "timestamp",
    "email_date": "date",
    "processed_at": "timestamp",
    "sender_domain": "string",
    "email_length": "int",
    "is_spam": "boolean",
    "is_important": "boolean",
}

SILVER = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "sender_domain": "string",
    "emails_count": "bigint",
    "avg_email_length": "double",
    "subjects_list": "array<string>",
}

GOLD = {
    "email_date": "date",
    "total_emails": "bigint",
    "domain_counts": "string",
    "busiest_hour": "int",
    "busiest_hour_count": "bigint",
}

EMAIL_INDEX = {
    "email_id": "string",
    "user_id": "string",
    "sender": "string",
    "receiver": "string",
    "sent_at": "timestamp",
    "sender_domain": "string",
    "is_important": "boolean",
    "subject": "string",
    "body": "string",
    "subject_embedding": VECTOR,
    "body_embedding": VECTOR,
}

# Index columns exposed in lookups and exports, excluding the user ID and message text.
INDEX_EXPORT = {
    name: dtype
    for name, dtype in EMAIL_INDEX.items()
    if name not in ("user_id", "subject", "body")
}

APP_USERS = {
    "user_id": "string",
    "email": "string",
    "connected": "boolean",
    "last_sync_date": "timestamp",
}

SEEN_MESSAGES = {
    "message_id": "string",
    "user_email": "string",
    "ingested_at": "timestamp",
}

SEARCH_CRITERIA = {
    "sender": "string",
    "sender_domain": "string",
    "from_date": "date",
    "to_date": "date",
    "is_important": "boolean",
}

SEARCH_REQUESTS = {
    "request_id": "bigint",
    "user_id": "string",
    "message": "string",
    "strategy": "string",
    **SEARCH_CRITERIA,
    "intent": "string",
    "period": "string",
    "specific_date": "string",
    "followup": "string",
    "query_embedding": VECTOR,
}

CHAT_QUESTIONS = {
    "question_id": "bigint",
    "user_id": "string",
    "conv_id": "bigint",
    "message": "string",
    "strategy_reply": "string",
    "intent_reply": "string",
    "criteria_reply": "string",
    "embedding_reply": "string",
}

CHAT_TURNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "content": "string",
}

SENTIMENT_REPLIES = {"reply_id": "bigint", "email_id": "string", "reply": "string"}

DATED_QUESTIONS = {
    "question_id": "bigint",
    "user_id": "string",
    "asked_at": "timestamp",
    "message": "string",
    "criteria_reply": "string",
}

INPUT_TABLES = {
    "raw_messages": RAW_MESSAGES,
    "mail_queue": MAIL_QUEUE,
    "bronze_emails": BRONZE_EMAILS,
    "email_index": EMAIL_INDEX,
    "app_users": APP_USERS,
    "seen_messages": SEEN_MESSAGES,
    "search_requests": SEARCH_REQUESTS,
    "chat_questions": CHAT_QUESTIONS,
    "chat_turns": CHAT_TURNS,
    "sentiment_replies": SENTIMENT_REPLIES,
    "dated_questions": DATED_QUESTIONS,
}

# Schemas of additional tables written by the jobs.
VALIDATION_RESULTS = {
    **MAIL_QUEUE,
    "message_id": "string",
    "error": "string",
    "is_valid": "boolean",
}

VALID_RECORDS = {
    "user_email": "string",
    "message_id": "string",
    **MAIL_QUEUE,
    "labels": "array<string>",
}

LAKE_ROWS = {"record_id": "bigint", **BRONZE_EMAILS}

INDEX_ROWS = {
    **EMAIL_INDEX,
    "indexed_at": "timestamp",
    "subject_chunks": "int",
    "body_chunks": "int",
}

SYNC_TOTALS = {
    "user_email": "string",
    "total_processed": "bigint",
    "first_ingested_at": "timestamp",
    "last_run": "timestamp",
}

SYNC_REQUESTS = {
    "user_id": "string",
    "email": "string",
    "since": "timestamp",
    "requested_at": "timestamp",
}

QUALITY_REPORT = {
    "checked_at": "timestamp",
    "total_records": "bigint",
    "completeness": "double",
    "freshness": "double",
    "accuracy": "double",
    "overall_score": "double",
    "status": "string",
}

DAILY_COUNTERS = {
    "user_email": "string",
    "activity_date": "date",
    **dict.fromkeys(("received", "unread", "important", "sent", "drafts"), "bigint"),
}

ARRIVAL_COUNTS = {
    "user_id": "string",
    "sender": "string",
    "sent_at": "timestamp",
    "email_count": "bigint",
}

ALERTS = {
    "email_id": "string",
    "user_id": "string",
    "sender": "string",
    "sent_at": "timestamp",
    "recent_count": "bigint",
}

RESPONSES = {
    "request_id": "bigint",
    "source_ids": "array<string>",
    "top_similarity": "double",
}

ANSWER_SOURCES = {
    "request_id": "bigint",
    "rank": "int",
    "email_id": "string",
    "sender": "string",
    "subject": "string",
    "date": "string",
    "similarity": "double",
    "excerpt": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers and `from_json`."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
