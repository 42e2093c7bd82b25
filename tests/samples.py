"""Factories for test input rows. All addresses, emails and questions are synthetic."""

import base64
import json
from datetime import datetime, timedelta

from postroom.queries import AS_OF

ANN, BOB = "ann@home.example", "bob@home.example"


def ago(**duration: float) -> datetime:
    return AS_OF - timedelta(**duration)


def make_mime_part(
    mime_type: str | None, content: str | bytes | None = None, *parts: dict | None
) -> dict:
    raw = content.encode() if isinstance(content, str) else content
    data = None if raw is None else base64.urlsafe_b64encode(raw).decode()
    return {
        "mime_type": mime_type,
        "body": {"data": data},
        "mime_parts": list(parts) or None,
    }


def make_raw_message(
    message_id: str,
    mailbox=ANN,
    received=AS_OF,
    labels=("INBOX",),
    headers=None,
    payload=None,
) -> dict:
    if headers is None:
        headers = [
            ("From", "shop@store.example"),
            ("To", mailbox),
            ("Subject", f"About {message_id}"),
        ]
    header_structs = [{"name": name, "value": value} for name, value in headers]
    return {
        "id": message_id,
        "user_email": mailbox,
        "label_ids": labels and list(labels),
        "internal_date": round(received.timestamp() * 1000),
        "payload": (payload or make_mime_part("text/plain", "Hello"))
        | {"headers": header_structs},
    }


def record(record_id: int, enqueued_at=AS_OF, **overrides) -> dict:
    message = {
        "message_id": f"m{record_id}",
        "user_email": ANN,
        "subject": "Hi",
        "sender": "shop@store.example",
        "recipient": ANN,
        "timestamp": "2024-01-25T10:00:00Z",
        "body": "Hello",
    }
    return {
        "record_id": record_id,
        "enqueued_at": enqueued_at,
        "record_json": json.dumps(message | overrides),
    }


def stored(message_id: str | None, sent_at=ago(hours=1), **overrides) -> dict:
    return {
        "id": message_id,
        "user_email": ANN,
        "sender": "shop@store.example",
        "recipient": ANN,
        "subject": "Hi",
        "body": "Hello",
        "email_timestamp": sent_at,
        "email_date": sent_at and sent_at.date(),
        "processed_at": sent_at or AS_OF,
        "sender_domain": "store.example",
        "email_length": 5,
        "is_spam": False,
        "is_important": False,
    } | overrides


def make_index_row(email_id: str, sent_at=ago(hours=1), **overrides) -> dict:
    row = {
        "email_id": email_id,
        "user_id": "ann",
        "sender": "shop@store.example",
        "subject": "Hi",
        "body": "Hello",
    }
    return row | {"sent_at": sent_at} | overrides


def make_user(name: str, **overrides) -> dict:
    return {
        "user_id": name,
        "email": f"{name}@home.example",
        "connected": True,
    } | overrides


def make_search_request(request_id: int, **overrides) -> dict:
    return {"request_id": request_id, "user_id": "ann"} | overrides


def make_chat_question(
    question_id: int, message: str | None = "any news?", **overrides
) -> dict:
    return {
        "question_id": question_id,
        "user_id": "ann",
        "message": message,
    } | overrides
