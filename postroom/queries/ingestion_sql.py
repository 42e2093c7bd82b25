"""DuckDB reference queries for `ingestion`."""

from postroom.queries.common_sql import NOW, bare_address, has_label, json_object, rank
from postroom.queries.lake_sql import advisory_scores
from postroom.queries.mailboxes_sql import PUBLISHED_HEADERS, UNCLEANED_BODIES

_REQUIRED = ("subject", "sender", "recipient", "timestamp", "body")
_FAILED_FIELD = (
    "CASE "
    + " ".join(
        f"WHEN coalesce(\"{name}\", '') = '' THEN '{name}'" for name in _REQUIRED
    )
    + " END"
)
_FIRST_RECIPIENT = (
    "nullif(lower(regexp_extract(recipient, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+')), '')"
)

_PARSED = f"""(
    SELECT record_id, enqueued_at, j IS NULL AS is_malformed, j ->> 'message_id' AS message_id,
        j ->> 'user_email' AS user_email, j ->> 'sender' AS sender, j ->> 'recipient' AS recipient,
        j ->> 'subject' AS subject, j ->> 'body' AS body, (j -> 'labels')::VARCHAR[] AS labels,
        j ->> 'timestamp' AS "timestamp"
    FROM (SELECT *, {json_object("record_json")} AS j FROM mail_queue)
)"""

_CHECKED = f"(SELECT *, {_FAILED_FIELD} AS failed FROM {_PARSED})"

_ENRICHED = f"""(
    SELECT *, try_cast("timestamp" AS TIMESTAMPTZ) AS email_timestamp, string_split(sender, '@')[2] AS sender_domain,
        length(body)::INT AS email_length, {has_label("labels", "SPAM")} AS is_spam,
        NOT is_spam AND ({has_label("labels", "IMPORTANT")} OR {has_label("labels", "STARRED")}) AS is_important
    FROM {_CHECKED} WHERE failed IS NULL
)"""

PARSED_RECORDS = f"SELECT * EXCLUDE (enqueued_at) FROM {_PARSED}"

VALIDATION_RESULTS = f"""
SELECT record_id, message_id, failed IS NULL AS is_valid, 'Missing or empty field: ' || failed AS error FROM {_CHECKED}
"""

VALIDATION_SUMMARY = f"""
SELECT enqueued_at::DATE AS queue_date, count(*) AS total_count, count(*) - count(failed) AS valid_count,
    count(failed) AS invalid_count,
    {", ".join(f"count(*) FILTER (failed = '{name}') AS bad_{name}" for name in _REQUIRED)}
FROM {_CHECKED} GROUP BY 1
"""

ENRICHED_BY_OWNER = f"""
SELECT record_id, coalesce(nullif(user_email, ''), {_FIRST_RECIPIENT}) AS user_email,
    {bare_address("sender")} AS sender_address, lower(string_split(sender_address, '@')[2]) AS sender_domain,
    email_timestamp, email_length, is_spam, is_important
FROM {_ENRICHED}
"""

INGESTED_ROWS = f"""
SELECT record_id, message_id AS id, {_FIRST_RECIPIENT} AS user_email, sender, recipient, subject, email_timestamp,
    email_timestamp::DATE AS email_date, enqueued_at AS processed_at, sender_domain, email_length, is_spam, is_important
FROM {_ENRICHED}
"""

FIRST_DELIVERIES = f"""
SELECT user_email, message_id, record_id, enqueued_at, labels FROM {_PARSED}
WHERE user_email <> '' AND message_id <> '' QUALIFY {rank("user_email, message_id", "enqueued_at, record_id")} = 1
"""

CLOSED_SILVER_WINDOWS = f"""
SELECT window_start, window_start + INTERVAL 15 SECOND AS window_end, sender_domain, count(*) AS emails_count,
    avg(email_length) AS avg_email_length, list(subject ORDER BY subject) AS subjects_list
FROM (SELECT *, time_bucket(INTERVAL 15 SECOND, enqueued_at) AS window_start, max(enqueued_at) OVER () AS newest
      FROM {_ENRICHED})
WHERE window_start + INTERVAL 15 SECOND <= newest - INTERVAL 5 SECOND
GROUP BY window_start, sender_domain
"""

CLOSED_SENT_HOURS = f"""
WITH kept AS (
    SELECT *, date_trunc('hour', email_timestamp) AS window_start, window_start + INTERVAL 3605 SECOND AS closes_at
    FROM {_ENRICHED} WHERE email_timestamp <= enqueued_at
), batches AS (SELECT enqueued_at::DATE AS batch, max(email_timestamp) AS newest FROM kept GROUP BY 1)
SELECT window_start, sender_domain, count(*) AS emails_count, avg(email_length) AS avg_email_length
FROM kept WHERE enqueued_at::DATE <= (SELECT min(batch) FROM batches WHERE newest >= closes_at) GROUP BY ALL
"""

NIGHTLY_SUMMARY = f"""
WITH published AS (
    SELECT *, {_FAILED_FIELD} IS NULL AS is_valid
    FROM ({PUBLISHED_HEADERS})
    JOIN (SELECT user_email, id AS message_id, body FROM ({UNCLEANED_BODIES})) USING (user_email, message_id)
), lake AS (
    SELECT id, user_email, sender, subject, email_timestamp, processed_at FROM bronze_emails
    UNION ALL
    SELECT message_id, {_FIRST_RECIPIENT}, sender, subject, "timestamp"::TIMESTAMPTZ, {NOW}
    FROM published WHERE is_valid
), appended AS (
    SELECT user_id FROM lake JOIN app_users ON user_email = email
    WHERE id IS NOT NULL AND id NOT IN (SELECT email_id FROM email_index)
    QUALIFY {rank("id", "processed_at, user_email")} = 1
)
SELECT user_id, (SELECT count(*) FROM published WHERE user_email = email) AS extracted,
    (SELECT count(*) FROM published WHERE user_email = email AND is_valid) AS valid,
    (SELECT count(*) FROM published WHERE user_email = email AND NOT is_valid) AS rejected,
    coalesce(total_records, 0) AS lake_rows,
    (SELECT count(*) FROM appended a WHERE a.user_id = u.user_id) AS newly_indexed, status AS quality_status
FROM app_users u LEFT JOIN ({advisory_scores("user_email AS email", "lake")}) USING (email)
"""

_DECLARED_FIELDS = "['labels', 'message_id', 'user_email', 'sender', 'recipient', 'subject', 'body', 'timestamp']"

SCHEMA_DRIFT = f"""
WITH objects AS (
    SELECT *, enqueued_at::DATE AS queue_date, count(*) OVER (PARTITION BY enqueued_at::DATE) AS total
    FROM (SELECT *, {json_object("record_json")} AS j FROM mail_queue) WHERE j IS NOT NULL
), members AS (
    SELECT record_id, m.key AS field,
        CASE WHEN m.type = 'VARCHAR' THEN 'string' WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type) END AS json_type
    FROM objects, json_each(j) m
    QUALIFY {rank("record_id, m.key", "m.id DESC")} = 1
    UNION ALL
    SELECT record_id, unnest([name FOR name IN {_DECLARED_FIELDS} IF NOT list_contains(json_keys(j), name)]), 'absent'
    FROM objects
)
SELECT queue_date, field, json_type, count(*) AS record_count, count(*) / any_value(total) AS share,
    min(min(enqueued_at)) OVER (PARTITION BY field, json_type) AS first_seen,
    CASE WHEN NOT list_contains({_DECLARED_FIELDS}, field) THEN 'unknown' WHEN json_type IN ('null', 'absent') THEN 'missing'
        WHEN json_type = if(field = 'labels', 'array', 'string') THEN 'ok' ELSE 'retyped' END AS status
FROM members JOIN objects USING (record_id)
GROUP BY queue_date, field, json_type
"""
