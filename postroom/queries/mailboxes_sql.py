"""DuckDB SQL equivalents of the queries in `mailboxes`."""

from postroom.queries.common_sql import NOW, TODAY, bare_address, has_label, rank

_MESSAGES = "(SELECT DISTINCT *, make_timestamptz(internal_date * 1000) AS received_at FROM raw_messages)"
_MONDAY = f"date_trunc('week', {TODAY})::DATE"
_INBOX, _SENT, _DRAFT, _UNREAD, _IMPORTANT = (
    has_label("label_ids", label)
    for label in ("INBOX", "SENT", "DRAFT", "UNREAD", "IMPORTANT")
)


def _header(name: str) -> str:
    return f"[h.value FOR h IN payload.headers IF lower(h.name) = '{name}'][-1]"


def _exact_header(name: str, position: int = -1) -> str:
    return f"[h.value FOR h IN payload.headers IF h.name = '{name}'][{position}]"


def _decoded(data: str) -> str:
    return f"try(decode(from_base64(translate({data}, '-_', '+/'))))"


FLAT_MESSAGES = rf"""
WITH pieces AS (
    SELECT *, regexp_extract({_header("date")},
        '^(?:[A-Z][a-z][a-z], +)?(\d\d? +[A-Z][a-z][a-z] +\d{{4}} +\d\d:\d\d)(:\d\d)?'
        || '(?: +([+-]\d{{4}}|UTC?|GMT|[ECMP][SD]T))?(?: +\(.*\))?$', ['minute', 'second', 'zone']) AS said
    FROM {_MESSAGES}
), times AS (
    SELECT *,
        try_strptime(said.minute || coalesce(nullif(said.second, ''), ':00'), '%d %b %Y %H:%M:%S') AS local_time,
        CASE WHEN said.zone IN ('', 'UT', 'UTC', 'GMT') THEN 0
             WHEN said.zone LIKE '%T' THEN -60 * (4 + instr('ECMP', said.zone[1]) - (said.zone[2] = 'D')::INT)
             ELSE (said.zone[1] || '1')::INT * (said.zone[2:3]::INT * 60 + said.zone[4:5]::INT) END AS ahead
    FROM pieces
)
SELECT user_email, id AS message_id, coalesce({_header("from")}, '') AS sender,
    coalesce({_header("to")}, '') AS recipient, coalesce({_header("subject")}, '') AS subject, label_ids AS labels,
    strftime(coalesce(local_time - to_minutes(ahead), {NOW} AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%SZ') AS "timestamp"
FROM times
"""

# Plain-text bodies before cleaning; SQL cannot decode HTML entities.
UNCLEANED_BODIES = f"""
SELECT user_email, id, coalesce({_decoded("data")}, '') AS body
FROM (
    SELECT *, coalesce(
        [p.body.data FOR p IN payload.mime_parts IF p.mime_type = 'text/plain' AND p.body.data <> ''][1],
        payload.body.data) AS data
    FROM {_MESSAGES}
)
"""

FIRST_BODIES = f"""
WITH parts AS (
    SELECT user_email, id, unnest(payload.mime_parts) AS part, generate_subscripts(payload.mime_parts, 1) AS i
    FROM {_MESSAGES}
), leaves AS (
    SELECT user_email, id, i, unnest(part.mime_parts) AS leaf, generate_subscripts(part.mime_parts, 1) AS j FROM parts
), nodes AS (
    SELECT user_email, id, 0 AS i, 0 AS j, 0 AS depth, payload.mime_type, payload.body.data FROM {_MESSAGES}
    UNION ALL SELECT user_email, id, i, 0, 1, part.mime_type, part.body.data FROM parts
    UNION ALL SELECT user_email, id, i, j, 2, leaf.mime_type, leaf.body.data FROM leaves
), found AS (
    SELECT *, {_decoded("data")} AS decoded FROM nodes WHERE decoded <> '' QUALIFY {rank("user_email, id", "i, j")} = 1
)
SELECT user_email, id, mime_type, depth, coalesce(decoded, '') AS body
FROM {_MESSAGES} LEFT JOIN found USING (user_email, id)
"""

RECENT_LISTING = f"""
SELECT user_email, {rank("user_email", "internal_date DESC, id")} AS rank, id, {_exact_header("Subject")} AS subject,
    {_exact_header("From")} AS sender, {_exact_header("Date")} AS date_header, snippet, body
FROM {_MESSAGES} JOIN ({FIRST_BODIES}) USING (user_email, id)
QUALIFY rank <= 10
"""

SYNC_CANDIDATES = f"""
SELECT user_email, id FROM {_MESSAGES}
WHERE user_email NOT IN (SELECT user_email FROM seen_messages) OR received_at > {NOW} - INTERVAL 24 HOUR
QUALIFY {rank("user_email", "internal_date DESC, id")} <= 50
"""

SYNC_BACKLOG = f"""
SELECT user_email, id, received_at, user_email IN (SELECT user_email FROM seen_messages) AS has_checkpoint
FROM {_MESSAGES} m ANTI JOIN seen_messages s ON s.user_email = m.user_email AND s.message_id = m.id
"""

PUBLISHED_HEADERS = f"""
SELECT * FROM ({FLAT_MESSAGES}) SEMI JOIN (
    SELECT user_email, id AS message_id FROM ({SYNC_CANDIDATES}) JOIN ({SYNC_BACKLOG}) USING (user_email, id)
    WHERE user_email IN (SELECT email FROM app_users WHERE connected)
) USING (user_email, message_id)
"""

CHECKPOINT_TOTALS = f"""
SELECT user_email, sum(is_new)::BIGINT AS added, count(*) AS total_processed, min(ingested_at) AS first_ingested_at,
    {NOW} AS last_run
FROM (SELECT user_email, ingested_at, 0 AS is_new FROM seen_messages
      UNION ALL SELECT user_email, {NOW}, 1 FROM ({SYNC_BACKLOG}))
GROUP BY user_email
"""

REFRESHED_USERS = f"""
SELECT user_id, email, needs_sync, last_sync_date AS previous_sync_date,
    if(needs_sync, {NOW}, last_sync_date) AS last_sync_date
FROM (
    SELECT *, connected AND (last_sync_date IS NULL OR EXISTS (
        SELECT 1 FROM {_MESSAGES} WHERE user_email = email AND received_at > date_trunc('second', last_sync_date)
    )) AS needs_sync
    FROM app_users
)
"""

DAILY_COUNTERS = f"""
SELECT user_email, received_at::DATE AS activity_date, count(*) FILTER ({_INBOX}) AS received,
    count(*) FILTER ({_INBOX} AND {_UNREAD}) AS unread, count(*) FILTER ({_INBOX} AND {_IMPORTANT}) AS important,
    count(*) FILTER ({_SENT}) AS sent, count(*) FILTER ({_DRAFT}) AS drafts
FROM {_MESSAGES} GROUP BY ALL
"""

WEEKLY_ACTIVITY = f"""
SELECT user_email, activity_date, strftime(activity_date, '%a') AS day_name,
    strftime(activity_date, '%-d %b') AS date_label, coalesce(received, 0) AS email_count,
    100 * email_count / greatest(max(email_count) OVER (PARTITION BY user_email), 1) AS percent_of_max
FROM (SELECT email AS user_email, {_MONDAY} + unnest(range(7))::INT AS activity_date FROM app_users)
LEFT JOIN (SELECT * FROM ({DAILY_COUNTERS}) WHERE activity_date <= {TODAY}) USING (user_email, activity_date)
"""

WEEKLY_TOP_SENDERS = f"""
WITH counts AS (
    SELECT user_email, {bare_address("header")} AS sender_email, count(*) AS email_count
    FROM (SELECT *, {_exact_header("From", 1)} AS header FROM {_MESSAGES})
    WHERE {_INBOX} AND received_at::DATE BETWEEN {_MONDAY} AND {TODAY} AND header IS NOT NULL
    GROUP BY ALL
)
SELECT user_email, {rank("user_email", "email_count DESC, sender_email")} AS rank, sender_email,
    CASE WHEN host IS NULL THEN sender_email WHEN host ILIKE '%linkedin%' THEN 'LinkedIn'
         WHEN host ILIKE '%google%' THEN 'Google' WHEN host ILIKE '%amazon%' THEN 'Amazon'
         ELSE upper(split_part(host, '.', 1)[1]) || split_part(host, '.', 1)[2:] END AS sender_name,
    email_count, 100 * email_count / max(email_count) OVER (PARTITION BY user_email) AS percent_of_max
FROM (SELECT *, string_split(sender_email, '@')[2] AS host FROM counts)
QUALIFY rank <= 10
"""

DASHBOARD = f"""
SELECT user_email, coalesce(received, 0) AS total_emails, total_emails AS received_today,
    coalesce(unread, 0) AS unread_messages, coalesce(important, 0) AS important_emails,
    coalesce(sent, 0) AS sent_emails, coalesce(all_drafts, 0) AS draft_emails, weekly_counts,
    coalesce(addresses, []) AS top_senders, coalesce(counts, []) AS top_sender_counts,
    coalesce(leader, 'N/A') AS most_active_sender, total_emails::DOUBLE AS average_emails_per_day,
    strftime({TODAY}, '%a') AS busiest_day
FROM (SELECT user_email, list(email_count ORDER BY activity_date) AS weekly_counts FROM ({WEEKLY_ACTIVITY}) GROUP BY 1)
LEFT JOIN (SELECT * FROM ({DAILY_COUNTERS}) WHERE activity_date = {TODAY}) USING (user_email)
LEFT JOIN (SELECT user_email, count(*) AS all_drafts FROM {_MESSAGES} WHERE {_DRAFT} GROUP BY 1) USING (user_email)
LEFT JOIN (
    SELECT user_email, list(sender_email ORDER BY rank) AS addresses, list(email_count ORDER BY rank) AS counts,
        arg_min(sender_name, rank) AS leader
    FROM ({WEEKLY_TOP_SENDERS}) GROUP BY 1
) USING (user_email)
"""

_LINKS = f"""
SELECT *, nullif({_header("message-id")}, '') AS own, nullif({_header("in-reply-to")}, '') AS target FROM {_MESSAGES}
"""

REPLY_THREADS = f"""
WITH RECURSIVE links AS ({_LINKS}), parents AS (
    SELECT m.user_email, m.id, p.id AS parent_id
    FROM links m LEFT JOIN (SELECT * FROM links QUALIFY {rank("user_email, own", "internal_date, id")} = 1) p
        ON p.user_email = m.user_email AND p.own = m.target AND (p.internal_date, p.id) < (m.internal_date, m.id)
), placed AS (
    SELECT *, id AS root_id, 0 AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT c.*, p.root_id, p.depth + 1
    FROM parents c JOIN placed p ON c.user_email = p.user_email AND c.parent_id = p.id
)
SELECT *, count(*) OVER (PARTITION BY user_email, root_id) AS thread_size FROM placed
"""

REPLY_TIMES = f"""
WITH links AS ({_LINKS})
SELECT user_email, count(*) AS received, count(delay) AS answered, avg(delay) / 60000 AS mean_minutes,
    median(delay) / 60000 AS median_minutes
FROM (
    SELECT m.user_email, m.id, min(r.internal_date - m.internal_date) AS delay
    FROM (SELECT * FROM links WHERE {_INBOX}) m LEFT JOIN (SELECT * FROM links WHERE {_SENT}) r
        ON r.user_email = m.user_email AND r.target = m.own AND r.internal_date > m.internal_date
    GROUP BY ALL
) GROUP BY user_email
"""
