"""DuckDB reference queries for `briefings`."""

from postroom.queries.common_sql import (
    NEWEST_FIRST,
    in_period,
    json_object,
    json_string,
    rank,
)

SENTIMENTS = f"""
SELECT email_id, left(coalesce(nullif(body, ''), subject, ''), 500) AS model_input,
    coalesce(j ->> 'sentiment', 'neutral') AS sentiment, coalesce(try_cast(j ->> 'score' AS DOUBLE), 0.5) AS score,
    if(j IS NULL, '😐', {json_string("j", "emoji")}) AS emoji, j IS NULL AS is_fallback
FROM email_index LEFT JOIN (
    SELECT * FROM (
        SELECT email_id, {json_object("reply")} AS j FROM sentiment_replies
        QUALIFY {rank("email_id", "reply_id DESC")} = 1
    )
    WHERE (j ->> 'sentiment') IN ('positive', 'negative', 'neutral') AND json_type(j, '$.score') <> 'VARCHAR'
        AND try_cast(j ->> 'score' AS DOUBLE) BETWEEN 0 AND 1
) USING (email_id)
"""

_PERIOD = "unnest(['today', 'yesterday', 'last_week']) AS period"

_PERIOD_MAIL = f"""(
    SELECT *, {rank("user_id, period", NEWEST_FIRST)} AS place
    FROM (SELECT *, {_PERIOD} FROM email_index JOIN ({SENTIMENTS}) USING (email_id))
    WHERE user_id IS NOT NULL AND {in_period("period")}
)"""

PERIOD_TOP_SENDERS = f"""
SELECT user_id, period, {rank("user_id, period", "email_count DESC, first_place")} AS rank, sender, email_count,
    latest_sent_at
FROM (
    SELECT user_id, period, coalesce(sender, '') AS sender, count(*) AS email_count, min(place) AS first_place,
        max(sent_at) AS latest_sent_at
    FROM {_PERIOD_MAIL} GROUP BY 1, 2, 3
) QUALIFY rank <= 3
"""

_SENTIMENT_COUNTS = ", ".join(
    f"count(*) FILTER (place <= 20 AND sentiment = '{label}') AS {label}"
    for label in ("positive", "negative", "neutral")
)

SENTIMENT_MIX = (
    f"SELECT user_id, period, {_SENTIMENT_COUNTS} FROM {_PERIOD_MAIL} GROUP BY ALL"
)

ACTION_ITEMS = f"""
SELECT user_id, period, place AS rank, email_id, sender, subject, sent_at, 'Marked as important' AS reason
FROM {_PERIOD_MAIL} WHERE place <= 5 AND is_important
"""

_STATISTICS = f"""(
    SELECT user_id, period, count(email_id) AS total_emails, count(*) FILTER (is_important) AS urgent_emails,
        coalesce(any_value(senders), []) AS top_senders, coalesce(any_value(counts), []) AS top_sender_counts, {_SENTIMENT_COUNTS},
        coalesce(list(email_id ORDER BY place) FILTER (place <= 5 AND is_important), []) AS action_ids,
        coalesce(list(subject ORDER BY place) FILTER (place <= 5 AND is_important), []) AS subjects
    FROM (SELECT user_id, {_PERIOD} FROM app_users)
    LEFT JOIN {_PERIOD_MAIL} USING (user_id, period)
    LEFT JOIN (
        SELECT user_id, period, list(sender ORDER BY rank) AS senders, list(email_count ORDER BY rank) AS counts
        FROM ({PERIOD_TOP_SENDERS}) GROUP BY ALL
    ) USING (user_id, period)
    GROUP BY user_id, period
)"""

PERIOD_STATISTICS = f"SELECT * EXCLUDE (subjects) FROM {_STATISTICS}"

BRIEFING_FACTS = f"""
SELECT user_id, total_emails, urgent_emails, top_senders, positive, negative, neutral,
    [left(coalesce(s, ''), 60) FOR s IN subjects[1:3]] AS action_subjects,
    list_where(['many_urgent', 'negative_mail', 'high_volume'], [urgent_emails > 5, negative > 2, total_emails > 30])
        AS tips
FROM {_STATISTICS} WHERE period = 'today'
"""

ESCALATION_ALERTS = """
SELECT email_id, user_id, sender, sent_at,
    count(*) OVER (PARTITION BY user_id, sender ORDER BY sent_at RANGE INTERVAL 6 HOUR PRECEDING) AS recent_count
FROM email_index WHERE user_id IS NOT NULL AND sent_at IS NOT NULL AND sender <> '' QUALIFY recent_count >= 3
"""
