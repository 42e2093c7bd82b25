"""DuckDB SQL equivalents of the queries in `questions`, excluding generated answer text."""

from postroom.queries.briefings_sql import SENTIMENTS
from postroom.queries.common_sql import (
    TODAY,
    json_object,
    json_string,
    parse_date,
    stripped,
)
from postroom.queries.index_sql import with_vector
from postroom.queries.search_sql import (
    DESCRIBED_EMAILS,
    IMPORTANT_EMAILS,
    followups_of_hits,
    intent_hits,
    collect_by_rank,
    shown_emails,
    strategy_hits,
)

STRATEGIES = r"""
SELECT question_id, coalesce(named, 'SEMANTIC_FIRST') AS strategy, named IS NULL AS is_fallback
FROM (
    SELECT *, nullif(regexp_extract(strategy_reply,
        '^[\x00-\x20\x7f]*(FILTER_FIRST|SEMANTIC_FIRST|HYBRID|GLOBAL_CONTEXT)[\x00-\x20\x7f]*$', 1), '') AS named
    FROM chat_questions
)
"""

INTENTS = f"""
SELECT question_id, coalesce(j ->> 'intent', 'SEMANTIC') AS intent, {json_string("j", "period")} AS period,
    {json_string("j", "specific_date")} AS specific_date, j IS NULL AS is_fallback
FROM (
    SELECT question_id, {json_object("intent_reply")} AS said,
        if(json_type(said, '$.intent') = 'VARCHAR', said, NULL) AS j
    FROM chat_questions
)
"""

_UNFENCED = stripped(
    "replace(replace(coalesce(criteria_reply, '{}'), '```json', ''), '```', '')"
)

CRITERIA = f"""
WITH replies AS (SELECT question_id, {json_object(_UNFENCED)} AS said FROM chat_questions), sound AS (
    SELECT question_id, said AS j FROM replies
    WHERE said IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM json_each(said) m WHERE (CASE
            WHEN m.key IN ('sender', 'senderDomain') THEN m.type IN ('NULL', 'VARCHAR')
            WHEN m.key IN ('fromDate', 'toDate') THEN m.type = 'NULL' OR {parse_date("(m.value ->> '$')")} IS NOT NULL
            WHEN m.key = 'isImportant' THEN m.type IN ('NULL', 'BOOLEAN') END) IS NOT TRUE
    )
)
SELECT question_id, j ->> 'sender' AS sender, j ->> 'senderDomain' AS sender_domain,
    try_cast(j ->> 'fromDate' AS DATE) AS from_date, try_cast(j ->> 'toDate' AS DATE) AS to_date,
    try_cast(j ->> 'isImportant' AS BOOLEAN) AS is_important, j IS NULL AS parse_failed
FROM replies LEFT JOIN sound USING (question_id)
"""

_NUMBER = r" *-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)? *"

VECTORS = rf"""
SELECT question_id,
    CASE WHEN coalesce(embedding_reply, '') = '' THEN 'missing' WHEN embedding_reply = '[]' THEN 'empty'
         WHEN regexp_full_match(embedding_reply, '\[{_NUMBER}(?:,{_NUMBER})*\]')
            AND len(numbers) = 64 AND len([x FOR x IN numbers IF isfinite(x)]) = 64 THEN 'ok'
         ELSE 'malformed' END AS status,
    if(status IN ('ok', 'empty'), numbers, NULL) AS embedding
FROM (SELECT *, try_cast(embedding_reply AS FLOAT[]) AS numbers FROM chat_questions)
"""

TRANSCRIPTS = """
SELECT question_id, count(turn) AS turn_count,
    concat(string_agg(line, '' ORDER BY turn), 'User: ', coalesce(message, 'null')) AS transcript
FROM chat_questions LEFT JOIN (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'null') || ': ' || coalesce(content, 'null') || chr(10) AS line
    FROM chat_turns
) USING (conv_id) GROUP BY question_id, message
"""

_REQUESTS = f"""
SELECT question_id AS request_id, embedding AS query_embedding, * EXCLUDE (is_fallback)
FROM chat_questions JOIN ({STRATEGIES}) USING (question_id) JOIN ({INTENTS}) USING (question_id)
JOIN ({CRITERIA}) USING (question_id) JOIN ({VECTORS}) USING (question_id)
"""

ANSWER_SOURCES = f"""
WITH requests AS MATERIALIZED ({_REQUESTS}), hits AS ({strategy_hits("requests")})
SELECT request_id AS question_id, rank, email_id, shown_sender AS sender, coalesce(subject, '') AS subject,
    shown_date AS date, similarity
FROM hits JOIN {DESCRIBED_EMAILS} USING (email_id)
"""

STRATEGY_ANSWER_FACTS = f"""
SELECT question_id, strategy, count(rank) AS source_count, arg_min(email_id, rank) AS first_source,
    arg_max(email_id, rank) AS last_source, arg_min(similarity, rank) AS top_similarity
FROM ({STRATEGIES}) LEFT JOIN ({ANSWER_SOURCES}) USING (question_id) GROUP BY ALL
"""

INTENT_ANSWER_FACTS = f"""
WITH routed AS MATERIALIZED (
    SELECT *,
        regexp_matches(coalesce(message, ''), '(?i)good morning|briefing|what.*need.*know|morning summary') AS brief
    FROM ({_REQUESTS})
), found AS MATERIALIZED {shown_emails(intent_hits("(SELECT * FROM routed WHERE NOT brief)"))}
SELECT question_id, if(brief, 'BRIEFING', intent) AS route, {collect_by_rank("email_id")} AS source_ids,
    count(*) FILTER (sentiment = 'negative') AS negative_sources, coalesce(any_value(actions), []) AS followups
FROM routed LEFT JOIN (SELECT * FROM found JOIN ({SENTIMENTS}) USING (email_id)) USING (request_id)
LEFT JOIN (
    SELECT request_id, list(action ORDER BY position) AS actions
    FROM ({followups_of_hits("(SELECT * FROM found)")}) GROUP BY 1
) USING (request_id)
GROUP BY 1, 2
"""

QUICK_ANSWER_FACTS = f"""
SELECT question_id, route, {collect_by_rank("email_id")} AS source_ids, {collect_by_rank("left(coalesce(body, ''), 500)")} AS excerpts
FROM (
    SELECT *, CASE WHEN coalesce(user_id, '') = '' THEN 'rejected'
        WHEN regexp_matches(lower(message), 'good morning|briefing|what do i need to know') THEN 'briefing'
        ELSE 'important' END AS route
    FROM chat_questions
) q
LEFT JOIN (SELECT i.*, body FROM ({IMPORTANT_EMAILS}) i JOIN email_index USING (email_id) WHERE rank <= 3) e
    ON e.user_id = q.user_id AND route = 'important'
GROUP BY 1, 2
"""

OFFLINE_ROUTES = f"""
WITH read AS (
    SELECT question_id, vector, lower(coalesce(message, '')) AS said, unnest(['strategy', 'intent']) AS router,
        [p FOR p IN ['today', 'yesterday', 'last_week'] IF contains(said, replace(p, '_', ' '))][1] AS named
    FROM {with_vector("chat_questions", "message", "vector")}
), routed AS (
    SELECT *, CASE
        WHEN router = 'intent' AND regexp_matches(said, 'good morning|briefing|what.*need.*know|morning summary')
            THEN 'BRIEFING'
        WHEN named IS NOT NULL AND contains(said, 'about') THEN 'HYBRID'
        WHEN named IS NOT NULL THEN if(router = 'intent', 'TEMPORAL', 'FILTER_FIRST')
        WHEN contains(said, 'important') THEN if(router = 'intent', 'IMPORTANT', 'FILTER_FIRST')
        WHEN router = 'intent' THEN 'SEMANTIC'
        ELSE if(contains(said, 'inbox'), 'GLOBAL_CONTEXT', 'SEMANTIC_FIRST') END AS route,
        router = 'strategy' AND route IN ('FILTER_FIRST', 'HYBRID') AS filters,
        route IN ('SEMANTIC_FIRST', 'SEMANTIC', 'HYBRID') AS embeds
    FROM read
)
SELECT question_id, router, route,
    if(route = 'BRIEFING', [], [router]) || if(filters, ['criteria'], []) || if(embeds, ['embedding'], []) AS calls,
    if(router = 'intent' AND route <> 'BRIEFING', named, NULL) AS period,
    if(filters, {TODAY} - CASE named WHEN 'today' THEN 0 WHEN 'yesterday' THEN 1 WHEN 'last_week' THEN 7 END, NULL)
        AS from_date,
    if(filters, {TODAY} - (named = 'yesterday')::INT, NULL) AS to_date,
    if(filters AND contains(said, 'important'), true, NULL) AS is_important,
    if(embeds, vector, NULL) AS query_embedding
FROM routed
"""
