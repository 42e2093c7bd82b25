"""DuckDB reference queries for `index`, matching the offline embedder."""

from postroom.queries.briefings_sql import SENTIMENTS
from postroom.queries.common_sql import SPACES, bare_address


def _tokens(text: str) -> str:
    return f"[t FOR t IN regexp_split_to_array(coalesce({text}, ''), '{SPACES}') IF t <> '']"


def with_vector(
    relation: str, text: str, output_column: str, chunk_tokens: int = 10**9
) -> str:
    """Build a subquery that adds the mean of the text's chunk vectors as `output_column`, plus token and chunk counts."""
    return f"""(
    WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, {_tokens(text)} AS tokens, * FROM {relation}),
    counts AS (
        SELECT n, (i - 1) // {chunk_tokens} AS chunk, ('0x' || md5(token)[1:2])::INT % 64 AS place, count(*) AS c
        FROM (SELECT n, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS i FROM numbered) GROUP BY ALL
    ), sums AS (
        SELECT n, place, sum(scaled) AS total
        FROM (SELECT *, c / sqrt(sum(c * c) OVER (PARTITION BY n, chunk)) AS scaled FROM counts) GROUP BY ALL
    )
    SELECT * EXCLUDE (n, tokens, totals), len(tokens)::INT AS {output_column}_tokens,
        ceil(len(tokens) / {chunk_tokens})::INT AS {output_column}_chunks,
        [coalesce(totals[p] / {output_column}_chunks, 0)::FLOAT FOR p IN range(64)] AS {output_column}
    FROM numbered LEFT JOIN (SELECT n, map(list(place), list(total)) AS totals FROM sums GROUP BY n) USING (n)
)"""


def _with_both_vectors(relation: str, chunk_tokens: int = 10**9) -> str:
    return with_vector(
        with_vector(relation, "subject", "of_subject", chunk_tokens),
        "body",
        "of_body",
        chunk_tokens,
    )


def _first_deliveries(join_type: str) -> str:
    return f"""(
    SELECT * FROM bronze_emails {join_type} app_users ON user_email = email
    WHERE id IS NOT NULL AND id NOT IN (SELECT email_id FROM email_index)
    QUALIFY rank() OVER (PARTITION BY id ORDER BY processed_at, user_email NULLS LAST) = 1
)"""


_TRUNCATED_ROWS = f"""(
    SELECT * REPLACE (left(coalesce(subject, ''), 10000) AS subject, left(coalesce(body, ''), 10000) AS body)
    FROM {_first_deliveries("JOIN")}
)"""

# The next three queries list all candidate rows: when deliveries of an ID tie, the job may append any one of them.
APPENDABLE_ROWS = f"""
SELECT DISTINCT id AS email_id, user_id, {bare_address("sender")} AS sender, {bare_address("recipient")} AS receiver,
    date_trunc('millisecond', email_timestamp) AS sent_at, coalesce(sender_domain, '') AS sender_domain, is_important,
    subject, body, of_subject AS subject_embedding, of_body AS body_embedding
FROM {_with_both_vectors(_TRUNCATED_ROWS)}
"""

STREAMABLE_ROWS = f"""
SELECT DISTINCT id AS email_id, user_id, processed_at AS indexed_at, is_important, length(body)::INT AS body_length,
    body_embedding
FROM {with_vector(_TRUNCATED_ROWS, "body", "body_embedding")}
"""

LOADABLE_ROWS = f"""
SELECT DISTINCT id AS email_id,
    coalesce(nullif(regexp_extract(sender, '<([^<>]+)>', 1), ''),
        regexp_replace(sender, '^{SPACES}|{SPACES}$', '', 'g'), '') AS sender,
    coalesce(nullif(regexp_extract(recipient, '<([^<>]+)>', 1), ''),
        regexp_replace(recipient, '^{SPACES}|{SPACES}$', '', 'g'), '') AS receiver,
    length(body)::INT AS body_length, of_subject_chunks AS subject_chunks, of_body_chunks AS body_chunks,
    of_subject AS subject_embedding, of_body AS body_embedding
FROM {_with_both_vectors(_first_deliveries("LEFT JOIN"), 2000)}
"""

MESSAGE_VECTORS = f"""
SELECT email_id, of_subject AS subject_vector, of_body AS body_vector FROM {_with_both_vectors("email_index")}
"""

CHUNKED_BODY_VECTORS = f"""
SELECT id, user_email, body_vector_tokens AS token_count, body_vector_chunks AS chunk_count, body_vector
FROM {with_vector("bronze_emails", "body", "body_vector", 2000)}
"""

BACKLOG = """
SELECT user_email, u.user_id, count(*) AS lake_rows, count(*) - count(id) AS rows_without_id,
    count(DISTINCT id) FILTER (i.user_id = u.user_id) AS indexed_own,
    count(DISTINCT email_id) FILTER ((i.user_id = u.user_id) IS NOT TRUE) AS indexed_elsewhere,
    count(DISTINCT id) FILTER (email_id IS NULL) AS waiting,
    min(processed_at) FILTER (id IS NOT NULL AND email_id IS NULL) AS oldest_waiting
FROM bronze_emails LEFT JOIN app_users u ON user_email = email LEFT JOIN email_index i ON id = email_id
GROUP BY ALL
"""

EXPORTED_VECTORS = """
SELECT email_id, sender, receiver, sent_at, sender_domain, is_important, subject_embedding, body_embedding
FROM email_index
"""

CHECKPOINTED_EMAILS = (
    f"{EXPORTED_VECTORS} WHERE email_id IN (SELECT message_id FROM seen_messages)"
)


def _count_matching_words(words: str) -> str:
    return f"len([w FOR w IN {words.split()} IF contains(lower(model_input), w)])"


COMPLETED_SENTIMENTS = f"""
SELECT email_id, is_new, is_fallback AS asked,
    CASE WHEN NOT asked THEN sentiment WHEN p > n THEN 'positive' WHEN n > p THEN 'negative' ELSE 'neutral' END
        AS sentiment,
    if(asked, (p + 1) / (p + n + 2), score) AS score
FROM (
    SELECT *, {_count_matching_words("thanks happy excellent love merci")} AS p,
        {_count_matching_words("disappointed unacceptable broken frustrated regret")} AS n
    FROM (
        SELECT *, false AS is_new FROM ({SENTIMENTS})
        UNION ALL BY NAME
        SELECT DISTINCT id AS email_id, left(if(body = '', subject, body), 500) AS model_input, true AS is_fallback,
            true AS is_new
        FROM {_TRUNCATED_ROWS}
    )
)
"""
