"""DuckDB SQL equivalents of `search`, computed by scoring each request against all of its user's emails."""

from postroom.queries.briefings_sql import SENTIMENTS
from postroom.queries.common_sql import NEWEST_FIRST, in_period, rank, parse_date

_REQUESTS = "search_requests"


def _cosine(embedding_col: str) -> str:
    email = f"{embedding_col}::DOUBLE[]"
    query = "query_embedding::DOUBLE[]"
    norm_product = f"sqrt(list_dot_product({email}, {email})) * sqrt(list_dot_product({query}, {query}))"
    return f"""CASE WHEN len({embedding_col}) > 0 AND len(query_embedding) > 0
        THEN list_dot_product({email}, {query}) / ({norm_product} + 1e-10) ELSE 0 END"""


_SCORE = f"0.3::DOUBLE * {_cosine('subject_embedding')} + 0.7::DOUBLE * {_cosine('body_embedding')}"

_MEETS_CRITERIA = """
    (coalesce(r.sender, '') = '' OR lower(e.sender) LIKE '%' || lower(r.sender) || '%')
    AND (coalesce(r.sender_domain, '') = '' OR lower(e.sender_domain) LIKE '%' || lower(r.sender_domain) || '%')
    AND (from_date IS NULL OR sent_at::DATE >= from_date) AND (to_date IS NULL OR sent_at::DATE <= to_date)
    AND (r.is_important IS NULL OR e.is_important = r.is_important)
"""

_ON_DATE = f"sent_at::DATE = {parse_date('specific_date')}"
_IN_TIME = f"CASE WHEN period <> '' THEN {in_period('period')} ELSE {_ON_DATE} END"


def _ranked_hits(
    columns: str,
    where: str,
    order_by: str = NEWEST_FIRST,
    k: int = 2**31 - 1,
    requests: str = _REQUESTS,
) -> str:
    return f"""
SELECT request_id, {rank("request_id", order_by)} AS rank, email_id, {columns}
FROM {requests} r JOIN email_index e USING (user_id) WHERE {where} QUALIFY rank <= {k}
"""


def _semantic_hits(where: str, requests: str) -> str:
    return _ranked_hits(
        f"{_SCORE} AS similarity", where, f"{_SCORE} DESC, email_id", 5, requests
    )


def _hybrid_hits(where: str, requests: str) -> str:
    predicate = f"{where} AND {_MEETS_CRITERIA} AND {_SCORE} >= 0.1"
    return _ranked_hits(
        f"{_SCORE} AS similarity",
        predicate,
        f"{_SCORE} DESC, {NEWEST_FIRST}",
        5,
        requests,
    )


def _nearest_hits(where: str, requests: str) -> str:
    distance = "list_distance(body_embedding::DOUBLE[], query_embedding::DOUBLE[])"
    columns = f"{distance} AS distance, round(1 - distance, 3) AS similarity"
    predicate = f"{where} AND len(body_embedding) > 0 AND len(query_embedding) > 0"
    return _ranked_hits(columns, predicate, f"{distance}, email_id", 5, requests)


def _filtered_then_nearest_hits(
    filter_predicate: str, nearest_predicate: str, requests: str
) -> str:
    return f"""
SELECT request_id, {rank("request_id", "branch, b.rank")} AS rank, email_id, branch, similarity
FROM (
    SELECT *, 'date' AS branch FROM ({_ranked_hits("1::DOUBLE AS similarity", filter_predicate, requests=requests)})
    UNION ALL BY NAME SELECT *, 'semantic' AS branch FROM ({_nearest_hits(nearest_predicate, requests)})
) b
"""


def strategy_hits(requests: str) -> str:
    is_semantic = (
        "coalesce(strategy, '') NOT IN ('FILTER_FIRST', 'HYBRID', 'GLOBAL_CONTEXT')"
    )
    return " UNION ALL ".join(
        [
            _ranked_hits(
                "0::DOUBLE AS similarity",
                f"strategy = 'FILTER_FIRST' AND {_MEETS_CRITERIA}",
                requests=requests,
            ),
            _ranked_hits(
                "1::DOUBLE AS similarity",
                "strategy = 'GLOBAL_CONTEXT'",
                k=20,
                requests=requests,
            ),
            _hybrid_hits("strategy = 'HYBRID'", requests),
            _semantic_hits(is_semantic, requests),
        ]
    )


def intent_hits(requests: str) -> str:
    has_specific_date = "intent = 'SPECIFIC_DATE' AND specific_date <> ''"
    filter_predicate = f"""CASE WHEN intent = 'IMPORTANT' THEN e.is_important WHEN {has_specific_date} THEN {_ON_DATE}
        WHEN intent = 'TEMPORAL' THEN {in_period("period")} WHEN intent = 'SEMANTIC' THEN false ELSE {_IN_TIME} END"""
    nearest_predicate = (
        f"(intent IN ('IMPORTANT', 'TEMPORAL') OR ({has_specific_date})) IS NOT TRUE"
    )
    return f"SELECT * EXCLUDE (branch) FROM ({_filtered_then_nearest_hits(filter_predicate, nearest_predicate, requests)}) WHERE rank <= 10"


CRITERIA_MATCHES = _ranked_hits("e.sender, sent_at", _MEETS_CRITERIA)
DATE_MATCHES = _ranked_hits("subject, sent_at", _ON_DATE)
PERIOD_MATCHES = _ranked_hits("subject, sent_at", in_period("period"))
ALL_SCORES = _ranked_hits(
    f"user_id, {_SCORE} AS similarity", "true", f"{_SCORE} DESC, email_id"
)
SEMANTIC_HITS = _semantic_hits("true", _REQUESTS)
HYBRID_HITS = _hybrid_hits("true", _REQUESTS)
NEAREST_HITS = _nearest_hits("true", _REQUESTS)
TIME_THEN_NEAREST_HITS = _filtered_then_nearest_hits(_IN_TIME, "true", _REQUESTS)
STRATEGY_HITS = strategy_hits(_REQUESTS)
INTENT_HITS = intent_hits(_REQUESTS)

IMPORTANT_EMAILS = f"""
SELECT user_id, {rank("user_id", NEWEST_FIRST)} AS rank, email_id, sender, subject, sent_at
FROM email_index WHERE user_id IS NOT NULL AND is_important
"""

LATEST_EMAILS = f"""
SELECT user_id, {rank("user_id", NEWEST_FIRST)} AS rank, email_id, subject, sent_at, 1::DOUBLE AS similarity
FROM email_index WHERE user_id IS NOT NULL QUALIFY rank <= 20
"""


def collect_by_rank(expr: str) -> str:
    """Return SQL that collects `expr` into a list ordered by rank. Requests with no hits get an empty list."""
    return f"coalesce(list({expr} ORDER BY rank) FILTER (rank IS NOT NULL), [])"


RESPONSES = f"""
SELECT request_id, {collect_by_rank("email_id")} AS source_ids, max(similarity) AS top_similarity
FROM search_requests LEFT JOIN ({SEMANTIC_HITS}) USING (request_id) GROUP BY request_id
"""


def shown_emails(hits_sql: str) -> str:
    return f"(SELECT * REPLACE (coalesce(sender, '') AS sender) FROM ({hits_sql}) JOIN email_index USING (email_id))"


_SHOWN = shown_emails(INTENT_HITS)

_PICKS = rf"""(
    SELECT *, CASE WHEN regexp_matches(followup, '(?i)draft|reply|respond|r[eé]pond') THEN 'draft'
        WHEN regexp_matches(followup, '(?i)r[eé]sume|summariz') THEN 'summarize' ELSE 'show' END AS action
    FROM {_SHOWN} JOIN (SELECT request_id, followup FROM search_requests) USING (request_id)
    WHERE rank = try_cast(regexp_extract(followup, '(?i)email[\s\v]*(?:num(?:éro|ber)?[\s\v]*)?([0-9]+)', 1) AS INT)
)"""

PICKED_EMAILS = f"SELECT request_id, rank, email_id, subject, action FROM {_PICKS}"

DRAFT_INPUTS = rf"""
SELECT request_id, email_id, sender AS reply_to, concat('Re: ', subject) AS reply_subject,
    left(coalesce(body, ''), 800) AS excerpt,
    regexp_extract(followup, '(?i)(?:draft|reply).*?(?:saying|about|for|at)[\s\v]+(.+)', 1) AS instruction
FROM {_PICKS} WHERE action = 'draft'
"""


def _sender_counts(hits_relation: str) -> str:
    return f"(SELECT request_id, sender, count(*) AS email_count, min(rank) AS first_rank FROM {hits_relation} GROUP BY ALL)"


ESCALATING_SENDERS = f"""
SELECT request_id, {rank("request_id", "first_rank")} AS position, sender, email_count, first_rank
FROM {_sender_counts(_SHOWN)} WHERE email_count >= 3
"""

_KEYWORD = """[w FOR w IN ['urgent', 'asap', 'emergency', 'critical', 'deadline', 'issue', 'problem']
    IF contains(lower(subject), w)][1]"""

KEYWORD_ALERTS = f"""
SELECT request_id, rank, email_id, {_KEYWORD} AS keyword, left(subject, 50) AS subject_start
FROM {_SHOWN} WHERE rank <= 5 AND keyword IS NOT NULL
"""

SHOWN_PICKS = f"""
SELECT request_id, rank, email_id, sender, subject, sent_at, coalesce(is_important, false) AS is_important,
    concat(left(body, 600), '...') AS excerpt, sentiment, emoji,
    if(is_important, ['urgent'], []) || if({_KEYWORD} IS NULL, [], ['keyword']) AS suggestions, {_KEYWORD} AS keyword
FROM (SELECT request_id, rank, email_id FROM {_PICKS} WHERE action = 'show')
JOIN email_index USING (email_id) JOIN ({SENTIMENTS}) USING (email_id)
"""

SUGGESTIONS = f"""
SELECT request_id, {rank("request_id", "step, place")} AS position, kind, detail, email_count, email_id
FROM (
    SELECT request_id, 1 AS step, position AS place, 'escalating' AS kind, sender AS detail, email_count,
        NULL AS email_id
    FROM ({ESCALATING_SENDERS})
    UNION ALL SELECT request_id, 2, 0, 'urgent', NULL, count(*), NULL FROM {_SHOWN} WHERE is_important GROUP BY 1
    UNION ALL SELECT request_id, 3, rank, 'keyword', keyword, 1, email_id FROM ({KEYWORD_ALERTS})
) QUALIFY position <= 5
"""


def followups_of_hits(hits_subquery: str) -> str:
    return f"""
WITH shown AS {hits_subquery}, totals AS (
    SELECT request_id, count(*) AS hits, count(*) FILTER (is_important) AS important FROM shown GROUP BY 1
), leaders AS (
    SELECT * FROM {_sender_counts("shown")} QUALIFY {rank("request_id", "email_count DESC, first_rank")} = 1
)
SELECT request_id, {rank("request_id", "step")} AS position, action, email_count, sender
FROM (
    SELECT request_id, 1 AS step, 'summarize_all' AS action, hits AS email_count, NULL AS sender
    FROM totals WHERE hits > 1
    UNION ALL SELECT request_id, 2, 'draft_reply', NULL, NULL FROM totals WHERE hits > 1
    UNION ALL SELECT request_id, 3, 'prioritize', important, NULL FROM totals WHERE important > 0
    UNION ALL SELECT request_id, 4, 'consolidate', email_count, sender FROM leaders WHERE email_count > 1
    UNION ALL SELECT request_id, unnest([5, 6]), unnest(['schedule', 'report']), NULL, NULL FROM totals
) QUALIFY position <= 3
"""


FOLLOWUPS = f"""
SELECT * FROM ({followups_of_hits(_SHOWN)})
UNION ALL
SELECT request_id, unnest([1, 2]), unnest(['try_period', 'try_sender']), NULL, NULL
FROM search_requests ANTI JOIN ({INTENT_HITS}) USING (request_id)
"""

DESCRIBED_EMAILS = """(
    SELECT *, coalesce(strftime(sent_at, '%Y-%m-%d %H:%M'), 'Unknown') AS shown_date,
        CASE WHEN sender IS NULL THEN 'Unknown' WHEN sender LIKE '%<%' OR sender NOT LIKE '%@%' THEN sender
            ELSE split_part(sender, '@', 1) || ' <' || sender || '>' END AS shown_sender
    FROM email_index
)"""

PLAIN_CONTEXT_LISTS = f"""
SELECT request_id, {collect_by_rank("email_id")} AS source_ids, {collect_by_rank("shown_sender")} AS senders,
    {collect_by_rank("shown_date")} AS dates, {collect_by_rank("coalesce(subject, '')")} AS subjects,
    {collect_by_rank("concat(left(body, 500), if(length(body) > 500, '...', ''))")} AS excerpts
FROM ({SEMANTIC_HITS}) JOIN {DESCRIBED_EMAILS} USING (email_id) GROUP BY request_id
"""

TRIAGE_CONTEXT_LISTS = f"""
WITH suggested AS (SELECT request_id, count(*) AS suggestions FROM ({SUGGESTIONS}) GROUP BY 1)
SELECT request_id, {collect_by_rank("email_id")} AS source_ids, {collect_by_rank("is_important IS TRUE")} AS important_flags,
    {collect_by_rank("sentiment")} AS sentiments, {collect_by_rank("concat(left(body, 600), '...')")} AS excerpts,
    coalesce(any_value(suggestions), 0)::INT AS suggestion_count
FROM (SELECT request_id FROM search_requests)
LEFT JOIN (SELECT * FROM {_SHOWN} JOIN ({SENTIMENTS}) USING (email_id)) USING (request_id)
LEFT JOIN suggested USING (request_id)
GROUP BY request_id
"""
