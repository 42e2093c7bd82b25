"""DuckDB SQL equivalents of the queries in `lake`."""

from postroom.queries.common_sql import NOW, TODAY, rank
from postroom.queries.lake import SHARED_MAILBOX


def _count_non_empty_cells(*columns: str) -> str:
    return (
        "("
        + " + ".join(f"count(nullif({column}::VARCHAR, ''))" for column in columns)
        + ")"
    )


def advisory_scores(group_by: str, table: str = "bronze_emails") -> str:
    """Build the advisory quality score query. The epsilon ensures half-up rounding despite floating-point error."""
    is_valid_sender = (
        r"regexp_full_match(sender, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')"
    )
    age_seconds = f"(epoch({NOW}) - floor(epoch(min(email_timestamp))))"
    return f"""
SELECT *, round((completeness + freshness + accuracy) / 3 + 1e-9, 2) AS overall_score,
    if(overall_score >= 95, 'PASS', 'WARNING') AS status
FROM (
    SELECT {group_by}, count(*) AS total_records,
        round(25 * {_count_non_empty_cells("id", "sender", "subject", "email_timestamp")} / greatest(count(*), 1) + 1e-9, 2)
            AS completeness,
        if({age_seconds} IS NULL, 0, greatest(0, least(100, (98 * 3600 - {age_seconds}) / 1800))) AS freshness,
        round(100 * count(*) FILTER ({is_valid_sender}) / greatest(count(*), 1) + 1e-9, 2) AS accuracy
    FROM {table} GROUP BY ALL
)
"""


QUALITY_OVERVIEW = f"""
{advisory_scores("'all' AS scope, NULL::VARCHAR AS user_email")}
UNION ALL {advisory_scores("'mailbox' AS scope, user_email")}
"""

QUALITY_BY_MAILBOX_DAY = advisory_scores("user_email, email_date")


def _quality_gate_query(group_by: str, freshness_cutoff: str, table: str) -> str:
    non_empty_cells = _count_non_empty_cells(
        "id", "sender", "recipient", "subject", "body", "email_date", "sender_domain"
    )
    return f"""
SELECT {group_by} total_records, 100 * cells / (7 * n) AS completeness, 100 * fresh / n AS freshness,
    100 * accurate / n AS accuracy, (50 * cells + 210 * fresh + 140 * accurate) / (7 * n) AS overall_score,
    if(overall_score >= 95, 'PASS', 'FAIL') AS status
FROM (
    SELECT {group_by} count(*) AS total_records, greatest(count(*), 1) AS n, {non_empty_cells} AS cells,
        count(*) FILTER (email_timestamp > {freshness_cutoff}) AS fresh,
        count(*) FILTER (email_length > 0 AND sender_domain LIKE '%.%' AND subject <> '') AS accurate
    FROM {table} GROUP BY ALL
)
"""


_DATED = "(SELECT * FROM bronze_emails WHERE email_date IS NOT NULL)"

QUALITY_GATE = _quality_gate_query("", f"{NOW} - INTERVAL 24 HOUR", "bronze_emails")

_HOURS = """(
    SELECT date_trunc('hour', email_timestamp) AS window_start, window_start + INTERVAL 1 HOUR AS window_end, *
    FROM bronze_emails WHERE email_timestamp IS NOT NULL
)"""

HOURLY_DOMAIN_STATS = f"""
SELECT window_start, window_end, sender_domain, count(*) AS emails_count, avg(email_length) AS avg_email_length,
    coalesce(list(subject ORDER BY subject) FILTER (subject IS NOT NULL), []) AS subjects_list
FROM {_HOURS} GROUP BY ALL
"""

HOURLY_DOMAIN_SUBJECTS = f"""
SELECT window_start, window_end, sender_domain, subject, count(*) AS emails_count
FROM {_HOURS} WHERE subject IS NOT NULL GROUP BY ALL
"""

_DOMAIN_COUNTS = f"""(
    SELECT email_date, sender_domain, count(*) AS email_count FROM {_DATED} WHERE sender_domain <> '' GROUP BY ALL
)"""
_DAY_TOTALS = f"(SELECT email_date, count(*) AS total_emails FROM {_DATED} GROUP BY 1)"

DAILY_TOP_DOMAINS = f"""
SELECT email_date, {rank("email_date", "email_count DESC, sender_domain")} AS rank, sender_domain, email_count,
    email_count / total_emails AS share
FROM {_DOMAIN_COUNTS} JOIN {_DAY_TOTALS} USING (email_date) QUALIFY rank <= 10
"""


def _most_frequent(group_by: str, expr: str, alias: str, table: str) -> str:
    return f"""(
    SELECT * FROM (SELECT {group_by}, {expr} AS {alias}, count(*) AS {alias}_count FROM {table} GROUP BY ALL)
    WHERE {alias} IS NOT NULL QUALIFY {rank(group_by, f"{alias}_count DESC, {alias}")} = 1
)"""


_HOUR = "hour(email_timestamp)::INT"

MAILBOX_BUSIEST_HOUR = f"""
SELECT * FROM (SELECT user_email, email_date, count(email_timestamp) AS total_emails FROM {_DATED} GROUP BY ALL)
JOIN {_most_frequent("user_email, email_date", _HOUR, "busiest_hour", _DATED)} USING (user_email, email_date)
"""

DAILY_SUMMARY = f"""
SELECT email_date, total_emails, coalesce(listed, '') AS domain_counts, busiest_hour, busiest_hour_count
FROM {_DAY_TOTALS}
LEFT JOIN (
    SELECT email_date, string_agg(sender_domain || ':' || email_count, '|' ORDER BY rank) AS listed
    FROM ({DAILY_TOP_DOMAINS}) GROUP BY 1
) USING (email_date)
LEFT JOIN {_most_frequent("email_date", _HOUR, "busiest_hour", _DATED)} USING (email_date)
"""

REFRESHED_SUMMARY = f"""
SELECT * FROM (
    SELECT email_date, bool_or(is_late) AS rewritten, nullif(count(*) FILTER (NOT is_late), 0) AS previous_total
    FROM (SELECT *, processed_at >= {TODAY} + INTERVAL 2 HOUR AS is_late FROM bronze_emails) GROUP BY 1
) JOIN ({DAILY_SUMMARY}) USING (email_date)
"""

GATED_SUMMARY = f"""
SELECT v.email_date, overall_score, status, g.* EXCLUDE (email_date)
FROM ({_quality_gate_query("email_date,", "email_date + INTERVAL 2 HOUR", _DATED)}) v
LEFT JOIN ({DAILY_SUMMARY}) g ON g.email_date = v.email_date AND status = 'PASS'
"""

SHARED_MAILBOX_ROWS = f"""
SELECT id, user_email, email_date, sender, subject, email_timestamp, processed_at, email_length
FROM bronze_emails WHERE user_email = '{SHARED_MAILBOX}'
"""

RETENTION_SUMMARY = f"""
SELECT user_email, count(*) FILTER (is_kept) AS kept_rows, count(*) FILTER (NOT is_kept) AS removed_rows,
    min(row_day) FILTER (is_kept) AS oldest_kept_day
FROM (SELECT *, coalesce(email_date, processed_at::DATE) AS row_day, row_day >= {TODAY} - 30 AS is_kept
      FROM bronze_emails)
GROUP BY user_email
"""

THIRTY_DAY_PATTERNS = f"""
WITH recent AS (SELECT * FROM bronze_emails WHERE email_timestamp::DATE BETWEEN {TODAY} - 29 AND {TODAY})
SELECT user_email, total_emails, total_emails / 30 AS emails_per_day, busiest_weekday, peak_hour,
    peak_hour_count / total_emails AS peak_hour_share, important / total_emails AS important_share, top_domain
FROM (SELECT user_email, count(*) AS total_emails, count(*) FILTER (is_important) AS important FROM recent GROUP BY 1)
JOIN {_most_frequent("user_email", "isodow(email_timestamp)::INT", "busiest_weekday", "recent")} USING (user_email)
JOIN {_most_frequent("user_email", _HOUR, "peak_hour", "recent")} USING (user_email)
LEFT JOIN {_most_frequent("user_email", "nullif(sender_domain, '')", "top_domain", "recent")} USING (user_email)
"""

VOLUME_SPIKES = f"""
SELECT *, 7 * email_count / nullif(previous_week, 0) AS ratio
FROM (
    SELECT d.*, coalesce(sum(b.email_count), 0)::BIGINT AS previous_week
    FROM {_DOMAIN_COUNTS} d LEFT JOIN {_DOMAIN_COUNTS} b
        ON b.sender_domain = d.sender_domain AND d.email_date - b.email_date BETWEEN 1 AND 7
    GROUP BY ALL
) WHERE email_count >= 3 AND 7 * email_count > 3 * previous_week
"""

# The exact counts that `approx_distinct_senders` estimates.
DISTINCT_SENDERS = f"""
SELECT email_date, count(*) AS total_emails, count(DISTINCT nullif(sender, '')) AS distinct_senders,
    count(DISTINCT nullif(user_email, '')) AS active_mailboxes,
    (SELECT count(DISTINCT nullif(sender, '')) FROM bronze_emails w WHERE d.email_date - w.email_date BETWEEN 0 AND 6)
        AS week_senders
FROM {_DATED} d GROUP BY email_date
"""

# All ingestion lags from which `approx_ingest_lag` estimates its quantiles.
INGEST_LAGS = """
SELECT processed_at::DATE AS processed_date, list((epoch_us(processed_at) - epoch_us(email_timestamp)) / 1e6) AS lags
FROM bronze_emails WHERE email_timestamp IS NOT NULL GROUP BY 1
"""

# Every row that deduplication may retain: the job breaks ties on `processed_at` arbitrarily.
COMPACTED_ROWS = """
SELECT DISTINCT * FROM bronze_emails WHERE user_email <> '' AND id <> ''
QUALIFY rank() OVER (PARTITION BY user_email, id ORDER BY processed_at) = 1
UNION ALL
SELECT * FROM bronze_emails WHERE (user_email <> '' AND id <> '') IS NOT TRUE
"""
