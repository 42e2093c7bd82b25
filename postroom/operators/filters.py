"""Filter emails by sender, time and importance for a batch of requests.

Each request is scoped to the emails of its own `user_id`. Results are ranked newest first and include all index
columns; column pruning ensures Spark reads and shuffles only those the caller uses.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from postroom.functions.arrays import non_null_array
from postroom.functions.text import contains_pattern, is_non_empty
from postroom.functions.times import (
    LAST_WEEK,
    PERIODS,
    in_any_period,
    in_period,
    parse_iso_date,
    period_days,
)
from postroom.operators.ranking import newest_first, recency_sort_key, top_k
from postroom.operators.skew import RangeSplit
from postroom.schemas import SEARCH_CRITERIA, INDEX_EXPORT

LATEST_COUNT = 20

# A bucket (the `shelf` column) is a subset of a user's emails: a yyyy-MM-dd date, the last week, or important emails.
# An email belongs to up to three buckets and a request targets one, so filtering by time or importance is an equi-join.
IMPORTANT_BUCKET = "important"


def assign_buckets(index: DataFrame, as_of: datetime) -> DataFrame:
    """Explode emails into one row per bucket (`shelf`), dropping those with a null `user_id`."""
    buckets = non_null_array(
        to_date("sent_at").cast("string"),
        when(in_period(col("sent_at"), LAST_WEEK, as_of), LAST_WEEK),
        when(col("is_important"), IMPORTANT_BUCKET),
    )
    return index.filter(isnotnull("user_id")).withColumn("shelf", explode(buckets))


def day_bucket() -> Column:
    """Return the bucket for a request's `specific_date`, or null if the date is invalid."""
    return parse_iso_date(col("specific_date")).cast("string")


def period_bucket(as_of: datetime) -> Column:
    """Return the bucket for a request's `period`, or null if the period is unknown."""
    buckets = {
        period: day.isoformat() for period, day in period_days(as_of).items()
    } | {LAST_WEEK: LAST_WEEK}
    return coalesce(
        *[when(col("period") == period, bucket) for period, bucket in buckets.items()]
    )


def meets_criteria(criteria: Column) -> Column:
    """Test an email against a criteria struct. Null or empty criteria are ignored; null email fields never match."""
    sent_date = to_date("sent_at")
    return (
        (
            criteria["is_important"].isNull()
            | (col("is_important") == criteria["is_important"])
        )
        & (criteria["from_date"].isNull() | (sent_date >= criteria["from_date"]))
        & (criteria["to_date"].isNull() | (sent_date <= criteria["to_date"]))
        & (
            ~is_non_empty(criteria["sender"])
            | contains_pattern(col("sender"), criteria["sender"])
        )
        & (
            ~is_non_empty(criteria["sender_domain"])
            | contains_pattern(col("sender_domain"), criteria["sender_domain"])
        )
    )


def _add_rank(
    split: RangeSplit, emails_df: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    return split.row_number(emails_df, "rank", partition_cols).withColumn(
        "rank", col("rank").cast("int")
    )


def _rank_all_matches(
    emails_df: DataFrame,
    requests: DataFrame,
    join_keys: Sequence[str],
    condition: Column,
) -> DataFrame:
    """Rank all matching emails per request. Large mailboxes are split by time range to join and rank in parallel."""
    split = RangeSplit(emails_df, join_keys, recency_sort_key())
    # Shuffle the emails once for both the join and the ranking, so the much larger join output is never shuffled.
    partitioned_df = split.shuffle(split.assign(emails_df))
    matches_df = partitioned_df.join(
        split.replicate(requests), [*join_keys, split.piece]
    ).filter(condition)
    return _add_rank(split, matches_df, ["request_id"])


def filter_by_criteria(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the emails matching all of a request's criteria, or all of the user's emails if none are set."""
    criteria_df = requests.select(
        "request_id", "user_id", struct(*SEARCH_CRITERIA).alias("wanted")
    )
    return _rank_all_matches(
        index, criteria_df, ["user_id"], meets_criteria(col("wanted"))
    ).drop("wanted")


def list_bucket_emails(
    bucketed_df: DataFrame, requests: DataFrame, bucket: Column
) -> DataFrame:
    """Return all emails in each request's bucket."""
    request_buckets_df = requests.select("request_id", "user_id", bucket.alias("shelf"))
    return _rank_all_matches(
        bucketed_df, request_buckets_df, ["user_id", "shelf"], lit(True)
    ).drop("shelf")


def messages_on_date(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all emails sent on each request's `specific_date`."""
    return list_bucket_emails(
        index.withColumn("shelf", to_date("sent_at").cast("string")),
        requests,
        day_bucket(),
    )


def messages_in_period(
    index: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Return all emails sent in each request's `period`: today, yesterday or last_week."""
    recent_df = index.filter(in_any_period(col("sent_at"), PERIODS, as_of))
    return list_bucket_emails(
        assign_buckets(recent_df, as_of), requests, period_bucket(as_of)
    )


def latest_messages(index: DataFrame, n: int = LATEST_COUNT) -> DataFrame:
    """Return each user's `n` newest emails, with similarity set to 1."""
    latest_df = top_k(
        index.filter(isnotnull("user_id")), ["user_id"], newest_first(), n
    )
    return latest_df.withColumn("similarity", lit(1.0))


def important_messages(index: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each user's important emails, keeping only the newest `limit` if given."""
    important_df = index.filter(isnotnull("user_id") & col("is_important"))
    if limit is not None:
        return top_k(important_df, ["user_id"], newest_first(), limit)
    split = RangeSplit(important_df, ["user_id"], recency_sort_key())
    return _add_rank(split, split.assign(important_df))


def lookup_messages(index: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Look up the metadata and embeddings for each `email_id` in `ids_df`, regardless of owner."""
    return index.select(*INDEX_EXPORT).join(
        ids_df.select("email_id").distinct(), "email_id", "left_semi"
    )
