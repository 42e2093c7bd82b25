"""Route a batch of retrieval requests by strategy or intent, and enrich the resulting hits."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from postroom.functions.text import is_non_empty, null_to_empty
from postroom.operators import filters
from postroom.operators.prefilter import KeyBloomFilter
from postroom.operators.ranking import newest_first, top_k
from postroom.operators.similarity import HIT_COLUMNS, hybrid_search, nearest_bodies
from postroom.sources.folders import materialize

FILTER_FIRST, SEMANTIC_FIRST, HYBRID, GLOBAL_CONTEXT = STRATEGIES = (
    "FILTER_FIRST",
    "SEMANTIC_FIRST",
    "HYBRID",
    "GLOBAL_CONTEXT",
)

INTENT_HITS = 10


def retrieve_by_strategy(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Retrieve hits by `strategy`: all filter matches, the latest emails, hybrid search or (default) semantic search."""
    strategy = coalesce("strategy", lit(SEMANTIC_FIRST))
    filtered_df = filters.filter_by_criteria(
        index, requests.filter(strategy == FILTER_FIRST)
    )
    global_requests_df = requests.filter(strategy == GLOBAL_CONTEXT).select(
        "request_id", "user_id"
    )
    latest_df = global_requests_df.join(filters.latest_messages(index), "user_id")
    vector_requests_df = requests.filter(~strategy.isin(FILTER_FIRST, GLOBAL_CONTEXT))
    return (
        hybrid_search(index, vector_requests_df, only_where=strategy == HYBRID)
        .union(filtered_df.withColumn("similarity", lit(0.0)).select(HIT_COLUMNS))
        .union(latest_df.select(HIT_COLUMNS))
    )


def _time_bucket(as_of: datetime) -> Column:
    return when(is_non_empty("period"), filters.period_bucket(as_of)).otherwise(
        filters.day_bucket()
    )


def _date_hits(matches_df: DataFrame) -> DataFrame:
    similarity = lit(1.0).alias("similarity")
    return matches_df.select(
        "request_id", "rank", "email_id", lit("date").alias("branch"), similarity
    )


def _semantic_hits(index: DataFrame, requests: DataFrame) -> DataFrame:
    nearest_df = nearest_bodies(index, requests)
    return nearest_df.select(
        "request_id", "rank", "email_id", lit("semantic").alias("branch"), "similarity"
    )


def temporal_plus_semantic(
    index: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Return all emails in the request's period (or its date, if unset), followed by semantic hits from any date.

    The same email may appear in both branches.
    """
    bucketed_df = filters.assign_buckets(index, as_of)
    bucket = _time_bucket(as_of)
    bucket_sizes_df = bucketed_df.groupBy("user_id", "shelf").count()
    date_counts_df = requests.select(
        "request_id", "user_id", bucket.alias("shelf")
    ).join(bucket_sizes_df, ["user_id", "shelf"])
    semantic_df = _semantic_hits(index, requests).join(
        date_counts_df.select("request_id", "count"), "request_id", "left"
    )
    offset_df = semantic_df.withColumn(
        "rank", (col("rank") + coalesce("count", lit(0))).cast("int")
    ).drop("count")
    return _date_hits(
        filters.list_bucket_emails(bucketed_df, requests, bucket)
    ).unionByName(offset_df)


def _has_date_intent() -> Column:
    return col("intent").eqNullSafe("SPECIFIC_DATE") & is_non_empty("specific_date")


def intent_needs_vector() -> Column:
    """Check whether `intent` needs vector search: true except for IMPORTANT, TEMPORAL and SPECIFIC_DATE with a date."""
    return ~(null_to_empty("intent").isin("IMPORTANT", "TEMPORAL") | _has_date_intent())


def retrieve_by_intent(
    index: DataFrame, requests: DataFrame, as_of: datetime, limit: int = INTENT_HITS
) -> DataFrame:
    """Retrieve the top hits by `intent`: importance, date, period or semantic. Defaults to date hits, then semantic."""
    intent = col("intent")
    bucket = (
        when(intent == "IMPORTANT", filters.IMPORTANT_BUCKET)
        .when(_has_date_intent(), filters.day_bucket())
        .when(intent == "TEMPORAL", filters.period_bucket(as_of))
        .when(~intent.eqNullSafe("SEMANTIC"), _time_bucket(as_of))
    )
    # Apply the limit to each bucket before joining with the requests, so a large mailbox adds no join cost.
    top_emails_df = top_k(
        filters.assign_buckets(index, as_of),
        ["user_id", "shelf"],
        newest_first(),
        limit,
    )
    matches_df = requests.select("request_id", "user_id", bucket.alias("shelf")).join(
        top_emails_df, ["user_id", "shelf"]
    )
    semantic_df = _semantic_hits(index, requests.filter(intent_needs_vector()))
    order_by = [col("branch") == "semantic", "rank"]
    return top_k(
        _date_hits(matches_df).unionByName(semantic_df), ["request_id"], order_by, limit
    ).select(HIT_COLUMNS)


def with_email_columns(
    hits_df: DataFrame, index: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join email columns onto each hit. The index is Bloom-filtered by the hits before any of its text is shuffled."""
    materialized_df = materialize(hits_df, "hits")
    return materialized_df.join(
        KeyBloomFilter(materialized_df, ["email_id"])
        .maybe(index)
        .select("email_id", *columns),
        "email_id",
    )


def with_emails(
    hits_df: DataFrame, index: DataFrame, *derived_cols: Column
) -> DataFrame:
    """Add each hit's sender, subject, timestamp and importance, plus `derived_cols` such as a body excerpt."""
    return with_email_columns(
        hits_df, index, "sender", "subject", "sent_at", "is_important", *derived_cols
    )
