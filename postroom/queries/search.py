"""Queries that run a table of search requests against the email index and triage the results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postroom.models import offline
from postroom.models.inference import TextModel
from postroom.operators import contexts, filters, retrieval, similarity, triage, writing
from postroom.queries import AS_OF
from postroom.sources.store import Store
from postroom.sources.tables import Source, open_tables
from postroom.streaming.running import await_queries
from postroom.streaming.search import start_search_stream


def _read_index_and_requests(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, source)
    return tables["email_index"], tables["search_requests"]


def _retrieve_emails(
    index: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    return retrieval.with_emails(
        retrieval.retrieve_by_intent(index, requests, as_of), index
    )


def _retrieve_picked_emails(
    index: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    followup_requests = requests.dropna(subset="followup")
    return triage.nth_result(
        retrieval.retrieve_by_intent(index, followup_requests, as_of), followup_requests
    )


def filter_by_criteria(spark: SparkSession, source: Source) -> DataFrame:
    """Return all emails matching each request's criteria, newest first."""
    matches = filters.filter_by_criteria(*_read_index_and_requests(spark, source))
    return matches.select("request_id", "rank", "email_id", "sender", "sent_at")


def messages_on_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return all emails sent on the date specified by each request, newest first."""
    matches = filters.messages_on_date(*_read_index_and_requests(spark, source))
    return matches.select("request_id", "rank", "email_id", "subject", "sent_at")


def messages_in_period(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all emails sent in the period specified by each request, newest first."""
    matches = filters.messages_in_period(
        *_read_index_and_requests(spark, source), as_of
    )
    return matches.select("request_id", "rank", "email_id", "subject", "sent_at")


def important_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return all important emails for each user, newest first."""
    important = filters.important_messages(open_tables(spark, source)["email_index"])
    return important.select(
        "user_id", "rank", "email_id", "sender", "subject", "sent_at"
    )


def latest_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 20 latest emails per user."""
    latest = filters.latest_messages(open_tables(spark, source)["email_index"])
    return latest.select(
        "user_id", "rank", "email_id", "subject", "sent_at", "similarity"
    )


def semantic_search(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five most similar emails per request."""
    return similarity.semantic_search(*_read_index_and_requests(spark, source))


def nearest_bodies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five nearest emails per request by body embedding."""
    return similarity.nearest_bodies(*_read_index_and_requests(spark, source))


def hybrid_search(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five most similar emails among those matching each request's criteria."""
    return similarity.hybrid_search(*_read_index_and_requests(spark, source))


def temporal_plus_semantic(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each request's temporal matches, followed by its semantic matches."""
    return retrieval.temporal_plus_semantic(
        *_read_index_and_requests(spark, source), as_of
    )


def retrieve_by_strategy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hits for each request using its retrieval strategy."""
    return retrieval.retrieve_by_strategy(*_read_index_and_requests(spark, source))


def retrieve_by_intent(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top ten hits for each request based on its intent."""
    return retrieval.retrieve_by_intent(*_read_index_and_requests(spark, source), as_of)


def search_request_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Process the search requests as a stream and return the stored responses."""
    store = Store.scratch(spark, source)
    await_queries(start_search_stream(store.tables.stream("search_requests"), store))
    return store.responses.read()


def nth_result(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the email each follow-up selects from its search results, with the requested action."""
    index, requests = _read_index_and_requests(spark, source)
    selected = _retrieve_picked_emails(index, requests, as_of)
    return retrieval.with_emails(selected, index).select(
        "request_id", "rank", "email_id", "subject", "action"
    )


def escalating_senders(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the senders that appear at least three times in a request's results."""
    return triage.escalating_senders(
        _retrieve_emails(*_read_index_and_requests(spark, source), as_of)
    )


def keyword_alerts(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top-ranked hits whose subject contains an alert keyword."""
    return triage.keyword_alerts(
        _retrieve_emails(*_read_index_and_requests(spark, source), as_of)
    )


def triage_suggestions(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return up to five triage suggestions per request."""
    return triage.triage_suggestions(
        _retrieve_emails(*_read_index_and_requests(spark, source), as_of)
    )


def followup_actions(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return up to three follow-up actions per request."""
    index, requests = _read_index_and_requests(spark, source)
    return triage.followup_actions(_retrieve_emails(index, requests, as_of), requests)


def build_plain_contexts(spark: SparkSession, source: Source) -> DataFrame:
    """Build a prompt context for answer generation from each request's most similar emails."""
    index, requests = _read_index_and_requests(spark, source)
    return contexts.build_plain_contexts(
        contexts.describe_sources(similarity.semantic_search(index, requests), index)
    )


def build_triage_contexts(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a prompt context from each request's intent-based hits, with importance, sentiment and suggestions."""
    tables = open_tables(spark, source)
    index = tables["email_index"]
    requests = tables["search_requests"]
    hits = retrieval.retrieve_by_intent(index, requests, as_of)
    context_df = contexts.build_triage_contexts(
        requests.select("request_id"), hits, index, tables["sentiment_replies"]
    )
    return context_df.drop("hits")


def draft_replies(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    model: TextModel = offline.draft_reply,
) -> DataFrame:
    """Draft a reply to each email selected by a `draft` follow-up."""
    index, requests = _read_index_and_requests(spark, source)
    selected = _retrieve_picked_emails(index, requests, as_of)
    return writing.draft_replies(
        selected.filter(selected.action == "draft"), index, model
    )


def show_picked_emails(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each email selected by a `show` follow-up, with its sentiment and triage suggestions."""
    tables = open_tables(spark, source)
    selected = _retrieve_picked_emails(
        tables["email_index"], tables["search_requests"], as_of
    )
    return contexts.show_emails(
        selected.filter(selected.action == "show"),
        tables["email_index"],
        tables["sentiment_replies"],
    )


def summarize_picked_emails(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    model: TextModel = offline.summarize,
) -> DataFrame:
    """Return a summary for each `summarize` follow-up. Each distinct email is sent to the model only once."""
    tables = open_tables(spark, source)
    selected = _retrieve_picked_emails(
        tables["email_index"], tables["search_requests"], as_of
    )
    to_summarize = selected.filter(selected.action == "summarize")
    return writing.summarize_picks(
        to_summarize, tables["email_index"], tables["sentiment_replies"], model
    )
