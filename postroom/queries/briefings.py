"""User-facing reports on indexed emails: sentiment, period statistics, briefings, summaries and alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postroom.models import offline
from postroom.models.inference import TextModel
from postroom.operators import briefing, sentiment, writing
from postroom.queries import AS_OF
from postroom.sources.store import Store
from postroom.sources.tables import Source, open_tables
from postroom.streaming.inbox import run_alerts


def score_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each indexed email's sentiment from the logged model replies, defaulting to neutral on model failure."""
    tables = open_tables(spark, source)
    model_inputs = tables["email_index"].select(
        "email_id", sentiment.model_input().alias("model_input")
    )
    return sentiment.score_sentiment(model_inputs, tables["sentiment_replies"])


def fill_sentiment_gaps(
    spark: SparkSession, source: Source, model: TextModel = offline.rate_sentiment
) -> DataFrame:
    """Infer sentiment only for emails without a valid model reply, and return the new rows for the reply log."""
    tables = open_tables(spark, source)
    return sentiment.infer_missing_sentiment(
        tables["email_index"], tables["sentiment_replies"], model
    )


def period_top_senders(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's three most frequent senders for today, yesterday and the last week."""
    return briefing.period_top_senders(open_tables(spark, source)["email_index"], as_of)


def sentiment_mix(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the sentiment distribution of the 20 latest emails per user and period."""
    tables = open_tables(spark, source)
    return briefing.sentiment_mix(
        tables["email_index"], tables["sentiment_replies"], as_of
    )


def action_required(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the important emails among the five latest per user and period."""
    return briefing.action_required(open_tables(spark, source)["email_index"], as_of)


def period_statistics(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one statistics record per user and period."""
    tables = open_tables(spark, source)
    records = briefing.period_statistics(
        tables["email_index"], tables["sentiment_replies"], tables["app_users"], as_of
    )
    return records.drop("action_subjects")


def morning_briefing(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Build each user's briefing on today's emails."""
    tables = open_tables(spark, source)
    return briefing.morning_briefing(
        tables["email_index"], tables["sentiment_replies"], tables["app_users"], as_of
    )


def summarize_messages(
    spark: SparkSession, source: Source, model: TextModel = offline.summarize
) -> DataFrame:
    """Summarize every indexed email, with action points, urgency and sentiment."""
    tables = open_tables(spark, source)
    return writing.summarize_messages(
        tables["email_index"], tables["sentiment_replies"], model
    )


def escalation_alert_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the index in send-time order and return the alerts raised."""
    store = Store.scratch(spark, source)
    run_alerts(store.tables.stream("email_index"), store)
    return store.alerts.read()
