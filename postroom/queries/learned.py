"""Machine learning and approximate queries, tested against accuracy thresholds rather than exact rows."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from postroom.functions.times import start_of_week
from postroom.learning import mail, questions, topics
from postroom.operators import neighbours
from postroom.queries import AS_OF
from postroom.sources.tables import Source, open_tables


def cluster_email_topics(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster all indexed emails into 16 topics."""
    return topics.cluster_topics(open_tables(spark, source)["email_index"])


def approx_semantic_search(spark: SparkSession, source: Source) -> DataFrame:
    """Return five approximate nearest neighbours per request, without scoring every email in a large mailbox."""
    tables = open_tables(spark, source)
    return neighbours.approx_semantic_search(
        tables["email_index"], tables["search_requests"]
    )


def approx_similar_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Return each email's five approximate nearest neighbours within its mailbox."""
    return neighbours.approx_similar_emails(open_tables(spark, source)["email_index"])


def learn_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each indexed email's sentiment with a model trained on the hosted model's labels."""
    tables = open_tables(spark, source)
    return mail.learn_sentiment(tables["email_index"], tables["sentiment_replies"])


def learn_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability that each indexed email is important."""
    return mail.learn_importance(open_tables(spark, source)["email_index"])


def learn_spam(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Score the emails ingested this week with a spam classifier trained on all earlier emails."""
    return mail.learn_spam(
        open_tables(spark, source)["bronze_emails"],
        datetime.combine(start_of_week(as_of), time()),
    )


def learn_question_router(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each question's retrieval strategy from its text alone."""
    return questions.learn_question_router(open_tables(spark, source)["chat_questions"])


def learn_criteria_extraction(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Extract each question's search criteria from its text alone."""
    return questions.learn_criteria_extraction(
        open_tables(spark, source)["chat_questions"], as_of
    )


def learn_dated_criteria(spark: SparkSession, source: Source) -> DataFrame:
    """Extract search criteria, resolving relative dates such as 'last week' against each question's own date."""
    return questions.learn_criteria_extraction(
        open_tables(spark, source)["dated_questions"]
    )
