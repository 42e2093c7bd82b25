"""Email sentiment, importance and spam classifiers. Held-out rows are scored but never used for training."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, substring

from postroom.functions.times import timestamp_literal
from postroom.learning.classifier import Classifier, with_features
from postroom.learning.terms import mail_terms, vector_terms, unigrams
from postroom.operators.sentiment import NEUTRAL, model_input, usable_sentiments
from postroom.sources.folders import materialize

# Ids are hexadecimal, so these last digits hold out a quarter of the emails.
HOLDOUT_DIGITS = ("0", "1", "2", "3")
SPAM_THRESHOLD = 0.5


def _is_held_out() -> Column:
    return substring("email_id", -1, 1).isin(*HOLDOUT_DIGITS).alias("held_out")


def learn_sentiment(index_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Distill the hosted model from its input text and logged responses, then predict every email's sentiment."""
    labels_df = usable_sentiments(replies_df).select(
        "email_id", col("sentiment").alias("known_sentiment")
    )
    features_df = with_features(
        index_df, unigrams(model_input()), "email_id", _is_held_out()
    )
    emails_df = materialize(features_df.join(labels_df, "email_id", "left"), "features")
    classifier = Classifier(
        emails_df.filter(~col("held_out")), col("known_sentiment"), NEUTRAL
    )
    return classifier.with_prediction(emails_df, "predicted").drop("features")


def learn_importance(index_df: DataFrame) -> DataFrame:
    """Train on the provider's importance flags and score every email from 0 to 1."""
    terms = concat(mail_terms(), vector_terms("body_embedding"))
    emails_df = materialize(
        with_features(index_df, terms, "email_id", _is_held_out(), "is_important"),
        "features",
    )
    label = col("is_important").cast("string")
    classifier = Classifier(
        emails_df.filter(~col("held_out")), label, "false", discriminative=True
    )
    return classifier.with_probability(emails_df, "score", "true").drop("features")


def learn_spam(bronze_df: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on the provider's spam labels for emails ingested before `train_cutoff`, and score those ingested since."""
    is_train = col("processed_at") < timestamp_literal(train_cutoff)
    train_df, test_df = (
        with_features(
            bronze_df.filter(condition), mail_terms(), "id", "user_email", "is_spam"
        )
        for condition in (is_train, ~is_train)
    )
    scored_df = Classifier(
        train_df, col("is_spam").cast("string"), "false"
    ).with_probability(test_df, "score", "true")
    return scored_df.drop("features").withColumn(
        "predicted_spam", col("score") >= SPAM_THRESHOLD
    )
