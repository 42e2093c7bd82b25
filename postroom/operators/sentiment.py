"""Sentiment scores for indexed emails, parsed from a log of model replies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)

from postroom.functions.json_text import json_number, json_string, with_json_object
from postroom.functions.text import excerpt, empty_to_null
from postroom.models import offline, prompts
from postroom.models.inference import TextModel, generate
from postroom.operators.prefilter import KeyBloomFilter
from postroom.sources.folders import materialize

POSITIVE, NEGATIVE, NEUTRAL = SENTIMENTS = ("positive", "negative", "neutral")

# Defaults for emails without a valid model reply, and the maximum length of the text sent to the model.
FALLBACK = {"sentiment": NEUTRAL, "score": 0.5, "emoji": "😐"}
MODEL_INPUT_LENGTH = 500

# New reply ids are generated in this many interleaved sequences, to avoid numbering all rows in a single task.
_ID_SERIES = 1 << 16


def model_input() -> Column:
    """Return the sentiment model's input: the truncated body, or the truncated subject if the body is null or empty."""
    return excerpt(coalesce(empty_to_null("body"), "subject"), MODEL_INPUT_LENGTH)


def usable_sentiments(replies_df: DataFrame) -> DataFrame:
    """Return sentiment, score and emoji for each email whose latest reply is valid. Earlier replies are ignored."""
    latest_df = replies_df.groupBy("email_id").agg(
        max_by("reply", "reply_id").alias("reply")
    )
    field_types = {"sentiment": "string", "score": "variant", "emoji": "variant"}
    parsed_df = with_json_object(latest_df, "said", col("reply"), field_types).select(
        "email_id",
        "said.sentiment",
        json_number(col("said.score")).alias("score"),
        json_string(col("said.emoji")).alias("emoji"),
    )
    return parsed_df.filter(
        col("sentiment").isin(*SENTIMENTS) & col("score").between(0, 1)
    )


def score_sentiment(emails_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Add sentiment, score, emoji and `is_fallback` columns by joining on `email_id`."""
    is_fallback = isnull("sentiment")
    filled_cols = {
        name: when(is_fallback, value).otherwise(col(name))
        for name, value in FALLBACK.items()
    }
    joined_df = emails_df.join(usable_sentiments(replies_df), "email_id", "left")
    return joined_df.withColumns(filled_cols | {"is_fallback": is_fallback})


def score_sentiment_subset(emails_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Run `score_sentiment` on a small subset of the index, without shuffling or parsing the rest of the log."""
    materialized_df = materialize(emails_df, "emails-to-rate")
    return score_sentiment(
        materialized_df, KeyBloomFilter(materialized_df, ["email_id"]).maybe(replies_df)
    )


def infer_missing_sentiment(
    index: DataFrame, replies_df: DataFrame, model: TextModel = offline.rate_sentiment
) -> DataFrame:
    """Run inference on emails whose latest reply is missing or invalid, and return the new log rows.

    New ids start above the log's maximum id and are deterministic for a given set of emails.
    """
    shard = pmod(xxhash64("email_id"), lit(_ID_SERIES))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(shard).orderBy("email_id"))
        .cast("bigint")
    )
    reply_id = (
        (replies_df.agg(F.max("reply_id")).first()[0] or 0)
        + row_number * _ID_SERIES
        - shard
    )
    inputs_df = index.select("email_id", model_input().alias("text"))
    unscored_df = inputs_df.join(usable_sentiments(replies_df), "email_id", "left_anti")
    reply = generate(prompts.compose(prompts.SENTIMENT, email=col("text")), model)[
        "text"
    ]
    return unscored_df.select(
        reply_id.alias("reply_id"), "email_id", reply.alias("reply")
    )
