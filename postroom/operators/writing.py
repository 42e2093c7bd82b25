"""Model-generated reply drafts and summaries for individual emails. Failures are recorded in an `error` column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, coalesce, col, concat, lit, lower, when

from postroom.functions.arrays import null_to_empty_array
from postroom.functions.json_text import with_json_object
from postroom.functions.text import excerpt, null_to_empty, empty_to_null
from postroom.models import offline, prompts
from postroom.models.inference import TextModel, generate
from postroom.operators.retrieval import with_emails
from postroom.operators.sentiment import score_sentiment
from postroom.sources.folders import materialize

DRAFT_EXCERPT_LENGTH = 800
URGENCIES = ("low", "normal", "high")


def draft_replies(
    requests: DataFrame, index: DataFrame, model: TextModel = offline.draft_reply
) -> DataFrame:
    """Draft a reply for each request, given as `request_id`, `email_id` and the user's `instruction`."""
    emails = with_emails(
        requests, index, excerpt("body", DRAFT_EXCERPT_LENGTH).alias("excerpt")
    )
    prompt = prompts.compose(
        prompts.DRAFT,
        instruction=col("instruction"),
        sender=col("sender"),
        subject=col("subject"),
        email=col("excerpt"),
    )
    return emails.withColumn("reply", generate(prompt, model)).select(
        "request_id",
        "email_id",
        null_to_empty("sender").alias("reply_to"),
        concat(lit("Re: "), null_to_empty("subject")).alias("reply_subject"),
        "excerpt",
        "instruction",
        col("reply.text").alias("draft"),
        "reply.error",
    )


def summarize_messages(
    index: DataFrame, replies: DataFrame, model: TextModel = offline.summarize
) -> DataFrame:
    """Summarize each email's full body and add action points, urgency and its logged sentiment.

    If the model response is not the expected JSON, its raw text is used as the summary. If the model returns no valid
    urgency, the provider's importance flag is used as a fallback.
    """
    prompt = prompts.compose(prompts.SUMMARY, subject=col("subject"), email=col("body"))
    responses = index.select(
        "email_id", "user_id", "is_important", generate(prompt, model).alias("reply")
    )
    response_schema = {
        "summary": "string",
        "action_points": "array<string>",
        "urgency": "string",
    }
    predicted = lower("said.urgency")
    urgency = (
        when(predicted.isin(*URGENCIES), predicted)
        .when(col("is_important"), "high")
        .otherwise("normal")
    )
    summaries = with_json_object(
        responses, "said", col("reply.text"), response_schema
    ).select(
        "email_id",
        "user_id",
        coalesce(empty_to_null("said.summary"), "reply.text").alias("summary"),
        null_to_empty_array(array_compact("said.action_points")).alias("action_points"),
        urgency.alias("urgency"),
        "reply.error",
    )
    return score_sentiment(summaries, replies).select(
        *summaries.drop("error").columns, "sentiment", "error"
    )


def summarize_picks(
    requests: DataFrame,
    index: DataFrame,
    replies: DataFrame,
    model: TextModel = offline.summarize,
) -> DataFrame:
    """Apply `summarize_messages` to each requested email, given as `request_id` and `email_id`."""
    request_keys = materialize(requests.select("request_id", "email_id"), "picks")
    summaries = summarize_messages(
        index.join(request_keys, "email_id", "left_semi"), replies, model
    )
    return request_keys.join(summaries, "email_id").select(
        "request_id", *summaries.drop("user_id").columns
    )
