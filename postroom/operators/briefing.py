"""Per-user statistics on indexed emails for today, yesterday and the last week, plus a morning briefing."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    date_format,
    desc,
    explode,
    format_string,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from postroom.functions.arrays import null_to_empty_array, non_null_array
from postroom.functions.text import excerpt, null_to_empty
from postroom.functions.times import (
    PERIODS,
    TODAY,
    to_utc_date,
    in_any_period,
    in_period,
)
from postroom.operators.ranking import newest_first, recency_sort_key, top_k
from postroom.operators.sentiment import SENTIMENTS, score_sentiment_subset

USER_PERIOD = ["user_id", "period"]

# Sentiment uses only a period's latest emails. Action items are the important emails among the latest few.
TOP_SENDERS = 3
SENTIMENT_EMAIL_LIMIT = 20
ACTION_EMAIL_LIMIT = 5
ACTION_REASON = "Marked as important"

BRIEFING_ACTIONS = 3
BRIEFING_SUBJECT_LENGTH = 60
NO_MAIL_BRIEFING = "There is no new mail today."

# (tip name, metric column, threshold, message). A tip is shown when its metric exceeds the threshold.
TIPS = (
    (
        "many_urgent",
        "urgent_emails",
        5,
        "Much of it is urgent, so settle an order before you start replying.",
    ),
    (
        "negative_mail",
        "negative",
        2,
        "Several writers sound unhappy; read those emails early.",
    ),
    (
        "high_volume",
        "total_emails",
        30,
        "It is a busy day; handle related emails together.",
    ),
)


def _explode_by_period(
    index: DataFrame, as_of: datetime, periods: Sequence[str]
) -> DataFrame:
    sent_at = col("sent_at")
    matching_periods = non_null_array(
        *[when(in_period(sent_at, period, as_of), period) for period in periods]
    )
    recent = index.filter(isnotnull("user_id") & in_any_period(sent_at, periods, as_of))
    return recent.withColumn("period", explode(matching_periods))


def _latest_emails_per_period(
    index: DataFrame, as_of: datetime, periods: Sequence[str], n: int
) -> DataFrame:
    return top_k(
        _explode_by_period(index, as_of, periods), USER_PERIOD, newest_first(), n
    )


def _sentiment_counts() -> list[Column]:
    return [count_if(col("sentiment") == label).alias(label) for label in SENTIMENTS]


def _sender_aggregates() -> list[Column]:
    recency_aggregates = [
        F.max("sent_at").alias("latest_sent_at"),
        F.min(recency_sort_key()).alias("first"),
    ]
    return [count("*").alias("email_count"), *recency_aggregates]


def _volume_and_senders(
    index: DataFrame, as_of: datetime, periods: Sequence[str]
) -> DataFrame:
    """Compute totals and top senders per user and period in one scan. Totals use a null-sender row ranked first."""
    emails = _explode_by_period(index, as_of, periods).withColumn(
        "sender", explode(array(lit(None), null_to_empty("sender")))
    )
    counts = emails.groupBy(*USER_PERIOD, "sender").agg(
        *_sender_aggregates(), count_if("is_important").alias("urgent")
    )
    ranked = top_k(
        counts,
        USER_PERIOD,
        [isnotnull("sender"), desc("email_count"), "first"],
        1 + TOP_SENDERS,
    )
    sender = when(isnotnull("sender"), struct("rank", "sender", "email_count"))
    return ranked.groupBy(*USER_PERIOD).agg(
        F.max("email_count").alias("total_emails"),
        F.max("urgent").alias("urgent_emails"),
        sort_array(collect_list(sender)).alias("senders"),
    )


def period_top_senders(
    index: DataFrame, as_of: datetime, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Return the most frequent senders per user and period, breaking ties by most recent email."""
    senders = _explode_by_period(index, as_of, periods).groupBy(
        *USER_PERIOD, null_to_empty("sender").alias("sender")
    )
    top_senders = top_k(
        senders.agg(*_sender_aggregates()),
        USER_PERIOD,
        [desc("email_count"), "first"],
        TOP_SENDERS,
    )
    return top_senders.select(
        *USER_PERIOD, "rank", "sender", "email_count", "latest_sent_at"
    )


def sentiment_mix(
    index: DataFrame,
    replies: DataFrame,
    as_of: datetime,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Count positive, negative and neutral emails among the latest per user and period."""
    scored = score_sentiment_subset(
        _latest_emails_per_period(index, as_of, periods, SENTIMENT_EMAIL_LIMIT), replies
    )
    return scored.groupBy(*USER_PERIOD).agg(*_sentiment_counts())


def action_required(
    index: DataFrame, as_of: datetime, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Return the important emails among the latest five per user and period, with their rank among those five."""
    important = _latest_emails_per_period(
        index, as_of, periods, ACTION_EMAIL_LIMIT
    ).filter("is_important")
    reason = lit(ACTION_REASON).alias("reason")
    return important.select(
        *USER_PERIOD, "rank", "email_id", "sender", "subject", "sent_at", reason
    )


def period_statistics(
    index: DataFrame,
    replies: DataFrame,
    users: DataFrame,
    as_of: datetime,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Return one row per user and period with volume, top senders, sentiment counts and action items.

    Periods with no emails get zeros and empty arrays.
    """
    action = when(
        (col("rank") <= ACTION_EMAIL_LIMIT) & col("is_important"),
        struct("rank", "email_id", "subject"),
    )
    sentiment_and_actions = (
        score_sentiment_subset(
            _latest_emails_per_period(index, as_of, periods, SENTIMENT_EMAIL_LIMIT),
            replies,
        )
        .groupBy(*USER_PERIOD)
        .agg(*_sentiment_counts(), sort_array(collect_list(action)).alias("actions"))
    )
    stats = users.select("user_id", explode(lit(list(periods))).alias("period"))
    for aggregates in (
        _volume_and_senders(index, as_of, periods),
        sentiment_and_actions,
    ):
        stats = stats.join(aggregates, USER_PERIOD, "left")
    return stats.fillna(0).select(
        *USER_PERIOD,
        "total_emails",
        "urgent_emails",
        null_to_empty_array("senders.sender").alias("top_senders"),
        null_to_empty_array("senders.email_count").alias("top_sender_counts"),
        *SENTIMENTS,
        null_to_empty_array("actions.email_id").alias("action_ids"),
        null_to_empty_array("actions.subject").alias("action_subjects"),
    )


def _briefing_text(as_of: datetime) -> Column:
    senders = zip_with(
        "top_senders",
        "top_sender_counts",
        lambda name, n: format_string("%s (%s)", name, n),
    )
    day = date_format(lit(to_utc_date(as_of)), "MMMM dd, yyyy")
    lines = concat_ws(
        "\n",
        format_string(
            "Your mail of %s: %s new, %s urgent.", day, "total_emails", "urgent_emails"
        ),
        concat(lit("Most frequent senders: "), array_join(senders, ", ")),
        format_string(
            "Mood of the newest: %s positive, %s negative, %s neutral.", *SENTIMENTS
        ),
        transform(
            "action_subjects", lambda subject: concat(lit("Waiting for you: "), subject)
        ),
        *[when(array_contains("tips", tip), message) for tip, _, _, message in TIPS],
    )
    return when(col("total_emails") > 0, lines).otherwise(NO_MAIL_BRIEFING)


def morning_briefing(
    index: DataFrame, replies: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Return today's statistics and tips for each user, with a text summary in `briefing`."""
    subjects = F.slice("action_subjects", 1, BRIEFING_ACTIONS)
    stats = period_statistics(index, replies, users, as_of, [TODAY]).withColumns(
        {
            "action_subjects": transform(
                subjects, lambda subject: excerpt(subject, BRIEFING_SUBJECT_LENGTH)
            ),
            "tips": non_null_array(
                *[
                    when(col(metric) > threshold, tip)
                    for tip, metric, threshold, _ in TIPS
                ]
            ),
        }
    )
    return stats.withColumn("briefing", _briefing_text(as_of)).drop(
        "period", "top_sender_counts", "action_ids"
    )
