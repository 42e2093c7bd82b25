"""Inbox statistics from the provider's export. Dates are based on when the provider received each email."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_format,
    desc,
    get,
    isnotnull,
    lit,
    posexplode,
    timestamp_millis,
    to_date,
    when,
)

from postroom.functions.addresses import extract_bare_address, organisation_name
from postroom.functions.arrays import collect_sorted, has_label, null_to_empty_array
from postroom.functions.mime import header_values
from postroom.functions.times import to_utc_date, start_of_week
from postroom.operators.exports import MESSAGE_KEY, distinct_messages
from postroom.operators.ranking import share_of_max, top_k

TOP_SENDERS = 10
NO_SENDER = "N/A"
COUNTERS = ("received", "unread", "important", "sent", "drafts")


def _received_between(start_date: date, end_date: date) -> Column:
    """Build an inclusive UTC date filter on the stored epoch milliseconds, allowing Parquet predicate pushdown."""
    start_ms, end_ms = (
        (day - date(1970, 1, 1)) // timedelta(milliseconds=1)
        for day in (start_date, end_date + timedelta(days=1))
    )
    return (col("internal_date") >= start_ms) & (col("internal_date") < end_ms)


def daily_counters(raw: DataFrame) -> DataFrame:
    """Count inbox (total, unread and important), sent and draft emails per mailbox and day. Supports streaming."""
    in_inbox = has_label("label_ids", "INBOX")
    flags = distinct_messages(
        raw,
        to_date(timestamp_millis("internal_date")).alias("activity_date"),
        in_inbox.alias("received"),
        (in_inbox & has_label("label_ids", "UNREAD")).alias("unread"),
        (in_inbox & has_label("label_ids", "IMPORTANT")).alias("important"),
        has_label("label_ids", "SENT").alias("sent"),
        has_label("label_ids", "DRAFT").alias("drafts"),
    )
    return flags.groupBy("user_email", "activity_date").agg(
        *[count_if(name).alias(name) for name in COUNTERS]
    )


def inbox_counters(raw: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """Return today's counters, all-time draft count and Monday-to-Sunday inbox counts (0 after today) per user."""
    today = to_utc_date(as_of)
    monday = start_of_week(as_of)
    daily_counts = daily_counters(
        raw.filter(_received_between(monday, today) | has_label("label_ids", "DRAFT"))
    )

    def count_for_day(day: date, counter: str) -> Column:
        if day > today:
            return lit(0)
        return F.sum(when(col("activity_date") == day, col(counter)).otherwise(0))

    counters = daily_counts.groupBy("user_email").agg(
        count_for_day(today, "received").alias("received_today"),
        count_for_day(today, "unread").alias("unread_messages"),
        count_for_day(today, "important").alias("important_emails"),
        count_for_day(today, "sent").alias("sent_emails"),
        F.sum("drafts").alias("draft_emails"),
        array(
            *[
                count_for_day(monday + timedelta(days=offset), "received")
                for offset in range(7)
            ]
        ).alias("weekly_counts"),
    )
    user_counters = users.select(col("email").alias("user_email")).join(
        counters, "user_email", "left"
    )
    return user_counters.fillna(0).withColumn(
        "weekly_counts", coalesce("weekly_counts", array_repeat(lit(0), 7))
    )


def weekly_activity(raw: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """Return seven labelled rows per user with this week's daily inbox volume, scaled to their busiest day."""
    counters = inbox_counters(
        raw.filter(_received_between(start_of_week(as_of), to_utc_date(as_of))),
        users,
        as_of,
    )
    daily_counts = counters.select(
        "user_email", posexplode("weekly_counts").alias("ahead", "email_count")
    )
    day = date_add(lit(start_of_week(as_of)), "ahead")
    labelled = daily_counts.select(
        "user_email",
        day.alias("activity_date"),
        date_format(day, "EEE").alias("day_name"),
        date_format(day, "d MMM").alias("date_label"),
        "email_count",
    )
    return share_of_max(labelled, ["user_email"])


def weekly_top_senders(
    raw: DataFrame, as_of: datetime, k: int = TOP_SENDERS
) -> DataFrame:
    """Return each mailbox's most frequent inbox senders for the week to date, skipping emails with no From header."""
    inbox = raw.filter(
        _received_between(start_of_week(as_of), to_utc_date(as_of))
        & has_label("label_ids", "INBOX")
    )
    from_header = get(header_values(col("payload"), "From", any_case=False), 0)
    messages = (
        inbox.select(*MESSAGE_KEY, from_header.alias("header"))
        .filter(isnotnull("header"))
        .distinct()
    )
    senders = messages.groupBy(
        "user_email", extract_bare_address("header").alias("sender_email")
    )
    counts = senders.agg(count("*").alias("email_count"))
    top_senders = top_k(
        counts, ["user_email"], [desc("email_count"), "sender_email"], k
    )
    sender_name = organisation_name(col("sender_email")).alias("sender_name")
    return share_of_max(
        top_senders.select(
            "user_email", "rank", "sender_email", sender_name, "email_count"
        ),
        ["user_email"],
    )


def inbox_dashboard(raw: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """Return one dashboard row per user, including users with no emails.

    `average_emails_per_day` and `busiest_day` cover today only: they hold its total and its weekday name. See
    `trends.mailbox_patterns` for longer-term metrics.
    """
    ranked = collect_sorted("rank", "sender_email", "sender_name", "email_count").alias(
        "top"
    )
    senders = weekly_top_senders(raw, as_of).groupBy("user_email").agg(ranked)
    counters = inbox_counters(raw, users, as_of)
    return counters.join(senders, "user_email", "left").select(
        "user_email",
        col("received_today").alias("total_emails"),
        *counters.drop("user_email").columns,
        null_to_empty_array("top.sender_email").alias("top_senders"),
        null_to_empty_array("top.email_count").alias("top_sender_counts"),
        coalesce(get("top.sender_name", 0), lit(NO_SENDER)).alias("most_active_sender"),
        col("received_today").cast("double").alias("average_emails_per_day"),
        date_format(lit(to_utc_date(as_of)), "EEE").alias("busiest_day"),
    )
