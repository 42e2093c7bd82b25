"""Escalation detection for senders who repeatedly email the same user within a few hours."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    unix_micros,
)

from postroom.functions.text import is_non_empty
from postroom.operators.skew import KeySplit
from postroom.operators.triage import ESCALATION_COUNT

ESCALATION_SPAN = timedelta(hours=6)

_ARRIVAL_KEY = ["user_id", "sender", "sent_at"]


def count_arrivals(emails: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Count emails per user, sender and timestamp, adding any `earlier` counts. Emails missing a key are ignored."""
    valid_emails = emails.filter(
        isnotnull("user_id") & is_non_empty("sender") & isnotnull("sent_at")
    )
    arrivals = valid_emails.select(*_ARRIVAL_KEY, lit(1).alias("email_count"))
    if earlier is not None:
        arrivals = arrivals.unionByName(earlier)
    return arrivals.groupBy(_ARRIVAL_KEY).agg(F.sum("email_count").alias("email_count"))


def _rolling_counts(arrivals: DataFrame, lookback: timedelta) -> DataFrame:
    """For each arrival, count the emails in the inclusive window [sent_at - lookback, sent_at].

    Time is split into buckets of length `lookback`. Each arrival increments a running sum in its own bucket and the
    next, then decrements it in the next bucket when it leaves the window. This takes linear time, whereas a sliding
    window frame recomputes the sum for every row. It also partitions high-volume senders by bucket.
    """
    lookback_us = lookback // timedelta(microseconds=1)
    sent_us = unix_micros("sent_at")
    count = col("email_count")
    bucket = sent_us - pmod(sent_us, lit(lookback_us))

    def make_event(event_bucket: Column, event_time: Column, delta: Column) -> Column:
        return struct(
            event_bucket.alias("slot"), event_time.alias("at"), delta.alias("change")
        )

    events = array(
        make_event(bucket, sent_us, count),
        make_event(bucket + lookback_us, sent_us, count),
        make_event(bucket + lookback_us, sent_us + lookback_us + 1, -count),
    )
    running_sum = F.sum("change").over(
        Window.partitionBy("user_id", "sender", "slot").orderBy("at")
    )
    running_counts = arrivals.select(*_ARRIVAL_KEY, inline(events)).withColumn(
        "recent_count", running_sum
    )
    return running_counts.filter(col("slot") == bucket).select(
        *_ARRIVAL_KEY, "recent_count"
    )


def escalation_alerts(
    emails: DataFrame,
    arrivals: DataFrame,
    lookback: timedelta = ESCALATION_SPAN,
    min_count: int = ESCALATION_COUNT,
) -> DataFrame:
    """Return emails whose rolling `recent_count` per user and sender in `arrivals` is at least `min_count`."""
    escalations = _rolling_counts(arrivals, lookback).filter(
        col("recent_count") >= min_count
    )
    return (
        KeySplit(emails, _ARRIVAL_KEY)
        .join(emails, escalations, salt="email_id")
        .select("email_id", *_ARRIVAL_KEY, "recent_count")
    )
