"""Email threads and response times from Message-ID and In-Reply-To headers. Messages are linked within each mailbox."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from postroom.functions.arrays import has_label, non_null_array
from postroom.functions.mime import last_header
from postroom.functions.text import empty_to_null
from postroom.operators.exports import MESSAGE_KEY
from postroom.operators.skew import KeySplit, RangeSplit
from postroom.sources.folders import materialize, new_temp_folder, temporary_tables

# Number of materialized pointers followed per pass. Each pass multiplies the distance covered by JUMPS_PER_PASS + 1.
JUMPS_PER_PASS = 3

_THREAD_KEY = ["user_email", "root_id"]


def _header(name: str) -> Column:
    return empty_to_null(last_header(col("payload"), name))


def _find_parents(messages: DataFrame) -> DataFrame:
    """Link each reply to the earliest message matching its In-Reply-To. Replies with no earlier match are dropped."""
    join_keys = ["user_email", "target"]
    sort_key = struct("internal_date", "id")
    by_message_id = messages.filter(isnotnull("own")).groupBy(
        "user_email", col("own").alias("target")
    )
    replies = messages.filter(isnotnull("target"))
    joined = KeySplit(replies, join_keys).join(
        replies, by_message_id.agg(F.min(sort_key).alias("first")), salt="id"
    )
    return joined.filter(col("first") < sort_key).select(
        *MESSAGE_KEY, col("first.id").alias("parent_id")
    )


def _jump_pointers(
    unresolved: DataFrame, pointers: DataFrame, ancestor_split: KeySplit
) -> DataFrame:
    """Advance each message's pointer to its ancestor's ancestor. An ancestor without a pointer is a root."""
    next_pointer = struct("root_id", "depth", "done").alias("up")
    ancestor_pointers = pointers.select(
        "user_email", col("id").alias("root_id"), next_pointer
    )
    return ancestor_split.join(
        unresolved, ancestor_pointers, salt="id", how="left"
    ).select(
        *MESSAGE_KEY,
        "parent_id",
        coalesce("up.root_id", "root_id").alias("root_id"),
        (col("depth") + coalesce("up.depth", lit(0))).alias("depth"),
        coalesce("up.done", lit(True)).alias("done"),
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Resolve each reply's thread root by pointer jumping, in O(log(max depth)) passes over unresolved messages.

    Parents sort strictly before their replies, so there are no cycles. Skewed ancestor keys change with every jump,
    so a pass that detects skew jumps only once.
    """
    initial_columns = {"root_id": col("parent_id"), "depth": lit(1), "done": lit(False)}
    roots_folder = new_temp_folder(parents.sparkSession, "thread-roots")
    with temporary_tables():
        unresolved = materialize(
            parents.withColumns(initial_columns), "thread-pointers"
        )
        resolved = unresolved.limit(0)
        while not unresolved.isEmpty():
            pointers = unresolved.unionByName(resolved)
            ancestor_split = KeySplit(unresolved, _THREAD_KEY)
            for _ in range(1 if ancestor_split.pieces else JUMPS_PER_PASS):
                unresolved = _jump_pointers(unresolved, pointers, ancestor_split)
            updated = materialize(unresolved, "thread-pointers")
            resolved, unresolved = resolved.unionByName(
                updated.filter("done")
            ), updated.filter(~col("done"))
        resolved.write.parquet(roots_folder.path)
    return roots_folder.read(dict(resolved.dtypes)).drop("done")


def reply_threads(raw: DataFrame) -> DataFrame:
    """Return every message with its parent, thread root, depth and thread size."""
    link_headers = [
        _header("Message-ID").alias("own"),
        _header("In-Reply-To").alias("target"),
    ]
    messages = materialize(
        raw.select(*MESSAGE_KEY, "internal_date", *link_headers).distinct(),
        "message-links",
    )
    replies = _find_roots(_find_parents(messages))
    threaded = messages.select(MESSAGE_KEY).join(replies, MESSAGE_KEY, "left")
    threaded = threaded.withColumn("root_id", coalesce("root_id", "id"))
    with_counts = (
        KeySplit(replies, _THREAD_KEY)
        .join(threaded, replies.groupBy(_THREAD_KEY).count(), salt="id", how="left")
        .fillna(0)
    )
    return with_counts.select(
        *MESSAGE_KEY,
        "parent_id",
        "root_id",
        "depth",
        (col("count") + 1).alias("thread_size"),
    )


def reply_delays(raw: DataFrame) -> DataFrame:
    """Return every inbox message with `delay`: milliseconds until the first reply sent after it, or null.

    Messages and replies that share a Message-ID are sorted newest first, and each message takes the running minimum
    of the reply times. Unlike a join, this stays linear when many messages and replies share one Message-ID.
    """

    def build_event(label: str, header: str, is_reply: bool) -> Column:
        fields = struct(
            _header(header).alias("target"), lit(is_reply).alias("is_reply")
        )
        return when(has_label("label_ids", label), fields)

    event_columns = inline(
        non_null_array(
            build_event("INBOX", "Message-ID", False),
            build_event("SENT", "In-Reply-To", True),
        )
    )
    is_reply = col("is_reply")
    event_time = col("internal_date")
    events = raw.select(*MESSAGE_KEY, "internal_date", event_columns).filter(
        ~is_reply | isnotnull("target")
    )
    # Messages without a Message-ID share the null key. Replies with a null key were filtered out, so none can match.
    split = RangeSplit(
        events,
        ["user_email", "target"],
        struct((-event_time).alias("age"), "is_reply", "id"),
    )
    reply_time = when(is_reply, event_time)
    partitioned = split.with_carry(split.assign(events.distinct()), F.min, reply_time)
    delay = least(F.min(reply_time).over(split.window()), "_carry") - event_time
    return (
        partitioned.withColumn("delay", delay)
        .filter(~is_reply)
        .select(*MESSAGE_KEY, "delay")
    )


def reply_times(raw: DataFrame) -> DataFrame:
    """Return received and answered counts and the exact mean and median delay in minutes for each non-empty inbox."""
    delays = materialize(reply_delays(raw), "reply-delays")
    avg_minutes = avg("delay") / 60_000
    totals = delays.groupBy("user_email").agg(
        count("*").alias("received"),
        count("delay").alias("answered"),
        avg_minutes.alias("mean_minutes"),
    )
    # Compute the median by rank, because Spark's exact percentile would hold all of a mailbox's delays in one task.
    answered = delays.filter(isnotnull("delay"))
    split = RangeSplit(answered, ["user_email"], struct("delay", "id"))
    median_ranks = explode(
        array(ceil(col("answered") / 2), floor(col("answered") / 2) + 1)
    ).alias("rank")
    median_rows = split.row_number(split.assign(answered), "rank").join(
        totals.select("user_email", median_ranks), ["user_email", "rank"], "left_semi"
    )
    return totals.join(
        median_rows.groupBy("user_email").agg(avg_minutes.alias("median_minutes")),
        "user_email",
        "left",
    )
