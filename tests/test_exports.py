import html
import random

from postroom.operators import dashboard, exports
from postroom.queries import AS_OF, mailboxes, mailboxes_sql
from postroom.schemas import APP_USERS, RAW_MESSAGES
from tests.samples import ANN, BOB, ago, make_raw_message, make_mime_part, make_user
from tests.support import (
    assert_same_rows,
    collect_column,
    data_dir,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    query_duckdb,
    write_tables,
)

# The undecodable bytes are synthetic test data.
MIME_PAYLOADS = {
    "html before plain": make_mime_part(
        "multipart/alternative",
        None,
        make_mime_part("text/html", "<b>H</b>"),
        make_mime_part("text/plain", "P"),
    ),
    "nested": make_mime_part(
        "multipart/mixed",
        None,
        None,
        make_mime_part(
            "multipart/alternative", "", make_mime_part("text/plain", "deep")
        ),
    ),
    "broken first choice": make_mime_part(
        "multipart/mixed",
        None,
        make_mime_part("text/plain", b"\xff"),
        make_mime_part("text/plain", "second"),
    ),
    "root and empty part": make_mime_part(
        "text/html", "root", make_mime_part("text/plain", "")
    ),
    "to clean": make_mime_part("text/plain", "a\r\nb &amp; c&#10;"),
    "nothing": make_mime_part(None),
}


def make_raw_messages_df(spark, *rows):
    return create_df(spark, RAW_MESSAGES, list(rows))


def test_extract_plain_bodies(spark):
    raw_df = make_raw_messages_df(
        spark,
        *[
            make_raw_message(name, payload=payload)
            for name, payload in MIME_PAYLOADS.items()
        ]
        * 2,
    )
    assert {
        row["id"]: row["body"]
        for row in collect_sorted_rows(exports.extract_plain_bodies(raw_df))
    } == {
        "html before plain": "P",
        "nested": "",
        "broken first choice": "",
        "root and empty part": "root",
        "to clean": "a\r b & c\n",
        "nothing": "",
    }


def test_extract_first_bodies(spark):
    raw_df = make_raw_messages_df(
        spark,
        *[
            make_raw_message(name, payload=payload)
            for name, payload in MIME_PAYLOADS.items()
        ],
    )
    actual = {
        row.id: (row.mime_type, row.depth, row.body)
        for row in exports.extract_first_bodies(raw_df).collect()
    }
    assert actual == {
        "html before plain": ("text/html", 1, "<b>H</b>"),
        "nested": ("text/plain", 2, "deep"),
        "broken first choice": ("text/plain", 1, "second"),
        "root and empty part": ("text/html", 0, "root"),
        "to clean": ("text/plain", 0, "a\r\nb &amp; c&#10;"),
        "nothing": (None, None, ""),
    }


def test_plain_and_published_bodies_match_reference_on_full_export(spark):
    input_dir = data_dir("sf0.01")
    expected = [
        row | {"body": html.unescape(row["body"].replace("\n", " "))}
        for row in query_duckdb(input_dir, mailboxes_sql.UNCLEANED_BODIES)
    ]
    assert_same_rows(
        collect_sorted_rows(mailboxes.extract_plain_bodies(spark, input_dir)), expected
    )
    published_df = mailboxes.extract_mail_to_queue(spark, input_dir).select(
        "user_email", "message_id", "body"
    )
    assert set(published_df.collect()) < {tuple(row.values()) for row in expected}


def test_duplicate_header_resolution_differs_by_job(spark):
    headers = [
        ("From", "first@a.example"),
        ("From", "last@a.example"),
        ("FROM", "loud@a.example"),
        ("To", None),
    ]
    raw_df = make_raw_messages_df(spark, make_raw_message("a", headers=headers))
    (flat_row,) = collect_sorted_rows(exports.flatten_messages(raw_df, AS_OF))
    assert (flat_row["sender"], flat_row["recipient"], flat_row["timestamp"]) == (
        "loud@a.example",
        "",
        "2024-01-25T12:00:00Z",
    )
    (listing_row,) = collect_sorted_rows(exports.recent_mail_listing(raw_df))
    assert (listing_row["sender"], listing_row["subject"]) == ("last@a.example", None)
    assert collect_column(
        dashboard.weekly_top_senders(raw_df, AS_OF), "sender_email"
    ) == ["first@a.example"]


def test_headers_are_flattened_without_reading_bodies(spark):
    plan = get_query_plan(mailboxes.flatten_messages(spark, data_dir("sf0.001")))
    assert "mime_parts" not in plan and "EvalPython" not in plan


def test_dashboard_counts_calendar_days_and_returns_zeros_for_empty_mailbox(spark):
    raw_df = make_raw_messages_df(
        spark,
        *[
            make_raw_message(
                "tonight",
                received=ago(hours=-11.999),
                labels=["INBOX", "INBOX", "UNREAD", "STARRED"],
            )
        ]
        * 2,
        make_raw_message("tomorrow", received=ago(hours=-12)),
        make_raw_message("monday", received=ago(days=3.5)),
        make_raw_message("old draft", received=ago(days=400), labels=["DRAFT"]),
        make_raw_message("other case", labels=["inbox"]),
        make_raw_message("unlabelled", labels=None),
    )
    ann, bob = collect_sorted_rows(
        dashboard.inbox_dashboard(
            raw_df,
            create_df(spark, APP_USERS, [make_user("ann"), make_user("bob")]),
            AS_OF,
        )
    )
    assert ann["weekly_counts"] == [1, 0, 0, 1, 0, 0, 0]
    count_cols = ("total_emails", "unread_messages", "important_emails", "draft_emails")
    assert [ann[name] for name in count_cols] == [1, 1, 0, 1]
    assert (bob["weekly_counts"], bob["top_senders"], bob["most_active_sender"]) == (
        [0] * 7,
        [],
        "N/A",
    )


def make_threaded_message(
    message_id,
    message_id_header,
    in_reply_to,
    offset_minutes,
    mailbox=ANN,
    labels=("INBOX",),
):
    return make_raw_message(
        message_id,
        mailbox,
        ago(minutes=-offset_minutes),
        labels,
        [("message-id", message_id_header), ("IN-REPLY-TO", in_reply_to)],
    )


def test_reply_threads_handle_deep_chains_fan_out_and_cycles(
    spark, tmp_path, tiny_pieces
):
    chain = [
        make_threaded_message(f"chain{n:03}", f"<{n}>", f"<{n - 1}>", n)
        for n in range(300)
    ]
    star = [make_threaded_message(f"star{n}", None, "<150>", 1000) for n in range(100)]
    edge_cases = [
        make_threaded_message("self", "<s>", "<s>", 0),
        make_threaded_message("cycle a", "<a>", "<b>", 0),
        make_threaded_message("cycle b", "<b>", "<a>", 0),
        make_threaded_message("same id later", "<7>", "", 999),
        make_threaded_message("other mailbox", "", "<5>", 50, BOB),
    ]
    input_dir = write_tables(
        tmp_path, raw_messages=chain + star + edge_cases + chain[:5]
    )
    threads = collect_sorted_rows(mailboxes.reply_threads(spark, input_dir))
    assert_same_rows(threads, query_duckdb(input_dir, mailboxes_sql.REPLY_THREADS))
    assert max((row["depth"], row["thread_size"]) for row in threads) == (299, 400)


def test_reply_times_with_skewed_message_ids(spark, tmp_path, tiny_pieces):
    choice = random.Random(2).choice
    header_ids = ["<same>"] * 6 + ["<rare>", "", None]
    labels = [["INBOX"]] * 8 + [["SENT"], ["INBOX", "SENT"], None]
    rows = [
        make_threaded_message(
            str(n),
            choice(header_ids),
            choice(header_ids),
            choice(range(200)),
            choice([ANN, BOB]),
            choice(labels),
        )
        for n in range(600)
    ]
    input_dir = write_tables(tmp_path, raw_messages=rows + rows[:50])
    assert_same_rows(
        collect_sorted_rows(mailboxes.reply_times(spark, input_dir)),
        query_duckdb(input_dir, mailboxes_sql.REPLY_TIMES),
    )
