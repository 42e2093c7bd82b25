"""Small cases whose results were worked out by hand."""

from datetime import date

import pytest
from postroom.queries import briefings, index, lake, mailboxes, search
from postroom.schemas import EMAIL_INDEX
from tests.samples import (
    ANN,
    BOB,
    ago,
    make_raw_message,
    make_index_row,
    make_search_request,
    stored,
    make_user,
)
from tests.support import collect_sorted_rows, parse_utc, write_tables

TODAY = date(2024, 1, 25)


@pytest.fixture
def result(spark, tmp_path):
    """The sorted rows, as tuples, that a query gives for some input rows."""

    def run(query, **tables) -> list[tuple]:
        return [
            tuple(row.values())
            for row in collect_sorted_rows(
                query(spark, write_tables(tmp_path / query.__name__, **tables))
            )
        ]

    return run


def test_hours_and_domains_of_one_day(result):
    def at(
        time: str, domain: str | None, subject: str | None, length: int | None
    ) -> dict:
        return stored(
            "a",
            parse_utc(f"2024-01-25T{time}"),
            sender_domain=domain,
            subject=subject,
            email_length=length,
        )

    rows = [
        *[
            at("08:00", "b.example", "é", 10),
            at("08:30", "b.example", "Z", None),
            at("08:59:59", "b.example", "Z", 20),
        ],
        *[
            at("09:00", "a.example", "", 1),
            at("09:10", "B.example", None, None),
            at("09:20", None, "x", 3),
        ],
    ]
    eight, nine, ten = [parse_utc(f"2024-01-25T{hour:02}:00") for hour in (8, 9, 10)]
    assert result(
        lake.hourly_domain_stats, bronze_emails=rows + [stored("undated", None)]
    ) == [
        (eight, nine, "b.example", 3, 15.0, ["Z", "Z", "é"]),
        (nine, ten, None, 1, 3.0, ["x"]),
        (nine, ten, "B.example", 1, None, []),
        (nine, ten, "a.example", 1, 1.0, [""]),
    ]
    subjects = [
        row[2:] for row in result(lake.hourly_domain_subjects, bronze_emails=rows)
    ]
    assert subjects == [
        ("b.example", "Z", 2),
        ("b.example", "é", 1),
        (None, "x", 1),
        ("a.example", "", 1),
    ]
    assert result(lake.daily_top_domains, bronze_emails=rows) == [
        (TODAY, 1, "b.example", 3, 3 / 6),
        (TODAY, 2, "B.example", 1, 1 / 6),
        (TODAY, 3, "a.example", 1, 1 / 6),
    ]
    assert result(lake.mailbox_busiest_hour, bronze_emails=rows) == [
        (ANN, TODAY, 6, 8, 3)
    ]


def test_thirty_days_begin_on_the_27th_of_december(result):
    rows = [
        stored("too early", parse_utc("2023-12-26T23:59:59")),
        stored(
            "wednesday",
            parse_utc("2023-12-27T00:00"),
            is_important=True,
            sender_domain="z.example",
        ),
        stored("sunday", parse_utc("2024-01-21T23:00"), sender_domain=""),
        stored("sunday too", parse_utc("2024-01-14T05:00"), sender_domain=""),
        stored("thursday", parse_utc("2024-01-25T23:59:59"), sender_domain="y.example"),
        stored("too late", parse_utc("2024-01-26T00:00")),
    ]
    assert result(lake.thirty_day_patterns, bronze_emails=rows) == [
        (ANN, 4, 4 / 30, 7, 23, 0.5, 0.25, "y.example")
    ]


def test_a_spike_is_more_than_three_times_the_previous_mean(result):
    week = list(range(1, 8))
    days_back = {
        "new": [0] * 3 + [8],
        "above": [0] * 4 + week,
        "equal": [0] * 3 + week,
        "few": [0] * 2,
    }
    rows = [
        stored("a", ago(days=back), sender_domain=domain)
        for domain, days in days_back.items()
        for back in days
    ]
    spikes = result(lake.domain_volume_spikes, bronze_emails=rows)
    assert spikes == [(TODAY, "above", 4, 7, 4.0), (TODAY, "new", 3, 0, None)]


def test_backlog_counts_ids_once(result):
    rows = [
        stored("own"),
        stored("other"),
        stored("waits", ago(days=2)),
        stored("waits"),
        stored(None),
    ]
    emails = [make_index_row("own"), make_index_row("other", user_id=None)]
    rows.append(stored("own", user_email=BOB))
    backlog = result(
        index.index_backlog,
        bronze_emails=rows,
        email_index=emails,
        app_users=[make_user("ann")],
    )
    assert backlog == [
        (ANN, "ann", 5, 1, 1, 1, 1, ago(days=2)),
        (BOB, None, 1, 0, 0, 1, 0, None),
    ]


def test_triage_of_one_result(result):
    subjects = [
        "Problem, and urgent",
        "Soft TISSUE " + "x" * 50,
        None,
        "Hi",
        "Hi",
        "Urgent, but sixth",
    ]
    emails = [
        make_index_row(
            f"e{n + 1}",
            ago(minutes=n),
            subject=subject,
            sender=["b@x.example", None][n % 2],
            is_important=n == 5,
        )
        for n, subject in enumerate(subjects)
    ]
    asked = [
        make_search_request(1, intent="TEMPORAL", period="today"),
        make_search_request(2, intent="IMPORTANT"),
        make_search_request(3, user_id="bob"),
    ]
    tables = {"email_index": emails, "search_requests": asked}
    assert result(search.escalating_senders, **tables) == [
        (1, 1, "b@x.example", 3, 1),
        (1, 2, "", 3, 2),
    ]
    assert result(search.keyword_alerts, **tables) == [
        (1, 1, "e1", "urgent", "Problem, and urgent"),
        (1, 2, "e2", "issue", "Soft TISSUE " + "x" * 38),
        (2, 1, "e6", "urgent", "Urgent, but sixth"),
    ]
    assert result(search.triage_suggestions, **tables)[:5] == [
        (1, 1, "escalating", "b@x.example", 3, None),
        (1, 2, "escalating", "", 3, None),
        (1, 3, "urgent", None, 1, None),
        (1, 4, "keyword", "urgent", 1, "e1"),
        (1, 5, "keyword", "issue", 1, "e2"),
    ]
    assert [row[:4] for row in result(search.followup_actions, **tables)] == [
        *[
            (1, 1, "summarize_all", 6),
            (1, 2, "draft_reply", None),
            (1, 3, "prioritize", 1),
        ],
        *[(2, 1, "prioritize", 1), (2, 2, "schedule", None), (2, 3, "report", None)],
        *[(3, 1, "try_period", None), (3, 2, "try_sender", None)],
    ]
    asked[0]["followup"] = "show email 6"
    ((*_, kinds, keyword, context),) = result(search.show_picked_emails, **tables)
    assert (kinds, keyword) == (["urgent", "keyword"], "urgent")
    assert context.count("Subject: ") == 1 and context.endswith("a subject says urgent")


def test_senders_and_action_items_of_today(result):
    senders = ["c", "b", "a", "a", "b", "d"]
    important = [False, False, False, False, True, True]
    emails = [
        make_index_row(
            f"e{n + 1}", ago(minutes=n), sender=senders[n], is_important=important[n]
        )
        for n in range(6)
    ]
    top = [
        row[2:5]
        for row in result(briefings.period_top_senders, email_index=emails)
        if row[1] == "today"
    ]
    assert top == [(1, "b", 2), (2, "a", 2), (3, "c", 1)]
    actions = [
        row[1:4] for row in result(briefings.action_required, email_index=emails)
    ]
    assert actions == [("last_week", 5, "e5"), ("today", 5, "e5")]


def test_a_week_runs_from_monday_and_ends_with_today(result):
    mail = [
        make_raw_message("monday", received=ago(days=3.5)),
        make_raw_message("sunday", received=ago(days=3.6)),
    ]
    mail += [make_raw_message("twice")] * 2 + [
        make_raw_message("tonight", received=ago(hours=-11)),
        make_raw_message("sent", labels=["SENT"]),
    ]
    mail.append(make_raw_message("tomorrow", received=ago(days=-1)))
    week = result(
        mailboxes.weekly_activity, raw_messages=mail, app_users=[make_user("ann")]
    )
    assert week[0] == (ANN, date(2024, 1, 22), "Mon", "22 Jan", 1, 50.0)
    assert [row[4:] for row in week[1:]] == [
        (0, 0),
        (0, 0),
        (2, 100),
        (0, 0),
        (0, 0),
        (0, 0),
    ]


def test_lookup_gives_each_known_id_once(result):
    seen = [
        {"message_id": name, "user_email": owner}
        for name in ("a", "B", "absent")
        for owner in (ANN, BOB)
    ]
    found = result(
        index.lookup_messages,
        seen_messages=seen,
        email_index=[make_index_row("a", user_id=None), make_index_row("b")],
    )
    assert found == [
        ("a", "shop@store.example", None, ago(hours=1), None, None, None, None)
    ]
