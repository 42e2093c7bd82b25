"""Streaming tests that add one input file at a time, restart after each, and crash just before a batch commits."""

import random
from pathlib import Path

import pytest

from postroom import schemas
from postroom.queries import AS_OF, briefings_sql, mailboxes_sql
from postroom.sources.lake import BY_BUCKET
from postroom.streaming import inbox, search
from postroom.streaming.running import start, await_queries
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
from tests.support import (
    assert_same_rows,
    create_store,
    collect_sorted_rows,
    query_duckdb,
    write_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    emails = [make_index_row("known", body_embedding=[1.0, 0.0])]
    return create_store(
        spark,
        tmp_path,
        app_users=[make_user("ann"), make_user("bob")],
        email_index=emails,
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new Parquet file and returns a streaming DataFrame over its directory."""
    source_dir = tmp_path / "arrivals"

    def add_input_file(schema, *rows):
        write_rows(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet",
            schema,
            list(rows),
        )
        return spark.readStream.schema(schemas.to_ddl(schema)).parquet(str(source_dir))

    return add_input_file


def crash_after_writing(monkeypatch, table, start_stream, batch=0):
    """Run a stream and fail it right after it appends `batch` to the table, so that a restart replays that batch."""
    original_append = table.append

    def append_then_fail(*args):
        if original_append(*args) >= batch:
            raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(table, "append", append_then_fail)
        await_queries(start_stream())


def test_counters_are_independent_of_arrival_order_and_batching(
    spark, tmp_path, deliver, monkeypatch
):
    labels = [
        ["INBOX"],
        ["INBOX", "UNREAD", "IMPORTANT"],
        ["SENT", "SENT"],
        ["DRAFT"],
        ["UNREAD"],
        None,
    ]
    messages = [
        make_raw_message(
            str(n // 2), [ANN, BOB][n % 2], ago(days=n % 5 * 90), labels[n % 6]
        )
        for n in range(60)
    ] * 2
    random.Random(3).shuffle(messages)
    store = create_store(spark, tmp_path, raw_messages=messages)
    initial_stream = deliver(schemas.RAW_MESSAGES, *messages[:50])
    crash_after_writing(
        monkeypatch,
        store.counters.changes,
        lambda: inbox.start_counters_stream(initial_stream, store),
    )
    for chunk in (messages[50:110], messages[110:]):
        await_queries(
            inbox.start_counters_stream(deliver(schemas.RAW_MESSAGES, *chunk), store)
        )
    assert_same_rows(
        collect_sorted_rows(store.counters.read()),
        query_duckdb(store.tables.folder, mailboxes_sql.DAILY_COUNTERS),
    )


def test_alerts_are_independent_of_batch_size(spark, tmp_path, deliver, monkeypatch):
    rng = random.Random(4)
    timestamps = [
        ago(hours=rng.randrange(60), microseconds=rng.randrange(2)) for _ in range(150)
    ]
    senders = ["a@x.example"] * 3 + ["A@x.example", "", None]
    emails = [
        make_index_row(
            str(n),
            sent_at,
            sender=rng.choice(senders),
            user_id=rng.choice(["ann", "bob", None]),
        )
        for n, sent_at in enumerate([*timestamps, None])
    ]
    store = create_store(spark, tmp_path, email_index=emails)
    *_, email_stream = [
        deliver(schemas.EMAIL_INDEX, *emails[offset::6]) for offset in range(6)
    ]
    crash_after_writing(
        monkeypatch,
        store.alerts,
        lambda: inbox.run_alerts(email_stream, store, batch_rows=13),
        batch=3,
    )
    inbox.run_alerts(email_stream, store)
    assert len(store.alerts.batches()) == 12
    expected = query_duckdb(store.tables.folder, briefings_sql.ESCALATION_ALERTS)
    assert len(expected) > 20
    assert_same_rows(collect_sorted_rows(store.alerts.read()), expected)
    assert (
        store.recent_arrivals.read_batch(store.recent_arrivals.batches()[-1]).count()
        < 20
    )


def test_later_duplicates_do_not_overwrite_indexed_email(store, deliver, monkeypatch):
    initial_stream = deliver(
        schemas.BRONZE_EMAILS,
        stored("known"),
        stored("new", user_email=BOB),
        stored(None),
    )
    crash_after_writing(
        monkeypatch,
        store.index,
        lambda: search.start_indexing_stream(initial_stream, store),
    )
    resumed_stream = deliver(
        schemas.BRONZE_EMAILS, stored("new", AS_OF), stored("other", AS_OF)
    )
    await_queries(search.start_indexing_stream(resumed_stream, store))
    await_queries(search.start_indexing_stream(resumed_stream, store))
    assert sorted(store.index.appended().select("email_id", "user_id").collect()) == [
        ("new", "bob"),
        ("other", "ann"),
    ]


def test_every_request_gets_exactly_one_response(store, deliver, monkeypatch):
    initial_stream = deliver(
        schemas.SEARCH_REQUESTS, make_search_request(1, query_embedding=[1.0, 0.0])
    )
    crash_after_writing(
        monkeypatch,
        store.responses,
        lambda: search.start_search_stream(initial_stream, store),
    )
    resumed_stream = deliver(
        schemas.SEARCH_REQUESTS,
        make_search_request(2, user_id=None),
        make_search_request(3),
    )
    await_queries(search.start_search_stream(resumed_stream, store))
    await_queries(search.start_search_stream(resumed_stream, store))
    responses = sorted(store.responses.read().collect())
    assert responses == [
        (1, ["known"], pytest.approx(0.7)),
        (2, [], None),
        (3, ["known"], 0),
    ]
