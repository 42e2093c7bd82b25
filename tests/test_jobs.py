"""End-to-end batch job tests: stored output, reruns and recovery after a failure."""

import os
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from postroom.plans import gold
from postroom.queries import AS_OF
from postroom.schemas import GOLD
from postroom.sources.reporting import JdbcTable
from tests.samples import (
    ANN,
    BOB,
    ago,
    make_raw_message,
    make_index_row,
    make_mime_part,
    stored,
    make_user,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    create_df,
    create_store,
    collect_sorted_rows,
)


def stop(*_args, **_kwargs):
    raise InterruptedError("stopped for the test")


@pytest.fixture
def two_mailboxes(spark, tmp_path):
    initial_sync = [make_raw_message(f"a{n:02}", ANN, ago(days=n)) for n in range(55)]
    incremental_sync = [
        make_raw_message("seen", BOB),
        make_raw_message("new", BOB, ago(hours=-3)),
        make_raw_message("day old", BOB, ago(hours=24)),
    ]
    return create_store(
        spark,
        tmp_path,
        raw_messages=initial_sync * 2
        + incremental_sync
        + [make_raw_message("cut off", "cy@home.example")],
        seen_messages=[
            {"message_id": message_id, "user_email": BOB, "ingested_at": ago(days=1)}
            for message_id in ("seen", "a00")
        ],
        app_users=[
            make_user("ann"),
            make_user("bob"),
            make_user("cy", connected=False),
        ],
    )


@pytest.fixture
def unindexed_lake(spark, tmp_path):
    rows = [
        stored("known", body="not to embed"),
        stored(None, body="not to embed"),
        stored(
            "shared",
            ago(hours=9),
            user_email="closed@home.example",
            body="not to embed",
        ),
        stored("shared", ago(hours=5), user_email=BOB, body="not to embed"),
        stored("shared", ago(hours=5), body=None, sender=None),
        stored("shared", ago(hours=1), body="not to embed"),
        stored("long", ago(microseconds=1), user_email=BOB, body="😀word " * 2001),
    ]
    indexed_rows = [make_index_row("known", user_id="bob")]
    return create_store(
        spark,
        tmp_path,
        bronze_emails=rows,
        email_index=indexed_rows,
        app_users=[make_user("ann"), make_user("bob")],
    )


@pytest.fixture
def three_days(spark, tmp_path):
    rows = [
        stored("good", ago(days=3)),
        stored("poor", ago(days=2), subject="", sender_domain=None),
        stored("good", ago(days=1)),
        stored("late", ago(days=1), processed_at=AS_OF),
    ]
    return create_store(spark, tmp_path, bronze_emails=rows)


def test_refresh_rewrites_only_affected_partition(three_days):
    def list_part_files():
        return set(Path(three_days.gold.folder.path).glob("*/part-*"))

    gold.build_gold(three_days, until=ago(hours=10))
    files_before = list_part_files()
    refreshed = collect_sorted_rows(gold.refresh_gold(three_days, since=ago(hours=10)))
    assert [
        (row["rewritten"], row["previous_total"], row["total_emails"])
        for row in refreshed
    ][1:] == [
        (False, 1, 1),
        (True, 1, 2),
    ]
    assert {file.parent.name for file in files_before ^ list_part_files()} == {
        "email_date=2024-01-24"
    }
    first_refresh_rows = collect_sorted_rows(three_days.gold.read())
    gold.refresh_gold(three_days, since=ago(hours=10))
    assert (
        collect_sorted_rows(three_days.gold.read())
        == first_refresh_rows
        == collect_sorted_rows(gold.build_gold(three_days))
    )


def test_quality_gate_reports_all_days_and_publishes_only_passing_days(three_days):
    for _ in range(2):
        assert collect_column(
            gold.run_gated_gold(three_days), "total_emails", "email_date"
        ) == [1, None, 2]
    assert collect_column(three_days.daily_reports.read(), "status", "email_date") == [
        "PASS",
        "FAIL",
        "PASS",
    ]
    assert three_days.gold.read().count() == three_days.reporting.read().count() == 2


@pytest.mark.parametrize("kind", ["catalog", "jdbc"])
def test_export_overwrites_target_table(spark, tmp_path, three_days, kind):
    # Derby runs embedded in the test JVM and opens no port.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    target = (
        three_days.reporting
        if kind == "catalog"
        else JdbcTable(spark, "jdbc:derby:memory:reports;create=true")
    )
    target.overwrite(
        create_df(
            spark,
            GOLD,
            [{"email_date": date(1999, 1, 1), "total_emails": 7, "domain_counts": ""}],
        )
    )
    expected = collect_sorted_rows(gold.build_gold(three_days))
    for _ in range(2):
        assert_same_rows(
            collect_sorted_rows(gold.export_gold(three_days, target)), expected
        )
