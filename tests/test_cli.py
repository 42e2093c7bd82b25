import pytest

from postroom.cli import main
from postroom.commands import COMMANDS
from tests.samples import (
    BOB,
    make_raw_message,
    make_index_row,
    make_chat_question,
    record,
    make_search_request,
    stored,
    make_user,
)
from tests.support import collect_column, create_store


@pytest.fixture
def store(spark, tmp_path):
    return create_store(
        spark,
        tmp_path,
        raw_messages=[make_raw_message("a"), make_raw_message("b", BOB)],
        mail_queue=[record(1)],
        app_users=[make_user("ann"), make_user("bob")],
        bronze_emails=[stored("old")],
        email_index=[make_index_row("old")],
        search_requests=[make_search_request(1)],
        chat_questions=[make_chat_question(1)],
    )


def run_cli(store, command: str, *options: str) -> int:
    return main(
        [
            command,
            "--tables",
            store.tables.folder,
            "--store",
            store.folder.path,
            *options,
        ]
    )


def test_quality_gate_sets_exit_code(store):
    assert run_cli(store, "gate", "--as-of", "2024-01-25T12:00") == 0
    assert run_cli(store, "gate", "--as-of", "2024-01-28T12:00+01:00") == 1
    assert collect_column(store.gate_reports.read(), "status", "checked_at") == [
        "PASS",
        "FAIL",
    ]


def test_all_commands_run_against_shared_store(spark, store, tmp_path):
    as_of_args = ["--as-of", "2024-01-25T12:00"]
    options_by_command = {
        "refresh-sync": as_of_args,
        "extract": [*as_of_args, "--mailbox", BOB],
        "validate": [],
        "dedupe": ["--source", "table", "--batch-rows", "1"],
        "forward": ["--to", str(tmp_path / "lines")],
        "ingest": ["--by-owner"],
        "hourly-volume": [],
        "keep-index": ["--embedder", "postroom.models.offline:hash_tokens"],
        "nightly-sync": as_of_args,
        "sync-and-search": as_of_args,
        "sync-and-brief": [*as_of_args, "--user-id", "ann"],
        "backfill-checkpoints": as_of_args,
        "index": ["--user-id", "ann"],
        "bulk-load": [],
        "rate": [],
        "compact": [],
        "check": as_of_args,
        "gate": as_of_args,
        "build-gold": ["--since", "2024-01-25"],
        "export-gold": [],
        "gated-gold": [],
        "export-vectors": ["--csv", str(tmp_path / "csv")],
        "keep-counters": [],
        "alert": [],
        "answer-requests": [],
        "answer": ["--router", "postroom.models.offline:answer", "--budget", "9000"],
        "answer-by-intent": [*as_of_args, "--router", "postroom.models.offline:route"],
        "expire": ["--as-of", "2024-02-25"],
    }
    assert set(options_by_command) == {
        command.__name__.replace("_", "-") for command in COMMANDS
    }
    for command, options in options_by_command.items():
        assert run_cli(store, command, *options) == 0
    assert collect_column(spark.read.json(str(tmp_path / "lines")), "message_id") == [
        "b"
    ]
    assert collect_column(store.index.read_batch(0), "email_id") == ["b"]
    assert collect_column(store.responses.read(), "source_ids") == [["a", "old"]]
    assert collect_column(store.reporting.read(), "total_emails") == [3]
    assert store.lake.read().isEmpty()


def test_report_writes_to_output_path(spark, store, tmp_path):
    output_path = str(tmp_path / "output")
    assert (
        main(
            [
                "report",
                "latest_messages",
                "--tables",
                store.tables.folder,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_column(spark.read.parquet(output_path), "email_id") == ["old"]
