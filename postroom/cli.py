"""Command-line interface: `python -m postroom COMMAND --tables DIR --store DIR` or `... report NAME --tables DIR`."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from postroom.commands import COMMANDS, GateFailed
from postroom.operators.routing import ROUTERS
from postroom.queries import (
    briefings,
    index,
    ingestion,
    lake,
    learned,
    mailboxes,
    questions,
    search,
)
from postroom.session import build_session
from postroom.sources.folders import Folder
from postroom.sources.store import CurrentTables, Store
from postroom.sources.tables import Tables

log = logging.getLogger("postroom")

REPORTS = tuple(
    function
    for module in (
        mailboxes,
        ingestion,
        lake,
        index,
        search,
        briefings,
        questions,
        learned,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
)

_IMPORT_PATH_OPTION = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}

_OPTIONS = {
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the moment to treat as now (default: now)",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "only the dates of mail stored from this moment on",
    },
    "mailbox": {"help": "the address of the one mailbox to work on"},
    "user_id": {"help": "the id of the one user to work on"},
    "source": {
        "help": "queue, validated, table (the mail_queue input) or kafka://SERVERS/TOPIC"
    },
    "to": {
        "required": True,
        "help": "kafka://SERVERS/TOPIC, or a folder for files of one record per line",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 seconds' (default: drain and stop)"
    },
    "batch_rows": {
        "type": int,
        "help": "how many rows of a backlog to take at a time, oldest first",
    },
    "budget": {"type": int, "help": "how many characters a prompt may have"},
    "routers": {
        "nargs": "+",
        "choices": ROUTERS,
        "help": "the ways of routing (default: both)",
    },
    "horizon": {
        "help": "forget a message after this long, such as '30 days' (default: never)"
    },
    "delay": {"help": "how long after its end a window stays open"},
    "by_owner": {
        "action": "store_true",
        "help": "file mail under its owner instead of its first recipient",
    },
    "subjects": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether silver windows list their subjects",
    },
    "days": {"type": int, "help": "how many days to keep"},
    "jdbc_url": {
        "help": "the database of the reporting table (default: Spark's catalog)"
    },
    "csv": {"required": True, "help": "a new folder for the CSV files"},
    "width": {"type": int, "help": "how many values a question's vector has"},
    "model": _IMPORT_PATH_OPTION
    | {"help": "the text model (default: an offline stand-in)"},
    "router": _IMPORT_PATH_OPTION
    | {
        "help": "a text model that routes the questions anew (default: their logged replies)"
    },
    "embedder": _IMPORT_PATH_OPTION
    | {"help": "the embedding model (default: an offline stand-in)"},
    "tokenizer": _IMPORT_PATH_OPTION
    | {"help": "the embedding model's tokenizer (default: split at white space)"},
}


def _add_subcommand(
    subparsers, name: str, function: Callable, inputs: int
) -> argparse.ArgumentParser:
    """Register `function` as a subcommand, exposing its parameters after the first `inputs` as CLI options."""
    parser = subparsers.add_parser(
        name, help=function.__doc__, description=function.__doc__
    )
    parser.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result, as Parquet (default: show its first rows)",
    )
    for option in list(inspect.signature(function).parameters)[inputs:]:
        if option in _OPTIONS:
            default = datetime.now(UTC) if option == "as_of" else argparse.SUPPRESS
            parser.add_argument(
                "--" + option.replace("_", "-"), default=default, **_OPTIONS[option]
            )
    parser.set_defaults(run=function)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postroom", description="Mailbox analytics and retrieval on Apache Spark."
    )
    command_subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = _add_subcommand(
            command_subparsers, command.__name__.replace("_", "-"), command, inputs=1
        )
        subparser.add_argument(
            "--store",
            required=True,
            help="the folder in which the jobs keep their tables",
        )
    report_parser = command_subparsers.add_parser(
        "report", help="Compute one result from the input tables, or from a store."
    )
    report_subparsers = report_parser.add_subparsers(required=True, metavar="NAME")
    for function in REPORTS:
        subparser = _add_subcommand(
            report_subparsers, function.__name__, function, inputs=2
        )
        subparser.add_argument(
            "--store",
            help="also read what the jobs have added in this folder, which stays unchanged",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    handler, tables_dir, output_dir = (
        options.pop(name) for name in ("run", "tables", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    store_dir = options.pop("store")
    store = store_dir and Store(Folder(spark, store_dir), Tables(spark, tables_dir))
    inputs = (
        [store]
        if handler in COMMANDS
        else [spark, CurrentTables(store) if store else tables_dir]
    )
    try:
        result_df = handler(*inputs, **options)
    except GateFailed as error:
        log.error("%s", error)
        return 1
    if result_df is not None and output_dir:
        result_df.write.parquet(output_dir)
    elif result_df is not None:
        result_df.show(truncate=40)
    return 0
