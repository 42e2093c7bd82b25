"""Command-line entry point: `python -m postroom.llm JOB --input DIR --output DIR`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from postroom.llm import queries
from postroom.llm.derivatives import derive_records
from postroom.llm.warc import read_archives, write_archives
from postroom.session import build_session
from postroom.sources.folders import materialize, temporary_tables

REPORTS = (
    queries.document_languages,
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.site_boilerplate,
    queries.benchmark_leaks,
    queries.katz_scores,
    queries.source_mix,
    queries.range_coded_tokens,
    queries.best_inner_products,
)


def derive_archives(spark: SparkSession, archives: str, output: str) -> None:
    """Convert a folder of web archives into `metadata` and `conversion` record archives and a Parquet `index`."""
    with temporary_tables():
        derived_df = materialize(
            derive_records(read_archives(spark, archives)), "derived"
        )
        for warc_type in ("metadata", "conversion"):
            write_archives(
                derived_df.filter(derived_df.warc_type == warc_type),
                f"{output}/{warc_type}",
            )
        derived_df.drop("record").write.parquet(f"{output}/index")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="postroom.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*REPORTS, derive_archives):
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--input", required=True, help="the folder of the input tables or archives"
        )
        job_parser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job is derive_archives:
        derive_archives(spark, args.input, args.output)
    else:
        with temporary_tables():
            args.job(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
