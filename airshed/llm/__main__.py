"""Command-line entry point: ``python -m airshed.llm <query> --tables <folder> [--output <folder>]``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from airshed.errors import AirshedError
from airshed.llm.queries import QUERIES
from airshed.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query, and write its result as Parquet or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="airshed.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=inspect.getdoc(query).replace("``", "").replace("%", "%%"),
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="folder of the corpus tables; it is only read",
        )
        subparser.add_argument("--output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    try:
        result_df = args.query(
            SparkSession.getActiveSession() or build_session(), args.tables
        )
    except AirshedError as error:
        raise SystemExit(f"airshed.llm: {error}") from error
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=30)


if __name__ == "__main__":
    main()
